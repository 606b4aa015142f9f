"""Incidents per patrol area, placed by coordinates within the areas' borders.

Areas and entries meet in grid cells, so an entry is held only against areas
near it. Entries are first counted by place and type, since many share one
spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import checked_key
from blotter.sources.tables import incident_entries, patrol_areas

CELL_METRES = 1000


def _side(p: Column, q: Column, x: Column, y: Column) -> Column:
    """Above 0 left of the line from p to q, below 0 right of it, 0 on it."""
    return (q["x"] - p["x"]) * (y - p["y"]) - (q["y"] - p["y"]) * (x - p["x"])


def _on_line(line: Column, x: Column, y: Column) -> Column:
    p, q = line["p"], line["q"]
    beside = x.between(F.least(p["x"], q["x"]), F.greatest(p["x"], q["x"])) & y.between(F.least(p["y"], q["y"]), F.greatest(p["y"], q["y"]))
    return beside & (_side(p, q, x, y) == 0)


def _crossed(line: Column, x: Column, y: Column) -> Column:
    """Whether a line from the place eastwards, a hair above y, crosses the border's line."""
    p, q = line["p"], line["q"]
    rising = (p["y"] <= y) & (q["y"] > y) & (_side(p, q, x, y) > 0)
    falling = (q["y"] <= y) & (p["y"] > y) & (_side(p, q, x, y) < 0)
    return rising | falling


def bordered(areas: DataFrame) -> DataFrame:
    """area_id, lines (p and q of each side) and the outermost x and y of every area with a whole border, repeated rows once."""
    whole = (F.size("border") >= 3) & F.forall("border", lambda c: c.isNotNull() & c["x"].isNotNull() & c["y"].isNotNull())
    following = F.concat(F.slice("border", 2, F.size("border") - 1), F.slice("border", 1, 1))
    lines = F.zip_with("border", following, lambda p, q: F.struct(p.alias("p"), q.alias("q")))
    ends = [f(f"border.{axis}").alias(f"{name}_{axis}") for axis in "xy" for name, f in (("least", F.array_min), ("most", F.array_max))]
    return areas.select("area_id", "border").where(whole).distinct().select("area_id", lines.alias("lines"), *ends)


def incidents_by_area(entries: DataFrame, areas: DataFrame) -> DataFrame:
    """patrol_area_report for any entries with x, y and primary_type and any areas with area_id and border."""
    rows = entries.where("x IS NOT NULL AND y IS NOT NULL").select("x", "y", checked_key("primary_type").alias("type")).where("type IS NOT NULL")
    places = rows.groupBy("x", "y", "type").agg(F.count(F.lit(1)).alias("n"))
    cells = [F.floor(F.col(axis) / CELL_METRES).alias(f"c{axis}") for axis in "xy"]

    def reach(axis: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(f"least_{axis}") / CELL_METRES), F.floor(F.col(f"most_{axis}") / CELL_METRES))).alias(f"c{axis}")

    spread = bordered(areas).select("*", reach("x")).select("*", reach("y"))
    x, y = F.col("x"), F.col("y")
    met = places.select("*", *cells).join(spread, ["cx", "cy"]).where(x.between(F.col("least_x"), F.col("most_x")) & y.between(F.col("least_y"), F.col("most_y")))
    crossings = F.size(F.filter("lines", lambda line: _crossed(line, x, y)))
    inside = F.exists("lines", lambda line: _on_line(line, x, y)) | (crossings % 2 == 1)
    return met.where(inside).groupBy("area_id", "type").agg(F.sum("n").alias("total"))


def patrol_area_report(spark: SparkSession, source: str) -> DataFrame:
    """area_id, type, total: entries of each type within each patrol area, its border included.

    An entry on a shared border counts in both areas. Areas without a whole
    border of three corners or more hold no entries.
    """
    return incidents_by_area(incident_entries(spark, source), patrol_areas(spark, source))
