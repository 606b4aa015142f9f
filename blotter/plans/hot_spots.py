"""Where incidents crowd together on the map, and how soon and how near they repeat.

Entries are first counted by place (and day), since many share one spot. A
place is whole metres, so a grid cell holds a bounded number of places however
many entries it has. Places near each other are then found through
neighbouring cells; no entry is held against all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import utc_day
from blotter.functions.text import fold_case, strip_text
from blotter.operators.components import connected_components, materialized
from blotter.sources.tables import incident_entries

AREA_METRES = 100
DENSE_ENTRIES = 10

#: Upper ends of the bands in which pairs of incidents are counted.
METRES_BANDS = (100, 200, 400)
DAYS_BANDS = (7, 14, 28)


def _apart(a: str, b: str) -> Column:
    """The squared distance of two places."""
    dx, dy = F.col(f"{a}.x") - F.col(f"{b}.x"), F.col(f"{a}.y") - F.col(f"{b}.y")
    return dx * dx + dy * dy


def _around(places: DataFrame, reach: int) -> DataFrame:
    """places (cx, cy, ...) once for each cell up to `reach` cells away, in cx and cy.

    Size estimates leave the copies out, so a join would send far more than
    it expects to every executor. The hint has both sides sorted and merged.
    """
    steps = [(i, j) for i in range(-reach, reach + 1) for j in range(-reach, reach + 1)]
    shifts = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps]))
    moved = places.withColumn("step", shifts)
    return moved.withColumn("cx", F.col("cx") + F.col("step.i")).withColumn("cy", F.col("cy") + F.col("step.j")).drop("step").hint("merge")


def _rims(places: DataFrame) -> DataFrame:
    """cx, cy, p: the places at either end of each row and column of their cell.

    Seen from another cell, the nearest place of a cell is always among them.
    """
    ends = []
    for line, across in (("x", "y"), ("y", "x")):
        rows = places.groupBy("cx", "cy", line).agg(F.min(across).alias("low"), F.max(across).alias("high"))
        ends.append(rows.select("cx", "cy", line, F.explode(F.array("low", "high")).alias(across)).select("cx", "cy", "x", "y"))
    return reduce(DataFrame.unionByName, ends).distinct().select("cx", "cy", F.struct("x", "y").alias("p"))


def crowded_areas(entries: DataFrame, metres: int = AREA_METRES, least: int = DENSE_ENTRIES) -> DataFrame:
    """hot_spot_areas for any entries with entry_id and whole x and y, and any distance and number.

    Cells are so small that all of a cell is near each other. So a cell with
    enough entries is dense throughout, the dense places of a cell belong to
    one area, and areas are connected cells.
    """
    side = max(1, int(metres / 2**0.5))
    reach = -(-metres // side)
    limit = metres * metres
    placed = entries.where("x IS NOT NULL AND y IS NOT NULL").groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("entry_id").alias("first_id"))
    cell = [F.floor(F.col(c) / side).alias(f"c{c}") for c in ("x", "y")]
    places = materialized(placed.select(*cell, "x", "y", "n", "first_id"))

    full = places.groupBy("cx", "cy").agg(F.sum("n").alias("held")).where(F.col("held") >= least)
    sparse = places.join(full, ["cx", "cy"], "left_anti").select("cx", "cy", F.struct("x", "y", "n", "first_id").alias("p"))
    met = _around(sparse, reach).join(places.select("cx", "cy", F.struct("x", "y").alias("q"), F.col("n").alias("m")), ["cx", "cy"])
    lone = met.where(_apart("p", "q") <= limit).groupBy("p").agg(F.sum("m").alias("near")).where(F.col("near") >= least)
    dense = places.join(full, ["cx", "cy"], "left_semi").unionByName(lone.select("p.*").select(*cell, "x", "y", "n", "first_id"))
    dense = materialized(dense)

    rims = materialized(_rims(dense))
    own = F.struct("cx", "cy")
    near = _around(rims.withColumn("src", own), reach).join(rims.select("cx", "cy", F.col("p").alias("q")), ["cx", "cy"])
    links = near.withColumn("dst", own).where((F.col("src") < F.col("dst")) & (_apart("p", "q") <= limit)).select("src", "dst").distinct()
    cells = connected_components(dense.select(own.alias("key")), links, ())
    cells = materialized(cells.select("key.cx", "key.cy", F.col("group").alias("area")))

    area = dense.join(cells, ["cx", "cy"]).groupBy("area").agg(
        F.min("first_id").alias("area_id"),
        F.sum("n").alias("dense"),
        *[f("xy"[i]).alias(name) for i, f, name in ((0, F.min, "west"), (0, F.max, "east"), (1, F.min, "south"), (1, F.max, "north"))],
    )
    # A place in a cell of an area is near it; others are held against the rims of the cells around.
    place = F.struct("x", "y", "n").alias("p")
    within = places.join(cells, ["cx", "cy"]).select(place, "area")
    beside = _around(places.select("cx", "cy", place), reach).join(rims.withColumnRenamed("p", "q").join(cells, ["cx", "cy"]), ["cx", "cy"])
    beside = beside.where(_apart("p", "q") <= limit).select("p", "area")
    reached = within.unionByName(beside).distinct().groupBy("area").agg(F.sum("p.n").alias("entries"))
    return area.join(reached, "area").select("area_id", "dense", "entries", "west", "east", "south", "north")


def hot_spot_areas(spark: SparkSession, source: str) -> DataFrame:
    """area_id, dense, entries, west, east, south, north: areas where incidents crowd together, whatever their shape.

    An entry is dense if at least DENSE_ENTRIES lie within AREA_METRES of it,
    itself included; dense entries near each other form an area, over chains
    of any length. entries counts all that are near one of them.
    """
    return crowded_areas(incident_entries(spark, source))


def _band(value: Column, bands: tuple[int, ...]) -> Column:
    """The first band whose upper end is not exceeded, null beyond the last."""
    return F.coalesce(*[F.when(value <= b, b) for b in bands])


def _pairs(n: Column) -> Column:
    return n * (n - 1) / 2


def _later(counts: DataFrame, keys: list[str], bands: tuple[int, ...]) -> DataFrame:
    """keys, days, pairs: counts (keys, day, n) paired with later days of the same keys, per row and band of days.

    Sums over ranges of days give the pairs without a row for each of them.
    """
    ordered = Window.partitionBy(*keys).orderBy("number")
    ends = zip((0, *bands), bands, strict=False)
    sums = [F.struct(F.lit(last).alias("days"), F.sum("n").over(ordered.rangeBetween(before + 1, last)).alias("m")) for before, last in ends]
    numbered = counts.withColumn("number", F.unix_date("day")).withColumn("later", F.array(*sums))
    return numbered.select(*keys, "n", F.inline("later")).where("m IS NOT NULL").select(*keys, "days", (F.col("n") * F.col("m")).alias("pairs"))


def repeat_risk(entries: DataFrame, metres: tuple[int, ...] = METRES_BANDS, days: tuple[int, ...] = DAYS_BANDS) -> DataFrame:
    """near_repeat_risk for any entries with x, y, occurred_at and primary_type, and any bands."""
    kind = fold_case(strip_text("primary_type")).alias("type")
    rows = entries.where("x IS NOT NULL AND y IS NOT NULL AND occurred_at IS NOT NULL").select(kind, "x", "y", utc_day("occurred_at").alias("day"))
    spots = materialized(rows.where("type != ''").groupBy("type", "x", "y", "day").agg(F.count(F.lit(1)).alias("n")))
    cell = [F.floor(F.col(c) / max(metres)).alias(f"c{c}") for c in ("x", "y")]
    in_order = F.struct("p.x", "p.y") < F.struct("q.x", "q.y")
    squares = tuple(m * m for m in metres)
    to_metres = F.create_map(*[F.lit(v) for s, m in zip(squares, metres, strict=True) for v in (s, m)])
    metres_band = to_metres[_band(_apart("p", "q"), squares)].alias("metres")

    def near(places: DataFrame, *also: str) -> DataFrame:
        """Pairs of different places of one type within the last band, each once, as structs p and q."""
        packed = places.select("type", *cell, F.struct("x", "y", "n", *also).alias("p"))
        met = _around(packed, 1).join(packed.withColumnRenamed("p", "q"), ["type", "cx", "cy"])
        return met.where(in_order & (_apart("p", "q") <= max(squares)))

    # At any gap: places of one type, and entries that share a place.
    places = materialized(spots.groupBy("type", "x", "y").agg(F.sum("n").alias("n")))
    apart = near(places).select("type", metres_band, (F.col("p.n") * F.col("q.n")).alias("pairs"))
    together = places.select("type", F.lit(metres[0]).alias("metres"), _pairs(F.col("n")).cast("long").alias("pairs"))
    by_metres = apart.unionByName(together).groupBy("type", "metres").agg(F.sum("pairs").alias("in_metres"))

    # At any distance: the days of one type that are close enough.
    daily = spots.groupBy("type", "day").agg(F.sum("n").alias("n"))
    by_days = _later(daily, ["type"], days).groupBy("type", "days").agg(F.sum("pairs").alias("in_days"))

    gap = F.abs(F.datediff("p.day", "q.day"))
    soon = near(spots, "day").where(gap.between(1, max(days)))
    soon = soon.select("type", metres_band, _band(gap, days).alias("days"), (F.col("p.n") * F.col("q.n")).alias("pairs"))
    again = _later(spots, ["type", "x", "y"], days).select("type", F.lit(metres[0]).alias("metres"), "days", "pairs")
    observed = soon.unionByName(again).groupBy("type", "metres", "days").agg(F.sum("pairs").alias("observed"))

    bands = F.inline(F.array(*[F.struct(F.lit(m).alias("metres"), F.lit(d).alias("days")) for m in metres for d in days]))
    every = daily.groupBy("type").agg(F.sum("n").alias("n")).where("n > 1").select("type", _pairs(F.col("n")).alias("all_pairs"), bands)
    joined = every.join(by_metres, ["type", "metres"], "left").join(by_days, ["type", "days"], "left").join(observed, ["type", "metres", "days"], "left")
    joined = joined.fillna(0, ["in_metres", "in_days", "observed"])
    expected = F.col("in_metres").cast("double") * F.col("in_days") / F.col("all_pairs")
    ratio = F.when(expected > 0, F.col("observed") / expected)
    return joined.select("type", "metres", "days", "observed", expected.alias("expected"), ratio.alias("ratio"))


def near_repeat_risk(spark: SparkSession, source: str) -> DataFrame:
    """type, metres, days, observed, expected, ratio: pairs of incidents of one type that are close in place and time.

    Bands run from the one before, exclusive, to their own number; the first
    takes distance 0 but not the same day. expected is the number of pairs if
    distance and gap had nothing to do with each other.
    """
    return repeat_risk(incident_entries(spark, source))
