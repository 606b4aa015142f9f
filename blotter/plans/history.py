"""The reports as they stood at the end of each month, from one reading of the landed lines.

An incident can land again with a newer version, and a file can land again
with other lines, so the figures of a past month change when they are counted
anew. These jobs show what each month's reports said at the time.

A landed copy of a line holds from its month until the month in which its
position lands again. Within an incident, the latest version that holds in a
month counts for it. Both give stretches of months, so no line is counted month
by month: a stretch adds one to its keys where it begins and takes one away
where it ends, and running sums give the figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import arrest_label, report_key, usable_key, year_from_text
from blotter.operators.components import materialized
from blotter.operators.lines import POSITION, csv_view, field, with_parsed
from blotter.operators.outcomes import REPORT_FIELD
from blotter.sources.reports import write_reports
from blotter.sources.tables import incident_lines

VERSION_ORDER = ["landed_at", "file_name", "line_no"]
#: Later than any month, as the end of a stretch that hasn't ended.
OPEN_END = 1 << 30


def _month_number(ts: Column | str) -> Column:
    """Months since year 0 of an instant, by UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def _report_keys(fields: Column) -> Column:
    """The key of each report for one loaded line, null where the report skips it."""
    keys = {r: report_key(field(fields, i)) for r, i in REPORT_FIELD.items() if r in ("type", "location")}
    keys["year"] = year_from_text(field(fields, REPORT_FIELD["year"]))
    keys = {r: F.when(usable_key(k), k) for r, k in keys.items()}
    keys["arrest"] = arrest_label(field(fields, REPORT_FIELD["arrest"]))
    return F.struct(*[k.alias(r) for r, k in keys.items()])


def line_stretches(lines: DataFrame) -> DataFrame:
    """id, keys, version order, since, until: the months in which each loadable copy of a line holds.

    Of the copies of a position, the latest landed by a month's end holds, and the greatest text of several.
    """
    tied = lines.groupBy(*POSITION, "landed_at").agg(F.min(F.xxhash64("value")).alias("low"), F.max(F.xxhash64("value")).alias("high"))
    # Text decides only between different copies of one landing, so only those carry it to the choice.
    # They are found first: with their number known, Spark needn't shuffle all text to mark them.
    tied = materialized(tied.where("low != high").select(*POSITION, "landed_at", F.lit(True).alias("tied")))
    view = csv_view(lines.join(tied, [*POSITION, "landed_at"], "left"))
    loadable = F.col("status").isNull() & (field("fields", 0) != "")
    view = with_parsed(view, id=F.when(loadable, field("fields", 0)), keys=F.when(loadable, _report_keys(F.col("fields"))))
    small = view.select(*POSITION, "landed_at", _month_number("landed_at").alias("since"), F.when(F.col("tied"), F.col("value")).alias("text"), "id", "keys")
    best = F.max(F.struct("landed_at", "text", "id", "keys")).alias("copy")
    # Dealt out by position once, for the choice within a month and the look at the next month.
    monthly = small.repartition(*POSITION).groupBy(*POSITION, "since").agg(best)
    until = F.coalesce(F.lead("since").over(Window.partitionBy(*POSITION).orderBy("since")), F.lit(OPEN_END))
    held = monthly.withColumn("until", until).select(*POSITION, "copy.landed_at", "copy.id", "copy.keys", "since", "until")
    return held.where("id IS NOT NULL")


def incident_stretches(lines: DataFrame) -> DataFrame:
    """keys, since, until: for each incident, the months in which a version was its latest.

    An incident has one row per different stretch of months at most before its versions are held against each other.
    """
    best = F.max(F.struct(*VERSION_ORDER, "keys")).alias("version")
    versions = line_stretches(lines).groupBy("id", "since", "until").agg(best)
    held = versions.groupBy("id").agg(F.collect_list(F.struct("since", "until", "version")).alias("held"))
    turns = F.array_sort(F.array_union(F.transform("held", lambda h: h["since"]), F.transform("held", lambda h: h["until"])))
    latest = F.transform(
        "turns",
        lambda month, i: F.struct(
            month.alias("since"),
            F.get("turns", i + 1).alias("until"),
            F.array_max(F.transform(F.filter("held", lambda h: (h["since"] <= month) & (month < h["until"])), lambda h: h["version"])).alias("version"),
        ),
    )
    pieces = held.withColumn("turns", turns).select(F.inline(latest))
    return pieces.where("version IS NOT NULL").select("version.keys", "since", "until")


def monthly_reports(lines: DataFrame) -> DataFrame:
    """month, report, key, total: the four reports at the end of each month in which lines landed."""
    landed = lines.select(_month_number("landed_at").alias("number")).distinct()
    last = landed.agg(F.max("number")).first()[0]
    ends = F.array(F.struct(F.col("since").alias("number"), F.lit(1).alias("change")), F.struct(F.col("until").alias("number"), F.lit(-1).alias("change")))
    reports = F.array(*[F.struct(F.lit(r).alias("report"), F.col("keys")[r].alias("key")) for r in REPORT_FIELD])
    moves = incident_stretches(lines).select("keys", F.inline(ends)).where(F.col("number") < OPEN_END)
    moves = moves.groupBy("number", "keys").agg(F.sum("change").alias("change")).select("number", "change", F.inline(reports))
    changes = moves.where("key IS NOT NULL").groupBy("report", "key", "number").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("report", "key").orderBy("number")
    until = F.coalesce(F.lead("number").over(order) - 1, F.lit(last).cast("int"))
    totals = changes.withColumn("total", F.sum("change").over(order)).withColumn("until", until)
    totals = totals.select("report", "key", "total", F.explode(F.sequence("number", "until")).alias("number"))
    month = F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1)).alias("month")
    return totals.where("total > 0").join(landed, "number").select(month, "report", "key", "total")


def report_history(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """month, report, key, total: the reports by type, location, year and arrest as they stood at each month's end.

    Each incident counts once, by its latest version landed by then. With
    output, key<TAB>total lines in order of key go to OUTPUT/month=MONTH/report=REPORT.
    """
    reports = monthly_reports(incident_lines(spark, source))
    if output:
        write_reports(reports, output, by=["month", "report"])
    return reports
