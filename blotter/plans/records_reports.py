"""Reports over the incident table of named text columns.

Rows are counted, not incidents: repeated rows and later versions of an
incident all count. Header rows kept as data (id exactly 'ID') count like
other rows in the type, location and arrest reports, and are skipped by the
others. Keys follow the report-key rule: Unicode lower case with leading
white space removed; empty keys and keys holding a tab are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv import INCIDENT_FIELDS
from blotter.functions.text import (
    HEADER_ID,
    arrest_label,
    checked_key,
    checked_year,
    is_arrested,
    strip_text,
    trimmed_code,
)
from blotter.operators.aggregates import count_by, flag_counts, top_ranked
from blotter.operators.lines import with_parsed
from blotter.operators.outcomes import REPORTS, explode_outcomes, record_outcome
from blotter.sources.tables import incident_records


def not_header():
    """True for rows that are not header rows kept as data."""
    return ~F.col("id").eqNullSafe(HEADER_ID)


def counted_keys(records: DataFrame, report: str) -> DataFrame:
    """The key of every counted row of one report over a table of named incident fields."""
    rows = with_parsed(records, o=record_outcome(report))
    return rows.where(F.col("o.status") == "counted").select(F.col("o.key").alias("key"))


def count_incidents(records: DataFrame, report: str) -> DataFrame:
    """key, total for one report ('type', 'location', 'year' or 'arrest') over any table of named incident fields."""
    return count_by(counted_keys(records, report), "key")


def record_keys(spark: SparkSession, source: str, report: str) -> DataFrame:
    """The key of every counted row of one report, one row per table row."""
    return counted_keys(incident_records(spark, source), report)


def _report(spark: SparkSession, source: str, report: str) -> DataFrame:
    return count_incidents(incident_records(spark, source), report)


def incidents_by_type(spark: SparkSession, source: str) -> DataFrame:
    """key, total: rows per lower-cased primary type; header rows count under 'primary type'."""
    return _report(spark, source, "type")


def incidents_by_location(spark: SparkSession, source: str) -> DataFrame:
    """key, total: rows per lower-cased location description; empty locations dropped."""
    return _report(spark, source, "location")


def incidents_by_year(spark: SparkSession, source: str) -> DataFrame:
    """key, total: rows per year text of the date; header rows and bad dates skipped."""
    return _report(spark, source, "year")


def arrest_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """key, total: rows labelled Arrested or Not Arrested; a null arrest is skipped."""
    return _report(spark, source, "arrest")


def incidents_by_district(spark: SparkSession, source: str) -> DataFrame:
    """key, total: rows per district code, trimmed text ('016' and '16' differ)."""
    rows = incident_records(spark, source).where(not_header())
    keyed = rows.select(trimmed_code("district").alias("key")).where(F.col("key").isNotNull())
    return count_by(keyed, "key")


def incidents_by_type_and_year(spark: SparkSession, source: str) -> DataFrame:
    """type, year, total: rows per lower-cased type and year text together."""
    rows = incident_records(spark, source).where(not_header())
    keyed = rows.select(checked_key("primary_type").alias("type"), checked_year("date").alias("year"))
    return count_by(keyed.where(F.col("type").isNotNull() & F.col("year").isNotNull()), "type", "year")


def type_location_counts(spark: SparkSession, source: str) -> DataFrame:
    """type, location, total: rows per lower-cased type and location pair."""
    rows = incident_records(spark, source).where(not_header())
    keyed = rows.select(
        checked_key("primary_type").alias("type"), checked_key("location_description").alias("location")
    )
    return count_by(keyed.where(F.col("type").isNotNull() & F.col("location").isNotNull()), "type", "location")


def _arrest_split(rows: DataFrame, key: str) -> DataFrame:
    rows = rows.where(F.col(key).isNotNull())
    return flag_counts(rows, [key], is_arrested("arrest"))


def arrests_by_type(spark: SparkSession, source: str) -> DataFrame:
    """type, arrested, not_arrested, total per lower-cased primary type."""
    rows = incident_records(spark, source).where(not_header() & F.col("arrest").isNotNull())
    return _arrest_split(rows.withColumn("type", checked_key("primary_type")), "type")


def arrests_by_year(spark: SparkSession, source: str) -> DataFrame:
    """year, arrested, not_arrested, total per year text of the date."""
    rows = incident_records(spark, source).where(not_header() & F.col("arrest").isNotNull())
    return _arrest_split(rows.withColumn("year", checked_year("date")), "year")


def arrests_by_district(spark: SparkSession, source: str) -> DataFrame:
    """district, arrested, not_arrested, total per district code."""
    rows = incident_records(spark, source).where(not_header() & F.col("arrest").isNotNull())
    return _arrest_split(rows.withColumn("district", trimmed_code("district")), "district")


def top_types(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """rank, key, total: the most frequent lower-cased primary types, ties by key."""
    ranked = top_ranked(incidents_by_type(spark, source), n, [F.col("total").desc(), F.col("key").asc()])
    return ranked.select("rank", "key", "total")


def top_locations(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """rank, key, total: the most frequent lower-cased location descriptions, ties by key."""
    ranked = top_ranked(incidents_by_location(spark, source), n, [F.col("total").desc(), F.col("key").asc()])
    return ranked.select("rank", "key", "total")


def top_blocks(spark: SparkSession, source: str, n: int = 20) -> DataFrame:
    """rank, block, total, share: the blocks with the most rows.

    share divides by all rows with a non-empty block. That total is a scalar
    subquery over the per-block counts, not a join.
    """
    rows = incident_records(spark, source).where(not_header())
    blocks = count_by(rows.select(trimmed_code("block").alias("block")).where(F.col("block").isNotNull()), "block")
    all_rows = blocks.agg(F.sum("total")).scalar()
    ranked = top_ranked(blocks, n, [F.col("total").desc(), F.col("block").asc()])
    return ranked.select("rank", "block", "total", (F.col("total") / all_rows).cast("double").alias("share"))


def hot_block_profile(spark: SparkSession, source: str) -> DataFrame:
    """district, block, type, total: types at each district's busiest block.

    The busiest block has the most rows (ties go to the smallest block); rows
    without a usable type still count toward it. Counts are taken per
    (district, block, type) once and reused for both the choice and the
    breakdown, so the hot block is reduced inside each task.
    """
    rows = incident_records(spark, source).where(not_header())
    keyed = rows.select(
        trimmed_code("district").alias("district"),
        trimmed_code("block").alias("block"),
        checked_key("primary_type").alias("type"),
    ).where(F.col("district").isNotNull() & F.col("block").isNotNull())
    per_type = count_by(keyed, "district", "block", "type")
    per_block = per_type.groupBy("district", "block").agg(F.sum("total").alias("rows"))
    busiest = per_block.groupBy("district").agg(
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("block"))).alias("best")
    ).select("district", F.col("best.block").alias("block"))
    profile = per_type.join(busiest, ["district", "block"], "inner")
    return profile.where(F.col("type").isNotNull()).select("district", "block", "type", "total")


def records_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per report, every row accounted for: headers, missing fields, bad dates, blank keys, counted, groups.

    rows_read = header_rows + missing_field + bad_dates + blank_keys + counted.
    """
    rows = incident_records(spark, source)
    outcomes = {r: record_outcome(r) for r in REPORTS}
    exploded = rows.select(explode_outcomes(outcomes).alias("o")).select("o.*")
    per_key = count_by(exploded, "report", "status", "key", name="n")

    def rows_with(status: str, name: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("n"))), F.lit(0)).cast("long").alias(name)

    return per_key.groupBy("report").agg(
        F.sum("n").cast("long").alias("rows_read"),
        rows_with("header", "header_rows"),
        rows_with("missing_field", "missing_field"),
        rows_with("bad_date", "bad_dates"),
        rows_with("blank_key", "blank_keys"),
        rows_with("counted", "counted"),
        F.count_if(F.col("status") == "counted").alias("groups"),
    )


def records_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per text column: rows, nulls, blank, padded and distinct values.

    The table is unpivoted to (column, value) and reduced to distinct pairs
    with their counts first, so each column's statistics come from one
    aggregation without a separate distinct pass per column.
    """
    rows = incident_records(spark, source).select(*INCIDENT_FIELDS)
    long = rows.unpivot([], INCIDENT_FIELDS, "column", "value")
    per_value = count_by(long, "column", "value", name="n")
    v = F.col("value")
    stripped = strip_text(v)
    blank = v.isNotNull() & (stripped == "")
    padded = v.isNotNull() & (stripped != "") & (stripped != v)
    return per_value.groupBy("column").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("long").alias("blank"),
        F.coalesce(F.sum(F.when(padded, F.col("n"))), F.lit(0)).cast("long").alias("padded"),
        F.count(v).alias("distinct_values"),
    )


def arrest_value_labels(spark: SparkSession, source: str) -> DataFrame:
    """arrest, rows, label: each raw arrest value (null included) and the label it receives."""
    per_value = count_by(incident_records(spark, source), "arrest", name="rows")
    return per_value.select("arrest", "rows", arrest_label("arrest").alias("label"))



# z for a two-sided 95% interval.
Z_95 = 1.959963984540054


def arrest_rate_by_type(spark: SparkSession, source: str) -> DataFrame:
    """type, rows, arrested, rate, rate_low, rate_high: arrest rate per lower-cased type.

    rows are the rows with an arrest value (header rows skipped); rate is
    arrested over rows, with a Wilson score interval at 95%, which stays
    inside [0, 1] and is honest for rare types.
    """
    counts = arrests_by_type(spark, source)
    n = F.col("total").cast("double")
    p = F.col("arrested") / n
    z2 = F.lit(Z_95 * Z_95)
    centre = (p + z2 / (2 * n)) / (1 + z2 / n)
    spread = F.lit(Z_95) * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    return counts.select(
        "type",
        F.col("total").alias("rows"),
        "arrested",
        p.alias("rate"),
        (centre - spread).alias("rate_low"),
        (centre + spread).alias("rate_high"),
    )


def district_block_concentration(spark: SparkSession, source: str) -> DataFrame:
    """district, rows, blocks, top_block, top_share, hhi: how concentrated each district is.

    top_block holds the most rows (ties to the smallest block); hhi is the
    sum of squared block shares, 1 when one block holds every row. Block
    counts are reduced per task before the shuffle, so the hot block costs
    one row per task.
    """
    rows = incident_records(spark, source).where(not_header())
    keyed = rows.select(trimmed_code("district").alias("district"), trimmed_code("block").alias("block"))
    per_block = count_by(keyed.where(F.col("district").isNotNull() & F.col("block").isNotNull()), "district", "block", name="n")
    per_district = per_block.groupBy("district").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("blocks"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("block"))).alias("top"),
        F.sum(F.col("n") * F.col("n")).cast("double").alias("sq"),
    )
    return per_district.select(
        "district",
        "rows",
        "blocks",
        F.col("top.block").alias("top_block"),
        (-F.col("top.neg") / F.col("rows")).cast("double").alias("top_share"),
        (F.col("sq") / (F.col("rows") * F.col("rows"))).cast("double").alias("hhi"),
    )
