"""Current state of each incident from repeated exports and repeated loads.

An incident id can be exported again with a newer Updated On and sometimes
a changed Arrest. These jobs keep the latest version of every id, find
arrests that appear only in later versions, and count incidents rather
than lines. The latest version is chosen with one max over a struct whose
field order is the tie-break order, computed partially in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv import INCIDENT_FIELDS
from blotter.functions.text import HEADER_ID, arrest_label, is_arrested
from blotter.operators.aggregates import count_by
from blotter.plans.loading import load
from blotter.sources.tables import incident_lines, incident_records
from blotter.sources.versions import replace_table, table_if_written

KEPT_FIELDS = ["primary_type", "arrest", "updated_on"]
VERSION_ORDER = ["landed_at", "file_name", "line_no"]
VERSION_COLUMNS = ["id", "file_name", "line_no", "landed_at", "versions", *KEPT_FIELDS]


def _version_rows(grouped: DataFrame) -> DataFrame:
    picked = {c: F.col(f"v.{c}").alias(c) for c in [*VERSION_ORDER, *KEPT_FIELDS]}
    return grouped.select(*[picked.get(c, F.col(c)) for c in VERSION_COLUMNS])


def latest_versions(loaded: DataFrame, *within: str) -> DataFrame:
    """One row per non-empty id of a loaded table: the latest version and the version count.

    Latest means latest landed_at, then greatest file_name, then greatest
    line_no. versions counts the loaded positions carrying the id. within
    names columns whose values get rows of their own for each id.
    """
    rows = loaded.where(F.col("id") != "")
    best = F.max(F.struct(*VERSION_ORDER, *KEPT_FIELDS)).alias("v")
    grouped = rows.groupBy("id", *within).agg(best, F.count(F.lit(1)).alias("versions"))
    return _version_rows(grouped)


def merged_versions(versions: DataFrame) -> DataFrame:
    """One row per id from several rows of latest_versions columns.

    The row with the latest version wins and version counts add up, so
    latest versions of disjoint sets of positions merge into the latest
    versions of their union, in any grouping and order.
    """
    best = F.max(F.struct(*VERSION_ORDER, *KEPT_FIELDS)).alias("v")
    grouped = versions.groupBy("id").agg(best, F.sum("versions").cast("long").alias("versions"))
    return _version_rows(grouped)


def versions_by_file(lines: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The latest version of each id within each file, with the file's row count and last landing.

    earlier: the result over earlier landings. Its rows stay for every file
    that has not changed since, so only files with new lines are loaded. A
    file that lands again is loaded anew from all its landings, since a later
    copy of a line may carry another id.
    """
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("file_rows"), F.max("landed_at").alias("file_landed_at"))
    if earlier is None:
        return latest_versions(load(lines), "file_name").join(files, "file_name")
    changed = files.join(earlier.select(files.columns).distinct(), files.columns, "left_anti")
    fresh = latest_versions(load(lines.join(changed, "file_name", "left_semi")), "file_name").join(changed, "file_name")
    return earlier.join(changed, "file_name", "left_anti").unionByName(fresh)


def latest_incident_versions(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """id, file_name, line_no, landed_at, versions, primary_type, arrest, updated_on per incident.

    Built from the loaded lines. With output, files that landed since the
    last run are merged into the table there: OUTPUT.by_file keeps each file's
    share, and the table is merged from the shares. A rerun over the same
    input leaves it unchanged, and one after a stop completes it.
    """
    lines = incident_lines(spark, source)
    if not output:
        return latest_versions(load(lines))
    shares = f"{output.rstrip('/')}.by_file"
    replace_table(versions_by_file(lines, table_if_written(spark, shares)), shares)
    replace_table(merged_versions(spark.read.parquet(shares)), output)
    return spark.read.parquet(output)


def arrest_report_latest(spark: SparkSession, source: str) -> DataFrame:
    """key, total: incidents, not lines, by the arrest label of their latest version."""
    latest = latest_versions(load(incident_lines(spark, source)))
    return count_by(latest.select(arrest_label(F.coalesce("arrest", F.lit(""))).alias("key")), "key")


def late_arrests(spark: SparkSession, source: str) -> DataFrame:
    """id, first_landed_at, arrest_landed_at, primary_type for incidents arrested only later.

    The first version (by landed_at, file_name, line_no) is not arrested and
    the last one is; arrest_landed_at is when the earliest arrested version
    landed, and primary_type comes from the last version.
    """
    loaded = load(incident_lines(spark, source)).where(F.col("id") != "")
    arrested = is_arrested("arrest")
    order = [F.col(c) for c in VERSION_ORDER]
    per_id = loaded.groupBy("id").agg(
        F.min(F.struct(*order, arrested.alias("arrested"))).alias("first"),
        F.max(F.struct(*order, arrested.alias("arrested"), F.col("primary_type"))).alias("last"),
        F.min(F.when(arrested, F.struct(*order))).alias("first_arrest"),
    )
    late = per_id.where(~F.col("first.arrested") & F.col("last.arrested"))
    return late.select(
        "id",
        F.col("first.landed_at").alias("first_landed_at"),
        F.col("first_arrest.landed_at").alias("arrest_landed_at"),
        F.col("last.primary_type").alias("primary_type"),
    )


RECORD_COLUMNS = [*INCIDENT_FIELDS, "loaded_at"]


def current_rows(records: DataFrame) -> DataFrame:
    """One row per id of the incident table: the latest loaded_at, then the greatest columns.

    Columns compare as text in table order with nulls first, so exact
    repeats collapse. Header rows kept as data are skipped.
    """
    rows = records.where(~F.col("id").eqNullSafe(HEADER_ID))
    best = F.max(F.struct(F.col("loaded_at").alias("_loaded"), *[F.col(c) for c in RECORD_COLUMNS])).alias("r")
    return rows.groupBy("id").agg(best).select(*[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS])


def current_records(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The current row of every incident id, all 22 columns unchanged.

    With output, the table is written in place of the previous one.
    """
    table = current_rows(incident_records(spark, source))
    if output:
        replace_table(table, output)
    return table
