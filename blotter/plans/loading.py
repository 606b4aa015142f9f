"""Loading landed export lines into a table, and accounting for every line.

A line loads when, after stripping white space at both ends, it is not
blank, its quotes are valid CSV, its field 0 is not exactly 'ID' and it has
at least the 21 export fields (later fields are dropped). A file may land
more than once; each file position (file_name, line_no) is then decided
by its copy with the latest landed_at, then the greatest value.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import utc_day
from blotter.functions.text import date_shape, has_year, strip_text, year_from_text
from blotter.operators.aggregates import count_by
from blotter.operators.lines import (
    POSITION,
    csv_view,
    latest_copy,
    latest_copy_where,
    loaded_columns,
)
from blotter.sources.tables import incident_lines, landing_log
from blotter.sources.versions import replace_table

HEADER_PREFIX = "id,case number,"


def classified_positions(lines: DataFrame) -> DataFrame:
    """One row per position: the deciding copy with its CSV view and status."""
    return csv_view(latest_copy(lines))


def load(lines: DataFrame) -> DataFrame:
    """The loaded table: file_name, line_no, landed_at and the 21 fields as text."""
    chosen = classified_positions(lines)
    return chosen.where(F.col("status").isNull()).select(*POSITION, "landed_at", *loaded_columns())


def quarantine(chosen: DataFrame) -> DataFrame:
    """Positions whose deciding copy is malformed: file_name, line_no, reason, fields."""
    status = F.col("status")
    counted = F.when(status.isin("header", "short"), F.size("fields").cast("int"))
    return chosen.where(status.isNotNull()).select(*POSITION, status.alias("reason"), counted.alias("fields"))


def incident_lines_load(
    spark: SparkSession, source: str, output: str | None = None, quarantined: str | None = None
) -> DataFrame:
    """Parse landed lines as CSV into the loaded incident table.

    With output, writes the loaded table in place of an earlier one, so a
    rerun replaces the table rather than appending, and writes the malformed positions (bad quotes and short records, with
    file_name, line_no and reason) the same way under quarantined (default
    OUTPUT.quarantine). Blank and header lines are skipped, not quarantined.
    The chosen copies are kept on disk between the two writes so the input
    is read and shuffled once.
    """
    lines = incident_lines(spark, source)
    if not output:
        return load(lines)
    chosen = classified_positions(lines).persist(StorageLevel.DISK_ONLY)
    loaded = chosen.where(F.col("status").isNull()).select(*POSITION, "landed_at", *loaded_columns())
    replace_table(loaded, output)
    bad = quarantine(chosen).where(F.col("reason").isin("bad_quotes", "short"))
    replace_table(bad, quarantined or f"{output.rstrip('/')}.quarantine")
    chosen.unpersist()
    return loaded


def malformed_lines(spark: SparkSession, source: str) -> DataFrame:
    """file_name, line_no, reason, fields for every position the load does not accept.

    Reasons, in test order: blank, bad_quotes, header, short (fewer than 21
    CSV fields). fields is the CSV field count, null for blank and bad quotes.
    """
    return quarantine(classified_positions(incident_lines(spark, source)))


def header_line_positions(spark: SparkSession, source: str) -> DataFrame:
    """file_name, line_no, exact, first_line for every position holding a header line.

    A header line starts with 'id,case number,' in any case once stripped;
    exact means its first field is exactly 'ID'. Only positions with some
    header copy are shuffled to decide between copies.
    """
    text = strip_text("value")
    is_header = F.lower(text).startswith(HEADER_PREFIX)
    chosen = latest_copy_where(incident_lines(spark, source), is_header)
    return chosen.select(
        *POSITION,
        (F.substring_index(strip_text("value"), ",", 1) == "ID").alias("exact"),
        (F.col("line_no") == 1).alias("first_line"),
    )


def landed_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per landed file: landings, rows, positions, first landing and the status of each position.

    positions = blank + bad_quotes + header + short + loaded, and has_header
    tells whether line 1 is a header line.
    """
    lines = incident_lines(spark, source)
    per_landing = count_by(lines, "file_name", "landed_at", name="rows")
    landings = per_landing.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.sum("rows").cast("long").alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
    )
    status = F.col("status")
    positions = classified_positions(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(status == "blank").alias("blank"),
        F.count_if(status == "bad_quotes").alias("bad_quotes"),
        F.count_if(status == "header").alias("header"),
        F.count_if(status == "short").alias("short"),
        F.count_if(status.isNull()).alias("loaded"),
        F.coalesce(F.max((F.col("line_no") == 1) & (status == "header")), F.lit(False)).alias("has_header"),
    )
    audit = landings.join(positions, "file_name", "inner")
    return audit.select(
        "file_name", "landings", "rows", "positions", "first_landed_at",
        "blank", "bad_quotes", "header", "short", "loaded", "has_header",
    )


def landing_day_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per UTC landing day: files, rows, positions, repeated rows and loaded positions.

    A position landed on two days counts on both; whether it loads is
    decided by its deciding copy, whichever day that landed. Lines are
    shuffled once, by position: that partitioning serves both the count per
    (position, day) and the choice of each position's deciding copy, so
    neither needs another exchange.
    """
    lines = incident_lines(spark, source).repartition(*POSITION)
    per_day = lines.groupBy(*POSITION, utc_day("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.struct("landed_at", "value")).alias("copy")
    )
    decided = per_day.withColumn("value", F.max("copy").over(Window.partitionBy(*POSITION))["value"])
    classified = csv_view(decided.drop("copy"))
    per_file = classified.groupBy("day", "file_name").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("status").isNull()).alias("loaded"),
    )
    summary = per_file.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("positions").cast("long").alias("positions"),
        F.sum("loaded").cast("long").alias("loaded"),
    )
    return summary.select(
        "day", "files", "rows", "positions", (F.col("rows") - F.col("positions")).alias("repeated_rows"), "loaded"
    )


def duplicate_lines(spark: SparkSession, source: str) -> DataFrame:
    """line, occurrences, files, positions for every stripped text seen in two or more rows.

    Texts are first counted by a 64-bit hash, which shuffles a few bytes per
    row instead of the text. Only rows whose hash occurs twice are then
    grouped by their exact text, so a hash collision can never merge two
    different texts.
    """
    text = strip_text("value")
    lines = incident_lines(spark, source).select("file_name", "line_no", text.alias("line"))
    lines = lines.where(F.col("line") != "").withColumn("h", F.xxhash64("line"))
    repeated = count_by(lines, "h", name="n").where(F.col("n") >= 2).select("h")
    candidates = lines.join(repeated, "h", "left_semi")
    per_position = count_by(candidates, "line", "file_name", "line_no", name="n")
    per_file = per_position.groupBy("line", "file_name").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("positions")
    )
    per_line = per_file.groupBy("line").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("files"),
        F.sum("positions").cast("long").alias("positions"),
    )
    return per_line.where(F.col("occurrences") >= 2)


def date_shape_profile(spark: SparkSession, source: str) -> DataFrame:
    """shape, lines, has_year: the written forms of dates in the loaded lines.

    shape replaces every ASCII digit with '9'; has_year tells whether the
    legacy year rule reads a year from that form.
    """
    loaded = load(incident_lines(spark, source))
    shapes = count_by(loaded.select(date_shape("date").alias("shape")), "shape", name="lines")
    readable = has_year(F.col("shape")) & (year_from_text(F.col("shape")) != "")
    return shapes.select("shape", "lines", F.coalesce(readable, F.lit(False)).alias("has_year"))


def landing_completeness(spark: SparkSession, source: str) -> DataFrame:
    """file_name, expected, landed, status: every file that was sent or landed, held against the sender's log.

    expected is the latest number of lines logged, landed the number of
    distinct line positions. status is unknown, complete, missing, truncated or longer.
    """
    logged = landing_log(spark, source).where("lines IS NOT NULL")
    logged = logged.groupBy("file_name").agg(F.max(F.struct("sent_at", "lines"))["lines"].alias("expected"))
    named = landing_log(spark, source).select("file_name", F.lit(0).cast("long").alias("landed"))
    # Repeated positions fall away first, so a file's lines needn't meet in one task.
    positions = incident_lines(spark, source).select(*POSITION).distinct()
    landed = positions.select("file_name", F.lit(1).cast("long").alias("landed")).unionByName(named)
    files = landed.groupBy("file_name").agg(F.sum("landed").alias("landed")).join(logged, "file_name", "left")
    expected, found = F.col("expected"), F.col("landed")
    status = F.when(expected.isNull(), "unknown").when(found == expected, "complete").when(found == 0, "missing")
    return files.select("file_name", "expected", "landed", status.when(found < expected, "truncated").otherwise("longer").alias("status"))
