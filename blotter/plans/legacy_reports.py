"""The four legacy reports over raw export lines, and the jobs built on them.

Legacy line rules, as the original line-by-line jobs applied them: strip the
line of white space at both ends, skip it if nothing is left, split it at
every comma ignoring quotes, and skip it when it is too short for the
report's field. Header lines are data except in the year report.

Each job function takes the folder holding the tables and, optionally, an
output folder. Without an output it only returns the result, so it can be
composed or inspected; with one it also writes the report files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.csv import DATE, INCIDENT_FIELDS, field, legacy_fields
from blotter.functions.text import HEADER_ID, has_year, report_key, strip_text, usable_key
from blotter.operators.aggregates import count_by
from blotter.operators.lines import latest_copy_where, legacy_view, with_parsed
from blotter.operators.records import select_fields
from blotter.operators.outcomes import REPORTS, explode_outcomes, outcome_columns, with_line_outcomes
from blotter.sources.reports import replace_report, write_report, write_reports
from blotter.sources.tables import incident_lines

LEGACY_WIDTH = 12
SAMPLE_LINES = 10_001
DEFAULT_SINCE = "2024-07-01 00:00:00"


def legacy_outcomes(lines: DataFrame, report: str) -> DataFrame:
    """Lines with the outcome of one report under the legacy rules."""
    view = with_line_outcomes(legacy_view(lines), [report])
    return view.withColumnRenamed(f"{report}_outcome", "outcome")


def legacy_report(lines: DataFrame, report: str) -> DataFrame:
    """key, total: counted lines per key of one legacy report."""
    counted = legacy_outcomes(lines, report).where(F.col("outcome.status") == "counted")
    return count_by(counted.select(F.col("outcome.key").alias("key")), "key")


def legacy_reports(lines: DataFrame) -> DataFrame:
    """report, key, total for all four legacy reports from one scan of the lines.

    Each line yields one outcome per report; the counted ones are aggregated
    together, so the input is read and shuffled once.
    """
    view = with_line_outcomes(legacy_view(lines), REPORTS)
    rows = view.select(explode_outcomes(outcome_columns(REPORTS)).alias("o")).select("o.*")
    return count_by(rows.where(F.col("status") == "counted"), "report", "key")


def legacy_line_audit(lines: DataFrame) -> DataFrame:
    """Per report, what happened to every line: read, blank, short, headers, bad dates, blank keys, counted, groups.

    Lines are first reduced to (report, status, key) counts, so the final
    step works on distinct keys only.
    """
    view = with_line_outcomes(legacy_view(lines), REPORTS)
    rows = view.select(explode_outcomes(outcome_columns(REPORTS)).alias("o")).select("o.*")
    per_key = count_by(rows, "report", "status", "key", name="n")

    def rows_with(status: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("n"))), F.lit(0)).cast("long").alias(status)

    audit = per_key.groupBy("report").agg(
        F.sum("n").cast("long").alias("lines_read"),
        rows_with("blank").alias("blank_lines"),
        rows_with("short").alias("short_records"),
        rows_with("header").alias("header_rows"),
        rows_with("bad_date").alias("bad_dates"),
        rows_with("blank_key").alias("blank_keys"),
        rows_with("counted").alias("counted"),
        F.count_if(F.col("status") == "counted").alias("groups"),
    )
    return audit


def audit_records(lines: DataFrame, index: int) -> DataFrame:
    """One row accounting for every line when counting the lower-cased field at a position.

    lines_read, blank_lines, short_records (too few fields), blank_keys
    (empty or tab-holding keys), counted and groups (distinct keys), under
    the legacy line rules with header lines kept as data.
    """
    view = legacy_view(lines)
    key = report_key(field(F.col("fields"), index))
    status = (
        F.when(F.col("text") == "", "blank")
        .when(F.size("fields") <= index, "short")
        .when(~usable_key(key), "blank_key")
        .otherwise("counted")
    )
    rows = with_parsed(view, status=status, key=key)
    per_key = count_by(rows, "status", F.when(F.col("status") == "counted", F.col("key")).alias("key"), name="n")

    def rows_with(s: str, name: str):
        return F.coalesce(F.sum(F.when(F.col("status") == s, F.col("n"))), F.lit(0)).cast("long").alias(name)

    return per_key.agg(
        F.sum("n").cast("long").alias("lines_read"),
        rows_with("blank", "blank_lines"),
        rows_with("short", "short_records"),
        rows_with("blank_key", "blank_keys"),
        rows_with("counted", "counted"),
        F.count_if(F.col("status") == "counted").alias("groups"),
    )


def is_bad_date_line(value: str = "value") -> Column:
    """True for a line the legacy year report skips because its date has no year.

    Blank lines, lines of fewer than 3 fields and header lines are skipped
    before the date is read, so they are not bad-date lines.
    """
    text = strip_text(value)
    fields = legacy_fields(text)
    return (
        (text != "")
        & (F.size(fields) >= 3)
        & ~(field(fields, 0) == HEADER_ID)
        & ~has_year(field(fields, DATE))
    )


def bad_date_rows(lines: DataFrame) -> DataFrame:
    """Every line with a bad date: file_name, line_no and date_text, field 2 as split."""
    date_text = field(legacy_fields(strip_text("value")), DATE)
    return lines.where(is_bad_date_line()).select("file_name", "line_no", date_text.alias("date_text"))


# Jobs over the incident_lines table -------------------------------------------------------------


def type_report_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Incidents per lower-cased primary type (field 5), header lines counted.

    With output, writes sorted key<TAB>total lines to that new folder and
    fails if it already exists.
    """
    report = legacy_report(incident_lines(spark, source), "type")
    if output:
        write_report(report, output)
    return report


def location_report_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Incidents per lower-cased location description (field 7).

    Quotes are ignored, so a quoted comma cuts or shifts the key, as in the
    legacy job. With output, writes sorted lines to that new folder.
    """
    report = legacy_report(incident_lines(spark, source), "location")
    if output:
        write_report(report, output)
    return report


def without_bad_dates(lines: DataFrame) -> DataFrame:
    """The lines unchanged; reading them fails at the first line with a bad date."""
    failure = F.raise_error(F.concat(F.lit("no year in the date of this line: "), "value")).cast("boolean")
    return lines.where(F.when(is_bad_date_line(), failure).otherwise(True))


def year_report_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    bad_dates: str | None = None,
    on_bad_date: str = "keep_aside",
) -> DataFrame:
    """Incidents per year text of the date field (field 2); header lines skipped.

    A date without three '/' parts made the legacy job abort; here the line
    is kept aside instead, unless on_bad_date is "error". With output, writes the sorted report there and
    the bad-date lines (file_name, line_no, date_text) as Parquet to
    bad_dates, by default a sibling folder named OUTPUT.bad_dates.
    """
    if on_bad_date not in ("keep_aside", "error"):
        raise ValueError(f"on_bad_date is 'keep_aside' or 'error', not {on_bad_date!r}")
    lines = incident_lines(spark, source)
    if on_bad_date == "error":
        lines = without_bad_dates(lines)
    report = legacy_report(lines, "year")
    if output:
        write_report(report, output)
        rejects = bad_dates or f"{output.rstrip('/')}.bad_dates"
        bad_date_rows(lines).write.mode("errorifexists").parquet(rejects)
    return report


def arrest_report_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Lines labelled Arrested or Not Arrested from field 8.

    With output, publishes the report as a new committed version under that
    folder (creating it), so a rerun replaces the earlier report and readers
    never see a partial one.
    """
    report = legacy_report(incident_lines(spark, source), "arrest")
    if output:
        replace_report(report, output)
    return report


def all_reports_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """report, key, total of the four legacy reports from one reading of the lines.

    With output, writes each report to its own folder, OUTPUT/report=NAME,
    as sorted key<TAB>total lines; the aggregated result is kept on disk so
    the input is not read again for the write.
    """
    reports = legacy_reports(incident_lines(spark, source))
    if output:
        reports = reports.persist(StorageLevel.DISK_ONLY)
        write_reports(reports, output)
    return reports


def line_audit_job(spark: SparkSession, source: str) -> DataFrame:
    """Per legacy report, every line accounted for.

    lines_read = blank_lines + short_records + header_rows + bad_dates +
    blank_keys + counted, and groups is the number of report keys.
    """
    return legacy_line_audit(incident_lines(spark, source))


def bad_date_lines(spark: SparkSession, source: str) -> DataFrame:
    """Positions whose line has a date the legacy year rule cannot read.

    Where a file landed more than once and copies of a position differ, the
    copy with the latest landed_at, then the greatest value, decides.
    """
    chosen = latest_copy_where(incident_lines(spark, source), is_bad_date_line())
    return bad_date_rows(chosen)


def year_report_strict(spark: SparkSession, source: str) -> DataFrame:
    """file_name, passed, line_no, date_text: whether a year report that stops at bad dates would finish each file, and where not.

    line_no and date_text are those of the file's first bad date, null if it
    has none. year_report_job with on_bad_date="error" is such a report.
    """
    files = incident_lines(spark, source).select("file_name", F.lit(None).cast("struct<line_no:bigint,date_text:string>").alias("bad"))
    bad = bad_date_lines(spark, source).select("file_name", F.struct("line_no", "date_text").alias("bad"))
    first = files.unionByName(bad).groupBy("file_name").agg(F.min("bad").alias("bad"))
    return first.select("file_name", F.col("bad").isNull().alias("passed"), "bad.line_no", "bad.date_text")


def legacy_fields_extract(spark: SparkSession, source: str) -> DataFrame:
    """The first twelve comma-split fields of every non-blank line of at least twelve fields."""
    view = legacy_view(incident_lines(spark, source)).where(F.size("fields") >= LEGACY_WIDTH)
    positions = {name: i for i, name in enumerate(INCIDENT_FIELDS[:LEGACY_WIDTH])}
    return select_fields(view, positions, keep=("file_name", "line_no"))


def first_landed_lines(lines: DataFrame, n: int = SAMPLE_LINES) -> DataFrame:
    """The first n lines in order of landed_at, file_name, line_no, then value.

    A plain top-n over all lines would merge n rows from every task in one
    task. Instead the lines are counted per landed_at first (one row per
    landing, aggregated partially), the earliest landings holding n lines
    give a cutoff time, and only lines landed by then are ranked. The cutoff
    filter is pushed into the scan.
    """
    per_landing = count_by(lines.select("landed_at"), "landed_at", name="n")
    earliest = per_landing.orderBy("landed_at").limit(n)
    running = earliest.withColumn("upto", F.sum("n").over(Window.orderBy("landed_at")))
    cutoff = running.where(F.col("upto") - F.col("n") < n).agg(F.max("landed_at")).scalar()
    head = lines.where(F.col("landed_at") <= cutoff)
    return head.orderBy("landed_at", "file_name", "line_no", "value").limit(n)


def sample_type_report(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The legacy by-type report over a fixed sample: the first 10,001 landed lines.

    Lines are ordered by landed_at, file_name, line_no, then value. With
    output, the sample report goes to its own new folder.
    """
    sample = first_landed_lines(incident_lines(spark, source))
    report = legacy_report(sample, "type")
    if output:
        write_report(report, output)
    return report


def _as_utc(since: str | datetime) -> datetime:
    if isinstance(since, datetime):
        moment = since
    else:
        moment = datetime.fromisoformat(since)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment


def type_report_since(
    spark: SparkSession, source: str, since: str | datetime = DEFAULT_SINCE, output: str | None = None
) -> DataFrame:
    """The legacy by-type report over lines landed at or after a UTC cutoff.

    The cutoff filter is pushed into the Parquet scan. Added key-wise to the
    same report over earlier lines, it gives the full report. With output,
    the partial report goes to its own new folder for a later merge.
    """
    lines = incident_lines(spark, source).where(F.col("landed_at") >= F.lit(_as_utc(since)))
    report = legacy_report(lines, "type")
    if output:
        write_report(report, output)
    return report
