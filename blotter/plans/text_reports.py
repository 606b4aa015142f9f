"""Reports straight from text: CSV exports, and result files that earlier runs left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import source_counts, sum_by
from blotter.operators.counts import parsed_count_lines
from blotter.plans.legacy_reports import DEFAULT_SINCE, legacy_reports, type_report_since
from blotter.sources.reports import read_report, replace_report, write_reports
from blotter.sources.text_files import INCIDENT_FIELDS, misquoted_lines, read_incidents, read_lines
from blotter.sources.versions import replace_table


def text_export_reports(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """report, key, total: the four legacy reports of a text file, or of all text files in a folder.

    A header line counts as data, except in the year report. With output,
    writes each report's sorted key<TAB>total lines to OUTPUT/report=NAME.
    """
    reports = legacy_reports(read_lines(spark, path))
    if output:
        write_reports(reports, output)
    return reports


def saved_text_reports_merge(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """report, key, total: saved result files merged into one report per kind.

    The kind is the second folder below root, as in ROOT/saved/by_type/run-1/result-0.
    With output, writes each report's sorted key<TAB>total lines to OUTPUT/report=KIND.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(root.rstrip("/")).toUri().getPath()
    depth = len([part for part in place.split("/") if part])
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    path = F.split(F.try_parse_url("_metadata.file_path", F.lit("PATH")), "/+")
    parsed = parsed_count_lines(lines.select(F.get(path, F.lit(depth + 2)).alias("report"), "value"))
    merged = sum_by(parsed.where(F.col("reason").isNull()), ["report", "key"], "n")
    if output:
        write_reports(merged, output)
    return merged


def type_report_merge_since(
    spark: SparkSession, source: str, saved: str, since: str = DEFAULT_SINCE, output: str | None = None
) -> DataFrame:
    """key, saved, fresh, total: a saved by-type report joined with a count of the lines landed since.

    saved: the folder of key<TAB>total lines that covers all earlier landings.
    It is only read, so a rerun adds no landing twice. With output, the
    merged report replaces an earlier one there once it is complete.
    """
    earlier = read_report(spark, saved).select("key", F.col("total").alias("n"), F.lit("saved").alias("source"))
    fresh = type_report_since(spark, source, since).select("key", F.col("total").alias("n"), F.lit("fresh").alias("source"))
    report = source_counts(earlier.unionByName(fresh), "key", "source", "n", {"saved": "saved", "fresh": "fresh"})
    if output:
        replace_report(report, output)
    return report


def text_export_load(
    spark: SparkSession, path: str, output: str | None = None, quoted: bool = True, header: bool = True, misquoted: str | None = None
) -> DataFrame:
    """The 21 named text fields of every record in a text file, or in all text files of a folder.

    By default quotes are honoured and header lines dropped. quoted=False
    splits at every comma and header=False keeps header lines, as the old jobs
    did. With output, writes the table there in place of an earlier one, and
    the lines with misplaced quotes to misquoted (default OUTPUT.misquoted).
    """
    table = read_incidents(spark, path, quoted, header).select(*INCIDENT_FIELDS)
    if output:
        replace_table(table, output)
        if quoted:
            replace_table(misquoted_lines(spark, path), misquoted or f"{output.rstrip('/')}.misquoted")
    return table
