"""Jobs over saved key<TAB>count result files of earlier report runs.

A saved line is valid when, after stripping white space at both ends and
splitting at its first tab, it has a non-empty key (trailing spaces kept)
and a count that is an optional sign and ASCII digits within 64 bits.
Files live under saved/REPORT/run-NNNNNNN/result-NNNNN, so the report kind
and run are path segments 1 and 2.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.counts import path_segment
from blotter.operators.counts import parsed_count_lines
from blotter.operators.aggregates import exact_sum, source_counts, sum_by
from blotter.operators.records import drop_malformed_counts
from blotter.plans.legacy_reports import legacy_outcomes
from blotter.sources.reports import replace_report, write_reports
from blotter.sources.tables import count_lines, incident_lines


def valid_counts(lines: DataFrame) -> DataFrame:
    """file_name, key, n for every valid saved line, repeats repeated."""
    parsed = parsed_count_lines(lines).where(F.col("reason").isNull())
    return drop_malformed_counts(parsed).select("file_name", "key", "n")


def saved_counts_parse(spark: SparkSession, source: str) -> DataFrame:
    """file_name, key, n: the well-formed saved lines."""
    return valid_counts(count_lines(spark, source))


def malformed_count_lines(spark: SparkSession, source: str) -> DataFrame:
    """file_name, value (unstripped), reason: saved lines that cannot be merged.

    Reasons, in test order: blank, no_tab, empty_key, bad_count.
    """
    parsed = parsed_count_lines(count_lines(spark, source))
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "value", "reason")


def saved_counts_merge(spark: SparkSession, source: str) -> DataFrame:
    """key, total: the sum of all valid saved counts per key, over every file."""
    return sum_by(saved_counts_parse(spark, source), ["key"], "n")


def saved_counts_file_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per result file: lines, valid, blank, malformed, distinct keys and total.

    Reduced to (file, key) first, so distinct keys need no separate pass.
    """
    parsed = parsed_count_lines(count_lines(spark, source))
    per_key = parsed.groupBy("file_name", "key", "reason").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("n").alias("total")
    )
    valid = F.col("reason").isNull()
    return per_key.groupBy("file_name").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(valid, F.col("lines"))), F.lit(0)).cast("long").alias("valid"),
        F.coalesce(F.sum(F.when(F.col("reason") == "blank", F.col("lines"))), F.lit(0)).cast("long").alias("blank"),
        F.coalesce(
            F.sum(F.when(F.col("reason").isNotNull() & (F.col("reason") != "blank"), F.col("lines"))), F.lit(0)
        ).cast("long").alias("malformed"),
        F.count_if(valid).alias("keys"),
        F.coalesce(F.sum(F.when(valid, F.col("total"))), F.lit(0)).cast("long").alias("total"),
    )


def saved_reports(lines: DataFrame) -> DataFrame:
    """report, key, total: valid saved counts summed per report kind and key."""
    valid = valid_counts(lines).withColumn("report", path_segment("file_name", 1))
    return sum_by(valid, ["report", "key"], "n")


def saved_counts_merge_job(
    spark: SparkSession, source: str, output: str | None = None, malformed: str | None = None
) -> DataFrame:
    """report, key, total: one merged report per saved report kind.

    With output, writes one sorted key<TAB>total folder per report kind,
    OUTPUT/report=KIND, and keeps the malformed lines with file_name and
    reason aside as Parquet in malformed (default OUTPUT.malformed).
    """
    lines = count_lines(spark, source)
    merged = saved_reports(lines)
    if output:
        parsed = parsed_count_lines(lines).persist(StorageLevel.DISK_ONLY)
        valid = parsed.where(F.col("reason").isNull()).withColumn("report", path_segment("file_name", 1))
        merged = sum_by(valid, ["report", "key"], "n")
        write_reports(merged, output)
        rejects = malformed or f"{output.rstrip('/')}.malformed"
        parsed.where(F.col("reason").isNotNull()).select("file_name", "value", "reason").write.mode(
            "errorifexists"
        ).parquet(rejects)
    return merged


def saved_run_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per report kind and run: result files, lines, valid lines, distinct keys, total."""
    parsed = parsed_count_lines(count_lines(spark, source)).select(
        path_segment("file_name", 1).alias("report"),
        path_segment("file_name", 2).alias("run"),
        "file_name",
        "key",
        "n",
        "reason",
    )
    per_key = parsed.groupBy("report", "run", "file_name", "key", "reason").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("n").alias("total")
    )
    valid = F.col("reason").isNull()
    per_file = per_key.groupBy("report", "run", "file_name").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(valid, F.col("lines"))), F.lit(0)).alias("valid"),
        F.coalesce(F.sum(F.when(valid, F.col("total"))), F.lit(0)).alias("total"),
    )
    keys = per_key.where(valid).select("report", "run", "key").distinct()
    key_counts = keys.groupBy("report", "run").agg(F.count(F.lit(1)).alias("keys"))
    runs = per_file.groupBy("report", "run").agg(
        F.count(F.lit(1)).alias("result_files"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("valid").cast("long").alias("valid"),
        F.sum("total").cast("long").alias("total"),
    )
    out = runs.join(key_counts, ["report", "run"], "left")
    return out.select(
        "report", "run", "result_files", "lines", "valid", F.coalesce("keys", F.lit(0)).alias("keys"), "total"
    )


def type_report_upsert(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """key, saved, fresh, total: a fresh legacy by-type count folded into the saved by-type totals.

    Saved counts and freshly counted lines are tagged and summed in one
    aggregation. With output, the updated report replaces the
    earlier one in that folder only once it is complete.
    """
    saved = valid_counts(count_lines(spark, source)).where(path_segment("file_name", 1) == "by_type")
    saved = saved.select("key", "n", F.lit("saved").alias("source"))
    fresh = legacy_outcomes(incident_lines(spark, source), "type").where(F.col("outcome.status") == "counted")
    fresh = fresh.select(F.col("outcome.key").alias("key"), F.lit(1).cast("long").alias("n"), F.lit("fresh").alias("source"))
    report = source_counts(saved.unionByName(fresh), "key", "source", "n", {"saved": "saved", "fresh": "fresh"})
    if output:
        replace_report(report, output)
    return report


def run_changes(lines: DataFrame) -> DataFrame:
    """saved_run_changes for any saved count lines."""
    valid = valid_counts(lines).select(path_segment("file_name", 1).alias("report"), path_segment("file_name", 2).alias("run"), "key", "n")
    totals = sum_by(valid, ["report", "run", "key"], "n")
    order = Window.partitionBy("report").orderBy("run")
    runs = totals.select("report", "run").distinct()
    runs = runs.withColumn("previous_run", F.lag("run").over(order)).withColumn("next_run", F.lead("run").over(order))
    # Each total is seen twice: in its own run, and as what came before in the next.
    seen = F.array(
        F.struct(F.col("run").alias("run"), F.col("previous_run").alias("previous_run"), F.col("total").alias("total"), F.lit(None).cast("long").alias("earlier")),
        F.struct(F.col("next_run").alias("run"), F.col("run").alias("previous_run"), F.lit(None).cast("long").alias("total"), F.col("total").alias("earlier")),
    )
    both = totals.join(runs, ["report", "run"]).select("report", "key", F.inline(seen)).where("run IS NOT NULL AND previous_run IS NOT NULL")
    compared = both.groupBy("report", "run", "key", "previous_run").agg(F.max("total").alias("total"), F.max("earlier").alias("previous_total"))
    change = F.coalesce("total", F.lit(0)).cast("decimal(20,0)") - F.coalesce("previous_total", F.lit(0))
    return compared.select("report", "run", "key", "previous_run", "total", "previous_total", change.cast("long").alias("change"))


def saved_run_changes(spark: SparkSession, source: str) -> DataFrame:
    """report, run, key, previous_run, total, previous_total, change: each saved run beside the run before it.

    Keys of either run are listed; a total is null where the run has no valid
    line for the key. Runs follow each other by name, and those without a
    valid line are passed over.
    """
    return run_changes(count_lines(spark, source))
