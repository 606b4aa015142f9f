"""Estimates with stated error bounds, sized for cluster-scale inputs.

Distinct counts use HyperLogLog++ sketches, which merge across tasks, so
the shuffle carries one small sketch per group and task. Quantiles use
Spark's approximate percentile, a mergeable summary with a rank error of
1/accuracy. Hot blocks are counted exactly: a block count is a decomposable
aggregate, so even the busiest block costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv import BLOCK, DATE, PRIMARY_TYPE, field
from blotter.functions.dates import MICROS_PER_DAY, clock_time_utc
from blotter.functions.text import checked_key, trimmed_code
from blotter.operators.aggregates import count_by
from blotter.plans.csv_reports import csv_keyed_lines
from blotter.sources.tables import incident_lines

# Relative standard deviations of the sketches; the stated bounds (5% and
# 3%) are five or more standard deviations away.
TYPE_RSD = 0.01
BLOCK_RSD = 0.005
HOT_SHARE = 0.01
QUANTILE_ACCURACY = 10_000


def _blocks(lines: DataFrame) -> DataFrame:
    keyed = csv_keyed_lines(lines)
    fields = F.col("fields")
    blocks = keyed.where(F.size(fields) >= BLOCK + 1).select(trimmed_code(field(fields, BLOCK)).alias("block"))
    return blocks.where(F.col("block").isNotNull())


def approx_distinct_incidents_by_type(spark: SparkSession, source: str) -> DataFrame:
    """type, incidents_est: estimated distinct ids per lower-cased primary type."""
    keyed = csv_keyed_lines(incident_lines(spark, source))
    fields = F.col("fields")
    rows = keyed.where(F.size(fields) >= PRIMARY_TYPE + 1).select(
        field(fields, 0).alias("id"), checked_key(field(fields, PRIMARY_TYPE)).alias("type")
    )
    rows = rows.where(F.col("type").isNotNull() & (F.col("id") != ""))
    est = F.approx_count_distinct("id", TYPE_RSD).cast("double").alias("incidents_est")
    return rows.groupBy("type").agg(est)


def approx_distinct_blocks(spark: SparkSession, source: str) -> DataFrame:
    """blocks_est, lines: estimated distinct blocks, and the exact lines that had a block."""
    blocks = _blocks(incident_lines(spark, source))
    return blocks.agg(
        F.approx_count_distinct("block", BLOCK_RSD).cast("double").alias("blocks_est"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_hot_blocks(spark: SparkSession, source: str, min_share: float = HOT_SHARE) -> DataFrame:
    """block, share_est for every block holding at least min_share of the lines with a block."""
    counts = count_by(_blocks(incident_lines(spark, source)), "block", name="n")
    total = counts.agg(F.sum("n")).scalar()
    shares = counts.select("block", (F.col("n") / total).cast("double").alias("share_est"))
    return shares.where(F.col("share_est") >= min_share)


def approx_landing_lag_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """p50_days, p90_days, p99_days, lines: delay from incident time to landing, in days.

    Only dates written exactly as MM/DD/YYYY hh:mm:ss AM/PM that name a real
    calendar time are used, read as UTC whatever the session time zone; a
    future date gives a negative lag.
    """
    keyed = csv_keyed_lines(incident_lines(spark, source))
    fields = F.col("fields")
    timed = keyed.where(F.size(fields) >= DATE + 1).select("landed_at", clock_time_utc(field(fields, DATE)).alias("at"))
    timed = timed.where(F.col("at").isNotNull())
    lag = (F.unix_micros("landed_at") - F.unix_micros("at")) / F.lit(MICROS_PER_DAY)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = timed.agg(q.alias("q"), F.count(F.lit(1)).alias("lines"))
    return out.select(
        F.col("q")[0].cast("double").alias("p50_days"),
        F.col("q")[1].cast("double").alias("p90_days"),
        F.col("q")[2].cast("double").alias("p99_days"),
        "lines",
    )
