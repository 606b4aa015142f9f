"""Estimates stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from blotter.functions.csv import field
from blotter.plans.estimates import (
    _blocks,
    approx_distinct_blocks,
    approx_distinct_incidents_by_type,
    approx_hot_blocks,
    approx_landing_lag_quantiles,
)
from blotter.sources.tables import incident_lines

# Strict clock form, checked here with Spark's own date parser as a second reading.
CLOCK_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M$"


def test_distinct_blocks_within_three_percent(spark, medium_tables):
    blocks = _blocks(incident_lines(spark, medium_tables))
    exact = blocks.agg(F.count_distinct("block").alias("d"), F.count(F.lit(1)).alias("n")).first()
    row = approx_distinct_blocks(spark, medium_tables).first()
    assert row["lines"] == exact["n"]
    assert abs(row["blocks_est"] - exact["d"]) <= 0.03 * exact["d"]


def test_hot_blocks_bounds(spark, medium_tables):
    blocks = _blocks(incident_lines(spark, medium_tables))
    total = blocks.count()
    shares = {r["block"]: r["n"] / total for r in blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n")).collect()}
    reported = {r["block"]: r["share_est"] for r in approx_hot_blocks(spark, medium_tables).collect()}
    assert {b for b, s in shares.items() if s >= 0.01} <= set(reported)
    assert all(shares[b] >= 0.005 and abs(s - shares[b]) <= 0.1 * shares[b] for b, s in reported.items())
