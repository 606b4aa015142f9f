"""Distinct incidents of any period, from one stored summary per landing day.

A summary is a sketch of the day's incident ids, a few kilobytes whatever the
day's size. Sketches of several days merge into that of all their incidents,
each counted once, so a question about any period reads no landed lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import utc_day
from blotter.operators.components import materialized
from blotter.operators.lines import csv_view, field
from blotter.sources.tables import incident_lines
from blotter.sources.versions import table_if_written

#: Logarithm of a sketch's registers: a standard error of 0.8 %, a sixth of the stated bound of 5 %.
REGISTERS = 14
PERIOD_DAYS = (1, 7, 28, 366)


def daily_summaries(lines: DataFrame) -> DataFrame:
    """day, ids: a sketch of the incident ids that landed on each day; days without an id have an empty one.

    Lines count as the CSV load reads them: no blank, header, malformed or short ones, and no empty ids.
    """
    view = csv_view(lines)
    loaded = F.col("status").isNull() & (field("fields", 0) != "")
    rows = view.select(utc_day("landed_at").alias("day"), F.when(loaded, field("fields", 0)).alias("id"))
    return rows.groupBy("day").agg(F.hll_sketch_agg("id", REGISTERS).alias("ids"))


def add_summaries(lines: DataFrame, path: str) -> DataFrame:
    """Write the summaries of all landing days that the table at path lacks, and return the whole table.

    Days already there are neither summarised again nor touched.
    """
    have = table_if_written(lines.sparkSession, path)
    if have is not None:
        lines = lines.withColumn("landing_day", utc_day("landed_at")).join(have.select(F.col("day").alias("landing_day")), "landing_day", "left_anti")
    daily_summaries(lines).write.mode("append").parquet(path)
    return lines.sparkSession.read.parquet(path)


def _estimate(ids: Column) -> Column:
    return F.hll_sketch_estimate(ids).cast("double")


def distinct_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """incidents_est: the distinct incidents that landed from the first to the last day, both included; null without a day."""
    return summaries.where(F.col("day").between(first, last)).agg(_estimate(F.hll_union_agg("ids")).alias("incidents_est"))


def _merged(summaries: DataFrame, later: int) -> DataFrame:
    """Each day's sketch merged with that of the day `later` days before; days reach beyond the last one."""
    both = F.explode(F.array(F.col("day"), F.date_add("day", later))).alias("day")
    return summaries.select(both, "ids").groupBy("day").agg(F.hll_union_agg("ids").alias("ids"))


def periods_ending(summaries: DataFrame, days: int) -> DataFrame:
    """day, ids: the sketch of the period of so many days that ends with each day.

    Periods double: two neighbouring ones make one of twice the length. The
    last step joins two that overlap, which is no harm to distinct counts.
    """
    span = 1
    while 2 * span <= days:
        summaries, span = _merged(summaries, span), 2 * span
    return _merged(summaries, days - span) if span < days else summaries


def distinct_incidents_by_period(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """last_day, days, incidents_est: estimated distinct incidents of the 1, 7, 28 and 366 days up to each landing day.

    With output, the summaries are kept there, and only new landing days are added.
    """
    lines = incident_lines(spark, source)
    summaries = add_summaries(lines, output) if output else materialized(daily_summaries(lines))
    landed = summaries.select("day")
    periods = [periods_ending(summaries, n).join(landed, "day").select(F.col("day").alias("last_day"), F.lit(n).alias("days"), _estimate(F.col("ids")).alias("incidents_est")) for n in PERIOD_DAYS]
    return periods[0].unionByName(periods[1]).unionByName(periods[2]).unionByName(periods[3])
