"""Incidents over time: series that recur at one block, and forecasts of each district's weeks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import calendar_day
from blotter.functions.text import fold_case, strip_text
from blotter.plans.versions import current_rows
from blotter.sources.tables import incident_records

#: Incidents of a series follow each other within this many days.
SERIES_GAP_DAYS = 14

FIRST_WEEK, WEEKS = dt.date(2024, 11, 4), 8
#: A forecast is the mean of so many weeks before; which number serves best is learned from earlier weeks.
SPANS = (1, 2, 3, 4, 6, 8, 12, 16, 26)
#: Weeks before the first forecast on which the spans are tried out.
TRIAL_WEEKS = 26


def incident_series(records: DataFrame) -> DataFrame:
    """repeat_incident_series for any rows with block, primary_type and date, one per incident.

    Incidents are counted by block, type and day before they are put in order, so a busy block has one row per day.
    """
    rows = records.select(strip_text("block").alias("block"), fold_case(strip_text("primary_type")).alias("type"), calendar_day("date").alias("day"))
    days = rows.where("block != '' AND type != '' AND day IS NOT NULL").groupBy("block", "type", "day").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("block", "type").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(order)) > SERIES_GAP_DAYS, F.lit(True))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("series", F.sum("begins").over(order))
    series = numbered.groupBy("block", "type", "series").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("incidents")
    )
    return series.where("incidents > 1").drop("series")


def repeat_incident_series(spark: SparkSession, source: str) -> DataFrame:
    """block, type, first_day, last_day, incidents: incidents of one type that recur at a block within two weeks of each other.

    Current rows count, one per incident id; rows without a block, type or readable day don't.
    """
    return incident_series(current_rows(incident_records(spark, source)))


def _monday(day: Column | str) -> Column:
    return F.date_sub(day, F.weekday(day))


def weekly_forecasts(records: DataFrame, first_week: dt.date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """district_week_forecast for any weeks and any rows with district and date, one per incident.

    For each week, every span of SPANS forecasts each district by its mean over
    so many weeks before. The span whose forecasts missed least in all earlier
    weeks since TRIAL_WEEKS before the first one gives the forecast, so no
    incident of the week itself or later plays a part.
    """
    trial = first_week - dt.timedelta(weeks=TRIAL_WEEKS)
    begin, end = trial - dt.timedelta(weeks=max(SPANS)), first_week + dt.timedelta(weeks=weeks - 1)
    rows = records.select("district", _monday(calendar_day("date")).alias("week")).where("district IS NOT NULL AND week IS NOT NULL")
    counts = rows.groupBy("district", "week").agg(F.count(F.lit(1)).alias("n"))
    calendar = F.sequence(F.lit(begin), F.lit(end), F.expr("interval 7 days"))
    every = counts.select("district").distinct().withColumn("week", F.explode(calendar))
    filled = every.join(counts, ["district", "week"], "left").select("district", "week", F.coalesce("n", F.lit(0)).alias("actual"))

    before = Window.partitionBy("district").orderBy("week")
    means = [F.avg("actual").over(before.rowsBetween(-span, -1)).alias(f"mean{span}") for span in SPANS]
    tried = filled.select("*", *means).where(F.col("week") >= F.lit(trial))
    misses = tried.groupBy("week").agg(*[F.sum((F.col(f"mean{s}") - F.col("actual")) ** 2).alias(f"miss{s}") for s in SPANS])
    # One row per week of the trial and the forecasts.
    earlier = Window.partitionBy(F.lit(0)).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    past = misses.select("week", *[F.sum(f"miss{s}").over(earlier).alias(f"miss{s}") for s in SPANS])
    best = F.array_min(F.array(*[F.struct(F.col(f"miss{s}").alias("miss"), F.lit(s).alias("span")) for s in SPANS]))["span"]
    chosen = past.where(F.col("week") >= F.lit(first_week)).select("week", best.alias("span"))
    forecast = reduce(lambda case, s: case.when(F.col("span") == s, F.col(f"mean{s}")), SPANS, F.when(F.lit(False), F.lit(0.0)))
    return tried.join(chosen, "week").select("district", "week", "actual", forecast.alias("forecast"))


def district_week_forecast(spark: SparkSession, source: str) -> DataFrame:
    """district, week, actual, forecast: each district's incidents by week beside what was forecast from the weeks before."""
    return weekly_forecasts(current_rows(incident_records(spark, source)))
