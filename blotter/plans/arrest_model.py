"""The chance that an incident ends in arrest, learned from labelled incident rows.

Training rows are the current row of each incident (one per id, latest
load), so repeated exports do not weigh an incident more than once. The
features are the lower-cased primary type and location description, the
district code, and the hour and weekday of the incident time, hashed into a
vector of fixed size for a logistic regression, all as Spark ML stages
that fit and score in parallel. Incidents without an arrest value are scored but not learned from. Incidents are split into training and
held-out rows by a hash of their id, so the split is stable across runs
and partitionings; every incident is scored, with its split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import checked_key, incident_time, is_arrested, trimmed_code
from blotter.operators.components import materialized
from blotter.plans.versions import current_rows
from blotter.sources.tables import incident_records

CATEGORIES = ["type", "location", "district", "hour", "weekday"]
HELD_OUT = 0.2
HASHED_FEATURES = 1 << 14


def arrest_features(records: DataFrame) -> DataFrame:
    """id, the categorical features as text ('?' when unknown) and the arrested label."""
    at = incident_time("date")
    rows = records.select(
        "id",
        F.coalesce(checked_key("primary_type"), F.lit("?")).alias("type"),
        F.coalesce(checked_key("location_description"), F.lit("?")).alias("location"),
        F.coalesce(trimmed_code("district"), F.lit("?")).alias("district"),
        F.coalesce(F.hour(at).cast("string"), F.lit("?")).alias("hour"),
        F.coalesce(F.dayofweek(at).cast("string"), F.lit("?")).alias("weekday"),
        is_arrested("arrest").cast("double").alias("label"),
    )
    held_out = (F.abs(F.xxhash64("id")) % 1000) < int(HELD_OUT * 1000)
    return rows.withColumn("split", F.when(F.col("label").isNull(), "unlabelled").when(held_out, "test").otherwise("train"))


def arrest_pipeline() -> Pipeline:
    hasher = FeatureHasher(inputCols=CATEGORIES, outputCol="features", numFeatures=HASHED_FEATURES)
    return Pipeline(stages=[hasher, LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])


def score_arrests(features: DataFrame) -> DataFrame:
    """Fit on labelled rows of the training split and score every row: id, features, arrested, split, probability."""
    features = materialized(features)
    fitted = arrest_pipeline().fit(features.where(F.col("split") == "train"))
    scored = fitted.transform(features)
    return scored.select(
        "id", *CATEGORIES,
        (F.col("label") == 1.0).alias("arrested"),
        "split",
        vector_to_array("probability")[1].alias("probability"),
    )


def arrest_likelihood_model(spark: SparkSession, source: str) -> DataFrame:
    """Every current incident scored with its learned chance of arrest."""
    return score_arrests(arrest_features(current_rows(incident_records(spark, source))))
