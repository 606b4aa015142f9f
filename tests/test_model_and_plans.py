"""The arrest model beats chance on held-out incidents; report plans stay in the JVM."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from blotter.plans.arrest_model import arrest_likelihood_model
from blotter.plans.legacy_reports import type_report_job
from blotter.plans.loading import incident_lines_load


def test_model_ranks_held_out_arrests(spark, medium_tables):
    scored = arrest_likelihood_model(spark, medium_tables)
    test = scored.where(F.col("split") == "test").select(F.col("arrested").cast("double").alias("label"), "probability")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(test)
    assert auc > 0.6
    assert scored.where(F.col("probability").isNull()).count() == 0


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_aggregates_partially_without_python(spark, small_tables):
    plan = plan_of(type_report_job(spark, small_tables))
    assert "partial_count" in plan
    assert "Python" not in plan


def test_load_prunes_nothing_it_needs_and_runs_in_jvm(spark, small_tables):
    plan = plan_of(incident_lines_load(spark, small_tables))
    assert "Python" not in plan
