"""Outputs that replace their earlier version, on any Hadoop-compatible file system.

A new version is written completely to a hidden folder beside the output.
Then the earlier output is renamed to a hidden folder and the new one takes
its place, so a plain read of the output folder sees one version. Nothing is
deleted: earlier versions stay under .NAME.replaced-ID until an operator
prunes them. A run that stops half way leaves the earlier output in place,
or, between the two renames, none; a rerun completes it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write df as the only content of the folder at path."""
    spark, run = df.sparkSession, new_run_id()
    place = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())

    def beside(state: str):
        return spark._jvm.org.apache.hadoop.fs.Path(place.getParent(), f".{place.getName()}.{state}-{run}")

    df.write.mode("errorifexists").format(fmt).save(beside("new").toString())
    if files.exists(place) and not files.rename(place, beside("replaced")):
        raise OSError(f"can't move the earlier output at {path}")
    if not files.rename(beside("new"), place):
        raise OSError(f"can't publish the new output at {path}")


def table_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path, or None before its first write."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return spark.read.parquet(path) if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place) else None
