"""Grouped counts, sums, side-by-side label counts and rankings.

Every aggregate here is decomposable, so Spark computes a partial result in
each task before the shuffle: a key that holds a large share of the rows
(such as the busiest block) costs one row per task, not one per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import col


def count_by(df: DataFrame, *keys: str | Column, name: str = "total") -> DataFrame:
    """Rows per key; empty input gives no rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def exact_sum(n: str | Column) -> Column:
    """The sum of a 64-bit column, wide enough that no partial sum overflows; cast the final total to long."""
    return F.sum(col(n).cast("decimal(38,0)"))


def sum_by(df: DataFrame, keys: Sequence[str | Column], n: str | Column, name: str = "total") -> DataFrame:
    """Sum of an integer column per key. Zero and negative totals are kept."""
    return df.groupBy(*keys).agg(exact_sum(n).cast("long").alias(name))


def flag_counts(
    df: DataFrame,
    keys: Sequence[str | Column],
    flag: Column,
    yes: str = "arrested",
    no: str = "not_arrested",
) -> DataFrame:
    """Per key, rows where a flag holds and where it does not, and their total."""
    return df.groupBy(*keys).agg(
        F.count_if(flag).alias(yes),
        F.count_if(~flag).alias(no),
        F.count(F.lit(1)).alias("total"),
    )


def source_counts(df: DataFrame, key: str, source: str, n: str, sources: dict[str, str], total: str = "total") -> DataFrame:
    """Per key, the sum of n from each named source side by side, and their total.

    sources maps a value of the source column to its output column. Tagging
    rows and aggregating once replaces a full outer join of two reports.
    """
    aggs = [
        F.coalesce(exact_sum(F.when(F.col(source) == tag, F.col(n))), F.lit(0)).cast("long").alias(out)
        for tag, out in sources.items()
    ]
    out = df.groupBy(key).agg(*aggs)
    return out.withColumn(total, sum((F.col(c) for c in sources.values()), F.lit(0)).cast("long"))


def top_ranked(df: DataFrame, n: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first n rows in an order, numbered 1 to n without gaps.

    The limit runs as a per-task top-n followed by a merge of at most n rows
    per task, so no task ever sees the whole input.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
