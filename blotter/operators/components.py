"""Connected components of an undirected graph held as DataFrames.

Edges are redrawn in two alternating steps that keep every component
connected: each vertex hands its larger neighbours to the smallest vertex it
knows, then does the same with its smaller ones. Every component ends as a
star around its smallest vertex. The number of steps grows with the
logarithm of the longest chain, and no step makes more edges than it got.
Steps stop when one changes nothing, however many that takes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import checkpoint_dir


def materialized(df: DataFrame) -> DataFrame:
    """df computed once: written as a table below the session's checkpoint folder, or persisted if it has none.

    The table survives lost executors, as a checkpoint does, and takes less room.
    """
    folder = checkpoint_dir(df.sparkSession)
    if folder:
        path = f"{folder}/materialized/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    df = df.persist()
    df.count()
    return df


def _handed_over(pairs: DataFrame, keys: list[str], larger: bool) -> DataFrame:
    """(src, dst) pairs after every src has handed its neighbours dst to the smallest of them.

    larger: only neighbours above src are handed over; otherwise src, which
    lies above all of its neighbours, goes along.
    """
    smallest = pairs.groupBy(*keys, "src").agg(F.min("dst").alias("least")).withColumn("least", F.least("src", "least"))
    met = pairs.join(smallest, [*keys, "src"])
    if larger:
        moved = met.where(F.col("dst") > F.col("src")).select(*keys, F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        moved = met.where(F.col("dst") != F.col("least")).select(*keys, F.col("dst").alias("src"), F.col("least").alias("dst"))
        moved = moved.unionByName(smallest.select(*keys, "src", F.col("least").alias("dst")))
    return moved.distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, part: str | Sequence[str] = "report") -> DataFrame:
    """part columns, key, group: each vertex with the smallest key of its component.

    vertices: part, key; edges: part, src, dst, of any type that has an
    order. Components never cross parts; an empty sequence of parts makes it
    one graph.
    """
    keys = [part] if isinstance(part, str) else list(part)
    downward = edges.where(F.col("src") != F.col("dst")).select(
        *keys, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    stars = materialized(downward.distinct())
    seal = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*keys, "src", "dst").cast("decimal(38,0)")))
    before = stars.agg(seal.alias("seal")).first()["seal"]
    while before[0]:
        both = stars.unionByName(stars.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
        stars = materialized(_handed_over(_handed_over(both, keys, larger=True), keys, larger=False))
        now = stars.agg(seal.alias("seal")).first()["seal"]
        if now == before:
            break
        before = now
    centres = stars.withColumnRenamed("src", "key").withColumnRenamed("dst", "group")
    joined = vertices.select(*keys, "key").distinct().join(centres, [*keys, "key"], "left")
    return joined.select(*keys, "key", F.coalesce("group", "key").alias("group"))
