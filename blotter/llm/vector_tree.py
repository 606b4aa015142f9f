"""Nearest vectors through a hierarchical k-means tree.

The tree is fitted on a bounded sample, but every vector is filed under a
leaf. A query walks the tree best-bin-first: a priority queue always opens
the node whose centre is nearest. How many leaves a query visits is
calibrated: some queries are answered by brute force over all vectors, and
visits widen until the tree would have found the wanted share of those
neighbours. Distances are exact, on the original vectors in double precision.

Neighbouring leaves share a block, and a query goes once to each block that
holds leaves it visits. Blocks have a bounded size: a very full leaf is
split over several, and so are the queries of a popular block. The sample
tells each query how near its neighbours must be at most, so blocks return
little else than the neighbours themselves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.components import materialized

#: Vectors that the tree is fitted on, about, and of these the most in one leaf. A tenth of any table stays outside.
SAMPLE_VECTORS, SAMPLE_SHARE, LEAF_SAMPLE = 40_000, 0.9, 60
BRANCHES = 8
#: Queries answered by brute force, about, and the share of their neighbours that leaf visits must reach.
CALIBRATION_QUERIES, WANTED_RECALL = 200, 0.97
#: Vectors and queries of a block that one task holds at a time, about, and the queries compared at once.
BLOCK_VECTORS, BLOCK_QUERIES, QUERIES_AT_ONCE = 1 << 16, 1 << 14, 128


@dataclass
class Tree:
    """children[node] are its nodes, empty for a leaf; centres[node] is its mean vector."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches through the nearest centre on every level."""
        found = np.zeros(len(vectors), dtype=np.int64)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not self.children[node]:
                found[rows] = node
                continue
            below = np.array(self.children[node])
            nearest = _squares(vectors[rows], self.centres[below]).argmin(axis=1)
            open_nodes += [(int(child), rows[nearest == k]) for k, child in enumerate(below) if (nearest == k).any()]
        return found

    def leaves_by_nearness(self, nearness: list[float]) -> Iterator[int]:
        """All leaves, best bin first, for a query with these distances to the centres."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (nearness[child], child))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of a and b, less a number that is the same for all b."""
    return (b**2).sum(axis=1) - 2 * a @ b.T


def fit_tree(sample: np.ndarray, seed: int = 7) -> Tree:
    """A tree of means over the sample; a node of equal vectors is a leaf whatever its size."""
    random = np.random.default_rng(seed)
    centres, children, waiting = [sample.mean(axis=0)], [[]], [(0, sample)]
    while waiting:
        node, rows = waiting.pop()
        distinct = np.unique(rows, axis=0) if len(rows) > LEAF_SAMPLE else rows[:1]
        if len(distinct) == 1:
            continue
        means = random.permutation(distinct)[:BRANCHES]
        for _ in range(8):
            nearest = _squares(rows, means).argmin(axis=1)
            means = np.array([rows[nearest == k].mean(axis=0) if (nearest == k).any() else m for k, m in enumerate(means)])
        nearest = _squares(rows, means).argmin(axis=1)
        parts = [(means[k], rows[nearest == k]) for k in range(len(means)) if (nearest == k).any()]
        if len(parts) == 1:
            continue
        for mean, part in parts:
            children[node].append(len(centres))
            waiting.append((len(centres), part))
            centres.append(mean)
            children.append([])
    return Tree(np.array(centres), children)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column of equally long lists as rows."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = whole.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _first_rows(ids: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Places of the rows in order of their id, a repeated row once."""
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) == len(ids):
        return order
    return np.array(list({(ids[i], matrix[i].tobytes()): i for i in order[::-1]}.values())[::-1])


def _nearest(
    queries: np.ndarray, own: np.ndarray, limits: np.ndarray, matrix: np.ndarray, ids: np.ndarray, k: int, seen: list[np.ndarray] | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Place of a query, places of its k nearest rows within its limit, and their distances; ties to the smaller id.

    matrix and ids are in order of id; seen are the rows open to each query
    (all if not given). Matrix products choose who may be among the nearest,
    with room for their rounding; the distances themselves are exact.
    """
    longest = (matrix**2).sum(axis=1).max(initial=0.0)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[start : start + QUERIES_AT_ONCE]
        for n, squares in enumerate(_squares(some, matrix), start):
            squares[ids == own[n]] = np.inf
            if seen is not None:
                squares[~seen[n]] = np.inf
            length = (queries[n] ** 2).sum()
            room = 1e-9 * (length + longest)
            least = np.partition(squares, k - 1)[k - 1] if len(squares) > k else np.inf
            near = np.flatnonzero(~(squares > min(least, limits[n] ** 2 - length) + room) & (squares != np.inf))
            score = np.sqrt(((matrix[near] - queries[n]) ** 2).sum(axis=1))
            best = np.argsort(score, kind="stable")[:k]
            best = best[score[best] < np.inf]
            yield n, near[best], score[best]


FOUND = "query_id long, vec_id long, score double"
#: A query at one block: its vector, how far its neighbours lie at most, and the leaves it visits there.
VISITED = "query_id long, query array<double>, most double, block long, leaves array<long>"
VISITS = pa.schema(
    [
        ("query_id", pa.int64()),
        ("query", pa.list_(pa.float64())),
        ("most", pa.float64()),
        ("block", pa.int64()),
        ("leaves", pa.list_(pa.int64())),
    ]
)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(tree: Tree, filed: DataFrame, some: pa.Table, k: int) -> int:
    """The fewest leaf visits that find the wanted share of the true neighbours of some queries; without any, all leaves."""
    own, queries = some["vec_id"].to_numpy(), _matrix(some["vector"])
    if not len(own):
        return len(tree.children)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix, leaves = batch["vec_id"].to_numpy(), _matrix(batch["vector"]), batch["leaf"].to_numpy()
            rows = _first_rows(ids, matrix)
            ids, matrix, leaves = ids[rows], matrix[rows], leaves[rows]
            for n, near, score in _nearest(queries, own, np.full(len(own), np.inf), matrix, ids, k):
                yield pa.RecordBatch.from_pydict({"query_id": np.full(len(near), own[n]), "vec_id": ids[near], "score": score, "leaf": leaves[near]})

    near = filed.mapInArrow(per_batch, FOUND + ", leaf long")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    true = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "leaf").collect()
    places = {
        q: {leaf: n for n, leaf in enumerate(tree.leaves_by_nearness(nearness.tolist()), 1)}
        for q, nearness in zip(own.tolist(), _squares(queries, tree.centres), strict=True)
    }
    needed = sorted(places[r["query_id"]][r["leaf"]] for r in true)
    return needed[int(np.ceil(WANTED_RECALL * len(needed))) - 1] if needed else len(tree.children)


def _blocks(tree: Tree, held: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The first block of each leaf that holds vectors and how many blocks it is split over; neighbours share blocks."""
    found, block, filled, waiting = {}, 0, 0, [0]
    while waiting:
        node = waiting.pop()
        waiting += tree.children[node]
        if node not in held:
            continue
        if filled and filled + held[node] > BLOCK_VECTORS:
            block, filled = block + 1, 0
        parts = -(-held[node] // BLOCK_VECTORS)
        found[node] = (block, parts)
        filled += held[node]
        if parts > 1:
            block, filled = block + parts, 0
    return found


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest other rows of each row for which the SQL condition holds.

    vectors: vec_id (whole number), embedding (array of numbers). Rows without
    a vec_id and vectors that are null, zero, hold a null or non-finite value,
    or have another length than most take no part. A query that finds fewer than k vectors
    in its leaves visits more, up to all. A repeated row counts once. An empty table gives no rows.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    clean = vectors.where(sound & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector"))
    sizes = clean.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.where(F.size("vector") == sizes["length"])
    chance = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = clean.where(chance < min(SAMPLE_VECTORS / sizes["count"], SAMPLE_SHARE)).toArrow().sort_by("vec_id")
    if not sample.num_rows:
        sample = clean.limit(1).toArrow()
    sample_ids, sampled = sample["vec_id"].to_numpy(), _matrix(sample["vector"])
    tree = fit_tree(sampled)
    sample_leaves = tree.leaf_of(sampled)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = pa.array(tree.leaf_of(_matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], ["vec_id", "vector", "leaf"])

    filed = materialized(clean.mapInArrow(file, "vec_id long, vector array<double>, leaf long"))
    outside = chance >= max(1 - CALIBRATION_QUERIES / sizes["count"], SAMPLE_SHARE)
    visits = _calibrated_visits(tree, filed, clean.where(outside).toArrow(), k)
    held = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row per leaf of the bounded tree
    blocks = _blocks(tree, held)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            queries = _matrix(batch["vector"])
            own = batch["vec_id"].to_pylist()
            opened, seen = [], []
            for nearness in _squares(queries, tree.centres).tolist() if own else ():
                met, leaves = 0, []
                for n, leaf in enumerate(tree.leaves_by_nearness(nearness), 1):
                    leaves.append(leaf)
                    met += held.get(leaf, 0)
                    if n >= visits and met > k:
                        break
                opened.append(leaves)
                seen.append(np.isin(sample_leaves, leaves))
            known = _nearest(queries, np.array(own), np.full(len(own), np.inf), sampled, sample_ids, k, seen)
            for n, near, score in known:
                limit = float(score[-1]) if len(np.unique(sample_ids[near])) == k else float("inf")
                by_block: dict[int, list[int]] = {}
                for leaf in opened[n]:
                    first, parts = blocks.get(leaf, (0, 0))
                    for block in range(first, first + parts):
                        by_block.setdefault(block, []).append(leaf)
                rows += [{"query_id": own[n], "query": queries[n], "most": limit, "block": b, "leaves": at} for b, at in by_block.items()]
            yield pa.RecordBatch.from_pylist(rows, VISITS)

    visited = materialized(filed.where(is_query).select("vec_id", "vector").mapInArrow(visit, VISITED))
    spark = vectors.sparkSession
    places = spark.createDataFrame([(leaf, first, parts) for leaf, (first, parts) in blocks.items()], "leaf long, first long, parts long")
    placed = filed.join(places, "leaf").withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    shares = visited.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("shares"))
    asked = visited.join(shares, "block").withColumn("share", F.pmod(F.xxhash64("query_id"), F.col("shares"))).drop("shares")
    offered = placed.join(shares, "block").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    offered = offered.select("vec_id", "vector", "leaf", "block", "share")

    def compare(queries: pa.Table, near: pa.Table) -> pa.Table:
        found = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
        if queries.num_rows and near.num_rows:
            ids, matrix, leaves = near["vec_id"].to_numpy(), _matrix(near["vector"]), near["leaf"].to_numpy()
            rows = _first_rows(ids, matrix)
            ids, matrix, leaves = ids[rows], matrix[rows], leaves[rows]
            own, limits = queries["query_id"].to_numpy(), queries["most"].to_numpy()
            wanted = queries["leaves"].to_pylist()
            for start in range(0, len(own), QUERIES_AT_ONCE):
                part = slice(start, start + QUERIES_AT_ONCE)
                seen = [np.isin(leaves, some) for some in wanted[part]]
                for n, best, score in _nearest(_matrix(queries["query"][part]), own[part], limits[part], matrix, ids, k, seen):
                    found["query_id"].append(np.full(len(best), own[start + n]))
                    found["vec_id"].append(ids[best])
                    found["score"].append(score)
        return pa.table({name: np.concatenate(parts) for name, parts in found.items()})

    found = asked.groupBy("block", "share").cogroup(offered.groupBy("block", "share")).applyInArrow(compare, FOUND)
    return _ranked(found.distinct(), k)


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one of the table."""
    return nearest_vectors(spark.read.parquet(f"{source}/embeddings.parquet"), "vec_id % 100 = 0")
