"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles. Under each permutation both
the smallest and the largest hash are kept, so a signature needs half as many
permutations as it has values. The values are cut into bands; documents that
agree on all values of a band meet in a bucket, and links are confirmed there
on the full sets.

Scale: documents with the same set are one candidate, however many copies
there are. Buckets with the same members are checked once. A bucket gives a
spanning forest of its links, not its pairs, and a large bucket is dealt out
in blocks of bounded size, each pair of blocks to a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import find_words, mixed, row_slices, run_hashes
from blotter.operators.components import connected_components, materialized

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
#: 20 bands of 5 values: two documents that share 85 % miss each other with a chance of 8 in a million, at 80 % with 4 in 10,000.
BANDS, BAND_VALUES = 20, 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: Shingles that a task holds of one bucket for each of two blocks, about.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, repeats included, and the bounds of each text in them.

    A text of fewer words than a shingle has one, its whole sequence; a text without words has none.
    """
    words = find_words(texts, fold_case=True)
    runs = run_hashes(words.hashes, SHINGLE_WORDS)
    counts = words.counts()
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(bounds[-1]) + np.repeat(words.text_starts[:-1] - bounds[:-1], sizes)
    short = np.repeat(counts < SHINGLE_WORDS, sizes)
    hashes = np.empty(len(at), dtype=np.uint64)
    hashes[~short] = runs[at[~short]]
    few = [int(i) for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))]
    hashes[short] = [run_hashes(words.hashes[words.text_starts[i] : words.text_starts[i + 1]], int(counts[i]))[0] for i in few]
    return hashes, bounds


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for rows in row_slices(batch):
            hashes, bounds = shingle_sets(rows.column("text"))
            full = np.flatnonzero(np.diff(bounds))
            values = np.zeros((2 * PERMUTATIONS, rows.num_rows), dtype=np.uint64)
            for k in range(PERMUTATIONS if len(full) else 0):
                permuted = hashes * factors[k]
                values[2 * k, full] = np.minimum.reduceat(permuted, bounds[full])
                values[2 * k + 1, full] = np.maximum.reduceat(permuted, bounds[full])
            keys = np.zeros((BANDS, rows.num_rows), dtype=np.uint64)
            for band in range(BANDS):
                key = np.full(rows.num_rows, band + 1, dtype=np.uint64)
                for value in values[band::BANDS]:
                    key = mixed(key ^ value)
                keys[band] = key
            sizes, first, second = (np.zeros(rows.num_rows, dtype=t) for t in (np.int64, np.uint64, np.uint64))
            for i in full:
                distinct = np.unique(hashes[bounds[i] : bounds[i + 1]])
                sizes[i], first[i], second[i] = len(distinct), distinct.sum(), mixed(distinct).sum()
            flat = pa.array(keys.T.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(sizes),
                    pa.array(first.view(np.int64)),
                    pa.array(second.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * BANDS), flat),
                ],
                ["doc_id", "n_shingles", "seal1", "seal2", "bands"],
            )


def linked_forest(ids: np.ndarray, sets: list[np.ndarray], similar_percent: int = SIMILAR_PERCENT) -> list[tuple[int, int]]:
    """Pairs of ids that join every two similar sets through a chain of similar ones.

    Two sets are similar if they have similar_percent of their union in common.
    Each set is held against all others at once through the shingles they
    share. Sets of small families go first; once all that is left belongs to
    one family, every pair between families has been seen.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    owners = np.repeat(np.arange(len(sets)), sizes)[order]
    joined = np.concatenate(sets)[order]
    new = np.concatenate(([True], joined[1:] != joined[:-1]))
    heads = np.append(np.flatnonzero(new), len(joined))
    shingle = np.empty(len(joined), dtype=np.int64)
    shingle[order] = np.cumsum(new) - 1
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    family = np.arange(len(sets))
    waiting = np.ones(len(sets), dtype=bool)
    links = []
    while len(np.unique(family[waiting])) > 1:
        members = np.bincount(family, minlength=len(sets))
        at = int(np.flatnonzero(waiting)[np.argmin(members[family[waiting]])])
        waiting[at] = False
        own = shingle[bounds[at] : bounds[at + 1]]
        lengths = heads[own + 1] - heads[own]
        places = np.arange(lengths.sum()) + np.repeat(heads[own] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        common = np.bincount(owners[places], minlength=len(sets))
        similar = np.flatnonzero(100 * common >= similar_percent * (sizes + sizes[at] - common))
        for other in similar:
            if family[other] != family[at]:
                links.append((int(ids[at]), int(ids[other])))
                family[family == family[other]] = family[at]
    return links


def _bucket_links(rows: pd.DataFrame, similar_percent: int) -> pd.DataFrame:
    rows = rows.drop_duplicates(["doc_id", "text"])
    hashes, bounds = shingle_sets(pa.array(rows["text"], type=pa.large_string()))
    sets = [np.unique(hashes[bounds[i] : bounds[i + 1]]) for i in range(len(rows))]
    return pd.DataFrame(linked_forest(rows["doc_id"].to_numpy(), sets, similar_percent), columns=["src", "dst"], dtype="int64")


def near_duplicates(docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for a table with a whole-number doc_id and text.

    Documents are linked from similar_percent of their shingles in common; below 80 the bands miss more and more links.
    component_id is the smallest doc_id that links reach. Null and empty texts
    have no shingles and stand alone. Rows that repeat a doc_id count as one
    document. A row without doc_id stands alone and is kept, with a null
    component_id. An empty table gives no rows; other columns take no part.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, seal1 long, seal2 long, bands array<long>"
    signed = materialized(texts.mapInArrow(_signatures, schema))
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["n_shingles", "seal1", "seal2"]
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    members = materialized(filled.join(classes, same).select("doc_id", "first_id", "n_shingles", "bands"))

    keyed = members.where("doc_id = first_id").select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    seal = [F.sum(F.xxhash64(F.lit(k), "doc_id").cast("decimal(38,0)")).alias(f"members{k}") for k in (1, 2)]
    buckets = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("held"), *seal).where("n > 1")
    checked = buckets.groupBy("n", "members1", "members2").agg(F.min("bucket").alias("bucket"), F.max("held").alias("held"))
    blocks = F.ceil(F.col("held") / BLOCK_SHINGLES)
    places = keyed.join(checked.select("bucket", blocks.alias("blocks")), "bucket")
    places = places.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("bucket", "blocks")).alias("buckets"))
    dealt = texts.join(places, F.col("doc_id") == F.col("id")).select("doc_id", "text", F.explode("buckets").alias("b"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("b.blocks"))
    dealt = dealt.select("doc_id", "text", "b.bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("b.blocks") - 1)).alias("other"))
    dealt = dealt.select("doc_id", "text", "bucket", F.least("own", "other").alias("block1"), F.greatest("own", "other").alias("block2"))
    links = dealt.groupBy("bucket", "block1", "block2").applyInPandas(lambda rows: _bucket_links(rows, similar_percent), "src long, dst long")

    linked = members.where("doc_id = first_id").select(F.col("doc_id").alias("key"))
    families = connected_components(linked, links, ()).withColumnRenamed("key", "first_id")
    grouped = members.select("doc_id", "first_id", "n_shingles").join(families, "first_id").select("doc_id", "n_shingles", F.col("group").alias("component_id"))
    alone = signed.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    result = grouped.unionByName(alone)
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def first_of_each_family(docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller doc_id."""
    dropped = near_duplicates(docs, similar_percent).where("NOT kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left_anti").select("row.*")


def document_families(spark: SparkSession, source: str) -> DataFrame:
    """Per document of the table: the size of its shingle set, its family and whether it is the family's first."""
    return near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
