"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. Its documents are then wanted
target / size times each, a number between 0 and 2 that is rarely whole.
Rounding each document alone would let a source drift from its target, so
documents are rounded in pairs: of two documents with fractional copies, one
gives words to the other, in a random direction whose odds keep both
expectations, until one of them needs a whole number of copies. The pair's
words stay exactly the same. The document still fractional meets the next.

The pairs form a reduction tree. Each leaf holds a bounded block of a
source's documents and leaves one document open; open documents meet in
blocks on the next level, until each source has a single one, which is
rounded to the nearer number of copies. A source therefore misses its target
by half a document at most, however many rows it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.words import SPACE_CLASS
from blotter.operators.components import materialized

SOURCE_WEIGHTS = (3, 1, 2)
#: Words of the mix, in percent of all words.
MIX_PERCENT = 150
MAX_COPIES = 2
#: Documents that meet in one block of the reduction tree, about.
BLOCK_DOCUMENTS = 200
SEED = 20240817
_NEARLY = 1e-9


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size, target per source: words shared by weight, capped at MAX_COPIES times the source.

    What a capped source can't take is shared again among the others by
    weight. In order of cap per weight, a source is capped exactly if the
    words left by those before it would lift it above its cap, so one ordered
    pass settles all. The passes run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS]), (F.row_number().over(named) - 1) % len(SOURCE_WEIGHTS))
    weighted = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(MAX_COPIES))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shared = weighted.withColumn("all_words", F.sum("source_size").over(everything) * (MIX_PERCENT / 100)).withColumn(
        "level", (F.col("all_words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(from_here)
    )
    # The first source whose share stays within its cap fixes the words per weight for all after it.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    settled = shared.withColumn("per_weight", F.max(fits).over(everything))
    target = F.when(F.col("per_weight").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("per_weight") * F.col("weight")))
    return settled.select("source", "source_size", target.alias("target"))


def _chance(*ids: Column) -> Column:
    """A number in [0, 1) fixed by the ids."""
    return F.pmod(F.xxhash64(F.lit(SEED), *ids), F.lit(1 << 30)) / float(1 << 30)


def _paired(state: Column, doc: Column) -> Column:
    """The block's state after its open document has met the next one."""
    a, b = state["open"], doc
    # Words that can move from a to b, and from b to a, until one of them is whole.
    to_b = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    to_a = F.least(b["part"] * b["size"], (1 - a["part"]) * a["size"])
    moved = F.when(_chance(a["id"], b["id"]) * (to_a + to_b) < to_a, to_b).otherwise(-to_a)
    new_a = a["part"] - moved / a["size"]
    new_b = b["part"] + moved / b["size"]

    def entry(part: Column, of: Column) -> Column:
        return F.struct(of["id"].alias("id"), of["size"].alias("size"), part.alias("part"))

    def whole(part: Column) -> Column:
        return (part < _NEARLY) | (part > 1 - _NEARLY)

    done = F.when(whole(new_a), entry(F.round(new_a), a)).otherwise(entry(F.round(new_b), b))
    left = F.when(whole(new_a), entry(new_b, b)).otherwise(entry(new_a, a))
    first = a["id"].isNull()
    return F.struct(
        F.when(first, doc).otherwise(left).alias("open"),
        F.when(first, state["done"]).otherwise(F.concat(state["done"], F.array(done))).alias("done"),
    )


def _level(open_docs: DataFrame, blocks: Column) -> DataFrame:
    """source, block, settled documents and the open one of each block; blocks: their number per source."""
    entry = "struct<id:bigint,size:double,part:double>"
    grouped = (
        open_docs.withColumn("block", F.pmod(F.xxhash64(F.lit(SEED), "id"), blocks))
        .groupBy("source", "block")
        .agg(F.sort_array(F.collect_list(F.struct("size", "id", "part")), asc=False).alias("docs"))
    )
    docs = F.transform("docs", lambda d: F.struct(d["id"].alias("id"), d["size"].alias("size"), d["part"].alias("part")))
    start = F.struct(F.lit(None).cast(entry).alias("open"), F.array().cast(f"array<{entry}>").alias("done"))
    return grouped.select("source", "block", F.aggregate(docs, start, _paired).alias("state"))


def rounded_copies(parts: DataFrame) -> DataFrame:
    """source, id, copy (0 or 1) for documents given as source, id, size > 0 and part, a fraction of a copy.

    Rows without a fraction to round are left out. The same rows give the
    same result in every run, whatever their order and partitions.
    """
    open_docs = materialized(parts.where((F.col("part") > _NEARLY) & (F.col("part") < 1 - _NEARLY)))
    settled = []
    while True:
        counts = open_docs.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks"))
        most = counts.agg(F.max("blocks")).first()[0]
        if most is None:
            break
        blocked = open_docs.join(counts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        level = materialized(_level(blocked, F.col("blocks")))
        settled.append(level.select("source", F.explode("state.done").alias("d")).select("source", "d.id", F.col("d.part").cast("int").alias("copy")))
        left = level.select("source", "state.open.*")
        fractional = (F.col("part") > _NEARLY) & (F.col("part") < 1 - _NEARLY)
        if most == 1:
            settled.append(left.select("source", "id", F.round("part").cast("int").alias("copy")))
            break
        settled.append(left.where(~fractional).select("source", "id", F.round("part").cast("int").alias("copy")))
        open_docs = left.where(fractional)
    if not settled:
        return open_docs.select("source", "id", F.lit(0).alias("copy"))
    return reduce(DataFrame.unionByName, settled)


def mixed_copies(docs: DataFrame) -> DataFrame:
    """doc_id, source, size, source_size, target, copies for a table with doc_id, source and text.

    size counts words, 0 for a null or empty text; such documents and those of
    sources without words get no copy. A null source is a source of its own.
    Rows that repeat a doc_id in the same source are rounded alike, as one document of all their words; a row
    with a null doc_id takes no part in the rounding and gets its whole copies only. An empty table gives no rows.
    """
    words = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"[^{SPACE_CLASS}]++"), F.lit(0)))
    sizes = materialized(docs.select("doc_id", "source", words.cast("long").alias("size")))
    targets = source_targets(sizes).withColumnRenamed("source", "of")
    wanted = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = materialized(wanted.withColumn("whole", F.floor(rate + _NEARLY)).withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0))))
    parts = wanted.where("doc_id IS NOT NULL AND size > 0").groupBy("source", F.col("doc_id").alias("id"))
    rounded = rounded_copies(parts.agg(F.sum("size").cast("double").alias("size"), F.max("part").alias("part"))).withColumnRenamed("source", "of")
    joined = wanted.join(rounded, (F.col("doc_id") == F.col("id")) & F.col("source").eqNullSafe(F.col("of")), "left")
    rounded_copy = F.when(F.col("size") > 0, F.coalesce("copy", F.lit(0))).otherwise(0)
    copies = (F.col("whole") + rounded_copy).cast("int")
    return joined.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them: left out, once or twice, each copy a row of its own."""
    taken = mixed_copies(docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_from"))
    # One row per doc_id and source: rows that share both, or have no doc_id, are due equally many copies if they hold words.
    row = docs.select("doc_id", "source", F.struct("*").alias("row")).where(F.col("text").rlike(f"[^{SPACE_CLASS}]"))
    same = F.col("doc_id").eqNullSafe(F.col("taken_id")) & F.col("source").eqNullSafe(F.col("taken_from"))
    joined = row.join(taken.agg(F.max("copies").alias("taken_copies")), same)
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), F.col("taken_copies")))).select("row.*")


def document_mix(spark: SparkSession, source: str) -> DataFrame:
    """Per document of the table: its size, its source's size and target, and the words that the mix takes of it."""
    mix = mixed_copies(spark.read.parquet(f"{source}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
