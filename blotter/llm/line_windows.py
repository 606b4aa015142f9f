"""Repeated passages found as windows of three consecutive lines.

Every three neighbouring lines that hold a word form a window. A window that
also begins earlier, in a document with a smaller id or further up in the
same one, is a repeat, and the lines under all repeats of a document are
removed together. Single repeated lines, such as a heading, stay.

Only window hashes travel to find repeats: each task first reduces them to
the earliest place of each window, and the join back may be split wherever
one window is very frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import SPACE_CLASS

WINDOW_LINES = 3


def _windows(docs: DataFrame) -> DataFrame:
    """doc_id, lines under the window as numbers from 0, and a 128-bit hash, per window."""
    numbered = F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    worded = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.filter(numbered, lambda e: e["line"].rlike(f"[^{SPACE_CLASS}]")).alias("lines")
    )
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES)
    opened = worded.where(F.size("lines") >= WINDOW_LINES).select("doc_id", "lines", F.explode(starts).alias("i"))
    under = [F.get("lines", F.col("i") + k) for k in range(WINDOW_LINES)]
    return opened.select(
        "doc_id",
        *[e["at"].alias(f"at{k}") for k, e in enumerate(under)],
        *[F.xxhash64(F.lit(seed), *[e["line"] for e in under]).alias(f"hash{seed}") for seed in (1, 2)],
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """removed_id, removed: the numbers (from 0) of the lines to remove, per document that has any."""
    windows = _windows(docs)
    place = F.struct("doc_id", "at0")
    first = windows.groupBy("hash1", "hash2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = windows.join(first.where("first < last"), ["hash1", "hash2"]).where(place > F.col("first"))
    covered = repeated.select("doc_id", F.explode(F.array(*[f"at{k}" for k in range(WINDOW_LINES)])).alias("at"))
    return covered.groupBy(F.col("doc_id").alias("removed_id")).agg(F.collect_set("at").alias("removed"))


def with_line_removal(docs: DataFrame) -> DataFrame:
    """docs with the column `removal`: a struct of n_lines, n_removed, removed (line numbers from 0) and the text left.

    A null text stays null and counts no lines. Texts with fewer than three
    lines that hold a word have no window and stay whole. Rows that repeat a
    doc_id count as one document and lose the same lines; rows without one
    stay whole. Other columns pass through; a column named removal is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "removal"])
    found = repeated_lines(docs.select("doc_id", "text"))
    joined = docs.select("doc_id", "text", row.alias("row")).join(found, F.col("doc_id") == F.col("removed_id"), "left")
    split = joined.select("row", "text", F.split("text", "\n", -1).alias("lines"), "removed")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    removal = F.struct(
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.sort_array("removed").alias("removed"),
        text.alias("text"),
    )
    return split.select("row.*", removal.alias("removal"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs without the lines under repeated windows; n_chars follows the text, and all other columns stay."""
    left = with_line_removal(docs.select("doc_id", "text", F.struct("*").alias("row")))
    changed = {"text": F.col("removal.text"), "n_chars": F.length("removal.text").cast("long")}
    return left.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_line_removals(spark: SparkSession, source: str) -> DataFrame:
    """Per document of the table: its lines, those removed as repeated passages, and the text left."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return with_line_removal(docs).select("doc_id", "removal.*")
