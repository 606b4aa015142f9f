"""From raw documents to token ids: cleaning, deduplication, mixing and encoding as stages over whole tables.

Each stage takes (spark, docs, tables folder) and returns a DataFrame that is
written as Parquet and read again as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.byte_pairs import encoded, with_decoded
from blotter.llm.line_rules import clean_documents
from blotter.llm.line_windows import remove_repeated_lines
from blotter.llm.mixing import mix_documents
from blotter.llm.near_duplicates import first_of_each_family
from blotter.operators.components import materialized


def quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that pass the line rules, without their failed lines."""
    return clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Every document, without passages of three lines or more that begin earlier in the corpus."""
    return remove_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each family of near-duplicates, which share four fifths of their shingles or more."""
    return first_of_each_family(docs, similar_percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Each document as often as its source's target weight takes it."""
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """doc_id and ids of every document row, with the bytes decoded from the ids."""
    return with_decoded(encoded(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages in turn over the documents of the tables folder, each result computed once and kept as a checkpoint."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, source))
    return STAGES[-1][1](spark, docs, source)
