"""Readers for delimited text files as they land.

Text files are scanned in parallel splits, one row per line. The file each
line came from is taken from the scan's metadata column, so landed files
and saved result files load into the same shapes as the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv import INCIDENT_FIELDS
from blotter.operators.counts import parsed_count_lines
from blotter.operators.lines import csv_view, legacy_view, loaded_columns
from blotter.operators.records import drop_header_rows


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at path: file_name, value."""
    raw = spark.read.text(path)
    return raw.select(F.col("_metadata.file_path").alias("file_name"), "value")


def read_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved key<TAB>count result files as (file_name, value) rows."""
    return read_lines(spark, path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Saved key<TAB>count result files as (key, n) rows, malformed lines dropped.

    Each line is stripped and split at its first tab; the key keeps trailing
    spaces and the count must be a plain 64-bit integer.
    """
    parsed = parsed_count_lines(read_count_files(spark, path))
    return parsed.where(F.col("reason").isNull()).select("key", "n")


def read_incidents(spark: SparkSession, path: str, quoted: bool = True, header: bool = True) -> DataFrame:
    """Comma-separated incident files as a table of named text fields.

    quoted honours double quotes as CSV does; without it every comma splits,
    as the legacy jobs did. header drops every line whose first field is
    exactly 'ID', wherever it sits; without it header lines stay as data.
    Blank lines and, with quotes, lines with malformed quotes are dropped.
    Records shorter than 21 fields keep nulls in their missing columns.
    """
    lines = read_lines(spark, path)
    if quoted:
        view = csv_view(lines).where(F.col("fields").isNotNull())
    else:
        view = legacy_view(lines).where(F.col("fields").isNotNull())
    if header:
        view = drop_header_rows(view, F.get("fields", 0))
    return view.select("file_name", *loaded_columns())


def misquoted_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, value of the lines that read_incidents drops for a misplaced quote."""
    return csv_view(read_lines(spark, path)).where("status = 'bad_quotes'").select("file_name", "value")


__all__ = ["INCIDENT_FIELDS", "misquoted_lines", "read_count_files", "read_counts", "read_incidents", "read_lines"]
