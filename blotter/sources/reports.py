"""Writers and readers for key<TAB>total report files.

A report is written as plain text lines with no header or quoting, ordered
by key. The sort is a range-partitioned exchange, so a large report is
written by many tasks as part files whose order follows the key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.records import order_by_key
from blotter.sources.versions import replace_table


def report_lines(report: DataFrame, key: str = "key", total: str = "total") -> DataFrame:
    """key<TAB>total text of each row, in key order.

    A key holding a tab or a newline could not be read back, so it fails
    the write instead of corrupting the file.
    """
    k = F.col(key)
    bad = k.contains("\t") | k.contains("\n") | k.contains("\r")
    checked = F.when(bad, F.raise_error(F.concat(F.lit("report key holds a tab or newline: "), k))).otherwise(k)
    line = F.concat_ws("\t", checked, F.col(total).cast("string")).alias("value")
    return order_by_key(report, key).select(line)


def write_report(report: DataFrame, path: str, mode: str = "errorifexists", key: str = "key", total: str = "total") -> None:
    """Write a report as sorted key<TAB>total lines to a folder.

    The default mode fails when the folder already exists.
    """
    report_lines(report, key, total).write.mode(mode).text(path)


def write_reports(reports: DataFrame, path: str, by: str | Sequence[str] = "report", key: str = "key", total: str = "total") -> None:
    """Write one sorted key<TAB>total folder per value of a column or several, from one result.

    The folders are path/by=VALUE, one level per column; every part file holds
    one report's keys in order, and part files follow the key order.
    """
    by = [by] if isinstance(by, str) else list(by)
    k = F.col(key)
    bad = k.contains("\t") | k.contains("\n") | k.contains("\r")
    checked = F.when(bad, F.raise_error(F.lit("report key holds a tab or newline"))).otherwise(k)
    line = F.concat_ws("\t", checked, F.col(total).cast("string")).alias("value")
    (
        reports.repartitionByRange(*by, key)
        .sortWithinPartitions(*by, key)
        .select(*by, line)
        .write.mode("errorifexists")
        .partitionBy(*by)
        .text(path)
    )


def read_report(spark: SparkSession, path: str, key: str = "key", total: str = "total") -> DataFrame:
    """Read key<TAB>total lines back as (key, total)."""
    text = spark.read.text(path)
    return text.select(
        F.substring_index("value", "\t", 1).alias(key),
        F.substring_index("value", "\t", -1).cast("long").alias(total),
    )


def replace_report(report: DataFrame, path: str, key: str = "key", total: str = "total") -> None:
    """Write a report as the only content of a folder; an earlier report there gives way once the new one is complete."""
    replace_table(report_lines(report, key, total), path, "text")


__all__: Sequence[str] = [
    "read_report",
    "replace_report",
    "report_lines",
    "write_report",
    "write_reports",
]
