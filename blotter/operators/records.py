"""Row filters, positional projection and ordering for incident records and count rows.

These are the small steps the reports are built from: each takes and
returns a DataFrame and adds nothing but Spark expressions to the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.csv import field
from blotter.functions.text import HEADER_ID, col, lstrip_text, strip_text


def select_fields(
    df: DataFrame, positions: dict[str, int], fields: str = "fields", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Name fields of a split record by 0-based position; a missing field is null.

    Columns named in keep are carried along in front.
    """
    named = [field(F.col(fields), i).alias(name) for name, i in positions.items()]
    return df.select(*keep, *named)


def drop_blank_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Drop lines that are empty once white space is stripped from both ends."""
    return lines.where(strip_text(value) != "")


def drop_short_records(df: DataFrame, column: Column | str) -> DataFrame:
    """Drop records too short to hold a field, selected by position as null."""
    return df.where(col(column).isNotNull())


def drop_header_rows(df: DataFrame, column: Column | str = "id", marker: str = HEADER_ID) -> DataFrame:
    """Drop every row whose first field is exactly the header marker, wherever it sits."""
    return df.where(~col(column).eqNullSafe(marker))


def drop_blank_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """Remove a key's leading white space and drop keys left empty; trailing space stays."""
    return df.withColumn(key, lstrip_text(key)).where(F.col(key) != "")


def drop_malformed_counts(df: DataFrame, n: str = "n") -> DataFrame:
    """Drop count rows whose count did not parse as a 64-bit integer."""
    return df.where(F.col(n).isNotNull())


def order_by_key(df: DataFrame, key: str = "key", one_file: bool = False) -> DataFrame:
    """Order a report by key as text.

    The default is a range-partitioned sort: many tasks, part files in key
    order. one_file gathers the rows into a single sorted partition, for
    reports small enough to need one file.
    """
    if one_file:
        return df.repartition(1).sortWithinPartitions(key)
    return df.orderBy(key)
