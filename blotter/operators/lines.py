"""Views over raw export lines: stripped text, split fields, load status.

Landed lines arrive as rows of (file_name, line_no, landed_at, value).
These operators add derived columns without changing the row count, or
pick one copy per file position when a file has landed more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.csv import (
    INCIDENT_FIELDS,
    csv_fields,
    csv_quotes_ok,
    field,
    legacy_fields,
)
from blotter.functions.text import HEADER_ID, strip_text

POSITION = ["file_name", "line_no"]
LOAD_WIDTH = len(INCIDENT_FIELDS)


def with_parsed(lines: DataFrame, **columns: Column) -> DataFrame:
    """Add derived columns that later filters read but never recompute.

    Spark pushes a filter below the projection that defines its columns and
    substitutes their expressions, so a filter on split fields would split
    each line again for every reference. Columns produced by a generator
    are not substituted: they are computed once per row, and filters and
    aggregations above read the result. A one-row inline keeps the row
    count and stays inside whole-stage code generation.
    """
    parsed = F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    return lines.select("*", parsed)


def legacy_view(lines: DataFrame) -> DataFrame:
    """Add text (the stripped value) and fields (comma split, quotes ignored).

    fields is null for a blank line.
    """
    text = strip_text("value")
    return with_parsed(lines, text=text, fields=F.when(text != "", legacy_fields(text)))


def csv_split_view(lines: DataFrame) -> DataFrame:
    """Lines with text (stripped) and fields (CSV split; null when blank or badly quoted)."""
    text = F.col("text")
    # The text comes from a generator of its own, so that it is stripped once and not for each use.
    stripped = with_parsed(lines, text=strip_text("value"))
    return with_parsed(stripped, fields=F.when((text != "") & csv_quotes_ok(text), csv_fields(text)))


def csv_view(lines: DataFrame) -> DataFrame:
    """Add text, fields (CSV with quotes honoured) and status.

    status is 'blank', 'bad_quotes', 'header' or 'short' (fewer than the 21
    export fields), tested in that order, and null for a loadable line.
    fields is null for blank lines and lines with bad quotes.
    """
    view = csv_split_view(lines)
    blank = F.col("text") == ""
    fields = F.col("fields")
    status = (
        F.when(blank, "blank")
        .when(fields.isNull(), "bad_quotes")
        .when(field(fields, 0) == HEADER_ID, "header")
        .when(F.size(fields) < LOAD_WIDTH, "short")
    )
    return view.withColumn("status", status)


def loaded_columns(fields: Column | str = "fields") -> list[Column]:
    """The 21 export fields of a CSV record as named text columns."""
    f = F.col(fields) if isinstance(fields, str) else fields
    return [field(f, i).alias(name) for i, name in enumerate(INCIDENT_FIELDS)]


def latest_copy(lines: DataFrame, *extra: str) -> DataFrame:
    """One row per file position: the copy with the latest landed_at, then greatest value.

    Partial aggregation drops repeated copies before the shuffle; extra
    columns are carried along from the chosen copy.
    """
    best = F.max(F.struct("landed_at", "value", *extra)).alias("copy")
    return lines.groupBy(*POSITION).agg(best).select(*POSITION, "copy.*")


def first_copy(lines: DataFrame, *extra: str) -> DataFrame:
    """One row per file position: the earliest landed copy, then least value."""
    best = F.min(F.struct("landed_at", "value", *extra)).alias("copy")
    return lines.groupBy(*POSITION).agg(best).select(*POSITION, "copy.*")


def latest_copy_where(lines: DataFrame, predicate: Column) -> DataFrame:
    """Positions whose latest copy satisfies a predicate on that copy.

    Only positions with at least one matching copy can qualify, so those are
    found first and only their copies are shuffled for the choice. This
    keeps the shuffle small when matches are rare, such as header lines.
    """
    candidates = lines.where(predicate).select(*POSITION).distinct()
    restricted = lines.join(candidates, POSITION, "left_semi")
    return latest_copy(restricted).where(predicate)
