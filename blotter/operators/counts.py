"""Parsing saved key<TAB>count lines into keys, counts and reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.functions.counts import count_line_reason, split_count_line, to_count


def parsed_count_lines(lines: DataFrame) -> DataFrame:
    """Saved lines with key, n and reason (null for a valid line) added."""
    parts = split_count_line("value")
    n = to_count(parts["rest"])
    reason = count_line_reason(parts["text"], parts["tab"], parts["key"], n)
    return lines.select(
        "*",
        parts["key"].alias("key"),
        n.alias("n"),
        reason.alias("reason"),
    )
