"""Column expressions for saved key<TAB>count result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import col, strip_text

# An optional sign followed by ASCII digits; range is checked by the cast.
COUNT_PATTERN = r"^[+-]?[0-9]+$"


def to_count(text: Column | str) -> Column:
    """The 64-bit value of count text, or null when it is not a plain integer.

    White space around the text is allowed. '1.5', '1e3', '1_000', non-ASCII
    digits and values outside the signed 64-bit range give null.
    """
    t = strip_text(text)
    return F.when(t.rlike(COUNT_PATTERN), t.try_cast("long"))


def split_count_line(value: Column | str) -> dict[str, Column]:
    """Parts of a saved line: stripped text, tab position, key and count text.

    The line is stripped at both ends, then split at its first tab; key and
    count text are null when there is no tab. The key keeps trailing spaces.
    """
    text = strip_text(value)
    tab = F.instr(text, "\t")
    key = F.when(tab > 0, F.substring_index(text, "\t", 1))
    rest = F.when(tab > 0, F.substr(text, tab + 1))
    return {"text": text, "tab": tab, "key": key, "rest": rest}


def count_line_reason(text: Column, tab: Column, key: Column, n: Column) -> Column:
    """Why a stripped count line cannot be merged, or null for a valid line."""
    return (
        F.when(text == "", "blank")
        .when(tab == 0, "no_tab")
        .when(key == "", "empty_key")
        .when(n.isNull(), "bad_count")
    )


def path_segment(path: Column | str, index: int) -> Column:
    """The '/'-separated segment of a path at a 0-based position."""
    return F.get(F.split(col(path), "/", -1), index)
