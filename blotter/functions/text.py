"""Column expressions for the text rules every incident report shares.

All of them are plain Spark expressions, so they run inside whole-stage
code generation on the executors and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true, in code point
# order. Export lines are stripped of exactly this set at both ends, and
# report keys lose it on the left.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ARRESTED = "Arrested"
NOT_ARRESTED = "Not Arrested"
HEADER_ID = "ID"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove white space (the full Unicode set) from both ends."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def lstrip_text(c: Column | str) -> Column:
    """Remove white space (the full Unicode set) from the left end only."""
    return F.ltrim(col(c), F.lit(WHITESPACE))


def fold_case(c: Column | str) -> Column:
    """Unicode lower case, so THEFT and Theft group together."""
    return F.lower(col(c))


def report_key(c: Column | str) -> Column:
    """A report key: lower-cased, leading white space removed, trailing kept."""
    return lstrip_text(fold_case(c))


def usable_key(key: Column | str) -> Column:
    """True for a key that a key<TAB>count line can carry: non-empty, no tab."""
    k = col(key)
    return k.isNotNull() & (k != "") & (F.instr(k, "\t") == 0)


def checked_key(c: Column | str) -> Column:
    """report_key, or null when the key is missing, empty or holds a tab."""
    k = report_key(c)
    return F.when(usable_key(k), k)


def date_parts(date: Column | str) -> Column:
    """The '/'-separated parts of the text before the first space of a date."""
    return F.split(F.substring_index(fold_case(date), " ", 1), "/", -1)


def has_year(date: Column | str) -> Column:
    """True when the date text has at least three '/' parts before its first space."""
    return F.size(date_parts(date)) >= 3


def year_from_text(date: Column | str) -> Column:
    """Year text of a date: the third '/' part, left-stripped, unvalidated.

    '1/2/15' gives '15' and '13/45/2018' gives '2018'. A date with fewer than
    three parts (empty, ISO form, a leading space) gives null.
    """
    parts = date_parts(date)
    return F.when(F.size(parts) >= 3, lstrip_text(F.get(parts, 2)))


def checked_year(date: Column | str) -> Column:
    """year_from_text, or null when the date is bad or the year is empty."""
    y = year_from_text(date)
    return F.when(y != "", y)


def is_arrested(arrest: Column | str) -> Column:
    """True exactly when the arrest text in lower case is 'true'."""
    return fold_case(arrest) == "true"


def label_flag(flag: Column | str, yes: str, no: str) -> Column:
    """yes for the text 'true' in any case, no for any other text, null for null.

    Only the exact word counts: ' true', 'Y' and '1' get no. This is a text
    comparison, not a cast, because a boolean cast would accept more.
    """
    f = col(flag)
    return F.when(f.isNull(), F.lit(None)).when(fold_case(f) == "true", yes).otherwise(no)


def arrest_label(arrest: Column | str) -> Column:
    """'Arrested' for 'true' in any case, 'Not Arrested' for any other text.

    A null input gives null, so a missing field is never labelled.
    """
    return label_flag(arrest, ARRESTED, NOT_ARRESTED)


def trimmed_code(c: Column | str) -> Column:
    """Text with white space removed at both ends, or null when nothing is left."""
    t = strip_text(c)
    return F.when(t != "", t)


# Forms in which incident times are written, tried in this order.
TIME_FORMATS = ["MM/dd/yyyy hh:mm:ss a", "M/d/yyyy H:mm", "MM/dd/yyyy", "MM/dd/yy"]


def incident_time(date: Column | str) -> Column:
    """The incident time from its text, or null when no known form matches.

    The time is read in the session time zone, which the jobs set to UTC.
    """
    text = trimmed_code(date)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in TIME_FORMATS])


def incident_time_utc(date: Column | str) -> Column:
    """incident_time with the text read as UTC, whatever the session's time zone."""
    text = F.concat(trimmed_code(date), F.lit(" +00:00"))
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f"{f} XXX")) for f in TIME_FORMATS])


def date_shape(date: Column | str) -> Column:
    """The date text with every ASCII digit replaced by '9'."""
    return F.regexp_replace(col(date), "[0-9]", "9")
