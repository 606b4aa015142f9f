"""Column expressions that split one export line into fields.

Two dialects are supported:

* legacy: split at every comma and ignore quotes, as the original
  line-by-line jobs did, so a quoted comma shifts the later fields;
* CSV: split at commas outside double quotes. A field wholly enclosed in
  quotes loses them and a doubled quote inside becomes one. Any other quote
  makes the line malformed.

Both are Java regular expressions evaluated by Spark. The quoted-field
pattern uses possessive quantifiers, so a 20 KB narrative inside quotes is
matched in one linear pass without backtracking or deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import col

# One CSV field: a quoted field with doubled inner quotes, or a run of
# characters holding neither a quote nor a comma.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
# A whole line made only of such fields separated by commas.
CSV_LINE_PATTERN = r"^(?:" + _FIELD + r")(?:,(?:" + _FIELD + r"))*+$"
# Each field in turn: a field starts at the line start or right after a comma.
_FIELD_START = r"(?:^|(?<=,))(?:" + _FIELD + r")"
# The same for a line without doubled quotes, with the text inside a field's quotes as group 1.
_PLAIN_FIELD_START = r'(?:^|(?<=,))"?+((?<=")[^"]*+|[^",]*+)"?+'

# The 21 export fields in file order, as column names.
INCIDENT_FIELDS = [
    "id",
    "case_number",
    "date",
    "block",
    "offense_code",
    "primary_type",
    "description",
    "location_description",
    "arrest",
    "domestic",
    "beat",
    "district",
    "ward",
    "community_area",
    "fbi_code",
    "x_coordinate",
    "y_coordinate",
    "updated_on",
    "latitude",
    "longitude",
    "location",
]

# 0-based positions of the fields the reports read.
DATE = 2
BLOCK = 3
PRIMARY_TYPE = 5
LOCATION = 7
ARREST = 8


def legacy_fields(text: Column | str) -> Column:
    """Split at every comma, keeping empty trailing fields, ignoring quotes."""
    return F.split(col(text), ",", -1)


def csv_quotes_ok(text: Column | str) -> Column:
    """True when every quote in the line encloses a whole field or is doubled inside one."""
    return col(text).rlike(CSV_LINE_PATTERN)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(text: Column | str) -> Column:
    """The CSV fields of a line whose quotes are valid, unquoted and undoubled.

    Only meaningful where csv_quotes_ok holds; callers guard with it. Few
    lines hold doubled quotes, and only those are unquoted field by field,
    which takes as long as the split itself.
    """
    line = col(text)
    unquoted = F.transform(F.regexp_extract_all(line, F.lit(_FIELD_START), 0), _unquote)
    return F.when(F.contains(line, F.lit('""')), unquoted).otherwise(F.regexp_extract_all(line, F.lit(_PLAIN_FIELD_START), 1))


def field(fields: Column | str, index: int) -> Column:
    """Field at a 0-based position, or null when the record is too short."""
    return F.get(col(fields), index)
