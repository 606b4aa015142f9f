"""What each of the four reports makes of one line or one record.

An outcome is a struct of (status, key). status says why the row is left
out ('blank', 'bad_quotes', 'short', 'header', 'missing_field', 'bad_date',
'blank_key'), or 'counted'. Reports count the keys of counted rows and
audits count the statuses, so both always agree.

Reports and the field each one reads:

* type: primary type, lower-cased, leading white space removed
* location: location description, same key rule
* year: year text of the date field; header rows are skipped
* arrest: 'Arrested' or 'Not Arrested' from the arrest field
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.csv import ARREST, DATE, LOCATION, PRIMARY_TYPE, field
from blotter.functions.text import (
    HEADER_ID,
    arrest_label,
    has_year,
    report_key,
    usable_key,
    year_from_text,
)
from blotter.operators.lines import with_parsed

REPORTS = ["type", "location", "year", "arrest"]

# Field position each report reads, and the number of fields a line needs.
REPORT_FIELD = {"type": PRIMARY_TYPE, "location": LOCATION, "year": DATE, "arrest": ARREST}
REPORT_WIDTH = {name: index + 1 for name, index in REPORT_FIELD.items()}

# Named incident column each report reads.
REPORT_COLUMN = {
    "type": "primary_type",
    "location": "location_description",
    "year": "date",
    "arrest": "arrest",
}


def _key_of(report: str, value: Column) -> Column:
    if report == "year":
        return year_from_text(value)
    if report == "arrest":
        return arrest_label(value)
    return report_key(value)


def _keyed(report: str, value: Column, status: Column) -> Column:
    """Finish a record outcome: bad dates, then blank keys, then counted."""
    key = _key_of(report, value)
    if report == "year":
        status = status.when(~has_year(value), "bad_date")
    if report != "arrest":
        status = status.when(~usable_key(key), "blank_key")
    status = status.otherwise("counted")
    return F.struct(status.alias("status"), F.when(status == "counted", key).alias("key"))


def _line_checks(report: str, text: Column, fields: Column, csv: bool) -> Column:
    """Checks before the key: blank, bad quotes and headers (CSV), too few fields.

    Legacy lines skip header rows only in the year report; CSV lines skip
    them in every report.
    """
    status = F.when(text == "", "blank")
    if csv:
        status = status.when(fields.isNull(), "bad_quotes")
        status = status.when(field(fields, 0) == HEADER_ID, "header")
        status = status.when(F.size(fields) < REPORT_WIDTH[report], "short")
    else:
        status = status.when(F.size(fields) < REPORT_WIDTH[report], "short")
        if report == "year":
            status = status.when(field(fields, 0) == HEADER_ID, "header")
    return status


def with_line_outcomes(
    view: DataFrame,
    reports: list[str],
    csv: bool = False,
    fields: str = "fields",
    text: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add one outcome column per report, PREFIXREPORT_outcome, to a line view.

    Each report's key is computed once per line, through a generator (see
    with_parsed), and the status checks then read it as a plain column, so
    a line costs one key computation per report however many checks and
    filters read it. The outcome's key is set whatever the status; readers
    keep rows whose status is 'counted'.
    """
    f = F.col(fields)
    keys = {f"{prefix}{r}_key": _key_of(r, field(f, REPORT_FIELD[r])) for r in reports}
    keyed = with_parsed(view, **keys)
    for r in reports:
        key = F.col(f"{prefix}{r}_key")
        status = _line_checks(r, F.col(text), f, csv)
        if r == "year":
            status = status.when(key.isNull(), "bad_date")
        if r != "arrest":
            status = status.when(~usable_key(key), "blank_key")
        outcome = F.struct(status.otherwise("counted").alias("status"), key.alias("key"))
        keyed = keyed.withColumn(f"{prefix}{r}_outcome", outcome)
    return keyed


def outcome_columns(reports: list[str], prefix: str = "") -> dict[str, Column]:
    return {r: F.col(f"{prefix}{r}_outcome") for r in reports}


def record_outcome(report: str, skip_headers: bool | None = None) -> Column:
    """Outcome of one row of the named-column incident table.

    Header rows kept as data (id exactly 'ID') are skipped by the year report
    by default, and by others when skip_headers is set.
    """
    if skip_headers is None:
        skip_headers = report == "year"
    value = F.col(REPORT_COLUMN[report])
    status = F.when(F.lit(skip_headers) & (F.col("id") == HEADER_ID), "header")
    status = status.when(value.isNull(), "missing_field")
    return _keyed(report, value, status)


def explode_outcomes(outcomes: dict[str, Column]) -> Column:
    """One (report, status, key) row per report, for reading a table once."""
    return F.explode(
        F.array(*[F.struct(F.lit(name).alias("report"), o["status"].alias("status"), o["key"].alias("key")) for name, o in outcomes.items()])
    )
