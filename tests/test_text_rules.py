"""Column functions for stripping, keys, years and arrest labels, row by row."""

import pytest
from pyspark.sql import functions as F

from blotter.functions.text import (
    WHITESPACE,
    arrest_label,
    checked_key,
    date_shape,
    report_key,
    strip_text,
    year_from_text,
)


def one(spark, column, value):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v")).alias("out")).first()["out"]


def test_whitespace_is_every_python_space():
    assert WHITESPACE == "".join(c for c in map(chr, range(0x110000)) if c.isspace())


@pytest.mark.parametrize(
    "value, expected",
    [
        ("　 a,b\r", "a,b"),
        ("\t\xa0x ", "x"),
        ("", ""),
        ("   ", ""),
        ("a b", "a b"),
    ],
)
def test_strip_matches_python(spark, value, expected):
    assert one(spark, strip_text, value) == expected == value.strip()


@pytest.mark.parametrize(
    "value, expected",
    [
        ("THEFT", "theft"),
        ("  Theft ", "theft "),
        ("　CRIMINAL MISCHIEF", "criminal mischief"),
        ("ÉCOLE", "école"),
    ],
)
def test_report_key(spark, value, expected):
    assert one(spark, report_key, value) == expected


@pytest.mark.parametrize("value", ["", "   ", "a\tb"])
def test_unusable_keys_are_null(spark, value):
    assert one(spark, checked_key, value) is None


@pytest.mark.parametrize(
    "value, expected",
    [
        ("01/02/2015 11:30:00 PM", "2015"),
        ("1/2/15", "15"),
        ("13/45/2018", "2018"),
        ("1/2/2015/9", "2015"),
        ("01/02/", ""),
        ("2015-01-02", None),
        ("", None),
        (" 01/02/2015", None),
    ],
)
def test_year_text(spark, value, expected):
    assert one(spark, year_from_text, value) == expected


def expected_label(value):
    if value is None:
        return None
    return "Arrested" if value.lower() == "true" else "Not Arrested"


@pytest.mark.parametrize("value", ["true", "TRUE", "True", " true", "true ", "Y", "1", "", "false", "Arrest", None])
def test_arrest_label(spark, value):
    assert one(spark, arrest_label, value) == expected_label(value)


def test_date_shape(spark):
    assert one(spark, date_shape, "01/02/2024 10:40:09 AM") == "99/99/9999 99:99:99 AM"


@pytest.mark.parametrize(
    "value, expected",
    [
        ("01/02/2024 10:40:09 AM", "2024-01-02 10:40:09"),
        ("01/02/2024 12:00:00 AM", "2024-01-02 00:00:00"),
        ("01/02/2024 12:30:00 PM", "2024-01-02 12:30:00"),
        ("02/29/2024 11:00:00 PM", "2024-02-29 23:00:00"),
        ("02/30/2024 10:00:00 AM", None),
        ("13/02/2024 10:00:00 AM", None),
        ("01/02/2024 00:10:00 AM", None),
        ("01/02/2024 10:10:60 AM", None),
        ("1/2/2024 10:10:10 AM", None),
        ("01/02/2024 10:10:10 am", None),
        ("01/02/2024", None),
    ],
)
def test_clock_time_is_read_as_utc(spark, value, expected):
    from blotter.functions.dates import clock_time_utc

    out = spark.createDataFrame([(value,)], "v string").select(
        F.date_format(F.from_utc_timestamp(clock_time_utc("v"), spark.conf.get("spark.sql.session.timeZone")), "yyyy-MM-dd HH:mm:ss").alias("t")
    ).first()["t"]
    assert out == expected


def test_utc_day_of_an_instant(spark):
    import datetime as dt

    from blotter.functions.dates import utc_day

    moment = dt.datetime(2024, 3, 9, 23, 30, tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([(moment,)], "t timestamp").select(utc_day("t").alias("d")).first()
    assert row["d"] == dt.date(2024, 3, 9)
