"""Parsing and merging saved key<TAB>count lines."""

import pytest

from blotter.operators.counts import parsed_count_lines
from blotter.operators.aggregates import sum_by

# Made-up saved result lines for the test, including malformed ones.
LINES = [
    "theft\t2",
    "theft\t-1",
    " theft\t007",
    "theft \t1",
    "arson\t+5",
    "zero\t0",
    "\t1",
    "no tab",
    "battery\t1.5",
    "a\tb\t1",
    "x\t1e3",
    "y\t1_000",
    "z\t٣٠",
    "big\t9223372036854775808",
    "min\t-9223372036854775808",
    "",
    "   ",
    "k\t",
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([("saved/by_type/run-0000001/result-00000", v) for v in LINES], "file_name string, value string")
    return parsed_count_lines(df)


def test_merge(parsed):
    merged = {r["key"]: r["total"] for r in sum_by(parsed.where("reason IS NULL"), ["key"], "n").collect()}
    assert merged == {"theft": 8, "theft ": 1, "arson": 5, "zero": 0, "min": -9223372036854775808}


def test_reasons(parsed):
    reasons = {r["value"]: r["reason"] for r in parsed.collect()}
    assert reasons["\t1"] == "no_tab"
    assert reasons["no tab"] == "no_tab"
    assert reasons["battery\t1.5"] == "bad_count"
    assert reasons["a\tb\t1"] == "bad_count"
    assert reasons["z\t٣٠"] == "bad_count"
    assert reasons["big\t9223372036854775808"] == "bad_count"
    assert reasons[""] == "blank"
    assert reasons["   "] == "blank"
    assert reasons["k\t"] == "no_tab"
    assert reasons["theft\t2"] is None
