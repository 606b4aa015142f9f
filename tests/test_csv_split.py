"""The regular-expression CSV split agrees with a plain character-by-character parser."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.csv import csv_fields, csv_quotes_ok, legacy_fields


def parse_csv(line):
    """Fields of a line, or None when a quote is malformed.

    A field wholly enclosed in quotes loses them and a doubled quote inside
    becomes one; any other quote is malformed.
    """
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j])
            if j == n:
                return fields
            i = j + 1


LINES = st.text(alphabet=['a', 'b', ',', '"', ' ', 'é'], max_size=24)


@settings(max_examples=60, deadline=None)
@given(st.lists(LINES, min_size=1, max_size=40))
def test_csv_split_matches_parser(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    rows = df.select("v", csv_quotes_ok("v").alias("ok"), csv_fields("v").alias("f")).collect()
    for r in rows:
        expected = parse_csv(r["v"])
        assert r["ok"] == (expected is not None), r["v"]
        if expected is not None:
            assert list(r["f"]) == expected, r["v"]


def test_long_quoted_field(spark):
    line = 'x,"' + "narrative, with commas " * 1000 + '",y'
    row = spark.createDataFrame([(line,)], "v string").select(csv_quotes_ok("v").alias("ok"), csv_fields("v").alias("f")).first()
    assert row["ok"]
    assert len(row["f"]) == 3 and row["f"][2] == "y"


def test_legacy_split_keeps_empty_trailing_fields(spark):
    row = spark.createDataFrame([(',a,,',)], "v string").select(legacy_fields("v").alias("f")).first()
    assert list(row["f"]) == ",a,,".split(",")


def test_legacy_split_ignores_quotes(spark):
    line = '4,C4,07/08/2016,x,x,BATTERY,x,"SCHOOL, PUBLIC",true'
    row = spark.createDataFrame([(line,)], "v string").select(F.get(legacy_fields("v"), 7).alias("f")).first()
    assert row["f"] == '"SCHOOL'
