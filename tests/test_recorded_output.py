"""Replaying recorded by-type results through the legacy report and the report writer.

Each recorded table is expanded into export lines (the key upper-cased in
field 5, one line per counted incident; 'primary type' comes from a header
line), counted again and written as one sorted file, which must equal the
recorded output byte for byte.
"""

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans.legacy_reports import audit_records, legacy_report
from blotter.sources.reports import write_report

# By-type totals recorded by two runs of the legacy by-type job: a sample of
# 10,001 lines (30 keys, 556 bytes of output) and the full export (35 keys,
# 705 bytes of output).
SAMPLE = {
    "arson": 21, "assault": 878, "battery": 1728, "burglary": 316,
    "concealed carry license violation": 6, "crim sexual assault": 4, "criminal damage": 1062,
    "criminal sexual assault": 107, "criminal trespass": 153, "deceptive practice": 799,
    "gambling": 1, "homicide": 44, "human trafficking": 2, "interference with public officer": 26,
    "intimidation": 5, "kidnapping": 5, "liquor law violation": 6, "motor vehicle theft": 948,
    "narcotics": 159, "obscenity": 1, "offense involving children": 137, "other offense": 586,
    "primary type": 1, "prostitution": 6, "public peace violation": 34, "robbery": 508,
    "sex offense": 96, "stalking": 24, "theft": 2054, "weapons violation": 284,
}
FULL = {
    "arson": 1717, "assault": 54070, "battery": 151930, "burglary": 39872,
    "concealed carry license violation": 77, "crim sexual assault": 2463, "criminal damage": 91241,
    "criminal sexual assault": 1372, "criminal trespass": 21476, "deceptive practice": 30396,
    "domestic violence": 1, "gambling": 1314, "homicide": 13173, "human trafficking": 13,
    "interference with public officer": 803, "intimidation": 92, "kidnapping": 1108,
    "liquor law violation": 2349, "motor vehicle theft": 48494, "narcotics": 74127,
    "non-criminal": 1, "obscenity": 24, "offense involving children": 2065,
    "other narcotic violation": 11, "other offense": 36893, "primary type": 1, "prostitution": 9100,
    "public indecency": 17, "public peace violation": 1827, "ritualism": 8, "robbery": 30991,
    "sex offense": 3932, "stalking": 534, "theft": 162688, "weapons violation": 8893,
}
HEADER = "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District"


def expanded_lines(spark, recorded):
    # Lines made up for the test from the recorded totals.
    keys = [(k.upper(), n) for k, n in recorded.items() if k != "primary type"]
    df = spark.createDataFrame(keys, "key string, n int")
    line = F.concat_ws(",", F.lit("1"), F.lit("C1"), F.lit("01/02/2015 11:30:00 PM"), F.lit("x"), F.lit("x"), "key",
                       F.lit("x"), F.lit("STREET"), F.lit("false"), F.lit("x"), F.lit("x"), F.lit("1"))
    lines = df.select(F.explode(F.sequence(F.lit(1), "n")).alias("i"), line.alias("value")).select("value")
    return lines.unionByName(spark.createDataFrame([(HEADER,)], "value string"))


def file_bytes(folder):
    data = b""
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), "rb") as fh:
                data += fh.read()
    return data


@pytest.mark.parametrize("recorded, size", [(SAMPLE, 556), (FULL, 705)])
def test_replay_reproduces_recorded_output(spark, tmp_path, recorded, size):
    report = legacy_report(expanded_lines(spark, recorded), "type")
    out = str(tmp_path / "by_type")
    write_report(report, out)
    expected = "".join(f"{k}\t{n}\n" for k, n in sorted(recorded.items())).encode("utf-8")
    assert len(expected) == size
    assert file_bytes(out) == expected


def test_audit_of_replayed_lines(spark):
    row = audit_records(expanded_lines(spark, SAMPLE), 5).first()
    assert row["lines_read"] == sum(SAMPLE.values()) == 10_001
    assert row["counted"] == 10_001 and row["groups"] == 30
    assert row["blank_lines"] == row["short_records"] == row["blank_keys"] == 0
