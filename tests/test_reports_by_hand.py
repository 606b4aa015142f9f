"""The four reports on small hand-written lines, under legacy and CSV rules."""

import datetime as dt

import pytest
from blotter.plans.legacy_reports import legacy_line_audit, legacy_report

# Made-up incident lines for the test: a header, a blank line, short lines,
# mixed case, an empty location, quoted commas and an impossible date.
LINES = [
    "ID,Case Number,Date,c3,c4,Primary Type,c6,Location Description,Arrest,c9,c10,District",
    "1,C1,01/02/2015 11:30:00 PM,x,x,THEFT,x,STREET,true,x,x,1",
    "2,C2,03/04/2015 01:00:00 AM,x,x,Theft,x,street,TRUE,x,x,1",
    "3,C3,05/06/2016 09:15:00 AM,x,x,BATTERY,x,,false,x,x,2",
    '4,C4,07/08/2016 10:00:00 PM,x,x,BATTERY,x,"SCHOOL, PUBLIC",true,x,x,2',
    '5,C5,09/10/2017 08:00:00 AM,x,x,ARSON,"BY FIRE, MINOR",ALLEY,true,x,x,3',
    "",
    "6,C6",
    "7,C7,11/12/2017 07:00:00 PM,x,x,ARSON",
    "8,C8,13/45/2018,x,x,THEFT,x,STREET,yes,x,x,4",
]

LEGACY = {
    "type": {"arson": 2, "battery": 2, "theft": 3, "primary type": 1},
    "location": {'"school': 1, "location description": 1, 'minor"': 1, "street": 3},
    "year": {"2015": 2, "2016": 2, "2017": 2, "2018": 1},
    "arrest": {"Arrested": 2, "Not Arrested": 5},
}
CSV = {
    "type": {"arson": 2, "battery": 2, "theft": 3},
    "location": {"alley": 1, "school, public": 1, "street": 3},
    "year": {"2015": 2, "2016": 2, "2017": 2, "2018": 1},
    "arrest": {"Arrested": 4, "Not Arrested": 2},
}


@pytest.fixture(scope="module")
def lines(spark):
    landed = dt.datetime(2024, 1, 3, 14, 6, 45)
    rows = [("landing/2024-01-03/export-00000000.csv", i + 1, landed, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, value string")


def as_dict(df):
    return {r["key"]: r["total"] for r in df.collect()}


@pytest.mark.parametrize("report", ["type", "location", "year", "arrest"])
def test_legacy_rules(lines, report):
    assert as_dict(legacy_report(lines, report)) == LEGACY[report]


def test_audit_accounts_for_every_line(lines):
    for row in legacy_line_audit(lines).collect():
        parts = ["blank_lines", "short_records", "header_rows", "bad_dates", "blank_keys", "counted"]
        assert row["lines_read"] == len(LINES)
        assert sum(row[p] for p in parts) == row["lines_read"]


def test_empty_input_gives_no_rows(lines):
    assert legacy_report(lines.limit(0), "type").count() == 0


@pytest.mark.parametrize("quoted, header, expected", [(True, True, CSV), (False, False, LEGACY)])
def test_text_files_through_named_columns(spark, tmp_path, quoted, header, expected):
    from blotter.plans.records_reports import count_incidents
    from blotter.sources.text_files import read_incidents

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "export.csv").write_text("\n".join(LINES) + "\n", encoding="utf-8")
    records = read_incidents(spark, str(folder), quoted=quoted, header=header)
    for report, totals in expected.items():
        assert as_dict(count_incidents(records, report)) == totals, report
