"""Report files: sorted key<TAB>total text, read back, and replaced by committed versions."""

import os

import pytest
from pyspark.sql.utils import AnalysisException

from blotter.sources.reports import read_report, replace_report, write_report, write_reports
from blotter.sources.text_files import read_incidents, read_lines


@pytest.fixture()
def report(spark):
    rows = [("theft", 3), ("arson", 2), ('"school', 1), ("street ", 4), ("primary type", 1)]
    return spark.createDataFrame(rows, "key string, total bigint")


def part_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_write_sorted_and_read_back(spark, report, tmp_path):
    path = str(tmp_path / "by_type")
    write_report(report, path)
    lines = part_lines(path)
    assert lines == sorted(f"{k}\t{t}" for k, t in [(r["key"], r["total"]) for r in report.collect()])
    back = {(r["key"], r["total"]) for r in read_report(spark, path).collect()}
    assert back == {(r["key"], r["total"]) for r in report.collect()}


def test_write_fails_when_folder_exists(report, tmp_path):
    path = str(tmp_path / "by_type")
    write_report(report, path)
    with pytest.raises(AnalysisException):
        write_report(report, path)


def test_replace_keeps_one_current_report(spark, report, tmp_path):
    path = str(tmp_path / "arrest")
    replace_report(report, path)
    replace_report(report.where("total > 1"), path)
    assert read_report(spark, path).count() == 3


def test_one_folder_per_report(spark, tmp_path):
    rows = [("type", "theft", 3), ("type", "arson", 1), ("arrest", "Arrested", 2)]
    df = spark.createDataFrame(rows, "report string, key string, total bigint")
    path = str(tmp_path / "all")
    write_reports(df, path)
    assert part_lines(os.path.join(path, "report=type")) == ["arson\t1", "theft\t3"]
    assert part_lines(os.path.join(path, "report=arrest")) == ["Arrested\t2"]


def test_text_reader_loads_named_fields(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up incident lines for the test.
    (folder / "export.csv").write_text(
        "ID,Case Number,Date,Block\n\n" '1,C1,01/02/2015,"001XX W A, B ST"\n' "2,C2\n", encoding="utf-8"
    )
    lines = read_lines(spark, str(folder))
    assert lines.count() == 4
    table = read_incidents(spark, str(folder))
    rows = sorted((r["id"], r["block"]) for r in table.collect())
    assert rows == [("1", "001XX W A, B ST"), ("2", None)]
    legacy = read_incidents(spark, str(folder), quoted=False, header=False)
    assert sorted(r["block"] or "" for r in legacy.collect()) == ["", '"001XX W A', "Block"]
