"""Jobs that write: sorted report folders, kept-aside rows, and outputs that replace."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from blotter.__main__ import main
from blotter.plans import legacy_reports, loading, saved_counts, versions
from blotter.sources.reports import read_report
from blotter.sources.tables import incident_lines


def lines_of(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def as_pairs(df):
    return sorted((r["key"], r["total"]) for r in df.collect())


def test_type_report_job_writes_sorted_and_refuses_existing(spark, small_tables, tmp_path):
    out = str(tmp_path / "by_type")
    report = legacy_reports.type_report_job(spark, small_tables, out)
    written = lines_of(out)
    assert written == sorted(written)
    assert as_pairs(read_report(spark, out)) == as_pairs(report)
    with pytest.raises(AnalysisException):
        legacy_reports.type_report_job(spark, small_tables, out)


def test_year_report_job_keeps_bad_dates_aside(spark, small_tables, tmp_path):
    out = str(tmp_path / "by_year")
    legacy_reports.year_report_job(spark, small_tables, out)
    bad = spark.read.parquet(out + ".bad_dates")
    assert bad.columns == ["file_name", "line_no", "date_text"]
    assert bad.count() > 0


def test_year_report_job_can_fail_on_a_bad_date(spark, tmp_path):
    # Made-up incident lines for the test.
    good = [("a.csv", 1, "ID,Case Number,Date"), ("a.csv", 2, "1,C1,01/02/2015 10:00:00 AM"), ("a.csv", 3, "2,C2")]
    for name, rows in {"good": good, "bad": [*good, ("a.csv", 4, "3,C3,2015-01-02")]}.items():
        lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
        lines.withColumn("landed_at", F.lit("2024-01-01").cast("timestamp")).write.parquet(str(tmp_path / name / "incident_lines.parquet"))
    assert as_pairs(legacy_reports.year_report_job(spark, str(tmp_path / "good"), on_bad_date="error")) == [("2015", 1)]
    assert as_pairs(legacy_reports.year_report_job(spark, str(tmp_path / "bad"))) == [("2015", 1)]
    with pytest.raises(Exception, match="no year in the date"):
        legacy_reports.year_report_job(spark, str(tmp_path / "bad"), on_bad_date="error").collect()


def test_arrest_report_job_replaces_earlier_output(spark, small_tables, tmp_path):
    out = str(tmp_path / "nested" / "arrest")
    first = legacy_reports.arrest_report_job(spark, small_tables, out)
    legacy_reports.arrest_report_job(spark, small_tables, out)
    assert as_pairs(read_report(spark, out)) == as_pairs(first)


def test_all_reports_job_writes_one_folder_per_report(spark, small_tables, tmp_path):
    out = str(tmp_path / "all")
    reports = legacy_reports.all_reports_job(spark, small_tables, out)
    for report in ["type", "location", "year", "arrest"]:
        written = lines_of(os.path.join(out, f"report={report}"))
        expected = sorted(f"{r['key']}\t{r['total']}" for r in reports.where(f"report = '{report}'").collect())
        assert written == expected


def test_saved_counts_merge_job_writes_reports_and_malformed(spark, small_tables, tmp_path):
    out = str(tmp_path / "merged")
    merged = saved_counts.saved_counts_merge_job(spark, small_tables, out)
    kinds = sorted(d.split("=", 1)[1] for d in os.listdir(out) if d.startswith("report="))
    assert kinds == sorted({r["report"] for r in merged.collect()})
    assert spark.read.parquet(out + ".malformed").columns == ["file_name", "value", "reason"]


def test_load_publishes_table_and_quarantine(spark, small_tables, tmp_path):
    out = str(tmp_path / "loaded")
    loaded = loading.incident_lines_load(spark, small_tables, out)
    again = loading.incident_lines_load(spark, small_tables, out)
    assert spark.read.parquet(out).count() == loaded.count() == again.count()
    reasons = {r["reason"] for r in spark.read.parquet(out + ".quarantine").collect()}
    assert reasons <= {"bad_quotes", "short"}


def test_current_tables_replace(spark, small_tables, tmp_path):
    out = str(tmp_path / "current")
    table = versions.current_records(spark, small_tables, out)
    versions.current_records(spark, small_tables, out)
    assert spark.read.parquet(out).count() == table.count()
    latest = str(tmp_path / "latest")
    rows = versions.latest_incident_versions(spark, small_tables, latest)
    assert spark.read.parquet(latest).count() == rows.count()


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_landings_merged_in_turn_equal_one_full_build(spark, tables, tmp_path, request):
    source, out = request.getfixturevalue(tables), str(tmp_path / "latest")
    lines = incident_lines(spark, source)
    landings = sorted(r["landed_at"] for r in lines.select("landed_at").distinct().collect() if r["landed_at"])
    for i, upto in enumerate([landings[len(landings) // 3], landings[-2], landings[-1], landings[-1]]):
        landed = str(tmp_path / f"landed-{i}")
        lines.where(F.col("landed_at") <= F.lit(upto)).write.parquet(f"{landed}/incident_lines.parquet")
        merged = versions.latest_incident_versions(spark, landed, out)
        built = versions.latest_incident_versions(spark, landed)
        assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, built.collect()))


def test_upsert_publishes_updated_report(spark, small_tables, tmp_path):
    out = str(tmp_path / "upsert")
    report = saved_counts.type_report_upsert(spark, small_tables, out)
    expected = sorted((r["key"], r["total"]) for r in report.collect())
    assert as_pairs(read_report(spark, out)) == expected


def test_command_line_lists_and_runs(spark, small_tables, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "type_report_job" in listed and "record_keys" not in listed
    out = str(tmp_path / "cli")
    assert main(["type_report_since", "--source", small_tables, "--since", "2024-07-01 00:00:00", "--output", out]) == 0
    assert lines_of(out)


def test_command_line_starts_a_stream(spark, small_tables, tmp_path):
    from blotter.streaming.jobs import read_totals

    landing = str(tmp_path / "landing")
    incident_lines(spark, small_tables).write.parquet(landing)
    out = str(tmp_path / "out")
    code = main(["stream", "type_counts_stream", "--landing", landing, "--checkpoint", str(tmp_path / "cp"), "--output", out])
    assert code == 0
    assert read_totals(spark, out).count() > 0


def test_command_line_reports_from_a_csv_export(spark, tmp_path):
    export = tmp_path / "export.csv"
    # Made-up incident lines for the test.
    export.write_text("1,C1,01/02/2015 10:00:00 AM,B,O,THEFT,D,STREET,true\n2,C2,01/03/2016,B,O,ARSON,D,STREET,false\n")
    out = str(tmp_path / "reports")
    assert main(["text_export_reports", "--source", str(export), "--output", out]) == 0
    assert lines_of(os.path.join(out, "report=type")) == ["arson\t1", "theft\t1"]
    assert lines_of(os.path.join(out, "report=location")) == ["street\t2"]


def test_totals_survive_partial_sums_beyond_64_bits(spark):
    from blotter.operators.aggregates import sum_by

    rows = [("a", 2**63 - 1), ("a", 5), ("a", -10)]
    assert sum_by(spark.createDataFrame(rows, "key string, n long"), ["key"], "n").first()["total"] == 2**63 - 6
