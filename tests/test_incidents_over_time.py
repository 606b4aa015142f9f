"""Reports that follow incidents through time, on rows made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.plans import history, periods, series, versions
from blotter.plans.saved_counts import run_changes
from blotter.sources.tables import incident_lines, incident_records

LINES = "file_name string, line_no long, landed_at timestamp, value string"


def at(day, hour=12):
    return dt.datetime.fromisoformat(f"{day}T{hour:02}:00:00+00:00")


def line(incident, kind, arrest):
    return ",".join([incident, "C", "01/02/2023 10:00:00 AM", "B", "", kind, "", "STREET", arrest, *[""] * 12])


def test_an_incident_counts_by_the_version_known_at_each_month_end(spark):
    lines = [
        ("a", 1, at("2024-01-31", 23), line("1", "THEFT", "false")),
        ("a", 2, at("2024-01-31", 23), line("2", "THEFT", "false")),
        ("b", 1, at("2024-02-10"), line("1", "ROBBERY", "true")),
        # File b lands again in April with another incident in the same place, so incident 1 is a theft again.
        ("b", 1, at("2024-04-01", 0), line("3", "ARSON", "true")),
        ("c", 1, at("2024-04-02"), ""),
    ]
    got = history.monthly_reports(spark.createDataFrame(lines, LINES)).where("report IN ('type', 'arrest')").collect()
    months = {}
    for r in got:
        months.setdefault((r["month"].isoformat(), r["report"]), {})[r["key"]] = r["total"]
    assert months == {
        ("2024-01-01", "type"): {"theft": 2},
        ("2024-01-01", "arrest"): {"Not Arrested": 2},
        ("2024-02-01", "type"): {"theft": 1, "robbery": 1},
        ("2024-02-01", "arrest"): {"Not Arrested": 1, "Arrested": 1},
        ("2024-04-01", "type"): {"theft": 2, "arson": 1},
        ("2024-04-01", "arrest"): {"Not Arrested": 2, "Arrested": 1},
    }
    assert history.monthly_reports(spark.createDataFrame([], LINES)).collect() == []


def test_the_last_month_equals_the_report_of_latest_versions(spark, odd_tables, tmp_path):
    out = str(tmp_path / "history")
    reports = history.report_history(spark, odd_tables, out)
    last = reports.agg(F.max("month")).first()[0]
    arrests = reports.where((F.col("month") == F.lit(last)) & (F.col("report") == "arrest")).select("key", "total")
    assert sorted(arrests.collect()) == sorted(versions.arrest_report_latest(spark, odd_tables).select("key", "total").collect())
    text = [r[0] for r in spark.read.text(f"{out}/month={last}/report=type").collect()]
    assert text and text == sorted(text, key=lambda x: x.split("\t")[0])


def test_series_go_on_while_gaps_stay_within_two_weeks(spark):
    def row(day, block="B", kind="Theft"):
        return (block, kind, day)

    rows = [row("01/01/2024 10:00:00 AM"), row("2024-01-15", " B "), row("1/29/2024", kind="THEFT　"), row("02/13/2024"), row("2024-03-01T10:00")]
    rows += [row("02/30/2024"), row("01/01/24"), row("05/05/2024", "C"), row("05/05/2024", "C"), row("05/05/2024", None), row("05/05/2024", "C", " ")]
    got = series.incident_series(spark.createDataFrame(rows, "block string, primary_type string, date string"))
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 29), dt.date(2024, 5, 5)]
    assert sorted(map(tuple, got.collect())) == [("B", "theft", days[0], days[1], 3), ("C", "theft", days[2], days[2], 2)]


def test_forecasts_beat_the_week_before_and_know_nothing_later(spark, medium_tables):
    records = versions.current_rows(incident_records(spark, medium_tables)).select("district", "date").cache()
    got = {(r["district"], r["week"]): (r["actual"], r["forecast"]) for r in series.weekly_forecasts(records).collect()}
    weeks = sorted({week for _, week in got})
    assert len(weeks) == 8 and weeks[0] == dt.date(2024, 11, 4) and all(f >= 0 for _, f in got.values())
    pairs = [(actual, forecast, got[d, week - dt.timedelta(7)][0]) for (d, week), (actual, forecast) in got.items() if week > weeks[0]]
    assert sum((f - a) ** 2 for a, f, _ in pairs) < sum((before - a) ** 2 for a, _, before in pairs)
    later = spark.createDataFrame([("001", "12/09/2024")] * 500, records.schema)
    more = {(r["district"], r["week"]): r["forecast"] for r in series.weekly_forecasts(records.union(later)).collect()}
    assert all(more[k] == forecast for k, (_, forecast) in got.items() if k[1] <= dt.date(2024, 12, 9))
    assert more["001", dt.date(2024, 12, 16)] > got["001", dt.date(2024, 12, 16)][1]


def test_a_key_that_vanishes_and_returns_is_compared_with_each_run_before(spark):
    lines = [("saved/by_type/run-1/result-0", v) for v in ("theft\t5", "theft\t1", "arson\t2")]
    lines += [("saved/by_type/run-2/result-0", "arson\t2"), ("saved/by_type/run-3/result-0", "no count"), ("saved/by_year/run-1/result-0", "2020\t1")]
    lines += [("saved/by_type/run-4/result-0", v) for v in ("theft\t0", "arson\t-3")]
    got = run_changes(spark.createDataFrame(lines, "file_name string, value string"))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        ("run-2", "arson", "run-1", 2, 2, 0),
        ("run-2", "theft", "run-1", None, 6, -6),
        ("run-4", "arson", "run-2", -3, 2, -5),
        ("run-4", "theft", "run-2", 0, None, 0),
    ]


@pytest.mark.parametrize("days", [1, 7, 28, 366])
def test_period_estimates_stay_within_five_percent(spark, medium_tables, days):
    lines = incident_lines(spark, medium_tables)
    view = periods.csv_view(lines).where("status IS NULL AND fields[0] != ''")
    by_day = {}
    for day, incident in view.select(periods.utc_day("landed_at"), F.expr("fields[0]")).distinct().collect():
        by_day.setdefault(day, set()).add(incident)
    got = periods.distinct_incidents_by_period(spark, medium_tables).where(F.col("days") == days).collect()
    assert len(got) == lines.select(periods.utc_day("landed_at")).distinct().count()
    for row in got:
        exact = len(set().union(*(ids for day, ids in by_day.items() if row["last_day"] - dt.timedelta(days) < day <= row["last_day"])))
        assert abs(row["incidents_est"] - exact) <= 0.05 * exact


def test_a_new_landing_day_leaves_other_summaries_alone(spark, tmp_path):
    path = str(tmp_path / "summaries")
    first = [("a", i, at("2024-01-01"), line(str(i), "THEFT", "true")) for i in range(50)]
    second = [("b", i, at("2024-01-03"), line(str(i), "THEFT", "true")) for i in range(25, 75)]
    periods.add_summaries(spark.createDataFrame(first, LINES), path)
    files = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "summaries").glob("*.parquet")}
    table = periods.add_summaries(spark.createDataFrame(first + second, LINES), path)
    now = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "summaries").glob("*.parquet")}
    assert files.items() <= now.items() and table.count() == 2
    assert round(periods.distinct_between(table, dt.date(2024, 1, 1), dt.date(2024, 1, 3)).first()[0]) == 75
    assert round(periods.distinct_between(table, dt.date(2024, 1, 2), dt.date(2024, 1, 3)).first()[0]) == 50
