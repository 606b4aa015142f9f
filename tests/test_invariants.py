"""Laws the reports obey whatever the data: accounting, merging, partitioning."""

from pyspark.sql import functions as F

from blotter.plans.legacy_reports import legacy_report, line_audit_job, type_report_job, type_report_since
from blotter.plans.records_reports import records_audit
from blotter.plans.saved_counts import saved_counts_merge, valid_counts
from blotter.operators.aggregates import sum_by
from blotter.sources.tables import count_lines, incident_lines


def rows(df, key="key", total="total"):
    return {r[key]: r[total] for r in df.collect()}


def test_line_audit_accounts_for_every_line(spark, odd_tables):
    parts = ["blank_lines", "short_records", "header_rows", "bad_dates", "blank_keys", "counted"]
    for row in line_audit_job(spark, odd_tables).collect():
        assert row["lines_read"] == sum(row[p] for p in parts)


def test_records_audit_accounts_for_every_row(spark, odd_tables):
    parts = ["header_rows", "missing_field", "bad_dates", "blank_keys", "counted"]
    for row in records_audit(spark, odd_tables).collect():
        assert row["rows_read"] == sum(row[p] for p in parts)


def test_audit_counted_equals_report_total(spark, odd_tables):
    audit = {r["report"]: r for r in line_audit_job(spark, odd_tables).collect()}
    full = rows(type_report_job(spark, odd_tables))
    assert sum(full.values()) == audit["type"]["counted"]
    assert len(full) == audit["type"]["groups"]


def test_since_plus_before_is_whole(spark, odd_tables):
    since = "2024-07-01 00:00:00"
    after = rows(type_report_since(spark, odd_tables, since))
    earlier = incident_lines(spark, odd_tables).where(F.col("landed_at") < F.lit(since).cast("timestamp"))
    before = rows(legacy_report(earlier, "type"))
    merged = {k: after.get(k, 0) + before.get(k, 0) for k in set(after) | set(before)}
    assert merged == rows(type_report_job(spark, odd_tables))


def test_result_does_not_depend_on_partitioning(spark, odd_tables):
    lines = incident_lines(spark, odd_tables)
    assert rows(legacy_report(lines.repartition(7), "location")) == rows(legacy_report(lines, "location"))


def test_merging_halves_equals_merging_whole(spark, odd_tables):
    valid = valid_counts(count_lines(spark, odd_tables))
    left, right = valid.where(F.col("file_name") < "saved/by_type"), valid.where(F.col("file_name") >= "saved/by_type")
    halves = sum_by(left, ["key"], "n").unionByName(sum_by(right, ["key"], "n")).withColumnRenamed("total", "n")
    assert rows(sum_by(halves, ["key"], "n")) == rows(saved_counts_merge(spark, odd_tables))


def test_latest_versions_of_halves_merge_into_the_whole(spark, odd_tables):
    from blotter.plans.loading import load
    from blotter.plans.versions import latest_versions, merged_versions

    loaded = load(incident_lines(spark, odd_tables))
    early = loaded.where(F.col("landed_at") < F.lit("2024-07-01 00:00:00").cast("timestamp"))
    late = loaded.where(F.col("landed_at") >= F.lit("2024-07-01 00:00:00").cast("timestamp"))
    merged = merged_versions(latest_versions(early).unionByName(latest_versions(late)))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, latest_versions(loaded).collect()))
