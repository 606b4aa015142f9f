"""A backlog of small landed files is taken in few micro-batches, each with few ledger files."""

import pytest

from blotter.streaming import jobs
from blotter.streaming.jobs import read_totals, start_type_counts_stream
from blotter.streaming.landing import bucket_of
from blotter.streaming.store import BatchStore


def test_small_files_share_a_batch(spark, tmp_path):
    lines = spark.range(40).selectExpr(
        "concat('export-', id % 20) AS file_name", "id AS line_no", "timestamp'2024-03-01' AS landed_at", "'1,2,3,4,5,Theft,7,Street,true,10,11,12' AS value"
    )
    lines.repartition(20, "line_no").write.parquet(f"{tmp_path}/landing")
    start_type_counts_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/out").awaitTermination()
    assert len(list((tmp_path / "out").glob("batch=*"))) == 1
    assert len(list((tmp_path / "out" / "positions").glob("batch=*/run=*/bucket=*/part-*.parquet"))) <= 20
    assert [tuple(row) for row in read_totals(spark, f"{tmp_path}/out").collect()] == [("theft", 40)]


@pytest.mark.parametrize(
    "start",
    [
        jobs.start_incident_day_counts_watermarked,
        jobs.start_saved_counts_merge_stream,
        jobs.start_type_counts_stream,
        jobs.start_incident_lines_load_stream,
        jobs.start_landing_day_type_counts_stream,
        jobs.start_latest_incident_versions_stream,
        jobs.start_location_counts_stream,
        jobs.start_year_counts_stream,
    ],
)
def test_small_batches_run_a_task_a_core_at_most(spark, tmp_path, start):
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    line = "concat_ws(',', id, 'HX1', '03/01/2024 10:00:00 AM', '5', '6', 'Theft', '7', 'Street', 'true', repeat('1,', 12))"
    lines = spark.range(9).selectExpr("'export' AS file_name", "id AS line_no", "timestamp'2024-03-02' AS landed_at", f"{line} AS value")
    lines.write.parquet(f"{tmp_path}/landing")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 40))
    try:
        started = start(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/out")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 40)
        for query in started if isinstance(started, list) else [started]:
            query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    offsets = [path.read_text() for path in tmp_path.glob("checkpoint/**/offsets/0")]
    assert offsets and all(f'"spark.sql.shuffle.partitions":"{cores}"' in text for text in offsets)


LINE = "concat_ws(',', id, 'HX1', '03/01/2024 10:00:00 AM', '5', '6', 'Theft', '7', 'Street', 'true', repeat('1,', 12))"


@pytest.mark.parametrize(
    "start",
    [
        jobs.start_incident_lines_load_stream,
        jobs.start_landing_day_type_counts_stream,
        jobs.start_latest_incident_versions_stream,
        jobs.start_location_counts_stream,
        jobs.start_year_counts_stream,
    ],
)
def test_a_batch_writes_its_positions_in_few_files(spark, tmp_path, start):
    lines = spark.range(90).selectExpr("concat('export-', id) AS file_name", "id AS line_no", "timestamp'2024-03-02' AS landed_at", f"{LINE} AS value")
    lines.write.parquet(f"{tmp_path}/landing")
    start(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/out").awaitTermination()
    written = list((tmp_path / "out" / "positions").rglob("part-*.parquet"))
    assert 1 <= len(written) <= spark.sparkContext.defaultParallelism
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/out/positions").distinct().count() == 90


@pytest.mark.parametrize("compact_every", [1, 50])
def test_positions_that_an_earlier_release_wrote_still_count_once(spark, tmp_path, compact_every):
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    lines = spark.range(30).selectExpr("concat('export-', id % 10) AS file_name", "id AS line_no", "timestamp'2024-03-02' AS landed_at", f"{LINE} AS value")
    lines.where("line_no < 20").write.parquet(landing)
    # What an earlier release left of its first batch: its ledger has a folder for each bucket.
    store = BatchStore(spark, out)
    counted = lines.where("line_no < 20").select("file_name", "line_no", bucket_of("file_name").alias("bucket"))
    counted.write.partitionBy("bucket").parquet(f"{out}/positions/batch=0/run=earlier")
    spark.sql("SELECT 'theft' AS key, 20L AS total").write.parquet(store.path(0, "earlier", "totals"))
    store.commit(0, "earlier")
    for _ in range(3):
        start_type_counts_stream(spark, landing, f"{tmp_path}/checkpoint", out, compact_every=compact_every).awaitTermination()
        lines.write.mode("append").parquet(landing)
    assert [tuple(row) for row in read_totals(spark, out).collect()] == [("theft", 30)]


@pytest.mark.parametrize(
    "start, jobs_of_two_batches",
    [
        (jobs.start_location_counts_stream, 15),
        (jobs.start_incident_lines_load_stream, 14),
        (jobs.start_landing_day_type_counts_stream, 30),
        (jobs.start_latest_incident_versions_stream, 14),
    ],
)
def test_a_batch_starts_few_jobs(spark, tmp_path, start, jobs_of_two_batches):
    lines = spark.range(40).selectExpr("concat('export-', id) AS file_name", "id AS line_no", "timestamp'2024-03-02' AS landed_at", f"{LINE} AS value")
    for half in ("line_no < 20", "line_no >= 20"):
        lines.where(half).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    query = start(spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", f"{tmp_path}/out", files_per_trigger=1)
    query.awaitTermination()
    assert len(list((tmp_path / "out" / "positions").glob("batch=*"))) == 2
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) <= jobs_of_two_batches
