"""Streaming jobs that keep reports and tables up to date as files land.

Every job reads a landing folder with Structured Streaming and keeps its
progress in a checkpoint folder, so a restart resumes after the last
committed micro-batch: no line is lost or counted twice. Line-based jobs
handle each micro-batch in foreachBatch: they drop positions already
counted, count the rest and fold the counts into the running totals, and
commit the batch's outputs together (see BatchStore). The saved-counts
merge and the watermarked day counts need no position ledger and use
Structured Streaming's own state store instead.

Each start_* function returns the started query. With available_now (the
default) the query processes everything that has landed and stops, which
suits scheduled incremental runs; without it the query keeps running.
files_per_trigger bounds a micro-batch by a number of files instead of by
their size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.csv import DATE
from blotter.functions.counts import path_segment
from blotter.operators.aggregates import exact_sum
from blotter.operators.lines import POSITION, csv_split_view, csv_view, legacy_view, loaded_columns
from blotter.operators.outcomes import with_line_outcomes
from blotter.functions.dates import utc_day
from blotter.functions.text import incident_time_utc
from blotter.operators.counts import parsed_count_lines
from blotter.plans.versions import KEPT_FIELDS, VERSION_COLUMNS, latest_versions, merged_versions
from blotter.streaming.landing import (
    bucket_of,
    count_lines_stream,
    POSITION_SCHEMA,
    landed_lines_stream,
    new_positions,
    one_partition_a_core,
)
from blotter.streaming.store import BatchStore

TOTALS = "totals"
LOADED_SCHEMA = (
    "file_name string, line_no bigint, landed_at timestamp, id string, case_number string, date string, "
    "block string, offense_code string, primary_type string, description string, location_description string, "
    "arrest string, domestic string, beat string, district string, ward string, community_area string, "
    "fbi_code string, x_coordinate string, y_coordinate string, updated_on string, latitude string, "
    "longitude string, location string"
)
LOADED_COLUMNS = [c.split()[0] for c in LOADED_SCHEMA.split(", ")]
VERSIONS_SCHEMA = (
    "id string, file_name string, line_no bigint, landed_at timestamp, versions bigint, "
    "primary_type string, arrest string, updated_on string"
)


def _start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with one_partition_a_core(stream.sparkSession):
        return writer.start()


# Appended outputs are folded into a compacted base every this many batches.
COMPACT_EVERY = 50
LEDGER = [("positions", POSITION_SCHEMA, "file_name", None)]
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string"


def _exactly_once(
    store: BatchStore,
    process: Callable[[DataFrame, int, str, dict[int, str]], None],
    appended: list | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """Wrap a batch handler so each batch id commits at most once.

    The commit markers are read once, by the first batch after a start.
    After every compact_every committed batches, each appended output
    (name, schema, column that deals rows into buckets, combine) is folded into a new base.
    """

    committed: dict[int, str] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not committed:
            committed.update(store.committed())
        if batch_id in committed:
            return
        run = store.new_attempt()
        process(batch, batch_id, run, committed)
        store.commit(batch_id, run)
        committed[batch_id] = run
        if appended and (batch_id + 1) % compact_every == 0:
            for name, schema, bucket, combine in appended:
                store.compact(name, schema, bucket=bucket and bucket_of(bucket), combine=combine)

    return handle


def _fold_totals(store: BatchStore, committed, batch_id: int, run: str, counted: DataFrame, keys: list[str], schema: str) -> None:
    """Write the running totals with one more for each counted row's keys."""
    previous = store.read_latest(TOTALS, schema, committed, before=batch_id)
    ones = counted.select(*keys, F.lit(1).cast("long").alias("total"))
    merged = ones.unionByName(previous).groupBy(*keys).agg(F.sum("total").cast("long").alias("total"))
    merged.write.mode("errorifexists").parquet(store.path(batch_id, run, TOTALS))


def _line_report_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    output: str,
    report: str,
    csv: bool,
    rejects: bool,
    available_now: bool,
    files_per_trigger: int | None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    store = BatchStore(spark, output)
    schema = "key string, total bigint"

    def parse(lines: DataFrame) -> DataFrame:
        view = with_line_outcomes(csv_split_view(lines) if csv else legacy_view(lines), [report], csv=csv)
        date_text = [F.get(F.col("fields"), DATE).alias("date_text")] if rejects else []
        return view.select(*POSITION, f"{report}_outcome.*", *date_text)

    def process(batch: DataFrame, batch_id: int, run: str, committed: dict[int, str]) -> None:
        outcomes = new_positions(store, committed, batch_id, run, batch, parse)
        _fold_totals(store, committed, batch_id, run, outcomes.where(F.col("status") == "counted"), ["key"], schema)
        if rejects:
            bad = outcomes.where(F.col("status") == "bad_date").select(*POSITION, "date_text")
            bad.write.mode("errorifexists").parquet(store.path(batch_id, run, "bad_dates"))
        outcomes.unpersist()

    stream = landed_lines_stream(spark, landing, files_per_trigger)
    return _start(stream, _exactly_once(store, process, LEDGER, compact_every), checkpoint, available_now)


def start_type_counts_stream(
    spark, landing, checkpoint, output, available_now=True, files_per_trigger=None, compact_every=COMPACT_EVERY
):
    """Legacy by-type counts; a file_name already processed adds nothing."""
    return _line_report_stream(
        spark, landing, checkpoint, output, "type", False, False, available_now, files_per_trigger, compact_every
    )


def start_arrest_counts_stream(
    spark, landing, checkpoint, output, available_now=True, files_per_trigger=None, compact_every=COMPACT_EVERY
):
    """Legacy Arrested and Not Arrested counts."""
    return _line_report_stream(
        spark, landing, checkpoint, output, "arrest", False, False, available_now, files_per_trigger, compact_every
    )


def start_year_counts_stream(
    spark, landing, checkpoint, output, available_now=True, files_per_trigger=None, compact_every=COMPACT_EVERY
):
    """Legacy per-year counts; late incidents count into their old years, bad-date lines are kept aside."""
    return _line_report_stream(
        spark, landing, checkpoint, output, "year", False, True, available_now, files_per_trigger, compact_every
    )


def start_location_counts_stream(
    spark, landing, checkpoint, output, available_now=True, files_per_trigger=None, compact_every=COMPACT_EVERY
):
    """Per-location counts under proper CSV parsing."""
    return _line_report_stream(
        spark, landing, checkpoint, output, "location", True, False, available_now, files_per_trigger, compact_every
    )


def start_landing_day_type_counts_stream(
    spark, landing, checkpoint, output, available_now=True, files_per_trigger=None, compact_every=COMPACT_EVERY
):
    """Counts per landing day and lower-cased type (CSV rules), by each position's first landing.

    Files arrive in landing order, so once a batch holds a later landing day
    the earlier days are complete: their rows are then emitted once, as the
    batch's 'closed' output.
    """
    store = BatchStore(spark, output)
    schema = "day date, type string, total bigint"

    def parse(lines: DataFrame) -> DataFrame:
        view = with_line_outcomes(csv_split_view(lines), ["type"], csv=True)
        return view.select(*POSITION, utc_day("landed_at").alias("day"), "type_outcome.status", F.col("type_outcome.key").alias("type"))

    def process(batch: DataFrame, batch_id: int, run: str, committed: dict[int, str]) -> None:
        outcomes = new_positions(store, committed, batch_id, run, batch, parse)
        _fold_totals(store, committed, batch_id, run, outcomes.where(F.col("status") == "counted"), ["day", "type"], schema)
        # The watermark is one row, the latest landing day so far.
        earlier = store.read_latest("watermark", "day date", committed, before=batch_id).scalar()
        watermark = store.path(batch_id, run, "watermark")
        latest_day = spark.range(0, 1, 1, 1).select(F.greatest(outcomes.agg(F.max("day")).scalar(), earlier).alias("day"))
        latest_day.write.mode("errorifexists").parquet(watermark)
        latest = spark.read.schema("day date").parquet(watermark).scalar()
        totals = spark.read.schema(schema).parquet(store.path(batch_id, run, TOTALS))
        closed = totals.where((F.col("day") < latest) & ((F.col("day") >= earlier) | earlier.isNull()))
        closed.write.mode("errorifexists").parquet(store.path(batch_id, run, "closed"))
        outcomes.unpersist()

    stream = landed_lines_stream(spark, landing, files_per_trigger)
    return _start(stream, _exactly_once(store, process, LEDGER, compact_every), checkpoint, available_now)


def start_incident_lines_load_stream(
    spark, landing, checkpoint, output, available_now=True, files_per_trigger=None, compact_every=COMPACT_EVERY
):
    """Append each batch's loadable positions to the loaded table; quarantine bad quotes and short lines."""
    store = BatchStore(spark, output)

    def parse(lines: DataFrame) -> DataFrame:
        return csv_view(lines).select(*POSITION, "landed_at", "fields", "status")

    def process(batch: DataFrame, batch_id: int, run: str, committed: dict[int, str]) -> None:
        view = new_positions(store, committed, batch_id, run, batch, parse)
        loaded = view.where(F.col("status").isNull()).select(*POSITION, "landed_at", *loaded_columns())
        store.append("loaded", loaded, batch_id, run)
        bad = view.where(F.col("status").isin("bad_quotes", "short")).select(*POSITION, F.col("status").alias("reason"))
        store.append("quarantine", bad, batch_id, run)
        view.unpersist()

    appended = [*LEDGER, ("loaded", LOADED_SCHEMA, None, None), ("quarantine", QUARANTINE_SCHEMA, None, None)]
    stream = landed_lines_stream(spark, landing, files_per_trigger)
    return _start(stream, _exactly_once(store, process, appended, compact_every), checkpoint, available_now)


def start_latest_incident_versions_stream(
    spark, landing, checkpoint, output, available_now=True, files_per_trigger=None, compact_every=COMPACT_EVERY
):
    """Keep the latest version of each incident id as files land.

    Each batch appends only its own latest version per id, over positions no
    earlier batch counted, so a batch writes in proportion to its input.
    Readers merge the committed deltas with one aggregation: the version
    with the latest landed_at, then file_name, then line_no, wins, and the
    version counts add up (each position is counted once).
    """
    store = BatchStore(spark, output)

    def parse(lines: DataFrame) -> DataFrame:
        view = csv_view(lines).select(*POSITION, "landed_at", "status", *loaded_columns())
        return view.select(*POSITION, "landed_at", "status", "id", *KEPT_FIELDS)

    def process(batch: DataFrame, batch_id: int, run: str, committed: dict[int, str]) -> None:
        view = new_positions(store, committed, batch_id, run, batch, parse)
        store.append("versions", latest_versions(view.where(F.col("status").isNull())), batch_id, run)
        view.unpersist()

    def combine(rows: DataFrame) -> DataFrame:
        return merged_versions(rows).select(*VERSION_COLUMNS)

    appended = [*LEDGER, ("versions", VERSIONS_SCHEMA, None, combine)]
    stream = landed_lines_stream(spark, landing, files_per_trigger)
    return _start(stream, _exactly_once(store, process, appended, compact_every), checkpoint, available_now)


def start_saved_counts_merge_stream(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    output: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Running per-report totals of saved counts, and the malformed lines kept aside.

    Every row counts, so the totals are a plain streaming aggregation kept in
    the state store; each batch publishes the complete totals. Malformed
    lines go to an exactly-once Parquet file sink.
    """
    store = BatchStore(spark, output)
    parsed = parsed_count_lines(count_lines_stream(spark, folder, files_per_trigger))
    valid = parsed.where(F.col("reason").isNull()).withColumn("report", path_segment("file_name", 1))
    totals = valid.groupBy("report", "key").agg(exact_sum("n").cast("long").alias("total"))

    def process(batch: DataFrame, batch_id: int, run: str, committed: dict[int, str]) -> None:
        batch.write.mode("errorifexists").parquet(store.path(batch_id, run, TOTALS))

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_exactly_once(store, process))
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/totals")
    )
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "value", "reason")
    side = (
        bad.writeStream.format("parquet")
        .option("path", f"{output.rstrip('/')}.malformed")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/malformed")
    )
    if available_now:
        writer, side = writer.trigger(availableNow=True), side.trigger(availableNow=True)
    with one_partition_a_core(spark):
        return [writer.start(), side.start()]


def start_incident_day_counts_watermarked(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    output: str,
    lateness: str = "30 days",
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Lines per incident day with a lateness limit, written as each day closes.

    The event time is the incident time of each loadable line, read as UTC.
    Lines dated after they landed can't be right and would close days too
    early; they take no part, nor do lines without a readable date. A day is
    closed and written once the watermark (the latest incident time seen,
    less the lateness) passes its end; an incident older than the
    watermark when it arrives is dropped. A file position counts once: a
    copy landing again within the lateness is dropped as a duplicate (the
    state for it expires with the watermark), and a later copy is too late
    anyway. Output: day, lines.
    """
    # A small file is read by one task, so its lines are dealt out, as their state is, before they are parsed.
    stream = landed_lines_stream(spark, landing, files_per_trigger).repartition(*POSITION)
    loaded = csv_view(stream).where(F.col("status").isNull()).select(*POSITION, "landed_at", *loaded_columns())
    timed = loaded.select(*POSITION, "landed_at", incident_time_utc("date").alias("incident_at"))
    timed = timed.where(F.col("incident_at") <= F.col("landed_at")).drop("landed_at")
    days = (
        timed.withWatermark("incident_at", lateness)
        .dropDuplicatesWithinWatermark(POSITION)
        .groupBy(F.window("incident_at", "1 day"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(utc_day(F.col("window.start")).alias("day"), "lines")
    )
    writer = (
        days.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with one_partition_a_core(spark):
        return writer.start()


def read_totals(spark: SparkSession, output: str, schema: str = "key string, total bigint") -> DataFrame:
    """The running totals of a report stream after its latest committed batch."""
    return BatchStore(spark, output).read_latest(TOTALS, schema)


def read_loaded(spark: SparkSession, output: str) -> DataFrame:
    """The loaded table built by the load stream: every committed batch's rows."""
    return BatchStore(spark, output).read_appended("loaded", LOADED_SCHEMA).select(*LOADED_COLUMNS)


def read_current_versions(spark: SparkSession, output: str) -> DataFrame:
    """The current-state table of the latest-versions stream: committed deltas merged per id."""
    deltas = BatchStore(spark, output).read_appended("versions", VERSIONS_SCHEMA).select(*VERSION_COLUMNS)
    return merged_versions(deltas).select(*VERSION_COLUMNS)
