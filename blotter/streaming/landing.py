"""Streams of landed files, and the position ledger that counts each line once.

Landed export files arrive as Parquet files of (file_name, line_no,
landed_at, value) rows in a landing folder; saved result files arrive as
(file_name, value) rows. The file source takes new files oldest first by
modification time, so files are processed in landing order. A micro-batch
is bounded by the size of its files: each batch has a fixed cost, so a
backlog of many small files is taken in few batches.

A file may land again. Each (file_name, line_no) position counts once: its
first landed copy (the least value at equal landed_at). Within a batch the
first copy is chosen by aggregation; positions already counted by earlier
batches are removed with an anti-join against the ledger of counted
positions. The ledger's base is partitioned by a hash bucket of file_name
into 1024 buckets, and a batch reads only the buckets of its own files, so
the share of the base a batch reads is bounded by its file count over 1024.
The few batches after the base are scanned, and only rows of those buckets
take part in the join. Until there is a base, the few batches so far are
joined whole, which takes less time than finding the buckets.

A job gives its parsing to new_positions, so the lines of a batch are parsed
once, and only what its outputs need is kept in memory for them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.lines import POSITION, first_copy
from blotter.streaming.store import BatchStore

LINE_SCHEMA = "file_name string, line_no bigint, landed_at timestamp, value string"
COUNT_LINE_SCHEMA = "file_name string, value string"
POSITION_SCHEMA = "file_name string, line_no bigint"
LEDGER_BUCKETS = 1024
#: Size of the landed files that one micro-batch reads, unless a number of files is given.
BYTES_PER_TRIGGER = 512 * 1024 * 1024


def batch_limit(files_per_trigger: int | None) -> dict[str, str]:
    """The reader option that bounds a micro-batch: by a number of files, or by their size if that is None."""
    return {"maxBytesPerTrigger": str(BYTES_PER_TRIGGER)} if files_per_trigger is None else {"maxFilesPerTrigger": str(files_per_trigger)}


@contextmanager
def one_partition_a_core(spark: SparkSession) -> Iterator[None]:
    """Streams started inside deal their rows and state into one partition a core, or fewer if the session has fewer.

    A batch runs a task for each partition, however few rows it brings: Spark
    doesn't merge small partitions in a stream as it does in other queries.
    A checkpoint keeps the number it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def bucket_of(file_name: Column | str, buckets: int = LEDGER_BUCKETS) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def landed_lines_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed export lines as a stream, oldest files first."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .options(**batch_limit(files_per_trigger))
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def count_lines_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Saved key<TAB>count result lines as a stream, in any order."""
    return (
        spark.readStream.schema(COUNT_LINE_SCHEMA)
        .options(**batch_limit(files_per_trigger))
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def new_positions(
    store: BatchStore,
    committed: dict[int, str],
    batch_id: int,
    run: str,
    batch: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """The first copy of each position of a batch that no earlier batch counted, parsed, once its position is in the ledger.

    parse gets file_name, line_no, landed_at and value, and returns a row for
    each row with its position and what the outputs need. The result is
    persisted; the caller unpersists.
    """
    firsts = fresh = first_copy(batch)
    based = False
    if any(earlier < batch_id for earlier in committed):
        bucket, buckets = bucket_of("file_name"), None
        based = store.has_base("positions", before=batch_id)
        if based:
            firsts = firsts.persist()
            buckets = [r["bucket"] for r in firsts.select(bucket.alias("bucket")).distinct().collect()]
        seen = store.read_appended("positions", POSITION_SCHEMA, committed, before=batch_id, buckets=buckets, bucket=bucket)
        # The ledger takes far less room in its files than in memory, so it must not be broadcast for its small files.
        fresh = firsts.join(seen.hint("merge"), POSITION, "left_anti")
    parsed = parse(fresh).persist()
    # Writing the ledger reads every row, so it also fills the memory that later outputs of the batch read.
    store.append("positions", parsed.select(*POSITION), batch_id, run)
    if based:
        firsts.unpersist()
    return parsed
