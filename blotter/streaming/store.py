"""Exactly-once outputs of a streaming job, committed per micro-batch.

Structured Streaming replays a micro-batch with the same batch id and the
same data after a failure. Each attempt writes its outputs under a fresh
run id, and the batch counts only once its commit marker exists; a
replayed batch that was already committed is skipped, and an attempt that
stopped half way is never read. Nothing is deleted.

Two layouts are used. A snapshot (such as running totals) is written whole
by each batch to batch=ID/run=RUN/NAME, and readers take the latest
committed one. An appended output (such as the ledger of counted positions
or the loaded table) gets one folder per batch, NAME/batch=ID/run=RUN.
Every so often the committed batches are folded into a compacted base,
_bases/NAME/upto=ID/run=RUN, committed by its own marker under
_base_commits/NAME; readers list only the latest base and the committed
batch folders after it, so reads do not grow with the age of the stream.
A base can be split into bucket=K folders, of which a reader opens those
it needs. A batch is not split: writing and listing a folder for each
bucket would take longer than reading the few rows of a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from blotter.sources.versions import new_run_id

COMMITS = "_commits"
BASES = "_bases"
BASE_COMMITS = "_base_commits"
BUCKET = "bucket"


class BatchStore:
    """Committed per-batch outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> dict[int, str]:
        """Batch id to the run that committed it.

        One marker per batch, so this is bounded by the number of batches.
        """
        try:
            markers = self.spark.read.text(f"{self.root}/{COMMITS}/*")
        except AnalysisException:
            return {}
        parts = F.split("value", ",")
        rows = markers.select(parts[0].cast("long").alias("batch"), parts[1].alias("run")).collect()
        return {int(r["batch"]): r["run"] for r in rows}

    def path(self, batch: int, run: str, name: str) -> str:
        return f"{self.root}/batch={batch:012d}/run={run}/{name}"

    def new_attempt(self) -> str:
        return new_run_id()

    def commit(self, batch: int, run: str) -> None:
        self._mark(f"{batch},{run}", f"{self.root}/{COMMITS}/{batch:012d}")

    def _mark(self, value: str, path: str) -> None:
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(value).alias("value"))
        marker.write.mode("errorifexists").text(path)

    def _empty(self, schema: str) -> DataFrame:
        """No rows, made without the Python workers that a DataFrame of Python rows would start."""
        return self.spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")

    def paths(self, name: str, committed: dict[int, str] | None = None, before: int | None = None) -> list[str]:
        done = self.committed() if committed is None else committed
        return [self.path(b, r, name) for b, r in sorted(done.items()) if before is None or b < before]

    def append(self, name: str, df: DataFrame, batch: int, run: str) -> None:
        """Add one batch attempt's rows to an appended output, at NAME/batch=ID/run=RUN."""
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/batch={batch}/run={run}")

    def _base(self, name: str, before: int | None) -> tuple[int, str] | None:
        """(upto, run) of the latest committed compacted base below a batch id, if any."""
        try:
            markers = self.spark.read.text(f"{self.root}/{BASE_COMMITS}/{name}/*")
        except AnalysisException:
            return None
        parts = F.split("value", ",")
        rows = markers.select(parts[0].cast("long").alias("upto"), parts[1].alias("run"))
        if before is not None:
            rows = rows.where(F.col("upto") < before)
        best = rows.orderBy(F.col("upto").desc()).first()
        return (int(best["upto"]), best["run"]) if best else None

    def has_base(self, name: str, before: int | None = None) -> bool:
        """Whether an appended output has a committed compacted base (below before, if given)."""
        return self._base(name, before) is not None

    def read_appended(
        self,
        name: str,
        schema: str,
        committed: dict[int, str] | None = None,
        before: int | None = None,
        buckets: list[int] | None = None,
        bucket: Column | None = None,
    ) -> DataFrame:
        """Rows of an appended output from committed batches (below before, if given).

        The latest compacted base is read together with the committed batch
        folders after it; only those folders are listed. For an output whose
        base is split, bucket gives the bucket of a row, and buckets, when
        given, keeps only the rows of those buckets.
        """
        done = self.committed() if committed is None else committed
        base = self._base(name, before)
        after = base[0] if base else -1
        keep = sorted(b for b in done if b > after and (before is None or b < before))
        split = bucket is not None
        columns = [c.split()[0] for c in schema.split(", ")]
        parts: list[DataFrame] = []
        if base:
            path = f"{self.root}/{BASES}/{name}/upto={base[0]}/run={base[1]}"
            rows = self.spark.read.schema(f"{schema}, {BUCKET} int" if split else schema).option("basePath", path).parquet(path)
            parts.append((rows.where(F.col(BUCKET).isin(buckets)) if split and buckets is not None else rows).select(*columns))
        if keep:
            folders = [f"{self.root}/{name}/batch={b}/run={done[b]}" for b in keep]
            # Batches of earlier releases are split into folders too, which this option reads alike.
            rows = self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)
            parts.append(rows.where(bucket.isin(buckets)) if split and buckets is not None else rows)
        if not parts:
            return self._empty(schema)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def compact(
        self,
        name: str,
        schema: str,
        bucket: Column | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int | None:
        """Fold the latest base and the committed batches after it into a new base.

        combine, when given, reduces the rows (for example to one row per
        key); it must give the same result for any split of its input. The
        new base counts only once its marker is written, so a stop half way
        leaves the old base and the batch folders in charge. Returns the
        last batch id folded in, or None when there was nothing to fold.
        """
        done = self.committed()
        if not done:
            return None
        upto = max(done)
        base = self._base(name, None)
        if base and base[0] >= upto:
            return None
        rows = self.read_appended(name, schema, done, before=upto + 1, bucket=bucket)
        if combine:
            rows = combine(rows)
        run = new_run_id()
        path = f"{self.root}/{BASES}/{name}/upto={upto}/run={run}"
        if bucket is None:
            rows.write.mode("errorifexists").parquet(path)
        else:
            # Rows of a bucket are brought together first, else every task would write a file for each bucket.
            together = rows.withColumn(BUCKET, bucket).hint("rebalance", F.col(BUCKET))
            together.write.mode("errorifexists").partitionBy(BUCKET).parquet(path)
        self._mark(f"{upto},{run}", f"{self.root}/{BASE_COMMITS}/{name}/{upto:012d}-{run}")
        return upto

    def read_latest(self, name: str, schema: str, committed: dict[int, str] | None = None, before: int | None = None) -> DataFrame:
        """One output of the latest committed batch (empty if none)."""
        found = self.paths(name, committed, before)
        if not found:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(found[-1])
