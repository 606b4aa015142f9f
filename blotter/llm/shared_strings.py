"""Removal of long byte strings that occur anywhere else, by merged Burrows-Wheeler transforms.

A window is a string of 400 bytes. Text is dealt out by content, so that equal
windows meet: the least hash among a window's 320-byte stretches is its core.
Neighbouring windows on one core form a segment, and equal windows always have
equal cores. Segments whose core occurs once hold nothing repeated. Equal
segments are counted, and each different one is looked at once.

Different segments on one core are compared as strings of the bytes before the
core, the core as a single symbol, and the bytes after it. A window is then a
string of 81 symbols. Strings are gathered in shards, each with a
Burrows-Wheeler transform of its own. The transforms are merged without
sorting suffixes again: an interleave of all shards, at first one after the
other, is refined by one symbol a step, which moves every suffix to the one
before it. Neighbours that no step has parted share a prefix of so many
symbols; after 81 steps they are the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import mixed, row_slices, text_bytes
from blotter.operators.components import materialized

WINDOW_BYTES = 400
CORE_BYTES = 320
#: Symbols of a window in which the core is one.
DEPTH = WINDOW_BYTES - CORE_BYTES + 1
#: Windows hashed at once.
CHUNK_BYTES = 1 << 19
#: Different segments compared at once, and symbols in one shard, about.
BLOCK_SEGMENTS = 20_000
SHARD_SYMBOLS = 1 << 18

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


#: Powers for as many bytes as are hashed at once.
_UP, _DOWN = _powers(_FACTOR, CHUNK_BYTES + WINDOW_BYTES), _powers(_INVERSE, CHUNK_BYTES + WINDOW_BYTES)


class StretchHashes:
    """64-bit hashes of any stretches of some bytes, from sums over all that stand before."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * _UP[: len(data)], out=self.sums[1:])

    def between(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * _DOWN[starts])


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbours."""
    span = 1
    while 2 * span <= width:
        x, span = np.minimum(x[: len(x) - span], x[span:]), 2 * span
    rest = width - span
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1 and so on, then the same for the next start."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments with their first byte, number of windows, core and a hash of the whole."""
    for batch in batches:
        for rows in row_slices(batch):
            data, bounds = text_bytes(rows.column("text"))
            for low in range(0, max(0, len(data) - WINDOW_BYTES + 1), CHUNK_BYTES):
                piece = data[low : low + CHUNK_BYTES + WINDOW_BYTES - 1]
                first = np.clip(bounds[:-1] - low, 0, CHUNK_BYTES)
                sizes = np.maximum(np.clip(bounds[1:] - low - WINDOW_BYTES + 1, 0, CHUNK_BYTES) - first, 0)
                owner, at = np.repeat(np.arange(len(sizes)), sizes), _ranges(first, sizes)
                if not len(at):
                    continue
                hashes = StretchHashes(piece)
                stretches = hashes.between(slice(0, len(piece) + 1 - CORE_BYTES), slice(CORE_BYTES, None))
                cores = _lowest(stretches, DEPTH)[at]
                # A core also changes where the windows have left its place and go on to an equal one.
                new = np.concatenate(([True], (cores[1:] != cores[:-1]) | (owner[1:] != owner[:-1]) | (stretches[at[:-1]] == cores[:-1])))
                heads = np.flatnonzero(new)
                windows = np.diff(np.append(heads, len(at)))
                starts, owner = at[heads], owner[heads]
                columns = [
                    rows.column("row").take(pa.array(owner)),
                    pa.array(starts + low - bounds[owner]),
                    pa.array(windows.astype(np.int32)),
                    pa.array(cores[heads].view(np.int64)),
                    pa.array(hashes.between(starts, starts + windows + WINDOW_BYTES - 1).view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "at", "windows", "core", "seal"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after the core of each wanted segment."""
    for batch in batches:
        for rows in row_slices(batch):
            out = []
            for text, row, wanted in zip(rows.column("text"), rows.column("row").to_pylist(), rows.column("wanted").to_pylist(), strict=True):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                for s in wanted:
                    run = data[s["at"] : s["at"] + s["windows"] + WINDOW_BYTES - 1]
                    head = StretchHashes(run[:WINDOW_BYTES]).between(slice(0, DEPTH), slice(CORE_BYTES, None))
                    before = int(np.argmax(head.view(np.int64) == s["core"]))
                    around = run[:before].tobytes() + run[before + CORE_BYTES :].tobytes()
                    out.append((row, s["at"], s["core"], s["seal"], s["once"], before, around))
            columns = zip(*out, strict=True) if out else [()] * 7
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.binary())
            names = ["row", "at", "core", "seal", "once", "before", "around"]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names)


def shard_transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of strings that each end with a 0: the suffixes in order, the symbol before each, and the rank of the suffix one longer.

    No two strings are equal. Ends sort first, in order of the strings.
    """
    n, ends = len(symbols), symbols == 0
    strings = int(ends.sum())
    rank = symbols.astype(np.int64) + strings
    rank[ends] = np.arange(strings)
    span = 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: n - span] = rank[span:] + 1
        pair = rank * (max(n, int(rank.max()) + 1) + 1) + after
        order = np.argsort(pair, kind="stable")
        new = np.concatenate(([0], np.diff(pair[order]) != 0))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(new)
        span *= 2
        if new.sum() == n - 1:
            return order, symbols[order - 1], rank[order - 1]


def merged_transforms(shards: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in the order of their first `depth` symbols, and whether each shares these with the one above it.

    shards: per shard, the symbol before each suffix and the rank of the
    suffix one longer. Suffixes are numbered through all shards.
    """
    before = np.concatenate([s for s, _ in shards])
    offsets = np.cumsum([0, *(len(s) for s, _ in shards)])
    longer = np.concatenate([r + o for (_, r), o in zip(shards, offsets, strict=False)])
    ends = np.concatenate([o + np.arange(np.count_nonzero(s == 0)) for (s, _), o in zip(shards, offsets, strict=False)])
    interleave, group = np.arange(len(before)), np.zeros(len(before), dtype=np.int64)
    parted = np.ones(len(before), dtype=bool)
    for _ in range(depth):
        symbols = before[interleave]
        inner = np.flatnonzero(symbols)
        inner = inner[np.argsort(symbols[inner], kind="stable")]
        symbols, group = symbols[inner], group[inner]
        interleave = np.concatenate((ends, longer[interleave[inner]]))
        parted[len(ends) + 1 :] = (symbols[1:] != symbols[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(parted)
    return interleave, ~parted


def repeated_windows(segments: pd.DataFrame) -> pd.DataFrame:
    """row, from_byte, to_byte under windows that also occur in another of the segments, or twice in one; of segments that occur once."""
    segments = segments.drop_duplicates(["core", "seal"])
    sizes = segments["around"].map(len).to_numpy() + 2
    starts = np.cumsum(sizes) - sizes
    cores = starts + segments["before"].to_numpy()
    kinds, core = np.unique(segments["core"], return_inverse=True)
    symbols = np.zeros(int(sizes.sum()), dtype=np.min_scalar_type(len(kinds) + 257))
    inner = np.ones(len(symbols), dtype=bool)
    inner[cores] = inner[starts + sizes - 1] = False
    symbols[cores] = core + 257
    symbols[inner] = np.frombuffer(b"".join(segments["around"]), dtype=np.uint8).astype(symbols.dtype) + 1
    cuts = np.append(starts[np.flatnonzero(np.diff(starts // SHARD_SYMBOLS, prepend=-1))], len(symbols))
    transforms = [shard_transform(symbols[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    places = np.concatenate([order + a for (order, _, _), a in zip(transforms, cuts, strict=False)])
    interleave, alike = merged_transforms([t[1:] for t in transforms], DEPTH)
    found = np.sort(places[interleave[alike | np.append(alike[1:], False)]])

    owner = np.searchsorted(starts, found, side="right") - 1
    new = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(new[1:], len(found)) - 1
    of = owner[new]
    first_byte = segments["at"].to_numpy()[of] + found[new] - starts[of]
    spans = pd.DataFrame({"row": segments["row"].to_numpy()[of], "from_byte": first_byte, "to_byte": first_byte + found[last] - found[new] + WINDOW_BYTES})
    return spans[segments["once"].to_numpy()[of]]


SPANS = "row long, from_byte long, to_byte long"


def shared_spans(texts: DataFrame) -> DataFrame:
    """row, from_byte, to_byte: stretches under windows that occur elsewhere too; stretches may overlap.

    texts: doc_id, text (never null) and row, a number of its own for each row.
    """
    found = materialized(texts.select("text", "row").mapInArrow(_segments, "row long, at long, windows int, core long, seal long"))
    cores = found.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("seal").alias("low"), F.max("seal").alias("high"))
    shared = materialized(found.join(cores.where("n > 1").selectExpr("core", "low < high AS varied"), "core"))
    kinds = shared.where("varied").groupBy("core", "seal").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "at", "windows")).alias("first"))
    kinds = materialized(kinds)
    end = (F.col("at") + F.col("windows") + WINDOW_BYTES - 1).alias("to_byte")
    often = shared.where("varied").join(kinds.where("n > 1").select("core", "seal"), ["core", "seal"])
    whole = shared.where("NOT varied").select("row", "at", end).unionByName(often.select("row", "at", end)).withColumnRenamed("at", "from_byte")

    # A core with very many different segments is cut into blocks, and each pair of blocks is compared.
    sizes = kinds.groupBy("core").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SEGMENTS).cast("int").alias("blocks"))
    wanted = F.struct("first.at", "first.windows", "core", "seal", (F.col("n") == 1).alias("once"))
    lists = kinds.groupBy(F.col("first.row").alias("wanted_row")).agg(F.collect_list(wanted).alias("wanted"))
    runs = texts.join(lists, F.col("row") == F.col("wanted_row")).select("doc_id", "text", "row", "wanted")
    runs = runs.mapInArrow(_surroundings, "row long, at long, core long, seal long, once boolean, before int, around binary")
    runs = runs.join(sizes, "core").withColumn("own", F.pmod("seal", "blocks"))
    dealt = runs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    shards = 1 + kinds.count() // BLOCK_SEGMENTS
    keys = [F.pmod(F.xxhash64("core"), F.lit(shards)).alias("shard"), F.least("own", "other").alias("block1"), F.greatest("own", "other").alias("block2")]
    return whole.unionByName(dealt.groupBy(*keys).applyInPandas(repeated_windows, SPANS))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch):
            out = []
            for text, spans in zip(rows.column("text"), rows.column("spans"), strict=True):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                if not spans.is_valid:
                    out.append((len(data), 0, 0, data.tobytes()))
                    continue
                marks = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(marks, spans.values.field("from_byte").to_numpy(), 1)
                np.add.at(marks, spans.values.field("to_byte").to_numpy(), -1)
                gone = np.cumsum(marks)[:-1] > 0
                runs = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            columns = zip(*out, strict=True) if out else [()] * 4
            arrays = [pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_shared_strings(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept for a table with doc_id and text.

    Every byte under a window that occurs anywhere else goes, at all its
    places; n_spans counts the stretches removed. kept holds the bytes left,
    which may begin or end within a character. Null texts count as empty.
    Rows are told apart by a 64-bit hash of doc_id and text: rows that repeat
    both count as one document. An empty table gives no rows; other columns take no part.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = shared_spans(texts).groupBy(F.col("row").alias("marked_row")).agg(F.collect_list(F.struct("from_byte", "to_byte")).alias("spans"))
    marked = texts.join(spans, F.col("row") == F.col("marked_row"), "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(_without_spans, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_shared_strings(spark: SparkSession, source: str) -> DataFrame:
    """Per document of the table: its bytes, those removed, the stretches they form, and a digest of the bytes left."""
    left = without_shared_strings(spark.read.parquet(f"{source}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
