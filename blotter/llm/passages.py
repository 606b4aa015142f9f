"""Repeated passages of 20 words and more, removed wherever they occur again.

A window is 20 consecutive words. Windows are matched with compressed
full-text indexes: each shard of the corpus gets an FM-index, a wavelet
matrix over its Burrows-Wheeler transform, and runs of words are streamed
through it by backward search, which gives their matching statistics up to
20 words and with them the place where each window occurs first.

Shards must hold all occurrences of a window, so text is dealt out by
content. The smallest hash among a window's six-word runs is its anchor.
Neighbouring windows on one anchor form a segment, and equal windows always
have equal anchors. Segments whose anchor occurs once hold nothing repeated.
Of segments that are equal as a whole only the first is indexed; the others
are repeats in full. That keeps frequent passages small before they meet in a shard.

A passage that stands in many different surroundings still gives many
different segments at its edges. Where an anchor has too many for one shard,
its windows are not indexed: the first place of each is found by an
aggregation over 128-bit hashes, so no task holds all copies of a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import find_words, mixed, row_slices, run_hashes
from blotter.operators.components import materialized

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
#: Words in one index, about.
SHARD_WORDS = 400_000
#: The windows of an anchor with more different segments than this are compared by hashes, outside the indexes.
COMMON_ANCHOR = 5_000


class WordIndex:
    """An FM-index of word numbers: suffixes in order, and a wavelet matrix of the word before each."""

    def __init__(self, text: np.ndarray, depth: int = WINDOW_WORDS) -> None:
        """text: numbers from 0, in which no two suffixes are equal; depth: the match length to keep track of, 16 to 32."""
        n = len(text)
        rank, span, half = text.astype(np.int64), 1, None
        while True:
            if span == 16:
                half = rank
            after = np.full(n, -1, dtype=np.int64)
            after[: max(0, n - span)] = rank[span:]
            pair = rank * (n + 1) + after + 1
            order = np.argsort(pair, kind="stable")
            new = np.concatenate(([0], pair[order][1:] != pair[order][:-1]))
            rank = np.empty(n, dtype=np.int64)
            rank[order] = np.cumsum(new)
            span *= 2
            if span > depth and new.sum() == n - 1:
                break
        self.suffixes, self.depth = order, depth
        # Neighbouring suffixes that share `depth` words are one group.
        offset = np.minimum(order + depth - 16, n - 1)
        fresh = np.concatenate(([True], (np.diff(half[order]) != 0) | (np.diff(half[offset]) != 0)))
        heads = np.flatnonzero(fresh)
        self.group = np.cumsum(fresh) - 1
        self.heads = np.append(heads, n)
        self.first = np.minimum.reduceat(order, heads)
        before = text[order - 1]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (before >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate((packed, np.zeros(16 - len(packed) % 8, dtype=np.uint8))).view(np.uint64)
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((bit, packed, counts, int(n - ones.sum())))
            before = np.concatenate((before[~ones], before[ones]))
        symbols = np.arange(len(self.smaller) - 1)
        self.bottom = self._down(np.zeros(len(symbols), dtype=np.int64), symbols)

    def _down(self, at: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Where the first `at` entries of the transform lead for a symbol, through all levels."""
        for bit, packed, counts, zeros in self.levels:
            word, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = counts[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def extended(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with symbol, then go on like those from low to high."""
        base = self.smaller[symbol] - self.bottom[symbol]
        return base + self._down(low, symbol), base + self._down(high, symbol)

    def first_places(self, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and first occurrence of every run of `depth` words in the given stretches of the indexed text."""
        low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(self.suffixes), dtype=np.int64)
        found = []
        for step in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero(lengths >= step)
            at = starts[live] + lengths[live] - step
            low[live], high[live] = self.extended(low[live], high[live], self.text_at(at))
            if step >= self.depth:
                group = self.group[low[live]]
                low[live], high[live] = self.heads[group], self.heads[group + 1]
                found.append((at, self.first[group]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (starts[:0], starts[:0])

    def text_at(self, at: np.ndarray) -> np.ndarray:
        """The words at some positions, from the order of the suffixes."""
        if not hasattr(self, "places"):
            self.places = np.empty(len(self.suffixes), dtype=np.int64)
            self.places[self.suffixes] = np.arange(len(self.suffixes))
        return np.searchsorted(self.smaller, self.places[at], side="right") - 1


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbours."""
    span = 1
    while 2 * span <= width:
        x, span = np.minimum(x[: len(x) - span], x[span:]), 2 * span
    rest = width - span
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch):
            words = find_words(rows.column("text"))
            if len(words.hashes) < WINDOW_WORDS:
                continue
            runs = run_hashes(words.hashes, ANCHOR_WORDS)
            anchors = _lowest(runs, WINDOW_WORDS - ANCHOR_WORDS + 1)
            windows = np.maximum(words.counts() - WINDOW_WORDS + 1, 0)
            before = np.cumsum(windows) - windows
            owner = np.repeat(np.arange(len(windows)), windows)
            if not len(owner):
                continue
            within = np.arange(len(owner)) - before[owner]
            at = words.text_starts[owner] + within
            anchor = anchors[at]
            # A new anchor begins where its value changes, or where the window has left the place of the last one.
            new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (runs[at[:-1]] == anchor[:-1]) | (owner[1:] != owner[:-1])))
            heads = np.flatnonzero(new)
            lengths = np.diff(np.append(heads, len(at)))
            seals = np.add.reduceat(mixed(run_hashes(words.hashes, WINDOW_WORDS)[at]), heads)
            columns = [
                rows.column("doc_id").take(pa.array(owner[heads])),
                pa.array(within[heads].astype(np.int32)),
                pa.array(lengths.astype(np.int32)),
                pa.array(anchor[heads].view(np.int64)),
                pa.array(mixed(seals).view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "windows", "anchor", "seal"])


def _shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each wanted segment, with the anchor that deals it out."""
    for batch in batches:
        for rows in row_slices(batch):
            words, out = find_words(rows.column("text")), []
            for i, wanted in enumerate(rows.column("wanted").to_pylist()):
                own = words.hashes[words.text_starts[i] : words.text_starts[i + 1]]
                for s in wanted:
                    run = own[s["at"] : s["at"] + s["windows"] + WINDOW_WORDS - 1]
                    if len(run) >= WINDOW_WORDS:
                        out.append((i, s["at"], s["anchor"], run.tobytes()))
            owner, at, key, runs = zip(*out, strict=True) if out else ((), (), (), ())
            columns = [rows.column("doc_id").take(pa.array(owner, type=pa.int64()))]
            columns += [pa.array(x, type=t) for x, t in zip((at, key, runs), (pa.int32(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "key", "run"])


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and 128-bit hash of every window in the wanted segments."""
    for batch in batches:
        for rows in row_slices(batch):
            words, wanted = find_words(rows.column("text")), rows.column("wanted")
            segments = wanted.flatten()
            sizes = segments.field("windows").to_numpy()
            owner = np.repeat(np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy()), sizes)
            at = np.arange(len(owner)) + np.repeat(segments.field("at").to_numpy() - (np.cumsum(sizes) - sizes), sizes)
            inside = at + WINDOW_WORDS <= words.counts()[owner]
            owner, at = owner[inside], at[inside]
            places = words.text_starts[owner] + at
            hashes = [run_hashes(h, WINDOW_WORDS)[places].view(np.int64) for h in (words.hashes, mixed(words.hashes))]
            columns = [rows.column("doc_id").take(pa.array(owner)), pa.array(at.astype(np.int32)), *map(pa.array, hashes)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "hash1", "hash2"])


def repeated_windows(segments: pd.DataFrame) -> pd.DataFrame:
    """doc_id, from_word, to_word of the windows that occur earlier among the segments (doc_id, at, run)."""
    segments = segments.drop_duplicates(["doc_id", "at"]).sort_values(["doc_id", "at"])
    sizes = segments["run"].map(len).to_numpy() // 8
    starts = np.cumsum(sizes + 1) - sizes - 1
    # A number of its own ends each segment, so that no match crosses it and all suffixes differ.
    text = np.empty(int((sizes + 1).sum()), dtype=np.int64)
    ends = np.zeros(len(text), dtype=bool)
    ends[starts + sizes] = True
    text[ends] = np.arange(len(sizes))
    text[~ends] = np.unique(np.frombuffer(b"".join(segments["run"]), dtype=np.uint64), return_inverse=True)[1] + len(sizes)
    places, first = WordIndex(text).first_places(starts, sizes)
    places = places[first < places]
    owner = np.searchsorted(starts, places, side="right") - 1
    word = segments["at"].to_numpy()[owner] + places - starts[owner]
    return pd.DataFrame({"doc_id": segments["doc_id"].to_numpy()[owner], "from_word": word, "to_word": word + WINDOW_WORDS})


REPEATS = "doc_id long, from_word int, to_word int"


def repeated_passages(texts: DataFrame) -> DataFrame:
    """doc_id, from_word, to_word: stretches of words under windows that also begin earlier; stretches may overlap.

    texts: doc_id (never null), text.
    """
    segments = texts.mapInArrow(_segments, "doc_id long, at int, windows int, anchor long, seal long")
    shared = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = materialized(segments.join(shared, "anchor"))
    place = F.struct("doc_id", "at")
    kinds = materialized(found.groupBy("anchor", "seal").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("windows").alias("windows")))
    later = found.join(kinds.where("first < last").select("anchor", "seal", "first"), ["anchor", "seal"]).where(place > F.col("first"))
    whole = later.select("doc_id", F.col("at").alias("from_word"), (F.col("at") + F.col("windows") + WINDOW_WORDS - 1).alias("to_word"))

    varied = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    indexed = kinds.join(varied, "anchor").select("first.*", "anchor", "windows", (F.col("n") > COMMON_ANCHOR).alias("common"))
    lists = indexed.groupBy(F.col("doc_id").alias("id"), "common").agg(F.collect_list(F.struct("at", "windows", "anchor")).alias("wanted"))
    lists = materialized(lists)
    words = F.aggregate("wanted", F.lit(0).cast("long"), lambda a, s: a + s["windows"] + WINDOW_WORDS)
    held = dict(lists.groupBy("common").agg(F.sum(words)).collect())
    shards = 1 + held.get(False, 0) // SHARD_WORDS

    def wanted_texts(common: bool) -> DataFrame:
        return texts.join(lists.where(F.col("common") == common), F.col("doc_id") == F.col("id")).select("doc_id", "text", "wanted")

    runs = wanted_texts(False).mapInArrow(_shard_rows, "doc_id long, at int, key long, run binary")
    partly = runs.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")).applyInPandas(repeated_windows, REPEATS)
    repeats = whole.unionByName(partly)
    if True in held:
        # Read twice below and not kept: hashing again costs less than the disk for another copy of the dealt-out texts.
        windows = wanted_texts(True).mapInArrow(_window_hashes, "doc_id long, at int, hash1 long, hash2 long")
        firsts = windows.groupBy("hash1", "hash2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
        again = windows.join(firsts.select("hash1", "hash2", "first"), ["hash1", "hash2"]).where(place > F.col("first"))
        repeats = repeats.unionByName(again.select("doc_id", F.col("at").alias("from_word"), (F.col("at") + WINDOW_WORDS).alias("to_word")))
    return repeats


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch):
            texts, counts, removed, kept = [t or "" for t in rows.column("text").to_pylist()], [], [], []
            for text, stretches in zip(texts, rows.column("stretches").to_pylist(), strict=True):
                words = text.encode().split()
                marks = np.zeros(len(words) + 1, dtype=np.int64)
                for s in stretches or ():
                    marks[min(s["from_word"], len(words))] += 1
                    marks[min(s["to_word"], len(words))] -= 1
                stay = np.cumsum(marks)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stay.tolist(), strict=True) if s).decode())
            columns = [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, text: the words left of each text, joined by one space.

    Earlier means a smaller doc_id, or further up in the same text. Null texts
    count as empty. Rows that repeat a doc_id count as one document; a row
    without one loses nothing. An empty table gives no rows; other columns take no part.
    """
    # Columns of the right type stay as they are: an alias would keep Spark from seeing that
    # both joins below deal out the same texts by doc_id, and it would do so twice.
    types = dict(docs.select("doc_id", "text").dtypes)
    texts = docs.select(*[F.col(c) if types[c] == t else F.col(c).cast(t).alias(c) for c, t in (("doc_id", "bigint"), ("text", "string"))])
    named = texts.where("doc_id IS NOT NULL")
    stretches = repeated_passages(named).distinct().groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("from_word", "to_word")).alias("stretches"))
    joined = named.join(stretches, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "stretches")
    unnamed = texts.where("doc_id IS NULL").withColumn("stretches", F.lit(None).cast(joined.schema["stretches"].dataType))
    return joined.unionByName(unnamed).mapInArrow(_without_passages, "doc_id long, n_words long, n_removed long, text string")


def document_passages(spark: SparkSession, source: str) -> DataFrame:
    """Per document of the table: its words, those removed as repeated passages, and a digest of the rest."""
    left = without_repeated_passages(spark.read.parquet(f"{source}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
