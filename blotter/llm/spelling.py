"""Spelling variants: words one letter apart, each led to the far more frequent word it is a slip of.

Near words are found by pivotal grams. All letter pairs of the vocabulary are
put in one order, rare ones first. A word's prefix is its first three pairs in
that order; its pivots are two of them that don't overlap, chosen by dynamic
programming to be as rare as possible. One edit can spoil only one of two
pivots, so of two near words the one whose prefix ends earlier has a pivot in
the prefix of the other. The letters on one side of that pivot are untouched
as well, which fixes its place, and so is half of the other side. Words meet
on these letters, and only those that meet are compared.

Words are counted within documents first and summed with partial aggregation.
A key on which many words meet is an ordinary join key, which adaptive
execution can split.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import row_slices
from blotter.operators.components import materialized

#: A word is a longest run of these letters.
WORD = re.compile("[A-Za-z\u00c0-\u00ff]+")
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times more often than a word its form must occur.
FORM_RATIO = 10
#: Letter pairs are told apart by a number below this, which bounds the table of their frequencies. Pairs that share one count as one.
PAIR_KINDS = 1 << 16
PLACES = 5


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch):
            # Lower case of bytes changes A-Z only.
            texts = [(text or "").encode().lower().decode() for text in rows.column("text").to_pylist()]
            counts = [Counter(WORD.findall(text)) for text in texts]
            owner = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
            words = pa.array([w for c in counts for w in c], type=pa.string())
            n = pa.array([n for c in counts for n in c.values()], type=pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(owner)), words, n], ["doc_id", "word", "n"])


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id, word, n: the runs of letters in each text, with A-Z in lower case, and how often it has them; null texts have none."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_words, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, word string, n long")


def _pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The kinds of all letter pairs of the words in order, and the bounds of each word in them."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum([len(w) for w in words])
    kinds = (letters[:-1] * np.uint32(40503) + letters[1:] * np.uint32(2654435761 % (1 << 32)) >> np.uint32(3)) % PAIR_KINDS
    inside = np.ones(len(kinds), dtype=bool)
    inside[ends[:-1] - 1] = False
    return kinds[inside].astype(np.int64), np.concatenate(([0], ends - np.arange(1, len(ends) + 1)))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(PAIR_KINDS, dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            seen += np.bincount(_pairs(batch.column("word").to_pylist())[0], minlength=PAIR_KINDS)
    kinds = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(seen[kinds])], ["kind", "seen"])


def pivots(prefix: list[tuple[int, int]]) -> set[int]:
    """The places of the two rarest pairs together that don't overlap, from (place, rarity) in order of place."""
    free = last = None  # the rarest pair that ends before the last one, and the last one
    best = None
    for at, rarity in prefix:
        if last and last[1] < at - 1 and (free is None or last < free):
            partner = last
        else:
            partner = free
        if partner and (best is None or partner[0] + rarity < best[0]):
            best = (partner[0] + rarity, partner[1], at)
        if last and (free is None or last < free):
            free = last
        last = (rarity, at)
    return set(best[1:])


def pivotal_grams(vocabulary: DataFrame) -> DataFrame:
    """word, n, last, at, pivot: a row per pair in the prefix of each word (word, n) of four letters and more.

    last is where the prefix ends in the common order; at counts letters from
    1. Pivots are among the first three places of a pair, and an edit adds two
    places before them at most, so a repeated pair is known at its first PLACES.
    """
    counts = vocabulary.select("word").mapInArrow(_pair_counts, "kind long, seen long").groupBy("kind").agg(F.sum("seen").alias("seen"))
    seen = np.zeros(PAIR_KINDS, dtype=np.int64)
    for kind, n in counts.collect():  # PAIR_KINDS rows at most
        seen[kind] = n
    order = np.empty(PAIR_KINDS, dtype=np.int64)
    order[np.argsort(seen, kind="stable")] = np.arange(PAIR_KINDS)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, bounds = _pairs(batch.column("word").to_pylist()) if batch.num_rows else ([], [0])
            ranks = order[kinds].tolist()
            rows = []
            for i in range(batch.num_rows):
                own = ranks[bounds[i] : bounds[i + 1]]
                first = sorted(zip(own, range(1, len(own) + 1), strict=True))[:3]
                last = first[2][0]
                pivotal = pivots(sorted((at, seen_by_rank[rank]) for rank, at in first))
                prefix = [(at, rank) for at, rank in enumerate(own, 1) if rank <= last]
                if len(prefix) > PLACES:
                    places = Counter()
                    places_before = [places.update([rank]) or places[rank] for _, rank in prefix]
                    prefix = [p for p, nth in zip(prefix, places_before, strict=True) if nth <= PLACES]
                rows += [(i, last, at, at in pivotal) for at, _ in prefix]
            owner, *columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            taken = batch.take(pa.array(owner, type=pa.int64()))
            types = (pa.int32(), pa.int32(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, *(pa.array(c, type=t) for c, t in zip(columns, types, strict=True))], ["word", "n", "last", "at", "pivot"]
            )

    seen_by_rank = np.sort(seen).tolist()
    return vocabulary.select("word", "n").mapInArrow(chosen, "word string, n long, last int, at int, pivot boolean")


def _meeting_keys(grams: DataFrame, longer: tuple[int, ...]) -> DataFrame:
    """grams with `key`, on which a pivot finds the same pair of a word that is `longer` by some letters.

    Beyond an untouched pair, one side of the word is untouched and the edit
    is in the rest. It spares either the first or the last half of the rest,
    as halved in the word to be found, so each half gives a key.
    """
    sides = [("substring(word, 1, at + 1)", "substring(word, at + 2)"), ("substring(word, at)", "substring(word, 1, at - 1)")]
    parts = [f"struct({i} AS side, {fixed} AS fixed, {rest} AS rest)" for i, (fixed, rest) in enumerate(sides)]
    rows = grams.selectExpr("word", "n", "last", f"inline(array({', '.join(parts)}))")
    rows = rows.selectExpr("*", f"explode(array({', '.join(map(str, longer))})) AS longer").selectExpr("*", "char_length(rest) + longer AS size")
    halves = ["substring(rest, 1, size div 2)", "right(rest, cast(size - size div 2 AS int))"]
    keys = [f"xxhash64(side, {i}, char_length(word) + longer, fixed, {half})" for i, half in enumerate(halves)]
    return rows.where("size >= 0").selectExpr("struct(word, n) AS word", "last", f"explode(array({', '.join(keys)})) AS key")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, near, near_n: every two words of the vocabulary (word, n) that differ by one letter, in both directions.

    Words have four letters at least.
    """
    grams = materialized(pivotal_grams(vocabulary))
    a = _meeting_keys(grams.where("pivot"), (-1, 0, 1)).withColumnsRenamed({"word": "a", "last": "last_a"})
    b = _meeting_keys(grams, (0,)).withColumnsRenamed({"word": "b", "last": "last_b"})
    met = a.join(b, "key").where("last_a <= last_b AND a.word != b.word").where(F.levenshtein("a.word", "b.word", 1) == 1)
    near = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))
    return near.select(F.inline(both)).select("x.word", F.col("y.word").alias("near"), F.col("y.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: where the forms (word, form) lead in the end. Each round doubles the steps taken."""
    links = materialized(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialized(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near, form_n per distinct word of a table with word and n, which may repeat words.

    Words of fewer than LEAST_LETTERS letters or LEAST_COUNT occurrences take
    no part. n counts occurrences, n_near the words one letter apart. form is
    the most frequent of these (ties: the first by code point), if it occurs
    FORM_RATIO times as often as the word; root is where forms lead, the word
    itself without one. Null words and counts are skipped, an empty table gives no rows,
    and other columns take no part.
    """
    counted = words.select("word", "n").where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = materialized(counted.where(F.col("n") >= LEAST_COUNT))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = vocabulary.join(near, "word", "left")
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    judged = materialized(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
