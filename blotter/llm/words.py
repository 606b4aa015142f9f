"""Words and their hashes, computed for whole Arrow columns at once.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All work is on the UTF-8 bytes
of a column, in blocks that end between words, so memory does not depend on
how long a single text is.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters between words, and the same set inside a Java regular expression.
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"\x20\x09-\x0D"

ENDING_MARKS = ".,;:!?\"')]"

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every input bit spread over all output bits (a bijection on 64-bit values)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[ord(c) for c in SPACE_CHARACTERS]] = False
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        have = _POWERS[int(base)] = _powers(base, max(n, BLOCK_BYTES + (1 << 12)))
    return have[:n]


@dataclass
class Words:
    """The words of a column of texts, in order.

    text_starts[i]:text_starts[i + 1] are the words of text i; starts and
    ends are byte positions in data.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.text_starts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null as empty), and the bounds of each text in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def find_words(texts: pa.Array, fold_case: bool = False, skip_marks: bool = False) -> Words:
    """The words of each text with a 64-bit hash each.

    fold_case hashes A-Z as a-z, skip_marks ignores punctuation marks that end a word.
    """
    data, bounds = text_bytes(texts)
    inside = _IN_WORD[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[bounds] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (first[:-1] | ~before))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (first[1:] | ~after)) + 1
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    if skip_marks:
        values = values.copy()
        values[[ord(c) for c in ENDING_MARKS]] = 0
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        origin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        size = int(ends[upto - 1] - origin)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[origin : origin + size]] * _power_table(_FACTOR, size), out=sums[1:])
        at, to = starts[done:upto] - origin, ends[done:upto] - origin
        hashes[done:upto] = (sums[to] - sums[at]) * _power_table(_INVERSE, size)[at]
        done = upto
    return Words(data, starts, ends, mixed(hashes), np.searchsorted(starts, bounds))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` neighbouring words, by the position of its first word."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out *= _FACTOR
        out += hashes[k : k + n]
    return mixed(out)


def row_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of about `most` bytes of text, one row at least."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto


def words_column(text: Column) -> Column:
    """The words of a text as an array column, empty for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE_CLASS}]+"))


def remembered(name: str) -> dict:
    """A dict that later tasks of the same Python worker find again.

    Code that is shipped by value gets new globals for each task; modules last as long as the worker.
    """
    return sys.modules.setdefault(f"_remembered_{name}", types.ModuleType(name)).__dict__.setdefault("values", {})
