"""Personal data in texts: patterns first, then a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are
written in full. The field then labels the other words that hold a digit or
an @. Its edges join words that stand next to each other and words of one
text, however far apart, that are equal or end in the same digits, so
a number that is recognised in one place is also recognised where it is cut short.
Messages pass along all edges until the labels of a text agree.

The field is trained on the patterns' own finds in a bounded sample of
texts, by pseudo-likelihood: each word's label given its form and its
neighbours' labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import row_slices

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1
#: Texts that the field is trained on, at most, and the longest of them in characters.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 2_000, 20_000
#: How sure the field must be of one word of a find; the words beside it need only be more likely than not.
CONFIDENT = 0.95
#: Log-odds that two equal words have one label, before the sample says more.
LIKENESS = 2.0
#: Passes of messages, at most; texts mostly agree after a few.
PASSES = 50

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
SPACE = re.compile(r"[\x20\x09-\x0D]")
NO_DIGIT = re.compile(r"[^0-9]+")
ENDS = ".,;:!?\"'"

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all complete personal data, by kind and place."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while domain and start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        free = at + 1
        if start < at:
            found.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = NO_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(NO_DIGIT.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def telling_words(text: str) -> list[tuple[int, int]]:
    """Start and end of the words that hold a digit or an @, without punctuation marks at their ends."""
    words, free = [], 0
    while sign := TELLING.search(text, free):
        start = max(text.rfind(c, free, sign.start()) for c in " \t\n\x0b\x0c\r") + 1
        gap = SPACE.search(text, sign.end())
        free = gap.start() if gap else len(text)
        word = text[start:free].lstrip(ENDS)
        words.append((free - len(word), free - len(word) + len(word.rstrip(ENDS))))
    return words


def _form(word: str) -> list[float]:
    """What a word looks like, apart from the digits and letters themselves."""
    digits = NO_DIGIT.sub("", word)
    letters = sum(c.isalpha() for c in word)
    n = len(digits)
    sizes = [float(low <= n <= high) for low, high in ((0, 0), (1, 2), (3, 4), (5, 7), (8, 12), (13, 15), (16, 19), (20, 1 << 40))]
    signs = [float(s in word) for s in "@+(-=_:/"]
    dots = word.count(".")
    return [1.0, *sizes, *signs, float(letters > 0), float(letters > n), float(dots == 3), float(dots in (1, 2)), float(16 <= n <= 19 and passes_luhn(digits))]


@dataclass
class Graph:
    """The telling words of several texts, with their edges; label is -1 where the patterns leave it open."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    form: np.ndarray
    label: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def word_graph(texts: list[str], spans: list[list[Span]]) -> Graph:
    nodes, forms, labels, chain, skip = [], [], [], [], []
    for i, (text, known) in enumerate(zip(texts, spans, strict=True)):
        last: dict[str, int] = {}
        place = iter(sorted(known, key=lambda s: s[1]))
        span = next(place, None)
        for start, end in telling_words(text):
            while span and span[2] <= start:
                span = next(place, None)
            word, node = text[start:end], len(nodes)
            digits = NO_DIGIT.sub("", word)
            if nodes and nodes[-1][0] == i and not text[nodes[-1][2] : start].strip(" .,;:-"):
                chain.append((node - 1, node))
            # Each word meets the last one like it, so edges stay as few as words.
            likenesses = {word.lower(), digits[-7:] if len(digits) >= 7 else word.lower()}
            skip += [(other, node) for other in sorted({last[x] for x in likenesses if x in last})]
            last.update(dict.fromkeys(likenesses, node))
            nodes.append((i, start, end))
            forms.append(_form(word))
            labels.append(span[0] + 1 if span and span[1] < end else -1)
    text, start, end = np.array(nodes, dtype=np.int64).reshape(-1, 3).T
    edges = [np.array(e, dtype=np.int64).reshape(-1, 2) for e in (chain, skip)]
    return Graph(text, start, end, np.array(forms).reshape(-1, len(_form(""))), np.array(labels, dtype=np.int64), *edges)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class Field:
    """Log-potentials: of a label given a form, and of the labels at both ends of an edge."""

    form: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def beliefs(self, graph: Graph) -> np.ndarray:
        """The chance of each label for each word, by passing messages along all edges."""
        own = graph.form @ self.form
        known = graph.label >= 0
        own[known] = -30.0
        own[known, graph.label[known]] = 0.0
        edges = np.concatenate((graph.chain, graph.skip))
        source, target = np.concatenate((edges, edges[:, ::-1])).T
        weights = np.concatenate((np.repeat(self.chain[None], len(graph.chain), 0), np.repeat(self.skip[None], len(graph.skip), 0)))
        weights = np.exp(np.concatenate((weights, weights)))
        back = (np.arange(len(source)) + len(edges)) % max(1, len(source))
        messages = np.full((len(source), LABELS), 1 / LABELS)
        total = own
        for _ in range(PASSES if len(source) else 0):
            total = own.copy()
            np.add.at(total, target, np.log(messages))
            sent = np.einsum("el,elm->em", _softmax(total[source] - np.log(messages[back])), weights)
            sent = 0.5 * messages + 0.5 * sent / sent.sum(axis=1, keepdims=True)
            moved = np.abs(sent - messages).max()
            messages = sent
            if moved < 1e-4:
                break
        return _softmax(total)


def fit_field(texts: list[str], steps: int = 400, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """The field that makes the patterns' labels in some texts most likely; words outside all patterns count as none."""
    graph = word_graph(texts, [pattern_spans(t) for t in texts])
    label = np.eye(LABELS)[np.maximum(graph.label, 0)]
    around = []
    for edges in (graph.chain, graph.skip):
        seen = np.zeros((len(label), LABELS))
        np.add.at(seen, edges[:, 0], label[edges[:, 1]])
        np.add.at(seen, edges[:, 1], label[edges[:, 0]])
        around.append(seen)
    inputs = np.concatenate((graph.form, *around), axis=1) if len(label) else np.zeros((0, len(_form("")) + 2 * LABELS))
    weights = np.zeros((inputs.shape[1], LABELS))
    for _ in range(steps if len(label) else 0):
        weights += rate * (inputs.T @ (label - _softmax(inputs @ weights)) / len(label) - decay * weights)
    form, chain, skip = np.split(weights, [inputs.shape[1] - 2 * LABELS, inputs.shape[1] - LABELS])
    # An edge has no direction; equal words are alike whether or not the sample holds such pairs.
    return Field(form, (chain + chain.T) / 2, (skip + skip.T) / 2 + LIKENESS * np.eye(LABELS))


def added_spans(field: Field, texts: list[str], spans: list[list[Span]]) -> list[list[Span]]:
    """What the field finds beside the given spans; neighbouring words of one kind are one span."""
    graph = word_graph(texts, spans)
    out: list[list[Span]] = [[] for _ in texts]
    if not len(graph.label):
        return out
    beliefs = field.beliefs(graph)
    best = beliefs.argmax(axis=1)
    sure = beliefs.max(axis=1)
    new = (graph.label < 0) & (best > 0) & (sure > 0.5)
    linked = set(graph.chain[:, 1].tolist())
    runs: list[list] = []
    for node in np.flatnonzero(new).tolist():
        i, kind, start, end = int(graph.text[node]), int(best[node]) - 1, int(graph.start[node]), int(graph.end[node])
        if node in linked and new[node - 1] and best[node - 1] == best[node]:
            runs[-1][3:] = [end, max(runs[-1][4], sure[node])]
        else:
            runs.append([i, kind, start, end, sure[node]])
    for i, kind, start, end, most in runs:
        if most >= CONFIDENT:
            out[i].append((kind, start, end))
    return out


def training_texts(texts: DataFrame, most: int = SAMPLE_TEXTS) -> list[str]:
    """Different short texts with a digit or an @, chosen by the least hashes; all if there are no more than `most`.

    A first count tells how low a hash must be, so tasks send little more than
    the chosen texts to the driver, however large the table is.
    """
    short = texts.where((F.length("text") <= SAMPLE_CHARACTERS) & F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("hash"))
    different = short.agg(F.approx_count_distinct("hash")).first()[0]
    share = 1.5 * most / max(1, different)
    if share < 1:
        short = short.where(F.col("hash") < int((share - 0.5) * 2**64))
    return [r["text"] for r in short.distinct().orderBy("hash", "text").limit(most).collect()]


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, spans, base_spans: arrays of (kind, from, to) in code points, end exclusive, by kind and place.

    base_spans are the patterns' finds, spans these and the field's. Null texts count as empty. Every row is searched
    by itself, so repeated rows and null doc_ids give a row each. Other columns take no part.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    field = fit_field(training_texts(texts))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"kind": pa.string(), "from": pa.int64(), "to": pa.int64()}))
        for batch in batches:
            for rows in row_slices(batch):
                texts = [text or "" for text in rows.column("text").to_pylist()]
                base = [pattern_spans(text) if TELLING.search(text) else [] for text in texts]
                every = [sorted([*a, *b]) for a, b in zip(base, added_spans(field, texts, base), strict=True)]
                named = [pa.array([[(KINDS[k], a, b) for k, a, b in spans] for spans in x], type=kind) for x in (every, base)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *named], ["doc_id", "spans", "base_spans"])

    span = "array<struct<kind:string,from:bigint,to:bigint>>"
    return texts.mapInArrow(find, f"doc_id long, spans {span}, base_spans {span}")


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Per document of the table: the number of complete finds by kind, their digest, and all spans."""

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["from"], s["to"])), ",")

    found = personal_data(spark.read.parquet(f"{source}/documents.parquet"))
    kinds = F.col("base_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written("base_spans"), 256).alias("base_sha256"), written("spans").alias("spans"))
