"""Token ids in Arrow stream files of equal-length sequences.

Documents are encoded in ascending order of doc_id, an end id follows each,
and the ids are laid end to end in sequences of fixed length. A file is an
Arrow stream whose batches hold two fixed-size-list columns: `ids` and
`mask`, true where an id counts. Only the last sequence of a file is padded.
A reader maps a file into memory and reaches any sequence, or any document
through the index table, without copying what lies before it.
"""

from __future__ import annotations

import os
import tempfile
import unicodedata
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.words import remembered, row_slices
from blotter.operators.components import materialized
from blotter.session import checkpoint_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_IDS = 2048
#: Sequences in one batch of a file.
BATCH_SEQUENCES = 256
#: Words that a Python worker remembers; the memory starts anew when it is full.
REMEMBERED = 500_000
#: Marks that are cut off the end of a word, and the last letter of the Latin blocks, after which they are cut.
ENDING_MARKS, LAST_LATIN = b".,;:!?%&#*$", "\u024f"
#: What the vocabulary writes at the end of a token that ends a word.
WORD_END = "</w>"
#: Pieces in one text for the tokenizer, at most.
JOINED_PIECES = 500


def _stem_and_marks(word: bytes) -> tuple[bytes, bytes]:
    """A word parted before its ending marks where the tokenizer parts it too: after a letter or digit."""
    if word.isalpha():  # ASCII letters alone, as most words are
        return word.lower(), b""
    stem = word.rstrip(ENDING_MARKS)
    if word.isascii():
        return (stem.lower(), word[len(stem) :]) if stem[-1:].isalnum() else (word.lower(), b"")
    # Normalising or lower-casing may leave a combining mark at the end, which belongs to the marks after it.
    last = unicodedata.normalize("NFC", stem.decode()).lower()[-1]
    return (stem, word[len(stem) :]) if last.isalpha() and last <= LAST_LATIN else (word, b"")


def piece_encoder(tokenizer: Tokenizer, kind: np.dtype) -> Callable[[list[str]], list[bytes]]:
    """A function that gives the ids of each piece; pieces made of letters are encoded many at a time.

    Such a piece is one word to the tokenizer, so in a text of many the ids that end a word part them.
    """
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=kind) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(pieces: list[str]) -> list[bytes]:
        found = {}
        letters = [p for p in pieces if p.isalpha()]
        groups = [letters[at : at + JOINED_PIECES] for at in range(0, len(letters), JOINED_PIECES)]
        for group, ids in zip(groups, ids_of([" ".join(g) for g in groups]), strict=True):
            ends = np.flatnonzero(ends_word[ids]) + 1
            if len(ends) == len(group):  # else some letter decomposes into a letter and a mark
                raw, bounds = ids.tobytes(), [0, *(ends * kind.itemsize).tolist()]
                found.update((p, raw[i:j]) for p, i, j in zip(group, bounds, bounds[1:], strict=False))
        rest = [p for p in pieces if p not in found]
        found.update((p, ids.tobytes()) for p, ids in zip(rest, ids_of(rest), strict=True))
        return [found[p] for p in pieces]

    return encode


def word_encoder(tokenizer_json: str, kind: np.dtype) -> Callable[[list[str]], list[bytes]]:
    """A function that gives the ids of each text in a row, for tokenizers that ignore ASCII white space and case.

    Such a tokenizer parts words at white space, and a word's letters or
    digits from the marks after them, so each such piece is encoded once.
    Strings that name special tokens are ordinary text.
    """
    memory = f"{zlib.crc32(tokenizer_json.encode())}_{kind.itemsize}"
    encoders = remembered(f"encoders_{memory}")
    if not encoders:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        encoders["pieces"] = piece_encoder(tokenizer, kind)
    encode_pieces = encoders["pieces"]
    known, known_pieces = remembered(f"words_{memory}"), remembered(f"pieces_{memory}")

    def encode(texts: list[str]) -> list[bytes]:
        words = [text.encode().split() for text in texts]
        used = set().union(*words)
        if len(known) > REMEMBERED:
            frequent = {word: known[word] for word in used.intersection(known)}
            known.clear()
            known_pieces.clear()
            known.update(frequent)
        parted = {word: _stem_and_marks(word) for word in used.difference(known)}
        new = list({piece for pair in parted.values() for piece in pair}.difference(known_pieces))
        known_pieces.update(zip(new, encode_pieces([piece.decode() for piece in new]), strict=True))
        known.update((word, known_pieces[a] + known_pieces[b]) for word, (a, b) in parted.items())
        return [b"".join(map(known.__getitem__, w)) for w in words]

    return encode


class SequenceWriter:
    """Writes ids to one file, a batch of sequences at a time. The file appears under its name once it is complete."""

    def __init__(self, folder: str, name: str, kind: np.dtype) -> None:
        self.files, base = pyarrow.fs.FileSystem.from_uri(folder)
        self.path, self.unfinished = f"{base}/{name}", f"{base}/.{name}.{uuid.uuid4().hex}"
        item = pa.from_numpy_dtype(kind)
        self.schema = pa.schema({"ids": pa.list_(item, SEQUENCE_IDS), "mask": pa.list_(pa.bool_(), SEQUENCE_IDS)})
        self.kind, self.waiting, self.bytes, self.total = kind, [], 0, 0
        self.sink = self.files.open_output_stream(self.unfinished)
        self.stream = pyarrow.ipc.new_stream(self.sink, self.schema)

    def add(self, ids: bytes) -> tuple[int, int]:
        """Where the ids begin in the file, and how many they are."""
        at, n = self.total, len(ids) // self.kind.itemsize
        self.waiting.append(ids)
        self.bytes += len(ids)
        self.total += n
        if self.bytes >= BATCH_SEQUENCES * SEQUENCE_IDS * self.kind.itemsize:
            self._write(last=False)
        return at, n

    def _write(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype=self.kind)
        whole = len(ids) // SEQUENCE_IDS * SEQUENCE_IDS
        rest = ids[whole:]
        if last and len(rest):
            ids = np.concatenate((ids, np.zeros(SEQUENCE_IDS - len(rest), dtype=self.kind)))
        size = len(ids) if last else whole
        mask = np.arange(size) < whole + len(rest)
        step = BATCH_SEQUENCES * SEQUENCE_IDS
        for at in range(0, size, step):
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[at : min(at + step, size)]), SEQUENCE_IDS) for x in (ids, mask)]
            self.stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.waiting, self.bytes = [] if last else [rest.tobytes()], 0 if last else rest.nbytes

    def close(self) -> None:
        self._write(last=True)
        self.stream.close()
        self.sink.close()
        self.files.move(self.unfinished, self.path)


class SequenceFile:
    """Random access to the ids of one file; local files are mapped, not read."""

    def __init__(self, folder: str, name: str) -> None:
        files, base = pyarrow.fs.FileSystem.from_uri(folder)
        path = f"{base}/{name}"
        local = isinstance(files, pyarrow.fs.LocalFileSystem)
        source = pa.memory_map(path) if local else files.open_input_file(path).read_buffer()
        batches = list(pyarrow.ipc.open_stream(source))
        self.ids = [b.column("ids").flatten().to_numpy() for b in batches]
        self.bounds = np.concatenate(([0], np.cumsum([len(x) for x in self.ids]))).astype(np.int64)

    def read(self, at: int, n: int) -> np.ndarray:
        """The n ids from position at on; a view of the file unless they lie in several batches."""
        first = int(np.searchsorted(self.bounds, at, side="right")) - 1
        parts = []
        while n > 0:
            part = self.ids[first][at - self.bounds[first] :][:n]
            parts.append(part)
            at, n, first = at + len(part), n - len(part), first + 1
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes one file per partition under folder and returns the index: doc_id, file, at, n_tokens, start.

    at counts ids within the file, start over all files in order. A null or
    empty text has the end id alone. Null doc_ids come first; rows that repeat
    a doc_id follow each other in the order of their texts. An empty table
    gives no files. folder: an absolute path or URI that all executors share.
    tokenizer_path: by default TOKENIZER_FILE in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer_json = f.read()
    small = Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16
    kind = np.dtype("<u2" if small else "<u4")
    end = np.array([END_ID], dtype=kind).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark gives a task one core; threads of the tokenizer's own would also hold memory for each other core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        name, writer = f"ids-{TaskContext.get().partitionId():06d}.arrows", None
        encode = word_encoder(tokenizer_json, kind)
        for batch in batches:
            for rows in row_slices(batch):
                writer = writer or SequenceWriter(folder, name, kind)
                texts = encode([text or "" for text in rows.column("text").to_pylist()])
                placed = [writer.add(ids + end) for ids in texts]
                at, n = (pa.array(x, type=pa.int64()) for x in zip(*placed, strict=True))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([name] * len(rows)), at, n], ["doc_id", "file", "at", "n_tokens"])
        if writer:
            writer.close()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    index = materialized(ordered.mapInArrow(write, "doc_id long, file string, at long, n_tokens long"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    files = files.select("file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return index.join(files, "file").select("doc_id", "file", "at", "n_tokens", (F.col("before") + F.col("at")).alias("start"))


def token_checksums(index: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 read back from the files; the checksum is over 32-bit little-endian ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, opened = None, None
        for batch in batches:
            sums = []
            for file, at, n in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens")), strict=True):
                if file != name:
                    name, opened = file, SequenceFile(folder, file)
                sums.append(zlib.crc32(opened.read(at, n).astype("<u4").tobytes()))
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, type=pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_file = index.repartition(parts, "file").sortWithinPartitions("file", "at")
    return by_file.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder that the driver and all executors see, below the session's checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        base = tempfile.mkdtemp()
    folder = f"{base}/{name}-{uuid.uuid4().hex}"
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    return folder


def document_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Per document of the table: its place among all ids, its length and a checksum, read back from the files."""
    folder = shared_folder(spark, "token-sequences")
    return token_checksums(write_token_files(spark.read.parquet(f"{source}/documents.parquet"), folder), folder)
