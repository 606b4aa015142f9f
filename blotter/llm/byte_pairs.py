"""Byte-level BPE through a sentencepiece model made from the vocabulary alone.

A rank file lists byte strings, best first. Each becomes a piece whose bytes
are written as printable characters and whose score is its negative rank, so
that merging the best-scored pair first is merging the lowest rank first.
The model is serialised directly, with normalisation off; nothing is trained.
Texts are split into pre-tokens, each is encoded on its own, and decoding
maps the pieces back to their bytes.
"""

from __future__ import annotations

import base64
import os
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import remembered, row_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
#: What is encoded in one piece: contractions, words, numbers and signs with a space before, and white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens that a Python worker remembers, about, and how long they may be. When there are more, those of the latest texts stay.
REMEMBERED, REMEMBERED_LENGTH = 150_000, 40


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is printable, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _field(number: int, value: int | bytes | float) -> bytes:
    """One protocol buffer field: a varint, a length-delimited value or a 32-bit float."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def serialised_model(ranked: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece i is ranked[i]; one unknown piece follows."""
    shown = byte_characters()
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, _field(1, "".join(shown[b] for b in word).encode()) + _field(2, -float(rank)) + _field(3, normal))
        for rank, word in enumerate(ranked)
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(ranked))
    no_normalising = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, no_normalising)


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(word) for word, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def text_encoder(model: bytes) -> Callable[[list[str]], list[bytes]]:
    """A function that gives the ids of each text as 32-bit integers in a row."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    shown = dict(enumerate(byte_characters()))
    split = regex.compile(PRE_TOKEN).findall
    known = remembered(f"pre_tokens_{zlib.crc32(model)}")

    def encode(texts: list[str]) -> list[bytes]:
        parts = [split(text) for text in texts]
        used = set().union(*parts)
        if len(known) > REMEMBERED:
            frequent = {t: known[t] for t in used.intersection(known)}
            known.clear()
            known.update(frequent)
        new = list(used.difference(known))
        pieces = processor.encode([t.encode().decode("latin-1").translate(shown) for t in new], num_threads=1)
        known.update((t, array("i", ids).tobytes()) for t, ids in zip(new, pieces, strict=True))
        encoded_texts = [b"".join(map(known.__getitem__, p)) for p in parts]
        for t in new:
            if len(t) > REMEMBERED_LENGTH:
                del known[t]
        return encoded_texts

    return encode


def id_decoder(model: bytes) -> Callable[[list[int]], bytes]:
    """A function that gives the bytes that ids stand for."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    words = [bytes(byte_of[c] for c in processor.id_to_piece(i)) for i in range(processor.vocab_size() - 1)]
    return lambda ids: b"".join(map(words.__getitem__, ids))


def encoded(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """doc_id, ids (array of int) for a table with doc_id and text; a null or empty text has no ids.

    ranks_path: a rank file, by default RANK_FILE in the folder that TOKENIZER_DIR names.
    Every row is encoded by itself, so repeated rows and null doc_ids give a row each.
    """
    model = serialised_model(read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(model)
        for batch in batches:
            for rows in row_slices(batch):
                parts = encode([text or "" for text in rows.column("text").to_pylist()])
                bounds = np.concatenate(([0], np.cumsum([len(p) // 4 for p in parts]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(parts), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], ["doc_id", "ids"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode_batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def with_decoded(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """tokens (doc_id, ids) with the column `decoded`: the bytes that the ids stand for, none for null ids."""
    model = serialised_model(read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = id_decoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = [decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in rows.column("ids")]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, type=pa.binary())], [*rows.schema.names, "decoded"])

    kept = tokens.select("doc_id", "ids")
    return kept.mapInArrow(decode_batches, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def document_token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Per document of the table: its number of ids, and digests of the ids and of the text decoded from them."""
    tokens = with_decoded(encoded(spark.read.parquet(f"{source}/documents.parquet")))
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
