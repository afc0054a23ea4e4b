"""Byte-level BPE of long texts in overlapping chunks, and decoding back to bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrecon.llm.arrays import sliced
from trialrecon.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"

#: How the vocabulary's authors split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT)

CHUNK, OVERLAP = 32_768, 256
BATCH_BYTES = 4 << 20


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file's bytes; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


_encodings: dict[int, tiktoken.Encoding] = {}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder for a vocabulary file, built once in each Python process."""
    key = hash(ranks)
    if key not in _encodings:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[key] = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    return _encodings[key]


def _boundaries(text: str, start: int, end: int) -> list[int]:
    """Ends of the pre-tokens of ``text[start:end]`` that no later text can move: those after a visible character."""
    return [m.end() for m in _SPLIT.finditer(text, start, end) if not text[m.end() - 1].isspace()]


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[str]:
    """Cut ``text`` where the pre-tokens of neighbouring overlapping chunks meet again.

    Each chunk is split on its own, from its first character, wherever that
    falls. The first boundary that both chunks find in their overlap is one in
    the whole text too, so the pieces encode exactly as the text does. Where an
    overlap has none, as in a very long run of letters, the chunks are joined.
    """
    start = done = 0
    while done + chunk + overlap < len(text):
        at = done + chunk
        end = at + overlap
        # Only pre-tokens that end before the overlap does are certain.
        left = [b for b in _boundaries(text, start, end) if at < b < end - 1]
        right = set(_boundaries(text, at, end))
        cut = next((b for b in left if b in right), None)
        done = at
        if cut is not None:
            yield text[start:cut]
            start = cut
    yield text[start:]


def encode(text: str, encoder: tiktoken.Encoding, chunk: int = CHUNK) -> list[int]:
    """The ids of a whole text, equal to encoding it in one go."""
    if len(text) <= chunk:
        return encoder.encode_ordinary(text)
    return [i for piece in pieces(text, chunk) for i in encoder.encode_ordinary(piece)]


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the ids' bytes) of every text; null is empty, other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        for batch in sliced(batches, BATCH_BYTES):
            ids = [encode(text or "", encoder) for text in batch.column("text").to_pylist()]
            decoded = [encoder.decode_bytes(i) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())],
                ["doc_id", "ids", "decoded"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_ranks())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
