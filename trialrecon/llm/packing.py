"""Pack documents into training sequences of equal length and balanced attention cost.

A piece of n tokens costs ``n + QUADRATIC * n * n``. Long documents are cut into
full sequences; what is left over is assigned in descending order, each piece to
the cheapest sequence with room for it. Every task packs the documents that it
reads, a bounded number of tokens at a time, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrecon.llm.arrays import sliced
from trialrecon.llm.bpe import encode, encoding, read_ranks
from trialrecon.sources.tables import read_table

CAPACITY = 1024
#: Attention's share of the cost: at 1024 tokens it equals the linear part.
QUADRATIC = 1 / 1024
POOL_BYTES = 4 << 20


def assign(lengths: np.ndarray, capacity: int = CAPACITY, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Place pieces shorter than ``capacity``: (piece, start in it, length, sequence, offset).

    As many sequences are opened as the tokens need. A piece that fits into no
    sequence as a whole is cut over those with the most room.
    """
    total = int(lengths.sum())
    count = -(-total // capacity)
    room = np.full(count, capacity)
    cost = np.zeros(count)
    placed = []
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left:
            fits = np.flatnonzero(room >= left)
            to = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(room))
            n = min(left, int(room[to]))
            placed.append((int(piece), start, n, to, capacity - int(room[to])))
            room[to] -= n
            cost[to] += n + quadratic * n * n
            start, left = start + n, left - n
    return placed


def pack_documents(documents: DataFrame, ranks: bytes, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all ``documents`` (doc_id, text) with their sequence and place in it.

    ``ids`` holds a piece's token ids as little-endian 32-bit integers. A null
    or empty text is its end id alone. Repeated rows are packed as often as
    they occur; other columns are ignored. ``sequence_id`` is unique but not
    gapless.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        sequence = TaskContext.get().partitionId() << 40
        for batch in sliced(batches, POOL_BYTES):
            ids = [np.array([*encode(text or "", encoder), end_id], "<u4") for text in batch.column("text").to_pylist()]
            sizes = np.array([len(i) for i in ids])
            rows = []
            for doc, size in enumerate(sizes):
                for start in range(0, size - capacity + 1, capacity):
                    rows.append((doc, start, capacity, sequence, 0))
                    sequence += 1
            rest = sizes % capacity
            placed = assign(rest, capacity)
            rows += [(doc, int(sizes[doc] - rest[doc]) + start, n, sequence + to, offset) for doc, start, n, to, offset in placed]
            sequence += -(-int(rest.sum()) // capacity)
            doc, start, n, to, offset = (np.array(x, np.int64) for x in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(start),
                    pa.array(n),
                    pa.array([ids[d][s : s + k].tobytes() for d, s, k in zip(doc, start, n, strict=True)], pa.binary()),
                    pa.array(sizes[doc]),
                    pa.array(to),
                    pa.array(offset),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_ranks())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
