"""Corpus-wide counts for blocks of documents, without one row for each word or byte.

Documents are written once as a table of blocks, bucketed by block number. A
block asks about its distinct 64-bit keys: they are dealt by value over shards,
a shard adds up what all blocks say of a key, and the answers return to the
blocks that asked. They are written bucketed by block, like the blocks, so later
passes read both without a shuffle. A key that a third of all rows hold is one entry for each
block, and texts are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialrecon.llm.arrays import flat, mix, sliced
from trialrecon.session import run_dir

BLOCK_BYTES = 3 << 20
#: Text bytes for each shard; a shard's keys are held in memory together.
SHARD_BYTES = 8 << 20
MIN_SHARDS = 64

ANSWERS = "shard int, block long, width int, totals binary, total double, seen long, frequent binary, frequent_counts binary"


class Block:
    """The documents of one block: ``ids`` and ``marked`` by row, all text bytes and where each text begins."""

    def __init__(self, row: dict) -> None:
        self.number, self.ids, self.marked = row["block"], row["ids"], np.array(row["marked"], bool)
        self.offsets = np.frombuffer(row["offsets"], np.int64)
        self.data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8)


Keys = tuple[np.ndarray, np.ndarray]
Request = Callable[[Block, list[np.ndarray]], Keys]


def _deal(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys' order by shard, and each shard's bounds in it."""
    shard = (mix(keys) >> np.uint64(33)) % np.uint64(shards)
    order = np.argsort(shard.astype(np.uint32), kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def _rows(block: int, keys: np.ndarray, counts: np.ndarray, shards: int, key_bytes: int) -> pa.RecordBatch:
    order, bounds = _deal(keys, shards)
    keys, counts = keys[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes], counts[order].astype(np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    cut = [slice(bounds[i], bounds[i + 1]) for i in full]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(full, pa.int32()),
            pa.array([block] * len(full), pa.int64()),
            pa.array([keys[c].tobytes() for c in cut], pa.binary()),
            pa.array([counts[c].tobytes() for c in cut], pa.binary()),
        ],
        ["shard", "block", "keys", "counts"],
    )


class Corpus:
    """``documents`` (doc_id, text) in blocks; ``marked`` flags some of them, such as those to learn from."""

    def __init__(self, documents: DataFrame, job: str, marked: Column | None = None) -> None:
        spark = documents.sparkSession
        self.spark, self.folder = spark, run_dir(spark, job)
        self.id_type = documents.schema["doc_id"].dataType.simpleString()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = TaskContext.get().partitionId() << 32
            for batch in sliced(batches, BLOCK_BYTES):
                data, offsets = flat(batch.column("text"))
                one = pa.array([0, len(batch)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number]),
                        pa.ListArray.from_arrays(one, batch.column("doc_id")),
                        pa.ListArray.from_arrays(one, batch.column("marked")),
                        pa.array([offsets.tobytes()], pa.binary()),
                        pa.array([zstandard.compress(data.tobytes(), 1)], pa.binary()),
                        pa.array([len(data)]),
                    ],
                    ["block", "ids", "marked", "offsets", "data", "n_bytes"],
                )
                number += 1

        rows = documents.select("doc_id", "text", (F.lit(True) if marked is None else marked).alias("marked"))
        schema = f"block long, ids array<{self.id_type}>, marked array<boolean>, offsets binary, data binary, n_bytes long"
        self.table = f"{job}_{uuid.uuid4().hex}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.blocks = self._written(rows.mapInArrow(run, schema), "blocks")
        size = self.blocks.agg(F.sum("n_bytes")).first()[0] or 0
        self.shards = max(MIN_SHARDS, size // SHARD_BYTES)
        self.answers: list[DataFrame] = []

    def _written(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` in the shared folder, bucketed and sorted by block, one file for each bucket."""
        (
            rows.repartition(self.buckets, "block")
            .write.bucketBy(self.buckets, "block")
            .sortBy("block")
            .option("path", f"{self.folder}/{name}")
            .option("compression", "zstd")
            .format("parquet")
            .saveAsTable(f"{self.table}_{name}")
        )
        return self.spark.table(f"{self.table}_{name}")

    def ask(self, request: Request, most: int | None = None, frequent: float | None = None, key_bytes: int = 8) -> DataFrame:
        """Total count over the corpus of every key that ``request`` names.

        ``request(block, earlier answers)`` returns distinct keys with counts.
        ``most`` caps the totals where larger ones mean the same. Keys with a
        total of ``frequent`` or more are listed too. With fewer ``key_bytes`` less
        is shuffled; a shard holds some million keys, so with 6 one of them is taken
        for another with a chance below 1e-7, at any size of the corpus. The answers are written to
        the shared folder and returned; later requests get them by block.
        """
        shards = self.shards

        def requests(block: Block, answers: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            yield _rows(block.number, *request(block, answers), shards, key_bytes)

        def add(table: pa.Table) -> pa.Table:
            lengths = [len(k) // key_bytes for k in table.column("keys").to_pylist()]
            held = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint8).reshape(-1, key_bytes)
            keys = np.pad(held, ((0, 0), (0, 8 - key_bytes))).view("<u8").ravel()
            counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32)
            distinct, place = np.unique(keys, return_inverse=True)
            totals = np.bincount(place, counts, len(distinct)).astype(np.int64)
            often = np.flatnonzero(totals >= frequent) if frequent else np.zeros(0, int)
            told = totals if most is None else np.minimum(totals, most)
            told = told.astype(np.min_scalar_type(int(told.max(initial=0))))[place]
            n, at = len(lengths), np.cumsum([0, *lengths])
            first = np.arange(n) == 0
            return pa.table(
                {
                    "shard": table.column("shard"),
                    "block": table.column("block"),
                    "width": pa.array([told.itemsize] * n, pa.int32()),
                    "totals": pa.array([told[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)], pa.binary()),
                    "total": pa.array(first * float(totals.sum())),
                    "seen": pa.array(first * int((totals > 0).sum())),
                    "frequent": pa.array([distinct[often].tobytes() if f else b"" for f in first], pa.binary()),
                    "frequent_counts": pa.array([totals[often].tobytes() if f else b"" for f in first], pa.binary()),
                }
            )

        dealt = self.map(requests, "shard int, block long, keys binary, counts binary")
        counted = dealt.groupBy("shard").applyInArrow(add, ANSWERS)
        self.answers.append(self._written(counted, f"answers_{len(self.answers)}"))
        return self.answers[-1]

    def map(self, run: Callable[[Block, list[np.ndarray]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        """``run(block, answers)`` on every block; ``answers`` has, for each request so far, the totals in the order of dealt keys."""
        asked = len(self.answers)
        rows = self.blocks
        for i, answers in enumerate(self.answers):
            told = F.sort_array(F.collect_list(F.struct("shard", "width", "totals"))).alias(f"told_{i}")
            rows = rows.join(answers.groupBy("block").agg(told), "block", "left")

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1).to_pylist()[0]
                    told = [
                        [np.frombuffer(part["totals"], f"u{part['width']}").astype(np.int64) for part in row[f"told_{n}"] or []]
                        for n in range(asked)
                    ]
                    yield from run(Block(row), [np.concatenate(x) if x else np.zeros(0, np.int64) for x in told])

        return rows.mapInArrow(each, schema)


def in_key_order(keys: np.ndarray, answer: np.ndarray, shards: int) -> np.ndarray:
    """Totals in the order of the distinct ``keys`` of the request."""
    totals = np.zeros(len(keys), np.int64)
    totals[_deal(keys, shards)[0]] = answer
    return totals
