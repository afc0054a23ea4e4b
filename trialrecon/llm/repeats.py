"""Remove long passages that repeat anywhere in the corpus, by prefix-free parsing.

Rolling hashes pick triggers that depend on the text around them alone, so equal
passages are parsed into equal phrases wherever they lie. The parse shows which
phrases repeat; only there are single positions compared, each as its phrase's
suffix followed by the phrases after it. As only strings of ``LENGTH`` bytes
matter, suffixes that agree so far form one class, and the classes, found by
sorting their hashes, stand for the order of the suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from trialrecon.llm.arrays import RangeHash
from trialrecon.llm.blocks import Block, Corpus, in_key_order
from trialrecon.sources.tables import read_table

LENGTH = 400
#: A trigger is the smallest hash of this many bytes among as many positions as WINDOW.
TRIGGER, WINDOW = 16, 192
#: The bytes after a trigger that every string beginning in its phrase holds.
CONTEXT = LENGTH - WINDOW + 1


class Parse:
    """Phrases of a block: runs of positions whose next ``WINDOW`` bytes have the same trigger.

    ``first`` and ``last`` bound the positions where a string of ``LENGTH``
    bytes begins without leaving its text; ``context`` names what follows the
    trigger, ``begins`` and ``ends`` the strings at both bounds, and ``next`` is
    true where the following phrase goes on in the same text.
    """

    def __init__(self, block: Block) -> None:
        n = len(block.data)
        self.hash = RangeHash(block.data)
        starts = max(0, n - LENGTH + 1)
        if not starts:
            self.first = self.last = np.zeros(0, np.int64)
            self.context = self.begins = self.ends = np.zeros(0, np.uint64)
            self.next = np.zeros(0, bool)
            return
        low = np.uint64(0xFFFFFFFF)
        best = (self.hash.every(TRIGGER) & ~low) | np.arange(n - TRIGGER + 1, dtype=np.uint64)
        width = 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            best = np.minimum(best[:-step], best[step:])
            width += step
        trigger = (best[:starts] & low).astype(np.int64)
        edges = np.zeros(starts + 1, np.int32)
        inner = block.offsets[1:-1]
        np.add.at(edges, np.clip(inner - LENGTH + 1, 0, starts), 1)
        np.add.at(edges, np.minimum(inner, starts), -1)
        at = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(trigger[at]) != 0)
        self.first = at[new]
        self.last = at[np.append(new[1:], True)[: len(at)]]
        trigger = trigger[self.first]
        self.next = np.append(self.first[1:] == self.last[:-1] + 1, False)[: len(self.first)]
        even = np.uint64(2**64 - 2)
        self.context = self.hash(trigger, trigger + CONTEXT) | np.uint64(1)
        self.begins = self.hash(self.first, self.first + LENGTH) & even
        self.ends = self.hash(self.last, self.last + LENGTH) & even

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """What the first request asks about, each position once."""
        ends = self.ends[~self.next & (self.last != self.first)]
        return np.unique(np.concatenate([self.context, self.begins, ends]), return_counts=True)


class Repeats:
    """What the answers so far say of a block's phrases."""

    def __init__(self, block: Block, answers: list[np.ndarray], shards: int) -> None:
        self.parse = p = Parse(block)
        keys = p.keys()[0]
        repeated = in_key_order(keys, answers[0], shards) > 1

        def told(wanted: np.ndarray) -> np.ndarray:
            return repeated[np.searchsorted(keys, wanted)] if len(keys) else np.zeros(len(wanted), bool)

        begins = told(p.begins)
        after = np.append(begins[1:], False)[: len(begins)]
        single = ~p.next & (p.last != p.first)
        ends = np.where(p.next, after, begins)
        ends[single] = told(p.ends[single])
        #: Both bounds repeat and lie less than LENGTH apart: all between is covered.
        self.closed = begins & ends
        self.possible = told(p.context)
        self.block, self.answers, self.shards = block, answers, shards

    def open_contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Contexts that repeat, and whether a phrase of theirs needs its positions compared."""
        keys, place = np.unique(self.parse.context[self.possible], return_inverse=True)
        return keys, np.bincount(place, ~self.closed[self.possible], len(keys)) > 0

    def positions(self) -> np.ndarray:
        """Every position in a phrase whose context is open somewhere in the corpus."""
        keys = self.open_contexts()[0]
        wanted = in_key_order(keys, self.answers[1], self.shards) > 0
        chosen = np.flatnonzero(self.possible)
        chosen = chosen[wanted[np.searchsorted(keys, self.parse.context[chosen])]]
        first, sizes = self.parse.first[chosen], (self.parse.last - self.parse.first)[chosen] + 1
        return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def strings(self) -> tuple[np.ndarray, np.ndarray]:
        at = self.positions()
        return np.unique(self.parse.hash(at, at + LENGTH), return_counts=True)

    def removed(self) -> np.ndarray:
        """Which bytes of the block lie in a repeated string."""
        p, at = self.parse, self.positions()
        keys, place = np.unique(p.hash(at, at + LENGTH), return_inverse=True)
        at = at[in_key_order(keys, self.answers[2], self.shards)[place] > 1]
        edges = np.zeros(len(self.block.data) + 1, np.int32)
        ends = (p.last + p.next)[self.closed] + LENGTH
        np.add.at(edges, p.first[self.closed], 1)
        np.add.at(edges, ends, -1)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + LENGTH, -1)
        return np.cumsum(edges[:-1]) > 0


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) without the bytes of any 400-byte string that begins anywhere else too.

    Returns doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that are
    left. All copies of a string go. Null texts are empty; texts under 400 bytes
    keep everything; repeated rows count as copies; other columns are ignored.
    """
    corpus = Corpus(documents, "repeats")
    shards = corpus.shards
    id_type = to_arrow_type(documents.schema["doc_id"].dataType)

    def phrases(block: Block, _: list) -> tuple:
        return Parse(block).keys()

    def contexts(block: Block, answers: list) -> tuple:
        return Repeats(block, answers, shards).open_contexts()

    def strings(block: Block, answers: list) -> tuple:
        return Repeats(block, answers, shards).strings()

    corpus.ask(phrases, most=2)
    corpus.ask(contexts, most=1)
    corpus.ask(strings, most=2)

    def finish(block: Block, answers: list) -> Iterator[pa.RecordBatch]:
        gone = Repeats(block, answers, shards).removed()
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = block.offsets[1:-1]
        inner = inner[inner < len(gone)]
        begins[inner] = gone[inner]
        kept, removed, spans = [], [], []
        for a, b in zip(block.offsets, block.offsets[1:], strict=False):
            part = gone[a:b]
            removed.append(int(part.sum()))
            spans.append(int(begins[a:b].sum()))
            kept.append(block.data[a:b][~part].tobytes() if removed[-1] else block.data[a:b].tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids, id_type), pa.array(np.diff(block.offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )

    return corpus.map(finish, f"doc_id {corpus.id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return cleaned.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
