"""Score documents with an n-gram language model learnt from the same corpus.

Every word's count is exact over all training documents, and so, but for a chance
below 1e-7, is that of every two and three words in a row. Those seen twice or more are the model, so it
grows with the corpus. It is never in one place: counts are added up in shards,
and each block of documents gets those of its own n-grams, as a trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trialrecon.llm.arrays import LOWER, RangeHash, mix, word_bounds
from trialrecon.llm.blocks import Block, Corpus, in_key_order
from trialrecon.llm.ngram_trie import Trie, build, probability
from trialrecon.sources.tables import read_table

#: Words and n-grams in the trie occur so often in training, whatever the size of the corpus.
LEAST = 2
LENGTH = 3
SMOOTHING = 0.1
END = np.uint64(0x5851F42D4C957F2D)
#: Probabilities are added up over blocks in whole numbers of this fraction.
UNIT = 2.0**-31
#: Texts are hashed in pieces of about this size, which needs less memory than whole blocks.
PIECE_BYTES = 1 << 17


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and ends, the text of each, and how many tokens precede it there."""
    texts, size = len(block.ids), len(block.data)
    cuts = np.unique([0, *np.searchsorted(block.offsets, np.arange(PIECE_BYTES, size, PIECE_BYTES)), texts])
    words, counts = [], []
    for a, b in zip(cuts, cuts[1:], strict=False):
        offsets = block.offsets[a : b + 1]
        data = block.data[offsets[0] : offsets[-1]]
        starts, ends, row = word_bounds(data, offsets - offsets[0])
        words.append(RangeHash(LOWER[data])(starts, ends))
        counts.append(np.bincount(row, minlength=b - a))
    counts = np.concatenate(counts)
    keys = np.insert(np.concatenate(words), np.cumsum(counts), END)
    row = np.repeat(np.arange(len(counts)), counts + 1)
    return keys, row, np.arange(len(keys)) - (np.cumsum(counts + 1) - counts - 1)[row]


@dataclass
class Level:
    """A block's n-grams of one length: the distinct ``keys``, and which of them ends at each token (-1: none).

    Those with a part that training has less than ``LEAST`` times are left out, as they are no more frequent.
    """

    keys: np.ndarray
    place: np.ndarray
    counts: np.ndarray | None = None

    @property
    def kept(self) -> np.ndarray:
        return self.counts >= LEAST

    def last(self) -> np.ndarray:
        """A token at which each distinct n-gram ends."""
        token = np.zeros(len(self.keys), np.int64)
        at = np.flatnonzero(self.place >= 0)
        token[self.place[at]] = at
        return token


class Grams:
    """All n-grams of a block, up to one word more than ``answers`` has counts for."""

    def __init__(self, block: Block, answers: list[np.ndarray], shards: int) -> None:
        tokens, self.row, self.depth = _tokens(block)
        self.marked = block.marked[self.row]
        keys, place = np.unique(tokens, return_inverse=True)
        self.levels = [Level(keys, place)]
        for n, answer in enumerate(answers[:LENGTH], 1):
            level = self.levels[-1]
            level.counts = in_key_order(level.keys, answer, shards)
            if n == LENGTH:
                break
            good = np.append(level.kept, False)[level.place]
            at = np.flatnonzero(good[1:] & good[:-1] & (self.depth[1:] >= n)) + 1
            keys, found = np.unique(mix(mix(level.keys[level.place[at - 1]]) + tokens[at]), return_inverse=True)
            place = np.full(len(tokens), -1)
            place[at] = found
            self.levels.append(Level(keys, place))

    def asked(self) -> tuple[np.ndarray, np.ndarray]:
        """The longest n-grams, and how often the block's training texts have each."""
        level = self.levels[-1]
        at = np.flatnonzero(level.place >= 0)
        return level.keys, np.bincount(level.place[at], self.marked[at], len(level.keys))

    def contexts(self) -> np.ndarray:
        """Keys of all words and n-grams that others in the model may follow."""
        return np.concatenate([level.keys[level.kept] for level in self.levels[:-1]])

    def followed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The contexts, this block's part of the probability that the model holds for what follows each, and whether other blocks have parts.

        An n-gram's probability is dealt evenly over its occurrences, so that no
        context has to meet all that follows it in one place.
        """
        parts, shared = [], []
        for context, level in zip(self.levels, self.levels[1:], strict=False):
            at = np.flatnonzero(np.append(level.kept, False)[level.place] & self.marked)
            before, counts = context.place[at - 1], level.counts[level.place[at]]
            sums = np.bincount(before, probability(counts, context.counts[before]) / counts, len(context.keys))
            parts.append(sums[context.kept])
            own = np.bincount(context.place[(context.place >= 0) & self.marked], minlength=len(context.keys))
            shared.append((own < context.counts)[context.kept])
        return self.contexts(), np.rint(np.concatenate(parts) / UNIT), np.concatenate(shared)

    def trie(self, followed: np.ndarray) -> Trie:
        """The model's part for this block; ``followed`` has the sums over all blocks, by context."""
        words = self.levels[0]
        number = np.cumsum(words.kept) - 1
        size = np.uint64(words.kept.sum())
        rank, order, levels, rests = number, np.flatnonzero(words.kept), [], []
        for context, level in zip(self.levels, self.levels[1:], strict=False):
            sums, followed = np.split(followed, [int(context.kept.sum())])
            rest = np.ones(len(context.keys))
            rest[context.kept] = 1 - sums * UNIT
            rests.append(rest[order].clip(0).astype(np.float32))
            kept, token = np.flatnonzero(level.kept), level.last()[level.kept]
            values = rank[context.place[token - 1]].astype(np.uint64) * size + number[words.place[token]].astype(np.uint64)
            by_value = np.argsort(values)
            order = kept[by_value]
            rank = np.full(len(level.keys), -1)
            rank[order] = np.arange(len(order))
            levels.append((values[by_value], level.counts[order]))
        return Trie(build(words.keys[words.kept], words.counts[words.kept], levels, rests))


def score_documents(documents: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of each text of ``documents`` (doc_id, text), learning from the rows where ``train`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (single words only) and score. A null
    or empty text is its end alone. Without training rows every word is
    unknown. Repeated rows count as often as they occur.
    """
    corpus = Corpus(documents, "language_model", F.coalesce(train, F.lit(False)))
    shards, id_type = corpus.shards, to_arrow_type(documents.schema["doc_id"].dataType)

    def longer(block: Block, answers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return Grams(block, answers, shards).asked()

    def followed(block: Block, answers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        contexts, parts, shared = Grams(block, answers, shards).followed()
        return contexts[shared], parts[shared]

    total, known = corpus.ask(longer).agg(F.sum("total"), F.sum("seen")).first()
    total, known = int(total or 0), known or 0
    for _ in range(1, LENGTH):
        corpus.ask(longer, key_bytes=6)
    corpus.ask(followed, key_bytes=6)

    def score(block: Block, answers: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        grams = Grams(block, answers, shards)
        words, row = grams.levels[0], grams.row
        count = words.counts[words.place]
        single = (count + SMOOTHING) / (total + SMOOTHING * (known + 1))
        contexts, sums, shared = grams.followed()
        sums[shared] = in_key_order(contexts[shared], answers[LENGTH], shards)
        trie = grams.trie(sums)
        p = trie.probabilities(trie.word_ids(words.keys)[words.place], single, grams.depth)
        rows = len(block.ids)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(block.ids, id_type),
                pa.array(np.bincount(row, minlength=rows)),
                pa.array(np.bincount(row, count > 0, rows).astype(np.int64)),
                pa.array([total] * rows, pa.int64()),
                pa.array(np.bincount(row, np.log10(single), rows)),
                pa.array(np.bincount(row, np.log10(p), rows)),
            ],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    schema = f"doc_id {corpus.id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return corpus.map(score, schema)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's wording is; a tenth of the documents, by their id, is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    scored = score_documents(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
