"""Language of documents by a linear-chain conditional random field over their words.

Features of a word are its first and last letters, its byte trigrams and the
word itself; learned transitions tie neighbouring words, so a text may switch
between languages. Forward-backward gives each word's language; a document takes
the language with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrecon.llm.arrays import LOWER, RangeHash, flat, sliced, word_bounds
from trialrecon.llm.crf import forward_backward
from trialrecon.sources.tables import read_table

UNKNOWN = "und"
#: Labelled documents to learn from, about; whole texts, chosen by their id's hash.
SAMPLE = 500
BUCKETS = 1 << 15
#: Words in a chain; a longer text is several chains.
CHAIN = 64
#: Training chains are made of runs of so many words from different texts.
RUN = 16
STEPS, RATE = 25, 0.5
BATCH_BYTES = 1 << 20


class Features:
    """Feature numbers of all words in some texts: affixes and the word itself, and trigrams by position."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flat(texts)
        self.start, end, self.row = word_bounds(data, offsets)
        start, hash_ = self.start, RangeHash(LOWER[data])
        ranges = [(start, np.minimum(start + 3, end)), (np.maximum(end - 3, start), end), (np.maximum(end - 2, start), end), (start, end)]
        self.words = np.stack([self._bucket(hash_(a, b)) + i * BUCKETS for i, (a, b) in enumerate(ranges)], 1)
        self.trigrams = self._bucket(hash_.every(3)) if len(data) >= 3 else np.zeros(0, np.int64)
        self.end = np.maximum(end - 2, start)

    @staticmethod
    def _bucket(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(40)).astype(np.int64) % BUCKETS

    def scores(self, words: np.ndarray, trigrams: np.ndarray) -> np.ndarray:
        """Each word's score for each language: the weights of its features, trigrams averaged."""
        sums = np.zeros((len(self.trigrams) + 1, trigrams.shape[1]))
        np.cumsum(trigrams[self.trigrams], axis=0, out=sums[1:])
        inside = np.minimum(self.end, len(self.trigrams))
        first = np.minimum(self.start, len(self.trigrams))
        mean = (sums[inside] - sums[first]) / np.maximum(inside - first, 1)[:, None]
        return words[self.words].sum(1) + mean


@dataclass
class Model:
    languages: list[str]
    words: np.ndarray
    trigrams: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Every word's text and its probability for each language."""
        f = Features(texts)
        scores = f.scores(self.words, self.trigrams)
        count = np.bincount(f.row, minlength=len(texts))
        chains = -(-count // CHAIN)
        place = np.arange(len(f.row)) - (np.cumsum(count) - count)[f.row]
        chain, at = (np.cumsum(chains) - chains)[f.row] + place // CHAIN, place % CHAIN
        batch = np.zeros((int(chains.sum()), CHAIN, len(self.languages)), np.float32)
        batch[chain, at] = scores
        if not len(batch):
            return f.row, scores
        return f.row, forward_backward(batch, self.transitions, np.bincount(chain, minlength=len(batch)))[0][chain, at]


def train(texts: pa.Array, labels: list[str], seed: int = 0) -> Model:
    """Learn from whole texts with one language each.

    Runs of words from different texts are joined into chains, so that the
    transitions see languages change.
    """
    languages = sorted(set(labels))
    f, n = Features(texts), len(languages)
    truth = np.array([languages.index(x) for x in labels], int)[f.row]
    model = Model(languages, np.zeros((4 * BUCKETS, n)), np.zeros((BUCKETS, n)), np.zeros((n, n)))
    runs = np.array_split(np.arange(len(truth)), max(1, len(truth) // RUN))
    order = np.concatenate([runs[i] for i in np.random.default_rng(seed).permutation(len(runs))])
    chain, at = np.arange(len(order)) // CHAIN, np.arange(len(order)) % CHAIN
    if not len(order) or n < 2:
        return model
    lengths = np.bincount(chain)
    follows = at[1:] > 0
    seen = np.zeros((n, n))
    np.add.at(seen, (truth[order][:-1][follows], truth[order][1:][follows]), 1)
    inside = np.minimum(f.end, len(f.trigrams)) - np.minimum(f.start, len(f.trigrams))
    owner = np.repeat(np.arange(len(truth)), inside)
    position = f.start[owner] + np.arange(len(owner)) - (np.cumsum(inside) - inside)[owner]
    squares = [np.full(x.shape, 1e-8) for x in (model.words, model.trigrams, model.transitions)]
    for _ in range(STEPS):
        batch = np.zeros((len(lengths), CHAIN, n))
        batch[chain, at] = f.scores(model.words, model.trigrams)[order]
        p, expected = forward_backward(batch, model.transitions, lengths)
        slope = np.empty((len(truth), n))
        slope[order] = -p[chain, at]
        slope[np.arange(len(truth)), truth] += 1
        share = slope / np.maximum(inside, 1)[:, None]
        slopes = [
            np.stack([sum(np.bincount(f.words[:, k], slope[:, j], 4 * BUCKETS) for k in range(4)) for j in range(n)], 1),
            np.stack([np.bincount(f.trigrams[position], share[owner, j], BUCKETS) for j in range(n)], 1),
            seen - expected,
        ]
        for weights, slope_, square in zip((model.words, model.trigrams, model.transitions), slopes, squares, strict=True):
            square += slope_**2
            weights += RATE * slope_ / np.sqrt(square)
    return model


def sample(documents: DataFrame, size: int = SAMPLE, by: str | None = None) -> pa.Table:
    """About ``size`` whole rows of ``documents``, chosen by the hash of their id; twice as many at most.

    With a column ``by``, each of its values gives as many rows, or all that it has, so rare ones are learnt too.
    """
    documents = documents.withColumn("part", F.col(by) if by else F.lit("all"))
    counts = documents.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    parts = counts.count()
    each = max(1, size // max(1, parts))
    # With so few rows that their size is known, the counts go to the texts, not the texts across the network.
    counts = F.broadcast(counts) if parts <= size else counts
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(2.0**53)
    return documents.join(counts, "part").where(place * F.col("rows") < each).drop("part", "rows").limit(2 * size).toArrow()


def learn_languages(documents: DataFrame) -> Model:
    """A model from a bounded sample of ``documents`` (doc_id, text, lang); rows without text or language are left out."""
    table = sample(documents.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL"), by="lang")
    return train(table.column("text").combine_chunks(), table.column("lang").to_pylist())


def lettered() -> Column:
    """Whether ``text`` has a letter; false for null."""
    return F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))


def identify_languages(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with all their columns, and ``lang_pred``, ``lang_score`` and ``lang_runs``.

    ``lang_runs`` lists the languages that the words go through, with the number
    of words of each run. The score is the winner's mean probability over all
    words. Texts that are null or have no letter get ``und`` and 0. Repeated
    rows get the same result.
    """
    added = "lang_pred string, lang_score double, lang_runs array<struct<lang:string,words:int>>"
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN])
        none = len(model.languages)
        for batch in sliced(batches, BATCH_BYTES):
            n = len(batch)
            best, score = np.full(n, none), np.zeros(n)
            row, p = model.label(batch.column("text")) if none else (np.zeros(0, int), np.zeros((0, 1)))
            total = np.stack([np.bincount(row, p[:, j], n) for j in range(p.shape[1])], 1)
            words = np.bincount(row, minlength=n)
            good = (words > 0) & batch.column("lettered").to_numpy(zero_copy_only=False) & (none > 0)
            best[good] = total[good].argmax(1)
            score[good] = total[good].max(1) / words[good]
            label = p.argmax(1)
            new = np.ones(len(row), bool)
            new[1:] = (np.diff(row) != 0) | (np.diff(label) != 0)
            at = np.flatnonzero(new)
            runs = pa.StructArray.from_arrays(
                [names.take(pa.array(label[at])), pa.array(np.diff(np.append(at, len(row))), pa.int32())], ["lang", "words"]
            )
            cuts = pa.array(np.searchsorted(row[at], np.arange(n + 1)), pa.int32())
            kept = [name for name in batch.schema.names if name != "lettered"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], names.take(pa.array(best)), pa.array(score.clip(0, 1)), pa.ListArray.from_arrays(cuts, runs)],
                [*kept, "lang_pred", "lang_score", "lang_runs"],
            )

    documents = documents.drop("lang_pred", "lang_score", "lang_runs", "lettered")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.withColumn("lettered", lettered()).mapInArrow(run, f"{fields}, {added}")


def held_out() -> Column:
    """The third of all documents, by their id, whose language is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of two thirds of them."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = learn_languages(documents.where(~held_out()))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
