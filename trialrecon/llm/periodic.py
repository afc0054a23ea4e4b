"""Find and remove passages that repeat themselves at once, such as a phrase said ten times in a row.

A run is a longest stretch of words that equal those ``period`` words further on.
Texts are compressed into a grammar: in turn, equal neighbours become one symbol
with a count, and certain pairs become one symbol. Equal passages get equal
symbols but near their ends, so the grammar tells how far two places agree in a
few steps. A run that is three periods long covers three neighbouring multiples
of its period with one word, so only such places are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialrecon.llm.arrays import SPACE, flat, mix, sliced, word_bounds

#: A run has at least this many words, and this many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
BATCH_BYTES = 4 << 20
#: Places compared at once.
PLACES = 1 << 18


def _names(keys: np.ndarray) -> np.ndarray:
    """A number from 0 for each distinct key."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


class Grammar:
    """Levels of symbols over ``words`` (numbers from 0); those marked as ``fixed`` occur once and are never joined."""

    def __init__(self, words: np.ndarray, fixed: np.ndarray) -> None:
        #: By level: the symbols, the place above each one, and the first place below each one above.
        self.symbols, self.above, self.first = [words], [], []
        names, most = int(words.max()) + 1, 2 * int(fixed.sum())
        while len(now := self.symbols[-1]) > most:
            if self.equal_joined(len(self.above)):
                joined = now[1:] == now[:-1]
            else:
                left = (mix(now.astype(np.uint64) + np.uint64(len(self.above) << 40)) & np.uint64(1)).astype(bool)
                joined = left[:-1] & ~left[1:] & ~fixed[:-1] & ~fixed[1:]
            opens = np.concatenate([[True], ~joined])
            first = np.flatnonzero(opens)
            size = np.diff(first, append=len(now))
            symbols, many = now[first], size > 1
            if many.any():
                second = size[many] if self.equal_joined(len(self.above)) else now[first[many] + 1]
                symbols[many] = names + _names(symbols[many] * (int(second.max()) + 1) + second)
                names = int(symbols.max()) + 1
            self.above.append(np.cumsum(opens) - 1)
            self.first.append(np.append(first, len(now)))
            self.symbols.append(symbols)
            fixed = fixed[first]

    @staticmethod
    def equal_joined(level: int) -> bool:
        """Whether the symbols of ``level`` are joined to those above by equality, or else in pairs."""
        return level % 2 == 0

    def _advance(self, level: int, a: np.ndarray, b: np.ndarray, ahead: bool, climb: bool) -> np.ndarray:
        """Move ``a`` and ``b`` past equal symbols of ``level``; with ``climb``, only to where both begin a symbol above.

        Returns which of them can climb.
        """
        symbols, top = self.symbols[level], level == len(self.above)
        ready, going = np.zeros(len(a), bool), np.arange(len(a))
        while len(going):
            x, y = a[going], b[going]
            if not top:
                above, first = self.above[level], self.first[level]
                # Symbols left in the one above, this one included.
                left = [first[above[p] + 1] - p if ahead else p - first[above[p]] + 1 for p in (x, y)]
                if climb:
                    size = [first[above[p] + 1] - first[above[p]] for p in (x, y)]
                    edge = (left[0] == size[0]) & (left[1] == size[1])
                    ready[going[edge]] = True
                    going, x, y, left = going[~edge], x[~edge], y[~edge], [n[~edge] for n in left]
            same = symbols[x] == symbols[y]
            steps = np.minimum(*left)[same] if not top and self.equal_joined(level) else 1
            going = going[same]
            a[going] += steps if ahead else -steps
            b[going] += steps if ahead else -steps
        return ready

    def agreement(self, a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words are equal from the different places ``a`` and ``b`` on, ahead or backwards."""
        start, a, b = a, a.copy(), b.copy()
        reached, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for level, above in enumerate(self.above):
            x, y = a[going], b[going]
            ready = self._advance(level, x, y, ahead, climb=True)
            x[ready], y[ready] = above[x[ready]], above[y[ready]]
            a[going], b[going] = x, y
            going = going[ready]
            reached[going] = level + 1
        for level in range(int(reached.max(initial=0)), -1, -1):
            here = np.flatnonzero(reached >= level)
            x, y = a[here], b[here]
            self._advance(level, x, y, ahead, climb=False)
            if level:
                first = self.first[level - 1]
                x, y = (first[x], first[y]) if ahead else (first[x + 1] - 1, first[y + 1] - 1)
            a[here], b[here] = x, y
        return np.abs(a - start)


def _places(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to compare: neighbouring multiples of a period that hold one word three times."""
    places, periods, held = [], [], 0
    for period in range(1, longest // MIN_PERIODS + 1):
        grid = words[::period]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[1:] & same[:-1]) * period
        for at in range(0, len(found), PLACES):
            places.append(found[at : at + PLACES])
            periods.append(np.full(len(places[-1]), period))
            held += len(places[-1])
            if held >= PLACES:
                yield np.concatenate(places), np.concatenate(periods)
                places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, fixed: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and period. No text has more than ``longest`` words."""
    grammar = Grammar(words, fixed)

    def stretches(places: np.ndarray, periods: np.ndarray) -> np.ndarray:
        ends = places + periods + grammar.agreement(places, places + periods, ahead=True)
        starts = places + 1 - grammar.agreement(places, places + periods, ahead=False)
        return np.stack([starts, ends, periods], 1)

    runs = [np.zeros((0, 3), np.int64)]
    for places, periods in _places(words, longest):
        # Most neighbouring places lie in one run, so the first of them is compared before the rest.
        leads = np.concatenate([[True], (np.diff(places) != periods[1:]) | (np.diff(periods) != 0)])
        found = stretches(places[leads], periods[leads])
        rest = ~leads & (places >= found[np.cumsum(leads) - 1, 1] - periods)
        found = np.concatenate([found, stretches(places[rest], periods[rest])])
        length = found[:, 1] - found[:, 0]
        runs.append(np.unique(found[length >= np.maximum(MIN_WORDS, MIN_PERIODS * found[:, 2])], axis=0))
    starts, ends, periods = np.unique(np.concatenate(runs), axis=0).T
    smallest = np.concatenate([[True], (np.diff(starts) != 0) | (np.diff(ends) != 0)])[: len(starts)]
    starts, ends, periods = starts[smallest], ends[smallest], periods[smallest]
    order = np.lexsort((periods, starts))
    return starts[order], ends[order], periods[order]


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repeats."""
    count = len(texts)
    # With a space at its end, every word is followed by one.
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    data, offsets = flat(pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), space, nothing))
    starts, ends, row = word_bounds(data, offsets)
    letters = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(0, np.cumsum(ends - starts))), pa.py_buffer(data[~SPACE[data]])]
    )
    # Words by number, with a number of its own before each text and at the end.
    place = np.arange(len(starts)) + row + 1
    fixed = np.ones(len(starts) + count + 1, bool)
    fixed[place] = False
    words = np.empty(len(fixed), np.int64)
    words[place] = letters.dictionary_encode().indices.to_numpy()
    words[fixed] = len(starts) + np.arange(count + 1)
    begins = np.flatnonzero(fixed) + 1
    run_starts, run_ends, periods = find_runs(words, fixed, int(np.diff(begins).max(initial=1)) - 1)

    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, run_starts + periods, 1)
    np.add.at(repeated, run_ends, -1)
    kept = np.flatnonzero(np.cumsum(repeated)[place] == 0)
    last = np.diff(row[kept], append=count) != 0
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[kept]] += 1
    stops = ends[kept] + ~last
    np.add.at(edges, stops, -1)
    data = data.copy()
    data[ends] = ord(" ")
    sizes = np.bincount(row[kept], stops - starts[kept], count).astype(np.int64)
    collapsed = pa.LargeStringArray.from_buffers(
        count, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(data[np.cumsum(edges[:-1]).astype(bool)])
    )
    of = np.searchsorted(begins, run_starts, "right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(run_starts - begins[of]), pa.array(run_ends - run_starts), pa.array(periods)], ["start", "length", "period"]
    )
    bounds = np.searchsorted(of, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), runs), collapsed.cast(pa.string())


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each of ``documents`` (doc_id, text).

    ``runs`` are arrays of start (a word's number, from 0), length and period, by
    start and period. ``collapsed`` has the words but for those that any run holds
    after its first period, joined by one space. Null and empty texts have no
    runs and an empty result. Repeated rows come back as often as they occur;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_collapse(batch.column("text"))], ["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )


def summarise_runs(documents: DataFrame) -> DataFrame:
    """For each of ``documents``: how many runs it has, the one repeated most often, and digests of runs and remaining text."""

    def exponent(run: Column) -> Column:
        return run["length"] / run["period"]

    found = collapse_runs(documents)
    best = F.array_max(F.transform("runs", lambda r: F.struct(exponent(r), -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
