"""A compact n-gram model: Elias-Fano levels with quantised probabilities, read from a memory map.

A level keeps its n-grams as one rising sequence of ``context * words + word``,
where the context is the n-gram's place in the level before. Contexts lie one
after another in it, so a successor is searched relative to its context, and
the sequence's upper bits are the pointers to where each context begins.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

#: Probabilities are powers of two in steps of an eighth, rounded down, in one byte.
STEP = 8
DISCOUNT = 0.5

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ONES = _BITS.sum(1, dtype=np.int64)
_PLACE = np.argsort(1 - _BITS.astype(np.int8), axis=1, kind="stable")


class EliasFano:
    """A rising sequence of integers: lower bits as they are, upper bits in unary."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, zeros: np.ndarray) -> None:
        self.count, self.width, self.high, self.zeros = count, width, high, zeros
        self.low = np.ndarray((len(low) - 7,), "<u8", low, strides=(1,))

    @staticmethod
    def pack(values: np.ndarray, universe: int) -> list[np.ndarray]:
        n = len(values)
        width = max(0, (universe // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        low = np.append(np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.zeros(8, np.uint8))
        top = (universe >> width) + 1
        unary = np.zeros(-(-(n + top + 1) // 64) * 64, np.uint8)
        unary[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
        high = np.packbits(unary, bitorder="little")
        zeros = 64 - unary.reshape(-1, 64).sum(1, dtype=np.int64)
        return [np.array([n, width], np.int64), low, high, np.cumsum(zeros) - zeros]

    def _before(self, bucket: np.ndarray) -> np.ndarray:
        """How many values have upper bits below ``bucket``."""
        zero = np.maximum(bucket - 1, 0)
        word = np.searchsorted(self.zeros, zero, "right") - 1
        left = zero - self.zeros[word]
        parts = ~self.high.reshape(-1, 8)[word]
        sums = np.cumsum(_ONES[parts], axis=1)
        byte = (sums <= left[:, None]).sum(1)
        at = np.arange(len(word))
        left = left - np.where(byte > 0, sums[at, byte - 1], 0)
        place = word * 64 + byte * 8 + _PLACE[parts[at, byte], left]
        return np.where(bucket > 0, place - zero, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Each value's place in the sequence, or -1."""
        if not self.count or not len(values):
            return np.full(len(values), -1)
        bucket = (values >> np.uint64(self.width)).astype(np.int64)
        low = values & np.uint64((1 << self.width) - 1)
        first, end = self._before(bucket), self._before(bucket + 1)
        last = end
        while len(todo := np.flatnonzero(first < last)):
            middle = (first[todo] + last[todo]) // 2
            less = self._low(middle) < low[todo]
            first[todo] = np.where(less, middle + 1, first[todo])
            last = last.copy()
            last[todo] = np.where(less, last[todo], middle)
        hit = first < end
        hit[hit] = self._low(first[hit]) == low[hit]
        return np.where(hit, first, -1)

    def _low(self, place: np.ndarray) -> np.ndarray:
        bit = place * self.width
        return (self.low[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)


def _quantise(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(-np.log2(p) * STEP), 255).astype(np.uint8)


_VALUES = 2.0 ** (-np.arange(256) / STEP)


def probability(counts: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """What the model holds for n-grams with these counts, after contexts with those."""
    return _VALUES[_quantise((counts - DISCOUNT) / contexts)]


def build(words: np.ndarray, word_counts: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], rests: list[np.ndarray] | None = None) -> bytes:
    """The model as bytes. ``words`` are sorted keys; each level has sorted ``context * len(words) + word`` and counts.

    ``rests`` has, for each level, the probability that every context leaves to
    shorter ones. It is needed where the levels are a part of a larger model.
    """
    sections, contexts = [words], word_counts
    for i, (keys, counts) in enumerate(levels):
        size = np.uint64(max(len(words), 1))
        context = (keys // size).astype(np.int64)
        shares = _quantise((counts - DISCOUNT) / contexts[context]) if len(keys) else np.zeros(0, np.uint8)
        rest = rests[i] if rests else 1 - np.bincount(context, _VALUES[shares], len(contexts))
        sections += [*EliasFano.pack(keys, len(contexts) * len(words)), shares, rest.clip(0).astype(np.float32)]
        contexts = counts
    head = np.array([len(sections), *[x for s in sections for x in (ord(s.dtype.char), len(s))]], np.int64)
    parts = [head.tobytes()]
    for section in sections:
        parts.append(section.tobytes() + bytes(-section.nbytes % 8))
    return b"".join(parts)


class Trie:
    """The model's levels in a memory map that ends with the process."""

    def __init__(self, model: bytes) -> None:
        with tempfile.TemporaryFile() as file:
            file.write(model)
            file.flush()
            view = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n = int(np.frombuffer(view, np.int64, 1)[0])
        head = np.frombuffer(view, np.int64, 2 * n, 8).reshape(-1, 2)
        at, sections = 8 + 16 * n, []
        for kind, length in head:
            sections.append(np.frombuffer(view, np.dtype(chr(kind)), int(length), at))
            at += -(-sections[-1].nbytes // 8) * 8
        self.words = sections[0]
        self.levels = []
        for i in range(1, n, 6):
            size, low, high, zeros, shares, rest = sections[i : i + 6]
            self.levels.append((EliasFano(int(size[0]), int(size[1]), low, high, zeros), shares, rest))

    def word_ids(self, keys: np.ndarray) -> np.ndarray:
        """Each word's number in the model, or -1."""
        if not len(self.words):
            return np.full(len(keys), -1)
        place = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[place] == keys, place, -1)

    def probabilities(self, ids: np.ndarray, single: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Probability of each token after those before it.

        ``ids`` are word numbers, ``single`` the probabilities without context
        and ``depth`` how many tokens of the same text come before.
        """
        p, before = single.copy(), ids.copy()
        for n, (level, shares, rest) in enumerate(self.levels, 1):
            # ``before``: place of the n-gram that ends at each token in the level before.
            context = np.full(len(ids), -1)
            context[1:] = before[:-1]
            context[depth < n] = -1
            known = np.flatnonzero(context >= 0)
            p[known] *= rest[context[known]]
            before = np.full(len(ids), -1)
            both = known[ids[known] >= 0]
            for part in np.array_split(both, len(both) // (1 << 17) + 1):
                keys = context[part].astype(np.uint64) * np.uint64(len(self.words)) + ids[part].astype(np.uint64)
                keys, same = np.unique(keys, return_inverse=True)
                place = before[part] = level.find(keys)[same]
                hit = place >= 0
                p[part[hit]] += _VALUES[shares[place[hit]]]
        return p
