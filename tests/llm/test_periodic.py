"""Runs of repeated words against a scan of every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from trialrecon.llm import periodic

SCHEMA = "doc_id long, text string, runs string, collapsed int"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run, by start and period."""
    found: dict = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(9)
    found: list[str | None] = [None, "", " \n ", "a", "a " * 23, "a " * 24, "a b " * 4000, "x" * 50_000]
    for _ in range(120):
        words: list[str] = []
        for _ in range(draw.randint(1, 5)):
            kinds = draw.choice([1, 2, 3, 60])
            words += [f"w{draw.randrange(kinds)}" for _ in range(draw.choice([0, 3, 30, 150]))]
            unit = [f"ü{draw.randrange(kinds)}" for _ in range(draw.randint(1, 25))]
            words += (unit * 12)[: draw.randint(0, 9 * len(unit))]
        found.append(draw.choice([" ", "\n\t"]).join(words) + draw.choice(["", " "]))
    return found


def test_runs_equal_a_scan_of_every_period(spark, texts):
    df = spark.createDataFrame([*((i, t, "r", 1) for i, t in enumerate(texts)), (None, "a " * 30, "r", 1)], SCHEMA).repartition(3)
    found = {r.doc_id: r for r in periodic.collapse_runs(df).collect()}
    told = {r.doc_id: r for r in periodic.summarise_runs(df).collect()}
    assert len(found) == len(texts) + 1 and len(found[None].runs) == 1
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in again)
        assert found[i].collapsed == kept
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(told[i])[1:] == (
            len(runs), *best, best[0] if best[0] is None else best[1] * 1000 // best[2],
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest(),
        )
    assert sum(len(r.runs) for r in found.values()) > 100


def test_agreement_equals_a_comparison_word_by_word():
    draw = np.random.default_rng(3)
    words = np.concatenate([[9], draw.integers(0, 2, 300), [10], np.tile(draw.integers(0, 3, 7), 30), [11]])
    grammar = periodic.Grammar(words, words > 8)
    a, b = draw.integers(0, len(words), (2, 4000))
    a, b = a[a != b], b[a != b]
    for ahead in (True, False):
        for x, y, n in zip(a, b, grammar.agreement(a, b, ahead), strict=True):
            step = 1 if ahead else -1
            k = 0
            while 0 <= min(x, y) + k * step and max(x, y) + k * step < len(words) and words[x + k * step] == words[y + k * step]:
                k += 1
            assert n == k


def test_no_documents(spark):
    assert periodic.summarise_runs(spark.createDataFrame([], SCHEMA)).count() == 0
