"""Source mixing: targets by hand and by plain Python, and sums that must hold."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from trialrecon.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int, target string"


@pytest.fixture(scope="module")
def rows():
    """One source holds a third of all documents; some have no words, no source, no id, or occur twice."""
    draw = random.Random(4)
    found = [(i, "w " * draw.choice([1, 5, 40, 900]), draw.choice(["a", "b", "b", "ü", None]), 1, "x") for i in range(600)]
    found += [(1000 + i, "one two", "hot", 1, "x") for i in range(300)]
    return found + [(2000, None, "b", 1, "x"), (2001, " \t", "empty", 1, "x"), (None, "a b", "b", 1, "x"), *found[:5]]


def plain_targets(sizes: dict) -> dict:
    """Give every source its share by weight; those that get too much keep twice their size and the rest is shared again."""
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    full: set = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        rest = sum(w for s, w in weights.items() if s not in full)
        more = {s for s in sizes if s not in full and left * weights[s] / rest > 2 * sizes[s]}
        if not more:
            return {s: 2 * sizes[s] if s in full else left * weights[s] / rest for s in sizes}
        full |= more


@pytest.mark.parametrize(("chunk", "fan_in"), [(200_000, 256), (50, 3)])
def test_sources_come_to_their_targets_in_whole_documents(spark, rows, monkeypatch, chunk, fan_in):
    monkeypatch.setattr(mixing, "CHUNK", chunk)
    monkeypatch.setattr(mixing, "FAN_IN", fan_in)
    found = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len((t or "").split())) for i, t, *_ in rows)
    sizes, taken, parts, times, documents = Counter(), Counter(), Counter(), Counter(), Counter()
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        parts[r.source] += r.size > 0 and r.copies % 1 > 0
        times[r.source] += r.copies if r.size else 0
        documents[r.source] += r.size > 0
        assert 0 <= r.taken <= 2 * r.size
    targets = plain_targets(sizes)
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1 and parts[source] <= 2
        # Short and long documents alike: their number is balanced too.
        assert times[source] == pytest.approx(documents[source] * target / max(sizes[source], 1))


def test_the_mix_does_not_depend_on_order_or_partitions(spark, rows):
    one = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA).repartition(1)).collect()
    other = mixing.mix_documents(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7)).collect()
    assert Counter(map(tuple, one)) == Counter(map(tuple, other))


def test_chances_stay_the_same_on_average():
    """Over all tosses, each of three documents is still wanted as often as before."""
    start = [(3, 0.3), (10, 0.6), (4, 0.45)]
    sums, tosses = [0.0] * 3, 2000
    for k in range(tosses):
        units = [[0, None, i, size, 0, 0, 0, chance, 0] for i, (size, chance) in enumerate(start)]
        mixing._settle(units, (k + 0.5) / tosses)
        sums = [s + u[mixing.CHANCE] for s, u in zip(sums, units, strict=True)]
        assert any(u[mixing.CHANCE] in (0, 1) for u in units)
    assert [s / tosses for s in sums] == pytest.approx([chance for _, chance in start], abs=1e-3)


def test_documents_without_words(spark):
    assert mixing.mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    found = mixing.mix_documents(spark.createDataFrame([(1, None, None, 1, "x"), (2, "", "a", 1, "x")], SCHEMA)).collect()
    assert {(r.size, r.target, r.taken) for r in found} == {(0, 0, 0)}


def test_registered_columns(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = mixing.mixed_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "size", "source_size", "target", "taken"] and found.count() == len(rows)
