"""Repaired conversations against a search of all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from trialrecon.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, place string, fault int"
ROLE = {"u": "user", "a": "assistant"}


def plain_repair(turns: list[tuple]) -> tuple:
    """Cost, edits and repaired turns: the cheapest path through (turns read, last role), first edits first."""
    faults, seen = [], set()
    for _, role, text in turns:
        shown = "".join(text.split())
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(out), [f for f in faults if f]
        if (i, last) in done:
            continue
        done.add((i, last))
        after = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        spoken = after[-1]
        heapq.heappush(heap, (cost + 5, audit + "I", i, spoken, (*out, f"{ROLE[spoken]}:")))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if faults[i] in (None, "truncated"):
                more = 5 if faults[i] else 0
                if role[:1] and role[:1] in after:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[:1], (*out, f"{role}:{text}")))
                heapq.heappush(heap, (cost + more + 1, audit + "R", i + 1, spoken, (*out, f"{ROLE[spoken]}:{text}")))


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    """Two hundred short conversations and a very long one, with nulls, unknown roles and repeated rows."""
    draw = random.Random(6)
    rows = []
    for conv_id in [*range(200), None]:
        for turn in range(draw.randint(1, 9) if conv_id != 7 else 25_000):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["Yes.", "Why?", "and then", "", " \n", None, f"Number {turn}. ", f"Number {turn}!"])
            rows += [(conv_id, draw.choice([turn, turn, turn, turn + 3, None]), role, text, "p", 1)] * draw.choice([1, 1, 1, 2])
    return rows


def test_repairs_equal_a_search_of_all_edits(spark, turns):
    df = spark.createDataFrame(turns, SCHEMA).repartition(4)
    found = {r.conv_id: r for r in conversations.summarise_repairs(df).collect()}
    groups: dict = {}
    for conv_id, turn, role, text, *_ in turns:
        groups.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert found.keys() == groups.keys()
    for conv_id, group in groups.items():
        group.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, audit, text, faults = plain_repair(group)
        row = found[conv_id]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        numbers = {t for t, *_ in group if t is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(group, group[1:], strict=False))


def test_edits_by_hand(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 3, "user", "How are you?"), (1, 4, "assistant", "Fine.")]
    found = conversations.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.step, r.edit, r.new_role, r.fault) for r in found] == [
        (1, "K", "system", None), (2, "D", None, None), (3, "D", None, "duplicate"), (4, "K", "user", None), (5, "K", "assistant", None),
    ]


def test_turns_are_shuffled_once(spark, turns):
    plan = conversations.summarise_repairs(spark.createDataFrame(turns, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_no_turns(spark):
    assert conversations.summarise_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
