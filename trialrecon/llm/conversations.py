"""Repair the turn structure of conversations at the lowest cost.

A repaired conversation may open with a system turn; then users and assistants
take turns, the assistant last. Each turn is kept, given another role or
deleted, and empty turns can be inserted. All turns of a conversation come to
one task in order and pass through it as a stream: first backwards, when each
turn learns the best edit for every state that the conversation can be in
before it, packed into one byte, then forwards, when those edits are applied.
Between the two, Spark sorts the turns and spills them where they are many, so
a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Costs of the edits, and of leaving a turn whose text breaks off.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# States of a repaired conversation: empty, after a system, a user and an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a speaking turn of each role leads to, by the state before it.
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
#: Edits by initial, in the order in which ties are settled.
EDITS = "DIKR"
#: Insertions that end a conversation in each state: none, two, one, none.
CLOSING = (0, 2 * INSERT, INSERT, 0)

COSTS = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}

EDIT_COLUMNS = "step long, turn long, role string, text string, fault string, edit string, new_role string"
SUMMARY_COLUMNS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)

_best: dict[tuple, tuple] = {}


def _batch(rows: list[tuple], conv_id: pa.DataType, columns: str) -> pa.RecordBatch:
    """``rows`` of a conversation's id and ``columns``."""
    types = {"long": pa.int64(), "string": pa.string()}
    fields = [("conv_id", conv_id), *((name, types[kind]) for name, kind in map(str.split, columns.split(",")))]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(fields)], pa.schema(fields).names)


def _speaking(state: int) -> int:
    """The state after an inserted or reassigned turn: the only user or assistant turn that may follow."""
    return ASSISTANT if state == USER else USER


def best_edits(after: tuple[int, ...], role: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Lowest costs from before a turn on, by state, given those from after it; and the edits that reach them, two bits each."""
    known = _best.get((after, role, fault))
    if known is None:
        options: list[dict[str, int]] = []
        for state in range(4):
            ways = {"D": DELETE + after[state]}
            if fault not in ("blank", "duplicate"):
                left = TRUNCATED if fault == "truncated" else 0
                ways["R"] = REROLE + left + after[_speaking(state)]
                if role in NEXT[state]:
                    ways["K"] = KEEP + left + after[NEXT[state][role]]
            options.append(ways)
        costs = [min(ways.values()) for ways in options]
        # Two insertions reach every speaking state; the third round only completes the costs of inserting.
        for _ in range(3):
            for state, ways in enumerate(options):
                ways["I"] = INSERT + costs[_speaking(state)]
                costs[state] = min(ways.values())
        edits = sum(EDITS.index(min(e for e, c in ways.items() if c == costs[s])) << 2 * s for s, ways in enumerate(options))
        known = _best[after, role, fault] = tuple(costs), edits
    return known


class Repair:
    """One conversation on its way forwards: applies each turn's best edits and gives them as rows."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.state, self.step = conv_id, EMPTY, 0

    def _edit(self, edit: str, new_role: str | None, turn: list) -> tuple:
        self.step += 1
        return (self.conv_id, self.step, *turn, edit, new_role)

    def _insert(self) -> tuple:
        self.state = _speaking(self.state)
        return self._edit("I", SPEAKER[self.state], [None, None, "", None])

    def apply(self, edits: int, turn: list) -> Iterator[tuple]:
        """Edits of a ``turn`` (turn, role, text, fault), insertions before it included."""
        while (edit := EDITS[edits >> 2 * self.state & 3]) == "I":
            yield self._insert()
        new_role = None
        if edit == "K":
            new_role = turn[1]
            self.state = NEXT[self.state][new_role[:1]]
        elif edit == "R":
            self.state = _speaking(self.state)
            new_role = SPEAKER[self.state]
        yield self._edit(edit, new_role, turn)

    def close(self) -> Iterator[tuple]:
        while self.state in (SYSTEM, USER):
            yield self._insert()


class Summary:
    """What is told of one conversation, added up edit by edit."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.turn = self.initial = None
        self.audit, self.digest, self.joint = bytearray(), hashlib.sha256(), b""

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        counts = self.counts
        self.audit += edit.encode()
        counts["cost"] += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if new_role is not None:
            self.digest.update(self.joint + f"{new_role}:{text}".encode())
            self.joint = b"\n"
        if edit == "I":
            return
        if fault:
            counts[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1
        self.initial = role[:1]
        if turn is not None:
            if self.turn is not None:
                counts["gaps"] += max(0, turn - self.turn - 1)
            self.turn = turn

    def row(self) -> tuple:
        return (self.conv_id, *self.counts.values(), self.audit.decode(), self.digest.hexdigest())


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text), numbered by ``place``, with the first ``fault`` of each or null.

    A turn is blank, a duplicate of an earlier one in role and text, or
    truncated: its last visible character ends no sentence. Turns without a
    number come first; those with one number are ordered by role and text.
    """
    filled = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    # Both windows keep the partitions, so turns are shuffled once.
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled).repartition("conv_id")
    turn, visible = F.asc_nulls_first("turn"), F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    return (
        turns.withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(turn)))
        .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(turn, "role", "text")))
        .withColumn(
            "fault",
            F.when(visible == "", "blank")
            .when(F.col("copy") > 1, "duplicate")
            .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"),
        )
        .select("conv_id", "place", "turn", "role", "text", "fault")
    )


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit that repairs ``turns`` (conv_id, turn, role, text), in order by ``step`` within a conversation.

    ``edit`` is K, R, D or I: keep, give ``new_role``, delete or insert. Deleted
    turns have no new role; inserted ones only have a new role and an empty text.
    Of equally cheap repairs, the one whose edits come first in the alphabet is
    taken. A null role or text is one space, so its turn is deleted or reassigned.
    Repeated rows are duplicate turns; other columns are ignored.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, costs = None, CLOSING
        for batch in batches:
            edits = []
            for conv_id, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault")), strict=True):
                if (conv_id,) != conversation:
                    conversation, costs = (conv_id,), CLOSING
                least = min(costs)
                costs, edit = best_edits(tuple(c - least for c in costs), role[:1], fault)
                edits.append(edit)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.int16())], [*batch.schema.names, "edits"])

    def forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, repair = None, Repair(None)
        for batch in batches:
            done = []
            names = ("conv_id", "turn", "role", "text", "fault", "edits")
            for conv_id, *turn, edits in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
                if (conv_id,) != conversation:
                    done += repair.close()
                    conversation, repair = (conv_id,), Repair(conv_id)
                done += repair.apply(edits, turn)
            yield _batch(done, batch.column("conv_id").type, EDIT_COLUMNS)
        if conversation:
            yield _batch(list(repair.close()), batch.column("conv_id").type, EDIT_COLUMNS)

    learnt = find_faults(turns).sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(
        backwards, f"conv_id {kind}, place int, turn long, role string, text string, fault string, edits smallint"
    )
    return learnt.sortWithinPartitions("conv_id", "place").mapInArrow(forwards, f"conv_id {kind}, {EDIT_COLUMNS}")


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns``, the cost and initials of its edits, and a digest of the repaired text."""
    edits = repair_turns(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            done = []
            for conv_id, _, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if summary is None or conv_id != summary.conv_id:
                    done += [summary.row()] if summary else []
                    summary = Summary(conv_id)
                summary.add(*edit)
            yield _batch(done, batch.column("conv_id").type, SUMMARY_COLUMNS)
        if summary:
            yield _batch([summary.row()], batch.column("conv_id").type, SUMMARY_COLUMNS)

    # The edits of a conversation follow each other in one partition.
    return edits.mapInArrow(run, f"conv_id {kind}, {SUMMARY_COLUMNS}")
