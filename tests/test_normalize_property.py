"""Task normalisation against a plain-Python statement of the same rules, on random rows.

Titles, tags and descriptions are random mixes of made-up tokens, separators
and odd whitespace (tabs, no-break and ideographic spaces).
"""

from __future__ import annotations

import random
import re

from trialrecon.functions.text import WHITESPACE
from trialrecon.operators.normalize import normalize_tasks

MARKER = "ПЭ: "
WS = re.escape(WHITESPACE)
SPLIT = re.compile(f"[{WS}]*;[{WS}]*")
TOKENS = ["A", "Bc", "Гидроблок", ";", " ", "\t", "\xa0", "　", MARKER, "x y", "; ", " ;", ""]
TAG_TOKENS = ["T1", "T2", ", ", ",", " ", "Бюро"]


def python_normalize(rows):
    out = []
    for file_id, row_no, title, note, description, tags in rows:
        if description is not None and description.startswith(MARKER):
            title, description = description, title
        if title is not None and title.startswith(MARKER):
            title = title[len(MARKER):]
        teams = [None] if tags is None else tags.split(", ")
        pieces = SPLIT.split(title if title is not None else "")
        for task_pos, piece in enumerate(pieces):
            task = piece.strip(WHITESPACE)
            if not task:
                continue
            for tag_pos, team in enumerate(teams):
                out.append((file_id, row_no, tag_pos, task_pos, team, task, note, description))
    return sorted(out, key=repr)


def random_rows(seed, n=300):
    rng = random.Random(seed)

    def text(tokens, k):
        return "".join(rng.choice(tokens) for _ in range(rng.randint(0, k)))

    rows = []
    for i in range(n):
        title = None if rng.random() < 0.1 else text(TOKENS, 6)
        description = rng.choice([None, "about", MARKER + text(TOKENS, 4), text(TOKENS, 3)])
        tags = None if rng.random() < 0.15 else text(TAG_TOKENS, 4)
        note = rng.choice([None, "100 м/ч", "до 1 500", ""])
        rows.append((1 + i % 3, i + 2, title, note, description, tags))
    return rows


def test_normalize_tasks_matches_plain_python(spark):
    for seed in (11, 12, 13):
        rows = random_rows(seed)
        df = spark.createDataFrame(
            rows, "file_id long, row_no long, title string, note string, description string, tags string"
        )
        got = sorted((tuple(r) for r in normalize_tasks(df).collect()), key=repr)
        assert got == python_normalize(rows)
