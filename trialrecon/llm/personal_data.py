"""Find and mask e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the well-formed ones. A character-level tagger, trained from
the patterns' spans, adds those written otherwise, such as phone numbers without
a country code. It reads overlapping windows around digits and at signs, which
every kind holds; the windows' probabilities are averaged, so that each
character is judged once for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrecon.llm.arrays import sliced
from trialrecon.llm.tagger import Tagger
from trialrecon.sources.tables import read_table

Span = tuple[int, int, int]  # number of the kind, start, end

#: In the order in which results list them.
KINDS = ("email", "ip", "card", "phone")
PATTERNS = (
    re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
)
#: An e-mail address is what of these characters stands before an at sign, and a host behind it.
_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: What a span that the tagger adds has to look like.
ADDED = (
    re.compile(r"[A-Za-z0-9._%+-]+ ?@ ?[A-Za-z0-9-]+(?: ?\. ?[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]+(?: ?\. ?[0-9]+){3}"),
    re.compile(r"[0-9](?:[\x20.-]*[0-9]){12,18}"),
    re.compile(r"\(?[0-9][\x20().0-9-]+[0-9]"),
)
#: How spans are altered for training: what is replaced, by what.
ALTERED = (("@", " @ "), (r"\.", " . "), (r"([0-9]{4})[\x20-]?(?=[0-9])", r"\1."), (r"^\+[0-9]+[\x20.-]*", ""))
#: Documents to learn from, at most: so many for each kind that the patterns find, and as many without any.
SAMPLE = 80
WINDOW, STRIDE = 64, 32
OTHER = 128
BATCH_BYTES = 2 << 20
WINDOWS_AT_ONCE = 2048
_SIGNAL = re.compile(r"[0-9@]")
_DIGIT = re.compile(r"[0-9]")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _valid(kind: int, text: str) -> bool:
    """Whether a match's digits can be of its kind."""
    if kind == 0:
        return True
    if kind == 1:
        return all(len(part.strip().lstrip("0")) <= 3 and int(part.strip().lstrip("0") or 0) <= 255 for part in text.split("."))
    digits = "".join(_DIGIT.findall(text))
    return 8 <= len(digits) <= 15 if kind == 3 else 16 <= len(digits) <= 19 and _luhn(digits)


def _emails(text: str) -> Iterator[Span]:
    """E-mail addresses from left to right, looked for from the at signs, so that long words cost no time."""
    before, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > before and text[start - 1] in _NAME:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            before = host.end()
            yield 0, start, before
        at = text.find("@", max(at + 1, before))


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by kind and then start; matches of one kind never overlap."""
    needed = (None, "." in text, True, "+" in text)
    if not _SIGNAL.search(text):
        return []
    return [*_emails(text)] + [
        (kind, m.start(), m.end())
        for kind, pattern in enumerate(PATTERNS, 1)
        if needed[kind]
        for m in pattern.finditer(text)
        if _valid(kind, m[0])
    ]


def _characters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.minimum(codes, OTHER).astype(np.int64)


def _altered(text: str, spans: list[Span], draw: np.random.Generator) -> tuple[str, list[Span]]:
    """``text`` with half its spans written in a way that the patterns miss, and where the spans are then."""
    parts, moved, at, size = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            span = re.sub(*ALTERED[kind], text[start:end]) if draw.random() < 0.5 else text[start:end]
            parts += [text[at:start], span]
            size += start - at + len(span)
            moved.append((kind, size - len(span), size))
            at = end
    return "".join([*parts, text[at:]]), moved


def train(texts: list[str], seed: int = 0) -> Tagger | None:
    """A tagger from the patterns' spans in ``texts``; none if they have none.

    Half the spans are altered but keep their label, such as phone numbers that
    lose their country code, so the tagger learns what the patterns miss.
    """
    draw = np.random.default_rng(seed)
    windows, labels = [], []
    for whole in texts:
        text, spans = _altered(whole, pattern_spans(whole), draw)
        codes, truth = _characters(text), np.zeros(len(text), np.int64)
        for kind, start, end in spans:
            truth[start:end] = kind + 1
        centres = [(start + end) // 2 for _, start, end in spans]
        digits = np.flatnonzero((codes >= 48) & (codes < 58))
        centres += draw.choice(digits, min(2, len(digits)), replace=False).tolist()
        for centre in centres:
            at = int(centre) - int(draw.integers(8, WINDOW - 8))
            inside = slice(max(at, 0), max(at + WINDOW, 0))
            window, label = np.full(WINDOW, 32), np.zeros(WINDOW, np.int64)
            part = codes[inside]
            to = slice(max(-at, 0), max(-at, 0) + len(part))
            window[to], label[to] = part, truth[inside]
            windows.append(window)
            labels.append(label)
    if not any(label.any() for label in labels):
        return None
    tagger = Tagger(OTHER + 1, len(KINDS) + 1, seed)
    tagger.train(np.array(windows), np.array(labels), seed)
    return tagger


def added_spans(texts: list[str], found: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger sees beyond those ``found`` already, by text."""
    marks = [_characters(t) if _SIGNAL.search(t) else np.zeros(0, np.int64) for t in texts]
    added: list[list[Span]] = [[] for _ in texts]
    rows, starts = [], []
    for i, codes in enumerate(marks):
        free = ((codes >= 48) & (codes < 58)) | (codes == 64)
        for _, start, end in found[i]:
            free[start:end] = False
        cells = np.unique(np.flatnonzero(free) // STRIDE)
        # A window covers two cells, so each cell lies in two windows.
        cells = np.unique(np.concatenate([cells - 1, cells])) if len(cells) else cells
        rows.append(np.full(len(cells), i))
        starts.append(cells * STRIDE)
    rows, starts = np.concatenate(rows or [[]]).astype(int), np.concatenate(starts or [[]]).astype(int)
    if not len(rows):
        return added
    sums: dict[int, np.ndarray] = {}
    for a in range(0, len(rows), WINDOWS_AT_ONCE):
        part = range(a, min(a + WINDOWS_AT_ONCE, len(rows)))
        windows = np.full((len(part), WINDOW), 32)
        for k, j in enumerate(part):
            codes, at = marks[rows[j]], starts[j]
            inside = codes[max(at, 0) : at + WINDOW]
            windows[k, max(-at, 0) : max(-at, 0) + len(inside)] = inside
        p = tagger.probabilities(windows)
        for k, j in enumerate(part):
            total = sums.setdefault(rows[j], np.zeros((len(marks[rows[j]]), len(KINDS) + 1), np.float32))
            at = starts[j]
            inside = total[max(at, 0) : at + WINDOW]
            inside += p[k, max(-at, 0) : max(-at, 0) + len(inside)]
    for i, total in sums.items():
        label = np.where(total.any(1), total.argmax(1), 0)
        for _, start, end in found[i]:
            label[start:end] = 0
        cuts = np.flatnonzero(np.diff(label, prepend=0, append=0))
        for start, end in zip(cuts, cuts[1:], strict=False):
            if kind := int(label[start]):
                match = ADDED[kind - 1].search(texts[i], start, end)
                whole = match and not re.match(r"\w", texts[i][match.start() - 1 : match.start()] + texts[i][match.end() : match.end() + 1])
                if whole and _valid(kind - 1, match[0]):
                    added[i].append((kind - 1, match.start(), match.end()))
    return added


def _mask(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``documents`` with all their columns, and ``pattern_spans``, ``all_spans`` and ``masked``.

    Spans read ``kind:start:end`` in code points, by kind and then start.
    ``masked`` is the text with every span replaced by its kind; null stays null.
    Null and empty texts have no spans; repeated rows get the same result.
    """
    added = ("pattern_spans", "all_spans", "masked")
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    documents = documents.drop(*added)

    def told(spans: list[Span]) -> list[str]:
        return [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, BATCH_BYTES):
            texts = batch.column("text").to_pylist()
            whole = [t or "" for t in texts]
            found = [pattern_spans(t) for t in whole]
            more = added_spans(whole, found, shared.value) if shared.value else [[] for _ in whole]
            every = [sorted(a + b) for a, b in zip(found, more, strict=True)]
            strings = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(map(told, found), strings),
                    pa.array(map(told, every), strings),
                    pa.array([t and _mask(t, s) for t, s in zip(texts, every, strict=True)], pa.string()),
                ],
                [*batch.schema.names, *added],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{fields}, pattern_spans array<string>, all_spans array<string>, masked string")


def sample(documents: DataFrame) -> list[str]:
    """Texts of ``documents`` (doc_id, text) to learn from: some with each kind of personal data, however rare, and some without.

    Each text goes to one of ``SAMPLE`` places of its kinds by a hash, and the smallest hash takes the place.
    """
    keyed = documents.where("text IS NOT NULL").select(F.xxhash64("doc_id", "text").alias("key"), "text")

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, BATCH_BYTES):
            found = [{kind for kind, _, _ in pattern_spans(t)} or {len(KINDS)} for t in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), pa.array([k for x in found for k in x], pa.int32())], ["key", "kind"])

    places = keyed.mapInArrow(kinds, "key long, kind int").groupBy("kind", F.pmod("key", F.lit(SAMPLE)))
    chosen = {row.key for row in places.agg(F.min("key").alias("key")).collect()}
    # Rows that are repeated whole have one key, so there can be more of them than keys.
    rows = keyed.where(F.col("key").isin(sorted(chosen))).limit(2 * len(chosen)).collect()
    return [text for _, text in sorted({row.key: row.text for row in rows}.items())]


def learn_personal_data(documents: DataFrame) -> Tagger | None:
    """A tagger from a bounded sample of ``documents`` (doc_id, text); none if the patterns find nothing in any of them."""
    return train(sample(documents))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, and how many spans of each kind the fixed patterns find."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = find_personal_data(documents, learn_personal_data(documents))

    def count(kind: str):
        return F.size(F.filter("pattern_spans", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(F.array_join("pattern_spans", ","), 256).alias("base_sha256"),
        F.array_join("all_spans", ",").alias("spans"),
    )
