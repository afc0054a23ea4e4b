"""Corpus preparation against plain Python on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trialrecon.llm import bpe, digest_index, jaccard, language, lm_score, ngram_trie, packing, personal_data, repeats, url_filter, vector_search
from trialrecon.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, length int, digest string"


def _prose(draw: random.Random, words: int, syllables: str) -> str:
    parts = syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    english, german = "the ing er on th re", "sch ung ein keit ber ü"
    base = [_prose(draw, draw.choice([3, 80, 200]), draw.choice([english, german])) for _ in range(24)]
    near = base[1].split() + ["extra"]
    shared = _prose(draw, 90, english)
    return [
        *base, base[0], base[2] + " \n", " ".join(near), shared + base[3], base[4] + shared, None, "", "  \t ", "a", "a b c", "aa" * 900, "x" * 60_000,
        _prose(draw, 9000, english),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """All texts, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", 1, "d") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def _by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_encoding_equals_one_call_and_decodes_to_the_text(documents, texts):
    encoder = bpe.encoding(bpe.read_ranks())
    for i, row in _by_id(bpe.encode_documents(documents, bpe.read_ranks())).items():
        assert row.ids == encoder.encode_ordinary(texts[i] or "")
        assert bytes(row.decoded).decode() == (texts[i] or "")


@pytest.mark.parametrize("chunk", [300, 1000])
def test_pieces_meet_at_boundaries_of_the_whole_text(chunk):
    text = ("it's  a\n\n test, 12 " * 90 + "a" * 2500 + " \n\n\n b") * 2
    encoder = bpe.encoding(bpe.read_ranks())
    assert "".join(bpe.pieces(text, chunk)) == text
    assert bpe.encode(text, encoder, chunk) == encoder.encode_ordinary(text)


def test_packing_places_every_token_once_with_little_padding(documents, texts):
    encoder = bpe.encoding(bpe.read_ranks())
    pieces, sequences = {}, {}
    for r in packing.pack_documents(documents, bpe.read_ranks()).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert [x for _, ids in sorted(pieces[i]) for x in ids] == [*encoder.encode_ordinary(text or ""), 0]
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= packing.CAPACITY
    assert len(sequences) <= sum(n for s in sequences.values() for _, n in s) / packing.CAPACITY + 3


def test_the_cheapest_sequence_with_room_is_taken():
    placed = packing.assign(np.array([600, 500, 400, 300]), 1000)
    assert [(piece, to) for piece, _, _, to, _ in placed] == [(0, 0), (1, 1), (2, 1), (3, 0)]


def test_repeats_equal_a_scan_of_every_string(documents, texts):
    n = repeats.LENGTH
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    rows = _by_id(repeats.remove_repeats(documents))
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - n + 1):
            if seen[d[i : i + n]] > 1:
                gone[i : i + n] = True
        assert bytes(rows[k].kept) == np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert rows[k].n_removed == gone.sum()
        assert rows[k].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_exact_copies_and_a_second_delivery(spark, documents, texts):
    groups: dict = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", t or ""), []).append((-len(t or ""), i))
    rows = _by_id(digest_index.exact_duplicates(documents, run_dir(spark, "index")))
    for text, group in groups.items():
        for _, i in group:
            assert (rows[i].keep_id, rows[i].group_size) == (min(group)[1], len(group))
            assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    index = digest_index.DigestIndex(spark, run_dir(spark, "index"))
    first = spark.createDataFrame([(5, b"a", 1)], "id long, digest binary, length int")
    later = spark.createDataFrame([(1, b"a", 9), (2, b"b", 1), (None, b"b", 1)], "id long, digest binary, length int")
    assert [r.keep_id for r in index.add(first).collect()] == [5]
    assert {(r.id, r.keep_id) for r in index.add(later).collect()} == {(1, 5), (2, 2), (None, 2)}


def test_digest_index_keeps_its_buckets_when_reopened(spark):
    path = run_dir(spark, "index")
    rows = spark.range(200).selectExpr("id", "unhex(sha2(string(id), 256)) AS digest", "1 AS length")
    digest_index.DigestIndex(spark, path, buckets=8).add(rows)
    index = digest_index.DigestIndex(spark, path, buckets=5)
    again = index.add(rows.selectExpr("id + 1000 AS id", "digest", "length"))
    assert again.where("keep_id >= 1000").count() == 0
    assert index.entries().count() == 200


def test_emails_equal_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices("ab1.@-_ é", (4, 3, 2, 5, 4, 1, 2, 1, 1), k=30))
        found = [s[1:] for s in personal_data.pattern_spans(text) if s[0] == 0]
        assert found == [m.span() for m in plain.finditer(text)]
    began = time.process_time()
    assert personal_data.pattern_spans("a" * 1_000_000 + " @ " + "1" * 1_000_000 + ".") == []
    assert time.process_time() - began < 1


def test_near_copies_equal_all_pairs(documents, texts):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0d]+", t or "")
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    lowest = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    rows = _by_id(jaccard.near_duplicates(documents))
    assert [(rows[i].n_shingles, rows[i].component_id) for i in range(len(sets))] == [(len(s), c) for s, c in zip(sets, lowest, strict=True)]
    assert any(c != i for i, c in enumerate(lowest))


def test_scores_use_context_and_exact_counts(documents, texts):
    rows = _by_id(lm_score.score_documents(documents, F.col("doc_id") % 4 != 0))
    words = [[*re.findall(r"[^\x20\x09-\x0d]+", t or ""), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 4 for w in ws)
    for i, ws in enumerate(words):
        assert (rows[i].n_tokens, rows[i].n_known) == (len(ws), sum(counts[w] > 0 for w in ws))
        assert rows[i].train_tokens == counts.total()
        single = sum(np.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for w in ws)
        assert rows[i].base_score == pytest.approx(single)
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())


def test_scores_use_every_repeated_phrase_in_a_large_corpus(spark):
    """Each phrase occurs twice, which is less than a millionth of all words."""
    phrases = [f"left{i} middle{i} right{i}" for i in range(40)]
    filler = " ".join(f"w{i}" for i in range(1000))
    rows = [*enumerate(phrases * 2), *((100 + i, " ".join([filler] * 30)) for i in range(80))]
    found = _by_id(lm_score.score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), F.lit(True)))
    total, distinct = 80 * 4 + 80 * 30_001, 3 * 40 + 1000 + 1
    word, end = ((n + 0.1) / (total + 0.1 * (distinct + 1)) for n in (2, 160))
    # What the model holds for a word that always follows, in steps of an eighth of a power of two.
    held = 2.0 ** (np.floor(np.log2(1.5 / 2) * 8) / 8)
    after_one = [held + (1 - held) * p for p in (word, word, end)]
    expected = [word, after_one[0], *(held + (1 - held) * p for p in after_one[1:])]
    for i in range(80):
        assert found[i].train_tokens == total
        assert found[i].score == pytest.approx(np.log10(expected).sum(), rel=1e-5)


def test_trie_probabilities_sum_to_one():
    words, counts = np.array([3, 7, 9], np.uint64), np.array([10, 6, 4])
    pairs, pair_counts = np.array([1, 2, 3, 7], np.uint64), np.array([5, 4, 5, 3])
    trie = ngram_trie.Trie(ngram_trie.build(words, counts, [(pairs, pair_counts), (np.array([0 * 3 + 2], np.uint64), np.array([3]))]))
    single = counts / counts.sum()
    for before in range(3):
        after = [trie.probabilities(np.array([0, before, w]), single[[0, before, w]], np.arange(3))[2] for w in range(3)]
        assert sum(after) == pytest.approx(1)


def test_elias_fano_finds_exactly_what_it_holds():
    values = np.unique(np.random.default_rng(1).integers(0, 100_000, 3000)).astype(np.uint64)
    n, *parts = ngram_trie.EliasFano.pack(values, 100_000)
    found = ngram_trie.EliasFano(int(n[0]), int(n[1]), *parts).find(np.arange(100_000, dtype=np.uint64))
    assert np.array_equal(np.flatnonzero(found >= 0), values) and np.array_equal(found[values.astype(int)], np.arange(len(values)))


def test_languages_of_unseen_and_mixed_texts(spark):
    draw = random.Random(3)
    kinds = {"x": "the ing er on th re", "y": "sch ung ein keit ber ü"}
    rows = [_prose(draw, 60, kinds["xy"[i % 2]]) for i in range(120)]
    model = language.train(pa.array(rows[:80]), ["xy"[i % 2] for i in range(80)])
    mixed = _prose(draw, 30, kinds["x"]) + " " + _prose(draw, 30, kinds["y"])
    df = spark.createDataFrame([*enumerate(rows[80:]), (98, mixed), (99, None), (100, "12 !"), (101, "")], "doc_id long, text string")
    found = _by_id(language.identify_languages(df, model))
    assert all(found[i].lang_pred == "xy"[i % 2] for i in range(40))
    assert {r.lang for r in found[98].lang_runs} == {"x", "y"} and len(found[98].lang_runs) <= 6
    assert [found[i].lang_pred for i in (99, 100, 101)] == ["und"] * 3


def test_a_sample_of_a_very_large_table_has_its_size(spark):
    assert 350 < len(language.sample(spark.range(600_000_000).withColumnRenamed("id", "doc_id"), 500)) < 650
    assert len(language.sample(spark.range(300).withColumnRenamed("id", "doc_id"), 500)) == 300


def test_texts_stay_where_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "ü", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {(1, "some words", None), (4, "ü", None)}


def test_personal_data_patterns_tagger_and_mask(spark):
    """All addresses and numbers are made up."""
    draw = random.Random(7)

    def phone() -> str:
        return f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"

    plain = [f"{_prose(draw, 12, 'the er on')} +1 {phone()} {_prose(draw, 9, 'the er on')} {draw.randint(1, 99)} on" for _ in range(80)]
    tagger = personal_data.train(plain)
    text = "call a.b@mail.example or 10.0.0.256 or 10.1.2.3 with 4111 1111 1111 1111 now"
    bare = [f"the on er {phone()} er on the" for _ in range(20)]
    rows = _by_id(personal_data.find_personal_data(spark.createDataFrame([*enumerate(bare), (50, text), (51, None), (52, "")], "doc_id long, text string"), tagger))
    assert rows[50].pattern_spans == ["email:5:21", "ip:39:47", "card:53:72"]
    assert rows[50].masked == "call <email> or 10.0.0.256 or <ip> with <card> now"
    assert (rows[51].masked, rows[51].all_spans, rows[52].masked) == (None, [], "")
    assert sum(any(s.startswith("phone") for s in rows[i].all_spans) for i in range(20)) >= 15


def test_counts_hold_the_fixed_patterns_spans_only(spark, tmp_path):
    """All numbers are made up; those without a country code are the tagger's."""
    draw = random.Random(9)
    number = lambda: f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    rows = [(i, f"the on er {'+1 ' if i % 4 else ''}{number()} er on the") for i in range(120)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    found = _by_id(personal_data.document_personal_data(spark, str(tmp_path)))
    assert all((row.n_email, row.n_ip, row.n_card, row.n_phone) == (0, 0, 0, int(i % 4 > 0)) for i, row in found.items())
    assert any(row.spans for i, row in found.items() if i % 4 == 0)


def test_rare_personal_data_is_learnt(spark):
    """One text in 500 has a number; all numbers are made up."""
    draw = random.Random(8)
    number = lambda: f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    rows = [(i, f"the on er {draw.randint(1, 99)} " + (f"+1 {number()} er on the" if i % 500 == 0 else "er on the")) for i in range(30_000)]
    texts = personal_data.sample(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sum("+1" in t for t in texts) >= 25 and 50 < len(texts) <= 2 * personal_data.SAMPLE
    tagger = personal_data.train(texts)
    bare = [f"the on er {number()} er on the" for _ in range(20)]
    assert sum(any(kind == 3 for kind, _, _ in spans) for spans in personal_data.added_spans(bare, [[] for _ in bare], tagger)) >= 15


def test_url_rules_by_host_and_path(spark):
    urls = {
        "https://A.Example.net/en/1?x=/de/": "allow", "http://example.net/de": "block", "http://notexample.com/de/1": "allow", "x://example.com/de/": "block",
        "http://a.net": "allow", "nothing": "allow", None: "allow", "": "allow", "http://a.org/fr/#top": "allow",
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(None, "http://b.net/", "h")] * 2, "page_id long, url string, host string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert {r.page_id: r.verdict for r in found} == {**dict(enumerate(urls.values())), None: "block"}
    assert len(found) == len(urls) + 2


def test_search_equals_brute_force_with_ties_and_bad_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=16).round(1).tolist()) for i in range(150)]
    rows[7] = (7, rows[7][1][:9])
    rows += [(i + 150, v) for i, v in rows[:30]] + [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (903, [float("inf")] * 16)]
    vectors = vector_search.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vector_search.search(vectors.where("vec_id % 50 = 0"), vectors, 7)
    whole = {i: np.floor(64 * np.array(v + [0.0] * (16 - len(v)))).astype(int) for i, v in rows[:180]}
    expected = set()
    for q in range(0, 180, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_search_over_many_tiles_and_short_vectors():
    draw = np.random.default_rng(5)
    vectors = draw.integers(-60, 60, (5000, 24))
    vectors[100:200] = vectors[:100]
    ids = draw.permutation(5000)
    rows, places, scores = vector_search.block_top(vectors[:40], ids[:40], vectors, ids, 20)
    for q in range(40):
        exact = vectors @ vectors[q]
        best = sorted((-int(exact[i]), int(ids[i])) for i in range(5000) if i != q)[:20]
        assert [(-int(s), int(ids[p])) for s, p in zip(scores[rows == q], places[rows == q])] == best


def test_rare_languages_are_sampled(spark):
    rows = spark.range(100_000).selectExpr("id AS doc_id", "if(id % 20000 = 7, 'rare', 'common') AS lang")
    found = Counter(language.sample(rows, 200, by="lang").column("lang").to_pylist())
    assert found["rare"] == 5 and 60 < found["common"] < 140


def test_stages_keep_columns_with_names_of_their_own(spark):
    """Made-up columns that are called what the stages call their results."""
    taken = ("lettered", "lang_pred", "masked", "all_spans", "rest", "part", "rows")
    rows = [(i, f"the man and his dog number {i} write to a{i}@b.com", "en", *[f"{c}{i}" for c in taken]) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *taken])
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_exact_copies, corpus_pipeline.mask_personal_data):
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        assert {tuple(r)[3:] for r in result.collect()} == {r[3:] for r in rows}
    assert all("<email>" in r.text for r in result.collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(none).count() == 0
    assert jaccard.near_duplicates(none).count() == 0
    assert lm_score.score_documents(none, F.lit(True)).count() == 0
    assert digest_index.exact_duplicates(none, run_dir(spark, "index")).count() == 0
    assert packing.pack_documents(none, bpe.read_ranks()).count() == 0
    assert language.identify_languages(none, language.train(pa.array([], pa.string()), [])).count() == 0
    assert personal_data.find_personal_data(none, personal_data.train([])).count() == 0
    vectors = vector_search.usable(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vector_search.search(vectors, vectors).count() == 0
