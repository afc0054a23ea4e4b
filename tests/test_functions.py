"""Scalar expressions: trimming, prefixes, digit parsing, rounding, colours, labels."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialrecon.functions import (
    first_number,
    normalize_header,
    partition_label,
    progress_percent,
    round_half_even,
    strip_prefix,
    strip_ws,
    whole_number_text,
)


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "raw,expected",
    [
        (" A ", "A"),
        ("\tA ", "A"),
        (" A B　", "A B"),
        (" \t ", ""),
        (None, None),
    ],
)
def test_strip_ws_removes_unicode_whitespace(spark, raw, expected):
    assert one(spark, strip_ws, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("ПЭ: A", "A"), ("ПЭ: ПЭ: A", "ПЭ: A"), ("пэ: A", "пэ: A"), ("A", "A"), (None, None)],
)
def test_strip_prefix_removes_one_marker(spark, raw, expected):
    assert one(spark, strip_prefix, raw) == expected


@pytest.mark.parametrize(
    "note,hours",
    [
        ("100 м/ч", 100.0),
        ("до 1 500", 1.0),
        ("2.5 тыс. м/ч", 2.0),
        ("0 м/ч", 0.0),
        ("без ограничения", None),
        ("контроль 2 сезона, 600 м/ч", 2.0),
        ("٣٤ м/ч", None),
        (None, None),
    ],
)
def test_first_number_takes_first_ascii_digit_run(spark, note, hours):
    assert one(spark, first_number, note) == hours


@pytest.mark.parametrize("value,digits,expected", [(12.25, 1, 12.2), (0.575, 2, 0.57), (2.5, 0, 2.0), (3.5, 0, 4.0)])
def test_round_half_even_on_the_scaled_binary_value(spark, value, digits, expected):
    assert one(spark, lambda c: round_half_even(c, digits), value, "double") == expected


@pytest.mark.parametrize("value", [12.35, 0.125, 1.005, 2.675, 7.45, 1234.55])
def test_round_half_even_agrees_with_numpy(spark, value):
    assert one(spark, lambda c: round_half_even(c, 1), value, "double") == float(np.round(value, 1))


def test_progress_percent_is_whole_and_null_for_zero_target(spark):
    df = spark.createDataFrame([(12.5, 100.0), (3.0, 1.0), (5.0, 0.0), (5.0, None)], "a double, t double")
    got = [r.p for r in df.select(progress_percent(F.col("a"), F.col("t")).alias("p")).collect()]
    assert got == [12.0, 300.0, None, None]


def python_colour(text: str) -> str:
    h = int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)
    return "#%02x%02x%02x" % (150 + h % 101, 150 + (h // 100) % 101, 150 + (h // 10000) % 101)


def test_partition_label_removes_separators_and_cuts(spark):
    assert one(spark, partition_label, "Бюро R/D: лаб\\1") == "Бюро RD лаб1"
    assert one(spark, partition_label, "Ж" * 40) == "Ж" * 31


def test_normalize_header_trims_and_lowercases(spark):
    assert one(spark, normalize_header, "  Unit_ID\t") == "unit_id"


@pytest.mark.parametrize("raw,expected", [("12345.0", "12345"), ("12.50", "12.50"), ("-7.00", "-7"), ("abc", "abc")])
def test_whole_number_text(spark, raw, expected):
    assert one(spark, whole_number_text, raw) == expected
