"""Two-phase fill-down equals a plain per-file fill, whatever the block size."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trialrecon.operators.fill import fill_down
from trialrecon.operators.normalize import normalize_observations
from trialrecon.sources import tables

from support import row_bag, tables_dir


def random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for file_id in (1, 2, 3):
        row_nos = rng.sample(range(2, 5 * n), n // 3)
        for row_no in row_nos:
            a = None if rng.random() < 0.7 else rng.choice(["x", "y", "", "z "])
            b = None if rng.random() < 0.5 else rng.randint(0, 9)
            rows.append((file_id, row_no, a, b))
    return rows


def pandas_fill(rows):
    pdf = pd.DataFrame(rows, columns=["file_id", "row_no", "a", "b"]).astype({"b": "object"})
    pdf = pdf.sort_values(["file_id", "row_no"])
    pdf[["a", "b"]] = pdf.groupby("file_id")[["a", "b"]].ffill()
    return pdf.astype(object).where(pdf.notna(), None)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("block_rows", [1, 7, 64, 1 << 20])
def test_two_phase_fill_equals_single_window(spark, seed, block_rows):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "file_id long, row_no long, a string, b int")
    got = fill_down(df, ["a", "b"], ["file_id"], ["row_no"], block_rows=block_rows).toPandas()
    assert row_bag(got[["file_id", "row_no", "a", "b"]]) == row_bag(pandas_fill(rows))


def test_fill_is_idempotent(spark):
    rows = random_rows(5)
    df = spark.createDataFrame(rows, "file_id long, row_no long, a string, b int")
    once = fill_down(df, ["a", "b"], ["file_id"], ["row_no"], block_rows=5)
    twice = fill_down(once, ["a", "b"], ["file_id"], ["row_no"], block_rows=11)
    assert row_bag(once.toPandas()) == row_bag(twice.toPandas())


def test_normalised_observations_do_not_depend_on_block_size(spark):
    obs = tables.obs_rows(spark, tables_dir("odd"))
    small = normalize_observations(obs, block_rows=97).toPandas()
    large = normalize_observations(obs).toPandas()
    assert row_bag(small) == row_bag(large)


def test_repeated_rows_are_dropped_once(spark):
    rows = [(1, 2, "x", 1), (1, 2, "x", 1), (1, 3, None, None), (1, 9, None, 4), (1, 9, None, 4)]
    df = spark.createDataFrame(rows, "file_id long, row_no long, a string, b int")
    got = fill_down(df, ["a", "b"], ["file_id"], ["row_no"], block_rows=4, drop_repeats=True)
    assert sorted(got.collect()) == [(1, 2, "x", 1), (1, 3, "x", 1), (1, 9, "x", 4)]


def test_results_do_not_depend_on_partition_count(spark):
    from trialrecon.plans import jobs

    folder = tables_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = row_bag(jobs.program_progress(spark, folder).toPandas())
        few_conflicts = row_bag(jobs.conflict_list(spark, folder).toPandas())
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = row_bag(jobs.program_progress(spark, folder).toPandas())
        many_conflicts = row_bag(jobs.conflict_list(spark, folder).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many and few_conflicts == many_conflicts


def test_one_large_file_is_filled_by_several_tasks(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = spark.range(600_000).selectExpr("1L AS file_id", "id AS row_no", "IF(id % 200000 = 0, string(id), null) AS v")
        filled = fill_down(rows, ["v"], ["file_id"], ["row_no"])
        tasks = filled.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.expr("count_if(v = string(row_no div 200000 * 200000))").alias("right")).collect()
    finally:
        spark.conf.set(key, before)
    assert sum(t.right for t in tasks) == 600_000
    assert max(t.n for t in tasks) < 450_000
