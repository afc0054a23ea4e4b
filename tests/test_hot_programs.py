"""A programme with most of the rows: same matches as the plain join, spread over the tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, tables_dir
from trialrecon.operators import normalize, reconcile
from trialrecon.sources import tables


def _sides(spark, folder):
    tasks = normalize.normalize_tasks(tables.task_rows(spark, tables_dir(folder)))
    return tasks, normalize.normalize_observations(tables.obs_rows(spark, tables_dir(folder)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("shares", [1, 500])
def test_same_rows_as_the_plain_join(spark, folder, shares):
    tasks, observations = _sides(spark, folder)
    spread = reconcile.spread_matched_rows(tasks, observations, shares)
    assert_same_rows(spread.toPandas(), reconcile.matched_rows(tasks, observations).toPandas())


def test_no_matches_and_empty_sides(spark):
    tasks, observations = _sides(spark, "sf0.001")
    for left, right in ((tasks.limit(0), observations), (tasks, observations.limit(0)), (tasks.withColumn("task", F.lit("none")), observations)):
        assert reconcile.spread_matched_rows(left, right).count() == 0


def test_a_hot_programme_meets_in_many_tasks(spark):
    """One made-up programme has a third of 90,000 observations; the others have 20 each."""
    tasks, observations = _sides(spark, "sf0.001")
    name = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("p"), (F.col("id") % 3000).cast("string")))
    many = spark.range(90_000).select("id", name.alias("name"))
    observations = many.crossJoin(observations.limit(1)).select(
        *[F.col("name").alias(c) if c == "program" else F.col("id").cast("int").alias(c) if c == "row_no" else c for c in observations.columns]
    )
    tasks = many.select("name").distinct().crossJoin(tasks.limit(1)).select(*[F.col("name").alias(c) if c == "task" else c for c in tasks.columns])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)

        def rows_by_task(joined):
            return sorted(Counter(r[0] for r in joined.select(F.spark_partition_id()).collect()).values())

        plain = rows_by_task(reconcile.matched_rows(tasks, observations))
        spread = rows_by_task(reconcile.spread_matched_rows(tasks, observations, 64))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(plain) == sum(spread) == 90_000
    assert plain[-1] > 3 * plain[len(plain) // 2]
    assert spread[-1] <= 3 * spread[len(spread) // 2]
