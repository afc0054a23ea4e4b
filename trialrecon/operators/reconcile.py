"""Matching planned tasks to field observations, and the records left over.

Tasks meet observations on the programme name: a task's ``task`` equals an
observation's ``program`` exactly (case and inner spacing matter). The
observation side is not trimmed for matching, so a padded programme neither
matches nor counts as a conflict (the conflict check compares trimmed keys);
:func:`silent_mismatches` lists those rows, and :func:`trim_programs` gives
the observations for the trimmed variant of the match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialrecon.functions.text import WHITESPACE_CLASS, strip_ws
from trialrecon.operators.normalize import OBS_KEY, TASK_KEY
from trialrecon.spec import (
    NO_CONFLICTS,
    OBSERVATIONS_ORIGIN,
    OBSERVATIONS_REASON,
    TASKS_ORIGIN,
    TASKS_REASON,
)


def _obs_detail() -> list:
    """Observation columns as they appear next to the task columns in the detail."""
    return [
        F.col("file_id").alias("obs_file_id"),
        F.col("row_no").alias("obs_row_no"),
        F.col("prog_pos").alias("obs_prog_pos"),
        "model",
        "unit_id",
        "warranty_end",
        "program",
        "hours",
        "reported_at",
        "comment",
        "defect_hours",
    ]


TASK_DETAIL = [*TASK_KEY, "team", "task", "note", "description"]
DETAIL_ORDER = [*TASK_KEY, "obs_file_id", "obs_row_no", "obs_prog_pos"]


def trim_programs(observations: DataFrame) -> DataFrame:
    """Observation rows with the programme trimmed of Unicode whitespace."""
    return observations.withColumn("program", strip_ws("program"))


def matched_rows(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Every (task row, observation row) pair whose programme names are equal.

    An inner equi-join: unlike an outer join, Spark can split a hot programme
    on either side at run time (adaptive skew join) and broadcast whichever
    side is small.
    """
    obs = observations.select(*_obs_detail())
    return tasks.select(*TASK_DETAIL).join(obs, F.col("task") == F.col("program"), "inner")


def hot_programs(tasks: DataFrame, observations: DataFrame, shares: int) -> DataFrame:
    """Programmes with more than one of ``shares`` equal parts of all matched rows, and how many parts each fills.

    Fewer than ``shares`` programmes can do so, at any size of the input. Runs
    the counts at once: both sides are aggregated by programme, then joined.
    """
    planned = tasks.groupBy(F.col("task").alias("program")).agg(F.count(F.lit(1)).alias("n_tasks"))
    observed = observations.groupBy("program").agg(F.count(F.lit(1)).alias("n_obs"))
    matched = planned.join(observed, "program").select("program", "n_obs", (F.col("n_tasks") * F.col("n_obs")).alias("n_rows"))
    total = matched.agg(F.sum("n_rows")).first()[0] or 0
    parts = F.least(F.ceil(F.col("n_rows") * shares / F.lit(float(total or 1))), F.col("n_obs"))
    return matched.where(F.col("n_rows") * shares > total).select("program", parts.cast("int").alias("parts"))


def spread_matched_rows(tasks: DataFrame, observations: DataFrame, shares: int | None = None) -> DataFrame:
    """The rows of :func:`matched_rows`, with every hot programme dealt over many tasks.

    A hot programme's observations are split into parts by their order key (so a
    task that is run again gets the same rows), and its task rows are copied to
    each part. ``shares`` is the number of shuffle partitions unless given. Reads
    both sides twice: meant for stored rows.
    """
    shares = shares or int(tasks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At most ``shares`` short rows, so they fit every executor.
    hot = F.broadcast(hot_programs(tasks, observations, shares).withColumnRenamed("program", "_hot"))
    parts = F.coalesce(F.col("parts"), F.lit(1))
    left = tasks.select(*TASK_DETAIL).join(hot, F.col("task") == F.col("_hot"), "left")
    left = left.select(*TASK_DETAIL, F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"))
    right = observations.select(*_obs_detail()).join(hot, F.col("program") == F.col("_hot"), "left")
    right = right.withColumn("_at", F.pmod(F.xxhash64("obs_file_id", "obs_row_no", "obs_prog_pos"), parts).cast("int"))
    matched = left.join(right, (F.col("task") == F.col("program")) & (F.col("_part") == F.col("_at")))
    return matched.drop("_hot", "parts", "_part", "_at")


def merged_detail(
    tasks: DataFrame, observations: DataFrame, programs: DataFrame | None = None, matched: DataFrame | None = None
) -> DataFrame:
    """Tasks left-joined to observations on programme name, many to many.

    Built as the inner match plus the tasks with no match (an anti join on the
    distinct observation programmes), which equals the left join row for
    row: unmatched tasks carry null observation columns. ``programs`` may
    give the observed programme names precomputed (a ``program`` column), and
    ``matched`` the inner match (see :func:`spread_matched_rows`).
    """
    matched = matched_rows(tasks, observations) if matched is None else matched
    source = observations if programs is None else programs
    keys = source.select(F.col("program").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    unmatched = tasks.select(*TASK_DETAIL).join(keys, F.col("task") == F.col("_key"), "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def matched_detail(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Joined rows with a team and a non-blank programme: the rows listed for each team."""
    return matched_rows(tasks.where(F.col("team").isNotNull()), observations).where(
        strip_ws("program") != ""
    )


def observation_keys(observations: DataFrame) -> DataFrame:
    """Distinct valid observation keys: programme trimmed, null and empty excluded."""
    return (
        observations.select(strip_ws("program").alias("key"))
        .where(F.col("key").isNotNull() & (F.col("key") != ""))
        .distinct()
    )


def task_keys(tasks: DataFrame) -> DataFrame:
    """Distinct task keys (already trimmed and non-empty by normalisation)."""
    return tasks.select(F.col("task").alias("key")).where(F.col("key") != "").distinct()


def tasks_without_observations(
    tasks: DataFrame, observations: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Normalised task rows whose programme is no trimmed observation key; repeats kept.

    ``keys`` may be given precomputed (see :func:`observation_keys`).
    """
    keys = observation_keys(observations) if keys is None else keys
    return tasks.join(keys, F.col("task") == F.col("key"), "left_anti")


def observations_without_tasks(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Normalised observation rows with a valid trimmed programme that no task names."""
    return _unmatched_observations(observations, task_keys(tasks))


def _unmatched_observations(observations: DataFrame, keys: DataFrame) -> DataFrame:
    trimmed = observations.withColumn("_trimmed", strip_ws("program")).where(
        F.col("_trimmed").isNotNull() & (F.col("_trimmed") != "")
    )
    return trimmed.join(keys, F.col("_trimmed") == F.col("key"), "left_anti").drop("_trimmed")


def conflict_rows(
    tasks: DataFrame, observations: DataFrame, obs_keys: DataFrame | None = None
) -> DataFrame:
    """The two-way list of unmatched records, with origin and reason.

    Tasks come first (origin ``TASKS_ORIGIN``) with team, note and
    description; observations follow with unit, model, hours and comment, and
    their programme as stored in ``task``. ``side_pos`` tells rows of one
    source row apart: the 0-based rank of the (tag, programme) pair among the
    row's normalised task rows, or the observation's programme position.

    Columns: ``origin, reason, file_id, row_no, side_pos, task, team, note,
    description, unit_id, model, hours, comment``. ``obs_keys`` may be given
    precomputed (see :func:`observation_keys`).
    """
    keys = observation_keys(observations) if obs_keys is None else obs_keys
    return conflict_rows_against(tasks, observations, task_keys(tasks), keys)


def conflict_rows_against(
    tasks: DataFrame, observations: DataFrame, all_task_keys: DataFrame, all_obs_keys: DataFrame
) -> DataFrame:
    """Conflict rows of ``tasks`` and ``observations`` checked against given key sets.

    The key sets may cover more rows than the two inputs (for example, all
    exports received so far while the inputs hold only the latest ones).
    """
    rank = Window.partitionBy("file_id", "row_no").orderBy("tag_pos", "task_pos")
    ranked = tasks.withColumn("side_pos", (F.row_number().over(rank) - 1).cast("long"))
    task_side = ranked.join(all_obs_keys, F.col("task") == F.col("key"), "left_anti").select(
        F.lit(TASKS_ORIGIN).alias("origin"),
        F.lit(TASKS_REASON).alias("reason"),
        "file_id",
        "row_no",
        "side_pos",
        "task",
        "team",
        "note",
        "description",
        F.lit(None).cast("string").alias("unit_id"),
        F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("double").alias("hours"),
        F.lit(None).cast("string").alias("comment"),
    )
    obs_side = _unmatched_observations(observations, all_task_keys).select(
        F.lit(OBSERVATIONS_ORIGIN).alias("origin"),
        F.lit(OBSERVATIONS_REASON).alias("reason"),
        "file_id",
        "row_no",
        F.col("prog_pos").cast("long").alias("side_pos"),
        F.col("program").alias("task"),
        F.lit(None).cast("string").alias("team"),
        F.lit(None).cast("string").alias("note"),
        F.lit(None).cast("string").alias("description"),
        "unit_id",
        "model",
        "hours",
        "comment",
    )
    return task_side.unionByName(obs_side)


def conflict_status(conflicts: DataFrame) -> DataFrame:
    """One row: the number of conflicts, and the "no conflicts" message when there are none."""
    return conflicts.agg(F.count(F.lit(1)).alias("conflict_count")).select(
        "conflict_count",
        F.when(F.col("conflict_count") == 0, F.lit(NO_CONFLICTS)).alias("status"),
    )


def silent_mismatches(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Observation rows neither matched nor listed as conflicts.

    The stored programme equals no task, but trimmed of whitespace it is
    non-empty and equals one, so only padding keeps it out of the match.
    """
    keys = task_keys(tasks)
    obs = observations.where(F.col("program").isNotNull()).withColumn(
        "trimmed_program", strip_ws("program")
    )
    unmatched = obs.join(keys, F.col("program") == F.col("key"), "left_anti")
    return unmatched.join(keys, F.col("trimmed_program") == F.col("key"), "left_semi").select(
        *OBS_KEY, "program", "trimmed_program", "unit_id"
    )


def distinct_keys(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Distinct valid keys per side with the rows carrying them and whether the other side has them."""
    task_side = tasks.where(F.col("task") != "").groupBy(F.col("task").alias("key")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("side", F.lit("tasks"))
    obs_side = (
        observations.select(strip_ws("program").alias("key"))
        .where(F.col("key").isNotNull() & (F.col("key") != ""))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("side", F.lit("observations"))
    )
    both = task_side.unionByName(obs_side)
    sides = Window.partitionBy("key")
    return both.select(
        "side",
        "key",
        "rows",
        (F.count(F.lit(1)).over(sides) > 1).alias("on_both_sides"),
    )


def conflict_suggestions(conflicts: DataFrame, keys: DataFrame) -> DataFrame:
    """Names on the other side that equal a conflict's name but for case and whitespace.

    ``conflicts`` come from :func:`conflict_rows`, ``keys`` from
    :func:`distinct_keys`. One row per origin, name and suggestion, with the
    rows that carry each.
    """

    def bare(c: str):
        return F.lower(F.regexp_replace(c, WHITESPACE_CLASS, ""))

    counts = conflicts.groupBy("origin", strip_ws("task").alias("key")).agg(F.count("*").alias("conflict_rows"))
    other = F.when(F.col("side") == "tasks", OBSERVATIONS_ORIGIN).otherwise(TASKS_ORIGIN)
    names = keys.select(
        other.alias("origin"), bare("key").alias("_bare"), F.col("key").alias("suggestion"), F.col("rows").alias("suggestion_rows")
    )
    return counts.withColumn("_bare", bare("key")).join(names, ["origin", "_bare"]).select(
        "origin", "key", "suggestion", "conflict_rows", "suggestion_rows"
    )
