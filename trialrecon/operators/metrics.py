"""Per-team and per-programme statistics over the matched detail.

The matched detail is a many-to-many join: every task row of a (team,
programme) meets every observation row of that programme. Its size is the
product of the two sides, and one programme may carry a large share of all
observations. None of the statistics below needs that product: each is a
function of a small per-(team, programme) table from the task side and a
per-programme (or per-(programme, unit)) table from the observation side,
which are joined after aggregation. This is exact because:

* the unit set of a (team, programme) group is the unit set of the
  programme's observations (every task row sees all of them);
* a unit's peak hours do not depend on how many task rows repeat it;
* the first note in (task order, observation order) comes from the first
  task row with a note, as the note is a task column.

Aggregations are partial (map-side) first, so a hot programme or team is
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialrecon.functions.color import key_color
from trialrecon.functions.numeric import progress_percent, round_half_even
from trialrecon.functions.text import first_number, normalize_header, strip_ws

TASK_ORDER = ["file_id", "row_no", "tag_pos", "task_pos"]


def team_programs(tasks: DataFrame) -> DataFrame:
    """Distinct (team, program) pairs planned in the tracker, teams non-null."""
    return tasks.where(F.col("team").isNotNull()).select("team", F.col("task").alias("program")).distinct()


def matched_team_programs(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """(team, program) pairs with at least one observation of that exact programme."""
    programs = observations.select("program").where(F.col("program").isNotNull()).distinct()
    return team_programs(tasks).join(programs, "program", "left_semi").select("team", "program")


def first_note_parts(tasks: DataFrame) -> DataFrame:
    """Per (team, program): the task-order key of the first non-null note, and that note.

    Parts computed on different slices of the tasks merge with
    :func:`merge_first_notes`, so a stream can keep them as state.
    """
    order = F.struct(*TASK_ORDER)
    noted = F.when(F.col("note").isNotNull(), order)
    return (
        tasks.where(F.col("team").isNotNull())
        .groupBy("team", F.col("task").alias("program"))
        .agg(F.min(noted).alias("first_key"), F.min_by("note", noted).alias("note"))
    )


def merge_first_notes(parts: DataFrame) -> DataFrame:
    """Combine first-note parts: the note with the smallest key wins."""
    noted = F.when(F.col("note").isNotNull(), F.col("first_key"))
    return parts.groupBy("team", "program").agg(
        F.min(noted).alias("first_key"), F.min_by("note", noted).alias("note")
    )


def first_notes(tasks: DataFrame) -> DataFrame:
    """Per (team, program): the first non-null note in task order, even without digits."""
    return first_note_parts(tasks).select("team", "program", "note")


def unit_peaks(observations: DataFrame) -> DataFrame:
    """Per (program, unit_id), non-null units: the largest non-null hours (null if none).

    Peaks of different slices merge with :func:`merge_unit_peaks`.
    """
    return merge_unit_peaks(
        observations.where(F.col("unit_id").isNotNull() & F.col("program").isNotNull()).select(
            "program", "unit_id", F.col("hours").alias("peak_hours")
        )
    )


def merge_unit_peaks(peaks: DataFrame) -> DataFrame:
    """Combine unit peaks: the largest non-null value per (program, unit_id)."""
    return peaks.groupBy("program", "unit_id").agg(F.max("peak_hours").alias("peak_hours"))


def program_units_from_peaks(peaks: DataFrame) -> DataFrame:
    """Per program: the number of units and the rounded mean of their peak hours."""
    return peaks.groupBy("program").agg(
        F.count(F.lit(1)).alias("unit_count"),
        round_half_even(F.avg("peak_hours"), 1).alias("avg_hours"),
    )


def program_units(observations: DataFrame) -> DataFrame:
    """Per program: distinct non-null units and the rounded mean of their peak hours."""
    return program_units_from_peaks(unit_peaks(observations))


def units_per_program(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Distinct non-null units per matched (team, program); 0 when all units are blank."""
    counts = (
        observations.where(F.col("program").isNotNull())
        .groupBy("program")
        .agg(F.count_distinct("unit_id").alias("unit_count"))
    )
    return team_programs(tasks).join(counts, "program").select("team", "program", "unit_count")


def peak_hours_per_unit(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Per matched (team, program, unit_id): the unit's largest non-null hours."""
    return team_programs(tasks).join(unit_peaks(observations), "program").select(
        "team", "program", "unit_id", "peak_hours"
    )


def mean_peak_hours(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Per (team, program) with a non-null unit: mean peak hours, half-to-even to 1 decimal."""
    return team_programs(tasks).join(program_units(observations), "program").select(
        "team", "program", "avg_hours"
    )


def first_target_note(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Per matched (team, program): the applicable note and the target hours parsed from it."""
    notes = first_notes(tasks).join(matched_team_programs(tasks, observations), ["team", "program"], "left_semi")
    return notes.select("team", "program", "note", first_number("note").alias("target_hours"))


def progress_from_parts(notes: DataFrame, peaks: DataFrame) -> DataFrame:
    """Progress rows from per-(team, program) first notes and per-(program, unit) peaks."""
    return (
        notes.join(program_units_from_peaks(peaks), "program")
        .select(
            "team",
            "program",
            "unit_count",
            "avg_hours",
            first_number("note").alias("target_hours"),
        )
        .withColumn("progress_pct", progress_percent(F.col("avg_hours"), F.col("target_hours")))
    )


def program_progress(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Progress per (team, program) toward the target hours.

    ``unit_count`` distinct non-null units; ``avg_hours`` mean of the units'
    peak hours, half-to-even to 1 decimal; ``target_hours`` first digit run of
    the first note; ``progress_pct`` avg / target x 100 as a whole percent,
    uncapped, null for a null or zero target. Groups whose units are all null
    are left out.
    """
    return progress_from_parts(first_notes(tasks), unit_peaks(observations))


def team_progress_header(progress: DataFrame) -> DataFrame:
    """The header block of each team's table: programmes in code-point order, with colour."""
    order = Window.partitionBy("team").orderBy("program")
    return progress.select(
        "team",
        F.row_number().over(order).alias("position"),
        "program",
        key_color(F.col("program")).alias("colour"),
        "unit_count",
        "avg_hours",
        "progress_pct",
    )


def program_colors(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """A stable colour per programme that appears in the matched detail."""
    programs = matched_team_programs(tasks, observations).select("program").distinct()
    return programs.select("program", key_color(F.col("program")).alias("colour"))


# Bits of the masks that stand for teams: those of a long.
MASK_BITS = 64


def team_unit_counts(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """Per team with any: the distinct units seen in its programmes (``team, unit_count``).

    ``pairs`` are planned (team, program) pairs; ``units`` hold ``program,
    unit_id``, repeats allowed, nulls ignored. Teams are numbered, and a
    programme's teams are the bits of a mask (one more mask for every
    ``MASK_BITS`` teams). A unit's masks merge by OR, before the shuffle too;
    equal masks are then counted, and only those counts meet the teams. So no row
    for a team and a unit is ever built, however many teams share a programme.
    """
    place = F.row_number().over(Window.orderBy("team")) - 1
    teams = pairs.select("team").distinct().select(
        "team", F.floor(place / MASK_BITS).alias("block"), (place % MASK_BITS).alias("bit")
    )
    masks = pairs.join(teams, "team").groupBy("program", "block").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
    of_units = (
        units.where(F.col("unit_id").isNotNull())
        .join(masks, "program")
        .groupBy("unit_id", "block")
        .agg(F.bit_or("mask").alias("mask"))
    )
    alike = of_units.groupBy("block", "mask").agg(F.count(F.lit(1)).alias("units"))
    bits = alike.select("block", "mask", "units", F.explode(F.sequence(F.lit(0), F.lit(MASK_BITS - 1))).alias("bit"))
    counts = bits.where("getbit(mask, bit) = 1").groupBy("block", "bit").agg(F.sum("units").alias("unit_count"))
    return counts.join(teams, ["block", "bit"]).select("team", "unit_count")


def team_counts_from_parts(pairs: DataFrame, units: DataFrame, programs: DataFrame) -> DataFrame:
    """Per team: matched programmes and distinct units.

    ``pairs`` are the planned (team, program) pairs, ``units`` the observed
    ``program, unit_id`` and ``programs`` the distinct observed programmes,
    those without a unit included.
    """
    matched = pairs.join(programs.select("program", F.lit(1).alias("seen")), "program", "left")
    counts = matched.groupBy("team").agg(F.count("seen").alias("program_count"))
    return counts.join(team_unit_counts(pairs, units), "team", "left").select(
        "team", "program_count", F.coalesce("unit_count", F.lit(0)).cast("long").alias("unit_count")
    )


def observed_programs(observations: DataFrame) -> DataFrame:
    """Distinct non-null programmes as observed (exact text)."""
    return observations.select("program").where(F.col("program").isNotNull()).distinct()


def with_share(counts: DataFrame) -> DataFrame:
    """Add each team's percentage of the summed programme counts (null when the sum is 0)."""
    total = F.sum("program_count").over(Window.partitionBy())
    return counts.withColumn(
        "share_pct", F.try_divide(F.col("program_count") * F.lit(100.0), total.cast("double"))
    )


def team_statistics(tasks: DataFrame, observations: DataFrame, programs: DataFrame | None = None) -> DataFrame:
    """Per team: distinct matched programmes and units, and its share of all programme counts.

    A team with only unmatched tasks shows 0 and 0. A programme shared by
    teams counts once for each. The share is taken over the team table,
    which holds one small row per team. ``programs`` may give the observed
    programmes (a ``program`` column), where they are at hand without filling down.
    """
    seen = observed_programs(observations if programs is None else programs)
    return with_share(team_counts_from_parts(team_programs(tasks), observations.select("program", "unit_id"), seen))


# Sketch size for approximate distinct counts: 2**14 registers, about 0.8%
# standard error, so estimates stay well within a few percent.
SKETCH_LG_K = 14


def unit_sketches(observations: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per observed programme, a HyperLogLog sketch of its non-null units (mergeable, a few KB)."""
    return (
        observations.where(F.col("program").isNotNull())
        .groupBy("program")
        .agg(F.hll_sketch_agg("unit_id", lg_k).alias("units_sketch"))
    )


def approx_team_summary(tasks: DataFrame, observations: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct units per team, exact matched programme counts.

    Each programme's units are summarised once as a sketch; a team's
    estimate is the union of its programmes' sketches, so no (team, unit)
    rows are ever built, however many units a programme has.
    """
    pairs = team_programs(tasks)
    teams = pairs.select("team").distinct()
    per_team = (
        pairs.join(unit_sketches(observations, lg_k), "program")
        .groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("approx_programs"),
            F.hll_sketch_estimate(F.hll_union_agg("units_sketch")).alias("approx_units"),
        )
    )
    return teams.join(per_team, "team", "left").select(
        "team",
        F.coalesce("approx_programs", F.lit(0)).cast("long").alias("approx_programs"),
        F.coalesce("approx_units", F.lit(0)).cast("long").alias("approx_units"),
    )


def approx_units_per_program(tasks: DataFrame, observations: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct units per matched (team, program), from one sketch per programme."""
    estimates = unit_sketches(observations, lg_k).select(
        "program", F.hll_sketch_estimate("units_sketch").cast("long").alias("approx_units")
    )
    return team_programs(tasks).join(estimates, "program").select("team", "program", "approx_units")


def overall_totals(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """One row: distinct non-null units over the observations, distinct task names over the tasks.

    Matched or not. Filling down copies existing unit values, so the distinct
    units of the raw observation rows equal those after normalisation.
    """
    values = observations.select(F.lit(1).alias("side"), F.col("unit_id").alias("v")).unionByName(
        tasks.select(F.lit(2).alias("side"), F.col("task").alias("v"))
    )
    return values.agg(
        F.count_distinct(F.when(F.col("side") == 1, F.col("v"))).alias("total_units"),
        F.count_distinct(F.when(F.col("side") == 2, F.col("v"))).alias("total_programs"),
    )


def approx_total_units(observations: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct non-null units over the observations (one merged sketch)."""
    return observations.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("unit_id", lg_k)).cast("long").alias("approx_total_units")
    )


def team_tag_variants(tasks: DataFrame) -> DataFrame:
    """Team names as split from the tags, with row counts and the number of spellings per trimmed form."""
    teams = tasks.where(F.col("team").isNotNull()).groupBy("team").agg(F.count(F.lit(1)).alias("rows"))
    teams = teams.withColumn("trimmed", normalize_header("team"))
    return teams.select(
        "team",
        "rows",
        "trimmed",
        F.count(F.lit(1)).over(Window.partitionBy("trimmed")).alias("variants"),
    )


def target_hours_parse(task_rows: DataFrame) -> DataFrame:
    """Every distinct non-null note with its row count and the target hours it states."""
    return (
        task_rows.where(F.col("note").isNotNull())
        .groupBy("note")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("note", "rows", first_number("note").alias("target_hours"))
    )


def unfilled_observation_rows(observations: DataFrame) -> DataFrame:
    """Per file: normalised rows, and how many still lack a unit or a programme after filling."""
    return (
        observations.groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("unit_id").isNull()).alias("no_unit"),
            F.count_if(F.col("program").isNull()).alias("no_program"),
        )
        .where((F.col("no_unit") > 0) | (F.col("no_program") > 0))
    )


def team_detail_counts(tasks: DataFrame, observations: DataFrame) -> DataFrame:
    """Matched detail rows per team, computed without building the detail.

    A (team, programme) group has (its task rows) x (the programme's
    observation rows) detail rows.
    """
    task_side = (
        tasks.where(F.col("team").isNotNull())
        .groupBy("team", F.col("task").alias("program"))
        .agg(F.count(F.lit(1)).alias("n_tasks"))
    )
    obs_side = (
        observations.where(strip_ws("program") != "")
        .groupBy("program")
        .agg(F.count(F.lit(1)).alias("n_obs"))
    )
    return (
        task_side.join(obs_side, "program")
        .groupBy("team")
        .agg(F.sum(F.col("n_tasks") * F.col("n_obs")).alias("row_count"))
    )


def program_defects(observations: DataFrame) -> DataFrame:
    """Per trimmed programme: distinct units, units with a defect, and their first defect hours.

    Reduced to one row per programme and unit first, so repeated rows and
    re-sent copies change nothing. Rows without a programme or unit are left out.
    """
    units = (
        observations.select(strip_ws("program").alias("program"), "unit_id", "defect_hours")
        .where((F.col("program") != "") & F.col("unit_id").isNotNull())
        .groupBy("program", "unit_id")
        .agg(F.min("defect_hours").alias("first"))
    )
    return units.groupBy("program").agg(
        F.count("*").alias("unit_count"),
        F.count("first").alias("defect_units"),
        F.min("first").alias("first_defect_hours"),
        F.avg("first").alias("avg_first_defect_hours"),
    )
