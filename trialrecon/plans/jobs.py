"""Jobs over a folder of export tables.

Each job takes a Spark session and the folder holding the export tables
(``task_rows``, ``obs_rows``, ``upload_files`` and so on, one Parquet dataset
each) and returns a lazy DataFrame. Nothing is collected to the driver except
the small fixed specification tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialrecon.operators import deliveries, metrics, normalize, reconcile, trials
from trialrecon.sources import tables


def _tasks(spark: SparkSession, tables_dir: str, *, dedupe: bool = True) -> DataFrame:
    return normalize.normalize_tasks(tables.task_rows(spark, tables_dir), dedupe=dedupe)


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_observations(tables.obs_rows(spark, tables_dir))


def _current_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = deliveries.latest_delivery_rows(
        tables.upload_files(spark, tables_dir), tables.obs_rows(spark, tables_dir)
    )
    return normalize.normalize_observations(rows)


# Normalisation ---------------------------------------------------------------


def normalize_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task-tracker rows as one row per task row, team and programme."""
    return _tasks(spark, tables_dir)


def normalize_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows as one row per row and programme, unit and programme filled down."""
    return _observations(spark, tables_dir)


def dropped_task_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task rows that normalisation drops because no programme name remains in the title."""
    return normalize.dropped_task_rows(tables.task_rows(spark, tables_dir))


def team_tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team names as split from the tags, with counts, exposing spelling variants."""
    return metrics.team_tag_variants(_tasks(spark, tables_dir))


def target_hours_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct task note with its row count and the target hours it states."""
    return metrics.target_hours_parse(tables.task_rows(spark, tables_dir))


def unfilled_observation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation file, normalised rows still lacking a unit or a programme."""
    return metrics.unfilled_observation_rows(_observations(spark, tables_dir))


# Reconciliation --------------------------------------------------------------


def merged_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks left-joined to observations on programme name, with both sides' positions."""
    pieces = normalize.program_pieces(tables.obs_rows(spark, tables_dir))
    return reconcile.merged_detail(_tasks(spark, tables_dir), _observations(spark, tables_dir), pieces)


def merged_detail_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined detail with observation programmes trimmed first: what padding hides from the exact match."""
    observations = reconcile.trim_programs(_observations(spark, tables_dir))
    pieces = reconcile.trim_programs(normalize.program_pieces(tables.obs_rows(spark, tables_dir)))
    detail = reconcile.merged_detail(_tasks(spark, tables_dir), observations, pieces)
    return detail.withColumnRenamed("reported_at", "logged_at").select(
        *reconcile.DETAIL_ORDER, "team", "task", "note", "description", "program", "unit_id", "model",
        "warranty_end", "hours", "logged_at", "comment", "defect_hours",
    )


def program_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trial programme: tractors seen, tractors with a defect, and the hours at which defects first showed."""
    return metrics.program_defects(_observations(spark, tables_dir))


def conflict_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For unmatched programme names, the other side's names that differ only in case or spacing."""
    return reconcile.conflict_suggestions(conflict_list(spark, tables_dir), distinct_keys(spark, tables_dir))


def matched_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows with a team and a programme: what is listed for each team."""
    return reconcile.matched_detail(_tasks(spark, tables_dir), _observations(spark, tables_dir))


def _observation_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.observation_keys(normalize.program_pieces(tables.obs_rows(spark, tables_dir)))


def conflict_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks missing from the observations and observations missing from the tasks."""
    return reconcile.conflict_rows(
        _tasks(spark, tables_dir), _observations(spark, tables_dir), _observation_keys(spark, tables_dir)
    )


def current_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conflict list over current deliveries: re-sent observation files replace earlier copies."""
    rows = deliveries.latest_delivery_rows(
        tables.upload_files(spark, tables_dir), tables.obs_rows(spark, tables_dir)
    )
    keys = reconcile.observation_keys(normalize.program_pieces(rows))
    return reconcile.conflict_rows(_tasks(spark, tables_dir), _current_observations(spark, tables_dir), keys)


def conflict_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many conflicts exist, with the "no conflicts" message when there are none."""
    return reconcile.conflict_status(conflict_list(spark, tables_dir))


def tasks_without_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised task rows whose programme no observation names (trimmed comparison)."""
    return reconcile.tasks_without_observations(
        _tasks(spark, tables_dir), None, _observation_keys(spark, tables_dir)
    )


def silent_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows lost to padding: unmatched, yet absent from the conflict list."""
    return reconcile.silent_mismatches(_tasks(spark, tables_dir), _observations(spark, tables_dir))


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reconciliation keys per side with row counts and presence on the other side."""
    return reconcile.distinct_keys(_tasks(spark, tables_dir), _observations(spark, tables_dir))


# Statistics ------------------------------------------------------------------


def units_per_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tractors per team and programme in the matched detail."""
    return metrics.units_per_program(_tasks(spark, tables_dir, dedupe=False), _observations(spark, tables_dir))


def peak_hours_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest engine hours of each tractor within each team and programme."""
    return metrics.peak_hours_per_unit(_tasks(spark, tables_dir, dedupe=False), _observations(spark, tables_dir))


def mean_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the tractors' peak hours per team and programme, to one decimal."""
    return metrics.mean_peak_hours(_tasks(spark, tables_dir, dedupe=False), _observations(spark, tables_dir))


def first_target_note(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The note that sets each team and programme's target, and the hours it states."""
    # Only the set of observed programmes matters here, which filling down does not change.
    pieces = normalize.program_pieces(tables.obs_rows(spark, tables_dir))
    return metrics.first_target_note(_tasks(spark, tables_dir, dedupe=False), pieces)


def program_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and programme: tractors, mean peak hours, target hours and percent progress."""
    return metrics.program_progress(_tasks(spark, tables_dir, dedupe=False), _observations(spark, tables_dir))


def program_progress_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress when observation programmes are trimmed before matching."""
    observations = reconcile.trim_programs(_observations(spark, tables_dir))
    return metrics.program_progress(_tasks(spark, tables_dir, dedupe=False), observations)


def current_program_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress on current deliveries only: re-sent observation files replace earlier copies."""
    return metrics.program_progress(
        _tasks(spark, tables_dir, dedupe=False), _current_observations(spark, tables_dir)
    )


def team_progress_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's table header: programmes in order with colour, tractors, hours, progress."""
    return metrics.team_progress_header(program_progress(spark, tables_dir))


def key_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable pastel colour per matched programme."""
    pieces = normalize.program_pieces(tables.obs_rows(spark, tables_dir))
    return metrics.program_colors(_tasks(spark, tables_dir, dedupe=False), pieces)


def overall_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tractors in the observations and distinct programme names in the tasks."""
    return metrics.overall_totals(_tasks(spark, tables_dir, dedupe=False), tables.obs_rows(spark, tables_dir))


def approx_total_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tractors over the observations (HyperLogLog sketch)."""
    return metrics.approx_total_units(tables.obs_rows(spark, tables_dir))


def team_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team: matched programmes and tractors, and the team's share of programme counts."""
    pieces = normalize.program_pieces(tables.obs_rows(spark, tables_dir))
    return metrics.team_statistics(_tasks(spark, tables_dir, dedupe=False), _observations(spark, tables_dir), pieces)


def approx_team_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched programmes (exact) and approximate distinct tractors per team."""
    return metrics.approx_team_summary(_tasks(spark, tables_dir, dedupe=False), _observations(spark, tables_dir))


def approx_units_per_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tractors per team and programme."""
    return metrics.approx_units_per_program(
        _tasks(spark, tables_dir, dedupe=False), _observations(spark, tables_dir)
    )


# Trials over time ------------------------------------------------------------


def trial_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each team's programme first reached its target hours; open trials stay listed."""
    return trials.trial_completion(_tasks(spark, tables_dir, dedupe=False), _observations(spark, tables_dir))


def defect_free_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per programme: the share of tractors expected to run a number of hours without a defect."""
    return trials.defect_free_share(_observations(spark, tables_dir))


def tractor_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per tractor, the spellings of its number merged."""
    return trials.tractor_records(_observations(spark, tables_dir))


# Deliveries ------------------------------------------------------------------


def file_type_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each uploaded file is accepted as a workbook by its name."""
    return deliveries.file_type_filter(tables.upload_files(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation exports delivered more than once, numbered, current one marked."""
    return deliveries.redelivered_files(tables.upload_files(spark, tables_dir))


def latest_delivery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows of the current delivery of each file."""
    return deliveries.latest_delivery_rows(
        tables.upload_files(spark, tables_dir), tables.obs_rows(spark, tables_dir)
    )


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each corrected observation export changed against the delivery before it, row by row."""
    rows = tables.read_table(spark, tables_dir, "obs_rows")
    return deliveries.redelivery_changes(tables.upload_files(spark, tables_dir), rows)
