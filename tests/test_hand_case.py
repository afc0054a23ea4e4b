"""A small hand-worked case covering swap, prefix, splitting, fill-down and progress.

The rows are made up for the test; expected values were worked out by hand.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trialrecon.operators import metrics, normalize, reconcile

TASK_SCHEMA = "file_id long, row_no long, title string, note string, description string, tags string"
OBS_SCHEMA = (
    "file_id long, row_no long, model string, unit_id string, warranty_end date, program string, "
    "hours double, reported_at timestamp_ntz, comment string, defect_hours double"
)


@pytest.fixture(scope="module")
def frames(spark):
    tasks = spark.createDataFrame(
        [
            (1, 1, "ПЭ: A ; B", "100 м/ч", None, "T1, T2"),
            (1, 2, "short", "до 1 500", "ПЭ: C", "T1"),
            (1, 3, "A", "900 м/ч", "x", "T1"),
            (1, 4, "D", None, "x", "T3"),
            (1, 5, " ; ", "5", "x", "T1"),
            (1, 6, "E", "0", "x", None),
            (1, 6, "E", "0", "x", None),  # a copy of row 6
        ],
        TASK_SCHEMA,
    )
    obs = spark.createDataFrame(
        [
            (1, 1, None, "101", None, "A; B", 10.0, None, None, None),
            (1, 2, None, None, None, None, 40.0, None, None, None),
            (1, 3, None, "102", None, "A", 15.0, None, None, None),
            (1, 4, None, "102", None, "C", 3.0, None, None, None),
            (1, 5, None, "103", None, "A ", 99.0, None, None, None),
            (1, 6, None, "104", None, "Z", 7.0, None, None, None),
            (1, 7, None, "105", None, "E", 8.0, None, None, None),
        ],
        OBS_SCHEMA,
    )
    nt = normalize.normalize_tasks(tasks)
    no = normalize.normalize_observations(obs, block_rows=3)
    return nt, no


def test_normalised_row_counts(frames):
    nt, no = frames
    assert nt.count() == 8
    assert no.count() == 8
    swapped = nt.where(F.col("task") == "C").first()
    assert swapped.description == "short" and swapped.team == "T1"
    filled = no.where(F.col("row_no") == 2).first()
    assert (filled.unit_id, filled.program, filled.comment) == ("101", "B", "-")


def test_merged_detail_rows(frames):
    nt, no = frames
    assert reconcile.merged_detail(nt, no).count() == 13


def test_program_progress(frames):
    nt, no = frames
    got = {
        (r.team, r.program): (r.unit_count, r.avg_hours, r.target_hours, r.progress_pct)
        for r in metrics.program_progress(nt, no).collect()
    }
    assert got == {
        ("T1", "A"): (2, 12.5, 100.0, 12.0),
        ("T1", "B"): (1, 40.0, 100.0, 40.0),
        ("T1", "C"): (1, 3.0, 1.0, 300.0),
        ("T2", "A"): (2, 12.5, 100.0, 12.0),
        ("T2", "B"): (1, 40.0, 100.0, 40.0),
    }


def test_overall_and_team_statistics(frames):
    nt, no = frames
    totals = metrics.overall_totals(nt, no).first()
    assert (totals.total_units, totals.total_programs) == (5, 5)
    teams = {r.team: (r.program_count, r.unit_count, r.share_pct) for r in metrics.team_statistics(nt, no).collect()}
    assert teams == {"T1": (3, 2, 60.0), "T2": (2, 2, 40.0), "T3": (0, 0, 0.0)}


def test_conflicts_and_silent_mismatch(frames):
    nt, no = frames
    conflicts = {(r.origin, r.task) for r in reconcile.conflict_rows(nt, no).collect()}
    assert conflicts == {("БИТРИКС", "D"), ("СЛУЖЕБНЫЙ", "Z")}
    silent = [(r.unit_id, r.program, r.trimmed_program) for r in reconcile.silent_mismatches(nt, no).collect()]
    assert silent == [("103", "A ", "A")]
    status = reconcile.conflict_status(reconcile.conflict_rows(nt, no)).first()
    assert status.conflict_count == 2 and status.status is None


def test_no_conflicts_gives_status_message(spark, frames):
    nt, no = frames
    empty = reconcile.conflict_rows(nt.limit(0), no.limit(0))
    status = reconcile.conflict_status(empty).first()
    assert status.conflict_count == 0 and status.status == "Конфликтов не найдено"


def test_trimmed_matching_never_lowers_unit_counts(frames):
    nt, no = frames
    plain = {(r.team, r.program): r.unit_count for r in metrics.program_progress(nt, no).collect()}
    trimmed = {
        (r.team, r.program): r.unit_count
        for r in metrics.program_progress(nt, reconcile.trim_programs(no)).collect()
    }
    assert all(trimmed[k] >= v for k, v in plain.items())
    assert trimmed[("T1", "A")] == 3


def test_programme_with_only_blank_units(spark):
    tasks = spark.createDataFrame([(1, 2, "P", "50 м/ч", None, "T1")], TASK_SCHEMA)
    # The file starts with blank units, so "P" never gets a unit.
    obs = spark.createDataFrame(
        [(1, 2, None, None, None, "P", 5.0, None, None, None), (1, 3, None, None, None, None, 7.0, None, None, None)],
        OBS_SCHEMA,
    )
    nt, no = normalize.normalize_tasks(tasks), normalize.normalize_observations(obs)
    assert [(r.team, r.program, r.unit_count) for r in metrics.units_per_program(nt, no).collect()] == [("T1", "P", 0)]
    assert metrics.program_progress(nt, no).count() == 0
    assert reconcile.matched_detail(nt, no).count() == 2
