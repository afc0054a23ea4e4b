"""Trials over time on small made-up rows, with values worked out by hand."""

from __future__ import annotations

import datetime

from trialrecon.operators import metrics, trials

OBSERVATIONS = (
    "program string, unit_id string, model string, hours double, reported_at timestamp_ntz, "
    "defect_hours double, warranty_end date"
)


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2026, 1, n)


def observed(spark, *rows):
    return spark.createDataFrame([(*r, *[None] * (7 - len(r))) for r in rows], OBSERVATIONS)


def planned(spark, *rows):
    made = [(1, i, 0, 0, team, task, note) for i, (team, task, note) in enumerate(rows)]
    return spark.createDataFrame(made, "file_id long, row_no long, tag_pos int, task_pos int, team string, task string, note string")


def test_target_reached_when_the_mean_of_peaks_gets_there(spark):
    tasks = planned(spark, ("A", "pump", "100"), ("B", "pump", "60"), ("A", "seal", "5"), ("A", "seal", "9"), ("C", "belt", "1"), ("C", "pump", "0"))
    seen = observed(
        spark,
        ("pump", "1", "m", 80.0, day(1)),
        ("pump", "2", "m", 20.0, day(2)),  # mean 50
        ("pump", "1", "m", 70.0, day(3)),  # lower than its peak: still 50
        ("pump", "2", "m", 120.0, day(4)),  # mean 100
        ("pump", "3", "m", 0.0, day(5)),
        ("pump", "4", "m", 900.0, None),
        ("pump", None, "m", 900.0, day(1)),
        ("seal", "1", "m", None, day(1)),
    )
    found = {tuple(r) for r in trials.trial_completion(tasks, seen).collect()}
    assert found == {
        ("A", "pump", 100.0, day(4), 2),
        ("B", "pump", 60.0, day(1), 1),
        ("A", "seal", 5.0, None, None),
    }


def test_curve_comes_once_for_each_target_and_for_no_other_programme(spark):
    """Targets join the days of a programme, so its moments never have to meet in one task."""
    seen = observed(spark, ("pump", "1", "m", 8.0, day(1)), ("pump", "2", "m", 2.0, day(2)), ("seal", "1", "m", 5.0, day(1)))
    targets = spark.createDataFrame([("pump", 5.0), ("pump", 7.0), ("belt", 1.0)], "program string, target_hours double")
    found = sorted((r.program, r.target_hours, r["at"], r.units, float(r.hours_sum)) for r in trials.mean_peak_curve(seen, targets).collect())
    assert found == [("pump", t, *rest) for t in (5.0, 7.0) for rest in ((day(1), 1, 8.0), (day(2), 2, 10.0))]


def test_share_without_defects_counts_running_tractors(spark):
    ends = [("1", 50.0, 10.0), ("1", 90.0, 30.0), ("2", 20.0, None), ("3", 40.0, 30.0), ("4", 99.0, None), ("5", None, None)]
    seen = observed(spark, *[(" p", unit, "m", hours, None, defect) for unit, hours, defect in ends * 2])
    found = [tuple(r) for r in trials.defect_free_share(seen).orderBy("hours").collect()]
    assert found == [("p", 10.0, 4, 1, 0.75), ("p", 30.0, 2, 1, 0.375)]


def test_one_record_for_all_spellings_of_a_tractor(spark):
    seen = observed(
        spark,
        ("b ", "0810.0", "T1", 5.0, day(1), 3.0, day(9).date()),
        ("a", " 810", "T1 ", 7.0, day(2), None, None),
        ("", "810", None, None, None, None, None),
        ("a", "000", "T2", 1.0),
    )
    (record,) = trials.tractor_records(seen).collect()
    assert tuple(record) == ("810", [" 810", "0810.0", "810"], ["T1"], ["a", "b"], 7.0, 3.0, day(2), day(9).date())


def test_team_counts_with_more_teams_than_a_mask_holds(spark):
    teams = [f"team {i:03d}" for i in range(150)]
    tasks = planned(spark, *[(t, p, None) for i, t in enumerate(teams) for p in ("all", f"p{i % 3}", "unseen")])
    units = [("all", "1"), ("all", "1"), ("p0", "1"), ("p0", "2"), ("p1", "3"), ("p1", "4"), ("p2", None), ("other", "9")]
    seen = spark.createDataFrame(units, "program string, unit_id string")
    found = {r.team: (r.program_count, r.unit_count) for r in metrics.team_statistics(tasks, seen).collect()}
    assert found == {t: (2, (2, 3, 1)[i % 3]) for i, t in enumerate(teams)}
