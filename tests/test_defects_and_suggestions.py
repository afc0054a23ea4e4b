"""Programme defects and conflict suggestions on small made-up rows, with values worked out by hand."""

from __future__ import annotations

from trialrecon.operators.metrics import program_defects
from trialrecon.operators.reconcile import conflict_suggestions
from trialrecon.spec import OBSERVATIONS_ORIGIN, TASKS_ORIGIN


def test_program_defects(spark):
    rows = [("a ", "1", 50.0), ("a", "1", 20.0), ("a", "1", 20.0), ("a", "2", 40.0), ("a", "3", None), ("b", "1", None), (" ", "1", 5.0), ("a", None, 1.0)]
    found = program_defects(spark.createDataFrame(rows, "program string, unit_id string, defect_hours double"))
    assert {tuple(r) for r in found.collect()} == {("a", 3, 2, 20.0, 30.0), ("b", 1, 0, None, None)}


def test_conflict_suggestions(spark):
    conflicts = spark.createDataFrame([(TASKS_ORIGIN, "Pump A"), (TASKS_ORIGIN, "Pump A"), (OBSERVATIONS_ORIGIN, " pumpa"), (TASKS_ORIGIN, "x")], "origin string, task string")
    keys = spark.createDataFrame([("tasks", "Pump A", 2), ("tasks", "x", 1), ("observations", "pumpa", 3)], "side string, key string, rows long")
    found = {tuple(r) for r in conflict_suggestions(conflicts, keys).collect()}
    assert found == {(TASKS_ORIGIN, "Pump A", "pumpa", 2, 3), (OBSERVATIONS_ORIGIN, "pumpa", "Pump A", 1, 2)}
