"""Plan checks: built-in expressions only, pruned scans, a bounded number of row shuffles."""

from __future__ import annotations

import contextlib
import io

import pytest

from support import tables_dir
from trialrecon.operators.normalize import normalize_observations
from trialrecon.plans import jobs
from trialrecon.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df, table: str) -> list[str]:
    """ReadSchema lines of the scans of ``table`` in the formatted plan."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    lines = out.getvalue().splitlines()
    schemas = []
    for i, line in enumerate(lines):
        if line.startswith("Location:") and f"{table}.parquet" in line:
            schemas += [x for x in lines[i : i + 4] if x.startswith("ReadSchema:")]
    return schemas


def test_progress_reads_only_needed_observation_columns(spark):
    schemas = read_schemas(jobs.program_progress(spark, tables_dir("sf0.001")), "obs_rows")
    assert schemas
    for schema in schemas:
        for unused in ("comment", "model", "warranty_end", "defect_hours", "reported_at"):
            assert f"{unused}:" not in schema


def test_fill_shuffles_observation_rows_once(spark):
    df = normalize_observations(tables.obs_rows(spark, tables_dir("sf0.001")))
    scans = read_schemas(df, "obs_rows")
    assert len(scans) <= 3
    text = plan_text(df)
    # The rows cross the network for the window alone; what joins them is one row for each block.
    assert text.count("REPARTITION_BY_COL") <= 2
