"""Service logs as tables and as raw workbooks, filled and renamed; all rows are made up for the test."""

from __future__ import annotations

import datetime
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from support import assert_same_rows, duckdb_run, row_bag, tables_dir

from trialrecon.plans import exports
from trialrecon.plans import reference_sql as sql


def written_rows(path: str) -> list[tuple]:
    """Rows in the order of the files' names."""
    parts = sorted(glob.glob(os.path.join(path, "*.parquet")))
    return [tuple(r.values()) for p in parts for r in pq.ParquetFile(p).read().to_pylist()]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_written_log_has_the_mapped_columns_in_row_order(spark, tmp_path, table_set):
    source = tables_dir(table_set)
    rows = exports.formatted_log(spark, source, str(tmp_path / "out")).toPandas()
    expected = duckdb_run(source, sql.MAPPED_LOG_SQL).sort_values(["file_id", "row_no"])
    assert row_bag(rows) == row_bag(expected)
    log = spark.read.parquet(str(tmp_path / "out/log"))
    assert log.columns == list(expected.columns[2:])
    model, when = "Tractor model", "Reported at"
    stored = written_rows(str(tmp_path / "out/log"))
    at = [log.columns.index(c) for c in (model, when)]
    in_order = rows.sort_values(["file_id", "row_no"])
    assert [str(r[at[0]]) for r in stored] == [str(v) for v in in_order.model]
    assert len(stored) == len(expected)
