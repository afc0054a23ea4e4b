"""Test helpers: the test table folders, a DuckDB runner and order-free row comparison."""

from __future__ import annotations

import datetime
import glob
import math
import numbers
import os
import sys
from collections import Counter

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets (required)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the test table sets", returncode=2)
    return root


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_run(folder: str, sql: str):
    """Run ``sql`` in DuckDB with one view per Parquet table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or str(v) in ("NaT", "nan", "<NA>", "None"):
        return None
    if isinstance(v, float):
        # Integer columns with nulls arrive as floats on one side or the other.
        return None if math.isnan(v) else (int(v) if v.is_integer() else round(v, 6))
    if isinstance(v, numbers.Integral) and not isinstance(v, (bool, np.bool_)):
        return int(v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, datetime.datetime):
        # DuckDB hands dates to pandas as midnight timestamps.
        return str(v.date()) if v.time() == datetime.time(0) else v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return str(v)
    text = str(v)
    return None if text in ("NaT", "nan", "<NA>", "None") else text


def row_bag(pdf) -> Counter:
    """Rows as a multiset of normalised tuples (order-free, NaN and NaT as null)."""
    return Counter(tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(actual, expected) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, e = row_bag(actual), row_bag(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}"
    )
