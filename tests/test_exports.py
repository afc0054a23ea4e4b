"""Written outputs read back, the formatted log against a plain fill, approximate counts."""

from __future__ import annotations

import os
import threading

import pandas as pd
import pytest

from trialrecon.plans import exports, jobs
from trialrecon.plans import reference_sql as sql
from trialrecon.sources import tables
from trialrecon.spec import ColumnMap

from support import duckdb_run, row_bag, tables_dir


def test_team_detail_partitions_read_back(spark, tmp_path):
    folder = tables_dir("sf0.001")
    out = str(tmp_path / "detail" / "teams")
    counts = {r.team: r.row_count for r in exports.team_detail_export(spark, folder, str(tmp_path / "detail")).collect()}
    written = exports.read_team_detail(spark, out)
    assert {r.team: r["count"] for r in written.groupBy("team").count().collect()} == counts
    assert sum(f.startswith("team_key=") for f in os.listdir(out)) == len(counts)
    detail = jobs.matched_detail(spark, folder)
    assert detail.count() == sum(counts.values())


def test_odd_team_names_survive_writing(spark, tmp_path):
    """Invented names that a folder name could lose or change."""
    columns = ", ".join(f"{c} long" for c in exports.DETAIL_ORDER)
    names = ["", "007", " a", "a ", "a/b: c", "null"]
    rows = [(name, *range(len(exports.DETAIL_ORDER))) for name in names]
    exports.write_team_detail(spark.createDataFrame(rows, f"team string, {columns}"), str(tmp_path / "teams"))
    assert sorted(r.team for r in exports.read_team_detail(spark, str(tmp_path / "teams")).collect()) == sorted(names)


def test_mapped_log_equals_plain_fill(spark):
    folder = tables_dir("odd")
    column_map = ColumnMap.from_table(tables.read_table(spark, folder, "column_maps"), "format")
    got = exports.formatted_rows(tables.read_table(spark, folder, "format_rows"), column_map, block_rows=50).toPandas()
    raw = pd.read_parquet(os.path.join(folder, "format_rows.parquet"))
    raw = raw.drop_duplicates(["file_id", "row_no"]).sort_values(["file_id", "row_no"])
    olds = [old for _, _, old in column_map.entries]
    raw[olds] = raw.groupby("file_id")[olds].ffill()
    expected = raw[["file_id", "row_no", *olds]]
    expected.columns = ["file_id", "row_no", *[new for _, new, _ in column_map.entries]]
    assert list(got.columns) == list(expected.columns)
    assert row_bag(got) == row_bag(expected)


def test_column_map_rejects_missing_sources(spark):
    df = spark.createDataFrame([(1, "a")], "a long, b string")
    with pytest.raises(ValueError):
        ColumnMap(((0, "x", "missing"),)).apply(df)
    empty = ColumnMap(()).apply(df)
    assert empty.columns == [] and empty.count() == 1


def test_merged_table_has_every_detail_row(spark):
    folder = tables_dir("sf0.001")
    merged = exports.merged_table(spark, folder)
    assert merged.columns[-1] == "Team"
    assert merged.count() == jobs.merged_detail(spark, folder).count()


def within(estimate, exact):
    return estimate == exact if exact == 0 else (abs(estimate - exact) <= 1 if exact < 20 else abs(estimate - exact) <= 0.05 * exact)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd", "sf0.1"])
def test_approximate_counts_within_five_percent(spark, table_set):
    folder = tables_dir(table_set)
    exact = duckdb_run(folder, sql.UNITS_PER_PROGRAM_SQL)
    approx = jobs.approx_units_per_program(spark, folder).toPandas()
    merged = exact.merge(approx, on=["team", "program"], how="outer")
    assert len(merged) == len(exact) == len(approx)
    assert all(within(a, e) for a, e in zip(merged.approx_units, merged.unit_count))

    totals = duckdb_run(folder, sql.OVERALL_TOTALS_SQL).iloc[0]
    assert within(jobs.approx_total_units(spark, folder).first().approx_total_units, totals.total_units)

    teams = duckdb_run(folder, sql.TEAM_STATISTICS_SQL)
    summary = jobs.approx_team_summary(spark, folder).toPandas().merge(teams, on="team", how="outer")
    assert len(summary) == len(teams)
    assert all(within(a, e) for a, e in zip(summary.approx_programs, summary.program_count))
    assert all(within(a, e) for a, e in zip(summary.approx_units, summary.unit_count))


def test_merge_bundle_writes_every_table(spark, tmp_path):
    folder = tables_dir("sf0.001")
    out = str(tmp_path / "bundle")
    written = {r.table: r.rows for r in exports.merge_bundle(spark, folder, out).collect()}
    assert set(written) == {
        "tasks", "observations", "program_progress", "team_progress_header", "overall_totals",
        "team_statistics", "conflicts", "conflict_status", "team_detail", "joined", "merged",
    }
    assert written["merged"] == written["joined"] == jobs.merged_detail(spark, folder).count()
    teams = exports.read_team_detail(spark, os.path.join(out, "team_detail"))
    assert [*teams.columns[:-1], "Team"] == spark.read.parquet(os.path.join(out, "merged")).columns
    assert written["program_progress"] == jobs.program_progress(spark, folder).count()
    assert written["conflicts"] == jobs.conflict_list(spark, folder).count()
    assert written["team_detail"] == jobs.matched_detail(spark, folder).count()
    assert written["overall_totals"] == 1 and written["conflict_status"] == 1


def test_a_stopped_bundle_goes_on_with_what_was_finished(spark, tmp_path):
    folder = tables_dir("odd")
    out = str(tmp_path / "bundle")
    first = {r.table: r for r in exports.merge_bundle(spark, folder, out).collect()}
    # As if the run had stopped while it wrote these two tables.
    for name in ("conflicts", "team_detail"):
        os.remove(os.path.join(out, name, "_SUCCESS"))
    before = {p.path: p.stat().st_mtime_ns for p in os.scandir(os.path.join(out, "joined"))}
    again = {r.table: r for r in exports.merge_bundle(spark, folder, out).collect()}
    assert {n: r.rows for n, r in again.items()} == {n: r.rows for n, r in first.items()}
    assert {n for n in again if again[n].path != first[n].path} == {"conflicts", "team_detail"}
    assert before == {p.path: p.stat().st_mtime_ns for p in os.scandir(os.path.join(out, "joined"))}


def test_team_partition_rows_keep_task_then_observation_order(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    folder = tables_dir("sf0.001")
    out = str(tmp_path / "detail")
    exports.team_detail_export(spark, folder, out)
    out = os.path.join(out, "teams")
    order = ["file_id", "row_no", "tag_pos", "task_pos", "obs_file_id", "obs_row_no", "obs_prog_pos"]
    folders = glob.glob(os.path.join(out, "team_key=*"))
    assert folders
    for team_dir in folders:
        parts = sorted(glob.glob(os.path.join(team_dir, "*.parquet")))
        keys = []
        for part in parts:
            keys += [tuple(r[c] for c in order) for r in pq.ParquetFile(part).read().to_pylist()]
        assert "team" not in pq.ParquetFile(parts[0]).schema_arrow.names
        assert keys == sorted(keys)
