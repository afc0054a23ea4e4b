"""Results written as datasets: per-team detail and the reformatted service log."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialrecon.functions.text import partition_label, strip_ws
from trialrecon.operators import metrics, normalize, reconcile
from trialrecon.operators.fill import DEFAULT_BLOCK_ROWS
from trialrecon.operators.logs import fill_log, fill_sheet_log
from trialrecon.plans import workbooks
from trialrecon.session import run_dir
from trialrecon.sources import tables, workbook
from trialrecon.spec import KIND_COLUMNS, TASKS_ORIGIN, ColumnMap

DETAIL_ORDER = reconcile.DETAIL_ORDER
#: Stands before the team in folder names.
TEAM_MARK = "t"


def write_team_detail(detail: DataFrame, out_dir: str, column_map: ColumnMap | None = None) -> None:
    """Write matched detail as one partition folder per team, without the team column.

    Rows are range-partitioned on (team, task order, observation order) and
    sorted within each task, so a large team is written by many tasks in
    parallel and its files, read in name order, keep task order then
    observation order. Teams without rows get no folder; teams that differ
    only in padding or case get separate folders. Folder names hold the team
    after ``TEAM_MARK``, so an empty name stays a name and ``007`` stays text;
    :func:`read_team_detail` restores them. With ``column_map`` the files hold
    its columns. ``out_dir`` must not exist.
    """
    keyed = detail.withColumn("team_key", F.concat(F.lit(TEAM_MARK), "team")).drop("team")
    rows = keyed.repartitionByRange("team_key", *DETAIL_ORDER).sortWithinPartitions("team_key", *DETAIL_ORDER)
    if column_map:
        rows = column_map.apply(rows, keep=("team_key",))
    rows.write.partitionBy("team_key").parquet(out_dir)


def read_team_detail(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written detail of all teams, with each team's exact name."""
    written = spark.read.parquet(out_dir)
    return written.withColumn("team", F.expr(f"substring(team_key, {len(TEAM_MARK) + 1})")).drop("team_key")


def team_labels(counts: DataFrame) -> DataFrame:
    """Short labels per team (``:``, ``\\`` and ``/`` removed, 31 characters) and whether two teams share one."""
    labelled = counts.withColumn("label", partition_label("team"))
    return labelled.select(
        "team",
        "label",
        "row_count",
        (F.count(F.lit(1)).over(Window.partitionBy("label")) > 1).alias("label_shared"),
    )


def team_detail_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each team's matched detail to its own partition; return label and row count per team.

    Under ``out_dir``, ``joined`` holds the detail as it leaves the join and ``teams``
    the partitions: their bounds are sampled from stored rows, not from a second
    join. The counts come from the pre-aggregated sides (task rows x observation
    rows per programme), not from re-reading the written detail.
    """
    tasks = normalize.normalize_tasks(tables.task_rows(spark, tables_dir))
    observations = normalize.normalize_observations(tables.obs_rows(spark, tables_dir))
    out_dir = out_dir or run_dir(spark, "team_detail_export")
    detail = write_table(reconcile.matched_detail(tasks, observations), out_dir, "joined")
    write_team_detail(spark.read.parquet(detail), os.path.join(out_dir, "teams"))
    return team_labels(metrics.team_detail_counts(tasks, observations))


def formatted_rows(
    format_rows: DataFrame, column_map: ColumnMap, *, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Service-log rows filled down (:func:`~trialrecon.operators.logs.fill_log`) under the map's names.

    ``file_id`` and ``row_no`` are kept in front to give the order.
    """
    return column_map.apply(fill_log(format_rows, block_rows=block_rows), keep=("file_id", "row_no"))


def _format_map(spark: SparkSession, tables_dir: str) -> ColumnMap:
    return ColumnMap.from_table(tables.read_table(spark, tables_dir, "column_maps"), "format")


def mapped_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service log renamed, reordered and filled down by the ``format`` column map."""
    return formatted_rows(tables.read_table(spark, tables_dir, "format_rows"), _format_map(spark, tables_dir))


def write_log(spark: SparkSession, filled: DataFrame, column_map: ColumnMap, out_dir: str) -> DataFrame:
    """Write a filled service log under ``out_dir``; returns its rows as stored.

    ``rows`` keeps each row's file and number. ``log`` is the table for readers: exactly the
    columns of ``column_map``, files one after another and each file's rows in their order.
    """
    stored = spark.read.parquet(write_table(filled, out_dir, "rows"))
    write_table(column_map.apply(stored.orderBy("file_id", "row_no")), out_dir, "log")
    return stored.withColumnRenamed("reported_at", "logged_at")


def formatted_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The service log with every blank filled from above within its file.

    Written as by :func:`write_log`, with the ``format`` column map.
    """
    filled = fill_log(tables.read_table(spark, tables_dir, "format_rows"))
    return write_log(spark, filled, _format_map(spark, tables_dir), out_dir or run_dir(spark, "formatted_log"))


def _format_uploads(spark: SparkSession, tables_dir: str, books: str, out_dir: str) -> DataFrame:
    """Fill and write the logs of the table exports and of the workbooks that passed the ingest in ``books``."""
    passed = spark.read.parquet(os.path.join(books, "audit")).where("passed AND kind = 'format'")
    promoted = workbook.header_promote(spark.read.parquet(os.path.join(books, "cells")), passed)
    sheets = fill_sheet_log(workbook.rows_of_kind(promoted, "format"))
    filled = fill_log(tables.read_table(spark, tables_dir, "format_rows")).unionByName(sheets)
    return write_log(spark, filled, _format_map(spark, tables_dir), out_dir)


def all_logs_formatted(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole format job: service logs delivered as tables and as raw workbooks, filled and renamed.

    Workbooks that fail the checks of the ingest are listed in
    ``workbooks/quarantine`` with their reason. Written as by :func:`write_log`.
    """
    out_dir = out_dir or run_dir(spark, "all_logs_formatted")
    books = os.path.join(out_dir, "workbooks")
    workbooks.ingest_all_workbooks(spark, tables_dir, books, "format")
    return _format_uploads(spark, tables_dir, books, out_dir)


def merged_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined detail in the columns of the merge column map, with its order keys."""
    column_map = ColumnMap.fed_by(tables.read_table(spark, tables_dir, "column_maps"), "tags")
    tasks = normalize.normalize_tasks(tables.task_rows(spark, tables_dir))
    observations = normalize.normalize_observations(tables.obs_rows(spark, tables_dir))
    pieces = normalize.program_pieces(tables.obs_rows(spark, tables_dir))
    detail = reconcile.merged_detail(tasks, observations, pieces).withColumn("tags", F.col("team"))
    return column_map.apply(detail, keep=tuple(DETAIL_ORDER))


def write_table(df: DataFrame, out_dir: str, name: str) -> str:
    """Save one result table as Parquet under ``out_dir/name``; returns the path.

    An existing table there is an error: result folders are never replaced.
    """
    path = os.path.join(out_dir, name)
    df.write.parquet(path)
    return path


def resumed_path(spark: SparkSession, out_dir: str, name: str) -> tuple[str, bool]:
    """Where table ``name`` of a run belongs, and whether an earlier attempt at the run finished it.

    A table that was left half written is not touched: its next attempt gets a folder of its own.
    """
    conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(path: str) -> bool:
        path = spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(conf).exists(path)

    path = os.path.join(out_dir, name)
    attempt = 1
    while exists(path):
        if exists(os.path.join(path, "_SUCCESS")):
            return path, True
        attempt += 1
        path = os.path.join(out_dir, f"{name}.{attempt}")
    return path, False


def write_results(
    spark: SparkSession, task_rows: DataFrame, obs_rows: DataFrame, column_map: ColumnMap, out_dir: str
) -> dict[str, str]:
    """Reconcile task and observation rows and write every result table; returns the path of each.

    The normalised inputs and the joined rows are written first and read back,
    so each table starts from stored rows instead of repeating the fill, the
    splits and the join (and a lost executor costs a re-read, not a
    recomputation). Teams and programmes ascend in what is written, and task
    conflicts come before observation conflicts.

    Tables: ``tasks`` and ``observations`` (normalised), ``joined`` (with all
    columns), ``merged`` (the joined rows in the columns of ``column_map``),
    ``team_detail`` (the same columns but for the team, one partition per
    team), ``program_progress``, ``team_progress_header``, ``overall_totals``,
    ``team_statistics``, ``conflicts`` and ``conflict_status``.

    A run that stopped goes on when it is called again with the same input and
    ``out_dir``: tables that were finished are read, not computed again.
    """
    paths = {}

    def save(name: str, rows: DataFrame) -> DataFrame:
        paths[name], finished = resumed_path(spark, out_dir, name)
        if not finished:
            rows.write.parquet(paths[name])
        return spark.read.parquet(paths[name])

    tasks = save("tasks", normalize.normalize_tasks(task_rows))
    observations = save("observations", normalize.normalize_observations(obs_rows))
    progress = save("program_progress", metrics.program_progress(tasks, observations).orderBy("team", "program"))
    save("team_progress_header", metrics.team_progress_header(progress).orderBy("team", "program"))
    save("overall_totals", metrics.overall_totals(tasks, observations))
    save("team_statistics", metrics.team_statistics(tasks, observations).orderBy("team"))
    conflicts = reconcile.conflict_rows(tasks, observations)
    conflicts = save("conflicts", conflicts.orderBy(F.col("origin") != TASKS_ORIGIN, "file_id", "row_no", "side_pos"))
    save("conflict_status", reconcile.conflict_status(conflicts))
    matched = reconcile.spread_matched_rows(tasks, observations)
    joined = save("joined", reconcile.merged_detail(tasks, observations, matched=matched).withColumn("tags", F.col("team")))
    save("merged", column_map.apply(joined.orderBy(*DETAIL_ORDER)))
    paths["team_detail"], finished = resumed_path(spark, out_dir, "team_detail")
    if not finished:
        listed = joined.where(F.col("team").isNotNull() & (strip_ws("program") != ""))
        write_team_detail(listed, paths["team_detail"], column_map.without("tags"))
    return paths


def merge_bundle(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole merge job: every table of :func:`write_results`, under ``out_dir``.

    By default that is a fresh folder under ``spark.checkpoint.dir``. Returns one
    row per written table with its path and row count.
    """
    column_map = ColumnMap.fed_by(tables.read_table(spark, tables_dir, "column_maps"), "tags")
    task_rows, obs_rows = tables.task_rows(spark, tables_dir), tables.obs_rows(spark, tables_dir)
    paths = write_results(spark, task_rows, obs_rows, column_map, out_dir or run_dir(spark, "merge_bundle"))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), F.lit(path).alias("path"), "rows")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _merge_uploads(spark: SparkSession, tables_dir: str, books: str, out_dir: str) -> DataFrame:
    """Reconcile the table exports and the workbooks that passed the ingest in ``books``; returns the progress."""
    task_rows = tables.task_rows(spark, tables_dir).unionByName(spark.read.parquet(os.path.join(books, "typed", "tasks")))
    obs_rows = tables.obs_rows(spark, tables_dir).unionByName(spark.read.parquet(os.path.join(books, "typed", "observations")))
    column_map = ColumnMap.fed_by(tables.read_table(spark, tables_dir, "column_maps"), "tags")
    return spark.read.parquet(write_results(spark, task_rows, obs_rows, column_map, out_dir)["program_progress"])


def all_uploads_progress(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Progress per team and programme over table exports and raw workbooks together.

    Workbooks that pass the checks of the ingest take part; the others are listed
    in ``workbooks/quarantine`` with their reason. All tables of
    :func:`write_results` are written under ``out_dir`` from the same input.
    """
    out_dir = out_dir or run_dir(spark, "all_uploads_progress")
    books = os.path.join(out_dir, "workbooks")
    workbooks.ingest_all_workbooks(spark, tables_dir, books, "tasks", "observations")
    return _merge_uploads(spark, tables_dir, books, out_dir)


def delivery_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Send every delivered file to its job, run both jobs, and say where each file went.

    Raw workbooks are ingested once. Tasks and observations go to the merge
    (tables under ``merge``, see :func:`write_results`), service logs to the format
    job (``format``, see :func:`write_log`). One row per delivery: ``file_id,
    file_name, kind, layout`` (``table``, ``cells`` or ``file``), ``job`` (``merge``,
    ``format``; null for a file that was turned away) and ``reason`` (why it was).
    """
    out_dir = out_dir or run_dir(spark, "delivery_log")
    books = os.path.join(out_dir, "workbooks")
    workbooks.ingest_all_workbooks(spark, tables_dir, books, *KIND_COLUMNS)
    _merge_uploads(spark, tables_dir, books, os.path.join(out_dir, "merge"))
    _format_uploads(spark, tables_dir, books, os.path.join(out_dir, "format"))
    uploads = tables.upload_files(spark, tables_dir).select("file_id", "file_name", "kind", "layout")
    raw = tables.read_table(spark, tables_dir, "workbook_files", "file_id", "file_name", "kind")
    failed = spark.read.parquet(os.path.join(books, "quarantine")).select("file_id", "reason")
    job = F.when(F.col("kind") == "format", "format").otherwise("merge")
    return (
        uploads.unionByName(raw.withColumn("layout", F.lit("file")))
        .join(failed, "file_id", "left")
        .select("file_id", "file_name", "kind", "layout", F.when(F.col("reason").isNull(), job).alias("job"), "reason")
    )
