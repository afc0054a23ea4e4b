"""Readers for the export tables.

Every export lives as one Parquet dataset per table under a common folder.
Readers select the columns a job needs right at the scan, so Spark reads only
those column chunks (``ReadSchema`` in the plan) and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location of table ``name``: ``<tables_dir>/<name>.parquet``, or a folder of that name.

    Spark's own file system looks it up, so any store that Spark reads will do.
    """
    single = os.path.join(tables_dir, f"{name}.parquet")
    path = spark._jvm.org.apache.hadoop.fs.Path(single)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)
    return single if found else os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(spark, tables_dir, name))
    return df.select(*columns) if columns else df


def task_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task-tracker export rows: ``file_id, row_no, title, note, description, tags``."""
    return read_table(spark, tables_dir, "task_rows", "file_id", "row_no", "title", "note", "description", "tags")


def obs_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-observation export rows with the columns the jobs use."""
    return read_table(
        spark,
        tables_dir,
        "obs_rows",
        "file_id",
        "row_no",
        "model",
        "unit_id",
        "warranty_end",
        "program",
        "hours",
        "reported_at",
        "comment",
        "defect_hours",
    )


def upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered file."""
    return read_table(spark, tables_dir, "upload_files")


def sheet_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded non-empty cells of raw workbooks."""
    return read_table(spark, tables_dir, "sheet_cells", "file_id", "sheet_no", "row_no", "col_no", "value", "kind")


def sheet_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged ranges of raw workbooks (inclusive bounds)."""
    return read_table(spark, tables_dir, "sheet_merges", "file_id", "sheet_no", "min_row", "max_row", "min_col", "max_col")
