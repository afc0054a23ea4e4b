"""Ingest raw workbooks as their deliveries land, restartably.

A delivery lands in two steps: its cells and merged ranges in folders of their own
(``upload=<file_id>`` in the cell and merge landings, any number of files), then its
record (one row, as in the upload table). Each micro-batch takes the records that
arrived and opens the folders of those deliveries alone. The batch ingest writes the
audit, the quarantine and the typed tables under a ``batch_id=n`` sub-folder. A
micro-batch replayed after a stop rewrites its own sub-folders, so no file is
processed twice into the outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrecon.plans.workbooks import ingest_workbooks
from trialrecon.streaming.exports import read_export_stream

UPLOAD_FILES_SCHEMA = (
    "file_id bigint, file_name string, kind string, layout string, loaded_at timestamp_ntz, "
    "size_bytes bigint, magic string, sheet_count int, uploaded_by string"
)

AUDIT_SCHEMA = (
    "file_id bigint, file_name string, kind string, accepted_type boolean, readable boolean, "
    "missing_headers array<string>, passed boolean, data_rows bigint"
)

CELLS_SCHEMA = "file_id bigint, sheet_no int, row_no int, col_no int, value string, kind string"
MERGES_SCHEMA = "file_id bigint, sheet_no int, min_row int, max_row int, min_col int, max_col int"


def delivered_rows(spark: SparkSession, landing: str, file_ids: list[int], schema: str) -> DataFrame:
    """Rows that landed with the given deliveries; a delivery may have none."""
    paths = [spark._jvm.org.apache.hadoop.fs.Path(os.path.join(landing, f"upload={i}")) for i in file_ids]
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    found = [p.toString() for p in paths if p.getFileSystem(conf).exists(p)]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def ingest_workbook_stream(
    spark: SparkSession,
    deliveries_landing: str,
    cells_landing: str,
    merges_landing: str,
    required_headers: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Ingest every raw workbook delivered so far, then stop; returns the audit table."""

    def process(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(F.col("layout") == "cells").persist()
        try:
            # As many ids as a micro-batch has deliveries, which files_per_trigger bounds.
            ids = [r.file_id for r in files.select("file_id").collect()]
            ingest_workbooks(
                spark,
                files,
                delivered_rows(spark, cells_landing, ids, CELLS_SCHEMA),
                delivered_rows(spark, merges_landing, ids, MERGES_SCHEMA),
                required_headers,
                out_dir,
                part=f"batch_id={batch_id}",
            )
        finally:
            files.unpersist()

    query = (
        read_export_stream(spark, deliveries_landing, UPLOAD_FILES_SCHEMA, files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_audit(spark, out_dir)


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit rows written so far (one per ingested workbook)."""
    path = os.path.join(out_dir, "audit")
    if "://" not in path and not os.path.exists(path):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.parquet(path).select(*[f.split()[0] for f in AUDIT_SCHEMA.split(", ")])
