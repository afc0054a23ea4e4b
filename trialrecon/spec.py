"""Constants and column maps shared by every job.

The exports come from a Russian-language task tracker and field service
exports; the markers and messages below are the literal texts found in (or
written to) those files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Marker that opens a trial-programme name in a task title or description ("ПЭ: ").
PROGRAM_MARKER = "ПЭ: "

# Separator between teams in the tracker's tag field.
TAG_SEPARATOR = ", "

# Separator between programmes in an observation row.
PROGRAM_SEPARATOR = "; "

# Placeholder for an observation without a defect comment.
NO_COMMENT = "-"

# Conflict origins and reasons: a task missing from the service log, and a
# service-log programme missing from the tracker.
TASKS_ORIGIN = "БИТРИКС"
TASKS_REASON = "Нет в служебном отчете"
OBSERVATIONS_ORIGIN = "СЛУЖЕБНЫЙ"
OBSERVATIONS_REASON = "Нет в отчете БИТРИКС"

# Status shown when the two exports reconcile completely ("no conflicts found").
NO_CONFLICTS = "Конфликтов не найдено"

# First four bytes of a zip container (every .xlsx workbook), as hex.
ZIP_MAGIC = "504b0304"

# Canonical columns of each export kind.
TASK_COLUMNS = ("title", "note", "description", "tags")
OBSERVATION_COLUMNS = (
    "model",
    "unit_id",
    "warranty_end",
    "program",
    "hours",
    "reported_at",
    "comment",
    "defect_hours",
)
FORMAT_COLUMNS = (
    "model",
    "unit_id",
    "warranty_end",
    "note",
    "hours",
    "program",
    "reported_at",
    "comment",
    "defect_hours",
    "developer",
)

# Spark types of the typed tables written by workbook ingest, per column.
COLUMN_TYPES = {
    "title": "string",
    "note": "string",
    "description": "string",
    "tags": "string",
    "model": "string",
    "unit_id": "string",
    "warranty_end": "date",
    "program": "string",
    "hours": "double",
    "reported_at": "timestamp_ntz",
    "comment": "string",
    "defect_hours": "double",
    "developer": "string",
}

KIND_COLUMNS = {
    "tasks": TASK_COLUMNS,
    "observations": OBSERVATION_COLUMNS,
    "format": FORMAT_COLUMNS,
}


@dataclass(frozen=True)
class ColumnMap:
    """Select, rename and order columns: ``entries`` is ``(position, new_name, old_name)``."""

    entries: tuple[tuple[int, str, str], ...]

    @classmethod
    def from_table(cls, column_maps: DataFrame, map_name: str) -> ColumnMap:
        """Load one named map from the small, fixed ``column_maps`` table."""
        rows = (
            column_maps.where(F.col("map_name") == map_name)
            .select("position", "new_name", "old_name")
            .dropDuplicates(["position"])
            .collect()
        )
        return cls(tuple(sorted((r.position, r.new_name, r.old_name) for r in rows)))

    @classmethod
    def fed_by(cls, column_maps: DataFrame, old_name: str) -> ColumnMap:
        """Load the map with an output column for ``old_name``, such as the merge job's by its ``tags``."""
        names = column_maps.where(F.col("old_name") == old_name).select("map_name").distinct().collect()
        if len(names) != 1:
            raise ValueError(f"{len(names)} column maps use {old_name}; one is needed")
        return cls.from_table(column_maps, names[0].map_name)

    def without(self, old_name: str) -> ColumnMap:
        """The same map but for the columns fed by ``old_name``."""
        return ColumnMap(tuple(e for e in self.entries if e[2] != old_name))

    def apply(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """One projection: ``keep`` columns first, then the mapped ones in position order.

        A source column may feed several outputs. A missing source column is
        named up front instead of failing deep inside the plan.
        """
        missing = sorted({old for _, _, old in self.entries} - set(df.columns))
        if missing:
            raise ValueError(f"columns not found for the column map: {missing}")
        return df.select(
            *keep, *[F.col(old).alias(new) for _, new, old in sorted(self.entries)]
        )
