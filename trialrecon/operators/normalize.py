"""Normalisation of the two exports into one row per key.

Task-tracker rows become one row per task row, team and programme;
observation rows become one row per observation and programme, with the unit
and programme filled down from the rows above, as the field exports leave
them blank under the first row of a unit's block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialrecon.functions.numeric import nan_to_null
from trialrecon.functions.text import TITLE_SEPARATOR, strip_prefix, strip_ws
from trialrecon.operators.fill import DEFAULT_BLOCK_ROWS, fill_down
from trialrecon.spec import NO_COMMENT, PROGRAM_MARKER, PROGRAM_SEPARATOR, TAG_SEPARATOR

TASK_KEY = ["file_id", "row_no", "tag_pos", "task_pos"]
OBS_KEY = ["file_id", "row_no", "prog_pos"]


def _null_piece() -> Column:
    return F.array(F.lit(None).cast("string"))


def swap_titles(df: DataFrame) -> DataFrame:
    """Put long programme names back into the title.

    When the description starts with the programme marker the tracker holds
    the programme there and filler in the title, so the two swap. Then one
    leading marker is removed from the title.
    """
    swap = F.coalesce(F.col("description").startswith(PROGRAM_MARKER), F.lit(False))
    return df.withColumns(
        {
            "title": strip_prefix(F.when(swap, F.col("description")).otherwise(F.col("title"))),
            "description": F.when(swap, F.col("title")).otherwise(F.col("description")),
        }
    )


def title_pieces(title: Column) -> Column:
    """Programme pieces of a title: split at ``;`` with the whitespace around it.

    A null title gives one empty piece. Pieces are not trimmed here, so their
    positions count every piece.
    """
    return F.split(F.coalesce(title, F.lit("")), TITLE_SEPARATOR, -1)


def normalize_tasks(task_rows: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """One row per task row, team and programme.

    Steps, in order: swap title and description when the description holds
    the programme; drop one leading marker from the title; split the tags at
    exactly ``", "`` (no trimming, empty pieces kept, null tags give one null
    team); split the title at ``;``, trim each piece of Unicode whitespace and
    drop empty pieces. ``tag_pos`` and ``task_pos`` are 0-based piece
    positions (``task_pos`` counts dropped pieces too).

    Rows repeated under the same ``(file_id, row_no)`` are copies and count
    once when ``dedupe`` is set. Aggregates that ignore repeats (first note,
    distinct counts) pass ``dedupe=False`` and save a shuffle.

    Columns: ``file_id, row_no, tag_pos, task_pos, team, task, note, description``.
    """
    df = task_rows.select("file_id", "row_no", "title", "note", "description", "tags")
    if dedupe:
        # Copies are equal in every column, so a plain distinct removes them
        # with a hash aggregate. Partitioning by the row key first lets later
        # per-row windows (conflict ranks) reuse this shuffle.
        df = df.repartition("file_id", "row_no").distinct()
    df = swap_titles(df)
    pieces = df.select(
        "file_id",
        "row_no",
        "note",
        "description",
        "tags",
        F.posexplode(title_pieces(F.col("title"))).alias("task_pos", "piece"),
    )
    kept = pieces.withColumn("task", strip_ws("piece")).where(F.col("task") != "")
    teams = F.coalesce(F.split(F.col("tags"), TAG_SEPARATOR, -1), _null_piece())
    return kept.select(
        "file_id",
        "row_no",
        F.posexplode(teams).alias("tag_pos", "team"),
        "task_pos",
        "task",
        "note",
        "description",
    ).select(*TASK_KEY, "team", "task", "note", "description")


def dropped_task_rows(task_rows: DataFrame) -> DataFrame:
    """Task rows that give no normalised row, because no programme name remains in the title.

    Columns ``file_id, row_no, title, description, tags`` as stored.
    """
    df = task_rows.select("file_id", "row_no", "title", "description", "tags").distinct()
    after = swap_titles(df.select("file_id", "row_no", "title", "description"))
    has_piece = F.exists(title_pieces(F.col("title")), lambda p: strip_ws(p) != "")
    dropped = after.where(~has_piece).select("file_id", "row_no")
    return df.join(dropped, ["file_id", "row_no"], "left_semi")


def normalize_observations(
    obs_rows: DataFrame, *, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """One row per observation row and programme, unit and programme filled down.

    A missing comment becomes ``"-"``; NaN hours are missing. The programme is
    split at exactly ``"; "`` (no trimming, a null programme gives one null
    piece at ``prog_pos`` 0). Then ``unit_id`` and ``program`` are each filled
    from the last non-null value above, within the file, in ``row_no`` then
    ``prog_pos`` order; a file's leading blanks stay null and empty strings are
    kept as values. Copies of a ``(file_id, row_no)`` row count once.

    The rows are shuffled once, by file and fill block, and sorted once: the
    fill window also drops copies (they sit next to each other in row order).

    Columns: ``file_id, row_no, prog_pos, model, unit_id, warranty_end,
    program, hours, reported_at, comment, defect_hours``.
    """
    df = obs_rows.select(
        "file_id",
        "row_no",
        "model",
        "unit_id",
        "warranty_end",
        "program",
        nan_to_null(F.col("hours")).alias("hours"),
        "reported_at",
        F.coalesce(F.col("comment"), F.lit(NO_COMMENT)).alias("comment"),
        nan_to_null(F.col("defect_hours")).alias("defect_hours"),
    )
    programs = F.coalesce(F.split(F.col("program"), PROGRAM_SEPARATOR, -1), _null_piece())
    exploded = df.select(
        "file_id",
        "row_no",
        F.posexplode(programs).alias("prog_pos", "program"),
        "model",
        "unit_id",
        "warranty_end",
        "hours",
        "reported_at",
        "comment",
        "defect_hours",
    )
    filled = fill_down(
        exploded,
        ["unit_id", "program"],
        ["file_id"],
        ["row_no", "prog_pos"],
        block_rows=block_rows,
        drop_repeats=True,
    )
    return filled.select(*OBS_KEY, "model", "unit_id", "warranty_end", "program", "hours", "reported_at", "comment", "defect_hours")


def program_pieces(obs_rows: DataFrame) -> DataFrame:
    """Every non-null programme piece of the observation rows, before filling down.

    Filling down only copies pieces that already exist further up the same
    file, so the set of distinct programmes (and of trimmed keys) equals that
    of :func:`normalize_observations`; key-set checks read this instead and
    skip the fill's shuffle and sort.
    """
    pieces = obs_rows.select(F.explode(F.split(F.col("program"), PROGRAM_SEPARATOR, -1)).alias("program"))
    return pieces.where(F.col("program").isNotNull())
