"""Forward fill ("fill down") that scales to one huge file.

A spreadsheet export leaves a cell blank when it repeats the value above. A
plain window ``partitionBy(file).orderBy(row)`` would put a whole file into a
single task, and one file may hold a large share of all rows. The fill is
therefore done in two phases:

1. rows are spread over blocks ``(file, row_no div block_rows)``; each block
   is filled on its own with a running ``last(..., ignorenulls)`` window;
2. files that reach a second block get each block's last non-null value from
   one aggregate over the source rows; it is carried forward over the file's
   blocks and used for the cells still empty after phase 1.

The rows are shuffled and sorted once. A file that fits in one block needs no
carried value, and the filter that finds longer files is a comparison of row
numbers, which lets Parquet skip the rest. There is at most one such file for
every ``block_rows`` rows, so their list is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_fill_block"

# Rows per fill block: large enough that ordinary files fill in one block,
# small enough that the blocks which meet in one task stay small too.
DEFAULT_BLOCK_ROWS = 1 << 17


def add_fill_block(df: DataFrame, row_col: str, block_rows: int) -> DataFrame:
    """Tag each row with its fill block (``row_col div block_rows``)."""
    return df.withColumn(BLOCK, F.floor(F.col(row_col) / F.lit(block_rows)).cast("long"))


def _block_ends(df: DataFrame, columns: Sequence[str], within: list[str], order_by: list[str]) -> DataFrame:
    """Per (group, block), the last non-null value of each column in ``order_by`` order; null if it has none."""
    position = F.struct(*order_by)
    return df.groupBy(*within, BLOCK).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), position)).alias(c) for c in columns]
    )


def fill_down(
    df: DataFrame,
    columns: Sequence[str],
    within: Sequence[str],
    order_by: Sequence[str],
    *,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    drop_repeats: bool = False,
) -> DataFrame:
    """Fill nulls in ``columns`` from the last non-null value above, per ``within`` group.

    Rows are ordered by ``order_by``; the first order column (a row number)
    also defines the fill blocks of ``block_rows`` rows. Each column is
    filled on its own. Leading nulls of a group stay null; empty strings are
    values and are not replaced. With ``drop_repeats``, rows that repeat the
    previous row's ``order_by`` position (exact copies) are dropped in the same
    pass.

    The rows are shuffled once (by group and block) and sorted once. Only groups
    with rows beyond the first block are read again, for their block ends.
    """
    columns = list(columns)
    within = list(within)
    order_by = list(order_by)
    blocked = add_fill_block(df, order_by[0], block_rows)
    in_block = Window.partitionBy(*within, BLOCK).orderBy(*order_by)
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = []
    if drop_repeats:
        position = F.struct(*order_by)
        extra.append(F.coalesce(F.lag(position).over(in_block) == position, F.lit(False)).alias("_repeat"))
    filled = blocked.repartition(*within, BLOCK).select(
        *[c for c in blocked.columns if c not in columns],
        *[F.last(c, ignorenulls=True).over(running).alias(c) for c in columns],
        *extra,
    )
    if drop_repeats:
        filled = filled.where(~F.col("_repeat")).drop("_repeat")

    before = Window.partitionBy(*within).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    beyond = blocked.where((F.col(order_by[0]) < 0) | (F.col(order_by[0]) >= block_rows)).select(*within).distinct()
    long = blocked.join(F.broadcast(beyond), within, "left_semi")
    carry = _block_ends(long, columns, within, order_by).select(
        *within,
        BLOCK,
        *[F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns],
    )
    out = filled.join(carry, [*within, BLOCK], "left")
    return out.select(
        *[
            F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )
