"""Dense 0-based row numbers within a group, without one task per group.

A plain ``row_number()`` over ``partitionBy(file)`` sends a whole file to one
task, which stalls on a very large file. Here rows are cut into blocks of the
ordering value; a small aggregate counts rows per block, a window over the
block counts (one row per block) gives each block its offset, and
``row_number()`` then runs within a block only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096
BLOCK_COL = "_blk"


def block_of(order: Column, block: int = DEFAULT_BLOCK) -> Column:
    return F.floor(order / F.lit(block)).cast("bigint")


def dense_index(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str = "row_idx",
    block: int = DEFAULT_BLOCK,
    info: DataFrame | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based rank of each row by ``order`` within ``keys``.

    ``order`` must be an integer column that is unique within ``keys``. If
    ``df`` already carries the block column ``_blk`` (for example because it
    was partitioned by ``keys`` and ``_blk`` upstream) it is reused, so the
    row numbering needs no shuffle of ``df``. ``info``, keyed by ``keys``, is
    joined into the small per-block table and so reaches every row without a
    join on the large side. ``counted`` has one row with ``keys`` and ``_blk``
    for each row of ``df``; it spares making ``df`` twice where its rows can be
    counted for less.
    """
    keys = list(keys)
    if BLOCK_COL not in df.columns:
        df = df.withColumn(BLOCK_COL, block_of(F.col(order), block))
    counts = (counted if counted is not None else df).groupBy(*keys, BLOCK_COL).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(BLOCK_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, BLOCK_COL, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    if info is not None:
        offsets = offsets.join(info, keys)
    within = Window.partitionBy(*keys, BLOCK_COL).orderBy(order)
    return (
        df.join(offsets, [*keys, BLOCK_COL])
        .withColumn(out, (F.col("_off") + F.row_number().over(within) - 1).cast("bigint"))
        .drop(BLOCK_COL, "_off")
    )
