"""Joins that survive a key which very many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Every row of ``rows`` with the columns of its group; ``groups`` has one row per ``key``, with its ``group_size``.

    Keys that hold more than one in ``HOT_KEYS`` of all rows can't be more than
    ``HOT_KEYS``, so their groups are sent to every task and their rows stay
    where they are. Only the other rows are dealt out by key. Both tables are
    read twice, so they should be written ones.
    """
    total = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]
    is_hot = F.col("group_size") * HOT_KEYS > F.lit(total)
    hot = F.broadcast(groups.where(is_hot))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(~is_hot), key)
    return rows.join(hot, key).unionByName(rest)
