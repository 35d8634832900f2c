"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.storage import written


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Every node repeatedly takes the smallest label among its neighbours and
    then that label's own label, so long chains shorten by half a round. Rows
    with a null end are ignored; an empty link table gives no rows.
    """
    links = links.select("a", "b").where("a is not null and b is not null and a <> b")
    both = written(links.union(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        labels = written(labels.select("node", "component"))
        nearest = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("nearest"))
        )
        stepped = written(
            labels.join(nearest, "node").select("node", F.col("component").alias("old"), F.least("component", "nearest").alias("via"))
        )
        heads = stepped.select(F.col("node").alias("via"), F.col("via").alias("component"))
        labels = stepped.join(heads, "via").select("node", "component", "old")
        if stepped.where("via <> old").isEmpty():
            return labels.select("node", "component")
