"""Intermediate results that a job reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatehouse.plans.warehouse import scratch_table_dir


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch folder and read it back.

    This computes it exactly once, and a lost executor costs no more than
    reading the table again.
    """
    path = scratch_table_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
