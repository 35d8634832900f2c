"""Where jobs write their tables.

Jobs write to a shared folder: the one given explicitly, else the session
setting ``gatehouse.warehouse.dir``, else a folder under the session's
``spark.checkpoint.dir`` (which on a cluster names shared storage), else
under ``spark.sql.warehouse.dir``, Spark's own location for managed tables.
The folder is keyed by the input folder, so reruns over the same input find
the tables and ledgers of earlier runs.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "gatehouse.warehouse.dir"

_intermediate: list[str] = []  # folders made by this process


def checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_base(spark: SparkSession) -> str:
    base = spark.conf.get(WAREHOUSE_CONF, None) or checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError("no place to write tables: set gatehouse.warehouse.dir or spark.checkpoint.dir to a shared folder")
    return base


def warehouse_dir(spark: SparkSession, tables_dir: str, explicit: str | None = None) -> str:
    if explicit:
        return explicit.rstrip("/")
    base = shared_base(spark)
    key = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/gatehouse/{key}"


def scratch_table_dir(spark: SparkSession) -> str:
    """A fresh folder for intermediate tables of one job, under the shared checkpoint folder."""
    path = f"{shared_base(spark).rstrip('/')}/gatehouse-stage/{uuid.uuid4().hex}"
    _intermediate.append(path)
    return path


def remove_intermediate_tables(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process has made so far, and tell how many.

    Results that were not written or collected yet may still need them, so call
    this once a job's results are stored. Published tables, ledgers and the
    tables of gate runs stay.
    """
    removed = 0
    while _intermediate:
        path = spark._jvm.org.apache.hadoop.fs.Path(_intermediate.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh intermediate folder and read it back.

    It is computed exactly once, and a lost executor costs no more than
    reading the table again.
    """
    path = scratch_table_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
