"""Incremental ingest against per-stream high-water marks, batch or streaming.

``IngestLog`` keeps an append-only mark log under the warehouse folder, with a
row per decided delivery. Deliveries are decided in the order of their
arrival. When one turns up after later ones of its stream were decided, those
are decided again, and rows with a newer version are appended for the decisions
that change. So batches in any order end in the same state, and a rerun or a
restarted stream finds every delivery decided and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import ingest as I
from gatehouse.plans.warehouse import written
from gatehouse.sinks.publish import new_version
from gatehouse.sources.staging import Staging
from gatehouse.sources.tables import Landing, read_or_empty

LOG_SCHEMA = (
    "unit_code string, source string, watermark double, row_count bigint, content_hash string, result string, "
    "recorded_at timestamp_ntz, file_id bigint, period bigint, arrived_at timestamp_ntz, staged_rows bigint, version bigint"
)
DECISION = ("result", "rows_new", "mark_after")


class IngestLog:
    def __init__(self, spark: SparkSession, tables_dir: str, root: str):
        self.landing = Landing(spark, tables_dir)
        self.path = f"{root.rstrip('/')}/ingest/mark_log"

    def log(self) -> DataFrame:
        """The latest row of every delivery."""
        rows = read_or_empty(self.landing.spark, self.path, LOG_SCHEMA)
        latest = F.max_by(F.struct(*[c for c in rows.columns if c != "file_id"]), "version").alias("_r")
        return rows.groupBy("file_id").agg(latest).select("file_id", "_r.*")

    def process(self, deliveries: DataFrame) -> None:
        """Log every delivery in ``deliveries`` that the log does not hold yet, and decide its stream's later ones again."""
        before = self.log()
        new = written(deliveries.dropDuplicates().join(before.select("file_id"), "file_id", "left_anti"))
        if new.isEmpty():
            return
        st = Staging(self.landing.with_manifest(new), every_file=True, materialize=True)
        facts = ["file_id", "unit_code", "source", "period", "arrived_at", "staged_rows", "content_hash"]
        read = new.join(st.file_row_counts(), "file_id", "left").join(st.content_fingerprint(), "file_id", "left").select(*facts)
        streams = new.select("unit_code", "source").distinct()
        known = before.join(streams, ["unit_code", "source"], "left_semi")
        every = written(read.unionByName(known.select(*facts)))
        decided = I.decide(every, I.watermark_state(self.landing.mark_log), every.select("file_id", "staged_rows"), every.select("file_id", "content_hash"))
        old = known.select("file_id", *[F.col(c).alias(f"_{n}") for c, n in zip(("result", "row_count", "watermark"), DECISION)])
        same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in DECISION]
        changed = decided.join(old, "file_id", "left").filter(F.col("_result").isNull() | ~(same[0] & same[1] & same[2]))
        rows = I.upsert_rows(changed, F.localtimestamp()).join(every.select("file_id", "staged_rows"), "file_id").withColumn("version", F.lit(new_version()))
        rows.write.mode("append").parquet(self.path)

    def results(self, deliveries: DataFrame) -> DataFrame:
        """One row per delivered file: its latest logged decision."""
        logged = self.log().join(deliveries.select("file_id").distinct(), "file_id", "left_semi")
        return logged.select(
            "file_id", "unit_code", "source", "period", "result",
            F.col("row_count").alias("rows_new"), F.col("watermark").alias("mark_after"), "content_hash",
        )


def manifest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery manifest read as a file stream (new manifest files are new batches).

    Every ``deliveries*.parquet`` is read, be it one file or a folder of part files.
    """
    folder = tables_dir.rstrip("/")
    schema = spark.read.parquet(f"{folder}/deliveries.parquet").schema
    return spark.readStream.schema(schema).parquet(f"{folder}/deliveries*.parquet")


def run_ingest_stream(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Run incremental ingest over the manifest stream until the input is drained."""
    log = IngestLog(spark, tables_dir, root)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        log.process(batch)

    query = (
        manifest_stream(spark, tables_dir)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{root.rstrip('/')}/ingest/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log.results(Landing(spark, tables_dir).deliveries)
