"""Gating loads continuously as their files land in the delivery manifest.

Each micro-batch appends its manifest rows to the table of those seen, and
gates the loads whose files have all arrived; when the input is drained, the
others are gated too. A decision is kept with the number of files that it was
based on. If more files of the load arrive later, even in a later run, the load
is decided anew and its old decision is taken back, so the end result is that
of the batch job whatever the order of files and wherever the stream stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.plans.gate import GateRun
from gatehouse.plans.warehouse import written
from gatehouse.sinks.publish import REOPENED, Publisher, new_version, route_summary
from gatehouse.sources.tables import Landing, read_or_empty
from gatehouse.streaming.ingest import manifest_stream

RESULT_SCHEMA = "load_id bigint, published boolean, rows_written bigint, sources_written bigint, n_files bigint, version bigint"


class GateStream:
    def __init__(self, spark: SparkSession, tables_dir: str, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/gate_stream"
        self.landing = Landing(spark, tables_dir)
        self.publisher = Publisher(spark, f"{self.root}/lake", self.landing.contracts)

    def seen(self) -> DataFrame:
        schema = self.landing.read("deliveries").schema
        return read_or_empty(self.spark, f"{self.root}/manifest", schema).dropDuplicates()

    def decided(self) -> DataFrame:
        """The latest decision on every load."""
        rows = read_or_empty(self.spark, f"{self.root}/results", RESULT_SCHEMA)
        return rows.groupBy("load_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "load_id"]), "version").alias("_r")).select("load_id", "_r.*")

    def results(self) -> DataFrame:
        return self.decided().select("load_id", "published", "rows_written", "sources_written")

    def add(self, batch: DataFrame) -> None:
        batch.dropDuplicates().write.mode("append").parquet(f"{self.root}/manifest")

    def gate_pending(self, complete_only: bool) -> None:
        """Gate the loads with files that their latest decision does not cover."""
        seen = self.seen()
        loads = seen.groupBy("load_id").agg(F.count_distinct("source").alias("_sources"), F.count_distinct("file_id").alias("n_files"))
        if complete_only:
            loads = loads.filter(F.col("_sources") >= len(self.landing.contracts.sources))
        before = self.decided().select("load_id", F.col("n_files").alias("_before"))
        pending = written(loads.join(before, "load_id", "left").filter(F.col("_before").isNull() | (F.col("_before") != F.col("n_files"))))
        if pending.isEmpty():
            return
        manifest = written(seen.join(pending, "load_id", "left_semi"))
        run = GateRun(self.landing.with_manifest(manifest), f"{self.root}/runs").run()
        self.publisher.take_back(pending.filter(F.col("_before").isNotNull()), REOPENED)
        self.publisher.publish(run.staged, run.decisions, run.violations)
        route_summary(run.staged, run.decisions).join(pending.select("load_id", "n_files"), "load_id").withColumn(
            "version", F.lit(new_version())
        ).write.mode("append").parquet(f"{self.root}/results")


def run_gate_stream(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    gs = GateStream(spark, tables_dir, root)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        gs.add(batch)
        gs.gate_pending(complete_only=True)

    query = (
        manifest_stream(spark, tables_dir)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{gs.root}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    gs.gate_pending(complete_only=False)
    return gs.results()
