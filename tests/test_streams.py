"""Streams over the delivery manifest: results equal the batch jobs, and a restart repeats nothing."""

import os

from builder import LandingBuilder, clean_load

from gatehouse.plans import queries as q
from gatehouse.plans.warehouse import warehouse_dir
from gatehouse.sinks.publish import Publisher
from gatehouse.sources.tables import Landing
from gatehouse.streaming.ingest import manifest_stream


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_manifest_is_a_file_or_a_folder(spark, scratch_dir):
    manifest = spark.range(10).withColumnRenamed("id", "file_id")

    def streamed(folder):
        query = (
            manifest_stream(spark, folder).writeStream.format("parquet").option("path", f"{folder}/seen")
            .option("checkpointLocation", f"{folder}/_stream").trigger(availableNow=True).start()
        )
        query.awaitTermination()
        return sorted(r.file_id for r in spark.read.parquet(f"{folder}/seen").collect())

    parts = f"{scratch_dir}/parts"
    manifest.repartition(3).write.parquet(f"{parts}/deliveries.parquet")
    assert streamed(parts) == list(range(10))

    single = f"{scratch_dir}/single"
    os.mkdir(single)
    manifest.toPandas().to_parquet(f"{single}/deliveries.parquet")
    manifest.limit(0).toPandas().to_parquet(f"{single}/deliveries_empty.parquet")
    assert streamed(single) == list(range(10))
    spark.createDataFrame([(10,)], "file_id long").write.parquet(f"{single}/deliveries_later.parquet")
    assert streamed(single) == list(range(11))


INGESTED = ["file_id", "result", "rows_new", "mark_after", "content_hash"]
ROUTED = ["load_id", "published", "rows_written", "sources_written"]


def test_streams_end_like_the_batch_jobs(spark, data_dir, scratch_dir):
    """Files come out of order, and the first run ends between two files of a load."""
    b = LandingBuilder(data_dir)
    clean_load(b, 1, period=0)
    clean_load(b, 2, period=1, bad_quantity="-999", day=31)
    clean_load(b, 3, period=2, day=62)
    files, b.rows["deliveries"] = b.rows["deliveries"], []
    folder = b.write(f"{scratch_dir}/landing")
    later = [f for f in files if f["load_id"] == 2 or (f["load_id"] == 3 and f["source"] in ("shipment_log", "vendor_claims_extract"))]
    early = [f for f in files if f not in later]

    def run(job, cols, warehouse):
        spark.conf.set("gatehouse.warehouse.dir", f"{scratch_dir}/{warehouse}")
        try:
            return _rows(job(spark, folder), cols)
        finally:
            spark.conf.unset("gatehouse.warehouse.dir")

    b.write_part(folder, "deliveries", early[:7] + early[:2])
    b.write_part(folder, "deliveries", early[7:])
    assert [r[:2] for r in run(q.gate_stream, ROUTED, "stream")] == [(1, True), (3, False)]
    assert {r[1] for r in run(q.ingest_stream, INGESTED, "stream")} == {"ingested"}
    b.write_part(folder, "deliveries", later)
    routed = run(q.gate_stream, ROUTED, "stream")
    assert routed == run(q.route_loads, ROUTED, "batch") == [(1, True, 28, 9), (2, False, 0, 0), (3, True, 28, 9)]
    assert run(q.gate_stream, ROUTED, "stream") == routed

    lakes = []
    for warehouse, lake in (("stream", "gate_stream/lake"), ("batch", "lake")):
        spark.conf.set("gatehouse.warehouse.dir", f"{scratch_dir}/{warehouse}")
        pub = Publisher(spark, f"{warehouse_dir(spark, folder)}/{lake}", Landing(spark, folder).contracts)
        lakes.append([_rows(pub.table_counts(), ["source", "period", "load_id", "n_rows"]), _rows(pub.published_ledger(), ["load_id", "month", "n_sources"]),
                      _rows(pub.quarantine_ledger(), ["load_id", "month", "checks", "failing_checks"])])
    spark.conf.unset("gatehouse.warehouse.dir")
    assert lakes[0] == lakes[1] and len(lakes[0][0]) == 18 and len(lakes[0][2]) == 1

    streamed = run(q.ingest_stream, INGESTED, "stream")
    assert streamed == run(q.incremental_ingest, INGESTED, "batch") and len(streamed) == 27
    assert run(q.ingest_stream, INGESTED, "stream") == streamed
