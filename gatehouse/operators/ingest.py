"""High-water-mark bookkeeping for incremental ingest, and file fingerprints.

A stream is ``(unit_code, source)``. Its mark only ever moves to a larger
cycle, so the mark after any delivery is the running maximum of the starting
mark and the cycles delivered so far; "ingested or no-op" then needs only a
window over the stream's deliveries (a stream holds one delivery per period
plus redeliveries, so these windows stay small), never a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INGESTED = "ingested"
NO_OP = "no-op"

MARK_COLS = ("unit_code", "source", "watermark", "row_count", "content_hash", "result", "recorded_at")


def watermark_state(mark_log: DataFrame) -> DataFrame:
    """Current state per stream: the log row with the latest ``recorded_at``, ties by larger watermark."""
    latest = F.max_by(
        F.struct("watermark", "row_count", "content_hash", "result", "recorded_at"),
        F.struct("recorded_at", "watermark"),
    )
    return mark_log.groupBy("unit_code", "source").agg(latest.alias("_s")).select(
        "unit_code", "source",
        F.col("_s.watermark").alias("mark"), F.col("_s.row_count").alias("row_count"),
        F.col("_s.content_hash").alias("content_hash"), F.col("_s.result").alias("result"),
        F.col("_s.recorded_at").alias("updated_at"),
    )


def upsert_rows(decisions: DataFrame, recorded_at: Column | None = None) -> DataFrame:
    """Mark-log rows for decided deliveries: one new state row per stream and delivery."""
    return decisions.select(
        "unit_code", "source",
        F.col("mark_after").alias("watermark"),
        F.col("rows_new").alias("row_count"),
        "content_hash", "result",
        (recorded_at if recorded_at is not None else F.current_timestamp()).alias("recorded_at"),
        "file_id", "period", "arrived_at",
    )


def decide(deliveries: DataFrame, state: DataFrame, staged_rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Ingested or no-op for every delivery, in arrival order within its stream.

    ``deliveries``: distinct files with ``unit_code, source, period, arrived_at``;
    ``state``: ``unit_code, source, mark``; ``staged_rows``: ``file_id, staged_rows``;
    ``hashes``: ``file_id, content_hash``.
    """
    w = Window.partitionBy("unit_code", "source").orderBy("arrived_at", "file_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    d = deliveries.select("file_id", "unit_code", "source", "period", "arrived_at").join(
        state.select("unit_code", "source", "mark"), ["unit_code", "source"], "left"
    )
    cycle = F.col("period").cast("double")
    prior = F.greatest(F.col("mark"), F.max(cycle).over(w))
    d = d.withColumn("_prior", prior)
    ingest = F.col("_prior").isNull() | (cycle > F.col("_prior"))
    return (
        d.join(staged_rows, "file_id", "left")
        .join(hashes, "file_id", "left")
        .select(
            "file_id", "unit_code", "source", "period", "arrived_at",
            F.when(ingest, F.lit(INGESTED)).otherwise(F.lit(NO_OP)).alias("result"),
            F.when(ingest, F.coalesce(F.col("staged_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_new"),
            F.when(ingest, cycle).otherwise(F.col("_prior")).alias("mark_after"),
            "content_hash",
        )
    )


# --- fingerprints -----------------------------------------------------------------------------

_SLICES = 4  # 4 x 64 bits of each row digest are summed


def row_digest(tab: Column, row_idx: Column, payload: Column) -> Column:
    """SHA-256 of one staged row's position and content."""
    return F.sha2(F.to_json(F.struct(tab.alias("t"), row_idx.alias("i"), payload.alias("p"))), 256)


def fingerprint(rows: DataFrame) -> DataFrame:
    """Per file, a 64-hex digest of its rows that ignores their storage order.

    ``rows`` has ``file_id, digest`` (one digest per row, which already covers
    the row's position). The digests are summed slice by slice as exact
    decimals, an order-free and partition-free combination that still changes
    when any row or its position changes; the file digest hashes the count
    and the sums.
    """
    sums = [
        F.sum(F.conv(F.substring("digest", 1 + 16 * k, 16), 16, 10).cast("decimal(38,0)")).alias(f"_s{k}")
        for k in range(_SLICES)
    ]
    agg = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"), *sums)
    return agg.select(
        "file_id",
        F.sha2(F.concat_ws(":", F.col("_n").cast("string"), *[F.col(f"_s{k}").cast("string") for k in range(_SLICES)]), 256).alias(
            "content_hash"
        ),
    )


def empty_fingerprint() -> Column:
    return F.sha2(F.concat_ws(":", *[F.lit("0")] * (_SLICES + 1)), 256)


# DuckDB SQL over the same tables stating what watermark_state returns.
CURRENT_MARKS_SQL = """
SELECT unit_code, source, watermark AS mark, row_count, content_hash, result, recorded_at AS updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_code, source ORDER BY recorded_at DESC, watermark DESC NULLS LAST) AS rn
  FROM mark_log)
WHERE rn = 1
"""
