"""Exact duplicates of whole texts, with a Bloom filter that keeps unique texts out of the shuffle.

The first pass digests every text and records in a bit filter which filter
cells were hit by at least two rows. The second pass probes that filter: a row
whose cells were not all hit twice has a text of its own and goes straight to
the result. Only the others are grouped by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.storage import written

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

# The filter is sent to every executor, so its size is bounded: 2**29 cells are 64 MB. A corpus with
# more rows fills it up, which lets more rows into the shuffle but changes no result.
CELLS_PER_ROW = 16
MAX_CELL_BITS = 29
SEGMENT_BITS = 8
FLUSH_ROWS = 4_000_000

DIGEST_SCHEMA = "doc_id long, n_chars long, text_hash long, digest binary, hash long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(t.translate(None, WHITE_SPACE)).digest() for t in batch.column("text").to_pylist()]
        hashes = np.frombuffer(b"".join(d[:8] for d in digests), "<i8")
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "n_chars", "text_hash")), pa.array(digests, pa.binary()), pa.array(hashes)],
            ["doc_id", "n_chars", "text_hash", "digest", "hash"],
        )


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, code points, a hash of its text, and the SHA-256 of that without ASCII white space; null counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.length(text).cast("long").alias("n_chars"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text")
    ).mapInArrow(_digest, DIGEST_SCHEMA)


def _cells(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    h = hashes.astype(np.int64).view(np.uint64)
    mask = np.uint64((1 << bits) - 1)
    return h & mask, (h >> np.uint64(MAX_CELL_BITS)) & mask


def repeated_cells(hashes: DataFrame, bits: int) -> np.ndarray:
    """The filter: one bit for each of ``2**bits`` cells, set if at least two rows of ``hashes(hash)`` hit the cell."""
    low = bits - SEGMENT_BITS

    def hit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            cells = np.sort(np.concatenate(held))
            held.clear()
            edges = np.searchsorted(cells, np.arange((1 << SEGMENT_BITS) + 1, dtype=np.uint64) << np.uint64(low))
            inner = (cells & np.uint64((1 << low) - 1)).astype("<u4")
            full = [i for i in range(1 << SEGMENT_BITS) if edges[i] < edges[i + 1]]
            return pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([inner[edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary())],
                ["segment", "cells"],
            )

        n = 0
        for batch in batches:
            held.extend(_cells(batch.column("hash").to_numpy(), bits))
            n += batch.num_rows
            if n >= FLUSH_ROWS:
                yield flush()
                n = 0
        if n:
            yield flush()

    def merge(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(1 << low, bool), np.zeros(1 << low, bool)
        for batch in batches:
            for packed in batch.column("cells").to_pylist():
                cells = np.frombuffer(packed, "<u4")  # sorted
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                twice[cells[once[cells]]] = True
                once[cells] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["segment", "bits"])

    segments = (
        hashes.mapInArrow(hit, "segment int, cells binary").groupBy("segment")
        .applyInArrow(merge, "segment int, bits binary")
    )
    out = np.zeros(1 << (bits - 3), np.uint8)
    size = 1 << (low - 3)
    for row in segments.toLocalIterator():
        out[row.segment * size:(row.segment + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return out


def holds_repeated(found: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Whether the filter ``found`` says that a hash may occur more than once."""
    repeated = np.ones(len(hashes), bool)
    for cells in _cells(hashes, bits):
        repeated &= (found[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return repeated


def possibly_repeated(digests: DataFrame) -> DataFrame:
    """Add ``repeated``: false only if no other row has the same ``hash``."""
    spark = digests.sparkSession
    rows = max(1, digests.count())
    bits = min(MAX_CELL_BITS, max(SEGMENT_BITS + 6, (CELLS_PER_ROW * rows - 1).bit_length()))
    shared = spark.sparkContext.broadcast(repeated_cells(digests.select("hash"), bits))

    @F.pandas_udf("boolean")
    def probe(hashes: pd.Series) -> pd.Series:
        return pd.Series(holds_repeated(shared.value, hashes.to_numpy(), bits))

    return digests.withColumn("repeated", probe("hash"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are identical without their ASCII white space;
    null counts as empty. Of equal texts the one with the most code points
    stays, then the one with the smallest id; a null id only stays if its
    group has no other. Rows that repeat an id count as members of their own,
    and all of them carry ``kept`` if that id stays. An empty table gives no
    rows; further columns are not looked at.
    """
    rows = written(possibly_repeated(written(text_digests(docs, id_col, text_col))))
    alone = rows.where("not repeated").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    shared = rows.where("repeated").select("doc_id", "n_chars", "digest")
    groups = written(
        shared.groupBy("digest")
        .agg(F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("best"), F.count("*").alias("group_size"))
        .select("digest", (-F.col("best.order")).alias("keep_id"), "group_size")
    )
    grouped = shared.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    return alone.union(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that ``duplicate_groups`` keeps.

    Rows are told apart by id and text together, so a row whose id is null or
    repeated only goes if its own text stays elsewhere.
    """
    rows = written(possibly_repeated(written(text_digests(docs)))).where("repeated")
    groups = written(
        rows.groupBy("digest")
        .agg(F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"), "text_hash")).alias("best"), F.count("*").alias("group_size")).where("group_size > 1")
    )
    stays = F.col("doc_id").eqNullSafe(-F.col("best.order")) & (F.col("text_hash") == F.col("best.text_hash"))
    repeated = written(rows.join(groups, "digest").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), stays.alias("_stays")).distinct())
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash"))
    alone = docs.join(repeated, same, "left_anti")
    firsts = docs.join(repeated.where("_stays"), same, "left_semi")
    return alone.unionByName(firsts.withColumn("_text", F.coalesce("text", F.lit(""))).dropDuplicates(["doc_id", "_text"]).drop("_text"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups of the ``documents`` table."""
    return duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
