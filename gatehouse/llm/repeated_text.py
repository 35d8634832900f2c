"""Removes passages that occur more than once anywhere in a corpus, by merged Burrows-Wheeler transforms.

Every window of 200 bytes is filed under the smallest hash of the 128-byte
strings in it. Equal windows have equal keys, so only stretches whose key
occurs at least twice are looked at, and each set of keys on its own; where too
many stretches share a key, they are first parted by longer strings. There the
stretches are cut into shards, the suffixes of every shard are sorted, and the
shards' transforms are merged: each round of refinement interleaves all shards
by more characters, without comparing suffixes again, and lets go of those that
have no equal left. The transforms' letters stand for eight characters at first
and for twice as many after each widening, so few rounds are needed. The
suffixes that remain after 200 characters are the repeated windows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.exact_dedup import CELLS_PER_ROW, MAX_CELL_BITS, SEGMENT_BITS, holds_repeated, repeated_cells
from gatehouse.llm.storage import written

WINDOW = 200
ANCHOR_STEPS = 7  # anchors have 2**7 bytes
SHARD_BYTES = 250_000
BUCKET_BYTES = 500_000
ROWS_AT_ONCE = 200
FACTOR = np.uint64(0x9E3779B97F4A7C15)
Keys = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def window_keys(text: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The anchor hashes of ``text``, an array of bytes, and the smallest of them in every window."""
    if len(text) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    h = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * FACTOR  # eight bytes from every place
    h ^= h >> np.uint64(32)
    for step in range(3, ANCHOR_STEPS):
        h = h[:-(1 << step)] * (FACTOR ^ np.uint64(2 << step)) + h[1 << step:]
    h = (h ^ (h >> np.uint64(32))) * FACTOR
    anchors, width, every = window - (1 << ANCHOR_STEPS) + 1, 1, h
    while 2 * width <= anchors:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    return every, np.minimum(h[:len(text) - window + 1], h[anchors - width:])


def _stretches(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: the keys, first windows and ends."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[starts].view(np.int64), starts, np.r_[starts[1:], len(keys)][:len(starts)]


def long_window_keys(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``window_keys``, but with anchors of one byte less than a window, so windows with one key hardly differ."""
    halves, _ = window_keys(text)
    if not len(halves):
        return halves, halves
    apart = WINDOW - 1 - (1 << ANCHOR_STEPS)
    every = halves[:-apart] * FACTOR + halves[apart:]
    every = (every ^ (every >> np.uint64(32))) * FACTOR
    return every, np.minimum(every[:-1], every[1:])


def _anchors(text: bytes, keys_of: Keys) -> np.ndarray:
    """The key of every stretch, twice if its anchor occurs again: a text may repeat itself within a stretch."""
    every, smallest = keys_of(np.frombuffer(text, np.uint8))
    keys, _, _ = _stretches(smallest)
    every = np.sort(every)
    again = every[1:][every[1:] == every[:-1]]
    return np.r_[keys, keys[np.isin(keys, again.view(np.int64))]] if len(again) else keys


def _ordered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, none negative, and for each place in it whether a new key starts there."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits < 64:  # a plain sort of keys with their places is several times faster
        keys = np.sort(keys.astype(np.int64) << bits | np.arange(len(keys)))
        order, keys = keys & ((1 << bits) - 1), keys >> bits
    else:
        order = np.argsort(keys)
        keys = keys[order]
    return order, np.r_[True, keys[1:] != keys[:-1]][:len(keys)]


def sorted_suffixes(codes: np.ndarray, length: int) -> np.ndarray:
    """The suffixes of ``codes`` in order of their first ``length`` characters or more, by doubling the compared length."""
    n, padded = len(codes), np.r_[codes, np.zeros(8, np.uint8)]
    key = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n].copy().view(">u8").ravel().astype(np.uint64)
    step = 8
    while True:
        order, fresh = _ordered(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh)
        if step >= length or rank[order[-1]] == n:
            return order
        key = rank * (n + 1)
        key[:-step] += rank[step:]
        step *= 2


def _widened(transform: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The transform with letters of twice as many characters, and the links that go with it."""
    before = transform[link]
    whole = (before > 0) & (transform > 0)
    order, fresh = _ordered(before * (transform.max(initial=0) + 1) + transform)
    wide = np.empty(len(order), np.int64)
    wide[order] = np.cumsum(fresh)
    return wide * whole, link[link]


def repeated_windows(stretches: list[bytes], window: int = WINDOW, shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each stretch, the offsets whose ``window`` bytes start anywhere else in the stretches too."""
    shards, size = [[]], 0
    for i, s in enumerate(stretches):
        if size > shard_bytes:
            shards.append([])
            size = 0
        shards[-1].append(i)
        size += len(s) + 1
    step = math.gcd(window, 8)
    transforms, links, places = [], [], []
    base = 0
    for members in shards:
        # UTF-8 has no bytes above 0xF4, so adding one leaves 0 for the terminators.
        codes = np.concatenate([np.r_[np.frombuffer(stretches[i], np.uint8) + np.uint8(1), np.uint8(0)] for i in members]) if members else np.empty(0, np.uint8)
        order = sorted_suffixes(codes, window)
        row_of = np.empty(len(codes), np.int64)
        row_of[order] = np.arange(len(codes))
        # The transform has the ``step`` characters before each suffix as one letter; 0 stands for any with a terminator.
        letter, whole = np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
        for back in range(1, step + 1):
            before = codes[order - back]
            letter |= before.astype(np.uint64) << np.uint64(8 * (step - back))
            whole &= before > 0
        transforms.append(np.where(whole, letter, np.uint64(0)))
        links.append(row_of[order - step] + base)
        places.append(order + base)
        base += len(codes)
    _, transform = np.unique(np.concatenate([*transforms, np.zeros(1, np.uint64)]), return_inverse=True)
    transform, link, place = transform[:-1], np.concatenate(links), np.concatenate(places)

    # Round n holds, interleaved in order, the suffixes whose first n letters occur twice. A suffix that differs from
    # its neighbours by then leaves with all that lie before it, as their common prefixes are no longer than n.
    row, block = np.arange(len(link)), np.zeros(len(link), np.int64)
    for power in range((window // step).bit_length()):
        if power:
            transform, link = _widened(transform, link)
        if not window // step >> power & 1:
            continue
        letter = transform[row]
        row, letter, block = (x[letter > 0] for x in (row, letter, block))
        if not len(row):
            break
        order, fresh = _ordered(letter * (block[-1] + 1) + block)
        shared = ~(fresh & np.r_[fresh[1:], True])
        row = link[row[order[shared]]]
        block = np.cumsum(fresh[shared])
    found = np.sort(place[row])
    starts = np.cumsum([0] + [len(s) + 1 for s in stretches])
    cuts = np.searchsorted(found, starts)
    return [found[a:b] - s for a, b, s in zip(cuts, cuts[1:], starts)]


def _runs(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    breaks = np.flatnonzero(np.diff(offsets) > 1)
    return offsets[np.r_[0, breaks + 1]], offsets[np.r_[breaks, len(offsets) - 1]]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in pieces of few texts, so that a worker never holds copies of a whole batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _filter_bits(rows: int) -> int:
    return min(MAX_CELL_BITS, max(SEGMENT_BITS + 6, (CELLS_PER_ROW * max(1, rows) - 1).bit_length()))


def _may_be_in(rows: DataFrame) -> Callable[[Column], Column]:
    """A test for values of ``rows(row)``: true for all of them, and seldom for others, which then don't need a join."""
    hashes = rows.select(F.xxhash64("row").alias("hash"))
    bits = _filter_bits(rows.count())
    cells = rows.sparkSession.sparkContext.broadcast(repeated_cells(hashes.union(hashes), bits))

    @F.pandas_udf("boolean")
    def probe(found: pd.Series) -> pd.Series:
        return pd.Series(holds_repeated(cells.value, found.to_numpy(), bits))

    return lambda row: probe(F.xxhash64(row))


def _joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ``runs`` of windows, with those that touch made one."""
    for batch in batches:
        digests, firsts, lasts = [], [], []
        for digest, runs in zip(batch.column("row").to_pylist(), batch.column("runs").to_pylist()):
            for i, run in enumerate(runs):
                if i and run["first"] <= lasts[-1] + 1:
                    lasts[-1] = max(lasts[-1], run["last"])
                else:
                    digests.append(digest)
                    firsts.append(run["first"])
                    lasts.append(run["last"])
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())], ["digest", "first", "last"])


def _repeats(texts: DataFrame, keys_of: Keys = window_keys, anchors: int = WINDOW - (1 << ANCHOR_STEPS) + 1) -> DataFrame:
    """``row, first, last``: the runs of windows of ``texts(row, text)`` that occur anywhere else too.

    ``keys_of`` gives the smallest of a window's ``anchors`` anchor hashes. The
    edge of a frequent passage has an anchor that very many different stretches
    share. Where those are more than one worker should compare, they are filed
    anew by ``long_window_keys``, which part them by what is around the anchor.
    """
    spark = texts.sparkSession

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = np.concatenate([_anchors(t, keys_of) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["hash"])

    # Among k random numbers in a row the smallest changes about every (k + 1) / 2 places.
    n_windows = texts.agg(F.sum(F.greatest(F.octet_length("text") - WINDOW + 1, F.lit(0)))).first()[0] or 0
    bits = _filter_bits(2 * n_windows // (anchors + 1))
    cells = spark.sparkContext.broadcast(repeated_cells(texts.select("text").mapInArrow(keys, "hash long"), bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            for row, t in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                found, starts, ends = _stretches(keys_of(np.frombuffer(t, np.uint8))[1])
                again = holds_repeated(cells.value, found, bits)
                starts, ends = starts[again], ends[again] + WINDOW - 1
                digests = [hashlib.md5(t[a:b]).digest() for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(starts), pa.binary()), pa.array(found[again]), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.binary())],
                    ["row", "key", "start", "end", "digest"],
                )

    parts = written(texts.select("row", "text").mapInArrow(cut, "row binary, key long, start int, end int, digest binary"))
    cells.unpersist()
    # Equal stretches are compared once; a stretch with a copy is repeated as a whole.
    distinct = written(
        parts.groupBy("key", "digest")
        .agg(F.min("row").alias("row"), F.min_by("start", "row").alias("start"), F.max(F.col("end") - F.col("start")).alias("length"), F.count("*").alias("copies"))
    )
    # A key whose stretches are all equal needs no comparison, so the bytes of the others only are looked up.
    settled = written(distinct.groupBy("key").agg(F.count("*").alias("n"), F.max("copies").alias("copies")).where("n = 1 and copies > 1").select("key"))
    compared = written(distinct.join(settled, "key", "left_anti").select("row", "key", "start", "length", "digest"))
    crowded = written(compared.groupBy("key").agg(F.sum("length").alias("size")).where(F.col("size") > BUCKET_BYTES)) if keys_of is window_keys else None
    any_crowded = crowded is not None and not crowded.isEmpty()
    buckets = (compared.agg(F.sum("length")).first()[0] or 0) // BUCKET_BYTES + 1
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets))
    if any_crowded:  # at most one key for every BUCKET_BYTES
        compared = compared.join(F.broadcast(crowded), "key", "left")
        bucket = F.when(F.col("size").isNull(), bucket).otherwise(-1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            for t, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w["bucket"] for w in wanted], pa.int64()), pa.array([w["digest"] for w in wanted], pa.binary()),
                     pa.array([t[w["start"]:w["start"] + w["length"]] for w in wanted], pa.binary())],
                    ["bucket", "digest", "part"],
                )

    wanted = compared.groupBy("row").agg(F.collect_list(F.struct(bucket.alias("bucket"), "start", "length", "digest")).alias("wanted"))
    holds_wanted = _may_be_in(compared.select("row").distinct())
    stretches = texts.select("row", "text").where(holds_wanted("row")).join(wanted, "row").select("text", "wanted").mapInArrow(look_up, "bucket long, digest binary, part binary")

    def merge(table: pa.Table) -> pa.Table:
        stretches, digests, firsts, lasts = table.column("part").to_pylist(), [], [], []
        for digest, offsets in zip(table.column("digest").to_pylist(), repeated_windows(stretches)):
            if len(offsets):
                a, b = _runs(offsets)
                digests += [digest] * len(a)
                firsts += a.tolist()
                lasts += b.tolist()
        return pa.table({"digest": pa.array(digests, pa.binary()), "first": pa.array(firsts, pa.int32()), "last": pa.array(lasts, pa.int32())})

    windows = distinct.where("copies > 1").select("digest", F.lit(0).alias("first"), (F.col("length") - WINDOW).alias("last"))
    if any_crowded:
        stretches = written(stretches)
        runs = _repeats(stretches.where("bucket = -1").select(F.col("digest").alias("row"), F.col("part").alias("text")), long_window_keys, 2)
        windows = windows.union(
            runs.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs")).mapInArrow(_joined_runs, "digest binary, first int, last int")
        )
        stretches = stretches.where("bucket >= 0")
    # A bucket takes long for its few bytes, so each gets a task of its own; joined by size they would be few long tasks.
    windows = written(windows.union(stretches.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(merge, "digest binary, first int, last int")))
    return parts.select("row", "start", "digest").join(windows, "digest").select(
        "row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    Texts are UTF-8 bytes. Every byte in a 200-byte string that also starts
    anywhere else, in the same text or another, is removed; all copies go.
    ``kept`` is what remains, as bytes. A null text is empty; shorter texts
    than 200 bytes lose nothing. Repeated rows are texts of their own, so they
    remove each other. An empty table gives no rows. ``docs`` is read several
    times, so it should be a table or a written result.
    """
    # Rows are told apart by id and text, which stay the same however the table is read. Rows equal in both lose the same.
    text, doc_id = F.coalesce(F.col(text_col), F.lit("")).cast("binary"), F.col(id_col).cast("long")
    row = F.unhex(F.md5(F.concat(F.coalesce(doc_id.cast("string"), F.lit("-")).cast("binary"), F.lit(b" "), text)))
    texts = docs.select(row.alias("row"), doc_id.alias("doc_id"), text.alias("text"))
    spans = written(_repeats(texts).groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("first", (F.col("last") + WINDOW).alias("end")))).alias("spans")
    ))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for doc_id, t, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                kept, at, n_spans = [], 0, 0
                for span in found or []:
                    if span["first"] > at or not n_spans:
                        kept.append(t[at:span["first"]])
                        n_spans += 1
                    at = max(at, span["end"])
                rest = b"".join([*kept, t[at:]])
                rows.append((doc_id, len(t), len(t) - len(rest), n_spans, hashlib.sha256(rest).hexdigest(), rest))
            kinds = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())]
            yield pa.RecordBatch.from_pylist([dict(zip((k for k, _ in kinds), r)) for r in rows], pa.schema(kinds))

    texts = texts.withColumn("repeats", _may_be_in(spans)("row"))
    whole = texts.where("not repeats").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return texts.where("repeats").join(spans, "row", "left").select("doc_id", "text", "spans").union(whole).mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages take from every text of the ``documents`` table."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
