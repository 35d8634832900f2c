"""Near duplicates of whole texts: banded MinHash, odd sketches, then the full shingle sets.

Every text becomes the set of its word shingles. MinHash samples of the set
are cut into bands, and texts that agree in a whole band are candidates. The
same samples are folded into an odd sketch, a bitmap in which each sample
flips one bit: the bits in which two sketches differ tell how many samples
differ, so most false candidates are dropped without their sets. A second odd
sketch folds the whole set. Its differing bits are never more than the
shingles in which two sets differ, so it drops no link, and for texts of a few
hundred words it tells 0.78 from 0.8. What remains is confirmed on the
full sets.

No group of candidates is expanded into its pairs. The members of a band
bucket are first compared with the bucket's hub, the member that agrees with
most other texts. Members that this leaves outside the hub's component are
compared with hubs of their own, round after round, which connects large
families without their pairs. Only what stays apart is then compared with the
rest of its bucket.

With 40 bands of 5 samples, a pair at a similarity of 0.8 shares no band with
a probability of 1.2e-7, and its sketches exceed the allowed difference with a
probability below 1e-6.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gatehouse.llm.components import connected
from gatehouse.llm.storage import written

BANDS, BAND_ROWS = 40, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
SET_SKETCH_WORDS = 32
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WORDS_HELD = 500_000
BLOCK = 4096
LEAST_GAIN = 50  # rounds go on while they link one in so many of the texts left apart

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>, set_sketch array<long>"

_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(0, 2**63, (SAMPLES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
ADDENDS = _random.integers(0, 2**63, (SAMPLES, 1), np.uint64)
WORD_FACTORS = _random.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    def __init__(self, words: int):
        self.words = words
        self.hashes: dict[bytes, int] = {}

    def __call__(self, text: bytes) -> np.ndarray:
        words = text.translate(LOWER).split()
        if len(self.hashes) > WORDS_HELD:
            self.hashes.clear()
        known = self.hashes
        for w in {w for w in words if w not in known}:
            known[w] = xxh3_64_intdigest(w)
        h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self.words, len(h))
        if not width:
            return h
        shingles = np.full(len(h) - width + 1, width, np.uint64)
        for i in range(width):
            shingles = _mixed(shingles * WORD_FACTORS[i % 64] + h[i:len(h) - width + 1 + i])
        return np.unique(shingles)


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set, block by block so that very long texts need no more memory."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        np.minimum(least, (shingles[at:at + BLOCK] * MULTIPLIERS + ADDENDS).min(axis=1), out=least)
    return least


def _odd_sketch(hashes: np.ndarray, words: int) -> np.ndarray:
    """A bitmap of ``words`` 64-bit words in which every hash flips one bit."""
    flips = np.bincount((hashes % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row the size and digest of its shingle set, one hash for each band, and both odd sketches."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        order = np.arange(SAMPLES, dtype=np.uint64)
        for batch in batches:
            sizes, keys, bands, sketches, set_sketches = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingler(text)
                sizes.append(len(shingles))
                keys.append(hashlib.sha256(shingles.tobytes()).digest()[:16])
                if not len(shingles):
                    bands.append([])
                    sketches.append([])
                    set_sketches.append([])
                    continue
                mixed = _mixed(_samples(shingles) + order)
                band = np.arange(BANDS, dtype=np.uint64)
                for column in mixed.reshape(BANDS, BAND_ROWS).T:
                    band = _mixed(band * WORD_FACTORS[0] + column)
                bands.append(band.view(np.int64))
                sketches.append(_odd_sketch(mixed, SKETCH_WORDS))
                set_sketches.append(_odd_sketch(shingles, SET_SKETCH_WORDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
                 pa.array(set_sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch", "set_sketch"],
            )

    return docs.mapInArrow(sign, SIGNATURE_SCHEMA)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, shingles)`` with the full set of every row."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            found = [shingler(t).view(np.int64) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(sets, "doc_id long, shingles array<long>")


def most_differing_bits(percent: int) -> int:
    """Differing sketch bits that a pair at the threshold exceeds with a probability below 1e-6.

    Of all samples a share of ``1 - percent / 100`` differs, give or take five
    standard deviations; each differing sample flips one bit in either sketch.
    """
    share = 1 - percent / 100
    differing = SAMPLES * share + 5 * math.sqrt(SAMPLES * share * (1 - share))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * differing / SKETCH_BITS)) + 10)


def may_link(percent: int) -> Column:
    """Whether the sketches and set sizes of ``a`` and ``b`` allow the similarity.

    Sets that share ``percent`` of their union differ in at most
    ``(100 - percent) / (100 + percent)`` of their summed sizes.
    """
    samples = sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    # Written out like the other, this sum makes a method that is too long for the JVM to compile.
    flips = F.zip_with("a_set_sketch", "b_set_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differing = F.aggregate(flips, F.lit(0), lambda total, n: total + n)
    return (samples <= most_differing_bits(percent)) & (
        (100 + percent) * differing <= (100 - percent) * (F.col("a_n_shingles") + F.col("b_n_shingles"))
    )


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the similarity."""
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", F.size("a_set").alias("n_a"), F.size("b_set").alias("n_b"), F.size(F.array_intersect("a_set", "b_set")).alias("common"))
    return both.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def other_hubs(outside: DataFrame, others: DataFrame, nth: int) -> DataFrame:
    """Each text of ``outside(bucket, a, a_label)`` with another hub for each of its buckets; every ``nth`` draws anew from ``others``."""
    draw = F.max_by(F.struct("b", "b_label"), F.xxhash64("b", "bucket", F.lit(nth))).alias("hub")
    return outside.join(others.groupBy("bucket").agg(draw), "bucket").where("a_label <> hub.b_label").select("a", F.col("hub.b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle is one shingle; a null text or one
    without words has none and is linked with nothing. Texts are linked if
    their sets share ``percent`` of their union, and ``component_id`` is the
    smallest id that links lead to. Rows that repeat an id are one document.
    A row with a null id is linked with nothing: it is kept and its component
    is null. An empty table gives no rows; further columns are not looked at.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    signed = written(signatures(texts, words))

    # One text for each distinct set goes on; its copies follow it at the end.
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    firsts = written(usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    distinct = usable.join(firsts.select(F.col("first_id").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")

    members = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(members.join(sizes, "bucket"))
    sketches = written(distinct.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "n_shingles", "sketch", "set_sketch"))
    weights = written(members.groupBy("doc_id").agg(F.sum("size").alias("weight")))
    hubs = written(
        members.join(weights, "doc_id").groupBy("bucket")
        .agg(F.max(F.struct("weight", "doc_id")).alias("hub"))
    )

    # Each text against the heaviest hub among its buckets.
    to_hub = (
        members.join(hubs, "bucket").groupBy(F.col("doc_id").alias("a")).agg(F.max("hub").alias("hub"))
        .select("a", F.col("hub.doc_id").alias("b")).where("a <> b")
    )
    close = may_link(percent)
    left, right = (
        sketches.select(F.col("doc_id").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in ("n_shingles", "sketch", "set_sketch"))) for x in "ab"
    )

    def set_table(pairs: DataFrame) -> DataFrame:
        ids = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        return written(shingle_sets(texts.join(ids, "doc_id", "left_semi"), words).dropDuplicates(["doc_id"]))

    def confirmed_pairs(candidates: DataFrame) -> DataFrame:
        pairs = written(candidates.join(left, "a").join(right, "b").where(close).select("a", "b"))
        return written(confirmed(pairs, set_table(pairs), percent))

    # Members that links don't connect with their bucket's hub are compared with another of them, in rounds. Each round
    # takes one pair for each text and bucket, and lets those that it connects leave the comparisons to come.
    links, nth = confirmed_pairs(to_hub), 0
    while True:
        labels = written(connected(links))
        labelled = (
            members.select("bucket", "doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("label"))
        )
        hub_labels = hubs.select("bucket", F.col("hub.doc_id").alias("doc_id")).join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        hub_labels = hub_labels.select("bucket", F.coalesce("component", "doc_id").alias("hub_label"))
        outside = written(labelled.join(hub_labels, "bucket").where("label <> hub_label").select("bucket", F.col("doc_id").alias("a"), F.col("label").alias("a_label")))
        others = labelled.join(outside.select("bucket").distinct(), "bucket", "left_semi").select("bucket", F.col("doc_id").alias("b"), F.col("label").alias("b_label"))
        new = confirmed_pairs(other_hubs(outside, others, nth))
        if new.select("a").distinct().count() * LEAST_GAIN <= outside.select("a").distinct().count():
            break
        links, nth = written(links.union(new)), nth + 1

    # What is left apart is compared with the rest of its buckets.
    last_pairs = written(
        outside.join(left, "a").join(others.join(right, "b"), "bucket")
        .where((F.col("a_label") != F.col("b_label")) & close)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    links = links.union(new).union(confirmed(last_pairs, set_table(last_pairs), percent))
    components = written(connected(written(links)))

    copied = firsts.join(components, firsts["first_id"] == components["node"], "left")
    copied = written(copied.where("copies > 1 or component is not null").select("set_key", F.coalesce("component", "first_id").alias("component")))
    return (
        signed.select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("set_key")).alias("set_key"))
        .join(copied, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``_key``: the id, or a new one above all ids for each further text of a repeated id."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_hash"))
    shared = written(texts.groupBy("_id").agg(F.min("_hash").alias("first"), F.max("_hash").alias("last")).where("first <> last"))
    if shared.isEmpty():
        return docs.withColumn("_key", F.col("doc_id").cast("long"))
    above = texts.agg(F.max("_id")).first()[0] + 1
    further = texts.join(shared, "_id").where("_hash <> first").select("_id", "_hash").distinct()
    further = written(further.withColumn("_new", F.monotonically_increasing_id() + above))
    keyed = docs.join(further, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    return keyed.withColumn("_key", F.coalesce("_new", F.col("doc_id").cast("long"))).drop("_id", "_hash", "_new")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id.

    Different texts under one id are documents of their own.
    """
    keyed = _with_keys(docs)
    dropped = written(near_duplicates(keyed, words, percent, "_key").where("not kept").select(F.col("doc_id").alias("_key")))
    return keyed.join(dropped, "_key", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by two-word shingles at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=2)
