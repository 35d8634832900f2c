"""Which documents each of several filters removes, for every order of applying them.

Every filter keeps a sorted list of the documents that fail it, per part of
the corpus and range of ids. What a filter removes after others is its list
without the union of theirs. Ranges share no document, so the sizes found in
them add up to those of the whole part.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.hot_keys import join_groups
from gatehouse.llm.storage import written

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = re.compile(rb"[#$%&*|]")


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids that ``others`` lacks; both are sorted, so each search goes on from where the last one ended."""
    if not len(ids) or not len(others):
        return ids
    at = np.searchsorted(others, ids)
    return ids[others[np.minimum(at, len(others) - 1)] != ids]


def unions(lists: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The sorted union of every set of lists; bit ``i`` of its number says that list ``i`` is in the set."""
    out = [np.empty(0, np.int64)]
    for members in range(1, 1 << len(lists)):
        last = members.bit_length() - 1
        held = out[members ^ (1 << last)]
        new = without(lists[last], held)
        out.append(np.insert(held, np.searchsorted(held, new), new))
    return out


def interactions(rows: DataFrame, part: str, order: str, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What every filter does after every set of others.

    ``filters`` and ``marks`` name boolean columns: whether a document fails a
    filter, and properties to count among those removed. One row per part,
    set of filters ``before`` (bit ``i`` for filter ``i``) and other filter
    ``nth``: documents ``kept`` by all of them, ``removed`` by the last one
    only, and ``<mark>_lost`` among these. A null part is one of its own, null
    flags count as false, and repeated rows or ids as documents of their own.
    An empty table gives no rows.
    """
    sets = [(before, nth) for before in range(1 << len(filters)) for nth in range(len(filters)) if not before >> nth & 1]
    counts = ["kept", "removed", *(f"{m}_lost" for m in marks)]

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # a range of ids of one part, or the ends and beginnings of some
            part_runs = batch.column("part").dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            flags = [np.asarray(c.to_numpy(zero_copy_only=False), bool) for c in batch.columns[1:]]
            edges = [0, *(np.flatnonzero(np.diff(part_runs)) + 1), len(part_runs)]
            for start, end in zip(edges, edges[1:]):
                lists = [np.flatnonzero(f[start:end]) for f in flags]
                failing, marked = lists[:len(filters)], lists[len(filters):]
                union, out = unions(failing), []
                for before, nth in sets:
                    removed = without(failing[nth], union[before])
                    lost = [len(removed) - len(without(removed, m)) for m in marked]
                    out.append((before, nth, end - start - len(union[before]) - len(removed), len(removed), *lost))
                columns = [pa.array(c, pa.int64()) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays([batch.column("part")[start:start + 1].take(pa.array([0] * len(out))), *columns], ["part", "before", "nth", *counts])

    flagged = rows.select(F.col(part).cast("string").alias("part"), F.col(order).alias("nth"), *[F.coalesce(c, F.lit(False)).alias(f"f{i}") for i, c in enumerate([*filters, *marks])])
    ranges = flagged.repartitionByRange("part", "nth").sortWithinPartitions("part", "nth").drop("nth")
    found = ranges.mapInArrow(sizes, ", ".join(["part string", *(f"{c} long" for c in ("before", "nth", *counts))]))
    return found.groupBy("part", "before", "nth").agg(*[F.sum(c).alias(c) for c in counts])


def audit_orders(sizes: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of all filters and step, from the result of ``interactions``.

    Besides its columns: ``redundant`` (failing the step's filter, but removed
    earlier), ``unique_fails`` (failing no other) and ``shapley`` (removed by
    it, summed over all orders).
    """
    n, every = len(filters), (1 << len(filters)) - 1
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, nth in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, before, nth))
            before |= 1 << nth
    orders = F.broadcast(sizes.sparkSession.createDataFrame(steps, "filter_order string, step int, before long, nth long"))
    same = Window.partitionBy("part", "nth")
    ways = F.element_at(F.array(*[F.lit(math.factorial(k) * math.factorial(n - 1 - k)) for k in range(n)]), F.bit_count("before") + 1)
    totals = sizes.select(
        "*",
        (F.max(F.when(F.col("before") == 0, F.col("removed"))).over(same) - F.col("removed")).alias("redundant"),
        F.max(F.when(F.bit_count("before") == n - 1, F.col("removed"))).over(same).alias("unique_fails"),
        F.sum(F.col("removed") * ways).over(same).cast("long").alias("shapley"),
    )
    return totals.join(orders, ["before", "nth"]).drop("before", "nth")


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "part", "A", "B", "C", "D", "digest"]
    for batch in batches:
        rows = []
        for text, n_chars in zip(batch.column("text").to_pylist(), batch.column("n_chars").to_pylist()):
            words = text.split()  # of bytes: at ASCII white space
            capitals = len(text) - len(text.translate(None, CAPITALS))
            rows.append((
                len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * n_chars,
                SYMBOLS.search(text) is not None, hashlib.sha256(text).digest(),
            ))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.bool_()] * 4, pa.binary()])] or [pa.array([], t) for t in [*[pa.bool_()] * 4, pa.binary()]]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), *columns], names)


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Five filters on every document, and its labels: ``doc_id, part, A, B, C, D, E, good, toxic``.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % of
    the characters are capitals A to Z. D: holds one of ``#$%&*|``. E: a
    document with a smaller id has the same text. A null text counts as
    empty, and a null source as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.length(text).alias("n_chars"), text.cast("binary").alias("text"))
    rows = written(texts.mapInArrow(_judge, "doc_id long, part string, A boolean, B boolean, C boolean, D boolean, digest binary"))
    firsts = written(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = join_groups(rows, firsts, "digest").withColumn("E", F.col("doc_id") > F.col("first_id"))
    return judged.join(marks, "doc_id", "left").drop("digest", "first_id", "group_size")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters of ``judged_documents`` in every order, per source of the ``documents`` table."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    rows = written(judged_documents(docs, labels))
    return audit_orders(written(interactions(rows, "part", "doc_id", "ABCDE", ["good", "toxic"])), "ABCDE")
