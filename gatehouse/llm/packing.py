"""Packs tokenised documents into as few training sequences as possible.

The plan needs only how many pieces there are of each length, a table of at
most one row per length, whatever the size of the corpus. It groups large
pieces of similar length into groups of equal size and treats each as long as
the longest of its group, so that few sizes remain to be combined; it then
puts the actual pieces in their places and fills the gaps with small pieces,
each where it fits best. Equal sequences are planned together as one run.
Spark numbers the pieces of each length and joins them with the plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.bpe import RANKS_FILE, read_ranks
from gatehouse.llm.pretokens import SPLIT
from gatehouse.llm.storage import written

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2
SPECIAL_TOKEN = "<|endoftext|>"  # its id follows those of the vocabulary
GROUPS = 1024

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


class Slot(NamedTuple):
    """Pieces ``first`` to ``first + count - 1`` of a length go to as many sequences in a row, all at one offset."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def _groups(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths with counts, longest first, cut into groups with the same number of pieces."""
    size, out, room = -(-sum(counts.values()) // groups), [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append([])
                room = size
            n = min(left, room)
            out[-1].append([length, n])
            left, room = left - n, room - n
    return out


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> list[int]:
    """The best filled sequence that holds a piece of group ``first`` and at most two others."""
    best, chosen = sizes[first], [first]
    for i in range(first, len(sizes)):
        if left[i] <= (i == first) or (two := sizes[first] + sizes[i]) > capacity:
            continue
        if two > best:
            best, chosen = two, [first, i]
        for j in range(i, len(sizes)):
            if left[j] > (j == first) + (j == i) and two + sizes[j] <= capacity:
                if two + sizes[j] > best:
                    best, chosen = two + sizes[j], [first, i, j]
                break  # the sizes fall, so no later one fills more
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH, groups: int = GROUPS) -> list[Slot]:
    """Places for ``counts[length]`` pieces of every length up to ``capacity``."""
    slots, taken, sequences = [], defaultdict(int), 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of sequences (first, count)
    free: list[int] = []

    def leave(gap: int, first: int, count: int) -> None:
        if gap and not gaps[gap]:
            insort(free, gap)
        if gap:
            gaps[gap].append((first, count))

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        slots.append(Slot(length, taken[length], count, sequence, offset))
        taken[length] += count

    large = _groups({n: c for n, c in counts.items() if 4 * n > capacity and c}, groups)
    sizes, left = [g[0][0] for g in large], [sum(c for _, c in g) for g in large]
    for g in range(len(large)):
        while left[g]:
            chosen = _fullest(sizes, left, g, capacity)
            times = min(left[i] // chosen.count(i) for i in chosen)
            for i in chosen:
                left[i] -= times
            while times:  # the actual pieces, as many at a time as have equal lengths
                run = min(times, *(large[i][0][1] // chosen.count(i) or 1 for i in chosen))
                offset = 0
                for i in chosen:
                    length = large[i][0][0]
                    put(length, run, sequences, offset)
                    large[i][0][1] -= run
                    if not large[i][0][1]:
                        large[i].pop(0)
                    offset += length
                leave(capacity - offset, sequences, run)
                sequences, times = sequences + run, times - run

    for length in sorted((n for n, c in counts.items() if 4 * n <= capacity and c), reverse=True):
        todo = counts[length]
        while todo:
            at = bisect_left(free, length)
            if at == len(free):
                new = -(-todo // (capacity // length))
                leave(capacity, sequences, new)
                sequences += new
                continue
            gap = free[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                free.pop(at)
            n = min(count, todo)
            put(length, n, first, capacity - gap)
            leave(gap - length, first, n)
            if count > n:
                leave(gap, first + n, count - n)
            todo -= n
    return slots


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document; ``place`` numbers those of a length within their task."""
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks_path))  # the vocabulary

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {t: i for i, t in enumerate(tokens.value)}
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={SPECIAL_TOKEN: len(ranks)})
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encoding.encode(text, allowed_special="all"), end_id], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end].tobytes()), task, seen[length]))
                    seen[length] += 1
                    start = end
            names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names) if rows else pa.RecordBatch.from_pylist([], pa.schema(zip(names, kinds)))

    return docs.mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_LENGTH, end_id: int = END_OF_TEXT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its tokens and ``end_id``; a null or empty text is just
    that. Only documents longer than ``capacity`` are cut, into full pieces
    after a first one that may be shorter. Pieces lie in their sequence one
    after the other from offset 0. The string ``<|endoftext|>`` in a text is one
    special token. Repeated rows are packed each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = written(cut_documents(texts, ranks_path, capacity, end_id))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_task = written(by_task.withColumn("before", before))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row per length
    slots = spark.createDataFrame(plan_sequences(counts, capacity), "length long, first long, count long, sequence long, offset long")
    numbered = pieces.join(F.broadcast(by_task.select("length", "task", "before")) if by_task.count() < 100_000 else by_task, ["length", "task"])
    numbered = numbered.withColumn("number", F.col("before") + F.col("place"))
    placed = numbered.join(F.broadcast(slots), "length").where("number >= first and number < first + count")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ``documents`` table in sequences of 1024 tokens; the vocabulary's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
