"""JSON files read strictly, in pieces, with every number as it was written.

A file arrives as lines. Blocks of lines are cut into the elements of the
array that the file holds, each block by itself: how far the brackets are open
where a block starts follows from the changes that the blocks before it make,
and a valid string never spans lines. Elements that lie across blocks are put
together again before they are parsed. So no task needs a whole file, and a
file that isn't valid is noticed as a whole.

JSON Lines files have one element per line and take the same way.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from gatehouse.plans.warehouse import written

JSON, JSON_LINES = "json", "jsonl"
BLOCK_LINES = 4096
PAGES_AT_ONCE = 100

# A whole JSON string; the possessive quantifiers need no more stack for a long one than for a short one.
STRING = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"'
TOKEN = re.compile(r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{},"]')
WHITE_SPACE = re.compile(r"[ \t\r\n]+")
ARRAY = "[]"  # all that may stand outside the elements

NOT_AN_ARRAY = "not one complete JSON array"
NOT_OBJECTS = "has elements that are not valid JSON objects"
NO_TEXT = "has no text"


class Number(str):
    """A number's text."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse(text: str):
    """The JSON value in ``text``, with numbers as their text; ``ValueError`` if there isn't exactly one valid value."""
    try:
        return json.loads(text, parse_float=Number, parse_int=Number, parse_constant=_refuse)
    except RecursionError as deep:
        raise ValueError("nested too deeply") from deep


def to_text(value) -> str | None:
    """A string as it is, a number as it was written, null as None, and anything else as JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return value if value.isascii() else value.encode("utf-8", "replace").decode()
    return as_json(value)


def as_json(value) -> str:
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{as_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(as_json, value)) + "]"
    return json.dumps(value)


def object_reader(columns: tuple[str, ...]) -> Callable[[Column], Column]:
    """Reads JSON objects as the texts of ``columns``; null for text that isn't exactly one valid object."""

    def read(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            try:
                value = parse(text or "")
            except ValueError:
                value = None
            out.append([to_text(value.get(c)) for c in columns] if isinstance(value, dict) else None)
        return pa.array(out, pa.list_(pa.string()))

    return F.arrow_udf(read, ArrayType(StringType()))


def read_pages(texts: pa.Array, columns: tuple[str, ...]) -> pa.Array:
    """The ``records`` of JSON pages as the texts of ``columns``; null for a page without a list of them.

    Values take far more memory as Python objects than in Arrow, so only few pages are objects at a time.
    """

    def read(text: str | None) -> list[list[str | None]] | None:
        try:
            value = parse(text or "")
        except ValueError:
            return None
        records = value.get("records") if isinstance(value, dict) else None
        if not isinstance(records, list):
            return None
        return [[to_text(r.get(c)) if isinstance(r, dict) else None for c in columns] for r in records]

    kind = pa.list_(pa.list_(pa.string()))
    parts = [pa.array([read(t.as_py()) for t in texts[at:at + PAGES_AT_ONCE]], kind) for at in range(0, len(texts), PAGES_AT_ONCE)]
    return pa.concat_arrays([pa.array([], kind), *parts])


def page_reader(columns: tuple[str, ...]) -> Callable[[Column], Column]:
    """``read_pages`` for a column of pages."""

    def read(texts: pa.Array) -> pa.Array:
        return read_pages(texts, columns)

    return F.arrow_udf(read, ArrayType(ArrayType(StringType())))


def cut_elements(text: str, depth: int) -> tuple[list[str], str]:
    """The parts of a block between the commas of the array, and what stands outside the array.

    ``depth`` tells how many brackets are open where the block starts. The
    first part belongs to the element that the block before left open.
    """
    parts: list[list[str]] = [[]]
    outside, start = [], 0
    for token in TOKEN.finditer(text):
        mark = token[0]
        if mark in ("[", "{"):
            if depth == 0:
                outside.append(text[start:token.end()])
                start = token.end()
            depth += 1
        elif mark in ("]", "}"):
            depth -= 1
            if depth == 0:
                parts[-1].append(text[start:token.start()])
                start = token.start()
        elif mark == "," and depth == 1:
            parts[-1].append(text[start:token.start()])
            parts.append([])
            start = token.end()
        elif mark == '"':  # without an end
            outside.append(mark)
        elif "\n" in mark:
            outside.append('"')
    (parts[-1] if depth > 0 else outside).append(text[start:])
    return ["".join(p) for p in parts], WHITE_SPACE.sub("", "".join(outside))[:len(ARRAY) + 1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, file_format, block, depth, text in ((v.as_py() for v in row) for row in zip(*batch.columns)):  # one text at a time
            # A line of JSON Lines starts an element of its own, so the first part, of the block before, is empty.
            parts, outside = cut_elements(text, depth) if file_format == JSON else (["", *text.split("\n")], "")
            n = len(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file_id] * n, pa.int64()), pa.array([block] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array(parts, pa.string()),
                 pa.array([outside, *[None] * (n - 1)], pa.string())],
                ["file_id", "block", "part", "text", "outside"],
            )


def _before(amount: Column) -> Column:
    """The sum of ``amount`` over the blocks of the file before this one."""
    return F.coalesce(F.sum(amount).over(Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def read_elements(lines: DataFrame, columns: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """The elements of JSON files, and what is wrong with the files.

    ``lines``: ``file_id, file_format, row_idx, line``, numbered from 0 in each
    file and without line ends. Returns ``file_id, row_idx, values`` (the texts
    of ``columns``) for the files that are valid throughout, and ``file_id,
    reason`` for all that have lines, with a null reason for valid ones.
    """
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row_idx", "line"))), lambda x: x["line"]), "\n")
    filled = lines.where(F.trim(F.translate("line", "\t\r", "  ")) != "").withColumn("block", F.floor(F.col("row_idx") / BLOCK_LINES).cast("long"))
    blocks = filled.groupBy("file_id", "file_format", "block").agg(text.alias("text"))
    # Brackets are counted line by line, which needs no text to be shuffled again.
    bare = F.when(F.col("line").contains('"'), F.regexp_replace("line", STRING, "")).otherwise(F.col("line"))
    opened = F.regexp_count("bare", F.lit(r"[\[{]")) - F.regexp_count("bare", F.lit(r"[\]}]"))
    changes = filled.select("file_id", "block", "file_format", bare.alias("bare")).groupBy("file_id", "block").agg(
        F.sum(F.when((F.col("file_format") == JSON) & F.col("bare").rlike(r"[\[\]{}]"), opened).otherwise(0)).alias("change")
    )
    starts = changes.select("file_id", "block", _before(F.col("change")).cast("long").alias("depth"))
    cut = written(blocks.join(starts, ["file_id", "block"]).select("file_id", "file_format", "block", "depth", "text").mapInArrow(
        _cut, "file_id long, block long, part long, text string, outside string"
    ))

    numbers = cut.groupBy("file_id", "block").agg(F.max("part").alias("n")).select("file_id", "block", _before(F.col("n")).alias("first"))
    numbered = cut.join(numbers, ["file_id", "block"]).select("file_id", (F.col("first") + F.col("part")).alias("nth"), "block", "text")
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "text"))), lambda x: x["text"]), "\n")
    elements = numbered.groupBy("file_id", "nth").agg(whole.alias("text")).withColumn("blank", F.trim(F.translate("text", "\t\r\n", "   ")) == "")
    elements = written(elements.select("file_id", "nth", "blank", F.when(~F.col("blank"), object_reader(columns)("text")).alias("values")))

    formats = lines.select("file_id", "file_format").distinct()
    found = elements.groupBy("file_id").agg(
        F.count("*").alias("n"), F.count_if("blank").alias("n_blank"), F.count_if(~F.col("blank") & F.col("values").isNull()).alias("n_bad")
    )
    edges = cut.where("outside <> ''").groupBy("file_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "outside"))), lambda x: x["outside"]), "").alias("outside")
    )
    lines_file = F.col("file_format") == JSON_LINES
    empty_array = (F.col("n") == 1) & (F.col("n_blank") == 1)
    reason = (
        F.when(F.col("n").isNull(), NO_TEXT)
        .when(~lines_file & (F.coalesce("outside", F.lit("")) != ARRAY), NOT_AN_ARRAY)
        .when((F.col("n_bad") > 0) | (~lines_file & (F.col("n_blank") > 0) & ~empty_array), NOT_OBJECTS)
    )
    files = formats.join(found, "file_id", "left").join(edges, "file_id", "left").select("file_id", "file_format", reason.alias("reason"))
    # Part 0 of a JSON Lines file is always empty, so its elements count from 1.
    row_idx = F.col("nth") - F.when(lines_file, 1).otherwise(0)
    good = elements.where("values is not null").join(files.where("reason is null").select("file_id", "file_format"), "file_id")
    return good.select("file_id", row_idx.cast("long").alias("row_idx"), "values"), files.select("file_id", "reason")
