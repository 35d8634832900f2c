"""A Merkle tree over a dataset, with a witness for every row.

Rows are leaves of the tree of their source, and the roots of these trees are
the leaves of one more tree. Each node is the digest of up to three
consecutive ones below it. A row's witness holds the siblings on its way to
the root, so that anyone can recompute the root from the row and its witness
alone.

Trees grow by appending. A leaf joins an open subtree and takes the siblings
already there as the first part of its witness; each sibling completed later
extends it. A task does this for one aligned block of leaves at a time. The
roots of the blocks are then appended in the same way, in blocks of their own,
until one root is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gatehouse.llm.storage import written

ARITY = 3
BLOCK_LEVELS = 8
BLOCK = ARITY**BLOCK_LEVELS
DIGEST_CHARS = 64

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def node_digest(parts: str) -> str:
    return hashlib.sha256(parts.encode()).hexdigest()


class Subtrees:
    """The open subtrees of a block: for each level, the nodes that wait for a sibling, with the leaves below them."""

    def __init__(self) -> None:
        self.waiting: list[list[tuple[str, range]]] = [[] for _ in range(BLOCK_LEVELS + 1)]

    def append(self, witnesses: list[str], level: int, digest: str, leaves: range) -> None:
        siblings = self.waiting[level]
        earlier = "".join(d for d, _ in siblings)
        if earlier:
            for leaf in leaves:
                witnesses[leaf] += earlier
        for _, others in siblings:
            for leaf in others:
                witnesses[leaf] += digest
        siblings.append((digest, leaves))
        if len(siblings) == ARITY:
            self.complete(witnesses, level)

    def complete(self, witnesses: list[str], level: int) -> None:
        nodes, self.waiting[level] = self.waiting[level], []
        self.append(witnesses, level + 1, node_digest("".join(d for d, _ in nodes)), range(nodes[0][1].start, nodes[-1][1].stop))

    def seal(self, witnesses: list[str], levels: int) -> str:
        """Complete what is open up to ``levels`` and take the root out."""
        for level in range(levels):
            if self.waiting[level]:
                self.complete(witnesses, level)
        return self.waiting[levels].pop()[0]


def levels_of(count: int) -> int:
    """How many levels a block has above its leaves in a tree of ``count`` leaves."""
    levels = 0
    while count > 1 and levels < BLOCK_LEVELS:
        count, levels = -(-count // ARITY), levels + 1
    return levels


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``siblings`` and, in a block's last row, ``top``; rows come block by block in order."""
    rows, witnesses, tops, subtrees = [], [], [], Subtrees()
    for batch in batches:
        rows.append(batch)
        ready = 0
        for place, count, digest in zip(*(batch.column(c).to_pylist() for c in ("place", "count", "digest"))):
            witnesses.append("")
            subtrees.append(witnesses, 0, digest, range(len(witnesses) - 1, len(witnesses)))
            last = place == count - 1 or place % BLOCK == BLOCK - 1
            tops.append(subtrees.seal(witnesses, levels_of(count)) if last else None)
            ready = len(witnesses) if last else ready
        if ready:
            table = pa.Table.from_batches(rows)
            done = table[:ready].append_column("siblings", pa.array(witnesses[:ready], pa.string())).append_column("top", pa.array(tops[:ready], pa.string()))
            yield from done.to_batches()
            rows, witnesses, tops = table[ready:].to_batches(), witnesses[ready:], tops[ready:]
            subtrees.waiting = [[(d, range(r.start - ready, r.stop - ready)) for d, r in nodes] for nodes in subtrees.waiting]


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's ``place`` in its ``tree`` by ``order``, and the tree's ``count``; the largest tree may span any number of tasks."""
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = written(dealt.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")))
    runs = dealt.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("count"))
    return dealt.join(runs, ["tree", "task"]).select(*nodes.columns, (F.col("at") + F.col("shift")).alias("place"), "count")


def grown(nodes: DataFrame) -> DataFrame:
    """Placed nodes with their ``siblings`` inside their ``block``."""
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK).cast("long"))
    schema = ", ".join(f"{c} {t}" for c, t in [*nodes.dtypes, ("siblings", "string"), ("top", "string")])
    return written(nodes.repartition("tree", "block").sortWithinPartitions("tree", "place").mapInArrow(_grow, schema))


def block_witnesses(nodes: DataFrame) -> DataFrame:
    """``tree, block, above, tree_root`` for the blocks of grown nodes; ``above`` holds the siblings from a block's top to the root."""
    size = F.ceil(F.col("count") / BLOCK).cast("long")
    tops = nodes.where("top is not null").select("tree", F.col("block").alias("place"), size.alias("count"), F.col("top").alias("digest"))
    if tops.where("count > 1").isEmpty():
        return tops.select("tree", F.col("place").alias("block"), F.lit("").alias("above"), F.col("digest").alias("tree_root"))
    higher = grown(tops)
    return higher.join(block_witnesses(higher), ["tree", "block"]).select(
        "tree", F.col("place").alias("block"), F.concat("siblings", "above").alias("above"), "tree_root"
    )


def row_digest(values: list[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(rows: DataFrame, order: str, tree: str, leaf: str) -> DataFrame:
    """Adds ``subroot, root`` and the witness ``place, count, siblings, tree_place, trees, tree_siblings`` to every row.

    ``leaf`` names the column with the rows' digests, ``tree`` the one whose
    values have a tree each (null is a value, and the first), and ``order`` the
    one that orders the leaves; equal ones are ordered by digest, null comes
    first. Repeated rows are leaves of their own, and a null digest counts as
    that of nothing. A tree of one leaf is that leaf. An empty table gives no rows. Other columns stay, but for those with
    the names that are added.
    """
    own = [f"_{i}" for i in range(len(rows.columns))]  # names that clash with none of ours
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("-"))
    nodes = rows.select(key.alias("tree"), F.coalesce(leaf, F.sha2(F.lit(""), 256)).alias("digest"), F.col(order).alias("nth"), *[F.col(f"`{c}`").alias(o) for c, o in zip(rows.columns, own)])
    leaves = grown(placed(written(nodes), ["nth", "digest"]))
    blocks = written(block_witnesses(leaves))
    roots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree_root").alias("digest"), F.col("tree").alias("name"))
    trees = grown(placed(roots, ["name"]))
    above = trees.join(block_witnesses(trees), ["tree", "block"]).select(
        F.col("name").alias("tree"), F.col("place").alias("tree_place"), F.col("count").alias("trees"),
        F.concat("siblings", "above").alias("tree_siblings"), F.col("tree_root").alias("root"),
    )
    found = leaves.join(blocks.join(above, "tree"), ["tree", "block"])
    added = {"subroot": "tree_root", "root": "root", "place": "place", "count": "count", "siblings": F.concat("siblings", "above"),
             "tree_place": "tree_place", "trees": "trees", "tree_siblings": "tree_siblings"}
    return found.select(
        *[F.col(o).alias(c) for c, o in zip(rows.columns, own) if c not in added],
        *[(F.col(v) if isinstance(v, str) else v).alias(name) for name, v in added.items()],
    )


def fold(digest: str, place: int, count: int, siblings: str) -> str:
    """The root that ``digest`` and its witness lead to."""
    while count > 1:
        first = place - place % ARITY
        before, size = (place - first) * DIGEST_CHARS, (min(ARITY, count - first) - 1) * DIGEST_CHARS
        digest = node_digest(siblings[:before] + digest + siblings[before:size])
        siblings, place, count = siblings[size:], place // ARITY, -(-count // ARITY)
    return digest


@F.arrow_udf(StringType())
def folded_root(leaf: pa.Array, place: pa.Array, count: pa.Array, siblings: pa.Array, tree_place: pa.Array, trees: pa.Array, tree_siblings: pa.Array) -> pa.Array:
    """The root that a leaf's digest and its whole witness lead to."""
    rows = zip(*(c.to_pylist() for c in (leaf, place, count, siblings, tree_place, trees, tree_siblings)))
    return pa.array([fold(fold(*row[:4]), *row[4:]) for row in rows], pa.string())


WITNESS = ("place", "count", "siblings", "tree_place", "trees", "tree_siblings")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the ``documents`` table, and whether it notices lost line breaks.

    Every second document, by the checksum of its id, is checked with its line
    breaks removed, and the others as they are: ``folded_root`` is the root that
    the checked text leads to, and ``verified`` whether that is the true one.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False)) & F.col("text").contains("\n")
    values = [F.col(c) for c in COLUMNS]
    leaves = docs.select(
        "doc_id", "source", row_digest(values).alias("leaf"),
        F.when(tampered, row_digest([*values[:-1], F.replace("text", F.lit("\n"), F.lit(""))])).alias("altered"),
    )
    found = manifest(leaves, "doc_id", "source", "leaf")
    folded = folded_root(F.coalesce("altered", "leaf"), *WITNESS)
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.concat("siblings", "tree_siblings"), 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
