"""The dataset manifest against trees built level by level."""

import collections
import hashlib
import random
import zlib

from gatehouse.llm import merkle_manifest as mm

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, root int"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def tree(leaves):
    """The root and the siblings of every leaf, level by level."""
    nodes, below, siblings = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    siblings[leaf] += [nodes[other] for other in run if other != node]
        nodes, below = [digest(nodes[i] for i in run) for run in runs], [[x for i in run for x in below[i]] for run in runs]
    return nodes[0], siblings


def expected(rows):
    by_source = collections.defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        members = sorted(by_source[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[name] = members, *tree([leaf_of(r) for r in members])
    root, above = tree([trees[name][1] for name in names])
    return sorted(
        (str(r[0]), leaf_of(r), subroot, root, digest(own + above[i]))
        for i, name in enumerate(names) for members, subroot, siblings in [trees[name]] for r, own in zip(members, siblings)
    )


def found(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return mm.document_manifest(spark, folder).collect()


def test_trees_over_several_blocks(spark, scratch_dir):
    r = random.Random(1)
    rows = [(i * 7, "big", "en", i, f"line {i}\nline", "x", 1) for i in range(mm.BLOCK + 30)]
    rows += [(-i, r.choice(["a", "é", "z", "", None]), None, None, r.choice(["\n", "", None, "x" * i]), None, 1) for i in range(1, 60)]
    rows += [(5, "one", None, 3, "a\nb", None, 1), (None, "odd", None, 3, "a\nb", None, 1), *[(3, "odd", "en", 1, "same", None, 1)] * 4]
    got = found(spark, rows, scratch_dir)
    assert sorted((str(g.doc_id), g.leaf, g.subroot, g.root, g.proof_sha256) for g in got) == expected(rows)
    broken = {r[0] for r in rows if r[0] is not None and r[4] and "\n" in r[4] and zlib.crc32(str(r[0]).encode()) % 2 == 0}
    assert {g.doc_id for g in got if not g.verified} == broken and len(broken) > 100
    assert all((g.folded_root == g.root) == g.verified for g in got)


def test_few_leaves(spark, scratch_dir):
    for n in (0, 1, 4):
        rows = [(i, "s", "en", 1, "t", None, 1) for i in range(n)]
        got = found(spark, rows, f"{scratch_dir}/{n}")
        assert sorted((str(g.doc_id), g.leaf, g.subroot, g.root, g.proof_sha256) for g in got) == (expected(rows) if rows else [])
        assert all(g.verified for g in got)


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([(1, "a", "t", "p", 7), (2, None, "u", "q", 8)], "id int, leaf string, tree string, place string, nth int")
    got = mm.manifest(rows, "id", "tree", "leaf")
    assert got.columns == ["id", "leaf", "tree", "nth", "subroot", "root", *mm.WITNESS]
    assert {(r.id, r.tree, r.nth) for r in got.collect()} == {(1, "t", 7), (2, "u", 8)}
