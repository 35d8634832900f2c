"""The filter audit against sets built document by document."""

import itertools
import random
import re

import numpy as np

from gatehouse.llm import filter_audit

WORD = re.compile("[^\x20\x09-\x0d]+")
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failing(rows):
    """Per filter the documents that fail it, as places in ``rows``."""
    out = {f: set() for f in "ABCDE"}
    for i, (doc_id, _, text) in enumerate(rows):
        text = text or ""
        words = WORD.findall(text)
        out["A"] |= {i} if len(words) < 200 else set()
        out["B"] |= {i} if 100 * len(set(words)) < 50 * len(words) else set()
        out["C"] |= {i} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        out["D"] |= {i} if re.search("[#$%&*|]", text) else set()
        out["E"] |= {i} if any(a is not None and doc_id is not None and a < doc_id and (t or "") == text for a, _, t in rows) else set()
    return out


def expected(rows, good, toxic):
    fails, out = failing(rows), {}
    for part in {s or "" for _, s, _ in rows}:
        docs = {i for i, r in enumerate(rows) if (r[1] or "") == part}
        share = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(docs)
            for step, f in enumerate(order, 1):
                removed, fail = left & fails[f], docs & fails[f]
                left -= removed
                share[f] += len(removed)
                unique = fail - set().union(*(fails[o] for o in "ABCDE" if o != f))
                ids = [rows[i][0] for i in removed]
                out[part, order, step] = [len(left), len(removed), len(fail) - len(removed), len(unique), sum(i in good for i in ids), sum(i in toxic for i in ids), f]
        for key, value in out.items():
            if key[0] == part:
                value[-1] = share[value[-1]]
    return {k: tuple(v) for k, v in out.items()}


def test_audit(spark, scratch_dir):
    r = random.Random(3)
    texts = [" ".join(r.choice(words) for _ in range(n)) for words in (["a", "b c", "É"], [f"w{i}" for i in range(900)], ["Ab", "c#", *"defgh"]) for n in (1, 199, 200, 450)]
    texts += [None, "", " \n", "A" + "b" * 49, "A" + "b" * 48]
    rows = [(i, r.choice(["x", "x", "y", "", None]), r.choice(texts)) for i in r.sample(range(10**12), 300)] + [(5, "one", "t"), (None, "x", "t"), (5, "one", "t"), (6, "y", "t")]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i, _, _ in rows[:200]] + [(77, 1, 1), (5, 1, 1), (5, 1, 1)]
    spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, source string, text string, part string, A int").repartition(7).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    found = {(g.part, g.filter_order, g.step): tuple(g[c] for c in COUNTS) for g in filter_audit.document_filter_audit(spark, scratch_dir).collect()}
    assert found == expected(rows, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1})


def test_unions_of_lists():
    r = random.Random(4)
    lists = [np.array(sorted(r.sample(range(100), n))) for n in (0, 3, 40, 90)]
    for members, union in enumerate(filter_audit.unions([x.astype(np.int64) for x in lists])):
        assert union.tolist() == sorted(set().union(*(x.tolist() for i, x in enumerate(lists) if members >> i & 1)))


def test_audit_of_nothing(spark):
    rows = spark.createDataFrame([], "part string, id long, f boolean, g boolean")
    assert filter_audit.audit_orders(filter_audit.interactions(rows, "part", "id", "fg"), "fg").count() == 0
    rows = spark.createDataFrame([(None, 1, True, None), (None, None, True, True)], rows.schema)
    got = filter_audit.audit_orders(filter_audit.interactions(rows, "part", "id", "fg"), "fg").where("filter_order = 'gf'").orderBy("step").collect()
    assert [(g.part, g.kept, g.removed, g.redundant, g.unique_fails, g.shapley) for g in got] == [(None, 1, 1, 0, 0, 1), (None, 0, 1, 1, 1, 3)]
