"""JSON files in pieces: every way of cutting them gives what a parser of whole texts gives."""

import json
import random
import tracemalloc

import pyarrow as pa
import pytest

from gatehouse.sources import json_text as jt

COLUMNS = ("a", "b")


def whole(text, file_format):
    """The records of a text, or None if it can't be read."""
    def value_of(part):
        value = json.loads(part, parse_float=jt.Number, parse_int=jt.Number, parse_constant=lambda name: 1 / 0)
        if not isinstance(value, dict):
            raise ValueError
        return [jt.to_text(value.get(c)) for c in COLUMNS]

    try:
        if file_format == "jsonl":
            return [value_of(line) for line in text.split("\n") if line.strip(" \t\r")] or None
        elements = json.loads(text)
        return [value_of(json.dumps(e)) for e in elements] if isinstance(elements, list) else None
    except (ValueError, ZeroDivisionError):
        return None


GOOD = [
    "[]", "[ \n\t]", '[{"a": "x"}]', '[{"a": "x, ]}", "b": "\\"[{"}, {"b": null}]', '[\n{\n"a"\n:\n1\n}\n,\n{\n}\n]\n', '[{"a": {"c": [1, {"d": "]"}]}}]',
    '\n\n[{"a": true,\n\n"b": "é\u2028\u0085"}]', '[' + ",".join('{"a": "%d"}' % i for i in range(50)) + ']', '[{"a": [\n1\n,\n2\n]}\n]',
]
BAD = [
    "[", "]", "][", "{}", '{"a": 1}', "[1]", "[[]]", "[{}] x", "x [{}]", "[{}][{}]", "[{},]", "[,{}]", "[{},,{}]", "[{}", "[{]}", "[{}}", '[{"a": "x\ny"}]', '[{"a": "x]',
    '[{"a": 01}]', '[{"a": NaN}]', "[{'a': 1}]", '[{"a" 1}]', '[{"a": "\\q"}]', "<html>[]</html>", "null", '"[]"', "[]\u00a0", '[{"a": "\t"}]', '[{}]"', '[{"a": 1} {"a": 2}]',
]
LINES = ['{"a": 1}\n\n \t\r\n{"b": "x"}', "{}", "{}\n{", "", "\n \n", '{"a": 1},\n{}', "[{}]", '{"a":\n1}', "x", '{"a": "[{"}\n{"a": "\\""}']


@pytest.mark.parametrize("block_lines", [1, 2, 4096])
def test_pieces_equal_the_whole(spark, monkeypatch, block_lines):
    monkeypatch.setattr(jt, "BLOCK_LINES", block_lines)
    texts = [(t, "json") for t in GOOD + BAD] + [(t, "jsonl") for t in LINES]
    r = random.Random(block_lines)
    for _ in range(60):  # damage good files
        t = r.choice(GOOD[2:])
        at = r.randrange(len(t))
        texts.append((t[:at] + r.choice(["", '"', ",", "]", "{", "\n", "\\"]) + t[at + 1:], "json"))
    lines = [(i, f, n, line) for i, (t, f) in enumerate(texts) for n, line in enumerate(t.split("\n"))]
    frame = spark.createDataFrame(lines, "file_id long, file_format string, row_idx long, line string").repartition(4)
    elements, files = jt.read_elements(frame, COLUMNS)
    reasons = {f.file_id: f.reason for f in files.collect()}
    found = {i: [] for i, why in reasons.items() if why is None}
    for e in elements.orderBy("file_id", "row_idx").collect():
        assert e.row_idx == len(found[e.file_id])
        found[e.file_id].append(e["values"])
    expected = {i: whole(t, f) for i, (t, f) in enumerate(texts)}
    assert {i: found.get(i) for i in expected} == expected
    assert set(reasons) == set(expected)


def test_numbers_keep_their_text(spark):
    lines = ['[{"a": 50.50, "b": 1e3}, {"a": -0, "b": 123456789012345678901234567890.10}, {"a": {"x": [1.0, "1", null, true]}}]']
    frame = spark.createDataFrame([(1, "json", 0, lines[0])], "file_id long, file_format string, row_idx long, line string")
    got = jt.read_elements(frame, COLUMNS)[0].orderBy("row_idx").collect()
    assert [g["values"] for g in got] == [["50.50", "1e3"], ["-0", "123456789012345678901234567890.10"], ['{"x":[1.0,"1",null,true]}', None]]


def test_memory_does_not_grow_with_the_pages_of_a_batch():
    page = json.dumps({"records": [{"a": f"text {i}", "b": i} for i in range(100)]})
    pages = pa.array([page] * 1000 + [None, "[]"])
    tracemalloc.start()
    found = jt.read_pages(pages, COLUMNS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[999].as_py()[99] == ["text 99", "99"] and found[1000:].to_pylist() == [None, None]
    assert peak < 5_000_000


def test_text_is_put_together_once(spark, monkeypatch):
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return written(df)

    written = jt.written
    monkeypatch.setattr(jt, "written", recorded)
    lines = spark.createDataFrame([(1, "json", 0, '[{"a": 1},'), (1, "json", 1, "{}]")], "file_id long, file_format string, row_idx long, line string")
    assert jt.read_elements(lines, COLUMNS)[0].count() == 2
    assert plans[0].count("collect_list(") == 1
