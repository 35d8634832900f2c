"""Archives made up for the tests, with damage of every kind that the converter names."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from gatehouse.llm.legacy_archive import arc_records, read_arc, read_warc, write_warc

PAGE = b"HTTP/1.1 200 OK\r\n\r\n<p>text</p>"
LEGEND = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
START = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(LEGEND), LEGEND)


def entry(date=b"20020304050607", mime=b"text/html", length=len(PAGE), url=b"http://a.example/"):
    return b"%s 192.0.2.1 %s %s %d\n%s\n" % (url, date, mime, length, PAGE)


CASES = [
    (entry(), [("http://a.example/", "2002-03-04T05:06:07Z", None)]),
    (entry(mime=b"text/html; charset=x"), [("http://a.example/", "2002-03-04T05:06:07Z", None)]),
    (entry(url=b"http://a.example/a b"), [("http://a.example/a b", "2002-03-04T05:06:07Z", None)]),
    (entry(date=b"20020304"), [("http://a.example/", "2002-03-04T00:00:00Z", None)]),
    (entry(date=b"00000000000000"), [("http://a.example/", "2001-02-03T04:05:06Z", "no date")]),
    (entry(length=9999), [("http://a.example/", "2002-03-04T05:06:07Z", "cut short")]),
    (b"http://a.example/ 192.0.2.1\n" + PAGE + b"\n" + entry(), [(None, "2001-02-03T04:05:06Z", "no header"), ("http://a.example/", "2002-03-04T05:06:07Z", None)]),
]


@pytest.mark.parametrize("body, expected", CASES)
def test_damaged_records_are_named(body, expected):
    for content in (START + body, gzip.compress(START) + gzip.compress(body)):
        _, *records = arc_records("a.arc", content)
        assert [(None if r["url"] == r["record_id"] else r["url"], r["date"], r["problem"]) for r in records] == expected
        assert all(b"<p>text</p>" in r["payload"] for r in records)


def test_any_damage_is_survived():
    r, whole = random.Random(1), START + entry() * 5
    for packed in (whole, gzip.compress(whole)):
        for _ in range(300):
            damaged = bytearray(packed[:r.randint(1, len(packed))])
            damaged[r.randrange(len(damaged))] = r.randrange(256)
            records = list(arc_records("a.arc", bytes(damaged)))
            assert len({x["record_id"] for x in records}) == len(records)


def test_damaged_records_reach_the_new_archive(spark, tmp_path):
    rows = [(f"{i}.arc", bytearray(START + body), "x") for i, (body, _) in enumerate(CASES)] + [("none", None, "x"), ("empty", bytearray(), "x")]
    records = read_arc(spark.createDataFrame(rows, "path string, content binary, digest string")).cache()
    write_warc(records, F.col("record_id"), str(tmp_path / "warc"))
    found = {(x.record_id, x.date, x.payload_bytes) for x in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert found == {(x.record_id, x.date, x.payload_bytes) for x in records.collect()} and len(found) == 2 * len(CASES) + 1
    assert read_arc(spark.createDataFrame([], "path string, content binary")).count() == 0
