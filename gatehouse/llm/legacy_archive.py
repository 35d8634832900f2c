"""Converts legacy ARC web archives to WARC, and reads WARC files back.

An ARC file starts with a ``filedesc`` record that names its version, and the
version decides which fields the header line of every record has. Contents are
cut by their declared lengths. WARC identifiers are derived from archive and
offset, so a second conversion gives the same ones. Damaged records don't stop
a conversion: their bytes are kept, with a word on what is wrong.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.storage import written

# The header line of a record, by ARC version. URLs and MIME types may hold spaces; the last field is the declared length.
ARC_HEADERS = {
    b"1": re.compile(rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d+) (?P<mime>\S.*?) (?P<length>\d+)\s*"),
    b"2": re.compile(rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d+) (?P<mime>\S.*?) (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d+)\s*"),
}
MAX_HEADER_BYTES = 20_000
NO_DATE = "1970-01-01T00:00:00Z"
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000
BATCH_BYTES = 8_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_SCHEMA = "record_id string, record_type string, url string, ip string, date string, mime string, head string, payload binary, payload_bytes long, digest string, problem string"
WARC_SCHEMA = "record_id string, record_type string, url string, date string, refers_to string, head string, payload_bytes long, payload_digest string"


def _batches(rows: Iterator[dict], schema: pa.Schema, weight: str) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[weight] or "")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (f.split() for f in ddl.split(", "))])


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head with its closing empty line, and the payload; a block without a head is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, end, payload = block.partition(b"\r\n\r\n")
    return head + end, payload


def _header(line: bytes, version: bytes) -> re.Match | None:
    if len(line) > MAX_HEADER_BYTES:
        return None
    if line.startswith(b"filedesc://"):  # comes before its version is known
        return ARC_HEADERS[b"2"].fullmatch(line) or ARC_HEADERS[b"1"].fullmatch(line)
    return ARC_HEADERS[version].fullmatch(line)


def _warc_date(digits: str) -> str | None:
    """A date of 14 digits or fewer, down to the day, as WARC writes it; None if there is no such date."""
    try:
        return datetime.strptime(digits.ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ") if len(digits) >= 8 else None
    except ValueError:
        return None


def arc_records(path: str, content: bytes) -> Iterator[dict]:
    file, version, at, archive_date, unpacked = _opened(content), b"1", 0, NO_DATE, True

    def take(read: Callable[..., bytes], *size: int) -> bytes:
        nonlocal unpacked
        try:
            return read(*size) if unpacked else b""
        except (EOFError, OSError, zlib.error):  # the compressed data are damaged from here on
            unpacked = False
            return b""

    def record(kind: str, url: str | None, ip: str | None, date: str, mime: str, block: bytes, problems: list[str]) -> dict:
        head, payload = _http_parts(block)
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{at}").urn
        return {
            "record_id": name, "record_type": kind, "url": url or name, "ip": ip, "date": date, "mime": mime, "head": head.decode("latin-1"), "payload": payload,
            "payload_bytes": len(payload), "digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(), "problem": ", ".join(problems) or None,
        }

    line = take(file.readline)
    while line:
        if not line.strip():
            at += len(line)
            line = take(file.readline)
            continue
        header = _header(line, version)
        if not header:
            lost = []
            while line and not _header(line, version):
                lost.append(line)
                line = take(file.readline)
            yield record("resource", None, None, archive_date, "application/octet-stream", b"".join(lost), ["no header"])
            at += sum(map(len, lost))
            continue
        url, ip, digits, mime = (header[k].decode("utf-8", "replace") for k in ("url", "ip", "date", "mime"))
        length, date = int(header["length"]), _warc_date(digits)
        block = take(file.read, length)
        problems = ["no date"] * (date is None) + ["cut short"] * (len(block) < length)
        if url.startswith("filedesc://"):
            version, kind, archive_date = block[:1] if block[:1] in ARC_HEADERS else b"1", "warcinfo", date or archive_date
        else:
            kind = "response" if block.startswith(b"HTTP/") else "resource"
        yield record(kind, url, ip, date or archive_date, mime, block, problems)
        at += len(line) + len(block)
        line = take(file.readline)
    if not unpacked:
        yield record("resource", None, None, archive_date, "application/octet-stream", b"", ["can't be unpacked further"])


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ``archives(path, content)``, such as Spark's ``binaryFile`` source gives, plain or gzipped.

    Null or empty contents have no records. ``problem`` is null for sound
    records. "no header": bytes up to the next header line, as a record of their
    own. "no date": the archive's date stands in for a missing or impossible
    one. "cut short": the archive ends before the declared length. "can't be
    unpacked further": an empty record, where the compressed data are damaged.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                yield from _batches(arc_records(path, content or b""), _schema(ARC_SCHEMA), "payload")

    return archives.select("path", "content").mapInArrow(read, ARC_SCHEMA)


def find_revisits(records: DataFrame, rank: Column) -> DataFrame:
    """``(record_id, refers_to)`` for responses whose payload, of at least 1000 bytes, one of higher ``rank`` has too."""
    known = written(records.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= MIN_REVISIT_BYTES)).select("record_id", "digest", rank.alias("rank")))
    last = written(known.groupBy("digest").agg(F.max(F.struct("rank", "record_id")).alias("last"), F.count("*").alias("n")).where("n > 1"))
    return known.join(last, "digest").where("record_id <> last.record_id").select("record_id", F.col("last.record_id").alias("refers_to"))


def write_warc(records: DataFrame, rank: Column, folder: str) -> None:
    """Write ``read_arc`` records as gzipped WARC/1.1 files; repeated payloads become revisit records without payload."""
    revisits = written(find_revisits(records, rank))
    rows = records.join(revisits, "record_id", "left")
    again = F.col("refers_to").isNotNull()
    head = F.encode("head", "ISO-8859-1")
    block = F.when(again, head).otherwise(F.concat(head, F.col("payload")))
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise(F.col("record_type"))),
        ("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.when(F.col("record_type") != "warcinfo", F.col("url"))),
        ("WARC-IP-Address", F.when(F.col("record_type") == "response", F.col("ip"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        ("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        ("Content-Type", F.when(F.col("record_type") == "response", "application/http; msgtype=response").otherwise(F.col("mime"))),
        ("Content-Length", F.length(block).cast("string")),
    ]
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields), F.lit("\r\n"))
    # The text writer puts the bytes of a string as they are; the line separator is the end of a WARC record.
    out = rows.select(F.concat(lines.cast("binary"), block).cast("string").alias("value"))
    out.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def warc_records(content: bytes) -> Iterator[dict]:
    file = _opened(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        head, payload = _http_parts(file.read(int(fields["content-length"])))
        kind = fields["warc-type"]
        digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]) if kind == "revisit" else hashlib.sha1(payload).digest()
        yield {
            "record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "url": fields.get("warc-target-uri"), "date": fields["warc-date"],
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "head": head.decode("latin-1"),
            "payload_bytes": None if kind == "revisit" else len(payload), "payload_digest": digest.hex(),
        }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in ``folder``; a revisit has the digest of the full payload but no length."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content").to_pylist():
                yield from _batches(warc_records(content), _schema(WARC_SCHEMA), "head")

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, WARC_SCHEMA)
