"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash over the vocabulary resolves every piece of text that
is a token by itself. Only the other pieces are merged pair by pair, with a
heap of mergeable pairs over a linked list of bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gatehouse.llm.pretokens import split_text

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_HELD = 500_000
KEYS_PER_BUCKET = 3
MASK = (1 << 64) - 1


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank per line) by rank; they must be 0, 1, 2 and so on."""
    rows = [r.value.split() for r in spark.read.text(path if "://" in path else f"file://{os.path.abspath(path)}").collect()]
    tokens = dict((int(rank), base64.b64decode(token)) for token, rank in filter(None, rows))
    return [tokens[i] for i in range(len(tokens))]


class TokenTable:
    """A minimal perfect hash from tokens to ranks: as many slots as tokens, and one probe for each lookup."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, n = tokens, len(tokens)
        buckets: list[list[tuple[int, int]]] = [[] for _ in range(n // KEYS_PER_BUCKET + 1)]
        for rank, token in enumerate(tokens):
            h = xxh3_64_intdigest(token)
            buckets[h % len(buckets)].append((h, rank))
        self.shifts, self.ranks = [0] * len(buckets), [-1] * n
        free = iter(range(n))
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            if len(buckets[b]) == 1:  # the last ones take the free slots directly
                slot = next(s for s in free if self.ranks[s] < 0)
                self.shifts[b], self.ranks[slot] = -1 - slot, buckets[b][0][1]
                continue
            shift = 0
            while buckets[b]:
                slots = {self._slot(h, shift) for h, _ in buckets[b]}
                if len(slots) == len(buckets[b]) and all(self.ranks[s] < 0 for s in slots):
                    for h, rank in buckets[b]:
                        self.ranks[self._slot(h, shift)] = rank
                    break
                shift += 1
            self.shifts[b] = shift

    def _slot(self, h: int, shift: int) -> int:
        return (((h ^ shift * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & MASK) >> 24) % len(self.ranks)

    def rank(self, token: bytes) -> int:
        """The rank of ``token``, or -1 if it is not in the vocabulary."""
        h = xxh3_64_intdigest(token)
        shift = self.shifts[h % len(self.shifts)]
        rank = self.ranks[-1 - shift if shift < 0 else self._slot(h, shift)]
        return rank if self.tokens[rank] == token else -1


class Encoder:
    def __init__(self, table: TokenTable):
        self.table = table
        self.pairs = {token: rank for rank, token in enumerate(table.tokens)}
        self.held: dict[str, bytes] = {}

    def merged(self, piece: bytes) -> list[int]:
        """Merge the pair with the lowest rank, leftmost first, until none is in the vocabulary."""
        pairs, n = self.pairs, len(piece)
        ends, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := pairs.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, end = heapq.heappop(heap)
            right = ends[left]
            if not right or right >= n or ends[right] != end:
                continue  # one of the two has been merged meanwhile
            ends[left], ends[right] = end, 0
            if end < n:
                before[end] = left
                if (r := pairs.get(piece[left:ends[end]])) is not None:
                    heapq.heappush(heap, (r, left, ends[end]))
            if (at := before[left]) >= 0 and (r := pairs.get(piece[at:end])) is not None:
                heapq.heappush(heap, (r, at, end))
        ids, at = [], 0
        while at < n:
            ids.append(pairs[piece[at:ends[at]]])
            at = ends[at]
        return ids

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        pieces = split_text(text)
        held = self.held
        if len(held) > PIECES_HELD:
            held.clear()
        for piece in {p for p in pieces if p not in held}:
            raw = piece.encode()
            rank = self.table.rank(raw)
            held[piece] = np.array([rank] if rank >= 0 else self.merged(raw), "<u4").tobytes()
        return b"".join(map(held.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.table.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids, ids_sha256, decoded_sha256``.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value,
    or null without ``with_ids``. The last column digests what the ids decode
    to, which is the text in UTF-8. Strings that look like special tokens are
    ordinary text. A null text counts as empty and has no ids. Repeated rows
    are encoded each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(TokenTable(read_ranks(spark, ranks_path)))  # the vocabulary, a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(table.value)
        for batch in batches:
            ids = [encoder(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids if with_ids else [None] * len(ids), pa.binary()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                 pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids], pa.string())],
                ["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests for the ``documents`` table; the vocabulary's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, with_ids=False).drop("ids")
