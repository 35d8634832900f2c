"""Token counts that are remembered, so that a text is only ever encoded once.

A cache table holds counts by the digest of the text and that of the
tokenizer. Texts are looked up by digest; only distinct ones that are missing
are encoded, and their counts are appended for the next run.
"""

from __future__ import annotations

import hashlib
import importlib.metadata
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gatehouse.llm.bpe import RANKS_FILE, read_ranks
from gatehouse.llm.hot_keys import join_groups
from gatehouse.llm.packing import SPECIAL_TOKEN
from gatehouse.llm.pretokens import SPLIT
from gatehouse.llm.storage import written
from gatehouse.plans.warehouse import scratch_table_dir

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
TOKEN_LIMIT = 1024
LIBRARIES = {".tiktoken": "tiktoken", ".json": "tokenizers", ".model": "sentencepiece"}


def _content(spark: SparkSession, path: str) -> bytes:
    """A tokenizer's file, a few MB, from any place that Spark can read."""
    path = path if "://" in path else f"file://{os.path.abspath(path)}"
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def _counter(library: str, model: bytes | list[bytes]) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts as the library does by default, without begin and end tokens, cuts or padding."""
    if library == "tokenizers":
        import tokenizers

        encoder = tokenizers.Tokenizer.from_str(model.decode())
        encoder.no_truncation()
        encoder.no_padding()
        return lambda texts: [len(e.ids) for e in encoder.encode_batch(texts, add_special_tokens=False)]
    if library == "sentencepiece":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    import tiktoken

    ranks = {t: i for i, t in enumerate(model)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={SPECIAL_TOKEN: len(ranks)})
    return lambda texts: [len(encoding.encode(t, allowed_special="all")) for t in texts]


def encoded_counts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """``digest, n_tokens`` for ``texts(digest, text)``, by the tokenizer file at the path ``tokenizer``."""
    spark, library = texts.sparkSession, LIBRARIES[os.path.splitext(tokenizer)[1]]
    model = spark.sparkContext.broadcast(read_ranks(spark, tokenizer) if library == "tiktoken" else _content(spark, tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(library, model.value)
        for batch in batches:
            counts = counter(batch.column("text").to_pylist()) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long")


class CountCache:
    """The counts of one tokenizer in the cache table at ``path``; other files or library versions don't share them."""

    def __init__(self, spark: SparkSession, path: str, tokenizer: str):
        library = LIBRARIES[os.path.splitext(tokenizer)[1]]
        version = f"{library} {importlib.metadata.version(library)}\n".encode()
        self.spark, self.path, self.key = spark, path, hashlib.sha256(version + _content(spark, tokenizer)).hexdigest()

    def counts(self) -> DataFrame:
        """``digest, n_tokens``; runs at the same time may have added a text twice, with the same count."""
        try:
            held = self.spark.read.schema(CACHE_SCHEMA).parquet(self.path)
        except AnalysisException:
            held = self.spark.createDataFrame([], CACHE_SCHEMA)
        return held.where(F.col("tokenizer") == self.key).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def append(self, counts: DataFrame) -> None:
        counts.withColumn("tokenizer", F.lit(self.key)).write.mode("append").partitionBy("tokenizer").parquet(self.path)


def count_tokens(
    docs: DataFrame, tokenizer: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text", normalise: Callable[[F.Column], F.Column] | None = None
) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens``.

    ``tokenizer`` is the path of a vocabulary: ranks (``.tiktoken``), or a file
    of the libraries tokenizers (``.json``) or sentencepiece (``.model``).
    ``normalise`` may change texts before they are looked up and counted, for
    instance to a common Unicode form, so that more of them are the same. A
    null text counts as empty. Repeated rows have a row each; an empty table
    gives no rows. Other columns are not looked at. Counts are kept in the
    table at ``cache_dir``, a shared folder.
    """
    cache = CountCache(docs.sparkSession, cache_dir, tokenizer)
    text = F.coalesce(normalise(F.col(text_col)) if normalise else F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = written(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"))
    groups = rows.groupBy("digest").agg(F.min(F.coalesce("doc_id", F.lit(0))).alias("first_id"), F.count("*").alias("group_size"))
    groups = written(groups.join(cache.counts(), "digest", "left"))
    # One row of each text is encoded. Its id is part of the join, so that copies are dealt out evenly.
    misses = groups.where("n_tokens is null").select("digest", F.col("first_id").alias("doc_id"))
    distinct = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(0))).join(misses, ["digest", "doc_id"], "left_semi")
    counted = written(encoded_counts(distinct, tokenizer).dropDuplicates(["digest"]))
    cache.append(counted)
    counts = groups.join(counted.withColumnRenamed("n_tokens", "new"), "digest", "left")
    counts = written(counts.select("digest", "group_size", F.coalesce("n_tokens", "new").alias("n_tokens")))
    return join_groups(rows, counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, cache_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table, and whether they exceed 1024.

    The vocabulary's folder defaults to TOKENIZER_DIR. Without ``cache_dir``
    the job starts a cache of its own, so every distinct text is encoded.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    counts = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, cache_dir or scratch_table_dir(spark))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
