"""Remembered token counts against the libraries themselves."""

import os

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from gatehouse.llm import token_counts

TEXTS = ["one two", "one two", None, "", "é <|endoftext|> x", "One Two", "word " * 3000, "x" * 5000, "\n\n \t 1234567 don't"]
SCHEMA = "doc_id long, text string, digest int, n_tokens string"


def counts(frame, path, cache, **more):
    return sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(frame, path, cache, **more).collect()), key=str)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_and_cache(spark, scratch_dir, name):
    folder = os.environ["TOKENIZER_DIR"]
    if name.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{name}")
        true = [len(pieces.encode(t or "")) for t in TEXTS]
    else:
        other = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
        true = [len(other.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    rows = [(i, t, 1, "clash") for i, t in enumerate(TEXTS)] + [(None, "null id", 1, ""), (0, "one two", 1, ""), (0, "other text, same id", 1, "")]
    frame, cache = spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch_dir}/counts"
    first = counts(frame.where("doc_id > 0"), f"{folder}/{name}", cache)
    assert first == sorted([(i, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(TEXTS, true)) if i], key=str)
    held = spark.read.parquet(cache)
    assert held.count() == len({t or "" for t in TEXTS}) and held.select("tokenizer").distinct().count() == 1
    again = counts(frame, f"{folder}/{name}", cache)
    assert set(first) < set(again) and len(again) == len(rows)
    assert spark.read.parquet(cache).count() == held.count() + 2

    # What the cache holds is not counted again: a changed count comes back.
    wrong = f"{scratch_dir}/wrong"
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(-1).cast("long")).write.partitionBy("tokenizer").parquet(wrong)
    assert {n for _, _, n in counts(frame, f"{folder}/{name}", wrong)} == {-1}
    assert counts(frame.limit(0), f"{folder}/{name}", cache) == []


def test_normalised_texts_share_a_count(spark, scratch_dir):
    path, cache = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", f"{scratch_dir}/counts"
    frame = spark.createDataFrame([(1, "Hello There", 0, ""), (2, "hello there", 0, "")], SCHEMA)
    got = counts(frame, path, cache, normalise=F.lower)
    assert got[0][1:] == got[1][1:] and spark.read.parquet(cache).count() == 1
