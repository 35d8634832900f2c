"""Line-first cleaning of texts: rules judge single lines, then documents by what their lines lose.

A line fails if it is mostly symbols, reads like navigation, is dense with
phrases of site boilerplate, or is a fragment without closing punctuation. Failing lines
are removed; a document that loses more than half of its words is rejected.
Everything runs as built-in Spark expressions, one row at a time, so no text
is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.expressions import bind, text_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_REMOVED_PERCENT = 50
MAX_SYMBOL_PERCENT = 10
NAVIGATION_CHARS = 120
FRAGMENT_CHARS = 40  # longer lines of one or two words are text in a script without spaces
BOILERPLATE_CHARS = 200  # a line fails with a phrase for every so many characters; an article may mention one

CLOSING = r"[.!?:;,\x{2026}\x{3002}\x{FF01}\x{FF1F}][\p{Pe}\p{Pf}\x{22}']*\s*$"
NAVIGATION = r"(\s[|\x{BB}\x{203A}>\x{B7}\x{2022}]\s.*){2}|(?i)^\s*(home|menu|next|previous|back to top|log ?in|sign ?(in|up)|read more|share this|skip to (main )?content)\b"
FRAGMENT = r"^\s*\S+(\s+\S+)?\s*$"
SYMBOLS = r"[^#*$%&|<>{}\[\]\\^~=_]+"
BOILERPLATE = [
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "uses cookies", "accept cookies",
    "enable javascript", "lorem ipsum", "subscribe to our newsletter", "click here to",
]


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in ``words``."""

    def covered(windows: Column) -> Column:
        repeated = F.filter(
            windows,
            lambda w, i: (w["key"] == F.get(windows, i - 1)["key"]) | (w["key"] == F.get(windows, i + 1)["key"]),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

    def counted(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(bind(placed, covered))

    def keys(w: Column) -> Column:
        hashes = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.slice(hashes, 1, F.greatest(F.size(w) - 2, F.lit(0)))

    return bind(words, lambda w: bind(keys(w), counted))


def line_fails(line: Column, phrases: Sequence[str] = BOILERPLATE) -> Column:
    """Whether a line with words breaks one of the line rules; ``phrases`` are those of site boilerplate, in lower case."""
    if not phrases:
        boilerplate = F.lit(False)
    else:
        boilerplate = bind(F.lower(line), lambda low: reduce(or_, (F.contains(low, F.lit(p)) for p in phrases)) & (
            (F.length(low) <= BOILERPLATE_CHARS) | (BOILERPLATE_CHARS * F.regexp_count(low, F.lit("|".join(map(re.escape, phrases)))) >= F.length(low))
        ))
    return (
        (100 * F.length(F.regexp_replace(line, SYMBOLS, "")) > MAX_SYMBOL_PERCENT * F.length(line))
        | ((F.length(line) <= NAVIGATION_CHARS) & line.rlike(NAVIGATION) & ~line.rlike(CLOSING))
        | ((F.length(line) <= FRAGMENT_CHARS) & line.rlike(FRAGMENT) & ~line.rlike(CLOSING))
        | boilerplate
    )


def clean_lines(docs: DataFrame, text_col: str = "text", phrases: Sequence[str] = BOILERPLATE, out: str = "quality") -> DataFrame:
    """``docs`` plus ``out``, a struct of measures, the cleaned text and the verdict.

    Its fields are ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, removed_words, clean_text, kept``. Words are
    runs of anything but ASCII white space. ``base_failed`` marks documents
    below 50 words or with over half of their words in repeated three-word
    windows. ``kept`` is false for those, and for documents whose failing
    lines hold over half of their words. ``clean_text`` equals the text if no
    line fails. A null or empty text has no words and fails. Each row is
    judged alone, so repeated rows get the same verdict; an empty table gives
    no rows. ``phrases`` are those of boilerplate in the corpus's languages.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def judged(t: Column) -> Column:
        def measured(words: Column, lines: Column, failing: Column) -> Column:
            removed = F.aggregate(failing, F.lit(0).cast("long"), lambda n, x: n + F.size(text_words(x)))
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
                F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                repeated_words(words).cast("long").alias("n_repeat_words"),
                removed.alias("removed_words"),
                F.when(F.size(failing) == 0, t)
                .otherwise(F.array_join(F.filter(F.split(t, "\n"), lambda x: ~line_fails(x, phrases)), "\n")).alias("clean_text"),
            )

        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return bind(
            text_words(t),
            lambda words: bind(lines, lambda x: bind(F.filter(x, lambda y: line_fails(y, phrases)), lambda failing: measured(words, x, failing))),
        )

    def decided(q: Column) -> Column:
        base_failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEAT_PERCENT * q["n_words"])
        kept = ~base_failed & (100 * q["removed_words"] <= MAX_REMOVED_PERCENT * q["n_words"])
        return q.withField("base_failed", base_failed).withField("kept", kept)

    return docs.withColumn(out, bind(bind(text, judged), decided))


def drop_poor_documents(docs: DataFrame, phrases: Sequence[str] = BOILERPLATE) -> DataFrame:
    """The documents that pass, without their failing lines and with ``n_chars`` to match, in the columns of ``docs``.

    Null and empty texts fail. Repeated rows stay or go together; an empty table gives no rows.
    """
    judged = "_" * (1 + max(map(len, docs.columns)))  # longer than any name that docs has
    kept = clean_lines(docs, phrases=phrases, out=judged).where(F.col(judged)["kept"])
    changed = {"text": F.col(judged)["clean_text"]}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col(judged)["removed_words"] == 0, F.col("n_chars")).otherwise(F.length(F.col(judged)["clean_text"]))
    return kept.withColumns(changed).select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for every row of the ``documents`` table."""
    judged = clean_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"]
    return judged.select("doc_id", *(f"quality.{f}" for f in fields))
