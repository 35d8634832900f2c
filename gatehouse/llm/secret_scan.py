"""Credentials in texts, told from widely copied examples by who else has them.

Built-in expressions find the candidates of every text with their positions.
Then their hashes are counted over the whole corpus: a value that many owners
have is an example from some manual, one that only few owners have looks like a
live credential. Three kinds (an assignment to a secret's name, an access key
id, a long hexadecimal string) are always reported. Long mixed strings are too
common in ordinary text for that, so they are reported only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.expressions import bind
from gatehouse.llm.storage import written

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
MIXED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
MIXED_VALUE = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"

KINDS = ["assign", "access", "hex", "mixed"]
ALWAYS_REPORTED = 3
FEW_OWNERS = 3
REDACTED = "[secret]"

SPAN = "struct<start:int,kind:int,end:int,value:bigint>"


def _spans(text: Column, kind: int, pattern: str, holds: str = "") -> Column:
    """The matches of ``pattern`` as spans in code points; between two matches lies one piece of the split text."""

    def placed(found: Column, between: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(between[i])
            end = start + F.length(found[i])
            secret = F.regexp_extract(found[i], ASSIGN, 2) if kind == 0 else found[i]
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(secret).alias("value"))
            fits = secret.rlike(holds)
            return F.struct(end.alias("at"), F.when(fits, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

        first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), first, step, lambda acc: acc["spans"])

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(
        text.rlike(pattern),
        bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: bind(F.split(text, pattern), lambda between: placed(found, between))),
    ).otherwise(none)


def candidate_spans(text: Column) -> Column:
    """All candidates of a text, by start and then kind; mixed strings that touch another candidate are left out."""
    none = F.array().cast(f"array<{SPAN}>")

    def joined(t: Column) -> Column:
        named = F.when(F.contains(t, F.lit("=")) | F.contains(t, F.lit(":")), _spans(t, 0, ASSIGN, holds=r"^.{6,}")).otherwise(none)
        access = F.when(F.contains(t, F.lit("AKIA")), _spans(t, 1, ACCESS, holds=r"^.{20,}")).otherwise(none)
        sure = F.concat(named, access, _spans(t, 2, HEX))
        mixed = _spans(t, 3, MIXED, holds=MIXED_VALUE)
        return bind(sure, lambda s: F.sort_array(F.concat(s, F.filter(mixed, lambda m: ~F.exists(s, lambda x: (x["start"] < m["end"]) & (m["start"] < x["end"]))))))

    return bind(F.coalesce(text, F.lit("")), joined)


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, repository_col: str, owner_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``text_hash``, ``found`` and the counts of repositories and owners behind it.

    ``found`` holds the reported spans in code points, end exclusive, each
    with its kind (an index into ``KINDS``), the numbers of repositories and
    owners that have the value anywhere, and ``live``: whether at most
    ``FEW_OWNERS`` owners do. Null repositories and owners are not counted. A
    null or empty text has no spans. Repeated rows are scanned and returned
    each; an empty table gives no rows.
    """
    rows = written(
        docs.select(
            F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(repository_col).alias("repository"),
            F.col(owner_col).alias("owner"), candidate_spans(F.col(text_col)).alias("spans"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    single = rows.where("size(spans) > 0").select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn("value", F.col("span.value"))
    spread = written(
        single.select("value", "repository", "owner").distinct().groupBy("value")
        .agg(F.count_distinct("repository").alias("n_repositories"), F.count_distinct("owner").alias("n_owners"))
    )
    judged = (
        single.join(spread, "value").withColumn("live", F.col("n_owners") <= FEW_OWNERS)
        .where((F.col("span.kind") < ALWAYS_REPORTED) | F.col("live"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("span.start", "span.kind", "span.end", "n_repositories", "n_owners", "live"))).alias("found"))
    )
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int,n_repositories:bigint,n_owners:bigint,live:boolean>>")
    return rows.join(judged, "row", "left").select("doc_id", "text_hash", F.coalesce("found", nothing).alias("found"))


def redact_secrets(docs: DataFrame, repository_col: str = "source", owner_col: str = "source") -> DataFrame:
    """``docs`` with every reported span replaced by a mark; touching spans become one, ``n_chars`` follows the text."""
    found = scan_secrets(docs, repository_col, owner_col).where("size(found) > 0").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("found").alias("_found"))
    found = written(found.dropDuplicates(["_id", "_hash"]))

    def cut(acc: Column, span: Column) -> Column:
        plain = F.substring(F.col("text"), acc["at"] + 1, span["start"] - acc["at"])
        out = F.when(span["start"] >= acc["at"], F.concat(acc["out"], plain, F.lit(REDACTED))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), out.alias("out"))

    text = F.aggregate(
        "_found", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
        lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))),
    )
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    changed = {"text": F.when(F.col("_found").isNotNull(), text).otherwise(F.col("text"))}
    out = joined.withColumns(changed)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_found").isNotNull(), F.length("text")).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table, whose ``source`` stands for both the repository and its owner."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), "source", "source")
    base = F.filter("found", lambda s: s["kind"] < ALWAYS_REPORTED)
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, k)) for k in range(ALWAYS_REPORTED)]
    return found.select(
        "doc_id", *(n.alias(f"n_{KINDS[k]}") for k, n in enumerate(counts)), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
    )
