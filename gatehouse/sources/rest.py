"""Replay of recorded REST pulls of a cursor-paged catalog.

Each pull is the ordered list of its recorded requests. The client walks
them: a 200 page appends its records and resets the run of consecutive 429s;
a 429 counts a retry and sleeps ``max(Retry-After, min(2.0, 0.01 * 2^(n-1)))``
seconds; the pull fails after more than 10 consecutive 429s, on any other
status, on a 200 body that does not parse, or when the recorded pages end
before a page without a next cursor. The walk is expressed with running
window aggregates over each pull's pages and one aggregate per pull, so every
pull is replayed in parallel. Python only reads the bodies, so that numbers
keep their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.plans.contracts import SourceSpec
from gatehouse.sources.json_text import page_reader
from gatehouse.sources.tables import Landing
from gatehouse.sources.text import FILE_COLS, catalog_spec

MAX_RETRIES = 10
BASE_DELAY_S = 0.01
MAX_DELAY_S = 2.0


class RestPulls:
    """Replays the recorded pulls of ``files``; ``keep`` may materialise the parsed pages once."""

    def __init__(self, landing: Landing, spec: SourceSpec | None = None, files: DataFrame | None = None, keep=None):
        self.landing = landing
        self.spec = spec or catalog_spec(landing.contracts)
        files = files if files is not None else landing.files("rest_page")
        self.files = files.filter(F.col("source") == self.spec.source).select(*FILE_COLS)
        self._keep = keep
        self._pages = None

    def pages(self) -> DataFrame:
        """Every recorded request with its running state and parsed body (computed once)."""
        if self._pages is None:
            p = self._walk()
            self._pages = self._keep(p) if self._keep else p
        return self._pages

    def _walk(self) -> DataFrame:
        p = self.landing.api_pages.join(self.files.select("file_id"), "file_id", "left_semi")
        run = Window.partitionBy("file_id").orderBy("request_no").rowsBetween(Window.unboundedPreceding, 0)
        ok = F.col("http_status") == 200
        throttled = F.col("http_status") == 429
        p = (
            p.withColumn("records", F.when(ok, page_reader(self.spec.expected_columns)("body")))
            .withColumn("_next", F.when(ok & F.col("records").isNotNull(), F.get_json_object("body", "$.next_cursor")))
            .withColumn("_c429", F.sum(throttled.cast("int")).over(run))
            .withColumn("_c429_at_ok", F.max(F.when(ok, F.col("_c429"))).over(run))
            .withColumn("n", F.when(throttled, F.col("_c429") - F.coalesce(F.col("_c429_at_ok"), F.lit(0))))
        )
        backoff = F.least(F.lit(MAX_DELAY_S), F.lit(BASE_DELAY_S) * F.pow(F.lit(2.0), F.col("n") - 1))
        return p.select(
            "file_id", "request_no", "http_status", "n",
            F.when(throttled & (F.col("n") <= MAX_RETRIES),
                   F.greatest(F.coalesce(F.col("retry_after_s"), F.lit(0.0)), backoff)).alias("sleep_s"),
            "records",
            (ok & F.col("records").isNotNull() & F.col("_next").isNull()).alias("is_last"),
            ((~ok & ~throttled) | (throttled & (F.col("n") > MAX_RETRIES)) | (ok & F.col("records").isNull())).alias("is_fail"),
        )

    def pulls(self) -> DataFrame:
        """One row per pull: requests, retries_429, total_sleep_s, n_records, failed."""
        p = self.pages()
        ends = p.groupBy("file_id").agg(
            F.min(F.when(F.col("is_last"), F.col("request_no"))).alias("_end"),
            F.min(F.when(F.col("is_fail"), F.col("request_no"))).alias("_fail"),
        )
        walked = p.join(ends, "file_id").withColumn("_stop", F.least("_end", "_fail")).filter(
            F.col("_stop").isNull() | (F.col("request_no") <= F.col("_stop"))
        )
        failed = F.col("_end").isNull() | (F.col("_fail").isNotNull() & (F.col("_fail") < F.col("_end")))
        stats = walked.groupBy("file_id", "_end", "_fail").agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("http_status") == 429, 1)).alias("retries_429"),
            F.coalesce(F.sum("sleep_s"), F.lit(0.0)).alias("total_sleep_s"),
            F.coalesce(F.sum(F.when(F.col("http_status") == 200, F.size("records"))), F.lit(0)).alias("_n"),
        )
        return self.files.join(stats, "file_id", "left").select(
            *FILE_COLS,
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
            F.coalesce("retries_429", F.lit(0)).cast("bigint").alias("retries_429"),
            F.coalesce("total_sleep_s", F.lit(0.0)).cast("double").alias("total_sleep_s"),
            F.when(failed, F.lit(0)).otherwise(F.col("_n")).cast("bigint").alias("n_records"),
            F.coalesce(failed, F.lit(True)).alias("failed"),
        )

    def records(self, pulls: DataFrame | None = None) -> DataFrame:
        """Records of successful pulls in page order, with ``row_idx`` and the catalog fields."""
        pulls = pulls if pulls is not None else self.pulls()
        good = pulls.filter(~F.col("failed")).select("file_id")
        p = self.pages().join(good, "file_id", "left_semi")
        ends = p.groupBy("file_id").agg(F.min(F.when(F.col("is_last"), F.col("request_no"))).alias("_end"))
        pages = (
            p.join(ends, "file_id")
            .filter((F.col("http_status") == 200) & (F.col("request_no") <= F.col("_end")))
            .withColumn(
                "_off",
                F.coalesce(
                    F.sum(F.size("records")).over(
                        Window.partitionBy("file_id").orderBy("request_no").rowsBetween(Window.unboundedPreceding, -1)
                    ),
                    F.lit(0),
                ),
            )
        )
        cols = self.spec.expected_columns
        return (
            pages.select("file_id", "_off", F.posexplode("records").alias("_pos", "_r"))
            .join(self.files, "file_id")
            .select(
                *FILE_COLS,
                (F.col("_off") + F.col("_pos")).cast("bigint").alias("row_idx"),
                *[F.col("_r")[i].alias(c) for i, c in enumerate(cols)],
            )
        )


def rest_scan(landing: Landing) -> DataFrame:
    return RestPulls(landing).pulls().select(
        "file_id", "load_id", "requests", "retries_429", "total_sleep_s", "n_records", "failed"
    )


# DuckDB SQL over the same tables stating what rest_scan returns.
REST_PULLS_SQL = """
WITH f AS (SELECT DISTINCT file_id, load_id FROM deliveries WHERE file_format = 'rest_page' AND source = 'vendor_rate_catalog'),
p AS (
  SELECT a.file_id, a.request_no, a.http_status, a.retry_after_s,
         CASE WHEN a.http_status = 200 THEN json_valid(a.body) END AS ok_body,
         CASE WHEN a.http_status = 200 AND json_valid(a.body) THEN json_array_length(json_extract(a.body, '$.records')) END AS n_rec,
         CASE WHEN a.http_status = 200 AND json_valid(a.body) THEN json_extract(a.body, '$.next_cursor') END AS nxt,
         sum(CASE WHEN a.http_status = 429 THEN 1 ELSE 0 END) OVER w AS c429
  FROM api_pages a JOIN f USING (file_id)
  WINDOW w AS (PARTITION BY a.file_id ORDER BY a.request_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
q AS (
  SELECT p.*, c429 - coalesce(max(CASE WHEN http_status = 200 THEN c429 END) OVER (PARTITION BY file_id ORDER BY request_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS n
  FROM p),
e AS (
  SELECT file_id,
         min(CASE WHEN http_status = 200 AND ok_body AND n_rec IS NOT NULL AND (nxt IS NULL OR json_type(nxt) = 'NULL') THEN request_no END) AS end_req,
         min(CASE WHEN (http_status NOT IN (200, 429)) OR (http_status = 429 AND n > 10) OR (http_status = 200 AND (NOT ok_body OR n_rec IS NULL)) THEN request_no END) AS fail_req
  FROM q GROUP BY file_id),
s AS (
  SELECT q.file_id, e.end_req, e.fail_req,
         count(*) AS requests,
         count(*) FILTER (WHERE http_status = 429) AS retries_429,
         coalesce(sum(CASE WHEN http_status = 429 AND n <= 10 THEN greatest(coalesce(retry_after_s, 0.0), least(2.0, 0.01 * pow(2, n - 1))) END), 0.0) AS total_sleep_s,
         coalesce(sum(CASE WHEN http_status = 200 THEN n_rec END), 0) AS n_rec
  FROM q JOIN e USING (file_id)
  WHERE least(e.end_req, e.fail_req) IS NULL OR q.request_no <= least(e.end_req, e.fail_req)
  GROUP BY q.file_id, e.end_req, e.fail_req)
SELECT f.file_id, f.load_id, coalesce(s.requests, 0) AS requests, coalesce(s.retries_429, 0) AS retries_429,
       coalesce(s.total_sleep_s, 0.0) AS total_sleep_s,
       CASE WHEN s.end_req IS NULL OR (s.fail_req IS NOT NULL AND s.fail_req < s.end_req) THEN 0 ELSE s.n_rec END AS n_records,
       coalesce(s.end_req IS NULL OR (s.fail_req IS NOT NULL AND s.fail_req < s.end_req), true) AS failed
FROM f LEFT JOIN s USING (file_id)
"""
