"""Staging: every source of every load read by its format's reader and mapped
onto its contract fields.

All sources end in one shape, so that checks, measures, fingerprints and
publishing are written once for all of them:

``load_id, unit_code, period, file_id, source, tab, row_idx, vals, present, checked``

``vals`` holds the contract fields as text in field order; ``present`` marks
fields the file's header has (null when all are); ``checked`` tells whether
the row reaches row checks (its tab or file passed its header check).
``tab`` is '' for sources that are not workbooks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.plans.contracts import CSV, DRIFTING_CSV, FIXED_WIDTH, REST_API, WORKBOOK, Contracts, SourceSpec
from gatehouse.sources.json_text import JSON, JSON_LINES
from gatehouse.sources.rest import RestPulls
from gatehouse.sources.tables import Landing
from gatehouse.functions.values import CSV_NULL_TOKENS
from gatehouse.sources.text import (
    FILE_COLS,
    fixed_width_fields,
    header_and_records,
    json_records,
    text_lines,
)
from gatehouse.sources.workbook import Workbooks, expected_columns, expected_tab, field_names, positions_by_name

NO_HEADER = "has no header line"

STAGED_COLS = ("load_id", "unit_code", "period", "file_id", "source", "tab", "row_idx", "vals", "present", "checked")


def chosen_files(landing: Landing) -> DataFrame:
    """The file staged for each load and source: latest arrival, ties by larger file_id."""
    best = F.max(F.struct("arrived_at", "file_id", "file_format", "unit_code", "period"))
    return (
        landing.deliveries.groupBy("load_id", "source")
        .agg(best.alias("_b"))
        .select(
            F.col("_b.file_id").alias("file_id"), "load_id", F.col("_b.unit_code").alias("unit_code"),
            F.col("_b.period").alias("period"), "source", F.col("_b.file_format").alias("file_format"),
            F.col("_b.arrived_at").alias("arrived_at"),
        )
    )


def loads(landing: Landing) -> DataFrame:
    """One row per distinct load: ``load_id, unit_code, period, n_sources``."""
    return landing.deliveries.groupBy("load_id").agg(
        F.min("unit_code").alias("unit_code"), F.min("period").alias("period"), F.count_distinct("source").alias("n_sources")
    )


def alias_positions(header: Column, spec: SourceSpec) -> Column:
    """Per contract field, the 1-based position of the leftmost header column
    equal to its name or an alias; null when none matches."""
    cols = []
    for r in spec.fields:
        hits = [F.array_position(header, F.lit(n)) for n in r.names]
        nz = [F.when(h > 0, h) for h in hits]
        cols.append((F.least(*nz) if len(nz) > 1 else nz[0]).cast("int"))
    return F.array(*cols)


def values_at(values: Column, positions: Column) -> Column:
    return F.transform(positions, lambda p: F.when(p > 0, F.try_element_at(values, p)))


class Staging:
    """Staged rows, headers and per-file row counts of a set of deliveries.

    By default one file is staged per load and source (``chosen_files``);
    with ``every_file=True`` every delivered file is read, as the scans and
    file fingerprints need. ``sources`` limits the files to some sources.

    With ``materialize=True`` each building block (files, tabs, rows, lines,
    pulls) is written once with a reliable ``checkpoint()`` into the session's
    checkpoint folder when first used. Jobs that combine many checks over
    the same staged rows then plan and run against those tables instead of
    re-deriving (and re-planning) the readers in every branch, and a lost
    executor never forces the readers to run again.
    """

    def __init__(self, landing: Landing, every_file: bool = False, materialize: bool = False, sources: Sequence[str] | None = None):
        self.landing = landing
        self.sources = sources
        self.contracts: Contracts = landing.contracts
        self.every_file = every_file
        self.materialize = materialize

    @cached_property
    def _scratch(self) -> str:
        from gatehouse.plans.warehouse import scratch_table_dir

        return scratch_table_dir(self.landing.spark)

    def _keep(self, df: DataFrame, by_source: bool = False) -> DataFrame:
        """Write ``df`` once as Parquet under the shared scratch folder and read it back.

        This computes the block exactly once, cuts its lineage (a lost
        executor re-reads the table instead of re-running the readers) and
        keeps later plans small. With ``by_source``, steps that need some
        sources read only those.
        """
        if not self.materialize:
            return df
        self._n_kept = getattr(self, "_n_kept", 0) + 1
        path = f"{self._scratch}/block_{self._n_kept:03d}"
        df.write.mode("overwrite").partitionBy(*["source"] if by_source else []).parquet(path)
        return self.landing.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    @cached_property
    def files(self) -> DataFrame:
        files = self.landing.files() if self.every_file else chosen_files(self.landing)
        return self._keep(files if self.sources is None else files.filter(F.col("source").isin(*self.sources)))

    def _files_of(self, kinds: tuple[str, ...], formats: tuple[str, ...] | None = None) -> DataFrame:
        srcs = [s.source for s in self.contracts.of_kind(*kinds)]
        f = self.files.filter(F.col("source").isin(*srcs))
        if formats:
            f = f.filter(F.col("file_format").isin(*formats))
        return f

    # --- workbooks -----------------------------------------------------------------------

    @property
    def _workbooks(self) -> Workbooks:
        return Workbooks(self.landing, self._files_of((WORKBOOK,)), some=self.sources is not None or self.landing.manifest is not None)

    @cached_property
    def workbook_tabs(self) -> DataFrame:
        """Every tab of the staged workbooks with its header, whether it is
        expected, whether its header passed, and the contract-field positions."""
        c = self.contracts
        tabs = self._workbooks.tabs()
        exp = expected_columns(c, (WORKBOOK,))
        return self._keep(tabs.select(
            *tabs.columns,
            expected_tab(c).alias("expected"),
            F.coalesce(F.col("header") == exp, F.lit(False)).alias("header_ok"),
            positions_by_name(F.col("header"), field_names(c, (WORKBOOK,))).alias("positions"),
        ))

    @cached_property
    def workbook_rows(self) -> DataFrame:
        """Kept data rows of all tabs (expected or not) of the staged workbooks."""
        return self._workbooks.rows(self.workbook_tabs)

    def workbook_staged(self) -> DataFrame:
        r = self.workbook_rows.filter("expected")
        return r.select(
            *FILE_COLS, "tab", "row_idx",
            F.transform("positions", lambda p: F.when(p > 0, F.try_element_at(F.col("m"), p))).alias("vals"),
            F.lit(None).cast("array<boolean>").alias("present"),
            F.col("header_ok").alias("checked"),
        )

    # --- system-of-record CSV ---------------------------------------------------------------

    @cached_property
    def text_lines(self) -> DataFrame:
        """Numbered non-empty lines of every staged text file (CSV, fixed width, JSON), read in one pass."""
        srcs = [x.source for x in self.contracts.of_kind(CSV, DRIFTING_CSV, FIXED_WIDTH, REST_API)]
        files = self.files.filter(F.col("source").isin(*srcs) & (F.col("file_format") != "rest_page"))
        return self._keep(text_lines(self.landing, files), by_source=True)

    def _lines_of(self, *kinds: str) -> DataFrame:
        return self.text_lines.filter(F.col("source").isin(*[x.source for x in self.contracts.of_kind(*kinds)]))

    def _split(self, kind: str, null_tokens: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
        """Headers and records of one kind of CSV. Headers are kept, as a filter on them would otherwise split every line of the files."""
        headers, records = header_and_records(self._lines_of(kind), null_tokens)
        return self._keep(headers), records

    @cached_property
    def _csv(self) -> tuple[DataFrame, DataFrame]:
        return self._split(CSV, CSV_NULL_TOKENS)

    @property
    def csv_headers(self) -> DataFrame:
        exp = expected_columns(self.contracts, (CSV,))
        h = self._csv[0]
        return h.withColumn("header_ok", F.coalesce(F.col("header") == exp, F.lit(False)))

    @property
    def csv_records(self) -> DataFrame:
        return self._csv[1]

    def csv_staged(self) -> DataFrame:
        c = self.contracts
        pos = positions_by_name(F.col("header"), field_names(c, (CSV,)))
        exp = expected_columns(c, (CSV,))
        return self.csv_records.select(
            *FILE_COLS, F.lit("").alias("tab"), "row_idx",
            values_at(F.col("values"), pos).alias("vals"),
            F.lit(None).cast("array<boolean>").alias("present"),
            F.coalesce(F.col("header") == exp, F.lit(False)).alias("checked"),
        )

    # --- drifting vendor CSV -------------------------------------------------------------------

    @cached_property
    def _drifting(self) -> tuple[DataFrame, DataFrame]:
        return self._split(DRIFTING_CSV, ("",))

    def drifting_spec(self) -> SourceSpec:
        return self.contracts.of_kind(DRIFTING_CSV)[0]

    @property
    def drifting_headers(self) -> DataFrame:
        """Per vendor-directory file: header, field positions and whether any required field is missing."""
        spec = self.drifting_spec()
        h = self._drifting[0].withColumn("positions", alias_positions(F.col("header"), spec))
        missing = F.lit(False)
        for i, r in enumerate(spec.fields):
            if r.required:
                missing = missing | F.try_element_at("positions", F.lit(i + 1)).isNull()
        return h.withColumn("drifted", missing)

    def drifting_staged(self) -> DataFrame:
        spec = self.drifting_spec()
        pos = alias_positions(F.col("header"), spec)
        missing = F.lit(False)
        for i, r in enumerate(spec.fields):
            if r.required:
                missing = missing | F.try_element_at(pos, F.lit(i + 1)).isNull()
        return self._drifting[1].select(
            *FILE_COLS, F.lit("").alias("tab"), "row_idx",
            values_at(F.col("values"), pos).alias("vals"),
            F.transform(pos, lambda p: p.isNotNull()).alias("present"),
            (~missing).alias("checked"),
        )

    # --- fixed width -------------------------------------------------------------------------

    @cached_property
    def claims_lines(self) -> DataFrame:
        return self._lines_of(FIXED_WIDTH).select(*FILE_COLS, "row_idx", "line")

    def claims_staged(self) -> DataFrame:
        out = None
        for spec in self.contracts.of_kind(FIXED_WIDTH):
            lines = self.claims_lines.filter(F.col("source") == spec.source)
            fields = fixed_width_fields(lines, spec, [*FILE_COLS, "row_idx"], numbers_as_double=False)
            df = fields.select(
                *FILE_COLS, F.lit("").alias("tab"), "row_idx",
                F.array(*[F.col(f"`{r.name}`") for r in spec.fields]).alias("vals"),
                F.lit(None).cast("array<boolean>").alias("present"),
                F.lit(True).alias("checked"),
            )
            out = df if out is None else out.unionByName(df)
        return out

    # --- rate catalog: REST pulls or JSON files ----------------------------------------------

    def catalog_spec(self) -> SourceSpec:
        return self.contracts.of_kind(REST_API)[0]

    @cached_property
    def rest(self) -> RestPulls:
        return RestPulls(self.landing, self.catalog_spec(), self._files_of((REST_API,), ("rest_page",)),
                         keep=self._keep if self.materialize else None)

    @cached_property
    def rest_pulls(self) -> DataFrame:
        return self.rest.pulls()

    @cached_property
    def _json(self) -> tuple[DataFrame, DataFrame]:
        spec = self.catalog_spec()
        formats = (JSON, JSON_LINES)
        return json_records(self._lines_of(REST_API).filter(F.col("file_format").isin(*formats)), self._files_of((REST_API,), formats), spec)

    @property
    def unreadable(self) -> DataFrame:
        """Delivered text files that can't be read, with a ``reason``: JSON that isn't valid throughout, CSV without a header line."""
        read = self.csv_headers.select("file_id").unionByName(self._drifting[0].select("file_id"))
        no_header = self._files_of((CSV, DRIFTING_CSV)).join(read, "file_id", "left_anti")
        return self._json[1].unionByName(no_header.select(*FILE_COLS, F.lit(NO_HEADER).alias("reason")))

    @cached_property
    def rest_records(self) -> DataFrame:
        return self.rest.records(self.rest_pulls)

    def catalog_records(self) -> DataFrame:
        return self.rest_records.unionByName(self._json[0])

    def catalog_staged(self) -> DataFrame:
        spec = self.catalog_spec()
        return self.catalog_records().select(
            *FILE_COLS, F.lit("").alias("tab"), "row_idx",
            F.array(*[F.col(c) for c in spec.field_names]).alias("vals"),
            F.lit(None).cast("array<boolean>").alias("present"),
            F.lit(True).alias("checked"),
        )

    # --- all sources -----------------------------------------------------------------------

    def staged(self, kinds: tuple[str, ...] | None = None) -> DataFrame:
        """Staged rows of all sources, or of the given kinds only (workbooks: expected tabs only).

        Only the readers of the requested kinds run.
        """
        makers = {
            WORKBOOK: self.workbook_staged, CSV: self.csv_staged, DRIFTING_CSV: self.drifting_staged,
            FIXED_WIDTH: self.claims_staged, REST_API: self.catalog_staged,
        }
        wanted = kinds or tuple(makers)
        parts = [makers[k]() for k in makers if k in wanted and self.contracts.of_kind(k)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*STAGED_COLS)

    def file_row_counts(self) -> DataFrame:
        """Rows each staged file yields under its format's reader: ``file_id, staged_rows``."""
        wb = self.workbook_rows.groupBy("file_id").count()
        csvs = self.csv_records.groupBy("file_id").count()
        drift = self._drifting[1].groupBy("file_id").count()
        claims = self.claims_lines.groupBy("file_id").count()
        js = self._json[0].groupBy("file_id").count()
        rest = self.rest_pulls.select("file_id", F.col("n_records").alias("count"))
        out = wb
        for p in (csvs, drift, claims, js, rest):
            out = out.unionByName(p)
        return out.withColumnRenamed("count", "staged_rows")

    def content_digests(self) -> DataFrame:
        """One SHA-256 per staged row of every file: ``file_id, digest``.

        Workbooks hash ``(tab, row_idx, cells)`` over all tabs; other files
        hash ``(row_idx, values)``, the values being the record's fields, the
        line, or the catalog record's fields.
        """
        from gatehouse.operators.ingest import row_digest
        from gatehouse.sources.workbook import cells_array

        spec = self.catalog_spec()
        blank = F.lit("")
        parts = [
            self.workbook_rows.select("file_id", row_digest(F.col("tab"), F.col("row_idx"), cells_array(F.col("w"), F.col("m"))).alias("digest")),
            self.csv_records.select("file_id", row_digest(blank, F.col("row_idx"), F.col("values")).alias("digest")),
            self._drifting[1].select("file_id", row_digest(blank, F.col("row_idx"), F.col("values")).alias("digest")),
            self.claims_lines.select("file_id", row_digest(blank, F.col("row_idx"), F.array("line")).alias("digest")),
            self.catalog_records().select(
                "file_id", row_digest(blank, F.col("row_idx"), F.array(*[F.col(c) for c in spec.expected_columns])).alias("digest")
            ),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def content_fingerprint(self) -> DataFrame:
        """``file_id, content_hash`` for every staged file (files without rows included)."""
        from gatehouse.operators.ingest import empty_fingerprint, fingerprint

        fp = fingerprint(self.content_digests())
        return self.files.select("file_id").distinct().join(fp, "file_id", "left").select(
            "file_id", F.coalesce(F.col("content_hash"), empty_fingerprint()).alias("content_hash")
        )

    def load_scan(self) -> DataFrame:
        """Per load and contract source: the file staged, its format, and its row count."""
        grid = loads(self.landing).select(
            "load_id", F.explode(F.array(*[F.lit(s) for s in self.contracts.sources])).alias("source")
        )
        return (
            grid.join(self.files.select("load_id", "source", "file_id", "file_format"), ["load_id", "source"], "left")
            .join(self.file_row_counts(), "file_id", "left")
            .select(
                "load_id", "source", "file_id", "file_format",
                F.col("file_id").isNotNull().alias("delivered"),
                F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
            )
        )


# DuckDB SQL over the same tables stating what load_scan returns; row counts per
# file come from the workbook, JSON and REST statements and from counts of kept lines.
def _load_scan_sql() -> str:
    from gatehouse.sources.rest import REST_PULLS_SQL
    from gatehouse.sources.text import JSON_RECORDS_SQL
    from gatehouse.sources.workbook import WORKBOOK_ROWS_SQL

    return f"""
WITH d AS (SELECT DISTINCT * FROM deliveries),
grid AS (SELECT l.load_id, s.source, s.kind FROM (SELECT DISTINCT load_id FROM d) l, source_specs s),
chosen AS (
  SELECT load_id, source, file_id, file_format FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id, source ORDER BY arrived_at DESC, file_id DESC) AS rn FROM d)
  WHERE rn = 1),
kept AS (
  SELECT x.file_id, s.kind
  FROM (SELECT file_id, line_no, regexp_replace(line, '\\r$', '') AS line FROM landed_lines) x
  JOIN (SELECT DISTINCT file_id, source, file_format FROM d) f USING (file_id)
  JOIN source_specs s USING (source)
  WHERE s.kind IN ('csv', 'drifting_csv', 'fixed_width')
    AND CASE WHEN x.line_no = 0 AND s.kind <> 'fixed_width' THEN regexp_replace(x.line, '^\\x{{FEFF}}', '') ELSE x.line END <> ''),
counts AS (
  SELECT file_id, count(*) AS n FROM ({WORKBOOK_ROWS_SQL}) GROUP BY file_id
  UNION ALL SELECT file_id, count(*) - 1 FROM kept WHERE kind IN ('csv', 'drifting_csv') GROUP BY file_id
  UNION ALL SELECT file_id, count(*) FROM kept WHERE kind = 'fixed_width' GROUP BY file_id
  UNION ALL SELECT file_id, count(*) FROM ({JSON_RECORDS_SQL}) GROUP BY file_id
  UNION ALL SELECT file_id, n_records FROM ({REST_PULLS_SQL}))
SELECT g.load_id, g.source, c.file_id, c.file_format, c.file_id IS NOT NULL AS delivered,
       CAST(coalesce(n.n, 0) AS BIGINT) AS staged_rows
FROM grid g LEFT JOIN chosen c USING (load_id, source) LEFT JOIN counts n ON n.file_id = c.file_id
"""


LOAD_SCAN_SQL = _load_scan_sql()


# DuckDB SQL over the same tables stating what alias_mapping returns.
def _alias_mapping_sql() -> str:
    from gatehouse.sources.text import FILE_HEADERS_SQL

    return """
WITH hl AS ({headers}),
fr AS (SELECT DISTINCT source, field, required, list_prepend(field, aliases) AS names FROM field_rules)
SELECT hl.file_id, hl.load_id, fr.field,
       CAST(list_min(list_filter(list_transform(fr.names, lambda n: list_position(hl.header, n)), lambda p: p IS NOT NULL AND p > 0)) AS INTEGER) AS position,
       fr.required,
       fr.required AND list_min(list_filter(list_transform(fr.names, lambda n: list_position(hl.header, n)), lambda p: p IS NOT NULL AND p > 0)) IS NULL AS missing
FROM hl JOIN fr USING (source)
WHERE hl.kind = 'drifting_csv'
""".format(headers=FILE_HEADERS_SQL)


ALIAS_MAPPING_SQL = _alias_mapping_sql()
