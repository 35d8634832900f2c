"""Contract checks. Each returns violation rows; none collects anything.

Row checks (null, type, range, unit) for every source are generated from the
contracts as one ``CASE source WHEN ...`` expression that yields an array of
violation structs per row, so a single pass over the staged rows evaluates
every rule in whole-stage codegen. Duplicate keys are found with a partial
aggregation on the key's hash (a hot key is pre-counted map-side) and semi joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.values import PLAIN_NUMBER, is_missing, strip_space
from gatehouse.plans.contracts import FIXED_WIDTH, WORKBOOK, Contracts, SourceSpec
from gatehouse.plans.warehouse import written

VIOLATION_COLS = ("load_id", "source", "tab", "row_idx", "field", "check_name", "value")

MISSING_REQUIRED_TAB = "missing_required_tab"
HEADER_MISALIGNED = "merged_header_misaligned"
HEADER_DRIFT = "csv_header_drift"
FIELD_MISALIGNED = "fixed_width_field_misaligned"
NULL_REQUIRED = "null_in_required_field"
TYPE_MISMATCH = "type_mismatch"
OUT_OF_RANGE = "out_of_range_value"
UNEXPECTED_UNIT = "unexpected_unit_value"
DUPLICATE_KEY = "duplicate_natural_key"
RECONCILIATION_MISMATCH = "reconciliation_mismatch"
MISSING_SOURCE = "missing_source"
UNREADABLE_FILE = "unreadable_file"

_ITEM = "struct<field:string,check_name:string,value:string>"


def violations(df: DataFrame, *, row_idx: Column | None = None, field: Column | None = None,
               check: str, value: Column | None = None, tab: Column | None = None) -> DataFrame:
    """Shape any DataFrame with ``load_id, source`` into violation rows."""
    return df.select(
        "load_id",
        "source",
        (tab if tab is not None else F.col("tab")).cast("string").alias("tab"),
        (row_idx if row_idx is not None else F.lit(None)).cast("bigint").alias("row_idx"),
        (field if field is not None else F.lit(None)).cast("string").alias("field"),
        F.lit(check).alias("check_name"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
    )


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "load_id bigint, source string, tab string, row_idx bigint, field string, check_name string, value string"
    )


def _v(i: int) -> Column:
    return F.try_element_at(F.col("vals"), F.lit(i + 1))


def _present(i: int) -> Column:
    return F.coalesce(F.try_element_at(F.col("present"), F.lit(i + 1)), F.lit(True))


def _item(field: str, check: str, value: Column | None) -> Column:
    return F.struct(
        F.lit(field).alias("field"), F.lit(check).alias("check_name"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
    )


def unit_factor(spec: SourceSpec) -> Column:
    """Factor of the row's unit to the canonical unit; null for an unknown or null unit."""
    if not spec.unit_field or not spec.units:
        return F.lit(None).cast("double")
    m = F.create_map(*[x for u, f in sorted(spec.units.items()) for x in (F.lit(u), F.lit(f))])
    return F.try_element_at(m, _v(spec.index(spec.unit_field)))


def derived_values(df: DataFrame, spec: SourceSpec, keys: list[str]) -> DataFrame:
    """Per-field columns computed once, in small steps, for the row checks of ``spec``.

    ``_v{i}`` value, ``_p{i}`` present (if ``df`` tells), ``_m{i}`` missing, ``_t{i}`` stripped
    text, ``_n{i}`` plain number, ``_d{i}`` its value, ``_f`` unit factor.
    Separate projections keep every expression small and let each derived
    value be computed once per row instead of once per rule that reads it.
    """
    n = len(spec.fields)
    base = df.select(
        *keys,
        *[_v(i).alias(f"_v{i}") for i in range(n)],
        *[_present(i).alias(f"_p{i}") for i in range(n) if "present" in df.columns],
    )
    numeric = [i for i, r in enumerate(spec.fields) if r.numeric]
    step = base.select(
        "*",
        *[is_missing(F.col(f"_v{i}")).alias(f"_m{i}") for i in range(n)],
        *[strip_space(F.col(f"_v{i}")).alias(f"_t{i}") for i in numeric],
    )
    step = step.select("*", *[F.coalesce(F.col(f"_t{i}").rlike(PLAIN_NUMBER), F.lit(False)).alias(f"_n{i}") for i in numeric])
    step = step.select("*", *[F.when(F.col(f"_n{i}"), F.col(f"_t{i}").try_cast("double")).alias(f"_d{i}") for i in numeric])
    if spec.unit_field and spec.units:
        m = F.create_map(*[x for u, f in sorted(spec.units.items()) for x in (F.lit(u), F.lit(f))])
        step = step.select("*", F.try_element_at(m, F.col(f"_v{spec.index(spec.unit_field)}")).alias("_f"))
    return step


def failures(rows: DataFrame, keys: list[str | Column], checks: list[tuple[Column, Column]]) -> DataFrame:
    """Violation rows for every check that a row fails, given as ``(condition, item)``.

    Few rows fail any check, so items are only built for those that do.
    """
    fails = [F.coalesce(condition, F.lit(False)) for condition, _ in checks]
    any_fails = reduce(Column.__or__, fails, F.lit(False))
    items = F.array_compact(F.array(*[F.when(condition, item) for condition, item in checks]).cast(f"array<{_ITEM}>"))
    return rows.withColumn("_fails", any_fails).select(*keys, F.inline(F.when(F.col("_fails"), items))).select(*VIOLATION_COLS)


def source_row_checks(spec: SourceSpec, *, has_factor: bool = False, unit_check: bool | None = None,
                      only: tuple[str, ...] | None = None) -> list[tuple[Column, Column]]:
    """The checks of one row of ``derived_values`` columns of ``spec``, each with the violation struct of a row that fails.

    Null check on non-nullable fields; type check on present numeric values
    (not for fixed-width sources, whose unparsable numbers are already null);
    range check in canonical units on values that are numbers; unit check on
    workbooks with a unit field. A missing value gets no type or range row and
    a mistyped value no range row.
    """
    if unit_check is None:
        unit_check = spec.kind == WORKBOOK and bool(spec.unit_field)
    type_check = spec.kind != FIXED_WIDTH
    want = set(only or (NULL_REQUIRED, TYPE_MISMATCH, OUT_OF_RANGE, UNEXPECTED_UNIT))
    checks: list[tuple[Column, Column]] = []
    for i, r in enumerate(spec.fields):
        v, pres, miss = F.col(f"_v{i}"), F.col(f"_p{i}"), F.col(f"_m{i}")
        if not r.nullable and NULL_REQUIRED in want:
            checks.append((pres & miss, _item(r.name, NULL_REQUIRED, None)))
        if not r.numeric:
            continue
        d = F.col(f"_d{i}")
        bad_type = ~F.col(f"_n{i}")
        if r.dtype == "int":
            bad_type = bad_type | ~F.coalesce(d == F.rint(d), F.lit(False))
        if type_check and TYPE_MISMATCH in want:
            checks.append((pres & ~miss & bad_type, _item(r.name, TYPE_MISMATCH, v)))
        if (r.min_value is not None or r.max_value is not None) and OUT_OF_RANGE in want:
            x = d
            if r.name == spec.value_field and has_factor:
                x = x * F.coalesce(F.col("_f"), F.lit(1.0))
            out = F.lit(False)
            if r.min_value is not None:
                out = out | (x < F.lit(r.min_value))
            if r.max_value is not None:
                out = out | (x > F.lit(r.max_value))
            checks.append((pres & ~miss & ~bad_type & F.coalesce(out, F.lit(False)), _item(r.name, OUT_OF_RANGE, v)))
    if unit_check and UNEXPECTED_UNIT in want and spec.unit_field:
        u = F.col(f"_v{spec.index(spec.unit_field)}")
        ok = F.coalesce(u.isin(*sorted(spec.units)), F.lit(False)) if spec.units else F.lit(False)
        checks.append((~ok, _item(spec.unit_field, UNEXPECTED_UNIT, u)))
    return checks


def row_checks(staged: DataFrame, contracts: Contracts, specs: list[SourceSpec] | None = None,
               only: tuple[str, ...] | None = None) -> DataFrame:
    """Null, type, range and unit violations of the checked staged rows.

    Each source is checked in its own straight-line projection (rows of a
    source are selected by a filter that prunes the staged table's source
    partitions), and the results are stacked.
    """
    specs = specs if specs is not None else [contracts[s] for s in contracts.sources]
    keys = ["load_id", "source", "tab", "row_idx"]
    out = None
    for spec in specs:
        rows = staged.filter(F.col("checked") & (F.col("source") == spec.source))
        d = derived_values(rows, spec, keys)
        v = failures(d, keys, source_row_checks(spec, has_factor="_f" in d.columns, only=only))
        out = v if out is None else out.unionByName(v)
    return out


def key_of(contracts: Contracts, specs: list[SourceSpec]) -> Column:
    """The natural key of a staged row as exact text (JSON of the key values; nulls kept)."""
    expr = F.lit(None).cast("string")
    for spec in specs:
        key = F.to_json(F.array(*[_v(spec.index(k)) for k in spec.natural_key]))
        expr = F.when(F.col("source") == spec.source, key).otherwise(expr)
    return expr


def duplicate_keys(staged: DataFrame, contracts: Contracts, specs: list[SourceSpec] | None = None) -> DataFrame:
    """Every checked row whose natural key repeats within its load, source and tab."""
    specs = specs if specs is not None else [contracts[s] for s in contracts.sources]
    keys = ["load_id", "source", "tab", "_key"]
    checked = staged.filter(F.col("checked") & F.col("source").isin(*[s.source for s in specs]))
    # Only the hashes of all keys are shuffled; the keys themselves are compared where hashes repeat.
    parts = []
    for spec in specs:
        key = [_v(spec.index(k)) for k in spec.natural_key]
        given = [k.isNull() for k in key]  # a hash skips nulls
        parts.append(checked.filter(F.col("source") == spec.source).withColumn("_hash", F.xxhash64("load_id", "source", "tab", *key, *given)))
    hashed = reduce(DataFrame.unionByName, parts)
    again = written(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_hash"))
    rows = hashed.join(again, "_hash", "left_semi").select("load_id", "source", "tab", "row_idx", key_of(contracts, specs).alias("_key"))
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*keys)
    return violations(rows.join(repeated, keys, "left_semi"), row_idx=F.col("row_idx"), check=DUPLICATE_KEY)


# --- structural checks --------------------------------------------------------------------------


def missing_tabs(files: DataFrame, tabs: DataFrame, contracts: Contracts) -> DataFrame:
    """One row per staged workbook file and expected tab it lacks (exact names)."""
    exp = F.lit(None).cast("array<string>")
    for s in contracts.of_kind(WORKBOOK):
        exp = F.when(F.col("source") == s.source, F.array(*[F.lit(t) for t in s.expected_tabs])).otherwise(exp)
    wanted = files.filter(F.col("source").isin(*[s.source for s in contracts.of_kind(WORKBOOK)])).select(
        "file_id", "load_id", "source", F.explode(exp).alias("tab")
    )
    absent = wanted.join(tabs.select("file_id", "tab"), ["file_id", "tab"], "left_anti")
    return violations(absent, check=MISSING_REQUIRED_TAB)


def bad_headers(headers: DataFrame) -> DataFrame:
    """Tabs or files whose header is not exactly the expected column list."""
    return headers.filter(~F.col("header_ok"))


def header_drift(drifting_headers: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per vendor-directory file and required field with no matching header column."""
    out = None
    for i, r in enumerate(spec.fields):
        if not r.required:
            continue
        df = violations(
            drifting_headers.filter(F.try_element_at("positions", F.lit(i + 1)).isNull()), field=F.lit(r.name), check=HEADER_DRIFT, tab=F.lit("")
        )
        out = df if out is None else out.unionByName(df)
    return out


def record_length(lines: DataFrame, spec: SourceSpec) -> DataFrame:
    """Lines whose character length differs from the record length."""
    bad = lines.filter(F.length("line") != F.lit(spec.record_length))
    return violations(bad, row_idx=F.col("row_idx"), check=FIELD_MISALIGNED, value=F.col("line"), tab=F.lit(""))


def field_patterns(lines: DataFrame, spec: SourceSpec) -> DataFrame:
    """On lines of the right length, each unstripped slice not matching its whole pattern."""
    checks = []
    for r in spec.fields:
        if not r.pattern or r.start_pos is None or r.width is None:
            continue
        sl = F.substring(F.col("line"), r.start_pos + 1, r.width)
        checks.append((~sl.rlike(r"\A(?:" + r.pattern + r")\z"), _item(r.name, FIELD_MISALIGNED, sl)))
    right = lines.filter(F.length("line") == F.lit(spec.record_length))
    return failures(right, ["load_id", "source", F.lit("").alias("tab"), "row_idx"], checks)


# DuckDB SQL over the same tables stating what check_record_length returns.
WRONG_LENGTH_LINES_SQL = """
WITH f AS (SELECT DISTINCT d.file_id, d.load_id, d.source FROM deliveries d JOIN source_specs s USING (source)
           WHERE d.file_format = 'fixed_width' AND s.kind = 'fixed_width'),
l AS (SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS line FROM landed_lines),
k AS (SELECT f.load_id, f.source, row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) - 1 AS row_idx, l.line
      FROM l JOIN f USING (file_id) WHERE l.line <> '')
SELECT k.load_id, k.source, k.row_idx, k.line AS value, 'fixed_width_field_misaligned' AS check_name
FROM k JOIN source_specs s USING (source)
WHERE length(k.line) <> s.record_length
"""


# DuckDB SQL over the same tables stating what check_missing_tab returns.
MISSING_TABS_SQL = """
WITH f AS (
  SELECT DISTINCT d.file_id, d.load_id, d.source FROM deliveries d JOIN source_specs s USING (source)
  WHERE s.kind = 'workbook' AND d.file_format = 'xlsx'),
w AS (SELECT f.file_id, f.load_id, f.source, unnest(s.expected_tabs) AS tab FROM f JOIN source_specs s USING (source))
SELECT w.load_id, w.source, w.tab, 'missing_required_tab' AS check_name
FROM w WHERE NOT EXISTS (SELECT 1 FROM sheet_cells c WHERE c.file_id = w.file_id AND c.tab = w.tab)
"""


def _bad_headers_sql() -> str:
    from gatehouse.sources.text import FILE_HEADERS_SQL
    from gatehouse.sources.workbook import MERGED_HEADER_SQL

    return f"""
WITH mh AS ({MERGED_HEADER_SQL}),
hl AS ({FILE_HEADERS_SQL})
SELECT mh.load_id, mh.source, mh.tab, mh.header, 'merged_header_misaligned' AS check_name
FROM mh JOIN source_specs s USING (source)
WHERE list_contains(s.expected_tabs, mh.tab)
  AND (mh.header IS DISTINCT FROM s.expected_columns OR list_contains(list_transform(mh.header, lambda x: x IS NULL), true))
UNION ALL
SELECT hl.load_id, hl.source, '' AS tab, hl.header, 'merged_header_misaligned'
FROM hl JOIN source_specs s USING (source)
WHERE hl.kind = 'csv' AND hl.header IS DISTINCT FROM s.expected_columns
"""


def _header_drift_sql() -> str:
    from gatehouse.sources.staging import ALIAS_MAPPING_SQL

    return f"""
SELECT a.load_id, 'vendor_directory_feed' AS source, a.field, 'csv_header_drift' AS check_name
FROM ({ALIAS_MAPPING_SQL}) a WHERE a.missing
"""


# DuckDB SQL over the same tables stating what check_header and check_header_drift return.
BAD_HEADERS_SQL = _bad_headers_sql()
HEADER_DRIFT_SQL = _header_drift_sql()
