"""Readers for text files that landed as lines: CSV extracts, drifting vendor
CSVs, JSON files and fixed-width claims files.

Every file is read under its own header: the header is each file's first
non-empty line, found by a per-file aggregate, and records are split with a
JVM regular expression, never with another file's column order. Lines are
numbered with per-block offsets, so one very large file does not become one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.indexing import dense_index
from gatehouse.functions.values import CSV_NULL_TOKENS, PLAIN_NUMBER, split_csv, strip_bom, strip_cr, strip_space
from gatehouse.plans.contracts import CSV, DRIFTING_CSV, Contracts, SourceSpec
from gatehouse.sources.json_text import JSON, JSON_LINES, NO_TEXT, read_elements
from gatehouse.sources.tables import Landing

FILE_COLS = ("file_id", "load_id", "unit_code", "period", "source")


def _file_info(files: DataFrame) -> DataFrame:
    return files.select(*FILE_COLS)


def files_of_kind(landing: Landing, *kinds: str) -> DataFrame:
    sources = [s.source for s in landing.contracts.of_kind(*kinds)]
    return landing.files_of_sources(sources)


def text_lines(landing: Landing, files: DataFrame) -> DataFrame:
    """The non-empty lines of the given text files, numbered per file.

    ``files`` carries ``FILE_COLS`` and ``file_format``. One trailing carriage
    return is dropped from every line, and a leading U+FEFF from line 0 except
    in fixed-width files (where it counts as a character); lines then empty
    are skipped. ``row_idx`` is the 0-based rank of the kept line by
    ``line_no``. Every text reader derives from this one pass, so the lines
    table is shuffled once (on ``file_id``, which also clusters each file's
    blocks for the numbering) whatever the number of formats.
    """
    lines = landing.landed_lines.join(files.select("file_id", "file_format"), "file_id")
    line = strip_cr(F.col("line"))
    line = F.when((F.col("line_no") == 0) & (F.col("file_format") != "fixed_width"), strip_bom(line)).otherwise(line)
    kept = lines.select("file_id", "line_no", line.alias("line")).filter(F.col("line") != "")
    return dense_index(kept, ["file_id"], "line_no", info=files.select(*FILE_COLS, "file_format")).select(
        *FILE_COLS, "file_format", "row_idx", "line"
    )


def header_and_records(lines: DataFrame, null_tokens: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Per-file headers (header-only files included) and records, from numbered lines.

    The header is each file's first kept line; records follow it, renumbered
    from 0 and split as CSV under their own file's header.
    """
    headers = lines.filter(F.col("row_idx") == 0).select(*FILE_COLS, split_csv(F.col("line")).alias("header"))
    values = split_csv(F.col("line"))
    if null_tokens:
        values = F.transform(values, lambda v: F.when(~v.isin(*null_tokens), v))
    records = (
        lines.filter(F.col("row_idx") > 0)
        .join(headers.select("file_id", "header"), "file_id")
        .select(*FILE_COLS, (F.col("row_idx") - 1).alias("row_idx"), "header", values.alias("values"))
    )
    return headers, records


def _lines_of(landing: Landing, files: DataFrame | None, kinds: tuple[str, ...], formats: tuple[str, ...] | None = None) -> DataFrame:
    if files is None:
        files = files_of_kind(landing, *kinds)
        if formats:
            files = files.filter(F.col("file_format").isin(*formats))
    return text_lines(landing, files)


def csv_headers_and_records(landing: Landing, files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """System-of-record CSV extracts: the usual null tokens become null."""
    return header_and_records(_lines_of(landing, files, (CSV,)), CSV_NULL_TOKENS)


def drifting_headers_and_records(landing: Landing, files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Vendor directory CSVs: only an empty field is null."""
    return header_and_records(_lines_of(landing, files, (DRIFTING_CSV,)), ("",))


def csv_scan(landing: Landing) -> DataFrame:
    _, records = csv_headers_and_records(landing)
    return records.select("file_id", "load_id", "source", "row_idx", "header", "values")


def drifting_csv_scan(landing: Landing) -> DataFrame:
    _, records = drifting_headers_and_records(landing)
    return records.select("file_id", "load_id", "row_idx", "header", "values")


def landing_lines(landing: Landing, files: DataFrame | None = None) -> DataFrame:
    """Fixed-width lines: CR dropped, empty lines skipped, space-only lines and BOMs kept."""
    files = files if files is not None else landing.files("fixed_width")
    return text_lines(landing, files).select(*FILE_COLS, "row_idx", "line")


def landing_scan(landing: Landing) -> DataFrame:
    return landing_lines(landing).select("file_id", "load_id", "row_idx", "line")


# --- fixed width ---------------------------------------------------------------------------


def fixed_width_slice(spec: SourceSpec, name: str):
    """The unstripped slice of a field; shorter or empty where the line ends first."""
    r = spec.rule(name)
    if r.start_pos is None or r.width is None:
        return F.lit(None).cast("string")
    return F.substring(F.col("line"), r.start_pos + 1, r.width)


def fixed_width_fields(lines: DataFrame, spec: SourceSpec, keep: list[str], numbers_as_double: bool) -> DataFrame:
    """``keep`` columns plus one column per field: the stripped slice, and for
    numeric fields the slice read as a plain number (null when it is not one;
    as text when ``numbers_as_double`` is false)."""
    stripped = lines.select(*keep, *[strip_space(fixed_width_slice(spec, r.name)).alias(r.name) for r in spec.fields])
    out = []
    for r in spec.fields:
        c = F.col(f"`{r.name}`")
        if r.numeric:
            d = F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))
            c = d if numbers_as_double else F.when(d.isNotNull(), c)
        out.append(c.alias(r.name))
    return stripped.select(*keep, *out)


def fixed_width_parse(landing: Landing) -> DataFrame:
    contracts = landing.contracts
    spec = next(s for s in contracts.of_kind("fixed_width"))
    lines = landing_lines(landing, landing.files_of_sources([spec.source]))
    return fixed_width_fields(lines, spec, ["file_id", "load_id", "row_idx"], numbers_as_double=True)


# --- JSON ------------------------------------------------------------------------------------


def json_records(lines: DataFrame, files: DataFrame, spec: SourceSpec) -> tuple[DataFrame, DataFrame]:
    """Records of JSON files on the source's expected columns, and the files that can't be read.

    ``lines`` are numbered lines, ``files`` the files they belong to with
    ``FILE_COLS``; a file without lines can't be read either. The second table
    is ``FILE_COLS`` and ``reason``.
    """
    elements, verdicts = read_elements(lines.select("file_id", "file_format", "row_idx", "line"), spec.expected_columns)
    info = files.select(*FILE_COLS)
    records = elements.join(info, "file_id").select(
        *FILE_COLS, "row_idx", *[F.col("values")[i].alias(c) for i, c in enumerate(spec.expected_columns)]
    )
    readable = verdicts.where("reason is null").select("file_id")
    unreadable = info.join(readable, "file_id", "left_anti").join(verdicts, "file_id", "left").select(
        *FILE_COLS, F.coalesce("reason", F.lit(NO_TEXT)).alias("reason")
    )
    return records, unreadable


def json_scan(landing: Landing) -> DataFrame:
    spec = catalog_spec(landing.contracts)
    files = landing.files(JSON, JSON_LINES).filter(F.col("source") == spec.source)
    records, _ = json_records(text_lines(landing, files), files, spec)
    return records.select("file_id", "load_id", "row_idx", *spec.expected_columns)


def catalog_spec(contracts: Contracts) -> SourceSpec:
    return next(s for s in contracts.of_kind("rest_api"))


# DuckDB SQL over the same tables stating what landing_scan returns.
FIXED_WIDTH_LINES_SQL = """
WITH f AS (SELECT DISTINCT file_id, load_id FROM deliveries WHERE file_format = 'fixed_width'),
l AS (SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS line FROM landed_lines)
SELECT f.file_id, f.load_id, row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) - 1 AS row_idx, l.line
FROM l JOIN f USING (file_id)
WHERE l.line <> ''
"""


# DuckDB SQL over the same tables stating what json_scan returns.
JSON_RECORDS_SQL = """
WITH f AS (SELECT DISTINCT file_id, load_id FROM deliveries WHERE file_format = 'json' AND source = 'vendor_rate_catalog'),
l AS (
  SELECT file_id, line_no,
         CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') ELSE regexp_replace(line, '\\r$', '') END AS line
  FROM landed_lines),
d AS (
  SELECT f.file_id, f.load_id, string_agg(l.line, chr(10) ORDER BY l.line_no) AS doc
  FROM l JOIN f USING (file_id) GROUP BY f.file_id, f.load_id),
e AS (
  SELECT file_id, load_id, unnest(json_extract(doc, '$[*]')) AS el, generate_subscripts(json_extract(doc, '$[*]'), 1) - 1 AS row_idx
  FROM d WHERE json_valid(doc) AND json_type(doc) = 'ARRAY')
SELECT file_id, load_id, CAST(row_idx AS BIGINT) AS row_idx,
       json_extract_string(el, '$.rate_id') AS rate_id, json_extract_string(el, '$.vendor_code') AS vendor_code,
       json_extract_string(el, '$.labor_category') AS labor_category, json_extract_string(el, '$.hourly_rate_usd') AS hourly_rate_usd,
       json_extract_string(el, '$.cycle') AS cycle, json_extract_string(el, '$.updated_at') AS updated_at
FROM e
"""


# DuckDB SQL over the same tables: the header line of every CSV and vendor directory
# file as the readers take it (first kept line, split at commas; header lines carry no quotes).
FILE_HEADERS_SQL = """
SELECT f.file_id, f.load_id, f.source, s.kind, string_split(h.line, ',') AS header
FROM (SELECT DISTINCT d.file_id, d.load_id, d.source FROM deliveries d) f
JOIN source_specs s USING (source)
JOIN (
  SELECT file_id, arg_min(line, line_no) AS line FROM (
    SELECT file_id, line_no,
           CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') ELSE regexp_replace(line, '\\r$', '') END AS line
    FROM landed_lines)
  WHERE line <> '' GROUP BY file_id) h USING (file_id)
WHERE s.kind IN ('csv', 'drifting_csv')
"""


# DuckDB SQL over the same tables stating what csv_scan returns.
CSV_RECORDS_SQL = """
WITH k AS (SELECT * FROM (
SELECT f.file_id, f.load_id, f.source, s.kind, x.line_no,
       CASE WHEN x.line_no = 0 THEN regexp_replace(regexp_replace(x.line, '\\r$', ''), '^\\x{FEFF}', '') ELSE regexp_replace(x.line, '\\r$', '') END AS line
FROM landed_lines x JOIN (SELECT DISTINCT file_id, load_id, source FROM deliveries) f USING (file_id) JOIN source_specs s USING (source)
) WHERE kind = 'csv' AND line <> ''),
n AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS i FROM k),
h AS (SELECT file_id, list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1), lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END) AS header FROM n WHERE i = 0)
SELECT n.file_id, n.load_id, n.source, n.i - 1 AS row_idx, h.header,
       list_transform(list_transform(regexp_extract_all(n.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1), lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END), lambda v: CASE WHEN v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE v END) AS values
FROM n JOIN h USING (file_id) WHERE n.i > 0
"""

# DuckDB SQL over the same tables stating what drifting_csv_scan returns.
DRIFTING_RECORDS_SQL = """
WITH k AS (SELECT * FROM (
SELECT f.file_id, f.load_id, f.source, s.kind, x.line_no,
       CASE WHEN x.line_no = 0 THEN regexp_replace(regexp_replace(x.line, '\\r$', ''), '^\\x{FEFF}', '') ELSE regexp_replace(x.line, '\\r$', '') END AS line
FROM landed_lines x JOIN (SELECT DISTINCT file_id, load_id, source FROM deliveries) f USING (file_id) JOIN source_specs s USING (source)
) WHERE kind = 'drifting_csv' AND line <> ''),
n AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS i FROM k),
h AS (SELECT file_id, list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1), lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END) AS header FROM n WHERE i = 0)
SELECT n.file_id, n.load_id, n.i - 1 AS row_idx, h.header,
       list_transform(list_transform(regexp_extract_all(n.line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1), lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END), lambda v: CASE WHEN v = '' THEN NULL ELSE v END) AS values
FROM n JOIN h USING (file_id) WHERE n.i > 0
"""

# DuckDB SQL over the same tables stating what fixed_width_parse returns (offsets from field_rules;
# a missing start is where the previous field ends).
FIXED_WIDTH_FIELDS_SQL = """
WITH fr AS (SELECT DISTINCT position, field, dtype, start_pos, width FROM field_rules WHERE source = 'vendor_claims_extract'),
o AS (SELECT field, dtype, width, coalesce(start_pos, lag(start_pos + width) OVER (ORDER BY position), 0) AS start FROM fr),
f AS (SELECT DISTINCT file_id, load_id FROM deliveries WHERE file_format = 'fixed_width' AND source = 'vendor_claims_extract'),
l AS (SELECT file_id, line_no, regexp_replace(line, '\\r$', '') AS line FROM landed_lines),
k AS (SELECT f.file_id, f.load_id, row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) - 1 AS row_idx, l.line
      FROM l JOIN f USING (file_id) WHERE l.line <> ''),
v AS (SELECT k.file_id, k.load_id, k.row_idx, o.field,
             regexp_replace(substring(k.line, o.start + 1, o.width), '^[\\s\\p{Z}\\x{85}\\x{0B}]+|[\\s\\p{Z}\\x{85}\\x{0B}]+$', '', 'g') AS t
      FROM k, o),
n AS (SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(t AS DOUBLE) END AS d FROM v)
SELECT file_id, load_id, row_idx,
       max(t) FILTER (WHERE field = 'claim_ref') AS claim_ref,
       max(t) FILTER (WHERE field = 'vendor_code') AS vendor_code,
       max(t) FILTER (WHERE field = 'plant') AS plant,
       max(d) FILTER (WHERE field = 'amount_cents') AS amount_cents,
       max(t) FILTER (WHERE field = 'status_code') AS status_code,
       max(d) FILTER (WHERE field = 'cycle') AS cycle
FROM n GROUP BY file_id, load_id, row_idx
"""
