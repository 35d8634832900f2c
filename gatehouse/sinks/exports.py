"""Text exports of published rows: fixed-width records, CSV under a requested
header, system-of-record CSV extracts and catalog JSON Lines.

Each export builds its lines with built-in string functions and writes one
file per load (and source): rows are clustered by load, sorted by row, and
written with ``partitionBy`` so each load lands in its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.values import csv_quote
from gatehouse.plans.contracts import SourceSpec


def fixed_width_field(value: Column, name: str, dtype: str, width: int) -> Column:
    """One field at its width: ints zero-filled after any minus sign, text right-padded.

    A value wider than its field stops the job with an error naming the field.
    """
    if dtype == "int":
        text = F.format_string(f"%0{width}d", value)
    else:
        text = F.coalesce(value.cast("string"), F.lit(""))
    too_long = F.length(text) > F.lit(width)
    return F.when(too_long, F.raise_error(F.concat(F.lit(f"value too long for field {name}: "), text))).otherwise(
        F.rpad(text, width, " ")
    )


def fixed_width_lines(typed: DataFrame, spec: SourceSpec) -> DataFrame:
    """``load_id, row_idx, line`` with every field placed at its offset."""
    placed = sorted((r for r in spec.fields if r.start_pos is not None and r.width is not None), key=lambda r: r.start_pos)
    pieces = []
    at = 0
    for r in placed:
        if r.start_pos > at:
            pieces.append(F.lit(" " * (r.start_pos - at)))
        pieces.append(fixed_width_field(F.col(f"`{r.name}`"), r.name, r.dtype, r.width))
        at = r.start_pos + r.width
    line = F.concat(*pieces)
    if spec.record_length and spec.record_length > at:
        line = F.rpad(line, spec.record_length, " ")
    return typed.select("load_id", "row_idx", line.alias("line"))


def write_lines_per_load(lines: DataFrame, path: str, order: str, extra_keys: tuple[str, ...] = ()) -> None:
    """Write ``line`` as text, one file per load (and extra key), lines in ``order``."""
    keys = [*extra_keys, "load_id"]
    (
        lines.repartition(*keys)
        .sortWithinPartitions(*keys, order)
        .select(*keys, F.col("line").alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .text(path)
    )


def plain_text(value: Column, dtype: str) -> Column:
    """A value as text; numbers are written without an exponent wherever a decimal can hold them."""
    text = value.cast("string")
    if dtype != "float":
        return text
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E") & digits.isNotNull() & (digits.cast("double") == value), digits).otherwise(text)


def with_header(rows: DataFrame, head_line: str, loads: DataFrame) -> DataFrame:
    """Numbered lines under a header line for each of ``loads(load_id)``, also for those without rows."""
    heads = loads.select("load_id", F.lit(0).cast("bigint").alias("line_no"), F.lit(head_line).alias("line"))
    return heads.unionByName(rows)


def mapped_csv_lines(typed: DataFrame, spec: SourceSpec, header: list[str], loads: DataFrame) -> DataFrame:
    """CSV lines under a requested header; names resolve by field name or alias, else empty."""
    by_name = {}
    for r in spec.fields:
        for n in r.names:
            by_name.setdefault(n, r)
    cells = []
    for name in header:
        r = by_name.get(name)
        if r is None:
            cells.append(F.lit(""))
        else:
            v = F.col(f"`{r.name}`")
            cells.append(csv_quote(plain_text(v, r.dtype)))
    head_line = ",".join(
        ('"' + h.replace('"', '""') + '"') if any(ch in h for ch in ',"\r\n') else h for h in header
    )
    rows = typed.select("load_id", (F.col("row_idx") + 1).alias("line_no"), F.concat_ws(",", *cells).alias("line"))
    return with_header(rows, head_line, loads)


def csv_extract_lines(typed: DataFrame, spec: SourceSpec, loads: DataFrame) -> DataFrame:
    """SoR extract lines: the expected header, then one quoted-as-needed line per row."""
    head_line = ",".join(spec.expected_columns)
    cells = [csv_quote(plain_text(F.col(f"`{r.name}`"), r.dtype)) for r in spec.fields]
    rows = typed.select("load_id", (F.col("row_idx") + 1).alias("line_no"), F.concat_ws(",", *cells).alias("line"))
    return with_header(rows, head_line, loads)


def json_lines(typed: DataFrame, spec: SourceSpec) -> DataFrame:
    """One JSON object per record with the contract fields; numbers as numbers, null as null."""
    obj = F.to_json(F.struct(*[F.col(f"`{r.name}`") for r in spec.fields]), {"ignoreNullFields": "false"})
    return typed.select("load_id", F.col("row_idx").alias("line_no"), obj.alias("line"))
