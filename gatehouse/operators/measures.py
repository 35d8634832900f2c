"""Per-plant measures of the workbooks and the reports built from them.

Three reducers cover all nine measures: a sum of values converted to the
canonical unit, a row count, and an exact distinct count of a key. Each
workbook source is reduced in one aggregation that yields all of its
measures; plants are the expected tabs present in the workbook, joined from
the tab list so that a tab with a header and no rows gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.values import to_double
from gatehouse.operators.checks import unit_factor
from gatehouse.plans.contracts import Contracts

SUM_TYPE = "decimal(38,9)"


@dataclass(frozen=True)
class Measure:
    """A named per-plant reducer over one workbook source."""

    name: str
    source: str
    reducer: str  # "sum_canonical", "count_rows" or "count_distinct"
    key_field: str | None = None


# The nine measures: name, workbook source, reducer and (for distinct counts) the key field.
MEASURES = (
    Measure("shipped_kg_total", "shipment_log", "sum_canonical"),
    Measure("shipment_count_rows", "shipment_log", "count_rows"),
    Measure("shipment_count_distinct", "shipment_log", "count_distinct", "Order ID"),
    Measure("returns_volume_l_total", "returns_register", "sum_canonical"),
    Measure("return_count_rows", "returns_register", "count_rows"),
    Measure("downtime_hours_total", "downtime_log", "sum_canonical"),
    Measure("downtime_count_rows", "downtime_log", "count_rows"),
    Measure("complaint_count_rows", "complaint_tracker", "count_rows"),
)
BY_NAME = {m.name: m for m in MEASURES}

RETURN_RATE = "return_rate_pct"


def sources_of(name: str) -> list[str]:
    """The workbook sources that a measure reads."""
    return ["returns_register", "shipment_log"] if name == RETURN_RATE else [BY_NAME[name].source]


# Reports: (report, label in the report, measure) in report order.
REPORTS = (
    ("shipment_performance", "shipped_kg_total", "shipped_kg_total"),
    ("shipment_performance", "shipments_this_period", "shipment_count_rows"),
    ("returns_and_quality", "returns_volume_l_total", "returns_volume_l_total"),
    ("returns_and_quality", "returns_this_period", "return_count_rows"),
    ("returns_and_quality", "shipments_this_period", "shipment_count_distinct"),
    ("returns_and_quality", "return_rate_pct", "return_rate_pct"),
    ("downtime_and_reliability", "downtime_hours_total", "downtime_hours_total"),
    ("downtime_and_reliability", "downtime_events_this_period", "downtime_count_rows"),
    ("complaint_summary", "complaints_this_period", "complaint_count_rows"),
)


def _reducer(m: Measure, contracts: Contracts) -> Column:
    spec = contracts[m.source]
    if m.reducer == "count_rows":
        return F.count(F.lit(1))
    if m.reducer == "count_distinct":
        return F.count_distinct(F.try_element_at("vals", F.lit(spec.index(m.key_field) + 1)))
    value = to_double(F.try_element_at("vals", F.lit(spec.index(spec.value_field) + 1))) * unit_factor(spec)
    # Exact as a decimal; values too large for one are added as doubles.
    exact = value.try_cast(SUM_TYPE)
    exact_sum = F.coalesce(F.try_sum(exact).cast("double"), F.sum(exact.cast("double")), F.lit(0.0))
    return exact_sum + F.coalesce(F.sum(F.when(exact.isNull(), value)), F.lit(0.0))


def _zero(m: Measure) -> Column:
    return F.lit(0.0) if m.reducer == "sum_canonical" else F.lit(0).cast("bigint")


def source_measures(staged: DataFrame, tabs: DataFrame, contracts: Contracts, source: str) -> DataFrame:
    """All measures of one workbook source per load and expected tab present: one aggregation."""
    ms = [m for m in MEASURES if m.source == source]
    agg = staged.filter(F.col("source") == source).groupBy("load_id", F.col("tab").alias("plant")).agg(
        *[_reducer(m, contracts).alias(m.name) for m in ms]
    )
    present = tabs.filter(F.col("expected") & (F.col("source") == source)).select(
        "load_id", F.col("tab").alias("plant")
    ).distinct()
    return present.join(agg, ["load_id", "plant"], "left").select(
        "load_id", "plant", *[F.coalesce(F.col(m.name), _zero(m)).alias(m.name) for m in ms]
    )


def measure(staged: DataFrame, tabs: DataFrame, contracts: Contracts, name: str) -> DataFrame:
    """One measure as ``load_id, plant, value`` (sums as double, counts as bigint)."""
    if name == RETURN_RATE:
        return return_rate(staged, tabs, contracts)
    m = BY_NAME[name]
    df = source_measures(staged, tabs, contracts, m.source)
    v = F.col(name).cast("double") if m.reducer == "sum_canonical" else F.col(name).cast("bigint")
    return df.select("load_id", "plant", v.alias("value"))


def _rate(returns: Column, distinct: Column) -> Column:
    return F.coalesce(F.try_divide(F.lit(100.0) * returns.cast("double"), F.nullif(distinct, F.lit(0)).cast("double")), F.lit(0.0))


def return_rate(staged: DataFrame, tabs: DataFrame, contracts: Contracts) -> DataFrame:
    """100 * returns rows / distinct shipments of the same tab; 0.0 when there are none."""
    ret = measure(staged, tabs, contracts, "return_count_rows").withColumnRenamed("value", "_r")
    dist = measure(staged, tabs, contracts, "shipment_count_distinct").withColumnRenamed("value", "_d")
    return ret.join(dist, ["load_id", "plant"], "left").select("load_id", "plant", _rate(F.col("_r"), F.col("_d")).alias("value"))


def render_reports(staged: DataFrame, tabs: DataFrame, contracts: Contracts) -> DataFrame:
    """All reports as one long table ``load_id, report, measure, plant, value``.

    One aggregation per workbook source; the return rate is a join of two of
    their results; the wide results are unpivoted and stacked.
    """
    per_source = {}
    for src in sorted({m.source for m in MEASURES}):
        per_source[src] = source_measures(staged, tabs, contracts, src)
    ship = per_source["shipment_log"].select("load_id", "plant", "shipment_count_distinct")
    ret = per_source["returns_register"].join(ship.withColumnRenamed("shipment_count_distinct", "_d"), ["load_id", "plant"], "left")
    per_source["returns_register"] = ret.withColumn(RETURN_RATE, _rate(F.col("return_count_rows"), F.col("_d"))).drop("_d")
    parts = []
    for src, df in per_source.items():
        rows = [(rep, label, name) for rep, label, name in REPORTS if (BY_NAME.get(name) or BY_NAME["return_count_rows"]).source == src]
        stack = F.array(*[
            F.struct(F.lit(rep).alias("report"), F.lit(label).alias("measure"), F.col(name).cast("double").alias("value"))
            for rep, label, name in rows
        ])
        parts.append(df.select("load_id", "plant", F.inline(stack)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("load_id", "report", "measure", "plant", "value")


def measure_disagreements(staged: DataFrame, tabs: DataFrame, contracts: Contracts) -> DataFrame:
    """Shipment tabs where the row count and the distinct Order ID count differ."""
    df = source_measures(staged, tabs, contracts, "shipment_log")
    gap = F.col("shipment_count_rows") - F.col("shipment_count_distinct")
    return df.filter(gap != 0).select(
        "load_id", "plant",
        F.col("shipment_count_rows").cast("bigint").alias("rows_value"),
        F.col("shipment_count_distinct").cast("bigint").alias("distinct_value"),
        gap.cast("bigint").alias("gap"),
        F.format_string(
            "shipments_this_period differs by %d: %d shipment rows (every row, repeats and rows without an "
            "Order ID included) against %d distinct non-null Order IDs",
            gap, F.col("shipment_count_rows"), F.col("shipment_count_distinct"),
        ).alias("explanation"),
    )


EQUAL_WITHIN = 1e-9  # two values closer than this part of the larger one count as equal


def compare_measures(reports: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Where two measures of the reports disagree, per load and plant that has both.

    ``reports`` comes from ``render_reports``. Measures are named
    ``report.measure``, and an unknown name is an error.
    """
    names = {f"{report}.{label}" for report, label, _ in REPORTS}
    if unknown := {m for pair in pairs for m in pair} - names:
        raise ValueError(f"no such measure: {', '.join(sorted(unknown))}")
    pair = F.explode(F.array(*[F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b")) for a, b in dict.fromkeys(pairs)]))
    name = F.concat_ws(".", "report", "measure")
    values = reports.select("load_id", "plant", name.alias("name"), "value").select("*", pair.alias("p")).select("*", "p.*")
    both = values.groupBy("load_id", "plant", "measure_a", "measure_b").agg(
        F.max(F.when(F.col("name") == F.col("measure_a"), F.col("value"))).alias("value_a"),
        F.max(F.when(F.col("name") == F.col("measure_b"), F.col("value"))).alias("value_b"),
    )
    gap = F.col("value_a") - F.col("value_b")
    return both.filter(F.abs(gap) > EQUAL_WITHIN * F.greatest(F.abs("value_a"), F.abs("value_b"))).withColumn("gap", gap)


def distinct_orders_approx(staged: DataFrame, contracts: Contracts, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct Order IDs per business unit and plant over all loads (HyperLogLog++).

    Sketches are built map-side and merged, so a unit holding a large share
    of all rows costs no more than its share of the scan.
    """
    spec = contracts["shipment_log"]
    key = F.try_element_at("vals", F.lit(spec.index(spec.natural_key[0]) + 1))
    return staged.filter(F.col("source") == spec.source).groupBy("unit_code", F.col("tab").alias("plant")).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("estimate")
    )


# DuckDB SQL stating the per-tab measures, built from the workbook row and header
# statements: rows of a source's expected tabs present, fields found by header name.
_MEASURE_BASE_SQL = """
WITH wrows AS ({rows}),
hdr AS ({header}),
s AS (SELECT source, expected_tabs, value_field, unit_field, natural_key FROM source_specs WHERE source = '{source}'),
tabs AS (SELECT h.* FROM hdr h JOIN s USING (source) WHERE list_contains(s.expected_tabs, h.tab)),
vals AS (
  SELECT t.load_id, t.tab, r.row_idx,
         r.cells[list_position(t.header, s.value_field)] AS v,
         r.cells[list_position(t.header, s.unit_field)] AS u,
         r.cells[list_position(t.header, s.natural_key[1])] AS k
  FROM tabs t JOIN wrows r USING (file_id, tab) CROSS JOIN s),
num AS (
  SELECT *, CASE WHEN regexp_full_match(tv, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(tv AS DOUBLE) END AS d
  FROM (SELECT *, regexp_replace(v, '^[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}]+$', '', 'g') AS tv FROM vals)),
conv AS (
  SELECT n.*, n.d * uf.factor AS cv
  FROM num n LEFT JOIN (SELECT DISTINCT unit, factor FROM unit_factors WHERE source = '{source}') uf ON uf.unit = n.u)
SELECT t.load_id, t.tab AS plant, {value} AS value
FROM tabs t LEFT JOIN conv c ON c.load_id = t.load_id AND c.tab = t.tab
GROUP BY t.load_id, t.tab
"""


def _measure_sql(source: str, value: str) -> str:
    from gatehouse.sources.workbook import MERGED_HEADER_SQL, WORKBOOK_ROWS_SQL

    return _MEASURE_BASE_SQL.format(rows=WORKBOOK_ROWS_SQL, header=MERGED_HEADER_SQL, source=source, value=value)


_SUM = "coalesce(CAST(sum(CAST(c.cv AS DECIMAL(38,9))) AS DOUBLE), 0.0)"
_ROWS = "count(c.row_idx)"
_DISTINCT = "count(DISTINCT c.k)"

SHIPPED_KG_TOTAL_SQL = _measure_sql("shipment_log", _SUM)
SHIPMENT_COUNT_ROWS_SQL = _measure_sql("shipment_log", _ROWS)
SHIPMENT_COUNT_DISTINCT_SQL = _measure_sql("shipment_log", _DISTINCT)
RETURNS_VOLUME_L_TOTAL_SQL = _measure_sql("returns_register", _SUM)
RETURN_COUNT_ROWS_SQL = _measure_sql("returns_register", _ROWS)
DOWNTIME_HOURS_TOTAL_SQL = _measure_sql("downtime_log", _SUM)
DOWNTIME_COUNT_ROWS_SQL = _measure_sql("downtime_log", _ROWS)
COMPLAINT_COUNT_ROWS_SQL = _measure_sql("complaint_tracker", _ROWS)

# DuckDB SQL stating return_rate_pct from the two counts it divides.
RETURN_RATE_PCT_SQL = f"""
WITH r AS ({RETURN_COUNT_ROWS_SQL}), s AS ({SHIPMENT_COUNT_DISTINCT_SQL})
SELECT r.load_id, r.plant, coalesce(100.0 * r.value / nullif(s.value, 0), 0.0) AS value
FROM r LEFT JOIN s ON s.load_id = r.load_id AND s.plant = r.plant
"""
