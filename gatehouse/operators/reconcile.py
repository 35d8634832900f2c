"""Unit normalisation and reconciliation of workbook totals with the system of record.

Totals are summed as ``decimal(38, 9)`` of each converted value, so they do
not depend on partitioning or summation order, and the tolerance test is
made exactly in decimals: ``100 * |sheet - sor| > tolerance * |sor|``. Totals
with a value too large for that are summed and compared as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.values import to_double
from gatehouse.operators.checks import RECONCILIATION_MISMATCH, unit_factor
from gatehouse.plans.contracts import Contracts, SourceSpec

SUM_TYPE = "decimal(38,9)"
EXACT_BELOW = 1e26  # leaves room for a percentage of the total in a decimal


def total_of(value: Column) -> Column:
    """The sum of ``value``: ``exact`` as a decimal, or null if it doesn't fit one, and ``total`` as a double (0 without values)."""
    part = value.try_cast(SUM_TYPE)
    exact = F.when(F.count(value) == F.count(part), F.coalesce(F.try_sum(part), F.when(F.count(value) == 0, F.lit(0).cast(SUM_TYPE))))
    exact = F.when(F.abs(exact) < EXACT_BELOW, exact)
    return F.struct(exact.alias("exact"), F.coalesce(exact.cast("double"), F.sum(value), F.lit(0.0)).alias("total"))


def _by_source(specs: list[SourceSpec], make) -> Column:
    expr = F.lit(None)
    for s in specs:
        expr = F.when(F.col("source") == s.source, make(s)).otherwise(expr)
    return expr


def measured_sources(contracts: Contracts) -> list[SourceSpec]:
    return [s for s in contracts.of_kind("workbook") if s.unit_field and s.value_field]


def unit_normalize(staged: DataFrame, contracts: Contracts) -> DataFrame:
    """Each staged workbook row of a measured source with its value in the canonical unit."""
    specs = measured_sources(contracts)
    value = _by_source(specs, lambda s: to_double(F.try_element_at("vals", F.lit(s.index(s.value_field) + 1))) * unit_factor(s))
    unit = _by_source(specs, lambda s: F.lit(s.canonical_unit))
    return staged.filter(F.col("source").isin(*[s.source for s in specs])).select(
        "load_id", "source", "tab", "row_idx",
        value.cast("double").alias("canonical_value"), unit.cast("string").alias("canonical_unit"),
    )


def canonical_totals(staged: DataFrame, tabs: DataFrame, contracts: Contracts) -> DataFrame:
    """Per load, reconciled source and expected tab present: total converted value and rows summed."""
    specs = contracts.reconciled()
    names = [s.source for s in specs]
    norm = unit_normalize(staged.filter(F.col("source").isin(*names)), contracts)
    sums = norm.groupBy("load_id", "source", F.col("tab").alias("plant")).agg(
        total_of(F.col("canonical_value")).alias("_total"),
        F.count("canonical_value").alias("n_summed"),
    )
    present = tabs.filter(F.col("expected") & F.col("source").isin(*names)).select(
        "load_id", "source", F.col("tab").alias("plant")
    ).distinct()
    return present.join(sums, ["load_id", "source", "plant"], "left").select(
        "load_id", "source", "plant",
        F.when(F.col("_total").isNull(), F.lit(0).cast(SUM_TYPE)).otherwise(F.col("_total.exact")).alias("exact"),
        F.coalesce(F.col("_total.total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.col("n_summed"), F.lit(0)).cast("bigint").alias("n_summed"),
    )


def sor_totals(csv_staged: DataFrame, contracts: Contracts) -> DataFrame:
    """Per load, reconciled source and SoR plant value: the SoR total (months ignored)."""
    out = None
    for s in contracts.reconciled():
        sor = contracts[s.sor_source]
        plant_i = sor.index(sor.natural_key[0])
        val_i = sor.index(s.sor_value_field)
        df = csv_staged.filter(F.col("source") == s.sor_source).groupBy(
            "load_id", F.try_element_at("vals", F.lit(plant_i + 1)).alias("plant")
        ).agg(total_of(to_double(F.try_element_at("vals", F.lit(val_i + 1)))).alias("_t"))
        df = df.select("load_id", F.lit(s.source).alias("source"), "plant", F.col("_t.exact").alias("sor_exact"), F.col("_t.total").alias("sor_total"))
        out = df if out is None else out.unionByName(df)
    return out


def compare_totals(sheet: DataFrame, sor: DataFrame, contracts: Contracts, how: str = "inner") -> DataFrame:
    """Sheet and SoR totals side by side with the percent gap and pass/fail."""
    tol = F.lit(None).cast("decimal(20,6)")
    for s in contracts.reconciled():
        tol = F.when(F.col("source") == s.source, F.lit(s.tolerance_pct).cast("decimal(20,6)")).otherwise(tol)
    j = sheet.join(sor, ["load_id", "source", "plant"], how)
    sheet_d, sor_d = F.col("total"), F.col("sor_total")
    exactly = F.lit(100) * F.abs(F.col("exact") - F.col("sor_exact")) > tol * F.abs(F.col("sor_exact"))
    # An infinite record total differs from any workbook total, though no percentage can say so.
    roughly = (F.lit(100.0) * F.abs(sheet_d - sor_d) > tol.cast("double") * F.abs(sor_d)) | (F.abs(sor_d) == F.lit(float("inf")))
    return j.select(
        "load_id", "source", "plant",
        sheet_d.alias("sheet_total"), sor_d.alias("sor_total"),
        F.when(sor_d != 0, F.lit(100.0) * F.abs(sheet_d - sor_d) / F.abs(sor_d)).alias("pct_diff"),
        F.when((sor_d != 0) & sheet_d.isNotNull(), F.coalesce(exactly, roughly)).alias("failed"),
    )


def reconcile_failures(comparison: DataFrame) -> DataFrame:
    return comparison.filter(F.coalesce(F.col("failed"), F.lit(False))).select(
        "load_id", "source", "plant", "sheet_total", "sor_total", "pct_diff",
        F.lit(RECONCILIATION_MISMATCH).alias("check_name"),
    )
