"""A profile of every contract field over all staged rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.checks import derived_values
from gatehouse.plans.contracts import FIXED_WIDTH, Contracts, SourceSpec

# Ranks of the quantiles are off by at most one part in this many of the rows.
QUANTILE_ACCURACY = 2000
LOW, HIGH = 0.01, 0.99


def _source_profile(rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """One pass over the ``derived_values`` of a source: counts and mergeable sketches for all of its fields at once, then one row per field."""
    factor = F.coalesce("_f", F.lit(1.0)) if "_f" in rows.columns else F.lit(1.0)
    totals, fields = [F.count("*").alias("n_rows")], []
    for i, rule in enumerate(spec.fields):
        totals.append(F.count_if(F.col(f"_m{i}")).alias(f"m{i}"))
        numbers = [F.lit(None).cast(t) for t in ("bigint", "double", "double", "array<double>")]
        if rule.numeric:
            number = F.col(f"_d{i}") * factor if rule.name == spec.value_field else F.col(f"_d{i}")
            totals += [
                F.count_if(~F.col(f"_m{i}") & ~F.col(f"_n{i}")).alias(f"b{i}"), F.min(number).alias(f"lo{i}"), F.max(number).alias(f"hi{i}"),
                F.percentile_approx(number, [LOW, HIGH], QUANTILE_ACCURACY).alias(f"q{i}"),
            ]
            numbers = [F.col(f"{c}{i}") for c in ("b", "lo", "hi", "q")]
        fields.append(F.struct(
            F.lit(rule.name).alias("field"), F.col(f"m{i}").alias("n_missing"), numbers[0].alias("n_not_numeric"),
            numbers[1].alias("min_number"), numbers[2].alias("max_number"), numbers[3][0].alias("p01"), numbers[3][1].alias("p99"),
        ))
    return rows.agg(*totals).select(F.lit(spec.source).alias("source"), "n_rows", F.inline(F.array(*fields)))


def _distinct_values(rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """Exact counts of distinct values; a value's repeats are dropped before anything is shuffled."""
    values = []
    for i, rule in enumerate(spec.fields):
        text = F.col(f"_d{i}").cast("string") if spec.kind == FIXED_WIDTH and rule.numeric else F.when(~F.col(f"_m{i}"), F.col(f"_v{i}"))
        values.append(F.struct(F.lit(i).alias("nth"), text.alias("value")))
    found = rows.select(F.inline(F.array(*values))).filter(F.col("value").isNotNull()).distinct().groupBy("nth").agg(F.count("*").alias("n_distinct"))
    return found.select(F.lit(spec.source).alias("source"), F.array(*[F.lit(r.name) for r in spec.fields])[F.col("nth")].alias("field"), "n_distinct")


def field_profile(staged: DataFrame, contracts: Contracts) -> DataFrame:
    """Per source and field: rows, missing and distinct values, and for numeric fields what the numbers are like.

    Numbers are in canonical units where the row's unit is known. ``p01`` and
    ``p99`` are actual values whose rank is off by at most one in
    ``QUANTILE_ACCURACY``. A source without rows has counts of 0.
    """
    specs = [contracts[s] for s in contracts.sources]
    rows = {s.source: derived_values(staged.filter(F.col("source") == s.source), s, []) for s in specs}
    profiles = reduce(DataFrame.unionByName, [_source_profile(rows[s.source], s) for s in specs])
    distinct = reduce(DataFrame.unionByName, [_distinct_values(rows[s.source], s) for s in specs])
    return profiles.join(distinct, ["source", "field"], "left").select(
        "source", "field", "n_rows", "n_missing", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "n_not_numeric", "min_number", "max_number", "p01", "p99",
    )
