"""Operational reports over deliveries, gate decisions and violations.

All of them are small aggregations over the manifest or over tables the gate
wrote; the only per-row work is on staged rows (``missing_values`` and
``redelivery_diff``), which is reduced per key before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.values import is_missing
from gatehouse.plans.contracts import Contracts

EPOCH_YEAR = 2010  # period 0 is January 2010


def period_end(period: F.Column) -> F.Column:
    """Midnight starting the month after period ``p`` (no time zone)."""
    nxt = period + 1
    return F.make_timestamp_ntz(
        (F.lit(EPOCH_YEAR) + F.floor(nxt / 12)).cast("int"), (nxt % 12 + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def late_arrival_report(deliveries: DataFrame, contracts: Contracts) -> DataFrame:
    """Deliveries that landed after ``late_window_hours`` past the end of their period."""
    hours = F.lit(None).cast("bigint")
    for s in contracts.specs.values():
        hours = F.when(F.col("source") == s.source, F.lit(s.late_window_hours)).otherwise(hours)
    d = deliveries.select("file_id", "load_id", "unit_code", "source", "period", "arrived_at").distinct()
    due = F.timestamp_add("HOUR", hours, period_end(F.col("period")))
    late_us = F.timestamp_diff("MICROSECOND", due, F.col("arrived_at"))
    return d.withColumn("_late", late_us).filter(F.col("_late") > 0).select(
        "file_id", "load_id", "unit_code", "source", "period", "arrived_at",
        (F.col("_late") / F.lit(3_600_000_000.0)).alias("hours_late"),
    )


def delivery_completeness(deliveries: DataFrame, contracts: Contracts) -> DataFrame:
    """Per load: sources delivered, sources missing (sorted), first and last arrival."""
    all_sources = F.array(*[F.lit(s) for s in contracts.sources])
    return deliveries.groupBy("load_id").agg(
        F.min("unit_code").alias("unit_code"),
        F.min("period").alias("period"),
        F.count_distinct("source").alias("n_delivered"),
        F.collect_set("source").alias("_got"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    ).select(
        "load_id", "unit_code", "period", F.col("n_delivered").cast("bigint"),
        F.array_sort(F.array_except(all_sources, F.col("_got"))).alias("missing_sources"),
        "first_arrival", "last_arrival",
    )


def load_arrivals(deliveries: DataFrame) -> DataFrame:
    """Per load: unit, period and its latest file arrival."""
    return deliveries.groupBy("load_id").agg(
        F.min("unit_code").alias("unit_code"), F.min("period").alias("period"), F.max("arrived_at").alias("last_arrival")
    )


def current_loads(published: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per unit and period of the loads in ``published(load_id)``: the current one (latest
    arrival, then larger load_id), how many were published and the superseded ones."""
    pub = published.select("load_id").join(load_arrivals(deliveries), "load_id")
    return pub.groupBy("unit_code", "period").agg(
        F.max(F.struct("last_arrival", "load_id")).alias("_cur"),
        F.count(F.lit(1)).alias("n_published"),
        F.collect_list("load_id").alias("_all"),
    ).select(
        "unit_code", "period", F.col("_cur.load_id").alias("load_id"), F.col("n_published").cast("bigint"),
        F.array_sort(F.array_remove("_all", F.col("_cur.load_id"))).alias("superseded"),
    )


def hold_rate_by_unit(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("unit_code").agg(
        F.count_distinct("load_id").alias("n_loads"),
        F.count_distinct(F.when(~F.col("published"), F.col("load_id"))).alias("n_held"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    ).select(
        "unit_code", F.col("n_loads").cast("bigint"), F.col("n_held").cast("bigint"),
        (F.lit(100.0) * F.col("n_held") / F.col("n_loads")).alias("held_pct"),
        "first_period", "last_period",
    )


def violations_by_check(violations: DataFrame, decisions: DataFrame) -> DataFrame:
    v = violations.join(decisions.select("load_id", "period"), "load_id")
    return v.groupBy("period", "source", "check_name").agg(
        F.count(F.lit(1)).alias("n_violations"), F.count_distinct("load_id").alias("n_loads")
    ).select("period", "source", "check_name", F.col("n_violations").cast("bigint"), F.col("n_loads").cast("bigint"))


def missing_values(staged: DataFrame, files: DataFrame, contracts: Contracts) -> DataFrame:
    """Per load, delivered source and contract field: staged rows and missing values.

    One aggregation per (load, source) counts the missing values of every
    field position at once; the small result is then unpivoted to one row
    per field. Delivered sources without rows give zeros.
    """
    width = max(len(s.fields) for s in contracts.specs.values())
    counts = staged.groupBy("load_id", "source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(is_missing(F.try_element_at("vals", F.lit(i + 1))).cast("int")).alias(f"_m{i}") for i in range(width)],
    )
    names = F.lit(None).cast("array<string>")
    for s in contracts.specs.values():
        names = F.when(F.col("source") == s.source, F.array(*[F.lit(f) for f in s.field_names])).otherwise(names)
    delivered = files.select("load_id", "source").distinct()
    j = delivered.join(counts, ["load_id", "source"], "left").withColumn("_names", names)
    per_field = F.transform(
        F.col("_names"),
        lambda n, i: F.struct(
            n.alias("field"),
            F.coalesce(F.try_element_at(F.array(*[F.col(f"_m{k}") for k in range(width)]), i + 1), F.lit(0)).alias("n_missing"),
        ),
    )
    return j.select("load_id", "source", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), F.inline(per_field)).select(
        "load_id", "source", "field", "n_rows", F.col("n_missing").cast("bigint")
    )


def header_drift_profile(headers: DataFrame) -> DataFrame:
    """``headers``: ``source, file_id, period, header, accepted`` per file (and tab)."""
    return headers.groupBy("source", "header").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.min(F.col("accepted").cast("int")).cast("boolean").alias("accepted"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    ).select("source", "header", F.col("n_files").cast("bigint"), "accepted", "first_period", "last_period")


def redelivery_pairs(deliveries: DataFrame) -> DataFrame:
    """Each load after the first of its unit and period, with the load before it."""
    la = load_arrivals(deliveries)
    w = Window.partitionBy("unit_code", "period").orderBy("last_arrival", "load_id")
    return la.withColumn("previous_load_id", F.lag("load_id").over(w)).filter(F.col("previous_load_id").isNotNull()).select(
        "unit_code", "period", "load_id", "previous_load_id"
    )


def redelivered(deliveries: DataFrame) -> DataFrame:
    """The deliveries of loads that are compared with another load of their unit and period; no other files need to be read."""
    pairs = redelivery_pairs(deliveries)
    compared = pairs.select(F.explode(F.array("load_id", "previous_load_id")).alias("load_id"))
    return deliveries.join(compared, "load_id", "left_semi")


def key_signatures(staged: DataFrame, contracts: Contracts) -> DataFrame:
    """Per load, source and natural key: an order-free signature of the multiset of its rows.

    The signature is the row count plus two sums of 64-bit row hashes, so no
    key's rows are ever collected together.
    """
    key = F.lit(None).cast("string")
    for s in contracts.specs.values():
        k = F.to_json(F.array(F.col("tab"), *[F.try_element_at("vals", F.lit(s.index(n) + 1)) for n in s.natural_key]))
        key = F.when(F.col("source") == s.source, k).otherwise(key)
    row = F.to_json(F.struct("tab", "vals"))
    return staged.withColumn("_key", key).withColumn("_row", row).groupBy("load_id", "source", "_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64("_row").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.xxhash64(F.lit("#"), "_row").cast("decimal(38,0)")).alias("_h2"),
    ).select("load_id", "source", "_key", F.struct("_n", "_h1", "_h2").alias("_sig"))


def redelivery_diff(staged: DataFrame, files: DataFrame, deliveries: DataFrame, contracts: Contracts) -> DataFrame:
    pairs = redelivery_pairs(deliveries)
    sigs = key_signatures(staged, contracts)
    both = (
        pairs.join(files.select("load_id", "source"), "load_id")
        .join(files.select(F.col("load_id").alias("previous_load_id"), "source"), ["previous_load_id", "source"])
    )
    now = both.join(sigs, ["load_id", "source"]).select("load_id", "source", "_key", F.col("_sig").alias("_a"))
    before = both.join(sigs.withColumnRenamed("load_id", "previous_load_id"), ["previous_load_id", "source"]).select(
        "load_id", "source", "_key", F.col("_sig").alias("_b")
    )
    diff = now.join(before, ["load_id", "source", "_key"], "full_outer").groupBy("load_id", "source").agg(
        F.count(F.when(F.col("_b").isNull(), 1)).alias("keys_added"),
        F.count(F.when(F.col("_a").isNull(), 1)).alias("keys_removed"),
        F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_a") != F.col("_b")), 1)).alias("keys_changed"),
        F.coalesce(F.sum(F.col("_a._n")), F.lit(0)).alias("rows_now"),
    )
    return both.join(diff, ["load_id", "source"], "left").select(
        "unit_code", "period", "source", "load_id", "previous_load_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("keys_added", "keys_removed", "keys_changed", "rows_now")],
    )


def reconciliation_report(comparison: DataFrame) -> DataFrame:
    """``comparison``: the full-outer totals comparison of eligible loads."""
    outcome = F.when(F.coalesce(F.col("failed"), F.lit(False)), F.lit("fail")).when(
        F.col("pct_diff").isNotNull(), F.lit("pass")
    ).otherwise(F.lit("skipped"))
    return comparison.select("load_id", "source", "plant", "sheet_total", "sor_total", "pct_diff", outcome.alias("outcome"))


def gate_scorecard(decisions: DataFrame, violations: DataFrame, seeded: DataFrame) -> DataFrame:
    """Per defect type seeded into loads: loads gated, held, and caught, which is held with that check named.

    ``seeded(load_id, defect_type)`` may repeat rows, and a load counts once
    for each of its defects. Loads logged only without a defect count as
    ``clean``, which always has a row; those held among them were held wrongly
    or have a defect that was not logged.
    """
    labels = seeded.groupBy("load_id").agg(F.array_distinct(F.collect_list("defect_type")).alias("_types")).select(
        "load_id", F.explode(F.when(F.size("_types") > 0, F.col("_types")).otherwise(F.array(F.lit(None).cast("string")))).alias("defect_type")
    )
    named = violations.select("load_id", F.col("check_name").alias("defect_type"), F.lit(True).alias("_named")).distinct()
    scored = labels.join(decisions.select("load_id", "published"), "load_id").join(named, ["load_id", "defect_type"], "left")
    counts = [
        F.count("published").alias("n_loads"), F.count_if(~F.col("published")).alias("n_held"),
        F.count_if(~F.col("published") & F.col("_named")).alias("n_caught"),
    ]
    defects = scored.filter(F.col("defect_type").isNotNull()).groupBy("defect_type").agg(*counts)
    clean = scored.filter(F.col("defect_type").isNull()).agg(*counts).withColumn("defect_type", F.lit("clean"))
    return defects.unionByName(clean)


# DuckDB SQL over the same tables stating what delivery_completeness returns.
DELIVERY_COMPLETENESS_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries),
l AS (
  SELECT load_id, min(unit_code) AS unit_code, min(period) AS period, count(DISTINCT source) AS n_delivered,
         min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
  FROM d GROUP BY load_id),
m AS (
  SELECT l.load_id, s.source FROM l, source_specs s
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.load_id = l.load_id AND d.source = s.source))
SELECT l.load_id, l.unit_code, l.period, l.n_delivered,
       coalesce((SELECT list(m.source ORDER BY m.source) FROM m WHERE m.load_id = l.load_id), []::VARCHAR[]) AS missing_sources,
       l.first_arrival, l.last_arrival
FROM l
"""

# DuckDB SQL over the same tables stating what late_arrival_report returns.
LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT file_id, load_id, unit_code, source, period, arrived_at FROM deliveries),
x AS (
  SELECT d.*, make_timestamp(CAST(2010 + (period + 1) // 12 AS BIGINT), CAST((period + 1) % 12 + 1 AS BIGINT), 1, 0, 0, 0)
              + to_hours(CAST(s.late_window_hours AS BIGINT)) AS due
  FROM d JOIN source_specs s USING (source))
SELECT file_id, load_id, unit_code, source, period, arrived_at,
       (epoch_us(arrived_at) - epoch_us(due)) / 3600000000.0 AS hours_late
FROM x WHERE arrived_at > due
"""
