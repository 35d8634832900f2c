"""What published loads say over time: gaps, unusual values, late rows and vendor histories.

All of it is about current loads only, one per business unit and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators.measures import EQUAL_WITHIN
from gatehouse.operators.reports import load_arrivals


def published_gaps(deliveries: DataFrame, current: DataFrame) -> DataFrame:
    """The longest runs of periods for which a unit has no current load, up to the latest period of any unit.

    ``n_held`` counts periods with loads that were all held, ``n_undelivered``
    those without any load; ``ongoing`` marks runs that last until the end.
    """
    latest = F.lit(deliveries.agg(F.max("period")).first()[0]).cast("bigint")
    units = deliveries.groupBy("unit_code").agg(F.min("period").alias("_first"))
    periods = units.select("unit_code", F.explode(F.sequence("_first", latest)).alias("period"))
    delivered = deliveries.select("unit_code", "period").distinct().withColumn("_delivered", F.lit(True))
    missing = periods.join(current.select("unit_code", "period"), ["unit_code", "period"], "left_anti").join(delivered, ["unit_code", "period"], "left")
    # Successive periods have the same distance from their rank.
    run = F.col("period") - F.row_number().over(Window.partitionBy("unit_code").orderBy("period"))
    return missing.withColumn("_run", run).groupBy("unit_code", "_run").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.count("_delivered").alias("n_held"),
        F.count_if(F.col("_delivered").isNull()).alias("n_undelivered"),
    ).select("unit_code", "first_period", "last_period", "n_held", "n_undelivered", (F.col("last_period") == latest).alias("ongoing"))


def unusual_measures(reports: DataFrame, current: DataFrame, history: int = 12, factor: float = 2.0) -> DataFrame:
    """Report values of current loads against the median of the unit's own ``history`` values before, and whether they are off by ``factor``."""
    key = ["unit_code", "report", "measure", "plant"]
    before = Window.partitionBy(*key).orderBy("period").rowsBetween(-history, -1)
    rows = reports.join(current.select("load_id", "unit_code", "period"), "load_id")
    rows = rows.withColumn("_past", F.array_sort(F.collect_list("value").over(before))).withColumn("n_history", F.size("_past").cast("bigint"))
    upper, lower = (F.try_element_at("_past", F.floor((F.col("n_history") + k) / 2).cast("int")) for k in (2, 1))
    rows = rows.withColumn("expected", F.when(F.col("n_history") > 0, (F.coalesce(lower, upper) + upper) / 2))
    low, high = F.col("expected") / factor, F.col("expected") * factor
    unusual = (F.col("value") < low * (1 - EQUAL_WITHIN)) | (F.col("value") > high * (1 + EQUAL_WITHIN))
    return rows.select("load_id", "report", "measure", "plant", "value", "n_history", "expected", F.coalesce(unusual, F.lit(False)).alias("unusual"))


def with_shares(sums: DataFrame) -> DataFrame:
    """Sums per measure, plant, month and lag with the running total over lags and its share of the whole."""
    month = Window.partitionBy("measure", "plant", "month")
    running = F.sum("value").over(month.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0))
    return sums.select("*", running.alias("cumulative"), F.sum("value").over(month).alias("_all")).select(
        *sums.columns, "cumulative", F.try_divide(100 * F.col("cumulative"), F.col("_all")).alias("share_pct")
    )


def vendor_history(directory: DataFrame, current: DataFrame, tracked: Sequence[str] = ("status",)) -> DataFrame:
    """From which period to which a vendor had the same tracked values, per business unit.

    ``directory`` holds the published directory rows. Each current load is a
    snapshot of its unit, with vendors or without. A vendor's run ends at the
    next snapshot that lists it with other values or not at all. Case and
    surrounding white space make no difference.
    """
    by_unit = Window.partitionBy("unit_code").orderBy("period")
    snapshots = current.select("load_id", "unit_code", "period", F.row_number().over(by_unit).alias("nth"), F.lead("period").over(by_unit).alias("next_period"))
    values = F.array(*[F.col(f"`{f}`").cast("string") for f in tracked])
    upper = "abcdefghijklmnopqrstuvwxyz"
    plain = F.transform(values, lambda v: F.translate(F.regexp_replace(v, r"(?U)^\s+|\s+$", ""), upper, upper.upper()))
    listed = directory.select("load_id", "vendor_id", values.alias("tracked"), plain.alias("plain")).join(snapshots, "load_id")
    vendor = Window.partitionBy("unit_code", "vendor_id").orderBy("nth")
    same = (F.lag("nth").over(vendor) == F.col("nth") - 1) & F.lag("plain").over(vendor).eqNullSafe(F.col("plain"))
    runs = listed.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("new").over(vendor))
    return runs.groupBy("unit_code", "vendor_id", "run").agg(
        F.min_by("tracked", "nth").alias("tracked"), F.min("period").alias("valid_from"), F.max_by("next_period", "nth").alias("valid_to"), F.count("*").alias("n_snapshots")
    ).drop("run")


def due_loads(deliveries: DataFrame, decisions: DataFrame, marks: DataFrame) -> DataFrame:
    """Which loads bring new periods, taking each unit's loads in order of arrival: published, held or skipped.

    A file is new if its period is above the mark of its stream. Published
    loads raise the marks, and held ones don't. A clean load that is skipped
    has no period above them, so a stream's mark is always the highest period
    of the clean loads before, or its mark in ``marks(unit_code, source, mark)``.
    """
    order = load_arrivals(deliveries).select("load_id", "last_arrival").join(decisions.select("load_id", "published"), "load_id")
    files = deliveries.groupBy("load_id", "unit_code", "source", "period").agg(F.count_distinct("file_id").alias("n")).join(order, "load_id")
    before = Window.partitionBy("unit_code", "source").orderBy("last_arrival", "load_id").rowsBetween(Window.unboundedPreceding, -1)
    start = marks.select("unit_code", "source", F.nanvl(F.col("mark"), F.lit(None).cast("double")).alias("mark"))
    files = files.join(start, ["unit_code", "source"], "left")
    mark = F.greatest("mark", F.max(F.when(F.col("published"), F.col("period").cast("double"))).over(before))
    new = files.withColumn("_mark", mark).withColumn("_new", F.when(F.col("_mark").isNull() | (F.col("period") > F.col("_mark")), F.col("n")).otherwise(0))
    return new.groupBy("load_id").agg(
        F.min("unit_code").alias("unit_code"), F.min("period").alias("period"), F.sum("_new").alias("n_new_files"), F.first("published").alias("_clean")
    ).select(
        "load_id", "unit_code", "period", "n_new_files",
        F.when(F.col("n_new_files") == 0, "skipped").when(F.col("_clean"), "published").otherwise("held").alias("outcome"),
    )
