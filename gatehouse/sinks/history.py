"""Report measures over time, from published data only.

The sums of each published load are computed once and kept. A later run adds
only loads that are new or were published again; the history itself adds up
the kept sums of the loads that are current then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators.measures import BY_NAME, REPORTS, RETURN_RATE
from gatehouse.operators.published import with_shares
from gatehouse.operators.reports import current_loads
from gatehouse.plans.contracts import SourceSpec
from gatehouse.sinks.publish import Publisher
from gatehouse.sources.tables import read_or_empty

RETURNS, SHIPMENTS = "returns_this_period", "shipments_this_period"
PARTS_SCHEMA = "load_id bigint, _version bigint, parts array<struct<measure:string,plant:string,value:double>>"

# The measures that can be added up over loads. Published loads have no repeated or missing keys, so rows are counted.
SUMMED = {label: BY_NAME[name] for _, label, name in REPORTS if name in BY_NAME and BY_NAME[name].reducer != "count_distinct"}


def summed(rows: DataFrame, spec: SourceSpec, *keys: Column) -> DataFrame:
    """``measure, plant, value`` for each of ``keys``, from published rows of one workbook source."""
    amount = F.lit(None).cast("double")
    if spec.value_field:
        factor = F.create_map(*[F.lit(x) for unit in spec.units.items() for x in unit])
        amount = F.col(f"`{spec.value_field}`") * F.try_element_at(factor, F.col(f"`{spec.unit_field}`"))
    sums = rows.groupBy(*keys, F.col("tab").alias("plant")).agg(
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("sum_canonical"), F.count("*").cast("double").alias("count_rows")
    )
    names = [c for c in sums.columns if c not in ("plant", "sum_canonical", "count_rows")]
    values = [F.struct(F.lit(label).alias("measure"), "plant", F.col(m.reducer).alias("value")) for label, m in SUMMED.items() if m.source == spec.source]
    return sums.select(*names, F.inline(F.array(*values)))


def period_restatement(publisher: Publisher, current: DataFrame) -> DataFrame:
    """How much of each month's measures came with which delay: a row's own month against the period of its load."""
    loads = publisher.readable_loads().join(current.select("load_id"), "load_id", "left_semi")
    parts = []
    for source in sorted({m.source for m in SUMMED.values()}):
        spec = publisher.contracts[source]
        month = F.col(f"`{spec.watermark_column}`").cast("bigint")
        parts.append(summed(publisher.read_table(source, loads=loads), spec, month.alias("month"), (F.col("period") - month).alias("lag")))
    return with_shares(reduce(DataFrame.unionByName, parts).select("measure", "plant", "month", "lag", "value"))


class MeasureHistory:
    def __init__(self, publisher: Publisher):
        self.publisher, self.path = publisher, f"{publisher.root}/measure_parts"

    def _kept(self) -> DataFrame:
        return read_or_empty(self.publisher.spark, self.path, PARTS_SCHEMA).dropDuplicates(["load_id", "_version"])

    def _source_parts(self, source: str, loads: DataFrame) -> DataFrame:
        """``load_id, measure, plant, value`` for the loads' published rows of one source."""
        return summed(self.publisher.read_table(source, loads=loads), self.publisher.contracts[source], F.col("load_id"))

    def refresh(self) -> None:
        """Keep the sums of readable loads that have none yet."""
        new = self.publisher.readable_loads().join(self._kept(), ["load_id", "_version"], "left_anti").select("load_id", "_version")
        if new.isEmpty():
            return
        parts = reduce(DataFrame.unionByName, [self._source_parts(s, new) for s in sorted({m.source for m in SUMMED.values()})])
        per_load = parts.groupBy("load_id").agg(F.collect_list(F.struct("measure", "plant", "value")).alias("parts"))
        new.join(per_load, "load_id", "left").write.mode("append").parquet(self.path)

    def measures(self, deliveries: DataFrame) -> DataFrame:
        """One row per measure, plant and period over all current loads, with the change against the period before."""
        readable = self.publisher.readable_loads().select("load_id", "_version")
        current = current_loads(readable, deliveries).select("load_id", "unit_code", "period")
        parts = self._kept().join(readable, ["load_id", "_version"], "left_semi").join(current, "load_id").select("unit_code", "period", F.inline("parts"))
        sums = parts.groupBy("measure", "plant", "period").agg(F.sum("value").alias("value"), F.count_distinct("unit_code").alias("n_units"))
        shipments = sums.filter(F.col("measure") == SHIPMENTS).select("plant", "period", F.col("value").alias("_shipments"))
        share = F.coalesce(F.try_divide(100 * F.col("value"), F.col("_shipments")), F.lit(0.0))
        rate = sums.filter(F.col("measure") == RETURNS).join(shipments, ["plant", "period"], "left").select(
            F.lit(RETURN_RATE).alias("measure"), "plant", "period", share.alias("value"), "n_units"
        )
        before = Window.partitionBy("measure", "plant").orderBy("period")
        previous = F.when(F.lag("period").over(before) == F.col("period") - 1, F.lag("value").over(before))
        return sums.unionByName(rate).withColumn("previous_value", previous).withColumn(
            "change_pct", F.try_divide(100 * (F.col("value") - F.col("previous_value")), F.col("previous_value"))
        )
