"""Publishing gated loads: one Parquet table per source, and the two ledgers.

Each run has a version. It appends its rows to the source tables, which are
partitioned by period, then its ledger rows, and at last one row to the table
of versions. Only that last step makes the run count: readers take the loads
that the ledger names under a finished version, and of each load only the rows
of its latest version. So a run that stops anywhere before its end exposes
nothing and is simply repeated, and a load that is published again replaces
its old rows in all tables at the same moment. Rows of held loads are never
written.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.values import to_double
from gatehouse.operators.reports import current_loads
from gatehouse.plans.contracts import Contracts, SourceSpec
from gatehouse.sources.tables import read_or_empty

PUBLISHED_LEDGER = "published_loads"
QUARANTINE_LEDGER = "quarantined_loads"
VERSIONS = "versions"
MARKS = "marks"

PUBLISHED_COLS = ("load_id", "month", "n_sources", "published_at")
QUARANTINE_COLS = ("load_id", "month", "checks", "failing_checks", "quarantined_at")
LEDGER_SCHEMAS = {
    PUBLISHED_LEDGER: "load_id bigint, month bigint, n_sources bigint, published_at timestamp, resent_file bigint, version bigint, state string",
    QUARANTINE_LEDGER: "load_id bigint, month bigint, checks array<string>, failing_checks array<string>, quarantined_at timestamp, version bigint, state string",
}

# States of a ledger row: a decision; a decision taken back to be made anew; a load withdrawn for good.
DECIDED, REOPENED, WITHDRAWN = "decided", "reopened", "withdrawn"


def table_path(root: str, source: str) -> str:
    return f"{root}/tables/{source}"


def typed_rows(staged: DataFrame, spec: SourceSpec) -> DataFrame:
    """Staged rows of one source with each field cast to its contract dtype."""
    cols = []
    for i, r in enumerate(spec.fields):
        v = F.try_element_at("vals", F.lit(i + 1))
        if r.dtype == "int":
            v = to_double(v).cast("bigint")
        elif r.dtype == "float":
            v = to_double(v)
        cols.append(v.cast(r.spark_type).alias(r.name))
    return staged.filter(F.col("source") == spec.source).select(
        "load_id", "unit_code", "period", "tab", "row_idx", *cols
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failing_check_list(violations: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per held load: exact violation count, sorted distinct check:source pairs and all
    check:source:detail strings sorted by code point.

    The lists are built per load, so their size is bounded by one load's rows.
    """
    held = decisions.filter(~F.col("published")).select("load_id")
    v = violations.join(held, "load_id", "left_semi").select(
        "load_id",
        F.concat_ws(":", "check_name", "source").alias("_pair"),
        F.concat_ws(":", "check_name", "source", F.coalesce(F.col("detail"), F.lit(""))).alias("_item"),
    )
    return v.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_failing"),
        F.array_sort(F.collect_set("_pair")).alias("checks"),
        F.array_sort(F.collect_list("_item")).alias("failing_checks"),
    )


class Publisher:
    """The published tables and ledgers under ``root``."""

    def __init__(self, spark: SparkSession, root: str, contracts: Contracts):
        self.spark = spark
        self.root = root.rstrip("/")
        self.contracts = contracts

    # --- ledgers ---------------------------------------------------------------------------

    def ledger_path(self, name: str) -> str:
        return f"{self.root}/ledgers/{name}"

    def _entries(self, name: str) -> DataFrame:
        """Ledger rows of finished versions that no later row takes back; ``state`` is then decided or withdrawn."""
        finished = read_or_empty(self.spark, self.ledger_path(VERSIONS), "version bigint")
        rows = read_or_empty(self.spark, self.ledger_path(name), LEDGER_SCHEMAS[name]).join(finished, "version", "left_semi")
        last = F.max(F.when(F.col("state") != DECIDED, F.struct("version", "state"))).over(Window.partitionBy("load_id"))
        rows = rows.withColumn("_last", last)
        later = F.col("_last").isNull() | (F.col("version") > F.col("_last.version"))
        gone = (F.col("state") == WITHDRAWN) & (F.col("version") == F.col("_last.version"))
        return rows.filter(((F.col("state") == DECIDED) & later) | gone).drop("_last")

    def _first_rows(self, name: str, cols: Sequence[str]) -> DataFrame:
        first = F.min_by(F.struct(*cols), "version").alias("_r")
        return self._entries(name).filter(F.col("state") == DECIDED).groupBy(F.col("load_id").alias("_id")).agg(first).select("_r.*")

    def published_ledger(self) -> DataFrame:
        """One row per published load: the first that was written for it."""
        return self._first_rows(PUBLISHED_LEDGER, PUBLISHED_COLS)

    def quarantine_ledger(self) -> DataFrame:
        """One row per held load: the first that was written for it."""
        return self._first_rows(QUARANTINE_LEDGER, QUARANTINE_COLS)

    def readable_loads(self) -> DataFrame:
        """``load_id, _version, resent_file``: which rows of which loads readers may see."""
        latest = F.max(F.struct("version", "resent_file")).alias("_r")
        return self._entries(PUBLISHED_LEDGER).filter(F.col("state") == DECIDED).groupBy("load_id").agg(latest).select(
            "load_id", F.col("_r.version").alias("_version"), F.col("_r.resent_file").alias("resent_file")
        )

    def _append(self, name: str, rows: DataFrame, version: int, state: str = DECIDED) -> None:
        cols = [c.split()[0] for c in LEDGER_SCHEMAS[name].split(", ")]
        full = rows.withColumn("version", F.lit(version)).withColumn("state", F.lit(state))
        missing = [F.lit(None).cast(t).alias(c) for c, t in (x.split() for x in LEDGER_SCHEMAS[name].split(", ")) if c not in full.columns]
        full.select("*", *missing).select(*cols).write.mode("append").parquet(self.ledger_path(name))

    def _finish(self, version: int) -> None:
        self.spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode("append").parquet(self.ledger_path(VERSIONS))

    # --- writing ---------------------------------------------------------------------------

    def _write_rows(self, staged: DataFrame, loads: DataFrame, version: int) -> None:
        rows = staged.join(loads.select("load_id"), "load_id", "left_semi")
        for source in self.contracts.sources:
            (
                typed_rows(rows, self.contracts[source])
                .withColumn("_version", F.lit(version))
                .hint("rebalance", "period")
                .sortWithinPartitions("period", "load_id", "row_idx")
                .write.mode("append").partitionBy("period").parquet(table_path(self.root, source))
            )

    def publish(self, staged: DataFrame, decisions: DataFrame, violations: DataFrame) -> None:
        """Publish the clean loads of ``decisions`` and quarantine the others, but for loads already in their ledger."""
        version = new_version()
        known = self._entries(PUBLISHED_LEDGER).select("load_id")
        clean = decisions.filter("published").join(known, "load_id", "left_anti")
        held = decisions.filter(~F.col("published")).join(self._entries(QUARANTINE_LEDGER).select("load_id"), "load_id", "left_anti")
        any_clean, any_held = not clean.isEmpty(), not held.isEmpty()
        if any_clean:
            self._write_rows(staged, clean, version)
            self._append(PUBLISHED_LEDGER, clean.select(
                "load_id", F.col("period").alias("month"), "n_sources", F.current_timestamp().alias("published_at")
            ), version)
        if any_held:
            fails = failing_check_list(violations, decisions).select("load_id", "checks", "failing_checks")
            self._append(QUARANTINE_LEDGER, held.join(fails, "load_id", "left").select(
                "load_id", F.col("period").alias("month"), "checks", "failing_checks", F.current_timestamp().alias("quarantined_at")
            ), version)
        if any_clean or any_held:
            self._finish(version)

    def republish(self, staged: DataFrame, loads: DataFrame) -> None:
        """Publish ``loads(load_id, period, n_sources, resent_file)`` with these rows, in place of any published before."""
        if loads.isEmpty():
            return
        version = new_version()
        self._write_rows(staged, loads, version)
        self._append(PUBLISHED_LEDGER, loads.select(
            "load_id", F.col("period").alias("month"), "n_sources", F.current_timestamp().alias("published_at"), "resent_file"
        ), version)
        self._finish(version)

    def take_back(self, loads: DataFrame, state: str) -> None:
        """Remove ``loads(load_id)`` from tables and ledgers at once: to be decided anew (``REOPENED``) or for good (``WITHDRAWN``)."""
        if loads.isEmpty():
            return
        version = new_version()
        for name in (PUBLISHED_LEDGER, QUARANTINE_LEDGER) if state == REOPENED else (PUBLISHED_LEDGER,):
            self._append(name, loads.select("load_id"), version, state)
        self._finish(version)

    def withdraw(self, loads: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Take the published loads in ``loads(load_id)`` back for good; others in it change nothing.

        One row per load withdrawn now or before: its rows, whether it was the
        current one of its unit and period before any withdrawal, and the
        current one now. The ledger keeps the time in its version.
        """
        self.take_back(self.readable_loads().join(loads, "load_id", "left_semi"), WITHDRAWN)
        finished = read_or_empty(self.spark, self.ledger_path(VERSIONS), "version bigint")
        log = read_or_empty(self.spark, self.ledger_path(PUBLISHED_LEDGER), LEDGER_SCHEMAS[PUBLISHED_LEDGER]).join(finished, "version", "left_semi")
        published = log.filter(F.col("state") == DECIDED).groupBy("load_id").agg(F.max("version").alias("_version"))
        gone = self._entries(PUBLISHED_LEDGER).filter(F.col("state") == WITHDRAWN).select("load_id").distinct().join(loads, "load_id", "left_semi")
        versions = published.join(gone, "load_id", "left_semi")
        rows = union_all([self.read_table(s, loads=versions).select("load_id") for s in self.contracts.sources]).groupBy("load_id").agg(F.count("*").alias("n"))
        first = current_loads(published, deliveries).select("load_id", F.lit(True).alias("_current"))
        now = current_loads(self.readable_loads(), deliveries).select("unit_code", "period", F.col("load_id").alias("current_load_id"))
        where = deliveries.groupBy("load_id").agg(F.min("unit_code").alias("unit_code"), F.min("period").alias("period"))
        return gone.join(where, "load_id").join(rows, "load_id", "left").join(first, "load_id", "left").join(now, ["unit_code", "period"], "left").select(
            "load_id", "unit_code", "period", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_withdrawn"), F.coalesce("_current", F.lit(False)).alias("was_current"), "current_load_id"
        )

    def raise_marks(self, deliveries: DataFrame) -> None:
        """Append the highest published period of every stream to the mark log, where it is above the last one there."""
        new = deliveries.groupBy("unit_code", "source").agg(F.max("period").cast("double").alias("watermark"))
        old = self.marks().select("unit_code", "source", F.col("watermark").alias("_old"))
        new = new.join(old, ["unit_code", "source"], "left").filter(F.col("_old").isNull() | (F.col("watermark") > F.col("_old")))
        if not new.isEmpty():
            new.select("unit_code", "source", "watermark", F.localtimestamp().alias("recorded_at")).write.mode("append").parquet(self.ledger_path(MARKS))

    def marks(self) -> DataFrame:
        """The mark that published loads have left on every stream."""
        log = read_or_empty(self.spark, self.ledger_path(MARKS), "unit_code string, source string, watermark double, recorded_at timestamp_ntz")
        return log.groupBy("unit_code", "source").agg(F.max("watermark").alias("watermark"))

    # --- reading ---------------------------------------------------------------------------

    def read_table(self, source: str, periods: Sequence[int] | None = None, loads: DataFrame | None = None) -> DataFrame:
        """The readable rows of a source; only the folders of ``periods`` are read, if given.

        ``loads(load_id, _version)`` limits them to some of ``readable_loads``.
        """
        spec = self.contracts[source]
        fields = ", ".join(f"`{r.name}` {r.spark_type}" for r in spec.fields)
        schema = f"load_id bigint, unit_code string, tab string, row_idx bigint, {fields}, _version bigint, period bigint"
        rows = read_or_empty(self.spark, table_path(self.root, source), schema)
        if periods is not None:
            rows = rows.filter(F.col("period").isin(*periods))
        loads = loads if loads is not None else self.readable_loads()
        return rows.join(loads.select("load_id", "_version"), ["load_id", "_version"], "left_semi").drop("_version")

    def table_counts(self) -> DataFrame:
        """Readable rows per source, period and load."""
        parts = [
            self.read_table(source).groupBy("period", "load_id").agg(F.count("*").alias("n_rows")).select(F.lit(source).alias("source"), "period", "load_id", "n_rows")
            for source in self.contracts.sources
        ]
        return union_all(parts)

    def published_rows(self, deliveries: DataFrame, sources: Sequence[str] | None = None, periods: Sequence[int] | None = None) -> DataFrame:
        """The readable rows of several sources in one shape.

        ``texts`` and ``numbers`` hold the text and the numeric fields in
        contract order, with null for a missing value. ``current`` marks the
        loads that ``current_loads`` picks among those published.
        """
        parts = []
        for source in sources if sources is not None else self.contracts.sources:
            fields = self.contracts[source].fields
            texts = [F.col(f"`{r.name}`") for r in fields if not r.numeric]
            numbers = [F.col(f"`{r.name}`").cast("double") for r in fields if r.numeric]
            parts.append(self.read_table(source, periods).select(
                F.lit(source).alias("source"), "load_id", "unit_code", "period", "tab",
                F.array(*texts).cast("array<string>").alias("texts"), F.array(*numbers).cast("array<double>").alias("numbers"),
            ))
        current = current_loads(self.readable_loads(), deliveries).select("load_id", F.lit(True).alias("current"))
        return union_all(parts).join(current, "load_id", "left").select(
            "source", "load_id", "unit_code", "period", "tab", "texts", "numbers", F.coalesce("current", F.lit(False)).alias("current")
        )


def new_version() -> int:
    """Versions grow with time; a warehouse has one writer."""
    return time.time_ns() // 1000


def route_summary(staged: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per load: published, staged rows written and distinct sources written (0 when held)."""
    per = staged.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("source").alias("_srcs")
    )
    pub = F.col("published")
    return decisions.join(per, "load_id", "left").select(
        "load_id", pub.alias("published"),
        F.when(pub, F.coalesce(F.col("_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_written"),
        F.when(pub, F.coalesce(F.col("_srcs"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("sources_written"),
    )
