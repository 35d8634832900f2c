"""The gate: validate every source of every load, reconcile, and decide.

``Gate`` wires the readers, checks and reconciliation into one plan over all
loads at once. Every load is decided alone (all grouping is by ``load_id``),
so the result does not depend on how many loads run together. The job count
is fixed by the number of sources and tables, not by the number of loads.

``GateRun.run()`` writes three tables into the warehouse folder and reads them
back, which cuts the lineage for every later step. Reports on the gate read the
tables of the latest run over the same input.

* ``staged``: the staged rows of all sources, partitioned by source;
* ``violations``: one row per failing check, with a readable ``detail``;
* ``decisions``: one row per load with ``published`` and ``n_violations``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators import checks as C
from gatehouse.operators import reconcile as R
from gatehouse.plans.contracts import CSV, DRIFTING_CSV, FIXED_WIDTH, REST_API, WORKBOOK
from gatehouse.sources.staging import STAGED_COLS, Staging, loads
from gatehouse.sources.tables import Landing, read_or_empty

FINISHED_SCHEMA = "inputs string, name string, at bigint"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violation_detail() -> F.Column:
    """Human-readable location of a violation: tab, row, field and value where they apply."""
    v = F.col("value")
    return F.concat_ws(
        " ",
        F.when(F.col("tab") != "", F.concat(F.lit("tab="), F.col("tab"))),
        F.when(F.col("row_idx").isNotNull(), F.concat(F.lit("row="), F.col("row_idx").cast("string"))),
        F.when(F.col("field").isNotNull(), F.concat(F.lit("field="), F.col("field"))),
        F.when(v.isNotNull(), F.concat(F.lit("value="), v)),
    )


class Gate:
    """Gate plan over the deliveries of a ``Landing`` (or any manifest it carries), or those of some ``sources``."""

    def __init__(self, landing: Landing, staged: DataFrame | None = None, sources: Sequence[str] | None = None):
        self.landing = landing
        self.contracts = landing.contracts
        self.staging = Staging(landing, materialize=True, sources=sources)
        self._staged = staged
        self._by_kind: dict[tuple[str, ...], DataFrame] = {}

    @property
    def spark(self):
        return self.landing.spark

    @cached_property
    def loads(self) -> DataFrame:
        return loads(self.landing)

    @property
    def staged(self) -> DataFrame:
        """Staged rows of every source, written once unless supplied."""
        if self._staged is None:
            self._staged = self.staging._keep(self.staging.staged(), by_source=True)
        return self._staged

    def _specs(self, *kinds):
        return self.contracts.of_kind(*kinds)

    def staged_of(self, *kinds) -> DataFrame:
        if self._staged is None:
            if kinds not in self._by_kind:
                self._by_kind[kinds] = self.staging._keep(self.staging.staged(kinds), by_source=True)
            return self._by_kind[kinds]
        return self._staged.filter(F.col("source").isin(*[s.source for s in self._specs(*kinds)]))

    def _unreadable_of(self, *kinds) -> DataFrame:
        return self.staging.unreadable.filter(F.col("source").isin(*[s.source for s in self._specs(*kinds)]))

    # --- per-format validators -----------------------------------------------------------

    def validate_workbook(self) -> DataFrame:
        st = self.staging
        specs = self._specs(WORKBOOK)
        tabs = st.workbook_tabs
        staged = self.staged_of(WORKBOOK)
        return _union([
            C.missing_tabs(st._files_of((WORKBOOK,)), tabs, self.contracts),
            C.violations(C.bad_headers(tabs.filter("expected")), check=C.HEADER_MISALIGNED),
            C.row_checks(staged, self.contracts, specs),
            C.duplicate_keys(staged, self.contracts, specs),
        ])

    def validate_flat(self) -> DataFrame:
        st = self.staging
        specs = self._specs(CSV, REST_API)
        staged = self.staged_of(CSV, REST_API)
        return _union([
            C.violations(C.bad_headers(st.csv_headers), check=C.HEADER_MISALIGNED, tab=F.lit("")),
            C.violations(self._unreadable_of(CSV, REST_API), check=C.UNREADABLE_FILE, tab=F.lit(""), value=F.col("reason")),
            C.row_checks(staged, self.contracts, specs),
            C.duplicate_keys(staged, self.contracts, specs),
        ])

    def validate_fixed_width(self) -> DataFrame:
        st = self.staging
        parts = []
        for spec in self._specs(FIXED_WIDTH):
            lines = st.claims_lines.filter(F.col("source") == spec.source)
            parts += [C.record_length(lines, spec), C.field_patterns(lines, spec)]
        staged = self.staged_of(FIXED_WIDTH)
        specs = self._specs(FIXED_WIDTH)
        parts += [C.row_checks(staged, self.contracts, specs), C.duplicate_keys(staged, self.contracts, specs)]
        return _union(parts)

    def validate_drifting(self) -> DataFrame:
        st = self.staging
        specs = self._specs(DRIFTING_CSV)
        staged = self.staged_of(DRIFTING_CSV)
        return _union([
            C.violations(self._unreadable_of(DRIFTING_CSV), check=C.UNREADABLE_FILE, tab=F.lit(""), value=F.col("reason")),
            C.header_drift(st.drifting_headers, st.drifting_spec()),
            C.row_checks(staged, self.contracts, specs),
            C.duplicate_keys(staged, self.contracts, specs),
        ])

    def missing_sources(self) -> DataFrame:
        """One row per load and contract source it did not deliver (a failed pull counts as absent)."""
        failed = self.staging.rest_pulls.filter("failed").select("file_id")
        delivered = self.staging.files.join(failed, "file_id", "left_anti").select("load_id", "source")
        grid = self.loads.select("load_id", F.explode(F.array(*[F.lit(s) for s in self.contracts.sources])).alias("source"))
        absent = grid.join(delivered, ["load_id", "source"], "left_anti")
        return C.violations(absent, check=C.MISSING_SOURCE, tab=F.lit(""))

    # --- reconciliation -----------------------------------------------------------------

    def source_violations(self, kinds: Sequence[str] | None = None) -> DataFrame:
        """Violations of the four validators, or of those for sources of some kinds (no reconciliation, no missing sources)."""
        validators = {
            (WORKBOOK,): self.validate_workbook, (CSV, REST_API): self.validate_flat,
            (FIXED_WIDTH,): self.validate_fixed_width, (DRIFTING_CSV,): self.validate_drifting,
        }
        return _union([validate() for own, validate in validators.items() if kinds is None or set(own) & set(kinds)])

    def reconcile_eligible(self, source_violations: DataFrame | None = None) -> DataFrame:
        """Per load and reconciled source: may the reconciliation run?"""
        sv = source_violations if source_violations is not None else _union([self.validate_workbook(), self.validate_flat()])
        failing = sv.select("load_id", "source").distinct().withColumn("_bad", F.lit(True))
        delivered = self.staging.files.select("load_id", "source").distinct().withColumn("_has", F.lit(True))
        pairs = self.contracts.reconciled()
        grid = self.loads.select(
            "load_id",
            F.explode(F.array(*[F.struct(F.lit(s.source).alias("source"), F.lit(s.sor_source).alias("sor_source")) for s in pairs])).alias("_p"),
        ).select("load_id", "_p.source", "_p.sor_source")

        def side(col: str, df: DataFrame, flag: str) -> DataFrame:
            return df.select("load_id", F.col("source").alias(col), F.col(flag).alias(f"{flag}_{col}"))

        j = (
            grid.join(side("source", delivered, "_has"), ["load_id", "source"], "left")
            .join(side("sor_source", delivered, "_has"), ["load_id", "sor_source"], "left")
            .join(side("source", failing, "_bad"), ["load_id", "source"], "left")
            .join(side("sor_source", failing, "_bad"), ["load_id", "sor_source"], "left")
        )
        eligible = (
            F.coalesce(F.col("_has_source"), F.lit(False)) & F.coalesce(F.col("_has_sor_source"), F.lit(False))
            & F.col("_bad_source").isNull() & F.col("_bad_sor_source").isNull()
        )
        return j.select("load_id", "source", "sor_source", eligible.alias("eligible"))

    def canonical_totals(self) -> DataFrame:
        return R.canonical_totals(self.staged_of(WORKBOOK), self.staging.workbook_tabs, self.contracts)

    def sor_totals(self) -> DataFrame:
        return R.sor_totals(self.staged_of(CSV), self.contracts)

    def reconciliation(self, eligible: DataFrame, how: str = "inner") -> DataFrame:
        ok = eligible.filter("eligible").select("load_id", "source")
        sheet = self.canonical_totals().join(ok, ["load_id", "source"], "left_semi")
        sor = self.sor_totals().join(ok, ["load_id", "source"], "left_semi")
        return R.compare_totals(sheet, sor, self.contracts, how)

    def reconcile_totals(self, eligible: DataFrame | None = None) -> DataFrame:
        eligible = eligible if eligible is not None else self.reconcile_eligible()
        return R.reconcile_failures(self.reconciliation(eligible))

    # --- all violations and decisions ------------------------------------------------------

    def violations(self) -> DataFrame:
        """Every violation behind the decision, with a readable detail."""
        sv = self.staging._keep(self.source_violations())
        recon = self.reconcile_totals(self.reconcile_eligible(sv))
        recon_v = C.violations(
            recon, tab=F.col("plant"), check=C.RECONCILIATION_MISMATCH,
            value=F.format_string("sheet %.3f vs record %.3f (%.3f%%)", "sheet_total", "sor_total", "pct_diff"),
        )
        return _union([sv, recon_v, self.missing_sources()]).withColumn("detail", violation_detail())

    def decisions(self, violations: DataFrame) -> DataFrame:
        counts = violations.groupBy("load_id").agg(F.count(F.lit(1)).alias("_n"))
        return self.loads.join(counts, "load_id", "left").select(
            "load_id", "unit_code", "period", "n_sources",
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_violations"),
        ).withColumn("published", F.col("n_violations") == 0)


class GateRun:
    """A gate run and its tables ``staged``, ``violations`` and ``decisions``, in a folder of its own under ``out_dir``."""

    def __init__(self, landing: Landing, out_dir: str, name: str | None = None):
        self.landing = landing
        self.out_dir = out_dir.rstrip("/")
        self.name = name or uuid.uuid4().hex
        self.spark = landing.spark

    def path(self, table: str) -> str:
        return f"{self.out_dir}/{self.name}/{table}"

    def run(self) -> GateRun:
        inputs = self.landing.state()
        staging = Staging(self.landing, materialize=True)
        staging.staged().write.partitionBy("source").parquet(self.path("staged"))
        self.gate.staging = staging
        self.gate.violations().write.parquet(self.path("violations"))
        self.gate.decisions(self.violations).write.parquet(self.path("decisions"))
        done = self.spark.createDataFrame([(inputs, self.name, time.time_ns())], FINISHED_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(f"{self.out_dir}/finished")
        return self

    @classmethod
    def latest(cls, landing: Landing, out_dir: str) -> GateRun:
        """The latest finished run over the tables as they are now, or a new one if there is none."""
        finished = read_or_empty(landing.spark, f"{out_dir.rstrip('/')}/finished", FINISHED_SCHEMA)
        last = finished.filter(F.col("inputs") == landing.state()).agg(F.max_by("name", "at")).first()[0]
        return cls(landing, out_dir, last) if last else cls(landing, out_dir).run()

    @cached_property
    def gate(self) -> Gate:
        return Gate(self.landing, staged=self.staged)

    @property
    def staged(self) -> DataFrame:
        return self.spark.read.parquet(self.path("staged")).select(*STAGED_COLS)

    def published_files(self, source: str) -> DataFrame:
        """The published loads that delivered a file of ``source``, with rows or without."""
        files = self.gate.staging.files.filter(F.col("source") == source).select("load_id").distinct()
        return files.join(self.decisions.filter("published").select("load_id"), "load_id", "left_semi")

    @property
    def violations(self) -> DataFrame:
        return self.spark.read.parquet(self.path("violations"))

    @property
    def decisions(self) -> DataFrame:
        return self.spark.read.parquet(self.path("decisions"))
