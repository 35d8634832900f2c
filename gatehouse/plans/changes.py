"""What a gate run would have decided with other rules, or with other files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators import checks as C
from gatehouse.plans.contracts import Contracts, SourceSpec, load_contracts
from gatehouse.plans.gate import Gate, GateRun
from gatehouse.sinks.publish import Publisher
from gatehouse.sources.resent import ResentFiles
from gatehouse.sources.staging import STAGED_COLS
from gatehouse.sources.tables import Landing

# Per contract table, changes as (the columns that pick the rows, their new values).
Changes = Mapping[str, Sequence[tuple[Mapping[str, object], Mapping[str, object]]]]


def changed_contracts(landing: Landing, changes: Changes) -> Contracts:
    """The contracts with new values for some rows of their tables. A change that picks no row is an error."""
    tables = []
    for name in ("source_specs", "field_rules", "unit_factors"):
        table = landing.read(name)
        for rows, values in changes.get(name, ()):
            picked = F.lit(True)
            for column, value in rows.items():
                picked = picked & F.col(column).eqNullSafe(F.lit(value))
            if table.filter(picked).isEmpty():
                raise ValueError(f"{name} has no row with {dict(rows)}")
            types = dict(table.dtypes)
            table = table.withColumns({c: F.when(picked, F.lit(v).cast(types[c])).otherwise(F.col(c)) for c, v in values.items()})
        tables.append(table)
    return load_contracts(*tables)


def _layout(spec: SourceSpec) -> SourceSpec:
    """What of a contract decides how files are read; values that only checks use are blanked."""
    fields = tuple(replace(f, nullable=True, min_value=None, max_value=None, pattern=None) for f in spec.fields)
    return replace(spec, fields=fields, units={}, canonical_unit=None, tolerance_pct=None, natural_key=(), late_window_hours=0, refresh_window_hours=0)


def change_impact(run: GateRun, contracts: Contracts) -> DataFrame:
    """Per load: violations under the rules of ``run`` and under ``contracts``, and whether its decision would flip.

    Only sources whose rules differ are checked again, on the rows that the
    run staged unless the change affects how files are read; files of other
    kinds of sources are not opened. Reconciliation is repeated, as it depends
    on all of them. Nothing is published or ledgered.
    """
    old = run.gate.contracts
    changed = [s for s in contracts.sources if s not in old.specs or contracts[s] != old[s]]
    gone = [s for s in old.sources if s not in contracts.specs]
    same_layout = all(s in old.specs and _layout(contracts[s]) == _layout(old[s]) for s in changed) and not gone
    gate = Gate(run.landing.with_contracts(contracts), staged=run.staged if same_layout else None)
    if same_layout:
        gate.staging = run.gate.staging
    found = run.violations.filter(~F.col("check_name").isin(C.RECONCILIATION_MISMATCH, C.MISSING_SOURCE)).select(*C.VIOLATION_COLS)
    if changed or gone:
        found = found.filter(~F.col("source").isin(*changed, *gone))
        if changed:
            again = gate.source_violations({contracts[s].kind for s in changed})
            found = found.unionByName(again.filter(F.col("source").isin(*changed)))
        found = gate.staging._keep(found)
    recon = gate.reconcile_totals(gate.reconcile_eligible(found))
    absent = run.violations.filter(F.col("check_name") == C.MISSING_SOURCE) if same_layout else gate.missing_sources()
    failures = found.select("load_id").unionByName(recon.select("load_id")).unionByName(absent.select("load_id"))
    after = failures.groupBy("load_id").agg(F.count("*").alias("n"))
    n_after = F.coalesce("n", F.lit(0)).cast("bigint")
    outcome = F.when((F.col("n_violations") > 0) & (n_after == 0), "released").when((F.col("n_violations") == 0) & (n_after > 0), "newly_held").otherwise("same")
    return run.decisions.join(after, "load_id", "left").select(
        "load_id", "unit_code", "period", F.col("n_violations").alias("n_before"), n_after.alias("n_after"), outcome.alias("outcome")
    )


def accept_resends(run: GateRun, publisher: Publisher, spec: SourceSpec) -> DataFrame:
    """Decide loads anew with their latest readable re-sent file of one source, and publish those that are clean then.

    The file replaces all that the load delivered of that source, so its other
    violations stay and only the new records are checked. The source must not
    take part in reconciliation. An accepted load is published with the new
    records; a load that already is, with the same file, is left alone.
    """
    if any(spec.source in (s.source, s.sor_source) for s in run.gate.contracts.reconciled()):
        raise ValueError(f"{spec.source} is reconciled, so its files can't be judged alone")
    keep = run.gate.staging._keep
    again = ResentFiles(run.landing, spec)
    chosen = keep(again.replacements())
    rows = keep(again.staged(chosen))
    new = C.row_checks(rows, run.gate.contracts, [spec]).select("load_id").unionByName(
        C.duplicate_keys(rows, run.gate.contracts, [spec]).select("load_id")
    )
    others = run.violations.filter(F.col("source") != spec.source).select("load_id")
    after = others.unionByName(new).groupBy("load_id").agg(F.count("*").alias("n"))
    sizes = rows.groupBy("load_id").agg(F.count("*").alias("n_records"))
    had = run.gate.staging.files.filter(F.col("source") == spec.source).select("load_id", F.lit(True).alias("_had")).distinct()
    n_after = F.coalesce("n", F.lit(0)).cast("bigint")
    decided = keep(
        chosen.join(run.decisions, "load_id").join(after, "load_id", "left").join(sizes, "load_id", "left").join(had, "load_id", "left")
        .select(
            "load_id", "file_id", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"), F.col("n_violations").alias("n_before"),
            n_after.alias("n_after"), (n_after == 0).alias("accepted"), "period", (F.col("n_sources") + F.when(F.col("_had"), 0).otherwise(1)).alias("n_sources"),
        )
    )
    done = publisher.readable_loads().select("load_id", F.col("resent_file").alias("file_id"))
    due = keep(decided.filter("accepted").join(done, ["load_id", "file_id"], "left_anti").withColumn("resent_file", F.col("file_id")))
    staged = run.staged.filter(F.col("source") != spec.source).unionByName(rows).select(*STAGED_COLS)
    publisher.republish(staged, due)
    return decided.select("load_id", "file_id", "n_records", "n_before", "n_after", "accepted")
