"""The jobs of the library, one function each, taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables: the landing tables
(``deliveries``, ``sheet_cells``, ``sheet_merges``, ``landed_lines``,
``api_pages``, ``mark_log``, ``seeded_loads``, ``resent_files``) and the contract tables (``source_specs``,
``field_rules``, ``unit_factors``). Jobs that write (the gate, publishing,
ledgers, exports, ingest) write under the warehouse folder of
``gatehouse.plans.warehouse``; the others are lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import checks as C
from gatehouse.operators import ingest as I
from gatehouse.operators import measures as M
from gatehouse.operators import published as PB
from gatehouse.operators import reports as RP
from gatehouse.operators import unreadable as U
from gatehouse.operators.profile import field_profile as _field_profile
from gatehouse.operators.reconcile import unit_normalize as _unit_normalize
from gatehouse.plans import changes as CH
from gatehouse.plans.contracts import CSV, DRIFTING_CSV, FIXED_WIDTH, REST_API, WORKBOOK
from gatehouse.plans.gate import Gate, GateRun
from gatehouse.plans.warehouse import warehouse_dir, written
from gatehouse.sinks import exports as X
from gatehouse.sinks.history import MeasureHistory, period_restatement as _period_restatement
from gatehouse.sinks.publish import Publisher, failing_check_list as _failing_check_list, route_summary, typed_rows
from gatehouse.sources import rest as rest_source
from gatehouse.sources import text as text_source
from gatehouse.sources import workbook as workbook_source
from gatehouse.sources.staging import Staging, alias_positions
from gatehouse.sources.tables import Landing

VIOLATION_OUT = ("load_id", "source", "tab", "row_idx", "field", "check_name", "value")


def _landing(spark: SparkSession, tables_dir: str) -> Landing:
    return Landing(spark, tables_dir)


def _gate(spark, tables_dir) -> Gate:
    return Gate(_landing(spark, tables_dir))


def _staging(spark, tables_dir, *kinds: str) -> Staging:
    """Every delivered file of the sources of some kinds."""
    landing = _landing(spark, tables_dir)
    return Staging(landing, every_file=True, sources=[s.source for s in landing.contracts.of_kind(*kinds)])


def run_gate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> GateRun:
    """Run the gate over all loads, writing staged rows, violations and decisions."""
    return GateRun(_landing(spark, tables_dir), f"{warehouse_dir(spark, tables_dir, out_dir)}/gate").run()


def latest_gate(spark: SparkSession, tables_dir: str) -> GateRun:
    """The latest gate run over the tables as they are; the gate only runs if there is none."""
    return GateRun.latest(_landing(spark, tables_dir), f"{warehouse_dir(spark, tables_dir)}/gate")


# --- scans ---------------------------------------------------------------------------------------


def workbook_scan(spark, tables_dir):
    """Data rows of every tab of every delivered workbook, rebuilt from stored cells."""
    return workbook_source.workbook_scan(_landing(spark, tables_dir))


def merged_header(spark, tables_dir):
    """The two-row merged header of every workbook tab, flattened to one name per column."""
    return workbook_source.merged_header(_landing(spark, tables_dir))


def csv_scan(spark, tables_dir):
    """System-of-record CSV records under each file's own header; null tokens become null."""
    return text_source.csv_scan(_landing(spark, tables_dir))


def drifting_csv_scan(spark, tables_dir):
    """Vendor directory records as strings under each file's own header."""
    return text_source.drifting_csv_scan(_landing(spark, tables_dir))


def json_scan(spark, tables_dir):
    """Rate catalog JSON array files as records of the catalog's expected columns."""
    return text_source.json_scan(_landing(spark, tables_dir))


def landing_scan(spark, tables_dir):
    """Lines of every fixed-width claims file, empty lines skipped."""
    return text_source.landing_scan(_landing(spark, tables_dir))


def rest_scan(spark, tables_dir):
    """Replay of every recorded REST pull: requests, 429 retries, back-off and records."""
    return rest_source.rest_scan(_landing(spark, tables_dir))


def fixed_width_parse(spark, tables_dir):
    """Claims fields sliced at their offsets and stripped; unparsable numbers null."""
    return text_source.fixed_width_parse(_landing(spark, tables_dir))


def load_scan(spark, tables_dir):
    """Per load and source: the staged file, its format and its staged row count."""
    return Staging(_landing(spark, tables_dir)).load_scan()


def alias_mapping(spark, tables_dir):
    """Per vendor directory file and contract field: the matching header position."""
    st = _staging(spark, tables_dir, DRIFTING_CSV)
    spec = st.drifting_spec()
    h = st._drifting[0].withColumn("_pos", alias_positions(F.col("header"), spec))
    per_field = F.array(*[
        F.struct(
            F.lit(r.name).alias("field"),
            F.try_element_at("_pos", F.lit(i + 1)).alias("position"),
            F.lit(r.required).alias("required"),
        )
        for i, r in enumerate(spec.fields)
    ])
    return h.select("file_id", "load_id", F.inline(per_field)).select(
        "file_id", "load_id", "field", F.col("position").cast("int"), "required",
        (F.col("required") & F.col("position").isNull()).alias("missing"),
    )


def union_tabs(spark, tables_dir):
    """Rows of all expected workbook tabs stacked by column name, tab dropped."""
    st = Staging(_landing(spark, tables_dir), every_file=True)
    return st.workbook_staged().select("load_id", "source", F.col("vals").alias("values"))


def missing_values(spark, tables_dir):
    """Per load, delivered source and field: staged rows and missing values."""
    g = _gate(spark, tables_dir)
    return RP.missing_values(g.staged, g.staging.files, g.contracts)


# --- checks --------------------------------------------------------------------------------------


def check_missing_tab(spark, tables_dir):
    """Expected plant tabs that a delivered workbook lacks."""
    st = Staging(_landing(spark, tables_dir), every_file=True)
    v = C.missing_tabs(st._files_of((WORKBOOK,)), st.workbook_tabs, st.contracts)
    return v.select("load_id", "source", "tab", "check_name")


def check_header(spark, tables_dir):
    """Expected workbook tabs and SoR CSV files whose header is not the contract's column list."""
    st = Staging(_landing(spark, tables_dir), every_file=True)
    wb = st.workbook_tabs.filter(F.col("expected") & ~F.col("header_ok")).select("load_id", "source", "tab", "header")
    cs = st.csv_headers.filter(~F.col("header_ok")).select("load_id", "source", F.lit("").alias("tab"), "header")
    return wb.unionByName(cs).withColumn("check_name", F.lit(C.HEADER_MISALIGNED))


def check_header_drift(spark, tables_dir):
    """Required vendor directory fields with neither name nor alias in a file's header."""
    st = _staging(spark, tables_dir, DRIFTING_CSV)
    return C.header_drift(st.drifting_headers, st.drifting_spec()).select("load_id", "source", "field", "check_name")


def _claims(spark, tables_dir):
    st = _staging(spark, tables_dir, FIXED_WIDTH)
    spec = st.contracts.of_kind(FIXED_WIDTH)[0]
    return st.claims_lines.filter(F.col("source") == spec.source), spec


def check_record_length(spark, tables_dir):
    """Claims lines whose character length differs from the record length."""
    lines, spec = _claims(spark, tables_dir)
    return C.record_length(lines, spec).select("load_id", "source", "row_idx", "value", "check_name")


def check_field_pattern(spark, tables_dir):
    """On claims lines of the right length, unstripped slices that miss their pattern."""
    lines, spec = _claims(spark, tables_dir)
    return C.field_patterns(lines, spec).select("load_id", "source", "row_idx", "field", "value", "check_name")


def _row_check(spark, tables_dir, check: str, cols: tuple[str, ...], *kinds: str):
    g = _gate(spark, tables_dir)
    specs = g.contracts.of_kind(*kinds) if kinds else [g.contracts[s] for s in g.contracts.sources]
    return C.row_checks(g.staged_of(*kinds) if kinds else g.staged, g.contracts, specs, only=(check,)).select(*cols)


def check_null(spark, tables_dir):
    """Missing values in non-nullable fields of rows that reach row checks."""
    return _row_check(spark, tables_dir, C.NULL_REQUIRED, ("load_id", "source", "tab", "row_idx", "field", "check_name"))


def check_type(spark, tables_dir):
    """Present numeric values that are not plain numbers (or not whole, for int fields)."""
    return _row_check(spark, tables_dir, C.TYPE_MISMATCH, ("load_id", "source", "tab", "row_idx", "field", "value", "check_name"))


def check_range(spark, tables_dir):
    """Numeric values outside their inclusive bounds, in canonical units when the unit is known."""
    return _row_check(spark, tables_dir, C.OUT_OF_RANGE, ("load_id", "source", "tab", "row_idx", "field", "value", "check_name"))


def check_unit(spark, tables_dir):
    """Checked workbook rows whose unit is not one of the source's declared units."""
    return _row_check(spark, tables_dir, C.UNEXPECTED_UNIT, ("load_id", "source", "tab", "row_idx", "field", "value", "check_name"), WORKBOOK)


def check_duplicate_key(spark, tables_dir):
    """Checked rows whose natural key repeats within their load, source and tab."""
    g = _gate(spark, tables_dir)
    return C.duplicate_keys(g.staged, g.contracts).select("load_id", "source", "tab", "row_idx", "check_name")


# --- validators ----------------------------------------------------------------------------------


def validate_workbook(spark, tables_dir):
    """Missing tabs, then headers per expected tab, then row checks on tabs whose header passed."""
    return _gate(spark, tables_dir).validate_workbook().select(*VIOLATION_OUT)


def validate_flat(spark, tables_dir):
    """SoR CSV headers, then row checks of passing files and of all catalog records."""
    return _gate(spark, tables_dir).validate_flat().select(*VIOLATION_OUT)


def validate_fixed_width(spark, tables_dir):
    """Record length and field patterns per claims line, then row checks on all lines."""
    return _gate(spark, tables_dir).validate_fixed_width().select(*VIOLATION_OUT)


def validate_drifting(spark, tables_dir):
    """Vendor directory header drift, then row checks on files with no required field missing."""
    return _gate(spark, tables_dir).validate_drifting().select(*VIOLATION_OUT)


# --- reconciliation ------------------------------------------------------------------------------


def _reconciled_gate(spark, tables_dir) -> Gate:
    """A gate over the workbooks that are reconciled and their record extracts; no other files are read."""
    landing = _landing(spark, tables_dir)
    return Gate(landing, sources=[name for s in landing.contracts.reconciled() for name in (s.source, s.sor_source)])


def unit_normalize(spark, tables_dir):
    """Every workbook measurement converted to its source's canonical unit."""
    g = _gate(spark, tables_dir)
    return _unit_normalize(g.staged_of(WORKBOOK), g.contracts)


def canonical_totals(spark, tables_dir):
    """Converted totals per load, reconciled source and plant tab."""
    return _gate(spark, tables_dir).canonical_totals().select("load_id", "source", "plant", "total", "n_summed")


def reconcile_eligible(spark, tables_dir):
    """Per load and reconciled source: both sides delivered and free of violations."""
    return _reconciled_gate(spark, tables_dir).reconcile_eligible()


def reconcile_totals(spark, tables_dir):
    """Plants whose workbook total differs from the SoR total by more than the tolerance."""
    return _reconciled_gate(spark, tables_dir).reconcile_totals()


def reconciliation_report(spark, tables_dir):
    """Every reconciled plant: both totals, percent gap and pass, fail or skipped."""
    g = _reconciled_gate(spark, tables_dir)
    return RP.reconciliation_report(g.reconciliation(g.reconcile_eligible(), how="full_outer"))


# --- gate ----------------------------------------------------------------------------------------


def gate_decision(spark, tables_dir):
    """Publish or hold each load; writes the violations and decisions tables."""
    return run_gate(spark, tables_dir).decisions.select("load_id", "unit_code", "period", "published", "n_violations")


def failing_check_list(spark, tables_dir):
    """For every held load: its failures as sorted check:source:detail strings, exactly counted."""
    g = latest_gate(spark, tables_dir)
    return _failing_check_list(g.violations, g.decisions)


def violations_by_check(spark, tables_dir):
    """Violations counted by period, source and check over all loads."""
    g = latest_gate(spark, tables_dir)
    return RP.violations_by_check(g.violations, g.decisions)


def hold_rate_by_unit(spark, tables_dir):
    """Per business unit: loads gated, loads held and the share held."""
    return RP.hold_rate_by_unit(latest_gate(spark, tables_dir).decisions)


def current_loads(spark, tables_dir):
    """Per unit and period: the published load readers should see, and the superseded ones."""
    g = latest_gate(spark, tables_dir)
    return RP.current_loads(g.decisions.filter("published"), _landing(spark, tables_dir).deliveries)


def gate_scorecard(spark, tables_dir):
    """Per seeded defect type, and for clean loads: loads gated, held, and caught by the check of that name."""
    g = latest_gate(spark, tables_dir)
    return RP.gate_scorecard(g.decisions, g.violations, _landing(spark, tables_dir).seeded_loads)


# --- publishing ----------------------------------------------------------------------------------


def _publisher(spark, tables_dir, lake: str = "lake") -> Publisher:
    return Publisher(spark, f"{warehouse_dir(spark, tables_dir)}/{lake}", _landing(spark, tables_dir).contracts)


def _publish(spark, tables_dir, gate=latest_gate, lake: str = "lake") -> tuple[GateRun, Publisher]:
    g = gate(spark, tables_dir)
    pub = _publisher(spark, tables_dir, lake)
    pub.publish(g.staged, g.decisions, g.violations)
    return g, pub


def route_loads(spark, tables_dir):
    """Publish clean loads to per-source tables and ledger every load; a rerun is a no-op."""
    g, _ = _publish(spark, tables_dir, run_gate)
    return route_summary(g.staged, g.decisions)


def publish_partitioned(spark, tables_dir):
    """The published per-source tables read back: rows per source, period and load."""
    _, pub = _publish(spark, tables_dir)
    return pub.table_counts()


def published_ledger(spark, tables_dir):
    """The published-loads ledger after publishing (first write per load wins)."""
    _, pub = _publish(spark, tables_dir)
    return pub.published_ledger()


def quarantine_ledger(spark, tables_dir):
    """The quarantine ledger after publishing, with each held load's failing checks."""
    _, pub = _publish(spark, tables_dir)
    return pub.quarantine_ledger()


def published_rows(spark, tables_dir, sources: list[str] | None = None, periods: list[int] | None = None):
    """The published rows of every source as readers may see them, current loads marked."""
    _, pub = _publish(spark, tables_dir)
    return pub.published_rows(_landing(spark, tables_dir).deliveries, sources, periods)


def published_kpi_history(spark, tables_dir):
    """Plant measures from period to period over all business units, from current published loads."""
    _, pub = _publish(spark, tables_dir)
    history = MeasureHistory(pub)
    history.refresh()
    return history.measures(_landing(spark, tables_dir).deliveries)


def accept_resends(spark, tables_dir, lake: str = "lake_with_resends"):
    """Loads gated anew with their latest readable re-sent rate catalog, and published if clean then.

    By default they go to published tables of their own, beside those that hold the loads as delivered.
    """
    g, pub = _publish(spark, tables_dir, lake=lake)
    return CH.accept_resends(g, pub, pub.contracts.of_kind(REST_API)[0])


def withdraw_loads(spark, tables_dir, lake: str = "lake_without_seeded"):
    """Published loads that the log of seeded defects names, taken back; by default in published tables of their own."""
    _, pub = _publish(spark, tables_dir, lake=lake)
    landing = _landing(spark, tables_dir)
    return pub.withdraw(landing.seeded_loads.filter(F.col("defect_type").isNotNull()).select("load_id").distinct(), landing.deliveries)


def publish_due_loads(spark, tables_dir, lake: str = "lake_of_due_loads"):
    """The recurring run: loads with new periods are gated and published or held, and marks rise for what was published."""
    g, landing = latest_gate(spark, tables_dir), _landing(spark, tables_dir)
    due = written(PB.due_loads(landing.deliveries, g.decisions, I.watermark_state(landing.mark_log)))
    taken = g.decisions.join(due.filter(F.col("outcome") != "skipped").select("load_id"), "load_id", "left_semi")
    pub = _publisher(spark, tables_dir, lake)
    pub.publish(g.staged, taken, g.violations)
    pub.raise_marks(landing.deliveries.join(due.filter(F.col("outcome") == "published").select("load_id"), "load_id", "left_semi"))
    return due


def _current(spark, tables_dir):
    return current_loads(spark, tables_dir).select("load_id", "unit_code", "period")


def published_gaps(spark, tables_dir):
    """Stretches of periods for which readers have no data of a unit, and whether loads were held or never came."""
    return PB.published_gaps(_landing(spark, tables_dir).deliveries, _current(spark, tables_dir))


def unusual_measures(spark, tables_dir):
    """Plant measures of current loads that are far from the unit's own past."""
    return PB.unusual_measures(render_reports(spark, tables_dir), _current(spark, tables_dir))


def period_restatement(spark, tables_dir):
    """How each month's plant figures grew through rows that only later loads brought."""
    _, pub = _publish(spark, tables_dir)
    return _period_restatement(pub, _current(spark, tables_dir))


def vendor_history(spark, tables_dir):
    """One history per vendor: which status applied from which period to which."""
    _, pub = _publish(spark, tables_dir)
    return PB.vendor_history(pub.read_table(pub.contracts.of_kind(DRIFTING_CSV)[0].source), _current(spark, tables_dir))


# Looser reconciliation, and a cap on the length of a stop.
PLANNED_CHANGES = {
    "source_specs": [({"source": "shipment_log"}, {"tolerance_pct": 25.0}), ({"source": "returns_register"}, {"tolerance_pct": 25.0})],
    "field_rules": [({"source": "downtime_log", "field": "Downtime: Duration"}, {"max_value": 100.0})],
}


def contract_change_impact(spark, tables_dir, changes: CH.Changes = PLANNED_CHANGES):
    """Which decisions would flip if the contracts changed; nothing is published."""
    return CH.change_impact(latest_gate(spark, tables_dir), CH.changed_contracts(_landing(spark, tables_dir), changes))


def _published_typed(spark, tables_dir, kind: str):
    g = latest_gate(spark, tables_dir)
    rows = g.staged.join(g.decisions.filter("published").select("load_id"), "load_id", "left_semi")
    return g, rows, g.gate.contracts.of_kind(kind)


def fixed_width_export(spark, tables_dir):
    """Published claims rows written back as fixed-width records, one file per load."""
    g, rows, specs = _published_typed(spark, tables_dir, FIXED_WIDTH)
    root = warehouse_dir(spark, tables_dir)
    out = None
    for spec in specs:
        lines = X.fixed_width_lines(typed_rows(rows, spec), spec)
        X.write_lines_per_load(lines, f"{root}/exports/{spec.source}", "row_idx")
        out = lines if out is None else out.unionByName(lines)
    return out


MAPPED_HEADER = ("vendor_name", "vendor_id", "tin", "cycle", "status", "fax")


def mapped_csv_export(spark, tables_dir, header: tuple[str, ...] = MAPPED_HEADER):
    """Published vendor directory rows as CSV under a requested header, one file per load."""
    g, rows, specs = _published_typed(spark, tables_dir, DRIFTING_CSV)
    root = warehouse_dir(spark, tables_dir)
    spec = specs[0]
    lines = X.mapped_csv_lines(typed_rows(rows, spec), spec, list(header), g.published_files(spec.source))
    X.write_lines_per_load(lines, f"{root}/exports/{spec.source}_mapped", "line_no")
    return lines


def flat_export(spark, tables_dir):
    """Published SoR extracts as CSV files and catalog records as JSON Lines, per load and source."""
    g, rows, _ = _published_typed(spark, tables_dir, CSV)
    c = g.gate.contracts
    root = warehouse_dir(spark, tables_dir)
    parts = []
    for spec in c.of_kind(CSV):
        parts.append(X.csv_extract_lines(typed_rows(rows, spec), spec, g.published_files(spec.source)).withColumn("source", F.lit(spec.source)))
    for spec in c.of_kind(REST_API):
        parts.append(X.json_lines(typed_rows(rows, spec), spec).withColumn("source", F.lit(spec.source)))
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    X.write_lines_per_load(lines, f"{root}/exports/flat", "line_no", extra_keys=("source",))
    is_header = F.col("source").isin(*[s.source for s in c.of_kind(CSV)]) & (F.col("line_no") == 0)
    return lines.groupBy("load_id", "source").agg(F.count_if(~is_header).alias("n_rows"))


# --- measures ------------------------------------------------------------------------------------


def _measure(spark, tables_dir, name):
    g = Gate(_landing(spark, tables_dir), sources=M.sources_of(name))
    return M.measure(g.staged_of(WORKBOOK), g.staging.workbook_tabs, g.contracts, name)


def shipped_kg_total(spark, tables_dir):
    """Shipped weight in kilograms per load and plant tab."""
    return _measure(spark, tables_dir, "shipped_kg_total")


def shipment_count_rows(spark, tables_dir):
    """Shipment rows per load and plant tab, repeats included."""
    return _measure(spark, tables_dir, "shipment_count_rows")


def shipment_count_distinct(spark, tables_dir):
    """Distinct non-null Order IDs per load and plant tab."""
    return _measure(spark, tables_dir, "shipment_count_distinct")


def returns_volume_l_total(spark, tables_dir):
    """Returned volume in litres per load and plant tab."""
    return _measure(spark, tables_dir, "returns_volume_l_total")


def return_count_rows(spark, tables_dir):
    """Return rows per load and plant tab."""
    return _measure(spark, tables_dir, "return_count_rows")


def return_rate_pct(spark, tables_dir):
    """Returns as a percentage of distinct shipments of the same plant tab."""
    return _measure(spark, tables_dir, "return_rate_pct")


def downtime_hours_total(spark, tables_dir):
    """Downtime in hours per load and plant tab."""
    return _measure(spark, tables_dir, "downtime_hours_total")


def downtime_count_rows(spark, tables_dir):
    """Downtime rows per load and plant tab."""
    return _measure(spark, tables_dir, "downtime_count_rows")


def complaint_count_rows(spark, tables_dir):
    """Complaint rows per load and plant tab."""
    return _measure(spark, tables_dir, "complaint_count_rows")


def render_reports(spark, tables_dir):
    """The four per-plant reports of every load as one long table."""
    g = _gate(spark, tables_dir)
    return M.render_reports(g.staged_of(WORKBOOK), g.staging.workbook_tabs, g.contracts)


def measure_disagreements(spark, tables_dir):
    """Shipment tabs where the row count and the distinct Order ID count disagree."""
    g = Gate(_landing(spark, tables_dir), sources=M.sources_of("shipment_count_distinct"))
    return M.measure_disagreements(g.staged_of(WORKBOOK), g.staging.workbook_tabs, g.contracts)


# One definition of a figure against another, and events against complaints.
COMPARED_MEASURES = (
    ("shipment_performance.shipments_this_period", "returns_and_quality.shipments_this_period"),
    ("returns_and_quality.returns_this_period", "complaint_summary.complaints_this_period"),
    ("downtime_and_reliability.downtime_events_this_period", "complaint_summary.complaints_this_period"),
)


def compare_measures(spark, tables_dir, pairs: tuple[tuple[str, str], ...] = COMPARED_MEASURES):
    """Loads and plants where two measures of the reports disagree."""
    return M.compare_measures(render_reports(spark, tables_dir), pairs)


def distinct_orders_approx(spark, tables_dir):
    """Approximate distinct Order IDs per business unit and plant over all loads."""
    g = Gate(_landing(spark, tables_dir), sources=M.sources_of("shipment_count_distinct"))
    return M.distinct_orders_approx(g.staged_of(WORKBOOK), g.contracts)


# --- incremental ingest --------------------------------------------------------------------------


def watermark_state(spark, tables_dir):
    """Current mark, row count, hash and result of every ingest stream."""
    return I.watermark_state(_landing(spark, tables_dir).mark_log)


def content_fingerprint(spark, tables_dir):
    """A content digest per delivered file that changes with its rows and their order."""
    return Staging(_landing(spark, tables_dir), every_file=True).content_fingerprint()


def incremental_ingest(spark, tables_dir):
    """Ingested or no-op for every delivered file against its stream's mark; appends the mark log."""
    from gatehouse.streaming.ingest import IngestLog

    log = IngestLog(spark, tables_dir, warehouse_dir(spark, tables_dir))
    log.process(_landing(spark, tables_dir).deliveries)
    return log.results(_landing(spark, tables_dir).deliveries)


def ingest_stream(spark, tables_dir):
    """Incremental ingest over the delivery manifest read as a stream; restart-safe."""
    from gatehouse.streaming.ingest import run_ingest_stream

    return run_ingest_stream(spark, tables_dir, warehouse_dir(spark, tables_dir))


def gate_stream(spark, tables_dir):
    """Gate and publish loads as their files land in the manifest stream; restart-safe."""
    from gatehouse.streaming.gate import run_gate_stream

    return run_gate_stream(spark, tables_dir, warehouse_dir(spark, tables_dir))


# --- delivery reports ----------------------------------------------------------------------------


def late_arrival_report(spark, tables_dir):
    """Deliveries that landed after their source's late window past the end of their period."""
    L = _landing(spark, tables_dir)
    return RP.late_arrival_report(L.deliveries, L.contracts)


def delivery_completeness(spark, tables_dir):
    """Per load: sources delivered and missing, first and last arrival."""
    L = _landing(spark, tables_dir)
    return RP.delivery_completeness(L.deliveries, L.contracts)


def header_drift_profile(spark, tables_dir):
    """Every distinct header per source: files carrying it, whether it passes, periods seen."""
    st = Staging(_landing(spark, tables_dir), every_file=True)
    wb = st.workbook_tabs.filter("expected").select("source", "file_id", "period", "header", F.col("header_ok").alias("accepted"))
    cs = st.csv_headers.select("source", "file_id", "period", "header", F.col("header_ok").alias("accepted"))
    dr = st.drifting_headers.select("source", "file_id", "period", "header", (~F.col("drifted")).alias("accepted"))
    return RP.header_drift_profile(wb.unionByName(cs).unionByName(dr))


def redelivery_diff(spark, tables_dir):
    """Each corrected redelivery against the previous load of its unit and period, per source."""
    landing = _landing(spark, tables_dir)
    g = Gate(landing.with_manifest(written(RP.redelivered(landing.deliveries))))
    return RP.redelivery_diff(g.staged, g.staging.files, g.landing.deliveries, g.contracts)


def unreadable_file_report(spark, tables_dir):
    """Delivered and re-sent files that could not be read at all, with the reason."""
    return U.unreadable_files(_landing(spark, tables_dir))


def field_profile(spark, tables_dir):
    """Every contract field over all loads: missing and distinct values, and the spread of its numbers."""
    g = _gate(spark, tables_dir)
    return _field_profile(g.staged, g.contracts)
