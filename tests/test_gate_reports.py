"""One gate run over made-up loads with a fault each, and all that is read from its tables."""

import datetime as dt
import json
import re

import pytest
from builder import T0, LandingBuilder, clean_load
from pyspark.sql import functions as F

from gatehouse.operators.measures import compare_measures
from gatehouse.operators.profile import field_profile
from gatehouse.operators.reconcile import compare_totals, total_of
from gatehouse.plans import gate
from gatehouse.plans import queries as q
from gatehouse.plans.warehouse import remove_intermediate_tables
from gatehouse.sinks import exports
from gatehouse.sinks.history import MeasureHistory
from gatehouse.sinks.publish import WITHDRAWN, Publisher, typed_rows
from gatehouse.sources import staging
from gatehouse.sources.json_text import read_elements
from gatehouse.sources.tables import Landing

A, B, C = "BU000100", "BU000200", "BU000300"
TABS = ("IT", "NL", "SG")


def record(i, rate=50.5):
    return {"rate_id": f"RT-{i}", "vendor_code": "V1", "labor_category": "Welding", "hourly_rate_usd": rate, "cycle": 0, "updated_at": "2010-01-01T00:00:00"}


def swap_lines(b, load_id, source, period, unit, lines):
    b.undeliver(load_id, source)
    fid = b.deliver(load_id, source, period, unit)
    b.lines(fid, lines)
    return fid


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    b = LandingBuilder(data_dir)
    clean_load(b, 1, 0, A)
    clean_load(b, 2, 1, A, bad_quantity="N/A", day=31)
    clean_load(b, 3, 1, A, day=45)
    for load_id, period, unit in ((4, 2, A), (5, 2, B), (6, 3, B), (7, 4, B), (8, 5, B), (9, 0, C)):
        clean_load(b, load_id, period, unit, day=60)
    # Files that can't be read: a catalog cut off, a directory without a line, and a workbook without a cell.
    broken = [swap_lines(b, 4, "vendor_rate_catalog", 2, A, ['[{"rate_id": "RT-1"']), swap_lines(b, 6, "vendor_directory_feed", 3, B, [])]
    b.undeliver(9, "complaint_tracker")
    broken.append(b.deliver(9, "complaint_tracker", 0, C))
    # Record totals: one beyond any decimal, and one that is a tenth higher than the workbook's.
    swap_lines(b, 5, "wms_shipment_extract", 2, B, ["plant,month,shipped_kg_total", "IT,2,1e30", "NL,2,11.814368", "SG,2,11.814368"])
    swap_lines(b, 8, "wms_shipment_extract", 5, B, ["plant,month,shipped_kg_total", "IT,5,13", "NL,5,11.814368", "SG,5,11.814368"])
    b.undeliver(7, "downtime_log")
    fid = b.deliver(7, "downtime_log", 4, B)
    for tab in TABS:
        b.workbook(fid, tab, [["E-1", tab, 4, 150 if tab == "IT" else 90, "hours"]], unit=B, source="downtime_log")

    def days(n):
        return T0 + dt.timedelta(days=n)

    b.resend(900, 4, "﻿" + "\r\n".join([json.dumps(record(1)), "", json.dumps(record(2))]), "jsonl", days(1))
    b.resend(901, 4, "<html>Service unavailable</html>", "json", days(2))
    b.resend(902, 4, json.dumps([record(1, -5)]), "json", days(0))
    b.resend(903, 5, json.dumps([record(1)]), "json", days(0))
    b.resend(904, 1, json.dumps([record(1, 60.25)]), "json", days(0))
    b.resend(904, 1, json.dumps([record(1, 60.25)]), "json", days(0))
    b.resend(905, 99, "[]", "json", days(0))
    b.resend(906, 2, None, "jsonl", days(3))
    b.rows["seeded_loads"] = [dict(load_id=i, defect_type=d) for i, d in ((7, "type_mismatch"), (7, "null"), (2, "type_mismatch"), (1, None), (99, "null"))]
    path = b.write(str(tmp_path_factory.mktemp("landing")))
    spark.conf.set("gatehouse.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    yield path, broken
    spark.conf.unset("gatehouse.warehouse.dir")


def by_load(df, *cols):
    return {r.load_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_decisions(spark, folder):
    path, broken = folder
    assert by_load(q.gate_decision(spark, path), "n_violations", "published") == {i: (n, n == 0) for i, n in {1: 0, 2: 1, 3: 0, 4: 1, 5: 1, 6: 1, 7: 0, 8: 1, 9: 3}.items()}
    assert by_load(q.failing_check_list(spark, path), "checks") == {
        2: (["type_mismatch:shipment_log"],), 4: (["unreadable_file:vendor_rate_catalog"],), 5: (["reconciliation_mismatch:shipment_log"],),
        6: (["unreadable_file:vendor_directory_feed"],), 8: (["reconciliation_mismatch:shipment_log"],), 9: (["missing_required_tab:complaint_tracker"],),
    }
    report = {r.file_id: (r.load_id, r.resent) for r in q.unreadable_file_report(spark, path).collect()}
    assert report == dict(zip(broken, [(4, False), (6, False), (9, False)])) | {901: (4, True), 906: (2, True)}


def test_changed_contract(spark, folder):
    path, _ = folder
    impact = by_load(q.contract_change_impact(spark, path), "n_before", "n_after", "outcome")
    assert impact == {
        1: (0, 0, "same"), 2: (1, 1, "same"), 3: (0, 0, "same"), 4: (1, 1, "same"), 5: (1, 1, "same"), 6: (1, 1, "same"), 7: (0, 1, "newly_held"),
        8: (1, 0, "released"), 9: (3, 3, "same"),
    }
    # Another header makes all shipment workbooks fail, and stops their reconciliation.
    impact = by_load(q.contract_change_impact(spark, path, {"source_specs": [({"source": "shipment_log"}, {"expected_tabs": ["IT", "XX"]})]}), "n_after")
    assert impact[1] == (1,) and impact[5] == (1,) and impact[9] == (4,)
    with pytest.raises(ValueError):
        q.contract_change_impact(spark, path, {"field_rules": [({"source": "no such"}, {"nullable": True})]})


def test_changed_workbook_rules_read_no_text_files(spark, folder, monkeypatch):
    path, _ = folder
    q.latest_gate(spark, path)

    def read(*args):
        raise AssertionError("text files are read again")

    monkeypatch.setattr(staging, "text_lines", read)
    assert by_load(q.contract_change_impact(spark, path), "outcome")[7] == ("newly_held",)


def test_reports_read_only_the_files_they_compare(spark, folder, monkeypatch):
    path, _ = folder
    used = []

    class Recorded(gate.Staging):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            used.append(self)

    monkeypatch.setattr(gate, "Staging", Recorded)
    assert q.redelivery_diff(spark, path).count() == 9
    assert {r.load_id for r in used.pop().files.collect()} == {2, 3}
    assert {(r.load_id, r.outcome) for r in q.reconciliation_report(spark, path).collect()} >= {(1, "pass"), (5, "fail"), (8, "fail")}
    assert {r.source for r in used.pop().files.collect()} == {"shipment_log", "returns_register", "wms_shipment_extract", "erp_order_extract"}


def test_publishing_and_resends(spark, folder, monkeypatch, scratch_dir):
    path, _ = folder
    gate = q.latest_gate(spark, path)
    stopped = Publisher(spark, f"{scratch_dir}/lake", gate.gate.contracts)
    with monkeypatch.context() as m:  # a run that ends just before its last step
        m.setattr(Publisher, "_finish", lambda self, version: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stopped.publish(gate.staged, gate.decisions, gate.violations)
    assert stopped.table_counts().isEmpty() and stopped.published_ledger().isEmpty() and stopped.quarantine_ledger().isEmpty()
    stopped.publish(gate.staged, gate.decisions, gate.violations)
    assert by_load(stopped.table_counts().groupBy("load_id").agg(F.sum("n_rows").alias("n")), "n") == {1: (28,), 3: (28,), 7: (28,)}
    stopped.take_back(spark.createDataFrame([(3,)], "load_id long"), WITHDRAWN)
    stopped.publish(gate.staged, gate.decisions, gate.violations)
    assert {r.load_id for r in stopped.readable_loads().collect()} == {1, 7}

    rows = q.published_rows(spark, path)
    assert {tuple(r) for r in rows.groupBy("load_id", "current").count().collect()} == {(1, True, 28), (3, True, 28), (7, True, 28)}
    first = rows.where("source = 'vendor_rate_catalog' and load_id = 1").first()
    assert (first.texts, first.numbers, first.tab) == (["RT-1", "V1", "Welding", "2010-01-01T00:00:00"], [50.5, 0.0], "")
    some = q.published_rows(spark, path, ["shipment_log"], [1])
    assert some.count() == 6 and re.search(r"PartitionFilters: \[[^\]]*period#\d+L = 1", some._jdf.queryExecution().toString())
    pub = q._publisher(spark, path)
    ledger = by_load(pub.published_ledger(), "month", "n_sources", "published_at")
    history = {(r.measure, r.plant, r.period): (round(r.value, 6), r.n_units, r.previous_value, r.change_pct) for r in q.published_kpi_history(spark, path).collect()}
    assert history["shipped_kg_total", "IT", 0] == (11.814368, 1, None, None)
    assert history["return_rate_pct", "NL", 1] == (100.0, 1, 100.0, 0.0)
    assert history["downtime_hours_total", "IT", 4] == (150.0, 1, None, None) and len(history) == 8 * 3 * 3

    accepted = {1: (904, 1, 0, 0, True), 4: (900, 2, 1, 0, True), 5: (903, 1, 1, 1, False)}
    cols = ("file_id", "n_records", "n_before", "n_after", "accepted")
    assert by_load(q.accept_resends(spark, path, "lake"), *cols) == accepted
    rates = pub.read_table("vendor_rate_catalog").groupBy("load_id").agg(F.sort_array(F.collect_list("hourly_rate_usd")).alias("rates"))
    expected = {1: ([60.25],), 3: ([50.5],), 4: ([50.5, 50.5],), 7: ([50.5],)}
    assert by_load(rates, "rates") == expected
    versions = spark.read.parquet(pub.ledger_path("versions")).count()
    assert by_load(q.accept_resends(spark, path, "lake"), *cols) == accepted
    q.published_ledger(spark, path)
    assert spark.read.parquet(pub.ledger_path("versions")).count() == versions
    after = by_load(pub.published_ledger(), "month", "n_sources", "published_at")
    assert set(after) == {1, 3, 4, 7} and {i: after[i] for i in ledger} == ledger
    assert set(by_load(pub.quarantine_ledger(), "month")) == {2, 4, 5, 6, 8, 9}

    kept, anew = MeasureHistory(pub), MeasureHistory(pub)
    anew.path = f"{scratch_dir}/anew"
    results = []
    for h in (kept, anew):
        h.refresh()
        results.append(sorted(map(str, h.measures(Landing(spark, path).deliveries).collect())))
    assert results[0] == results[1] and len(results[0]) == 8 * 3 * 4


def test_withdrawn_loads(spark, folder):
    path, _ = folder
    cols = ("unit_code", "period", "rows_withdrawn", "was_current", "current_load_id")
    assert by_load(q.withdraw_loads(spark, path), *cols) == {7: (B, 4, 28, True, None)}
    assert by_load(q.withdraw_loads(spark, path), *cols) == {7: (B, 4, 28, True, None)}
    left = q._publisher(spark, path, "lake_without_seeded")
    assert {r.load_id for r in left.table_counts().collect()} == {1, 3}


def test_months_add_up(spark, folder):
    path, _ = folder
    rows = q.period_restatement(spark, path).collect()
    assert {(r.lag, r.share_pct) for r in rows if r.value} == {(0, 100.0)}
    shipped = sum(r.value for r in rows if r.measure == "shipped_kg_total" and r.plant == "IT" and r.month != 2)
    assert abs(shipped - 3 * 11.814368) < 1e-9


def test_measures_that_disagree(spark, folder):
    path, _ = folder
    got = {(r.load_id, r.plant): (r.measure_a, r.value_a, r.value_b, r.gap) for r in q.compare_measures(spark, path).collect()}
    assert got == {(i, t): ("returns_and_quality.returns_this_period", 2.0, 1.0, 1.0) for i in range(1, 9) for t in TABS}
    with pytest.raises(ValueError):
        compare_measures(None, [("shipment_performance.shipped_kg_total", "no.such")])


def test_profile(spark, folder):
    path, _ = folder
    got = {(r.source, r.field): tuple(r)[2:] for r in q.field_profile(spark, path).collect()}
    assert len(got) == 44
    assert got["downtime_log", "Downtime: Duration"] == (27, 0, 2, 0, 1.5, 150.0, 1.5, 150.0)
    assert got["shipment_log", "Shipment: Quantity"][:4] == (54, 0, 3, 1)
    assert got["complaint_tracker", "Complaint: Severity"] == (24, 0, 1, None, None, None, None, None)
    assert got["vendor_directory_feed", "region"][:3] == (8, 8, 0)


def test_quantiles_of_skewed_numbers(spark, folder):
    path, _ = folder
    contracts = Landing(spark, path).contracts
    n = 60_000
    number = F.when(F.col("id") % 3 == 0, 7).otherwise(F.exp(F.col("id") % 997 / 50))  # a third are the same
    rows = spark.range(n, numPartitions=9).select(
        F.lit("erp_order_extract").alias("source"), F.array(F.lit("IT"), F.lit("1"), number.cast("string")).alias("vals")
    )
    got = field_profile(rows, contracts).where("field = 'return_volume_l_total'").first()
    values = sorted(float(r.v) for r in rows.select(F.col("vals")[2].alias("v")).collect())
    for value, share in ((got.p01, 0.01), (got.p99, 0.99)):
        low, high = values.index(value) + 1, n - values[::-1].index(value)
        assert low - 0.005 * n - 1 <= share * n <= high + 0.005 * n + 1


def test_totals_of_any_size(spark, folder):
    contracts = Landing(spark, folder[0]).contracts

    def failed(sheet, record):
        sums = spark.createDataFrame([(x, "s") for x in sheet] + [(x, "r") for x in record], "v double, side string").groupBy("side").agg(total_of(F.col("v")).alias("t"))
        keys = [F.lit(1).alias("load_id"), F.lit("shipment_log").alias("source"), F.lit("IT").alias("plant")]
        left = sums.where("side = 's'").select(*keys, F.col("t.exact").alias("exact"), F.col("t.total").alias("total"))
        right = sums.where("side = 'r'").select(*keys, F.col("t.exact").alias("sor_exact"), F.col("t.total").alias("sor_total"))
        return compare_totals(left, right, contracts).first().failed

    assert [failed([101.0], [100.0]), failed([101.01], [100.0]), failed([1.01] * 3, [1.0] * 3)] == [False, True, False]
    assert [failed([11.8], [1e30]), failed([1e30], [11.8]), failed([1e30], [1e30]), failed([9e28] * 9, [9e28] * 9), failed([1.0], [float("inf")])] == [True, True, False, False, True]


def test_exports_read_back(spark, folder):
    gate = q.latest_gate(spark, folder[0])
    contracts = gate.gate.contracts
    loads = spark.createDataFrame([(1,), (2,)], "load_id long")
    sor = spark.createDataFrame([(1, 0, "IT", 3, 12345678.5), (1, 1, 'N"L', None, 1e-7)], "load_id long, row_idx long, plant string, month long, shipped_kg_total double")
    lines = exports.csv_extract_lines(sor, contracts["wms_shipment_extract"], loads).orderBy("load_id", "line_no").collect()
    header = "plant,month,shipped_kg_total"
    assert [(r.load_id, r.line) for r in lines] == [(1, header), (1, "IT,3,12345678.5"), (1, '"N""L",,0.0000001'), (2, header)]

    spec = contracts["vendor_rate_catalog"]
    typed = typed_rows(gate.staged.where("load_id = 1"), spec)
    written = exports.json_lines(typed, spec).select(F.lit(5).cast("long").alias("file_id"), F.lit("jsonl").alias("file_format"), F.col("line_no").alias("row_idx"), "line")
    assert [r["values"] for r in read_elements(written, spec.expected_columns)[0].collect()] == [["RT-1", "V1", "Welding", "50.5", "0", "2010-01-01T00:00:00"]]


def test_reports_on_the_gate(spark, folder):
    path, _ = folder
    assert {tuple(r)[:4] for r in q.hold_rate_by_unit(spark, path).collect()} == {(A, 4, 2, 50.0), (B, 4, 3, 75.0), (C, 1, 1, 100.0)}
    assert {tuple(r) for r in q.violations_by_check(spark, path).collect()} == {
        (0, "complaint_tracker", "missing_required_tab", 3, 1), (1, "shipment_log", "type_mismatch", 1, 1), (2, "vendor_rate_catalog", "unreadable_file", 1, 1),
        (2, "shipment_log", "reconciliation_mismatch", 1, 1), (3, "vendor_directory_feed", "unreadable_file", 1, 1), (5, "shipment_log", "reconciliation_mismatch", 1, 1),
    }
    gate = q.latest_gate(spark, path).gate
    assert {(r.load_id, r.check_name, r.source) for r in gate.validate_flat().collect()} == {(4, "unreadable_file", "vendor_rate_catalog")}
    assert {(r.load_id, r.source) for r in gate.reconcile_eligible().where("not eligible").collect()} == {(2, "shipment_log")}
    failed = {(r.load_id, r.plant): r.pct_diff for r in gate.reconcile_totals().collect()}
    assert set(failed) == {(5, "IT"), (8, "IT")} and abs(failed[8, "IT"] - 100 * (13 - 11.814368) / 13) < 1e-9
    totals = {(r.source, r.plant): (round(r.total, 6), r.n_summed) for r in gate.canonical_totals().where("load_id = 1").collect()}
    assert totals == {("shipment_log", t): (11.814368, 2) for t in TABS} | {("returns_register", t): (2.5, 2) for t in TABS}


def test_reports_on_staged_rows(spark, folder):
    path, _ = folder
    assert q.union_tabs(spark, path).count() == 8 * 18 + 15
    missing = {(r.load_id, r.source, r.field): (r.n_rows, r.n_missing) for r in q.missing_values(spark, path).collect()}
    assert len(missing) == 9 * 44 and missing[1, "vendor_directory_feed", "region"] == (1, 1) and missing[6, "vendor_directory_feed", "region"] == (0, 0)
    hours = q.unit_normalize(spark, path).where("load_id = 1 and source = 'downtime_log'").collect()
    assert [(r.canonical_value, r.canonical_unit) for r in hours] == [(1.5, "hours")] * 3
    changed = {r.source: tuple(r)[3:] for r in q.redelivery_diff(spark, path).collect()}
    assert len(changed) == 9 and changed["shipment_log"] == (3, 2, 0, 0, 1, 6) and changed["vendor_claims_extract"] == (3, 2, 0, 0, 0, 2)
    headers = {(r.source, r.n_files, r.accepted) for r in q.header_drift_profile(spark, path).collect()}
    assert {("shipment_log", 9, True), ("vendor_directory_feed", 8, True), ("complaint_tracker", 8, True)} <= headers
    orders = {(r.unit_code, r.plant): r.estimate for r in q.distinct_orders_approx(spark, path).collect()}
    assert orders == {(u, t): 2.0 for u in (A, B, C) for t in TABS}
    assert remove_intermediate_tables(spark) > 0 and remove_intermediate_tables(spark) == 0
    assert q.hold_rate_by_unit(spark, path).count() == 3
