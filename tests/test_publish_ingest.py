"""The whole gate on made-up loads: publish, hold, rerun, ingest marks and fingerprints."""

from builder import LandingBuilder, clean_load

from gatehouse.operators.reports import gate_scorecard
from gatehouse.plans import queries as q
from gatehouse.sources.staging import Staging
from gatehouse.sources.tables import Landing
from gatehouse.streaming import ingest


def _folder(data_dir, scratch_dir):
    b = LandingBuilder(data_dir)
    clean_load(b, 1, period=0)
    clean_load(b, 2, period=1, bad_quantity="N/A", day=31)
    clean_load(b, 3, period=1, day=45)  # a corrected redelivery of period 1
    return b.write(f"{scratch_dir}/landing")


def test_gate_publishes_clean_loads_and_holds_the_rest(spark, data_dir, scratch_dir):
    folder = _folder(data_dir, scratch_dir)
    spark.conf.set("gatehouse.warehouse.dir", f"{scratch_dir}/warehouse")
    try:
        d = {r.load_id: (r.published, r.n_violations) for r in q.gate_decision(spark, folder).collect()}
        assert d == {1: (True, 0), 2: (False, 1), 3: (True, 0)}
        fails = q.failing_check_list(spark, folder).collect()
        assert [(r.load_id, r.n_failing, r.checks) for r in fails] == [(2, 1, ["type_mismatch:shipment_log"])]
        routed = {r.load_id: (r.published, r.rows_written, r.sources_written) for r in q.route_loads(spark, folder).collect()}
        assert routed == {1: (True, 28, 9), 2: (False, 0, 0), 3: (True, 28, 9)}
        counts = q.publish_partitioned(spark, folder)
        assert counts.filter("load_id = 2").count() == 0
        assert counts.groupBy().sum("n_rows").first()[0] == 56
        ledger = q.published_ledger(spark, folder).collect()
        assert sorted(r.load_id for r in ledger) == [1, 3]
        # A rerun writes nothing new.
        q.route_loads(spark, folder)
        assert q.published_ledger(spark, folder).count() == 2
        assert q.quarantine_ledger(spark, folder).count() == 1
        assert q.publish_partitioned(spark, folder).groupBy().sum("n_rows").first()[0] == 56
        cur = q.current_loads(spark, folder).filter("period = 1").first()
        assert (cur.load_id, cur.n_published, cur.superseded) == (3, 1, [])
        lines = q.fixed_width_export(spark, folder).filter("load_id = 1").orderBy("row_idx").collect()
        assert [r.line for r in lines] == ["CLM-000001V00001IT0000012345AP0000", "CLM-000002V00002NL0000000100RJ0000"]
        mapped = q.mapped_csv_export(spark, folder).filter("load_id = 1").orderBy("line_no").collect()
        assert [r.line for r in mapped] == ["vendor_name,vendor_id,tin,cycle,status,fax", '"Acme, ""Big"" Inc.",VND-1,TX1,0,ACTIVE,']
    finally:
        spark.conf.unset("gatehouse.warehouse.dir")


def test_scorecard_counts_seeded_defects(spark):
    decisions = spark.createDataFrame([(1, True), (2, False), (3, False), (4, False)], "load_id long, published boolean")
    violations = spark.createDataFrame([(2, "type_mismatch"), (2, "type_mismatch"), (3, "type_mismatch"), (4, "null")], "load_id long, check_name string")

    def card(rows):
        return {tuple(r) for r in gate_scorecard(decisions, violations, spark.createDataFrame(rows, "load_id long, defect_type string")).select("defect_type", "n_loads", "n_held", "n_caught").collect()}

    # Load 2 has two defects, load 3 is logged as clean, load 4 with a defect and as clean, and load 9 was never delivered.
    rows = [(1, None), (1, None), (2, "type_mismatch"), (2, "type_mismatch"), (2, "missing_tab"), (3, None), (4, None), (4, "type_mismatch"), (9, "missing_tab")]
    assert card(rows) == {("clean", 2, 1, 0), ("type_mismatch", 2, 2, 1), ("missing_tab", 1, 1, 0)}
    assert card([(2, "type_mismatch")]) == {("clean", 0, 0, 0), ("type_mismatch", 1, 1, 1)}


def test_ingest_marks_follow_arrival_order(spark, data_dir, scratch_dir):
    import datetime as dt

    b = LandingBuilder(data_dir)
    t0 = dt.datetime(2010, 6, 1)
    for i, cycle in enumerate([5, 5, 4, 7, 6]):
        fid = b.deliver(100 + i, "vendor_claims_extract", period=cycle, arrived=t0 + dt.timedelta(days=i))
        b.lines(fid, [f"CLM-00000{i}V00001IT0000012345AP{cycle:04d}"])
    folder = b.write(f"{scratch_dir}/landing")
    spark.conf.set("gatehouse.warehouse.dir", f"{scratch_dir}/warehouse")
    try:
        got = [(r.period, r.result, r.rows_new, r.mark_after) for r in q.incremental_ingest(spark, folder).orderBy("file_id").collect()]
        assert got == [(5, "ingested", 1, 5.0), (5, "no-op", 0, 5.0), (4, "no-op", 0, 5.0), (7, "ingested", 1, 7.0), (6, "no-op", 0, 7.0)]
        again = [(r.period, r.result, r.rows_new, r.mark_after) for r in q.incremental_ingest(spark, folder).orderBy("file_id").collect()]
        assert again == got
        hashes = {r.file_id: r.content_hash for r in q.content_fingerprint(spark, folder).collect()}
        assert len(set(hashes.values())) == 5 and all(len(h) == 64 for h in hashes.values())
    finally:
        spark.conf.unset("gatehouse.warehouse.dir")


def test_later_times_in_the_given_mark_log_do_not_bring_back_old_marks(spark, data_dir, scratch_dir):
    import datetime as dt

    from gatehouse.sources.tables import Landing
    from gatehouse.streaming.ingest import IngestLog

    b = LandingBuilder(data_dir)
    for i, cycle in enumerate([7, 5]):
        fid = b.deliver(100 + i, "vendor_claims_extract", period=cycle, arrived=dt.datetime(2010, 6, 1 + i))
        b.lines(fid, [f"CLM-00000{i}V00001IT0000012345AP{cycle:04d}"])
    unit = b.rows["deliveries"][0]["unit_code"]
    b.mark(unit, "vendor_claims_extract", 4.0, dt.datetime(2990, 1, 1))
    folder = b.write(f"{scratch_dir}/landing")
    log = IngestLog(spark, folder, f"{scratch_dir}/warehouse")
    files = Landing(spark, folder).deliveries
    for cycle in (7, 5):
        log.process(files.where(f"period = {cycle}"))
    got = {r.period: (r.result, r.mark_after) for r in log.results(files).collect()}
    assert got == {7: ("ingested", 7.0), 5: ("no-op", 7.0)}


def test_an_early_arrival_that_comes_late_changes_later_decisions(spark, data_dir, scratch_dir):
    import datetime as dt

    from gatehouse.sources.tables import Landing
    from gatehouse.streaming.ingest import IngestLog

    b = LandingBuilder(data_dir)
    for i, cycle in enumerate([7, 5, 8]):
        fid = b.deliver(100 + i, "vendor_claims_extract", period=cycle, arrived=dt.datetime(2010, 6, 1 + i))
        b.lines(fid, [f"CLM-00000{i}V00001IT0000012345AP{cycle:04d}"])
    folder = b.write(f"{scratch_dir}/landing")
    log = IngestLog(spark, folder, f"{scratch_dir}/warehouse")
    files = Landing(spark, folder).deliveries
    log.process(files.where("period <> 7"))
    assert {r.period: (r.result, r.rows_new, r.mark_after) for r in log.results(files).collect()} == {5: ("ingested", 1, 5.0), 8: ("ingested", 1, 8.0)}
    log.process(files)
    assert {r.period: (r.result, r.rows_new, r.mark_after) for r in log.results(files).collect()} == {7: ("ingested", 1, 7.0), 5: ("no-op", 0, 7.0), 8: ("ingested", 1, 8.0)}
    assert log.landing.spark.read.parquet(log.path).count() == 4


def test_ingest_numbers_the_landed_lines_once(spark, data_dir, scratch_dir, monkeypatch):
    used = []

    class Recorded(ingest.Staging):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            used.append(self)

    monkeypatch.setattr(ingest, "Staging", Recorded)
    landing = Landing(spark, _folder(data_dir, scratch_dir))
    ingest.IngestLog(spark, landing.tables_dir, f"{scratch_dir}/warehouse").process(landing.deliveries)
    # The readers start from the table of numbered lines, not each from all landed lines.
    assert len(used) == 1 and not any("landed_lines" in f for f in used[0].csv_records.inputFiles())


def test_header_checks_do_not_read_the_records(spark, data_dir, scratch_dir):
    staging = Staging(Landing(spark, _folder(data_dir, scratch_dir)), materialize=True)
    for headers in (staging.csv_headers, staging.drifting_headers):
        assert headers.count() > 0 and not set(headers.inputFiles()) & set(staging.text_lines.inputFiles())
