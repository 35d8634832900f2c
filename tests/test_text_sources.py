"""CSV, drifting CSV, fixed-width and REST readers on made-up files."""

import json

from builder import LandingBuilder

from gatehouse.operators import checks as C
from gatehouse.plans import queries as q
from gatehouse.plans.gate import Gate
from gatehouse.sources.tables import Landing

GOOD = "CLM-000001V00001IT0000012345AP0003"


def test_csv_scan_handles_bom_cr_quotes_and_null_tokens(spark, data_dir, scratch_dir):
    b = LandingBuilder(data_dir)
    f1 = b.deliver(1, "wms_shipment_extract")
    b.lines(f1, ["﻿plant,month,shipped_kg_total\r", "", '"I,T",0,"1""5"', "NL,N/A,", "  "])
    f2 = b.deliver(1, "erp_order_extract")
    b.lines(f2, ["month,plant,return_volume_l_total"])  # header only, reordered
    folder = b.write(f"{scratch_dir}/landing")
    rows = q.csv_scan(spark, folder).orderBy("row_idx").collect()
    assert rows[0].header == ["plant", "month", "shipped_kg_total"]
    assert [r["values"] for r in rows] == [["I,T", "0", '1"5'], ["NL", None, None], ["  "]]
    bad = q.check_header(spark, folder).collect()
    assert [(r.source, r.tab, r.header) for r in bad] == [("erp_order_extract", "", ["month", "plant", "return_volume_l_total"])]


def test_drifting_headers_map_by_name_or_alias(spark, data_dir, scratch_dir):
    b = LandingBuilder(data_dir)
    ok = b.deliver(1, "vendor_directory_feed")
    b.lines(ok, ["vendor_name,tin,vendor_id,tax_id,cycle,status", "A,T1,V1,T2,0,ACTIVE"])
    drifted = b.deliver(2, "vendor_directory_feed")
    b.lines(drifted, ["vendor_id,vendor_name,fed_tax_number,status,cycle", "V1,A,T,ACTIVE,0"])
    folder = b.write(f"{scratch_dir}/landing")
    m = {(r.load_id, r.field): (r.position, r.missing) for r in q.alias_mapping(spark, folder).collect()}
    assert m[(1, "tax_id")] == (2, False)  # the leftmost of tin and tax_id wins
    assert m[(1, "region")] == (None, False)
    assert m[(2, "tax_id")] == (None, True)
    drift = q.check_header_drift(spark, folder).collect()
    assert [(r.load_id, r.field) for r in drift] == [(2, "tax_id")]
    g = Gate(Landing(spark, folder))
    v = g.validate_drifting().collect()
    assert [(r.load_id, r.check_name) for r in v] == [(2, C.HEADER_DRIFT)]


def test_fixed_width_cut_and_shifted_lines(spark, data_dir, scratch_dir):
    b = LandingBuilder(data_dir)
    fid = b.deliver(1, "vendor_claims_extract")
    shifted = (GOOD[:17] + " " + GOOD[17:])[:34]
    b.lines(fid, [GOOD, GOOD[:-4] + "\r", "", shifted])
    folder = b.write(f"{scratch_dir}/landing")
    parsed = q.fixed_width_parse(spark, folder).orderBy("row_idx").collect()
    assert [(r.row_idx, r.amount_cents, r.cycle) for r in parsed] == [(0, 12345.0, 3.0), (1, 12345.0, None), (2, None, None)]
    got = sorted(
        (r.row_idx, r.check_name, r.field)
        for r in Gate(Landing(spark, folder)).validate_fixed_width().collect()
        if r.check_name != C.DUPLICATE_KEY
    )
    assert got == [
        (1, C.FIELD_MISALIGNED, None), (1, C.NULL_REQUIRED, "cycle"),
        (2, C.FIELD_MISALIGNED, "amount_cents"), (2, C.FIELD_MISALIGNED, "cycle"),
        (2, C.FIELD_MISALIGNED, "plant"), (2, C.FIELD_MISALIGNED, "status_code"),
        (2, C.NULL_REQUIRED, "amount_cents"), (2, C.NULL_REQUIRED, "cycle"),
    ]


def _page(records, nxt):
    return json.dumps({"records": records, "next_cursor": nxt})


def test_rest_replay_follows_cursors_and_backs_off(spark, data_dir, scratch_dir):
    recs = [{"rate_id": f"R{i:02d}", "vendor_code": "V1", "labor_category": "Welding", "hourly_rate_usd": i,
             "cycle": 0, "updated_at": "x"} for i in range(37)]
    b = LandingBuilder(data_dir)
    ok = b.deliver(1, "vendor_rate_catalog", file_format="rest_page")
    b.pages(ok, [(200, None, _page(recs[0:10], 10)), (200, None, _page(recs[10:20], 20)), (429, 0.0, None),
                 (200, None, _page(recs[20:30], 30)), (429, 1.5, None), (200, None, _page(recs[30:37], None))])
    bad = b.deliver(2, "vendor_rate_catalog", file_format="rest_page")
    b.pages(bad, [(200, None, _page(recs[0:10], 10))] + [(429, None, None)] * 11)
    folder = b.write(f"{scratch_dir}/landing")
    pulls = {r.load_id: r for r in q.rest_scan(spark, folder).collect()}
    assert (pulls[1].requests, pulls[1].retries_429, pulls[1].n_records, pulls[1].failed) == (6, 2, 37, False)
    assert abs(pulls[1].total_sleep_s - (0.01 + 1.5)) < 1e-9
    assert (pulls[2].requests, pulls[2].retries_429, pulls[2].n_records, pulls[2].failed) == (12, 11, 0, True)
    assert abs(pulls[2].total_sleep_s - 6.55) < 1e-9  # 0.01 doubling to 1.28, then two sleeps capped at 2.0
    g = Gate(Landing(spark, folder))
    staged = g.staging.catalog_records().filter("load_id = 1").orderBy("row_idx").collect()
    assert [r.rate_id for r in staged] == [f"R{i:02d}" for i in range(37)]
    missing = g.missing_sources().filter("load_id = 2 and source = 'vendor_rate_catalog'").count()
    assert missing == 1
