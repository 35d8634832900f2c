"""Jobs compared with DuckDB SQL that states their result, on the shared tables."""

import datetime as dt
import os

import duckdb
import pytest

from gatehouse.operators import measures as m
from gatehouse.operators.checks import BAD_HEADERS_SQL, HEADER_DRIFT_SQL, MISSING_TABS_SQL, WRONG_LENGTH_LINES_SQL
from gatehouse.operators.ingest import CURRENT_MARKS_SQL
from gatehouse.operators.reports import DELIVERY_COMPLETENESS_SQL, LATE_ARRIVALS_SQL
from gatehouse.plans import queries as q
from gatehouse.sources.rest import REST_PULLS_SQL
from gatehouse.sources.staging import ALIAS_MAPPING_SQL, LOAD_SCAN_SQL
from gatehouse.sources.text import (
    CSV_RECORDS_SQL, DRIFTING_RECORDS_SQL, FIXED_WIDTH_FIELDS_SQL, FIXED_WIDTH_LINES_SQL, JSON_RECORDS_SQL,
)
from gatehouse.sources.workbook import MERGED_HEADER_SQL, WORKBOOK_ROWS_SQL

TABLES = ("deliveries", "sheet_cells", "sheet_merges", "landed_lines", "api_pages", "mark_log",
          "source_specs", "field_rules", "unit_factors")

CASES = [
    (q.delivery_completeness, DELIVERY_COMPLETENESS_SQL),
    (q.late_arrival_report, LATE_ARRIVALS_SQL),
    (q.watermark_state, CURRENT_MARKS_SQL),
    (q.landing_scan, FIXED_WIDTH_LINES_SQL),
    (q.check_record_length, WRONG_LENGTH_LINES_SQL),
    (q.workbook_scan, WORKBOOK_ROWS_SQL),
    (q.rest_scan, REST_PULLS_SQL),
    (q.merged_header, MERGED_HEADER_SQL),
    (q.json_scan, JSON_RECORDS_SQL),
    (q.load_scan, LOAD_SCAN_SQL),
    (q.check_missing_tab, MISSING_TABS_SQL),
    (q.check_header, BAD_HEADERS_SQL),
    (q.alias_mapping, ALIAS_MAPPING_SQL),
    (q.check_header_drift, HEADER_DRIFT_SQL),
    (q.csv_scan, CSV_RECORDS_SQL),
    (q.drifting_csv_scan, DRIFTING_RECORDS_SQL),
    (q.fixed_width_parse, FIXED_WIDTH_FIELDS_SQL),
    (q.return_rate_pct, m.RETURN_RATE_PCT_SQL),
    (q.shipped_kg_total, m.SHIPPED_KG_TOTAL_SQL),
    (q.shipment_count_rows, m.SHIPMENT_COUNT_ROWS_SQL),
    (q.shipment_count_distinct, m.SHIPMENT_COUNT_DISTINCT_SQL),
    (q.returns_volume_l_total, m.RETURNS_VOLUME_L_TOTAL_SQL),
    (q.return_count_rows, m.RETURN_COUNT_ROWS_SQL),
    (q.downtime_hours_total, m.DOWNTIME_HOURS_TOTAL_SQL),
    (q.downtime_count_rows, m.DOWNTIME_COUNT_ROWS_SQL),
    (q.complaint_count_rows, m.COMPLAINT_COUNT_ROWS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    want = con.sql(sql)
    got = job(spark, tables).select(*want.columns).collect()
    assert _rows(got) == _rows(want.fetchall())
