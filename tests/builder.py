"""Builds small landing folders for tests: made-up deliveries of made-up files.

The contract tables are copied from the test data folder; every landing
table is written even when empty, so every job can run on the folder.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

CONTRACT_TABLES = ("source_specs", "field_rules", "unit_factors")

SCHEMAS = {
    "deliveries": pa.schema([
        ("file_id", pa.int64()), ("load_id", pa.int64()), ("unit_code", pa.string()), ("period", pa.int64()),
        ("source", pa.string()), ("file_format", pa.string()), ("path", pa.string()),
        ("arrived_at", pa.timestamp("us")), ("size_bytes", pa.int64()),
    ]),
    "sheet_cells": pa.schema([
        ("file_id", pa.int64()), ("unit_code", pa.string()), ("tab", pa.string()), ("row_num", pa.int32()),
        ("col_num", pa.int32()), ("value", pa.string()), ("cell_type", pa.string()),
    ]),
    "sheet_merges": pa.schema([
        ("file_id", pa.int64()), ("tab", pa.string()), ("first_row", pa.int32()), ("first_col", pa.int32()),
        ("last_row", pa.int32()), ("last_col", pa.int32()),
    ]),
    "landed_lines": pa.schema([("file_id", pa.int64()), ("line_no", pa.int64()), ("line", pa.string())]),
    "api_pages": pa.schema([
        ("file_id", pa.int64()), ("request_no", pa.int32()), ("cursor", pa.int64()), ("http_status", pa.int32()),
        ("retry_after_s", pa.float64()), ("body", pa.string()), ("fetched_at", pa.timestamp("us")),
    ]),
    "mark_log": pa.schema([
        ("unit_code", pa.string()), ("source", pa.string()), ("watermark", pa.float64()), ("row_count", pa.int64()),
        ("content_hash", pa.string()), ("result", pa.string()), ("recorded_at", pa.timestamp("us")),
    ]),
    "seeded_loads": pa.schema([("load_id", pa.int64()), ("defect_type", pa.string())]),
    "resent_files": pa.schema([
        ("file_id", pa.int64()), ("load_id", pa.int64()), ("source", pa.string()), ("file_format", pa.string()),
        ("path", pa.string()), ("resent_at", pa.timestamp("us")), ("content", pa.string()),
    ]),
}

FORMATS = {
    "shipment_log": "xlsx", "returns_register": "xlsx", "downtime_log": "xlsx", "complaint_tracker": "xlsx",
    "wms_shipment_extract": "csv", "erp_order_extract": "csv", "vendor_directory_feed": "csv",
    "vendor_claims_extract": "fixed_width", "vendor_rate_catalog": "json",
}

HEADERS = {
    "shipment_log": ("Order ID", "Plant", "Month", "Shipment", "Quantity", "Unit"),
    "returns_register": ("Return ID", "Plant", "Month", "Return", "Volume", "Unit"),
    "downtime_log": ("Event ID", "Plant", "Month", "Downtime", "Duration", "Unit"),
    "complaint_tracker": ("Complaint ID", "Plant", "Month", "Complaint", "Category", "Severity"),
}

STANDARD_MERGES = ((1, 1, 2, 1), (1, 2, 2, 2), (1, 3, 2, 3), (1, 4, 1, 5))

T0 = dt.datetime(2010, 2, 1, 6, 0, 0)


class LandingBuilder:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.rows = {k: [] for k in SCHEMAS}
        self._next_file = 1

    # --- manifest -------------------------------------------------------------------------

    def deliver(self, load_id: int, source: str, period: int = 0, unit: str = "BU000100",
                arrived: dt.datetime | None = None, file_format: str | None = None, file_id: int | None = None) -> int:
        fid = file_id if file_id is not None else self._next_file
        self._next_file = max(self._next_file, fid) + 1
        fmt = file_format or FORMATS[source]
        self.rows["deliveries"].append(dict(
            file_id=fid, load_id=load_id, unit_code=unit, period=period, source=source, file_format=fmt,
            path=f"landing/{unit}/{period:03d}/{source}/{source}_{load_id}.{fmt}",
            arrived_at=arrived or T0 + dt.timedelta(hours=fid), size_bytes=100,
        ))
        return fid

    def undeliver(self, load_id: int, source: str) -> None:
        """Take a file out of the manifest again, so that another can stand in its place."""
        self.rows["deliveries"] = [d for d in self.rows["deliveries"] if (d["load_id"], d["source"]) != (load_id, source)]

    # --- file contents ----------------------------------------------------------------------

    def workbook(self, fid: int, tab: str, rows: list[list], header: tuple | None = None,
                 merges=STANDARD_MERGES, start_row: int = 3, unit: str = "BU000100", source: str = "shipment_log"):
        """Cells of one tab: the two-row header, then ``rows`` from ``start_row`` (None = absent cell)."""
        h = header or HEADERS[source]
        top = [(1, 1, h[0]), (1, 2, h[1]), (1, 3, h[2]), (1, 4, h[3]), (2, 4, h[4]), (2, 5, h[5])]
        for r, c, v in top:
            self.rows["sheet_cells"].append(dict(file_id=fid, unit_code=unit, tab=tab, row_num=r, col_num=c, value=v, cell_type="s"))
        for i, row in enumerate(rows):
            if row is None:
                continue
            for c, v in enumerate(row, start=1):
                if v is None:
                    continue
                self.rows["sheet_cells"].append(dict(
                    file_id=fid, unit_code=unit, tab=tab, row_num=start_row + i, col_num=c, value=str(v), cell_type="s"
                ))
        for fr, fc, lr, lc in merges:
            self.rows["sheet_merges"].append(dict(file_id=fid, tab=tab, first_row=fr, first_col=fc, last_row=lr, last_col=lc))

    def lines(self, fid: int, lines: list[str]):
        for i, line in enumerate(lines):
            self.rows["landed_lines"].append(dict(file_id=fid, line_no=i, line=line))

    def json_file(self, fid: int, records: list[dict]):
        self.lines(fid, json.dumps(records, indent=2).split("\n"))

    def pages(self, fid: int, pages: list[tuple]):
        """``pages``: (http_status, retry_after_s, body or None) in request order."""
        cursor = None
        for i, (status, retry, body) in enumerate(pages):
            self.rows["api_pages"].append(dict(
                file_id=fid, request_no=i, cursor=cursor, http_status=status, retry_after_s=retry,
                body=body, fetched_at=T0 + dt.timedelta(seconds=i),
            ))
            if status == 200 and body:
                cursor = json.loads(body).get("next_cursor")

    def mark(self, unit: str, source: str, watermark: float | None, recorded_at: dt.datetime, row_count: int = 0):
        self.rows["mark_log"].append(dict(
            unit_code=unit, source=source, watermark=watermark, row_count=row_count, content_hash="0" * 64,
            result="ingested", recorded_at=recorded_at,
        ))

    def resend(self, file_id: int, load_id: int, content: str | None, file_format: str = "json", at: dt.datetime = T0):
        self.rows["resent_files"].append(dict(
            file_id=file_id, load_id=load_id, source="vendor_rate_catalog", file_format=file_format, path=f"resent/{file_id}",
            resent_at=at, content=content,
        ))

    # --- output -----------------------------------------------------------------------------

    def write(self, folder: str) -> str:
        os.makedirs(folder, exist_ok=True)
        for name, schema in SCHEMAS.items():
            os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
            self.write_part(folder, name, self.rows[name])
        for name in CONTRACT_TABLES:
            pq.write_table(pq.read_table(f"{self.data_dir}/sf0.001/{name}.parquet"), f"{folder}/{name}.parquet")
        return folder

    @staticmethod
    def write_part(folder: str, name: str, rows: list[dict]) -> None:
        """One more file of a table, which is a folder."""
        parts = f"{folder}/{name}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMAS[name]), f"{parts}/part-{len(os.listdir(parts))}.parquet")


def clean_load(b: LandingBuilder, load_id: int, period: int = 0, unit: str = "BU000100", bad_quantity: str | None = None,
               day: int = 0) -> None:
    """All nine sources of one made-up load whose totals reconcile; ``bad_quantity`` spoils one cell."""
    at = T0 + dt.timedelta(days=day)
    tabs = ("IT", "NL", "SG")
    fid = b.deliver(load_id, "shipment_log", period, unit, at)
    for t in tabs:
        q = bad_quantity if (bad_quantity and t == "IT") else "10"
        b.workbook(fid, t, [[f"S-{t}-1", t, period, q, "kg"], [f"S-{t}-2", t, period, "4", "lb"]], unit=unit)
    fid = b.deliver(load_id, "returns_register", period, unit, at)
    for t in tabs:
        b.workbook(fid, t, [[f"R-{t}-1", t, period, "2", "L"], [f"R-{t}-2", t, period, "500", "mL"]], unit=unit, source="returns_register")
    fid = b.deliver(load_id, "downtime_log", period, unit, at)
    for t in tabs:
        b.workbook(fid, t, [[f"E-{t}-1", t, period, "90", "minutes"]], unit=unit, source="downtime_log")
    fid = b.deliver(load_id, "complaint_tracker", period, unit, at)
    for t in tabs:
        b.workbook(fid, t, [[f"C-{t}-1", t, period, "Late, damaged", "High"]], unit=unit, source="complaint_tracker")
    fid = b.deliver(load_id, "wms_shipment_extract", period, unit, at)
    b.lines(fid, ["﻿plant,month,shipped_kg_total\r"] + [f"{t},{period},11.814368\r" for t in tabs])
    fid = b.deliver(load_id, "erp_order_extract", period, unit, at)
    b.lines(fid, ["plant,month,return_volume_l_total", ""] + [f"{t},{period},2.5" for t in tabs])
    fid = b.deliver(load_id, "vendor_directory_feed", period, unit, at)
    b.lines(fid, ["vendor_name,vendor_id,tin,cycle,status", f'"Acme, ""Big"" Inc.",VND-1,TX1,{period},ACTIVE'])
    fid = b.deliver(load_id, "vendor_claims_extract", period, unit, at)
    b.lines(fid, [f"CLM-000001V00001IT0000012345AP{period:04d}", f"CLM-000002V00002NL0000000100RJ{period:04d}"])
    fid = b.deliver(load_id, "vendor_rate_catalog", period, unit, at)
    b.json_file(fid, [{"rate_id": "RT-1", "vendor_code": "V1", "labor_category": "Welding", "hourly_rate_usd": 50.5,
                       "cycle": period, "updated_at": "2010-01-01T00:00:00", "extra": 1}])
