"""Workbook reading and row checks on hand-built sheets."""

from builder import LandingBuilder

from gatehouse.operators import checks as C
from gatehouse.plans.gate import Gate
from gatehouse.plans import queries as q
from gatehouse.sources.tables import Landing
from gatehouse.sources.workbook import Workbooks

GOOD = [["S 1", "NL", "17", "0", "kg"], ["s 1", "NL", "17", "100000", "kg"]]


def _checks(spark, data_dir, scratch_dir, rows):
    b = LandingBuilder(data_dir)
    b.workbook(b.deliver(1, "shipment_log"), "IT", rows)
    got = Gate(Landing(spark, b.write(f"{scratch_dir}/landing"))).validate_workbook().filter("check_name != 'missing_required_tab'").collect()
    return sorted((r.check_name, r.row_idx, r.field, r.value) for r in got)


def test_every_check_on_one_workbook(spark, data_dir, scratch_dir):
    b = LandingBuilder(data_dir)
    fid = b.deliver(3, "returns_register")
    volume, month = "Return: Volume", "Month"
    b.workbook(fid, "IT", [
        ["R1", "IT", "239", "50000000", "mL"],    # both at their upper bound
        ["R1 ", "it", "0", "0", "L"],             # a trailing space makes another key, and any plant will do
        ["R2", "\u00a0", "240", "50000001", "mL"],
        ["R2", "NL", "-1", "12.5kg", "ML"],
        [None, "IT", "1", "1", "L"],
        [None, "IT", "1", "1", "L"],
    ], source="returns_register")
    b.workbook(fid, "NL", [["R1", None, "x", "y", "z"]], header=("Return ID", "Plant", "month", "Return", "Volume", "Unit"))
    b.workbook(fid, "sg", [["R1", None, "x", "y", "z"]], source="returns_register")
    got = Gate(Landing(spark, b.write(f"{scratch_dir}/landing"))).validate_workbook().collect()
    assert sorted(((r.tab, r.row_idx, r.check_name, r.field, r.value) for r in got), key=str) == sorted([
        ("IT", 2, C.NULL_REQUIRED, "Plant", None), ("IT", 2, C.OUT_OF_RANGE, month, "240"), ("IT", 2, C.OUT_OF_RANGE, volume, "50000001"),
        ("IT", 3, C.OUT_OF_RANGE, month, "-1"), ("IT", 3, C.TYPE_MISMATCH, volume, "12.5kg"), ("IT", 3, C.UNEXPECTED_UNIT, "Return: Unit", "ML"),
        ("IT", 4, C.NULL_REQUIRED, "Return ID", None), ("IT", 5, C.NULL_REQUIRED, "Return ID", None),
        *[("IT", i, C.DUPLICATE_KEY, None, None) for i in (2, 3, 4, 5)],
        ("NL", None, C.HEADER_MISALIGNED, None, None), ("SG", None, C.MISSING_REQUIRED_TAB, None, None),
    ], key=str)


def test_null_unit_fails_null_and_unit(spark, data_dir, scratch_dir):
    rows = [["S 0", "NL", "17", "3", None], *GOOD]
    assert _checks(spark, data_dir, scratch_dir, rows) == [
        (C.NULL_REQUIRED, 0, "Shipment: Unit", None), (C.UNEXPECTED_UNIT, 0, "Shipment: Unit", None)
    ]


def test_range_is_compared_after_conversion(spark, data_dir, scratch_dir):
    # 150000 lb is 68038.8 kg, inside the 100000 kg bound; 150000 grams (unknown unit) is compared raw.
    rows = [["A-1", "IT", "0", "150000", "lb"], ["A-2", "IT", "0", "150000", "grams"]]
    assert _checks(spark, data_dir, scratch_dir, rows) == [
        (C.OUT_OF_RANGE, 1, "Shipment: Quantity", "150000"), (C.UNEXPECTED_UNIT, 1, "Shipment: Unit", "grams")
    ]


def test_numbers_must_be_plain_and_ints_whole(spark, data_dir, scratch_dir):
    rows = [
        ["A-1", "IT", "3.0", " 1e3 ", "kg"],      # 3.0 is a whole month; padded exponent is a number
        ["A-2", "IT", "3.5", "1,250.5", "kg"],    # half a month and a thousands separator are not
        ["A-3", "IT", "0", "0x10", "kg"],
        ["A-4", "IT", "0", "nan", "kg"],
    ]
    got = _checks(spark, data_dir, scratch_dir, rows)
    assert got == [
        (C.TYPE_MISMATCH, 1, "Month", "3.5"), (C.TYPE_MISMATCH, 1, "Shipment: Quantity", "1,250.5"),
        (C.TYPE_MISMATCH, 2, "Shipment: Quantity", "0x10"), (C.TYPE_MISMATCH, 3, "Shipment: Quantity", "nan"),
    ]


def test_blank_rows_are_dropped_and_rows_renumbered(spark, data_dir, scratch_dir):
    b = LandingBuilder(data_dir)
    fid = b.deliver(7, "shipment_log")
    # A spacer row of empty strings at sheet row 4, a gap at row 5, and a whitespace-only ID at row 7.
    b.workbook(fid, "IT", [GOOD[0], ["", "", "", "", ""], None, GOOD[1], ["  ", "IT", "0", "1", "kg"]])
    b.workbook(fid, "NL", [], merges=((1, 1, 2, 1), (1, 2, 2, 2), (1, 3, 2, 3)))
    folder = b.write(f"{scratch_dir}/landing")
    rows = q.workbook_scan(spark, folder).orderBy("tab", "row_idx").collect()
    assert [(r.tab, r.sheet_row, r.row_idx, r.cells[0]) for r in rows] == [("IT", 3, 0, "S 1"), ("IT", 6, 1, "s 1"), ("IT", 7, 2, "  ")]
    headers = {r.tab: r.header for r in q.merged_header(spark, folder).collect()}
    assert headers["IT"] == ["Order ID", "Plant", "Month", "Shipment: Quantity", "Shipment: Unit"]
    # Without the D1:E1 merge the sub-columns fall back to their own labels.
    assert headers["NL"] == ["Order ID", "Plant", "Month", "Quantity", "Unit"]
    missing = q.check_missing_tab(spark, folder).collect()
    assert [(r.tab, r.check_name) for r in missing] == [("SG", C.MISSING_REQUIRED_TAB)]


def test_measures_on_hand_built_sheets(spark, data_dir, scratch_dir):
    b = LandingBuilder(data_dir)
    ship = b.deliver(1, "shipment_log")
    b.workbook(ship, "IT", [["A", "IT", "0", "10", "kg"], ["A", "IT", "0", "2", "lb"], [None, "IT", "0", "1", "KG"]])
    ret = b.deliver(1, "returns_register")
    b.workbook(ret, "IT", [["R1", "IT", "0", "1", "L"], ["R2", "IT", "0", "500", "mL"]], source="returns_register")
    down = b.deliver(1, "downtime_log")
    b.workbook(down, "IT", [["E1", "IT", "0", "1", "hours"], ["E2", "IT", "0", "30", "minutes"]], source="downtime_log")
    folder = b.write(f"{scratch_dir}/landing")
    val = lambda name: {r.plant: r.value for r in getattr(q, name)(spark, folder).collect()}
    assert abs(val("shipped_kg_total")["IT"] - 10.907184) < 1e-9
    assert val("shipment_count_rows") == {"IT": 3}
    assert val("shipment_count_distinct") == {"IT": 1}
    assert abs(val("returns_volume_l_total")["IT"] - 1.5) < 1e-9
    assert val("return_rate_pct") == {"IT": 200.0}
    assert abs(val("downtime_hours_total")["IT"] - 1.5) < 1e-9
    gaps = q.measure_disagreements(spark, folder).collect()
    assert [(r.plant, r.rows_value, r.distinct_value, r.gap) for r in gaps] == [("IT", 3, 1, 2)]
    reports = q.render_reports(spark, folder).collect()
    assert {(r.report, r.measure) for r in reports} >= {("shipment_performance", "shipments_this_period"),
                                                        ("returns_and_quality", "shipments_this_period")}


def test_keys_are_compared_only_where_their_hashes_repeat(spark, data_dir, monkeypatch):
    repeated = []

    def recorded(df):
        repeated.append(df.count())
        return df

    monkeypatch.setattr(C, "written", recorded)
    contracts = Landing(spark, f"{data_dir}/sf0.001").contracts
    keys = ["A-1", "A-2", "A-1", None, "", "A-3", None]
    rows = [(1, "shipment_log", "IT", n, [k, "IT", "0", "1", "kg"], True) for n, k in enumerate(keys)] + [(1, "shipment_log", "NL", 0, ["A-2", "NL", "0", "1", "kg"], True)]
    staged = spark.createDataFrame(rows, "load_id long, source string, tab string, row_idx long, vals array<string>, checked boolean")
    found = C.duplicate_keys(staged, contracts, [contracts["shipment_log"]]).collect()
    assert sorted((r.tab, r.row_idx) for r in found) == [("IT", 0), ("IT", 2), ("IT", 3), ("IT", 6)]
    assert repeated == [2]


def test_values_are_shuffled_once_to_number_rows(spark, data_dir, scratch_dir):
    b = LandingBuilder(data_dir)
    rows = [[f"S{i}", "NL", "17", "1", "kg"] for i in range(5000)]
    rows[10], rows[20] = ["", None, "", "", ""], ["", "NL", "", "", ""]
    b.workbook(b.deliver(1, "shipment_log"), "IT", rows)
    found = Workbooks(Landing(spark, b.write(f"{scratch_dir}/landing"))).rows()
    assert found._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1
    got = {r.sheet_row: r.row_idx for r in found.select("sheet_row", "row_idx").collect()}
    assert got == {3 + i: i - (i > 10) for i in range(5000) if i != 10}
