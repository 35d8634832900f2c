"""Reports on published loads, from small tables of loads, values and vendors."""

import datetime as dt

from pyspark.sql import functions as F

from gatehouse.operators import published as pb

DAY = dt.datetime(2010, 6, 1)


def test_gaps(spark):
    rows = [("A", 1), ("A", 2), ("A", 4), ("A", 4), ("B", 3), ("C", 6)]
    deliveries = spark.createDataFrame(rows, "unit_code string, period long")
    current = spark.createDataFrame([("A", 1), ("A", 4), ("C", 6)], "unit_code string, period long")
    assert {tuple(r) for r in pb.published_gaps(deliveries, current).collect()} == {
        ("A", 2, 3, 1, 1, False), ("A", 5, 6, 0, 2, True), ("B", 3, 6, 1, 3, True),
    }


def test_unusual_values(spark):
    values = [10, 12, 5, 6, 21.9, 25, 3]
    current = spark.createDataFrame([(i, "A", 2 * i) for i in range(7)] + [(50, "B", 1)], "load_id long, unit_code string, period long")
    reports = spark.createDataFrame([(i, "r", "m", "IT", float(v)) for i, v in enumerate(values)] + [(50, "r", "m", "IT", 900.0), (60, "r", "m", "IT", 1.0)],
                                    "load_id long, report string, measure string, plant string, value double")
    got = {r.load_id: (r.n_history, r.expected, r.unusual) for r in pb.unusual_measures(reports, current, history=4).collect()}
    assert got == {0: (0, None, False), 1: (1, 10.0, False), 2: (2, 11.0, True), 3: (3, 10.0, False), 4: (4, 8.0, True), 5: (4, 9.0, True), 6: (4, 13.95, True), 50: (0, None, False)}


def test_vendor_versions(spark):
    current = spark.createDataFrame([(1, "A", 1), (3, "A", 3), (4, "A", 4), (6, "A", 6), (7, "A", 7), (9, "B", 3)], "load_id long, unit_code string, period long")
    listed = [(1, "V", "ACTIVE"), (3, "V", " active"), (4, "V", "PENDING"), (1, "W", None), (3, "W", None), (6, "W", None), (7, "W", "x"), (9, "V", "ACTIVE"), (5, "V", "superseded")]
    directory = spark.createDataFrame(listed, "load_id long, vendor_id string, status string")
    got = {tuple(r) for r in pb.vendor_history(directory, current).select("unit_code", "vendor_id", F.col("tracked")[0], "valid_from", "valid_to", "n_snapshots").collect()}
    assert got == {("A", "V", "ACTIVE", 1, 4, 2), ("A", "V", "PENDING", 4, 6, 1), ("A", "W", None, 1, 4, 2), ("A", "W", None, 6, 7, 1), ("A", "W", "x", 7, None, 1), ("B", "V", "ACTIVE", 3, None, 1)}


def test_due_loads(spark):
    loads = [(1, 5, False), (2, 5, True), (3, 5, True), (4, 7, True), (5, 6, True)]
    rows = [(10 * i + k, i, "A", s, p, DAY + dt.timedelta(days=i)) for i, p, _ in loads for k, s in enumerate(("x", "y"))]
    deliveries = spark.createDataFrame(rows, "file_id long, load_id long, unit_code string, source string, period long, arrived_at timestamp_ntz")
    decisions = spark.createDataFrame([(i, clean) for i, _, clean in loads], "load_id long, published boolean")

    def outcomes(marks):
        found = pb.due_loads(deliveries, decisions, spark.createDataFrame(marks, "unit_code string, source string, mark double"))
        return [(r.n_new_files, r.outcome) for r in found.orderBy("load_id").collect()]

    assert outcomes([("A", "x", None), ("A", "y", float("nan"))]) == [(2, "held"), (2, "published"), (0, "skipped"), (2, "published"), (0, "skipped")]
    assert outcomes([("A", "x", 5.0)]) == [(1, "held"), (1, "published"), (0, "skipped"), (2, "published"), (0, "skipped")]
    assert outcomes([("A", "x", 7.0), ("A", "y", 7.0)]) == [(0, "skipped")] * 5
