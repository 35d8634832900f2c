from pyspark.sql import functions as F

from gatehouse.functions.values import is_integral, is_missing, split_csv, strip_space


def test_csv_fields(spark):
    long = "x,y" * 30_000
    lines = [",A,B", ",,B", "a,", "", '"a ""b"", c",d', f'"{long}",z']
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    found = [r.fields for r in rows.select("i", split_csv(rows.line).alias("fields")).orderBy("i").collect()]
    assert found == [["", "A", "B"], ["", "", "B"], ["a", ""], [""], ['a "b", c', "d"], [long, "z"]]


def test_very_large_numbers_are_whole(spark):
    rows = spark.createDataFrame([("1e30",), ("3.0",), ("3.5",), ("x",)], "v string")
    assert [r[0] for r in rows.select(is_integral(rows.v)).collect()] == [True, True, False, False]


def test_white_space_is_trimmed_without_regular_expressions(spark):
    marks = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    values = [v for m in marks for v in (m, f"{m}a {m}b{m}")] + ["", " \n", "\t a\r\n", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    new = rows.select("v", strip_space(F.col("v")).alias("text"), is_missing(F.col("v")).alias("missing"))
    assert "regexp" not in new._jdf.queryExecution().toString() and "RLIKE" not in new._jdf.queryExecution().toString()
    text = F.regexp_replace("v", r"(?U)^\s+|\s+$", "")
    assert new.where(~F.col("text").eqNullSafe(text) | (F.col("missing") != F.coalesce(F.col("v").rlike(r"(?U)^\s*$"), F.lit(True)))).collect() == []
