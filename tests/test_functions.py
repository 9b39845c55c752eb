import contextlib
import io
import json

from pyspark.sql import functions as F

from luxlake.functions import ( integral_number, numeric_text, parse_flux, parse_wallclock,
                               scale_flux, second_of_day)


def test_parse_flux_forms(spark):
    texts = ["523", "523.0", " 412", "1e3", "-1", "dark", "n/a", "", "NaN", "Infinity", None,
             "1e999", "+7", ".5", "0x10", "1d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_flux("t")).collect()]
    assert got == [523.0, 523.0, 412.0, 1000.0, -1.0, None, None, None, None, None, None,
                   None, 7.0, 0.5, None, None]


def test_numbers_with_white_space_and_odd_ends(spark):
    # Texts below are made up for the test.
    texts = {" \t5\r\n": (5.0, 5), "\x0b\f1e2 ": (100.0, 100), "5 5": (None, None), "5\x00": (None, None), "5\u0085": (None, None),
             "\u00a05": (None, None), " ": (None, None), "- 5": (None, None), "2.5": (2.5, None), "1e999": (None, None), "1e19": (1e19, None),
             "9223372036854775807": (9223372036854775807.0, 9223372036854775807), "5f": (None, None), "\u0665": (None, None), None: (None, None)}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: (r.n, r.i) for r in df.select("t", numeric_text("t").alias("n"), integral_number("t").alias("i")).collect()} == texts


def test_a_number_is_matched_once_where_it_is_used(spark):
    df = spark.createDataFrame([("5",)], "t string")
    for read in (numeric_text, integral_number):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.select(read("t").alias("n")).explain()
        assert plan.getvalue().lower().count("rlike") == 1 and "regexp_replace" not in plan.getvalue()


def test_parse_wallclock_rules(spark):
    texts = ["2016-04-20 10:00:30", "2016-4-20 10:1:0", "2016-02-30 00:00:00", "2025-13-01 00:00:00",
             "2025-03-17 11:08:15 UTC", "2025-03-21T02:05:32", "bad", None, "2024-02-29 23:59:59",
             "2025-04-02 24:00:00", "1970-01-01 00:00:05", "-2015-03-07 1:2:3", "2015-003-07 1:2:3", "+2015-03-07 01:02:03",
             "2015-03-07 01:02:03\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_wallclock("t").alias("ts")).select(
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), second_of_day("ts")).collect()
    assert [tuple(r) for r in rows] == [
        ("2016-04-20 10:00:30", 36030), ("2016-04-20 10:01:00", 36060), (None, None), (None, None),
        (None, None), (None, None), (None, None), (None, None), ("2024-02-29 23:59:59", 86399),
        (None, None), ("1970-01-01 00:00:05", 5)] + [(None, None)] * 4


def test_scale_flux(spark):
    df = spark.createDataFrame([(8.0, "log2"), (0.0, "log2"), (-3.0, "log2"), (5.0, None), (5.0, "linear")],
                               "f double, s string")
    assert [r[0] for r in df.select(scale_flux("f", "s")).collect()] == [3.0, None, None, 5.0, 5.0]


def test_read_documents_declared_and_inferred(spark, sf001, tmp_path):
    from luxlake.sources.schemas import DOCUMENTS
    from luxlake.sources.tables import read_documents
    path = f"{sf001}/doc_store.parquet"
    declared = read_documents(spark, path)
    assert declared.schema == DOCUMENTS
    inferred = read_documents(spark, path, schema="infer")
    assert inferred.count() == declared.count()
    json_path = str(tmp_path / "docs_json")
    declared.limit(50).write.json(json_path)
    assert read_documents(spark, json_path, fmt="json").count() == 50
