import datetime as dt
import math

from pyspark.sql import functions as F

from ordermart.functions import geo, text, times


def test_zip5_pads_digits_only(spark):
    df = spark.createDataFrame([("1037",), ("01037",), ("7",), ("123456",), (" 1037",), ("12a",), (None,)], "z string")
    assert [r.p for r in df.select(geo.zip5("z").alias("p")).collect()] == [
        "01037", "01037", "00007", None, None, None, None]


def test_haversine_matches_python(spark):
    pts = [(-23.55, -46.63, -22.91, -43.17), (0.0, 0.0, 0.0, 0.0), (-10.0, -40.0, 10.0, 140.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r.km for r in df.select(geo.haversine_km("a", "b", "c", "d").alias("km")).collect()]
    for (a, b, c, d), km in zip(pts, got):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        assert abs(km - 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))) < 1e-6


def test_box_flags_only_present_coordinates(spark):
    df = spark.createDataFrame([(-23.0, -46.0), (-35.0, -46.0), (None, -46.0), (6.0, -34.0)], "la double, lo double")
    got = [r.o for r in df.select(geo.outside_box("la", "lo", -34, 6, -74, -34).alias("o")).collect()]
    assert got == [False, True, False, False]


def test_run_stamp_texts(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 9, 1, 2, 3, 4),), (dt.datetime(2018, 9, 1, 2, 3, 4, 500),)],
                               "t timestamp_ntz")
    rows = df.select(times.execution_id("t").alias("e"), times.iso_time_text("t").alias("i")).collect()
    assert [(r.e, r.i) for r in rows] == [("20180901_020304", "2018-09-01T02:03:04"),
                                          ("20180901_020304", "2018-09-01T02:03:04.000500")]


def test_calendar_days_ignore_time_of_day(spark):
    df = spark.createDataFrame([("2018-01-01 23:59:00", "2018-01-02 00:01:00"), ("2018-01-05", "2018-01-02")],
                               "a string, b string")
    got = [r.d for r in df.select(times.calendar_days(times.parse_local_time("b"),
                                                      times.parse_local_time("a")).alias("d")).collect()]
    assert got == [1, -3]


def test_prompt_keeps_text_as_stored(spark):
    long = " x" * 400
    df = spark.createDataFrame([(long,), ("curto",)], "t string")
    got = [r.p for r in df.select(text.build_prompt("t", "<", ">").alias("p")).collect()]
    assert got == ["<" + long[:500] + ">", "<curto>"]


def test_usable_counts_code_points(spark):
    df = spark.createDataFrame([("ã" * 21,), ("ã" * 20,), ("  " + "a" * 20 + "  ",), ("\t" + "a" * 20,)], "t string")
    got = [r.u for r in df.select(text.is_usable("t").alias("u")).collect()]
    assert got == [True, False, False, True]


def test_first_flat_json_object(spark):
    df = spark.createDataFrame([("a {} b",), ("{x} {y}",), ("no braces",), (None,)], "t string")
    got = [r.j for r in df.select(text.first_flat_json_object(F.col("t")).alias("j")).collect()]
    assert got == ["{}", "{x}", "no braces", None]
