"""Edge cases of the column expressions: clocks, dates, delay classes, form coercion."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from contrail.functions.clocks import clock_minutes, clock_timestamp, roll_overnight
from contrail.functions.dates import in_day, iso_date
from contrail.functions.labels import delay_bucket, delay_class_name
from contrail.functions.text import decimal_number, empty_to_null, integer_number, route_key, tokens


def test_clock_minutes(spark):
    clocks = ["0905", "905", "2400", "2415", "2460", "2561", "0000", "5", "", "ab", "12345", " 905", None]
    df = spark.createDataFrame([(c,) for c in clocks], "c string")
    got = [r[0] for r in df.select(clock_minutes(F.col("c"))).collect()]
    assert got == [545, 545, 1439, 1439, None, None, 0, 5, None, None, None, None, None]


def test_clock_timestamp_is_utc_on_the_flight_date(spark):
    df = spark.createDataFrame([(date(2016, 3, 27), "2400"), (date(2016, 3, 27), "0130")], "d date, c string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        epoch = [r[0] for r in df.select(F.unix_timestamp(clock_timestamp(F.col("d"), F.col("c")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = 1459036800  # 2016-03-27 00:00 UTC
    assert epoch == [base + 1439 * 60, base + 90 * 60]


def test_roll_overnight(spark):
    df = spark.createDataFrame([(date(2016, 1, 1), "2330", "0115"), (date(2016, 1, 1), "1200", "1200"),
                                (date(2016, 1, 1), None, "0115")], "d date, dep string, arr string")
    out = df.select(roll_overnight(clock_timestamp(F.col("d"), F.col("dep")),
                                   clock_timestamp(F.col("d"), F.col("arr"))).alias("a")).collect()
    assert out[0]["a"] == datetime(2016, 1, 2, 1, 15)
    assert out[1]["a"] == datetime(2016, 1, 1, 12, 0)
    assert out[2]["a"] == datetime(2016, 1, 1, 1, 15)


def test_delay_bucket_boundaries(spark):
    values = [-15.5, -15.0, -0.5, -0.0, 0.0, 29.9, 30.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(delay_bucket(F.col("v"))).collect()]
    assert got == [0.0, 1.0, 1.0, 2.0, 2.0, 2.0, 3.0, None, None]


def test_delay_class_names(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (4.0,), (None,)], "p double")
    got = [r[0] for r in df.select(delay_class_name(F.col("p"))).collect()]
    assert got == ["early", "slightly early", "slightly late", "very late", None, None]


def test_iso_date_prefix(spark):
    texts = ["2016-12-25", "2017-01-12T00:00:00", "2017-01-12T08:30", "12/23/2016", "", None, "2016-02-30",
             "2016-12-25 10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_date(F.col("t"))).collect()]
    assert got == [date(2016, 12, 25), date(2017, 1, 12), date(2017, 1, 12), None, None, None, None, None]


def test_form_numbers(spark):
    texts = ["5", "5.0", "-12", " 7 ", "\t8\n", "abc", "", None, "1e5", "+3", ".5", "nan"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    dec = [r[0] for r in df.select(decimal_number(F.col("t"))).collect()]
    assert dec == [5.0, 5.0, -12.0, 7.0, 8.0, None, None, None, None, 3.0, 0.5, None]
    ints = [r[0] for r in df.select(integer_number(F.col("t"))).collect()]
    assert ints == [5.0, None, -12.0, 7.0, 8.0, None, None, None, None, 3.0, None, None]


def test_empty_to_null_keeps_text(spark):
    df = spark.createDataFrame([("",), (" aa",), (None,)], "t string")
    assert [r[0] for r in df.select(empty_to_null(F.col("t"))).collect()] == [None, " aa", None]


def test_route_key_null(spark):
    df = spark.createDataFrame([("ATL", None), ("ATL", "SFO")], "o string, d string")
    assert [r[0] for r in df.select(route_key(F.col("o"), F.col("d"))).collect()] == [None, "ATL-SFO"]


def test_day_range_is_half_open(spark):
    stamps = [datetime(2016, 12, 24, 0, 0, 0), datetime(2016, 12, 24, 23, 59, 59, 999999),
              datetime(2016, 12, 25, 0, 0, 0), datetime(2016, 12, 23, 23, 59, 59)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    assert [r[0] for r in df.select(in_day(F.col("ts"), "2016-12-24")).collect()] == [True, True, False, False]


def test_tokens_unicode(spark):
    df = spark.createDataFrame([("Żuraw Aviation-Holdings 35",), ("ÉCLAIR air",)], "t string")
    got = [sorted(r[0]) for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [sorted(["żuraw", "aviation", "holdings", "35"]), sorted(["éclair", "air"])]
