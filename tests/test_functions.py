from datetime import date

import pytest
from pyspark.sql import functions as F

from barlake.functions import measures, text, time
from tests.helpers import ts

DATES = [
    ("2024-01-02", "2024-01-02T00:00:00Z", False),
    ("2024-01-02 00:00:00-05:00", "2024-01-02T05:00:00Z", False),
    ("2024-01-01T00:00:00+09:00", "2023-12-31T15:00:00Z", False),
    ("2026-03-02T00:00:00Z", "2026-03-02T00:00:00Z", False),
    ("2024-01-02 10:11:12.5", "2024-01-02T10:11:12.5Z", False),
    ("2026-02-30 00:00:00-05:00", None, True),
    ("2025-13-01 00:00:00+00:00", None, True),
    ("0000-00-00", None, True),
    ("n/a", None, True),
    ("31/12/2025", None, True),
    ("20240102", None, True),
    ("", None, True),
    ("2024-01-02\n", None, True),
    ("2024-01-02 00:00:00Z\n", None, True),
    ("2024-01-02 00:00:00\n", None, True),
    (None, None, False),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_parse_utc_ignores_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(d,) for d, _, _ in DATES], "d string")
        got = df.select("d", F.unix_micros(time.parse_utc("d")).alias("m"), time.parse_failed("d").alias("bad")).collect()
        for (d, want, bad), row in zip(DATES, got):
            want_m = None if want is None else int(ts(want).timestamp() * 1_000_000)
            assert row["m"] == want_m, d
            assert row["bad"] == bad, d
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_trading_day_and_partition_keys(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = [(ts("2024-01-02T05:00:00Z"),), (ts("2024-01-01T15:00:00Z"),), (ts("2024-01-02T00:00:00Z"),),
                (ts("2023-12-31T15:00:00Z"),)]
        df = spark.createDataFrame(rows, "t timestamp")
        got = df.select(time.trading_day("t").alias("d"), time.utc_year("t").alias("y"),
                        time.utc_month("t").alias("m")).collect()
        assert [r["d"] for r in got] == [date(2024, 1, 2), date(2024, 1, 2), date(2024, 1, 2), date(2024, 1, 1)]
        assert [(r["y"], r["m"]) for r in got] == [("2024", "01"), ("2024", "01"), ("2024", "01"), ("2023", "12")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_measure_texts(spark):
    df = spark.createDataFrame([("10.5",), ("12",), ("-0.5",), ("1e3",), ("x",), ("NaN",), ("1d",), (None,),
                                ("12.5",), ("",)], "s string")
    got = df.select("s", measures.decimal_or_null("s").alias("d"), measures.integer_or_null("s").alias("i"),
                    measures.bad_decimal("s").alias("bd")).collect()
    by = {r["s"]: r for r in got}
    assert by["10.5"]["d"] == 10.5 and by["10.5"]["i"] is None
    assert by["12"]["i"] == 12 and by["-0.5"]["d"] == -0.5 and by["1e3"]["d"] == 1000.0
    for bad in ["x", "NaN", "1d", ""]:
        assert by[bad]["d"] is None and by[bad]["bd"]
    assert by[None]["d"] is None and not by[None]["bd"]
    assert by["12.5"]["i"] is None


def test_a_line_end_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("12\n",), ("12 ",), ("12",)], "t string")
    got = df.select(measures.decimal_or_null("t"), measures.integer_or_null("t")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (12.0, 12)]


def test_below_zero_edges(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (None,), (float("nan"),), (-1.0,)], "x double")
    assert [r[0] for r in df.select(measures.below_zero("x")).collect()] == [False, False, False, False, True]


def test_redact_credentials(spark):
    # Made-up request URLs and keys for the test.
    rows = [("GET https://x.invalid/q?symbol=A&apikey=SECRET123&outputsize=compact",),
            ("failed: APIKEY=abc def and apiKey=zz",),
            ("no key here éè" + " " * 50,)]
    df = spark.createDataFrame(rows, "e string")
    got = [r[0] for r in df.select(text.redact_credentials("e")).collect()]
    assert got[0] == "GET https://x.invalid/q?symbol=A&apikey=***&outputsize=compact"
    assert got[1] == "failed: APIKEY=*** def and apiKey=***"
    assert got[2] == rows[2][0]
