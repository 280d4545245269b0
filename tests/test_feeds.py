import json

import pytest
from pyspark.sql import functions as F

from barlake.operators import feeds
from tests import helpers as h

REQ_AT = "2026-03-10T15:00:00Z"


def _status(spark, attempts, lines=None, bodies=None):
    a = h.attempts(spark, attempts)
    ln = h.lines(spark, lines) if lines else h.empty_lines(spark)
    p = h.payloads(spark, bodies) if bodies else h.empty_payloads(spark)
    return {r["request_id"]: r["status"] for r in feeds.response_status(a, ln, p).collect()}


def test_json_statuses(spark):
    ok_days = {"2024-01-03": h.day_entry(), "2024-01-02": h.day_entry()}
    one_high_missing = {"2024-01-03": h.day_entry(h=None), "2024-01-02": h.day_entry()}
    all_high_missing = {"2024-01-03": h.day_entry(h=None), "2024-01-02": h.day_entry(h=None)}
    cases = {
        1: h.series_body(ok_days),
        2: json.dumps({"Note": "slow down"}),
        3: "<html><body>Service unavailable</body></html>",
        4: h.series_body(ok_days)[:60],
        5: h.series_body({}),
        6: h.series_body(all_high_missing),
        7: h.series_body(one_high_missing),
        8: h.series_body({"2024-01-03": h.day_entry(v="12.5")}),
        9: h.series_body({"2024-01-03": h.day_entry(v=None), "2024-01-02": h.day_entry()}),
        10: h.series_body({"2024-01-03": h.day_entry(c="x")}),
        11: h.series_body({"2024-02-30": h.day_entry()}),
    }
    attempts = [(rid, 1, "AAA", "alpha_vantage", None, None, REQ_AT, None) for rid in cases]
    attempts += [(12, 1, "AAA", "alpha_vantage", None, None, REQ_AT, None),  # no body landed
                 (13, 1, "AAA", "alpha_vantage", None, None, REQ_AT, "HTTP 429"),
                 (14, 1, "AAA", "mirror_feed", None, None, REQ_AT, None)]
    got = _status(spark, attempts, bodies=[(rid, "AAA", b) for rid, b in cases.items()])
    assert got == {1: "ok", 2: "bad_envelope", 3: "bad_envelope", 4: "bad_envelope", 5: "empty",
                   6: "missing_columns", 7: "ok", 8: "bad_value", 9: "bad_value", 10: "bad_value",
                   11: "bad_value", 12: "request_failed", 13: "request_failed", 14: "unknown_provider"}


def test_tabular_statuses(spark):
    attempts = [(rid, 1, "BBB", "yahoo", None, None, REQ_AT, None) for rid in range(1, 6)]
    attempts.append((6, 1, "BBB", "yahoo", None, None, REQ_AT, "connection reset"))
    lines = [
        ("BBB", 1, 0, "2026-03-02 00:00:00-05:00", 1.0, 2.0, 0.5, 1.5, 100),
        ("BBB", 1, 1, "2026-03-03", 1.0, 2.0, 0.5, 1.5, 100),
        ("BBB", 2, 0, "2026-03-02", 1.0, None, 0.5, 1.5, 100),
        ("BBB", 2, 1, "2026-03-03", 1.0, None, 0.5, 1.5, 100),
        ("BBB", 3, 0, "2026-02-30 00:00:00-05:00", 1.0, 2.0, 0.5, 1.5, 100),
        ("BBB", 4, 0, None, 1.0, 2.0, 0.5, 1.5, 100),
        ("BBB", 4, 1, "2026-03-03", 1.0, 2.0, 0.5, None, 100),
        ("BBB", 6, 0, "2026-03-03", 1.0, 2.0, 0.5, 1.5, 100),
    ]
    got = _status(spark, attempts, lines=lines)
    assert got == {1: "ok", 2: "missing_columns", 3: "bad_value", 4: "ok", 5: "empty", 6: "request_failed"}


def test_explode_series_keeps_later_duplicate_key(spark):
    body = ('{"Time Series (Daily)": {"2024-01-03": {"1. open": "1", "5. volume": "5"}, '
            '"2024-01-02": {"1. open": "2"}, "2024-01-03": {"1. open": "3", "5. volume": "7"}}}')
    p = h.payloads(spark, [(1, "AAA", body), (1, "AAA", body)])
    rows = {r["day"]: r for r in feeds.explode_series(p).collect()}
    assert set(rows) == {"2024-01-02", "2024-01-03"}
    assert rows["2024-01-03"]["open_s"] == "3" and rows["2024-01-03"]["volume_s"] == "7"
    assert rows["2024-01-02"]["high_s"] is None


def test_cast_measures_flags(spark):
    body = h.series_body({"2024-01-03": h.day_entry(v="12.5"), "2024-01-04": h.day_entry(c="x"),
                          "2024-01-05": h.day_entry(h=None), "2024-01-08": h.day_entry(o="NaN")})
    got = {r["day"]: r for r in feeds.cast_measures(feeds.explode_series(h.payloads(spark, [(1, "A", body)]))).collect()}
    assert got["2024-01-03"]["bad"] and got["2024-01-03"]["volume"] is None
    assert got["2024-01-04"]["bad"] and got["2024-01-04"]["close"] is None
    assert not got["2024-01-05"]["bad"] and got["2024-01-05"]["high"] is None
    assert got["2024-01-08"]["bad"] and got["2024-01-08"]["open"] is None


def test_daily_json_bars_seq_and_midnight(spark):
    body = h.series_body({"2024-01-03": h.day_entry(c="3"), "2024-01-02": h.day_entry(c="2"),
                          "2024-01-04": h.day_entry(c="4")})
    a = h.attempts(spark, [(1, 1, "AAA", "alpha_vantage", None, None, REQ_AT, None)])
    bars = feeds.daily_json_bars(a, h.payloads(spark, [(1, "AAA", body), (1, "AAA", body)]))
    rows = sorted(bars.withColumn("m", F.unix_micros("timestamp")).collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in rows] == [0, 1, 2]
    assert [r["close"] for r in rows] == [2.0, 3.0, 4.0]
    assert rows[0]["m"] == int(h.ts("2024-01-02T00:00:00Z").timestamp() * 1_000_000)
    assert all(r["pos"] is None and r["provider"] == "alpha_vantage" for r in rows)


def test_conform_reports_every_missing_column(spark):
    df = spark.createDataFrame([("2024-01-02", 1.0, 2.0, 0.5, 1.5)], "timestamp string, Open double, high double, low double, close double")
    with pytest.raises(ValueError) as err:
        feeds.conform(df)
    assert str(err.value).endswith("open, volume")


def test_conform_is_idempotent_and_keeps_rows(spark):
    ln = h.lines(spark, [("A", 1, 0, "2024-01-02", 1.0, float("nan"), 0.5, 1.5, 10),
                         ("A", 1, 0, "2024-01-02", 1.0, float("nan"), 0.5, 1.5, 10),
                         ("A", 1, 1, "junk", 1.0, 2.0, 0.5, 1.5, 10)])
    once = feeds.conform(feeds.rename_columns(ln))
    twice = feeds.conform(once)
    assert once.count() == 3
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert all(r["high"] is None for r in once.where(F.col("pos") == 0).collect())
    assert once.where(F.col("pos") == 1).first()["timestamp"] is None


def test_history_bars_seq_nulls_last_ties_by_pos(spark):
    a = h.attempts(spark, [(1, 1, "A", "yahoo", None, None, REQ_AT, None)])
    ln = h.lines(spark, [("A", 1, 0, "2024-01-03", 1.0, 2.0, 0.5, 1.5, 10),
                         ("A", 1, 1, None, 1.0, 2.0, 0.5, 1.5, 10),
                         ("A", 1, 2, "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10),
                         ("A", 1, 3, "2024-01-02", 9.0, 9.0, 9.0, 9.0, 90),
                         ("A", 1, 3, "2024-01-02", 9.0, 9.0, 9.0, 9.0, 90)])
    got = {r["pos"]: r["seq"] for r in feeds.history_bars(a, ln).collect()}
    assert got == {2: 0, 3: 1, 0: 2, 1: 3}


def test_date_range_bounds(spark):
    a = h.attempts(spark, [(1, 1, "A", "yahoo", "2024-01-03", "2024-01-05", REQ_AT, None),
                           (2, 1, "B", "yahoo", None, None, "2014-12-31T23:00:00Z", None)])
    ln = h.lines(spark, [("A", 1, 0, "2024-01-02 00:00:00-05:00", 1.0, 2.0, 0.5, 1.5, 10),
                         ("A", 1, 1, "2024-01-03 00:00:00-05:00", 1.0, 2.0, 0.5, 1.5, 10),
                         ("A", 1, 2, "2024-01-04 00:00:00+09:00", 1.0, 2.0, 0.5, 1.5, 10),
                         ("A", 1, 3, "2024-01-05", 1.0, 2.0, 0.5, 1.5, 10),
                         ("A", 1, 4, None, 1.0, 2.0, 0.5, 1.5, 10),
                         ("B", 2, 0, "2014-12-31", 1.0, 2.0, 0.5, 1.5, 10),
                         ("B", 2, 1, "2015-01-01", 1.0, 2.0, 0.5, 1.5, 10)])
    kept = feeds.date_range(feeds.history_bars(a, ln), a)
    assert h.as_set(kept, ["request_id", "pos"]) == {(1, 1), (1, 2), (1, 4)}


def test_bodies_landed_as_files_parse_like_table_bodies(spark, tmp_dir):
    from barlake.sources import landing

    body = h.series_body({"2024-01-03": h.day_entry(c="3"), "2024-01-02": h.day_entry(c="2")})
    with open(f"{tmp_dir}/41.json", "w") as f:
        f.write(body)
    with open(f"{tmp_dir}/42.json", "w") as f:
        f.write('{"Note": "slow down"}\n')
    texts = landing.read_json_bodies(spark, tmp_dir)
    payloads = texts.select("request_id", F.lit("AAA").alias("symbol"),
                            F.current_timestamp().alias("received_at"), F.lit(200).alias("http_status"), "body")
    a = h.attempts(spark, [(41, 1, "AAA", "alpha_vantage", None, None, REQ_AT, None),
                           (42, 1, "AAA", "alpha_vantage", None, None, REQ_AT, None)])
    status = {r["request_id"]: r["status"] for r in feeds.json_status(a, payloads).collect()}
    assert status == {41: "ok", 42: "bad_envelope"}
    assert feeds.daily_json_bars(a, payloads).count() == 2


def test_a_body_is_one_complete_object(spark):
    body = h.series_body({"2024-01-02": h.day_entry()})
    bodies = {1: f"\n {body}\r\n", 2: body + ' {"x": 1}', 3: body + " junk }", 4: f"{body},{body}", 5: body[:-1],
              6: h.series_body({"2024-01-02": h.day_entry(c="1e999")})}
    a = h.attempts(spark, [(i, 1, "A", "alpha_vantage", None, None, REQ_AT, None) for i in bodies])
    status = {r["request_id"]: r["status"] for r in feeds.json_status(a, h.payloads(spark, [(i, "A", b) for i, b in bodies.items()])).collect()}
    assert status == {1: "ok", 2: "bad_envelope", 3: "bad_envelope", 4: "bad_envelope", 5: "bad_envelope", 6: "bad_value"}


@pytest.mark.parametrize("after, whole", [
    ("", True), (" \n", True), ("]", False), ("] junk", False), ("],[{}", False), ("}", False), (",{}", False), (',{"end":"1"}]', False), ("x", False),
])
def test_nothing_but_white_space_follows_a_body(spark, after, whole):
    body = h.series_body({"2024-01-02": h.day_entry()}) + after
    assert feeds.explode_series(h.payloads(spark, [(1, "A", body)])).count() == whole
