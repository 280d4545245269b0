import random
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import functions as F

from barlake.operators import anomalies, series, sketches
from tests import helpers as h


def _lake(spark, n_days=60, symbols=("AAA", "0700", "BRK/B"), seed=3):
    rnd = random.Random(seed)
    rows = []
    start = date(2024, 1, 1)
    for s in symbols:
        price = 100.0
        for d in range(n_days):
            day = start + timedelta(days=d)
            if day.weekday() >= 5 or rnd.random() < 0.1:
                continue
            price *= 1 + rnd.uniform(-0.02, 0.02)
            hour = "05:00:00" if s != "0700" else "15:00:00"
            t = f"{day.isoformat()}T{hour}Z" if s != "0700" else f"{(day - timedelta(days=1)).isoformat()}T{hour}Z"
            rows.append((s, t, price, price * 1.01, price * 0.99, price, rnd.randint(1, 1000)))
            if rnd.random() < 0.1:
                rows.append(rows[-1])
    return h.lake_rows(spark, rows)


def test_daily_series_one_row_per_day_with_tie_rules(spark):
    lake = h.lake_rows(spark, [
        ("A", "2024-01-02T00:00:00Z", 1.0, 2.0, 0.5, 1.0, 10),
        ("A", "2024-01-02T05:00:00Z", 1.0, 2.0, 0.5, None, 10),
        ("A", "2024-01-02T05:00:00Z", 1.0, 2.0, 0.5, 1.2, 5),
        ("A", "2024-01-02T05:00:00Z", 1.0, 2.0, 0.5, 1.2, 7),
        ("A", "2024-01-01T15:00:00Z", 3.0, 3.0, 3.0, 3.0, 3),
    ])
    rows = series.daily_series(lake).collect()
    assert len(rows) == 1 and rows[0]["day"] == date(2024, 1, 2)
    assert (rows[0]["close"], rows[0]["volume"]) == (1.2, 7)


def test_returns_and_moving_average_match_pandas(spark):
    daily = series.daily_series(_lake(spark, n_days=120))
    pdf = daily.toPandas().sort_values(["symbol", "day"])
    pdf = pdf[pdf["close"].notna()]
    pdf["prev"] = pdf.groupby("symbol")["close"].shift(1)
    pdf["sma"] = pdf.groupby("symbol")["close"].transform(lambda s: s.rolling(20).mean())
    got_r = {(r["symbol"], r["day"]): r for r in series.daily_returns(daily).collect()}
    got_m = {(r["symbol"], r["day"]): r["sma20"] for r in series.moving_average(daily).collect()}
    for _, row in pdf.iterrows():
        k = (row["symbol"], row["day"])
        if pd.isna(row["prev"]):
            assert got_r[k]["prev_close"] is None and got_r[k]["ret"] is None
        else:
            assert abs(got_r[k]["ret"] - (row["close"] / row["prev"] - 1)) < 1e-12
        if pd.isna(row["sma"]):
            assert got_m[k] is None
        else:
            assert abs(got_m[k] - row["sma"]) < 1e-9


def test_sort_bars_matches_brute_force(spark):
    lake = _lake(spark, n_days=95)
    got = series.sort_bars(lake).toPandas()
    for sym, g in got.groupby("symbol"):
        assert sorted(g["seq"]) == list(range(len(g)))
        ordered = g.sort_values("seq")
        keys = list(zip(ordered["timestamp"], ordered["open"], ordered["high"], ordered["low"],
                        ordered["close"], ordered["volume"]))
        assert keys == sorted(keys)


def test_latest_bars_are_highest_seq(spark):
    lake = _lake(spark, n_days=95)
    numbered = series.sort_bars(lake)
    latest = series.latest_bars(lake, 10)
    for sym in ["AAA", "0700", "BRK/B"]:
        top = numbered.where(F.col("symbol") == sym).orderBy(F.col("seq").desc()).limit(10).collect()
        mine = latest.where(F.col("symbol") == sym).orderBy("recent").collect()
        assert [r["recent"] for r in mine] == list(range(1, 11))
        assert [(r["timestamp"], r["close"], r["volume"]) for r in mine] == \
               [(r["timestamp"], r["close"], r["volume"]) for r in top]


def test_calendar_gaps_brute_force(spark):
    lake = _lake(spark, n_days=50)
    daily = series.daily_series(lake).toPandas()
    want = set()
    for sym, g in daily.groupby("symbol"):
        days = set(g["day"])
        d = min(days)
        while d <= max(days):
            if d.weekday() < 5 and d not in days:
                want.add((sym, d))
            d += timedelta(days=1)
    assert h.as_set(series.calendar_gaps(lake)) == want


def test_monthly_and_weekly_rollups(spark):
    lake = h.lake_rows(spark, [
        ("A", "2024-01-31T05:00:00Z", 1.0, 5.0, 0.5, 2.0, 10),
        ("A", "2024-01-30T05:00:00Z", 3.0, float("nan"), 0.1, 4.0, None),
        ("A", "2024-02-01T05:00:00Z", 7.0, 8.0, 6.0, 7.5, 20),
        ("A", "2024-02-05T05:00:00Z", 7.0, 8.0, 6.0, None, 20),
    ])
    daily = series.daily_series(lake)
    m = {r["month"]: r for r in series.monthly_bars(daily).collect()}
    assert (m["2024-01"]["open"], m["2024-01"]["close"], m["2024-01"]["high"], m["2024-01"]["low"],
            m["2024-01"]["volume"], m["2024-01"]["days"]) == (3.0, 2.0, 5.0, 0.1, 10, 2)
    w = {r["week_start"]: r for r in series.weekly_bars(daily).collect()}
    assert set(w) == {date(2024, 1, 29), date(2024, 2, 5)}
    assert w[date(2024, 1, 29)]["close"] == 7.5 and w[date(2024, 2, 5)]["close"] is None


def test_stale_symbols(spark):
    tickers = spark.createDataFrame([("A",), ("B",), ("C",)], "symbol string")
    lake = h.lake_rows(spark, [("A", "2025-12-31T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1),
                               ("B", "2025-12-10T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1)])
    got = {(r["symbol"], r["latest_day"], r["days_behind"]) for r in series.stale_symbols(tickers, lake).collect()}
    assert got == {("B", date(2025, 12, 10), 22), ("C", None, None)}


def test_sketches_within_tolerance(spark):
    lake = _lake(spark, n_days=200, symbols=tuple(f"S{i:03d}" for i in range(40)))
    approx = {r["month"]: r["symbols"] for r in sketches.approx_symbols_per_month(lake).collect()}
    exact = lake.groupBy(F.date_format("timestamp", "yyyy-MM").alias("m")).agg(F.countDistinct("symbol")).collect()
    for m, n in exact:
        assert abs(approx[m] - n) <= 0.05 * n
    rets = series.daily_returns(series.daily_series(lake))
    q = {r["symbol"]: r for r in sketches.approx_return_quantiles(rets).collect()}
    pdf = rets.where(F.col("ret").isNotNull()).toPandas()
    import math
    for sym, g in pdf.groupby("symbol"):
        vals = sorted(g["ret"])
        n = len(vals)
        for qq, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            exact_rank = math.ceil(qq * n)
            got_rank = vals.index(q[sym][col]) + 1
            assert abs(got_rank - exact_rank) <= max(1, 0.01 * n)


def test_anomaly_scores_flag_injected_bad_ticks(spark):
    rows = []
    rnd = random.Random(5)
    price = 50.0
    start = date(2024, 1, 1)
    for d in range(300):
        day = start + timedelta(days=d)
        price *= 1 + rnd.gauss(0, 0.01)
        close = price * (10 if d in (100, 200) else 1)  # made-up bad ticks
        rows.append(("T", f"{day.isoformat()}T05:00:00Z", close, close * 1.01, close * 0.99, close, 100))
    scores = anomalies.bar_anomaly_scores(h.lake_rows(spark, rows))
    flagged = {r["day"] for r in scores.where("flagged").collect()}
    bad = {start + timedelta(days=100), start + timedelta(days=200)}
    assert bad <= flagged
    assert len(flagged) <= 6


def test_sort_bars_expands_copies_in_chunks(spark):
    rows = [("A", "2024-01-02T05:00:00Z", 1.0, 2.0, 0.5, 1.5, 10)] * 10
    rows += [("A", "2024-01-01T05:00:00Z", 1.0, 2.0, 0.5, 1.5, 10), ("A", "2024-02-01T05:00:00Z", 1.0, 2.0, 0.5, 1.5, 10)]
    rows += [("B", "2024-01-02T05:00:00Z", 1.0, 2.0, 0.5, None, 10)] * 4
    got = series.sort_bars(h.lake_rows(spark, rows), chunk=3).collect()
    a = sorted((r["seq"], r["timestamp"]) for r in got if r["symbol"] == "A")
    assert [s for s, _ in a] == list(range(12))
    assert a[0][1] < a[1][1] and a[10][1] < a[11][1]
    assert sorted(r["seq"] for r in got if r["symbol"] == "B") == [0, 1, 2, 3]


def test_anomaly_scores_judge_each_bar_of_a_day(spark):
    # made-up closes near 10; one day is stored twice, the earlier bar is a bad tick
    draw = random.Random(3)
    rows = [("A", f"2024-01-{d:02d}T05:00:00Z", 10.0, draw.uniform(10.2, 10.5), 9.9, draw.uniform(9.95, 10.15), 5)
            for d in range(1, 29)]
    rows.append(("A", "2024-01-15T00:00:00Z", 10.0, 1000.0, 9.9, 1000.0, 5))
    scores = anomalies.bar_anomaly_scores(h.lake_rows(spark, rows)).collect()
    assert len(scores) == len(rows)
    assert [r["close"] for r in scores if r["flagged"]] == [1000.0]
