from datetime import date

import pytest
from pyspark.sql import functions as F

from barlake.operators import deliveries, feeds, selection
from barlake.plans import update
from tests import helpers as h


def test_split_adjustment_divides_prices_before_each_split(spark):
    latest = spark.createDataFrame(
        [("A", "alpha_vantage", date(2024, 1, d), d, h.ts(f"2024-01-0{d}T00:00:00Z"), 100.0, 110.0, 90.0, 100.0, 10)
         for d in range(1, 7)] + [("A", "yahoo", date(2024, 1, 1), 99, h.ts("2024-01-01T05:00:00Z"), 1.0, 1.0, 1.0, 1.0, 1)],
        "symbol string, provider string, day date, request_id long, timestamp timestamp, open double, high double, "
        "low double, close double, volume long")
    actions = spark.createDataFrame([("A", date(2024, 1, 3), 0.0, 2.0), ("A", date(2024, 1, 5), 0.0, 4.0),
                                     ("A", date(2024, 1, 2), 0.5, 0.0)],
                                    "symbol string, day date, dividend double, split_ratio double")
    got = {r["day"].day: (r["close"], r["volume"], r["factor"])
           for r in deliveries.split_adjusted_json_bars(latest, actions).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6}
    for d, (close, vol, factor) in got.items():
        want = 8.0 if d < 3 else 4.0 if d < 5 else 1.0
        assert abs(factor - want) < 1e-9 and abs(close - 100.0 / want) < 1e-9 and vol == round(10 * want)


def test_provider_latency(spark):
    attempts = h.attempts(spark, [(1, 1, "A", "yahoo", None, None, "2026-03-01T00:00:00Z", None),
                                  (2, 1, "A", "alpha_vantage", None, None, "2026-03-01T00:00:00Z", None),
                                  (3, 1, "A", "yahoo", None, None, "2026-03-02T00:00:00Z", "timeout")])
    lines = h.lines(spark, [("A", 1, 0, "2026-02-27", 1.0, 1.0, 1.0, 1.0, 1, "2026-03-01T00:00:10Z"),
                            ("A", 1, 1, "2026-02-26", 1.0, 1.0, 1.0, 1.0, 1, "2026-03-01T00:00:20Z")])
    bodies = h.payloads(spark, [(2, "A", "{}", "2026-03-01T02:00:00Z")])
    got = {r["provider"]: r for r in deliveries.provider_latency(attempts, lines, bodies).collect()}
    assert got["yahoo"]["landed"] == 1 and got["yahoo"]["max_seconds"] == 20.0
    assert got["alpha_vantage"]["late_over_an_hour"] == 1


@pytest.fixture(scope="module")
def landed(spark):
    """Two made-up runs: A answers from both feeds, B lacks its highs, two symbols aren't in the universe."""
    first, second = "2026-03-01T00:00:00Z", "2026-03-02T00:00:00Z"
    attempts = h.attempts(spark, [
        (1, 1, "A", "yahoo", None, None, first, None),
        (2, 1, "A", "alpha_vantage", None, None, first, None),
        (3, 2, "A", "yahoo", None, None, second, None),
        (3, 2, "A", "yahoo", None, None, second, None),
        (4, 2, "a ", "yahoo", None, None, second, "timeout"),
        (5, 2, "B", "yahoo", None, None, second, None),
        (6, 2, "Q", "yahoo", None, None, second, "timeout"),
    ])
    late, soon = "2026-03-02T06:00:00Z", "2026-03-02T00:01:00Z"
    history = h.lines(spark, [
        ("A", 1, 0, "2026-02-26", 1.0, 1.0, 1.0, 1.0, 5, late),
        ("A", 1, 0, "2026-02-26", 1.0, 1.0, 1.0, 1.0, 5, late),
        ("A", 1, 1, "2026-02-27", 2.0, 2.0, 2.0, 2.0, 5, late),
        ("A", 3, 0, "2026-02-27", 4.0, 4.0, 4.0, 4.0, 5, soon),
        ("A", 3, 1, "2026-03-01", 5.0, 5.0, 5.0, 5.0, 5, soon),
        ("B", 5, 0, "2026-02-27", 1.0, None, 1.0, 1.0, 5, soon),
    ]).withColumns({
        "dividends": F.when(F.col("close") == 1.0, 0.5).otherwise(0.0),
        "stock_splits": F.when(F.col("close") == 5.0, 2.0).otherwise(0.0),
    })
    body = h.series_body({"2026-02-27": h.day_entry(o="8", h="8", lo="8", c="8")})
    return attempts, history, h.payloads(spark, [(2, "A", body)] * 3)


def test_late_rows_counts_requests_made_before_the_landing(landed):
    rows = deliveries.late_rows(*landed)
    assert h.as_set(rows, ["request_id", "symbol", "provider", "newer_requests"]) == {(1, "A", "yahoo", 1)}


def test_repeated_deliveries_count_copies(landed):
    assert h.as_set(deliveries.repeated_deliveries(*landed)) == {
        ("history_rows", 1, 0, 2), ("json_payloads", 2, None, 3), ("fetch_attempts", 3, None, 2)}


def test_unknown_symbols_name_the_likely_one(spark, landed):
    tickers = spark.createDataFrame([("A",), ("B",)], "symbol string")
    assert h.as_set(deliveries.unknown_symbols(landed[0], tickers)) == {("a ", 1, "A"), ("Q", 1, None)}


def test_coverage_and_disagreement_of_two_feeds(landed):
    first, second = date(2026, 2, 26), date(2026, 2, 27)
    assert h.as_set(deliveries.provider_coverage(*landed)) == {
        ("A", "yahoo", 2, 3, first, date(2026, 3, 1)), ("A", "alpha_vantage", 1, 1, second, second)}
    latest = deliveries.latest_delivery(*landed)
    assert h.as_set(deliveries.provider_disagreement(latest)) == {("A", second, 2.0, 8.0, 4.0)}


def test_corporate_actions_and_missing_columns(landed):
    attempts, history, payloads = landed
    assert h.as_set(deliveries.corporate_actions(attempts, history)) == {
        ("A", date(2026, 2, 26), 0.5, 0.0), ("A", date(2026, 3, 1), 0.0, 2.0)}
    drift = feeds.schema_drift(*landed).collect()
    assert [(r["request_id"], r["symbol"], r["missing"]) for r in drift] == [(5, "B", ["high"])]


def test_runs_summed_up_and_merged_into_the_lake(spark, landed):
    fetched = selection.fetch_bars(*landed, h.priority(spark))
    summary = update.run_summary(fetched, landed[0])
    assert h.as_set(summary, ["run_id", "symbol", "provider", "bars", "stored"]) == {
        (1, "A", "yahoo", 2, True), (2, "A", "yahoo", 2, True), (2, "a ", None, 0, False),
        (2, "B", None, 0, False), (2, "Q", None, 0, False)}
    batches = update.passing_batches(*landed, h.priority(spark))
    assert h.as_set(update.touched_partitions(batches.where("run_id = 2"))) == {
        ("A", "2026", "02", 1), ("A", "2026", "03", 1)}
    stored = h.lake_rows(spark, [("A", "2026-02-25T00:00:00Z", 7.0, 7.0, 7.0, 7.0, 1),
                                 ("A", "2026-02-26T05:00:00Z", 9.0, 9.0, 9.0, 9.0, 1),
                                 ("C", "2026-02-26T05:00:00Z", 3.0, 3.0, 3.0, 3.0, 1)])
    merged = update.lake_upsert(stored, batches, landed[0])
    assert h.as_set(merged, ["symbol", "day", "close"]) == {
        ("A", date(2026, 2, 25), 7.0), ("A", date(2026, 2, 26), 1.0), ("A", date(2026, 2, 27), 4.0),
        ("A", date(2026, 3, 1), 5.0), ("C", date(2026, 2, 26), 3.0)}
