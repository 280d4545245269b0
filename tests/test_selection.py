from pyspark.sql import functions as F

from barlake.operators import selection
from tests import helpers as h

R1 = "2026-03-10T15:00:00Z"
R2 = "2026-03-10T15:01:00Z"


def _days(n, start=2, close=10.0):
    return {f"2024-01-{d:02d}": h.day_entry(c=str(close)) for d in range(start, start + n)}


def _scenario(spark):
    """Symbols: P primary 2 days + fallback 5; N primary with a negative price; F primary fails;
    U every provider fails.  Priority bogus first to check unknown providers are skipped."""
    attempts = h.attempts(spark, [
        (1, 7, "P", "yahoo", None, None, R1, None),
        (2, 7, "P", "alpha_vantage", None, None, R2, None),
        (3, 7, "N", "yahoo", None, None, R1, None),
        (4, 7, "F", "bogus", None, None, R1, "Unknown provider: bogus"),
        (5, 7, "F", "yahoo", None, None, R1, "timeout"),
        (6, 7, "F", "alpha_vantage", None, None, R2, None),
        (7, 7, "U", "yahoo", None, None, R1, "timeout"),
        (8, 7, "U", "alpha_vantage", None, None, R2, None),
    ])
    lines = h.lines(spark, [
        ("P", 1, 0, "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10),
        ("P", 1, 1, "2024-01-03", 1.0, 2.0, 0.5, 1.5, 10),
        ("N", 3, 0, "2024-01-02", -1.0, 2.0, 0.5, 1.5, 10),
    ])
    payloads = h.payloads(spark, [(2, "P", h.series_body(_days(5))), (6, "F", h.series_body(_days(3))),
                                  (8, "U", '{"Note": "slow down"}')])
    prio = h.priority(spark, [("bogus", 0), ("yahoo", 1), ("alpha_vantage", 2)])
    return attempts, lines, payloads, prio


def test_provider_fallback_never_blends(spark):
    a, ln, p, prio = _scenario(spark)
    out = selection.provider_fallback(a, ln, p, prio)
    got = {}
    for r in out.collect():
        got.setdefault(r["symbol"], set()).add((r["provider"], r["request_id"]))
    assert got == {"P": {("yahoo", 1)}, "N": {("yahoo", 3)}, "F": {("alpha_vantage", 6)}}
    assert out.where(F.col("symbol") == "P").count() == 2


def test_attempt_log_stops_at_winner(spark):
    a, ln, p, prio = _scenario(spark)
    rows = selection.attempt_log(a, ln, p, prio).collect()
    log = {(r["symbol"], r["provider"]): (r["rank"], r["status"], r["requests"]) for r in rows}
    assert log[("F", "bogus")] == (0, "unknown_provider", 1)
    assert log[("F", "yahoo")] == (1, "request_failed", 1)
    assert log[("F", "alpha_vantage")] == (2, "ok", 1)
    assert ("P", "alpha_vantage") not in log and log[("P", "bogus")][1] == "not_attempted"
    assert log[("U", "alpha_vantage")] == (2, "bad_envelope", 1)


def test_unresolved_symbols(spark):
    a, ln, p, prio = _scenario(spark)
    got = {(r["symbol"], r["providers_tried"]) for r in selection.unresolved_symbols(a, ln, p, prio).collect()}
    assert got == {("U", 2)}
    empty_priority = h.priority(spark, [])
    assert {r["symbol"] for r in selection.unresolved_symbols(a, ln, p, empty_priority).collect()} == {"P", "N", "F", "U"}


def test_fallback_rounds_match_winner(spark):
    a, ln, p, prio = _scenario(spark)
    rounds = {r["symbol"]: (r["round"], r["provider"], r["asked"])
              for r in selection.fallback_rounds(a, ln, p, prio).collect()}
    assert rounds == {"P": (2, "yahoo", 2), "N": (2, "yahoo", 2), "F": (3, "alpha_vantage", 3), "U": (None, None, 3)}


def test_fetch_bars_applies_range_before_choosing(spark):
    attempts = h.attempts(spark, [
        (1, 7, "P", "yahoo", "2024-02-01", "2024-03-01", R1, None),
        (2, 7, "P", "alpha_vantage", None, None, R2, None),
        (3, 7, "Q", "yahoo", "2024-01-01", None, R1, None),
    ])
    lines = h.lines(spark, [
        ("P", 1, 0, "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10),
        ("Q", 3, 0, "2024-01-03", 1.0, 2.0, 0.5, 1.5, 10),
        ("Q", 3, 1, None, 1.0, 2.0, 0.5, 1.5, 10),
        ("Q", 3, 2, "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10),
    ])
    payloads = h.payloads(spark, [(2, "P", h.series_body(_days(3)))])
    out = selection.fetch_bars(attempts, lines, payloads, h.priority(spark))
    p_rows = out.where(F.col("symbol") == "P").collect()
    assert {r["provider"] for r in p_rows} == {"alpha_vantage"} and len(p_rows) == 3
    q = {r["seq"]: r["timestamp"] is None for r in out.where(F.col("symbol") == "Q").collect()}
    assert q == {0: False, 1: False, 2: True}
