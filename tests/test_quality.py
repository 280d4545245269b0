import pytest

from barlake.operators import feeds, quality
from tests import helpers as h

R = "2026-03-10T15:00:00Z"


def _bars(spark, lines):
    rids = sorted({r[1] for r in lines})
    a = h.attempts(spark, [(rid, 1, f"S{rid}", "yahoo", None, None, R, None) for rid in rids])
    return feeds.history_bars(a, h.lines(spark, lines))


def _line(rid, pos, d, o=1.0, hi=2.0, lo=0.5, c=1.5, v=10):
    return (f"S{rid}", rid, pos, d, o, hi, lo, c, v)


def test_out_of_order_null_predecessor(spark):
    lines = [_line(1, 0, "2024-01-05"), _line(1, 1, None), _line(1, 2, "2024-01-02")]
    got = quality.out_of_order(_bars(spark, lines)).first()
    assert got["first_bad_pos"] == 1 and not got["passed"]


def test_negative_values_counts_bars(spark):
    lines = [_line(1, 0, "2024-01-02", v=-5), _line(1, 1, "2024-01-03", lo=-0.5, c=-1.0), _line(1, 2, "2024-01-04")]
    got = quality.negative_values(_bars(spark, lines)).first()
    assert got["first_negative"] == "low" and got["negative_bars"] == 2


def test_strict_gate(spark):
    good = _bars(spark, [_line(1, 0, "2024-01-02"), _line(1, 1, "2024-01-03")])
    assert quality.strict_gate(good).count() == 2
    bad = _bars(spark, [_line(3, 0, "2024-01-03"), _line(3, 1, "2024-01-02"), _line(2, 0, "2024-01-02", c=-1.0)])
    with pytest.raises(quality.ValidationError, match="request 2 .*negative_close"):
        quality.strict_gate(bad)


def test_quarantine_and_passing_partition_the_series(spark):
    rows = [(9, "A", "yahoo", 1, h.ts(f"2024-01-0{d}T05:00:00Z"), 1.0, 2.0, 0.5, 1.5, 10, d - 2) for d in (2, 3, 4)]
    rows += [(9, "B", "yahoo", 2, h.ts("2024-01-02T05:00:00Z"), 1.0, 2.0, -0.5, 1.5, 10, 0),
             (9, "C", "yahoo", 3, h.ts("2024-01-02T05:00:00Z"), 1.0, 2.0, 0.5, 1.5, 10, 0),
             (9, "C", "yahoo", 3, None, 1.0, 2.0, 0.5, 1.5, 10, 1)]
    fetched = spark.createDataFrame(rows, "run_id long, symbol string, provider string, request_id long, timestamp timestamp, "
                                          "open double, high double, low double, close double, volume long, seq long")
    q = {(r["symbol"], r["first_failure"]) for r in quality.quarantine_failed(fetched).collect()}
    assert q == {("B", "negative_low"), ("C", "null_timestamp")}
    assert quality.quarantine_failed(fetched).count() == 3
    assert {r["symbol"] for r in quality.passing_series(fetched).collect()} == {"A"}


def test_validate_lake_and_bar_sanity(spark):
    lake = h.lake_rows(spark, [
        ("A", "2024-01-02T05:00:00Z", 1.0, 2.0, 0.5, 1.5, 10),
        ("A", "2024-01-02T05:00:00Z", 1.0, 2.0, 0.5, 1.5, 10),
        ("B", "2024-01-02T05:00:00Z", 1.0, 2.0, 0.5, 1.5, -10),
        ("B", "2024-01-03T05:00:00Z", 3.0, 2.0, 0.5, 1.5, 10),
        ("C", "2024-01-02T05:00:00Z", 1.0, 0.5, 2.0, None, 10),
        ("C", "2024-01-03T05:00:00Z", float("nan"), 2.0, 0.5, 1.5, 10),
    ])
    v = {r["symbol"]: (r["rows"], r["first_failure"]) for r in quality.validate_lake(lake).collect()}
    assert v == {"A": (2, "duplicate_timestamp"), "B": (2, "negative_volume"), "C": (2, None)}
    s = {r["symbol"]: r["bad_rows"] for r in quality.bar_sanity(lake).collect()}
    assert s == {"B": 1, "C": 2}
