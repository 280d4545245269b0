"""Performance, calendar and version jobs against plain restatements in Python."""

import math
import os
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import numpy as np
import pytest
from barlake.operators import changes, performance
from tests import helpers as h


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def grouped(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in keys)].append(r)
    return out


def weekdays(first, last):
    return [d for i in range((last - first).days + 1) if (d := first + timedelta(days=i)).weekday() < 5]


def test_constant_returns_have_no_correlation():
    rng = np.random.default_rng(1)
    own, other = rng.normal(size=(4, 90)), rng.normal(size=(5, 90))
    own[0] = 0.1
    own[1, :60], other[1, 60:], other[2, ::2] = 0.1, np.nan, np.nan
    other[3] = own[2] + 1e-12 * rng.normal(size=90)
    days, corr = performance.correlations(own, other)
    assert np.isnan(corr[0]).all() and np.isnan(corr[1, 1]) and corr[2, 3] == pytest.approx(1)
    assert days[3, 2] == 45 and corr[3, 2] == pytest.approx(np.corrcoef(own[3, 1::2], other[2, 1::2])[0, 1])


def test_dividends_are_reinvested_on_the_next_close(spark):
    def bars(rows):
        return spark.createDataFrame([(s, "yahoo", date(2026, 1, d), float(c)) for s, d, c in rows], "symbol string, provider string, day date, close double")

    actions = spark.createDataFrame(
        [("A", date(2026, 1, d), float(x)) for d, x in ((1, 9), (5, 9), (6, 1), (7, 2), (9, 3), (30, 5))], "symbol string, day date, dividend double")
    latest = bars([("A", 5, 10), ("A", 7, 20), ("A", 8, 40), ("A", 12, 37), ("B", 5, 1), ("A", 10, float("nan")), ("A", 11, 0)])
    got = {(r["symbol"], r["day"].day): (r["dividend"], r["tr_index"]) for r in performance.total_return_index(latest, actions).collect()}
    want = {("A", 5): (0, 100), ("A", 7): (3, 230), ("A", 8): (0, 460), ("A", 12): (3, 460), ("B", 5): (0, 100)}
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_a_value_that_returns_is_a_new_version(spark):
    def delivery(hour, close, request):
        return ("A", "yahoo", date(2026, 1, 5), h.ts(f"2026-02-01T{hour:02d}:00:00Z"), h.ts("2026-01-31T00:00:00Z"), request, 0, 1.0, None, 1.0, close, 5)

    schema = ("symbol string, provider string, day date, landed_at timestamp, requested_at timestamp, request_id bigint, pos int, "
              "open double, high double, low double, close double, volume bigint")
    rows = [delivery(1, 1.0, 1), delivery(2, 2.0, 2), delivery(3, 9.0, 3), delivery(3, 2.0, 4), delivery(5, 1.0, 5), delivery(6, None, 6)]
    got = changes.bar_versions(spark.createDataFrame(rows, schema)).orderBy("version").collect()
    assert [(r["version"], r["close"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour) for r in got] == [
        (1, 1.0, 1, 2), (2, 2.0, 2, 5), (3, 1.0, 5, 6), (4, None, 6, None)]


def test_changes_count_every_occurrence(spark):
    nan = float("nan")
    old = [("A", "2026-01-05T00:00Z", 1.0, None, 1.0, nan, 5)] * 3 + [("A", "2026-01-06T00:00Z", 1.0, 1.0, 1.0, 1.0, 5)] * 2
    new = [("A", "2026-01-05T00:00Z", 1.0, None, 1.0, nan, 5)] * 1 + [("A", "2026-01-06T00:00Z", 1.0, 1.0, 1.0, 2.0, 5)] + old[3:]
    before, after = h.lake_rows(spark, old), h.lake_rows(spark, new)
    got = Counter((r["change"], r["timestamp"].day, str(r["close"])) for r in changes.lake_changes(before, after).collect())
    assert got == {("removed", 5, "nan"): 2, ("added", 6, "2.0"): 1}
    assert changes.lake_changes(before, before).count() == 0
