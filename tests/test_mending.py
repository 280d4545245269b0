"""Repeated, late and undone runs, refilled periods and mended histories, against plain replays."""

import glob
import math
import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from barlake import schemas
from barlake.plans import update
from tests import helpers as h

MEASURES = ["open", "high", "low", "close", "volume"]


def rows(df):
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*schemas.LAKE_COLUMNS).collect())


def files(root):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def day(t):
    return (t + timedelta(hours=12)).date()


def answer(spark, bars):
    """Made-up lines: (symbol, request, day of January 2026, close)."""
    count = defaultdict(int)
    out = []
    for symbol, request, d, close in bars:
        out.append((symbol, request, count[request], f"2026-01-{d:02d}", 1.0, 1.0, 1.0, close, 1))
        count[request] += 1
    return h.lines(spark, out)


def test_a_late_bad_line_takes_a_stored_series_back(spark, tmp_dir):
    asked = h.attempts(spark, [
        (1, 1, "A", "yahoo", None, None, "2026-02-01T00:00:00Z", None), (2, 2, "A", "yahoo", None, None, "2026-02-02T00:00:00Z", None),
        (3, 1, "B", "yahoo", None, None, "2026-02-01T00:00:00Z", None),
    ])
    lines = answer(spark, [("A", 1, 5, 1.0), ("A", 1, 6, 1.0), ("A", 1, 9, 1.0), ("A", 2, 6, 2.0), ("A", 2, 7, 2.0), ("B", 3, 5, 3.0)])
    bad = h.lines(spark, [("A", 2, 9, "n/a", 1.0, 1.0, 1.0, 1.0, 1), ("B", 3, 9, "n/a", 1.0, 1.0, 1.0, 1.0, 1)])
    base = h.lake_rows(spark, [("A", "2026-01-02T00:00:00Z", 1.0, 1.0, 1.0, 0.5, 1)])
    call = (spark, f"{tmp_dir}/lake", f"{tmp_dir}/state", asked)

    def closes(lake):
        return sorted((r["symbol"], r["timestamp"].day, r["close"]) for r in lake.collect())

    rest = (h.empty_payloads(spark), h.priority(spark))
    got = update.update_lake(*call, lines, *rest, base=base)
    assert closes(got) == [("A", 2, 0.5), ("A", 5, 1.0), ("A", 6, 2.0), ("A", 7, 2.0), ("A", 9, 1.0), ("B", 5, 3.0)]
    got = update.update_lake(*call, lines.unionByName(bad), *rest, base=base)
    assert closes(got) == [("A", 2, 0.5), ("A", 5, 1.0), ("A", 6, 1.0), ("A", 9, 1.0)]


def filed(symbol, bar):
    t = bar["timestamp"]
    return (symbol, t, *(bar[m] for m in MEASURES), f"{t.year:04d}", f"{t.month:02d}")


def rows_of(r):
    return Counter([tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)])


def renamed(stored, names):
    """The rows of a lake after a move, and those dropped, one symbol and day at a time."""
    days = defaultdict(list)
    for r in stored.elements():
        days[r[0], day(r[1])].append(r)
    lake, dropped = Counter(), Counter()
    for (symbol, d), bars in days.items():
        new = names.get(symbol)
        others = [o for o in names if names[o] == new and (o, d) in days]
        if new is None:
            lake.update(bars)
        elif (new, d) in days or symbol != min(others):
            dropped.update(bars)
        else:
            lake.update((new, *b[1:7], f"{b[1].year:04d}", f"{b[1].month:02d}") for b in bars)
    return lake, dropped
