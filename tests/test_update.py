import glob
import os

import pandas as pd
import pytest
from barlake.plans import update
from barlake.sources import lake as lake_io
from tests import helpers as h


def _rows(df):
    return sorted(tuple(r) for r in df.select(*lake_io.schemas.LAKE_COLUMNS).collect())


def test_run_update_asks_fallback_only_for_unresolved_symbols(spark, tmp_dir):
    import json

    calls = f"{tmp_dir}/calls"

    def transport(request, attempt):
        # made-up provider answers for the test
        with open(f"{calls}-{request['provider']}-{request['symbol']}", "a") as f:
            f.write("x")
        if request["provider"] == "yahoo":
            if request["symbol"] == "B":
                raise RuntimeError("timeout for https://x.invalid/q?apikey=SECRET")
            return json.dumps([{"pos": 0, "date": "2024-01-02 00:00:00-05:00", "open": 1.0, "high": 2.0, "low": 0.5,
                                "close": 1.5, "volume": 10, "dividends": 0.0, "stock_splits": 0.0},
                               {"pos": 1, "date": "2024-01-03 00:00:00-05:00", "open": 1.0, "high": 2.0, "low": 0.5,
                                "close": 1.6, "volume": 11, "dividends": 0.0, "stock_splits": 0.0}])
        return h.series_body({"2024-01-02": h.day_entry(c="7"), "2024-01-03": h.day_entry(c="8")})

    tickers = spark.createDataFrame([("A",), ("B",)], "symbol string")
    lake = update.run_update(spark, tickers, h.priority(spark), transport, f"{tmp_dir}/lake", f"{tmp_dir}/state",
                             run_id=1, run_date="2024-01-10", max_attempts=1, delay=0.0)
    got = sorted((r["symbol"], r["close"], r["year"], r["month"]) for r in lake.collect())
    assert got == [("A", 1.5, "2024", "01"), ("A", 1.6, "2024", "01"), ("B", 7.0, "2024", "01"), ("B", 8.0, "2024", "01")]
    assert not os.path.exists(f"{calls}-alpha_vantage-A")
    assert os.path.exists(f"{calls}-alpha_vantage-B")

    # A later run with the same state folder calls the providers again and is applied.
    later = update.run_update(spark, tickers, h.priority(spark), transport, f"{tmp_dir}/lake", f"{tmp_dir}/state",
                              run_id=2, run_date="2024-01-11", max_attempts=1, delay=0.0)
    assert later.count() == 4
    with open(f"{calls}-yahoo-A") as f:
        assert f.read() == "xx"
