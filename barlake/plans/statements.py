"""DuckDB restatements of the update job and its steps, used as test oracles.

The update job's final lake is restated without a loop over runs: a row survives unless a
later run's batch touches its partition and covers its trading day.  That is the closed
form of replacing touched months run after run with the carried-over rows kept.
"""

from __future__ import annotations

from barlake.operators import statements as ops
from barlake.operators.statements import trading_day, utc_month, utc_year, with_

LAKE_COLS = "symbol, timestamp, open, high, low, close, volume, year, month"


def _req(symbol: str | None) -> str:
    if symbol is None:
        return ops.REQ
    return ops.REQ.replace("FROM fetch_attempts", f"FROM fetch_attempts WHERE symbol = '{symbol}'")


def _batches(symbol: str | None = None) -> list[str]:
    ctes = [_req(symbol)] + ops.FEEDS[1:] + [ops.HBARS, ops.JBARS,
                                           "bars AS (SELECT * FROM hbars UNION ALL SELECT * FROM jbars)",
                                           ops.LATEST, ops.KEPT, ops._series_checks("fetched", "run_id, symbol", "seq")]
    ctes.append("runs AS (SELECT run_id, row_number() OVER (ORDER BY min(requested_at), run_id) AS src "
                "FROM req GROUP BY run_id)")
    ctes.append("batch AS (SELECT f.run_id, r.src, f.symbol, f.timestamp, f.open, f.high, f.low, f.close, f.volume, "
                f"{utc_year('f.timestamp')} AS year, {utc_month('f.timestamp')} AS month FROM fetched f "
                "JOIN verdicts j USING (run_id, symbol) JOIN runs r USING (run_id) WHERE j.first_failure IS NULL)")
    return ctes


LAST_RUN = ("last_run AS (SELECT run_id FROM req GROUP BY run_id "
            "ORDER BY min(requested_at) DESC, run_id DESC LIMIT 1)")
LAST_BATCH = "lb AS (SELECT * FROM batch WHERE run_id = (SELECT run_id FROM last_run))"
SPANS = ("spans AS (SELECT symbol, min(" + trading_day("timestamp") + ") AS lo, max(" + trading_day("timestamp")
         + ") AS hi FROM lb GROUP BY symbol)")
TOUCHED = "touched AS (SELECT DISTINCT symbol, year, month FROM lb)"


def _final_lake(symbol: str | None = None) -> str:
    touches = ("touches AS (SELECT src, symbol, year, month, min(" + trading_day("timestamp") + ") OVER (PARTITION BY src, symbol) "
               "AS lo, max(" + trading_day("timestamp") + ") OVER (PARTITION BY src, symbol) AS hi FROM batch)")
    rows = (f"rows AS (SELECT 0 AS src, {LAKE_COLS} FROM lake_bars UNION ALL "
            f"SELECT src, {LAKE_COLS} FROM batch)")
    return with_(*_batches(symbol), touches, rows) + (
        f"SELECT {LAKE_COLS} FROM rows r WHERE NOT EXISTS (SELECT 1 FROM touches t WHERE t.src > r.src "
        "AND t.symbol = r.symbol AND t.year = r.year AND t.month = r.month "
        "AND " + trading_day("r.timestamp") + " BETWEEN t.lo AND t.hi)"
        + ("" if symbol is None else f" AND r.symbol = '{symbol}'"))


STATEMENTS: dict[str, str] = {}

STATEMENTS["plan_requests"] = (
    "SELECT t.symbol, p.provider, p.rank, CASE WHEN p.provider = 'yahoo' THEN DATE '2015-01-01' END AS start, "
    "CASE WHEN p.provider = 'yahoo' THEN DATE '2027-01-04' END AS \"end\" FROM tickers t "
    "JOIN provider_priority p ON p.provider IN ('yahoo', 'alpha_vantage')")

STATEMENTS["touched_partitions"] = with_(*_batches(), LAST_RUN, LAST_BATCH) + (
    "SELECT symbol, year, month, count(*) AS rows FROM lb GROUP BY ALL")

STATEMENTS["carry_over_months"] = with_(*_batches(), LAST_RUN, LAST_BATCH, SPANS, TOUCHED) + (
    f"SELECT {', '.join('l.' + c.strip() for c in LAKE_COLS.split(','))} FROM lake_bars l "
    "JOIN touched t USING (symbol, year, month) JOIN spans s USING (symbol) "
    "WHERE " + trading_day("l.timestamp") + " < s.lo OR " + trading_day("l.timestamp") + " > s.hi")

STATEMENTS["replace_partitions"] = with_(*_batches(), LAST_RUN, LAST_BATCH, TOUCHED) + (
    f"SELECT {LAKE_COLS} FROM lake_bars l WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.symbol = l.symbol "
    f"AND t.year = l.year AND t.month = l.month) UNION ALL SELECT {LAKE_COLS} FROM lb")

STATEMENTS["lake_upsert"] = with_(*_batches()) + (
    f"SELECT day, symbol, timestamp, open, high, low, close, volume, {utc_year('timestamp')} AS year, "
    f"{utc_month('timestamp')} AS month FROM (SELECT *, " + trading_day("timestamp") + " AS day FROM ("
    "SELECT 0 AS src, symbol, timestamp, open, high, low, close, volume FROM lake_bars UNION ALL "
    "SELECT src, symbol, timestamp, open, high, low, close, volume FROM batch)) "
    "QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY src DESC, timestamp DESC, close DESC NULLS LAST, "
    "volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1")

STATEMENTS["update_run"] = _final_lake()
STATEMENTS["update_resume"] = _final_lake()
STATEMENTS["update_one_symbol"] = _final_lake("^QZXVW")
