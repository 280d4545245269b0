"""DuckDB restatements of the lake jobs, used as test oracles (see ``barlake.operators.statements``)."""

from __future__ import annotations

from barlake.operators.statements import trading_day, utc_month, utc_year, with_

DAILY = ("daily AS (SELECT symbol, " + trading_day("timestamp") + " AS day, timestamp, open, high, low, close, volume "
         "FROM lake_bars QUALIFY row_number() OVER (PARTITION BY symbol, " + trading_day("timestamp") + " ORDER BY "
         "timestamp DESC, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, "
         "low DESC NULLS LAST) = 1)")

LAKE_COLS = "symbol, timestamp, open, high, low, close, volume, year, month"


def _rollup(period: str, name: str) -> str:
    return with_(DAILY) + (
        f"SELECT symbol, {period} AS {name}, "
        "first(CASE WHEN isnan(open) THEN NULL ELSE open END ORDER BY day) AS open, "
        "max(CASE WHEN isnan(high) THEN NULL ELSE high END) AS high, "
        "min(CASE WHEN isnan(low) THEN NULL ELSE low END) AS low, "
        "last(CASE WHEN isnan(close) THEN NULL ELSE close END ORDER BY day) AS close, "
        "sum(volume) AS volume, count(*) AS days FROM daily GROUP BY ALL")


STATEMENTS: dict[str, str] = {}

STATEMENTS["daily_series"] = with_(DAILY) + "SELECT * FROM daily"

STATEMENTS["daily_returns"] = with_(DAILY) + (
    "SELECT symbol, day, close, prev_close, CASE WHEN prev_close IS NOT NULL AND prev_close <> 0 "
    "THEN close / prev_close - 1 END AS ret FROM (SELECT symbol, day, close, "
    "lag(close) OVER (PARTITION BY symbol ORDER BY day) AS prev_close FROM daily WHERE close IS NOT NULL)")

STATEMENTS["moving_average"] = with_(DAILY) + (
    "SELECT symbol, day, close, CASE WHEN count(close) OVER w >= 20 THEN avg(close) OVER w END AS sma20 "
    "FROM daily WHERE close IS NOT NULL "
    "WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)")

STATEMENTS["monthly_bars"] = _rollup("strftime(day, '%Y-%m')", "month")
STATEMENTS["weekly_bars"] = _rollup("CAST(date_trunc('week', day) AS DATE)", "week_start")

STATEMENTS["calendar_gaps"] = (
    "WITH days AS (SELECT DISTINCT symbol, " + trading_day("timestamp") + " AS day FROM lake_bars),\n"
    "span AS (SELECT symbol, min(day) AS lo, max(day) AS hi FROM days GROUP BY symbol HAVING min(day) < max(day)),\n"
    "cal AS (SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)\n"
    "SELECT c.symbol, c.day FROM cal c WHERE isodow(c.day) <= 5 "
    "AND NOT EXISTS (SELECT 1 FROM days d WHERE d.symbol = c.symbol AND d.day = c.day)")

STATEMENTS["stale_symbols"] = (
    "WITH latest AS (SELECT symbol, max(" + trading_day("timestamp") + ") AS latest_day FROM lake_bars GROUP BY symbol)\n"
    "SELECT t.symbol, l.latest_day, CAST(DATE '2026-01-01' - l.latest_day AS INTEGER) AS days_behind "
    "FROM tickers t LEFT JOIN latest l USING (symbol) "
    "WHERE l.latest_day IS NULL OR DATE '2026-01-01' - l.latest_day > 14")

STATEMENTS["sort_bars"] = (
    f"SELECT {LAKE_COLS}, row_number() OVER (PARTITION BY symbol ORDER BY timestamp ASC NULLS LAST, "
    "open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, close ASC NULLS LAST, volume ASC NULLS LAST) - 1 "
    "AS seq FROM lake_bars")

STATEMENTS["latest_bars"] = (
    f"SELECT {LAKE_COLS}, CAST(recent AS INTEGER) AS recent FROM (SELECT *, row_number() OVER (PARTITION BY symbol "
    "ORDER BY timestamp DESC NULLS FIRST, open DESC NULLS FIRST, high DESC NULLS FIRST, low DESC NULLS FIRST, "
    "close DESC NULLS FIRST, volume DESC NULLS FIRST) AS recent FROM lake_bars) WHERE recent <= 100")

STATEMENTS["lake_inventory"] = (
    "SELECT symbol, year, month, count(*) AS rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts, "
    "count(DISTINCT " + trading_day("timestamp") + ") AS days, count(*) FILTER (WHERE " + utc_year("timestamp")
    + " <> year OR " + utc_month("timestamp") + " <> month) AS misfiled FROM lake_bars GROUP BY ALL")

STATEMENTS["validate_lake"] = (
    "WITH c AS (SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE timestamp IS NULL) AS nulls, "
    "count(timestamp) - count(DISTINCT timestamp) AS dups, "
    "CASE WHEN bool_or(open < 0) THEN 'open' WHEN bool_or(high < 0) THEN 'high' WHEN bool_or(low < 0) THEN 'low' "
    "WHEN bool_or(close < 0) THEN 'close' WHEN bool_or(volume < 0) THEN 'volume' END AS neg FROM lake_bars GROUP BY symbol),\n"
    "f AS (SELECT symbol, rows, CASE WHEN nulls > 0 THEN 'null_timestamp' WHEN dups + greatest(nulls - 1, 0) > 0 "
    "THEN 'duplicate_timestamp' WHEN neg IS NOT NULL THEN 'negative_' || neg END AS first_failure FROM c)\n"
    "SELECT symbol, rows, first_failure, first_failure IS NULL AS passed FROM f")

_NONFINITE = " OR ".join(f"coalesce(isnan({c}) OR isinf({c}), false)" for c in ["open", "high", "low", "close"])
STATEMENTS["bar_sanity"] = (
    "SELECT symbol, count(*) AS bad_rows, min(timestamp) AS first_bad FROM lake_bars WHERE "
    f"{_NONFINITE} OR coalesce(high < low, false) OR coalesce(open < low OR open > high, false) "
    "OR coalesce(close < low OR close > high, false) GROUP BY symbol")

STATEMENTS["partition_keys"] = (
    f"SELECT symbol, timestamp, {utc_year('timestamp')} AS year, {utc_month('timestamp')} AS month, "
    "year AS stored_year, month AS stored_month FROM lake_bars")

STATEMENTS["read_lake"] = (
    f"SELECT {LAKE_COLS} FROM lake_bars WHERE timestamp >= TIMESTAMPTZ '2024-11-01 00:00:00+00' "
    "AND timestamp < TIMESTAMPTZ '2025-03-01 00:00:00+00'")

STATEMENTS["write_lake"] = (
    f"SELECT symbol, timestamp, open, high, low, close, volume, {utc_year('timestamp')} AS year, "
    f"{utc_month('timestamp')} AS month FROM lake_bars")

STATEMENTS["compact_lake"] = (
    f"SELECT symbol, timestamp, open, high, low, close, volume, {utc_year('timestamp')} AS year FROM lake_bars")
