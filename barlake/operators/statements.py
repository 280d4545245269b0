"""DuckDB restatements of the operator jobs, used as test oracles.

Each statement reads the input tables as views named after them, with the DuckDB time
zone set to UTC.  The fragments below restate the shared rules (date parsing, trading
day, de-duplication of landed copies, response status, canonical bars) once, and every
statement is assembled from them.  Jobs whose result is an estimate or a model score
have no statement.
"""

from __future__ import annotations

DATE_ONLY = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
DATE_TIME = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?'"
DATE_TIME_ZONE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})'"
DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"
INTEGER = "'[+-]?[0-9]+'"
SERIES = "'$.\"Time Series (Daily)\"'"


def parsed_ts(c: str) -> str:
    """A feed's date text as a UTC instant (NULL when it is not a date)."""
    return (f"(CASE WHEN regexp_full_match({c}, {DATE_ONLY}) THEN try_cast({c} || ' 00:00:00+00:00' AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({c}, {DATE_TIME}) THEN try_cast({c} || '+00:00' AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({c}, {DATE_TIME_ZONE}) THEN try_cast({c} AS TIMESTAMPTZ) END)")


def trading_day(c: str) -> str:
    return f"CAST(timezone('UTC', {c} + INTERVAL 12 HOUR) AS DATE)"


def utc_year(c: str) -> str:
    return f"strftime(timezone('UTC', {c}), '%Y')"


def utc_month(c: str) -> str:
    return f"strftime(timezone('UTC', {c}), '%m')"


def nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def decimal_value(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, {DECIMAL}) THEN CAST({c} AS DOUBLE) END)"


def integer_value(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, {INTEGER}) THEN try_cast({c} AS BIGINT) END)"


def field(c: str, name: str) -> str:
    return f"json_extract_string({c}, '$.\"{name}\"')"


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


REQ = ("req AS (SELECT DISTINCT ON (request_id) request_id, run_id, symbol, provider, start, \"end\", "
       "requested_at, error FROM fetch_attempts ORDER BY request_id)")
LINES = (f"lines AS (SELECT DISTINCT ON (request_id, pos) *, {parsed_ts('date')} AS ts "
         "FROM history_rows ORDER BY request_id, pos)")
TAB = ("tab AS (SELECT request_id, count(*) AS n, count(date) AS d, count(open) AS o, count(high) AS h, "
       "count(low) AS l, count(close) AS c, count(volume) AS v, "
       "count(*) FILTER (WHERE date IS NOT NULL AND ts IS NULL) AS bad FROM lines GROUP BY request_id)")
BODIES = (f"bodies AS (SELECT DISTINCT ON (request_id) request_id, symbol, received_at, body, "
          f"coalesce(json_valid(body) AND json_type(body, {SERIES}) = 'OBJECT', false) AS env_ok "
          "FROM json_payloads ORDER BY request_id)")
ENTRIES = (f"ent0 AS (SELECT request_id, unnest(json_keys(body, {SERIES})) AS k, "
           f"unnest(json_extract(body, '$.\"Time Series (Daily)\".*')) AS v, "
           f"unnest(range(len(json_keys(body, {SERIES})))) AS i FROM bodies WHERE env_ok),\n"
           "ent AS (SELECT request_id, k, "
           f"{field('v', '1. open')} AS open_s, {field('v', '2. high')} AS high_s, {field('v', '3. low')} AS low_s, "
           f"{field('v', '4. close')} AS close_s, {field('v', '5. volume')} AS volume_s "
           "FROM ent0 QUALIFY row_number() OVER (PARTITION BY request_id, k ORDER BY i DESC) = 1)")


def _bad_decimal(c):
    return f"({c} IS NOT NULL AND NOT regexp_full_match({c}, {DECIMAL}))"


JS = ("js AS (SELECT b.request_id, b.env_ok, count(e.k) AS keys, "
      "coalesce(bool_or(e.open_s IS NOT NULL), false) AS h_o, coalesce(bool_or(e.high_s IS NOT NULL), false) AS h_h, "
      "coalesce(bool_or(e.low_s IS NOT NULL), false) AS h_l, coalesce(bool_or(e.close_s IS NOT NULL), false) AS h_c, "
      "coalesce(bool_or(e.volume_s IS NOT NULL), false) AS h_v, "
      f"coalesce(bool_or({parsed_ts('e.k')} IS NULL), false) AS bad_d, "
      f"coalesce(bool_or({_bad_decimal('e.open_s')} OR {_bad_decimal('e.high_s')} OR {_bad_decimal('e.low_s')} "
      f"OR {_bad_decimal('e.close_s')}), false) AS bad_p, "
      f"coalesce(bool_or({integer_value('e.volume_s')} IS NULL), false) AS bad_v "
      "FROM bodies b LEFT JOIN ent e USING (request_id) GROUP BY b.request_id, b.env_ok)")
STATUS = ("status AS (SELECT r.request_id, r.run_id, r.symbol, r.provider, r.requested_at, CASE "
          "WHEN r.provider IS NULL OR r.provider NOT IN ('yahoo', 'alpha_vantage') THEN 'unknown_provider' "
          "WHEN r.error IS NOT NULL THEN 'request_failed' "
          "WHEN r.provider = 'alpha_vantage' AND js.request_id IS NULL THEN 'request_failed' "
          "WHEN r.provider = 'alpha_vantage' AND NOT js.env_ok THEN 'bad_envelope' "
          "WHEN r.provider = 'yahoo' AND coalesce(tab.n, 0) = 0 THEN 'empty' "
          "WHEN r.provider = 'alpha_vantage' AND js.keys = 0 THEN 'empty' "
          "WHEN r.provider = 'yahoo' AND (tab.d = 0 OR tab.o = 0 OR tab.h = 0 OR tab.l = 0 OR tab.c = 0 OR tab.v = 0) "
          "THEN 'missing_columns' "
          "WHEN r.provider = 'alpha_vantage' AND NOT (js.h_o AND js.h_h AND js.h_l AND js.h_c AND js.h_v) "
          "THEN 'missing_columns' "
          "WHEN r.provider = 'yahoo' AND tab.bad > 0 THEN 'bad_value' "
          "WHEN r.provider = 'alpha_vantage' AND (js.bad_d OR js.bad_p OR js.bad_v) THEN 'bad_value' "
          "ELSE 'ok' END AS status "
          "FROM req r LEFT JOIN tab USING (request_id) LEFT JOIN js USING (request_id))")
HBARS = ("hbars AS (SELECT s.symbol, 'yahoo' AS provider, l.request_id, l.pos, l.ts AS timestamp, "
         f"{nan_null('l.open')} AS open, {nan_null('l.high')} AS high, {nan_null('l.low')} AS low, "
         f"{nan_null('l.close')} AS close, l.volume, "
         "row_number() OVER (PARTITION BY l.request_id ORDER BY l.ts ASC NULLS LAST, l.pos) - 1 AS seq, "
         "l.landed_at FROM lines l JOIN status s USING (request_id) WHERE s.status = 'ok' AND s.provider = 'yahoo')")
JBARS = ("jbars AS (SELECT s.symbol, 'alpha_vantage' AS provider, e.request_id, CAST(NULL AS INTEGER) AS pos, "
         f"{parsed_ts('e.k')} AS timestamp, {decimal_value('e.open_s')} AS open, {decimal_value('e.high_s')} AS high, "
         f"{decimal_value('e.low_s')} AS low, {decimal_value('e.close_s')} AS close, "
         f"{integer_value('e.volume_s')} AS volume, "
         "row_number() OVER (PARTITION BY e.request_id ORDER BY e.k) - 1 AS seq, b.received_at AS landed_at "
         "FROM ent e JOIN status s USING (request_id) JOIN bodies b USING (request_id) "
         "WHERE s.status = 'ok' AND s.provider = 'alpha_vantage')")
FEEDS = [REQ, LINES, TAB, BODIES, ENTRIES, JS, STATUS]
BARS = FEEDS + [HBARS, JBARS, "bars AS (SELECT * FROM hbars UNION ALL SELECT * FROM jbars)"]
BAR_COLS = "symbol, provider, request_id, pos, timestamp, open, high, low, close, volume, seq"
OUT_COLS = "run_id, symbol, provider, request_id, timestamp, open, high, low, close, volume, seq"

# Latest request per run, symbol and provider, and the winner among configured providers.
LATEST = ("latest AS (SELECT run_id, symbol, provider, arg_max(request_id, (requested_at, request_id)) AS request_id, "
          "arg_max(status, (requested_at, request_id)) AS status, count(DISTINCT request_id) AS requests "
          "FROM status GROUP BY run_id, symbol, provider)")
WIN = ("win AS (SELECT l.run_id, l.symbol, arg_min(l.provider, p.rank) AS provider, min(p.rank) AS rank, "
       "arg_min(l.request_id, p.rank) AS request_id FROM latest l JOIN provider_priority p USING (provider) "
       "WHERE l.status = 'ok' GROUP BY l.run_id, l.symbol)")
KEPT = ("cand AS (SELECT l.run_id, l.request_id, p.rank FROM latest l JOIN provider_priority p USING (provider) "
        "WHERE l.status = 'ok'),\n"
        "kept AS (SELECT c.run_id, c.rank, b.* FROM bars b JOIN cand c USING (request_id) JOIN req r USING (request_id) "
        f"WHERE b.timestamp IS NULL OR ({trading_day('b.timestamp')} >= coalesce(r.start, DATE '2015-01-01') "
        f"AND {trading_day('b.timestamp')} < coalesce(r.\"end\", CAST(timezone('UTC', r.requested_at) AS DATE)))),\n"
        "fwin AS (SELECT run_id, symbol, arg_min(request_id, (rank, request_id)) AS request_id FROM kept "
        "GROUP BY run_id, symbol),\n"
        "fetched AS (SELECT k.run_id, k.symbol, k.provider, k.request_id, k.timestamp, k.open, k.high, k.low, "
        "k.close, k.volume, row_number() OVER (PARTITION BY k.run_id, k.symbol ORDER BY k.timestamp ASC NULLS LAST, "
        f"coalesce(CAST(k.pos AS BIGINT), CAST(epoch({trading_day('k.timestamp')}) / 86400 AS BIGINT))) - 1 AS seq "
        "FROM kept k JOIN fwin USING (run_id, symbol, request_id))")


def _series_checks(src: str, key: str, order: str) -> str:
    """Per series: nulls, repeats, disorder and negatives checked in ``order``."""
    return (f"lined AS (SELECT *, lag(timestamp) OVER (PARTITION BY {key} ORDER BY {order}) AS prev FROM {src}),\n"
            f"checks AS (SELECT {key}, any_value(symbol) AS any_symbol, count(*) FILTER (WHERE timestamp IS NULL) AS nulls, "
            "count(timestamp) - count(DISTINCT timestamp) + greatest(count(*) FILTER (WHERE timestamp IS NULL) - 1, 0) AS repeats, "
            f"min({order}) FILTER (WHERE timestamp IS NULL OR (prev IS NOT NULL AND timestamp < prev)) AS first_bad, "
            "CASE WHEN bool_or(open < 0) THEN 'open' WHEN bool_or(high < 0) THEN 'high' WHEN bool_or(low < 0) THEN 'low' "
            "WHEN bool_or(close < 0) THEN 'close' WHEN bool_or(volume < 0) THEN 'volume' END AS first_negative, "
            "count(*) FILTER (WHERE open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0) AS negative_bars "
            f"FROM lined GROUP BY {key}),\n"
            "verdicts AS (SELECT *, CASE WHEN nulls > 0 THEN 'null_timestamp' WHEN repeats > 0 THEN 'duplicate_timestamp' "
            "WHEN first_bad IS NOT NULL THEN 'out_of_order' WHEN first_negative IS NOT NULL THEN 'negative_' || first_negative "
            "END AS first_failure FROM checks)")


STATEMENTS: dict[str, str] = {}

STATEMENTS["to_utc"] = with_(LINES) + "SELECT request_id, pos, date, ts, (date IS NOT NULL AND ts IS NULL) AS bad FROM lines"

STATEMENTS["rename_columns"] = (
    "SELECT symbol, request_id, pos, date AS timestamp, open, high, low, close, volume, dividends, stock_splits, "
    "landed_at FROM history_rows")

STATEMENTS["conform"] = (
    f"SELECT symbol, 'yahoo' AS provider, request_id, pos, {parsed_ts('date')} AS timestamp, {nan_null('open')} AS open, "
    f"{nan_null('high')} AS high, {nan_null('low')} AS low, {nan_null('close')} AS close, volume FROM history_rows")

STATEMENTS["response_status"] = with_(*FEEDS) + "SELECT request_id, run_id, symbol, provider, status FROM status"

STATEMENTS["history_bars"] = with_(*FEEDS, HBARS) + f"SELECT {BAR_COLS} FROM hbars"

STATEMENTS["explode_series"] = with_(REQ, BODIES, ENTRIES) + (
    "SELECT e.request_id, b.symbol, e.k AS day, e.open_s, e.high_s, e.low_s, e.close_s, e.volume_s "
    "FROM ent e JOIN bodies b USING (request_id)")

STATEMENTS["cast_measures"] = with_(BODIES, ENTRIES) + (
    f"SELECT request_id, k AS day, {decimal_value('open_s')} AS open, {decimal_value('high_s')} AS high, "
    f"{decimal_value('low_s')} AS low, {decimal_value('close_s')} AS close, {integer_value('volume_s')} AS volume, "
    f"({integer_value('volume_s')} IS NULL OR {_bad_decimal('open_s')} OR {_bad_decimal('high_s')} "
    f"OR {_bad_decimal('low_s')} OR {_bad_decimal('close_s')}) AS bad FROM ent")

STATEMENTS["daily_json_bars"] = with_(*FEEDS, JBARS) + f"SELECT {BAR_COLS} FROM jbars"

STATEMENTS["date_range"] = with_(*FEEDS, HBARS) + (
    f"SELECT {', '.join('h.' + c.strip() for c in BAR_COLS.split(','))} FROM hbars h JOIN req r USING (request_id) "
    f"WHERE h.timestamp IS NULL OR ({trading_day('h.timestamp')} >= coalesce(r.start, DATE '2015-01-01') "
    f"AND {trading_day('h.timestamp')} < coalesce(r.\"end\", CAST(timezone('UTC', r.requested_at) AS DATE)))")

STATEMENTS["schema_drift"] = with_(*FEEDS) + (
    "SELECT s.request_id, s.symbol, s.provider, CASE WHEN s.provider = 'yahoo' THEN list_filter(["
    "CASE WHEN t.d = 0 THEN 'timestamp' END, CASE WHEN t.o = 0 THEN 'open' END, CASE WHEN t.h = 0 THEN 'high' END, "
    "CASE WHEN t.l = 0 THEN 'low' END, CASE WHEN t.c = 0 THEN 'close' END, CASE WHEN t.v = 0 THEN 'volume' END], "
    "lambda x: x IS NOT NULL) ELSE list_filter([CASE WHEN NOT j.h_o THEN 'open' END, CASE WHEN NOT j.h_h THEN 'high' END, "
    "CASE WHEN NOT j.h_l THEN 'low' END, CASE WHEN NOT j.h_c THEN 'close' END, CASE WHEN NOT j.h_v THEN 'volume' END], "
    "lambda x: x IS NOT NULL) END AS missing "
    "FROM status s LEFT JOIN tab t USING (request_id) LEFT JOIN js j USING (request_id) WHERE s.status = 'missing_columns'")

STATEMENTS["provider_fallback"] = with_(*BARS, LATEST, WIN) + (
    f"SELECT w.run_id, b.symbol, b.provider, b.request_id, b.timestamp, b.open, b.high, b.low, b.close, b.volume, b.seq "
    "FROM bars b JOIN win w USING (request_id)")

STATEMENTS["fetch_bars"] = with_(*BARS, LATEST, KEPT) + f"SELECT {OUT_COLS} FROM fetched"

STATEMENTS["attempt_log"] = with_(*FEEDS, LATEST, WIN) + (
    "SELECT DISTINCT_PAIRS.run_id, DISTINCT_PAIRS.symbol, p.provider, p.rank, "
    "coalesce(l.status, 'not_attempted') AS status, coalesce(l.requests, 0) AS requests "
    "FROM (SELECT DISTINCT run_id, symbol FROM req) AS DISTINCT_PAIRS "
    "JOIN provider_priority p ON true "
    "LEFT JOIN win w ON w.run_id = DISTINCT_PAIRS.run_id AND w.symbol = DISTINCT_PAIRS.symbol "
    "LEFT JOIN latest l ON l.run_id = DISTINCT_PAIRS.run_id AND l.symbol = DISTINCT_PAIRS.symbol AND l.provider = p.provider "
    "WHERE w.rank IS NULL OR p.rank <= w.rank")

STATEMENTS["unresolved_symbols"] = with_(*FEEDS, LATEST, WIN) + (
    "SELECT r.run_id, r.symbol, count(DISTINCT r.provider) AS providers_tried FROM req r "
    "WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.run_id = r.run_id AND w.symbol = r.symbol) "
    "GROUP BY r.run_id, r.symbol")

STATEMENTS["fallback_rounds"] = with_(*FEEDS, LATEST, WIN) + (
    "SELECT p.run_id, p.symbol, CAST(o.pos AS INTEGER) AS round, w.provider, "
    "CAST(coalesce(o.pos, (SELECT count(*) FROM provider_priority)) AS INTEGER) AS asked "
    "FROM (SELECT DISTINCT run_id, symbol FROM req) p LEFT JOIN win w USING (run_id, symbol) "
    "LEFT JOIN (SELECT provider, row_number() OVER (ORDER BY rank, provider) AS pos FROM provider_priority) o "
    "ON o.provider = w.provider")

STATEMENTS["quarantine_failed"] = with_(*BARS, LATEST, KEPT, _series_checks("fetched", "run_id, symbol", "seq")) + (
    f"SELECT {', '.join('f.' + c.strip() for c in OUT_COLS.split(','))}, j.first_failure FROM fetched f "
    "JOIN verdicts j USING (run_id, symbol) WHERE j.first_failure IS NOT NULL")

STATEMENTS["run_summary"] = with_(*BARS, LATEST, KEPT, _series_checks("fetched", "run_id, symbol", "seq")) + (
    "SELECT p.run_id, p.symbol, s.provider, coalesce(s.bars, 0) AS bars, s.first_ts, s.last_ts, j.first_failure, "
    "(s.provider IS NOT NULL AND j.first_failure IS NULL) AS stored "
    "FROM (SELECT DISTINCT run_id, symbol FROM req) p "
    "LEFT JOIN (SELECT run_id, symbol, any_value(provider) AS provider, count(*) AS bars, min(timestamp) AS first_ts, "
    "max(timestamp) AS last_ts FROM fetched GROUP BY run_id, symbol) s USING (run_id, symbol) "
    "LEFT JOIN verdicts j USING (run_id, symbol)")

_REQUEST_CHECKS = _series_checks("hbars", "request_id", "pos")
STATEMENTS["null_timestamps"] = with_(*FEEDS, HBARS, _REQUEST_CHECKS) + (
    "SELECT request_id, any_symbol AS symbol, nulls, nulls = 0 AS passed FROM verdicts")
STATEMENTS["duplicate_timestamps"] = with_(*FEEDS, HBARS, _REQUEST_CHECKS) + (
    "SELECT request_id, any_symbol AS symbol, repeats, repeats = 0 AS passed FROM verdicts")
STATEMENTS["out_of_order"] = with_(*FEEDS, HBARS, _REQUEST_CHECKS) + (
    "SELECT request_id, any_symbol AS symbol, first_bad AS first_bad_pos, first_bad IS NULL AS passed FROM verdicts")
STATEMENTS["negative_values"] = with_(*FEEDS, HBARS, _REQUEST_CHECKS) + (
    "SELECT request_id, any_symbol AS symbol, first_negative, negative_bars FROM verdicts")
STATEMENTS["validation_report"] = with_(*FEEDS, HBARS, _REQUEST_CHECKS) + (
    "SELECT request_id, any_symbol AS symbol, nulls, repeats, first_bad AS first_bad_pos, first_negative, "
    "first_failure, first_failure IS NULL AS passed FROM verdicts")

LATEST_DELIVERY = (
    f"ld AS (SELECT b.symbol, b.provider, {trading_day('b.timestamp')} AS day, b.request_id, b.timestamp, b.open, "
    "b.high, b.low, b.close, b.volume FROM bars b JOIN req r USING (request_id) WHERE b.timestamp IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY b.symbol, b.provider, {trading_day('b.timestamp')} "
    "ORDER BY b.landed_at DESC, r.requested_at DESC, b.request_id DESC, b.pos DESC NULLS LAST) = 1)")

STATEMENTS["latest_delivery"] = with_(*BARS, LATEST_DELIVERY) + "SELECT * FROM ld"

STATEMENTS["provider_coverage"] = with_(*BARS) + (
    f"SELECT symbol, provider, count(DISTINCT request_id) AS requests, count(DISTINCT {trading_day('timestamp')}) AS days, "
    f"min({trading_day('timestamp')}) AS first_day, max({trading_day('timestamp')}) AS last_day FROM bars GROUP BY ALL")

STATEMENTS["provider_disagreement"] = with_(*BARS, LATEST_DELIVERY) + (
    "SELECT t.symbol, t.day, t.close AS tab_close, j.close AS json_close, j.close / t.close AS ratio "
    "FROM ld t JOIN ld j ON t.symbol = j.symbol AND t.day = j.day "
    "WHERE t.provider = 'yahoo' AND j.provider = 'alpha_vantage' AND t.close IS NOT NULL AND t.close <> 0 "
    "AND j.close IS NOT NULL")

STATEMENTS["corporate_actions"] = with_(*FEEDS) + (
    f"SELECT s.symbol, {trading_day('l.ts')} AS day, coalesce(max(l.dividends) FILTER (WHERE l.dividends > 0), 0.0) "
    "AS dividend, coalesce(max(l.stock_splits) FILTER (WHERE l.stock_splits > 0), 0.0) AS split_ratio "
    "FROM lines l JOIN status s USING (request_id) WHERE s.status = 'ok' AND s.provider = 'yahoo' "
    "AND l.ts IS NOT NULL AND (l.dividends > 0 OR l.stock_splits > 0) GROUP BY ALL")

STATEMENTS["status_breakdown"] = with_(*FEEDS) + (
    "SELECT provider, strftime(timezone('UTC', requested_at), '%Y-%m') AS month, status, "
    "count(DISTINCT request_id) AS requests FROM status GROUP BY ALL")

STATEMENTS["repeated_deliveries"] = (
    "SELECT 'history_rows' AS source, request_id, pos, count(*) AS copies FROM history_rows GROUP BY ALL HAVING count(*) >= 2 "
    "UNION ALL SELECT 'json_payloads', request_id, CAST(NULL AS INTEGER), count(*) FROM json_payloads GROUP BY request_id "
    "HAVING count(*) >= 2 UNION ALL SELECT 'fetch_attempts', request_id, CAST(NULL AS INTEGER), count(*) FROM fetch_attempts "
    "GROUP BY request_id HAVING count(*) >= 2")

LANDED = ("landed AS (SELECT request_id, max(t) AS landed_at FROM (SELECT request_id, landed_at AS t FROM history_rows "
          "UNION ALL SELECT request_id, received_at FROM json_payloads) GROUP BY request_id)")

STATEMENTS["late_rows"] = with_(REQ, LANDED) + (
    "SELECT a.request_id, a.symbol, a.provider, a.requested_at, l.landed_at, count(DISTINCT b.request_id) AS newer_requests "
    "FROM req a JOIN landed l USING (request_id) JOIN req b ON b.symbol = a.symbol AND b.provider = a.provider "
    "AND b.requested_at > a.requested_at AND b.requested_at < l.landed_at GROUP BY ALL")

STATEMENTS["unknown_symbols"] = with_(REQ) + (
    "SELECT r.symbol, count(DISTINCT r.request_id) AS requests, any_value(t.symbol) AS candidate FROM req r "
    "LEFT JOIN tickers t ON t.symbol = translate(regexp_replace(r.symbol, '^\\s+|\\s+$', '', 'g'), "
    "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') "
    "WHERE r.symbol NOT IN (SELECT symbol FROM tickers) GROUP BY r.symbol")

STATEMENTS["redact_errors"] = with_(REQ) + (
    "SELECT request_id, provider, regexp_replace(error, '(?i)(apikey=)[^&\\s]*', '\\1***', 'g') AS error "
    "FROM req WHERE error IS NOT NULL")
