"""Small hand-built landing tables for operator tests.

All symbols, prices, request ids and bodies here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

from barlake import schemas

UTC = timezone.utc


def ts(text: str) -> datetime:
    """An aware UTC datetime from ISO text."""
    t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return (t if t.tzinfo else t.replace(tzinfo=UTC)).astimezone(UTC)


def attempts(spark, rows):
    """rows: (request_id, run_id, symbol, provider, start, end, requested_at, error)."""
    out = []
    for r in rows:
        rid, run, sym, prov, start, end, req_at, err = r
        out.append((rid, run, sym, prov,
                    date.fromisoformat(start) if start else None,
                    date.fromisoformat(end) if end else None,
                    ts(req_at), err))
    return spark.createDataFrame(out, schemas.FETCH_ATTEMPTS)


def lines(spark, rows):
    """rows: (symbol, request_id, pos, date, open, high, low, close, volume[, landed_at])."""
    out = []
    for r in rows:
        sym, rid, pos, d, o, h, lo, c, v = r[:9]
        landed = ts(r[9]) if len(r) > 9 else ts("2026-03-01T00:00:00Z")
        out.append((sym, rid, pos, d, o, h, lo, c, v, 0.0, 0.0, landed))
    return spark.createDataFrame(out, schemas.HISTORY_ROWS)


def day_entry(o="10.0", h="11.0", lo="9.0", c="10.5", v="1000"):
    e = {}
    for k, val in [("1. open", o), ("2. high", h), ("3. low", lo), ("4. close", c), ("5. volume", v)]:
        if val is not None:
            e[k] = val
    return e


def series_body(days: dict) -> str:
    return json.dumps({"Meta Data": {"2. Symbol": "TEST"}, schemas.DAILY_SERIES_KEY: days})


def payloads(spark, rows):
    """rows: (request_id, symbol, body[, received_at])."""
    out = []
    for r in rows:
        rid, sym, body = r[:3]
        rec = ts(r[3]) if len(r) > 3 else ts("2026-03-01T00:00:00Z")
        out.append((rid, sym, rec, 200, body))
    return spark.createDataFrame(out, schemas.JSON_PAYLOADS)


def empty_payloads(spark):
    return spark.createDataFrame([], schemas.JSON_PAYLOADS)


def empty_lines(spark):
    return spark.createDataFrame([], schemas.HISTORY_ROWS)


def priority(spark, rows=(("yahoo", 1), ("alpha_vantage", 2), ("mirror_feed", 3))):
    return spark.createDataFrame(list(rows), schemas.PROVIDER_PRIORITY)


def lake_rows(spark, rows):
    """rows: (symbol, timestamp_text, open, high, low, close, volume[, year, month])."""
    out = []
    for r in rows:
        sym, t, o, h, lo, c, v = r[:7]
        instant = ts(t)
        year = r[7] if len(r) > 7 else f"{instant.year:04d}"
        month = r[8] if len(r) > 8 else f"{instant.month:02d}"
        out.append((sym, instant, o, h, lo, c, v, year, month))
    return spark.createDataFrame(out, schemas.LAKE)


def as_set(df, cols=None):
    cols = cols or df.columns
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}
