"""Explicit schemas of the landing tables, the lake and the canonical bar tables.

Readers never infer: a numeric ticker such as ``004217`` must stay text and a month such as
``01`` must keep its zero, which inference would both break.
"""

from pyspark.sql import types as T

TICKERS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("added_at", T.TimestampType()),
])

PROVIDER_PRIORITY = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("rank", T.IntegerType()),
])

FETCH_ATTEMPTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("start", T.DateType()),
    T.StructField("end", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
])

HISTORY_ROWS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("landed_at", T.TimestampType()),
])

JSON_PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The lake as stored: canonical bars plus the partition strings.
LAKE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
])

LAKE_COLUMNS = [f.name for f in LAKE.fields]
BAR_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]

# The JSON feed's envelope: only the daily series is read; every value stays text.
DAILY_SERIES_KEY = "Time Series (Daily)"
JSON_ENVELOPE = T.StructType([
    T.StructField(
        DAILY_SERIES_KEY,
        T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())),
    ),
])

# Field names of one day in the JSON feed, in canonical column order.
JSON_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}

# Tabular feed column names mapped to canonical bar names: the provider's capitalised names
# and the landing table's lower-case ``date``.  Matching is case-sensitive.
TABULAR_RENAMES = {
    "Date": "timestamp",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
    "date": "timestamp",
}
