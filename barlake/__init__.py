"""barlake: ingest, validate and store daily price bars for many symbols at once on Spark.

The package turns two provider feeds (a tabular daily-history feed and a JSON daily-series
feed) into one canonical UTC bar schema, chooses each symbol's provider by priority with
fallback, validates every delivered series, and maintains a Parquet lake partitioned by
symbol, year and month.  Every operator is a plain ``DataFrame -> DataFrame`` function so
that Catalyst sees whole plans; only sinks run actions.

Sub-packages:

* ``sources``   readers with explicit schemas, the lake reader and the lake writers
* ``functions`` column expressions (date parsing, trading day, partition keys, casts)
* ``operators`` table operators (feeds, selection, quality, series analytics, sketches)
* ``plans``     end-to-end jobs built from operators (request planning, update runs)
* ``streaming`` Structured Streaming versions of the landing-side jobs
* ``queries``   named jobs taking ``(spark, root)`` where ``root`` holds the input tables
"""

CANONICAL_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume"]
MEASURES = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]

# Provider names the parsers understand, and the feed each one delivers.
TABULAR_PROVIDER = "yahoo"
JSON_PROVIDER = "alpha_vantage"
KNOWN_PROVIDERS = [TABULAR_PROVIDER, JSON_PROVIDER]

# Documented default start of a history request.
DEFAULT_START = "2015-01-01"
