"""Feed operators: from landed provider output to canonical bars.

Two feeds arrive:

* the tabular history feed (provider ``yahoo``): one landed row per delivered line,
  keyed by ``(request_id, pos)``;
* the JSON daily feed (provider ``alpha_vantage``): one landed body per request holding a
  ``Time Series (Daily)`` object keyed by date, every value a text.

``response_status`` assesses each request's response as a whole; only ``ok`` responses
become bars.  JSON bodies are parsed by ``from_json`` with an explicit schema and
flattened with array expressions inside each row, so a body never causes a shuffle and
per-request numbering (``seq``) needs no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import JSON_PROVIDER, KNOWN_PROVIDERS, TABULAR_PROVIDER, schemas
from barlake.functions import measures, time

BAR_OUTPUT = [
    "symbol", "provider", "request_id", "pos", "timestamp",
    "open", "high", "low", "close", "volume", "seq",
]


# --------------------------------------------------------------------------------------
# De-duplication of landed copies
# --------------------------------------------------------------------------------------

def distinct_requests(attempts: DataFrame) -> DataFrame:
    """Request log rows equal in ``request_id`` are copies: keep one."""
    return attempts.dropDuplicates(["request_id"])


def distinct_lines(history: DataFrame) -> DataFrame:
    """Tabular lines landed twice (same ``request_id`` and ``pos``) count once."""
    return history.dropDuplicates(["request_id", "pos"])


def distinct_bodies(payloads: DataFrame) -> DataFrame:
    """JSON bodies landed twice (same ``request_id``) count once."""
    return payloads.dropDuplicates(["request_id"])


# --------------------------------------------------------------------------------------
# Tabular feed
# --------------------------------------------------------------------------------------

def rename_columns(history: DataFrame) -> DataFrame:
    """Map the tabular feed's names to canonical ones (``date`` becomes ``timestamp``).

    Values and rows are untouched; matching is case-sensitive.
    """
    present = {k: v for k, v in schemas.TABULAR_RENAMES.items() if k in history.columns}
    return history.withColumnsRenamed(present)


def to_utc(history: DataFrame) -> DataFrame:
    """Parse every distinct line's date text: ``ts`` is the UTC instant, ``bad`` flags non-dates."""
    return distinct_lines(history).select(
        "request_id", "pos", "date",
        time.parse_utc("date").alias("ts"),
        time.parse_failed("date").alias("bad"),
    )


def conform(df: DataFrame, keys=("symbol", "provider", "request_id", "pos"),
            provider: str = TABULAR_PROVIDER) -> DataFrame:
    """Bring renamed tabular lines to the canonical typed bar columns.

    Fails naming every missing canonical column, in canonical order.  Extra columns are
    dropped; key columns are kept (``provider`` is added when absent).  Rows are never
    dropped or de-duplicated, and conforming a conformed frame changes nothing.
    """
    absent = ", ".join(name for name in schemas.BAR_COLUMNS[1:] if name not in set(df.columns))
    if absent:
        raise ValueError(f"the bars lack {absent}")
    ts_type = dict(df.dtypes)["timestamp"]
    ts = F.col("timestamp") if ts_type == "timestamp" else time.parse_utc(F.col("timestamp").cast("string"))
    out = []
    for k in keys:
        if k in df.columns:
            out.append(F.col(k))
        elif k == "provider":
            out.append(F.lit(provider).alias("provider"))
    out.append(ts.alias("timestamp"))
    out += [measures.nan_to_null(F.col(c).cast("double")).alias(c) for c in ["open", "high", "low", "close"]]
    out.append(F.col("volume").cast("long").alias("volume"))
    return df.select(*out)


def tabular_stats(history: DataFrame) -> DataFrame:
    """Per request: number of distinct lines, non-null counts and unparseable dates.

    Copies are dropped from one small number for each line, so that no texts are sorted or moved.
    """
    facts = {f"has_{c}": F.col(c).isNotNull() for c in ["date", "open", "high", "low", "close", "volume"]}
    facts["bad_dates"] = time.parse_failed("date")
    marks = F.lit(0)
    for bit, fact in enumerate(facts.values()):
        marks = marks.bitwiseOR(F.when(fact, 1 << bit).otherwise(0))
    lines = distinct_lines(history.select("request_id", "pos", marks.alias("marks")))
    return lines.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("marks").bitwiseAND(1 << bit) != 0).alias(name) for bit, name in enumerate(facts)],
    )


# --------------------------------------------------------------------------------------
# JSON feed
# --------------------------------------------------------------------------------------

def _parsed(body: Column) -> Column:
    """A body parsed as the first of two array elements; the second ends with a hash of the body.

    Whatever follows a complete object in the body, even a bracket that closes the array, then
    changes the number of elements or keeps the hash from standing in the second one.
    """
    end = F.concat(F.lit(',{"end":"'), F.xxhash64(body).cast("string"), F.lit('"}]'))
    element = T.StructType([*schemas.JSON_ENVELOPE.fields, T.StructField("end", T.StringType())])
    return F.from_json(F.concat(F.lit("["), body, end), T.ArrayType(element))


def _series(body: Column, parsed: Column) -> Column:
    """The daily series map of a body; null unless the body is one complete JSON object."""
    ended = F.get(parsed, F.lit(1))["end"] == F.xxhash64(body).cast("string")
    whole = body.rlike(r"^[ \t\r\n]*\{") & (F.size(parsed) == 2) & ended
    return F.when(whole, F.get(parsed, F.lit(0))[schemas.DAILY_SERIES_KEY])


def _by_key_then_position(left: Column, right: Column) -> Column:
    return (F.when(left["key"] < right["key"], F.lit(-1))
            .when(left["key"] > right["key"], F.lit(1))
            .otherwise(left["idx"] - right["idx"]))


def parsed_bodies(payloads: DataFrame) -> DataFrame:
    """Distinct bodies with their de-duplicated, key-ordered entries (null if unusable).

    ``from_json`` keeps repeated keys in order of appearance.  Entries are tagged with
    their position, sorted by (key, position), and an entry is kept when the next one
    has another key, so the later occurrence of a key wins and the result is in
    ascending key order (ascending date order for valid ``YYYY-MM-DD`` keys).  Every
    lambda reads only its own elements, so the body is parsed a fixed number of times
    per row however the optimizer places the expressions.
    """
    spark = payloads.sparkSession
    # Bodies are few bytes but much work, so an explicit count keeps them from being parsed in few tasks.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return parsed_each(distinct_bodies(payloads.repartition(tasks, "request_id")))


def parsed_each(payloads: DataFrame) -> DataFrame:
    """``parsed_bodies`` row by row, copies included; it needs no state on a stream."""
    keys = ["request_id", "symbol", "received_at"]
    bodies = payloads.select(*keys, "body", _parsed(F.col("body")).alias("_parsed"))
    raw = bodies.select(*keys, F.map_entries(_series(F.col("body"), F.col("_parsed"))).alias("_raw"))
    tagged = raw.select(*keys, F.array_sort(
        F.transform("_raw", lambda e, i: F.struct(e["key"].alias("key"), i.alias("idx"), e["value"].alias("value"))),
        _by_key_then_position,
    ).alias("_ord"))
    following = F.concat(F.slice(F.transform("_ord", lambda x: x["key"]), 2, F.greatest(F.size("_ord"), F.lit(1))),
                         F.array(F.lit(None).cast("string")))
    zipped = tagged.select(*keys, F.arrays_zip(F.col("_ord").alias("entry"), following.alias("next")).alias("_z"))
    return zipped.select(*keys, F.when(F.col("_z").isNotNull(), F.transform(
        F.filter("_z", lambda z: z["entry"].isNotNull() & (z["next"].isNull() | (z["next"] != z["entry"]["key"]))),
        lambda z: F.struct(z["entry"]["key"].alias("key"), z["entry"]["value"].alias("value")),
    )).alias("entries"))


def json_stats(payloads: DataFrame) -> DataFrame:
    """Per body: envelope validity, key count, field presence and value defects.

    Computed inside each row from the parsed entries; no shuffle beyond de-duplication.
    """
    return json_stats_of(parsed_bodies(payloads))


def explode_series(payloads: DataFrame) -> DataFrame:
    """One row per request and distinct date key of its daily series, raw field texts.

    Bodies that are not a complete JSON object holding the series give no rows; a key
    written twice keeps its later occurrence.
    """
    p = parsed_bodies(payloads).where(F.col("entries").isNotNull())
    x = p.select("request_id", "symbol", F.explode_outer("entries").alias("e")).where(F.col("e").isNotNull())
    return x.select(
        "request_id", "symbol",
        F.col("e.key").alias("day"),
        *[F.col("e.value")[n].alias(f"{c}_s") for c, n in schemas.JSON_FIELDS.items()],
    )


def cast_measures(exploded: DataFrame) -> DataFrame:
    """Cast the JSON feed's texts: prices to doubles, volume to integer, with a ``bad`` flag.

    A present price that is not a decimal number, or an absent or non-integer volume,
    sets ``bad``; an absent price alone does not.  NaN never appears.
    """
    prices = ["open", "high", "low", "close"]
    bad = measures.bad_integer("volume_s")
    for c in prices:
        bad = bad | measures.bad_decimal(f"{c}_s")
    return exploded.select(
        "request_id", "day",
        *[measures.decimal_or_null(f"{c}_s").alias(c) for c in prices],
        measures.integer_or_null("volume_s").alias("volume"),
        bad.alias("bad"),
    )


# --------------------------------------------------------------------------------------
# Response status
# --------------------------------------------------------------------------------------

STATUSES = ["unknown_provider", "request_failed", "bad_envelope", "empty",
            "missing_columns", "bad_value", "ok"]


def json_stats_of(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``json_stats`` from already parsed bodies (row-local; works on streams too)."""
    e = F.col("entries")

    def field(x, name):
        return x["value"][name]

    def has_field(name):
        return lambda x: field(x, name).isNotNull()

    bad_price = F.exists(
        e,
        lambda x: measures.bad_decimal(field(x, "1. open"))
        | measures.bad_decimal(field(x, "2. high"))
        | measures.bad_decimal(field(x, "3. low"))
        | measures.bad_decimal(field(x, "4. close")),
    )
    return parsed.select(
        "request_id", *keep,
        F.lit(True).alias("has_body"),
        e.isNotNull().alias("envelope_ok"),
        F.size(e).alias("keys"),
        *[F.exists(e, has_field(n)).alias(f"js_has_{c}") for c, n in schemas.JSON_FIELDS.items()],
        F.exists(e, lambda x: time.parse_failed(x["key"])).alias("js_bad_dates"),
        bad_price.alias("bad_prices"),
        F.exists(e, lambda x: measures.bad_integer(field(x, "5. volume"))).alias("bad_volumes"),
    )


TAB_STAT_COLUMNS = ["lines", "has_date", "has_open", "has_high", "has_low", "has_close", "has_volume", "bad_dates"]
JSON_STAT_COLUMNS = ["has_body", "envelope_ok", "keys", *[f"js_has_{c}" for c in schemas.JSON_FIELDS],
                     "js_bad_dates", "bad_prices", "bad_volumes"]


def status_column() -> Column:
    """The status rule over a request row joined with its tabular and JSON statistics.

    The first rule that applies wins: unknown_provider, request_failed, bad_envelope,
    empty, missing_columns, bad_value, ok.  Missing statistics mean nothing landed.
    """
    provider = F.col("provider")
    is_tab = provider == F.lit(TABULAR_PROVIDER)
    is_json = provider == F.lit(JSON_PROVIDER)
    lines = F.coalesce(F.col("lines"), F.lit(0))
    tab_missing = F.lit(False)
    for c in ["date", "open", "high", "low", "close", "volume"]:
        tab_missing = tab_missing | (F.coalesce(F.col(f"has_{c}"), F.lit(0)) == 0)
    js_missing = F.lit(False)
    for c in schemas.JSON_FIELDS:
        js_missing = js_missing | ~F.col(f"js_has_{c}")
    return (
        F.when(~provider.isin(*KNOWN_PROVIDERS) | provider.isNull(), "unknown_provider")
        .when(F.col("error").isNotNull(), "request_failed")
        .when(is_json & F.col("has_body").isNull(), "request_failed")
        .when(is_json & ~F.col("envelope_ok"), "bad_envelope")
        .when(is_tab & (lines == 0), "empty")
        .when(is_json & (F.col("keys") == 0), "empty")
        .when(is_tab & tab_missing, "missing_columns")
        .when(is_json & js_missing, "missing_columns")
        .when(is_tab & (F.col("bad_dates") > 0), "bad_value")
        .when(is_json & (F.col("js_bad_dates") | F.col("bad_prices") | F.col("bad_volumes")), "bad_value")
        .otherwise("ok")
    )


def status_from_stats(requests: DataFrame, tab: DataFrame | None, js: DataFrame | None) -> DataFrame:
    """Status of each distinct request from per-request statistics of both feeds."""
    t = requests.select("request_id", "run_id", "symbol", "provider", "error", "requested_at")
    if tab is not None:
        t = t.join(tab, "request_id", "left")
    else:
        t = t.withColumns({c: F.lit(None).cast("long") for c in TAB_STAT_COLUMNS})
    if js is not None:
        t = t.join(js, "request_id", "left")
    else:
        t = t.withColumns({c: F.lit(None) for c in JSON_STAT_COLUMNS})
    return t.select("request_id", "run_id", "symbol", "provider", status_column().alias("status"), "requested_at")


def response_status(attempts: DataFrame, history: DataFrame, payloads: DataFrame) -> DataFrame:
    """Assess every distinct request's landed response as a whole: one ``status`` per request.

    The first rule that applies wins: unknown_provider, request_failed, bad_envelope,
    empty, missing_columns, bad_value, ok.  HTTP status is never consulted.
    """
    return status_from_stats(distinct_requests(attempts), tabular_stats(history),
                             json_stats_of(parsed_bodies(payloads)))


def schema_drift(attempts: DataFrame, history: DataFrame, payloads: DataFrame) -> DataFrame:
    """For every ``missing_columns`` response, the canonical names its provider left out."""
    st = response_status(attempts, history, payloads).where(F.col("status") == "missing_columns")
    tab = tabular_stats(history).select(
        "request_id",
        F.array_compact(F.array(*[
            F.when(F.col(f"has_{src}") == 0, F.lit(dst))
            for src, dst in [("date", "timestamp"), ("open", "open"), ("high", "high"),
                             ("low", "low"), ("close", "close"), ("volume", "volume")]
        ])).alias("tab_missing"),
    )
    js = json_stats(payloads).select(
        "request_id",
        F.array_compact(F.array(*[
            F.when(~F.col(f"js_has_{c}"), F.lit(c)) for c in schemas.JSON_FIELDS
        ])).alias("js_missing"),
    )
    out = st.join(tab, "request_id", "left").join(js, "request_id", "left")
    missing = F.when(F.col("provider") == TABULAR_PROVIDER, F.col("tab_missing")).otherwise(F.col("js_missing"))
    return out.select("request_id", "symbol", "provider", missing.alias("missing"))


# --------------------------------------------------------------------------------------
# Canonical bars per usable request
# --------------------------------------------------------------------------------------

def ok_requests(status: DataFrame, provider: str) -> DataFrame:
    return status.where((F.col("status") == "ok") & (F.col("provider") == provider))


def history_bars(attempts: DataFrame, history: DataFrame, payloads: DataFrame | None = None,
                 status: DataFrame | None = None, keep: tuple[str, ...] = (),
                 numbered: bool = True) -> DataFrame:
    """Canonical bars of every ``ok`` tabular request, numbered by time within the request.

    One row per distinct ``(request_id, pos)`` line; a day delivered twice in one response
    gives two rows.  ``seq`` counts from 0 by ascending timestamp (nulls last, ties by
    ``pos``).  A response is bounded by the provider's history length, so the per-request
    window never holds more than one response.  With ``numbered=False`` the window is
    skipped and ``seq`` is null, for callers that renumber anyway.
    """
    if status is None:
        lines = _usable_lines_single_pass(attempts, history)
    else:
        # Typed values are much cheaper to rid of copies than texts, and later joins reuse the clustering.
        ok = ok_requests(status, TABULAR_PROVIDER).select("request_id", "symbol", "provider")
        typed = conform(rename_columns(history), keys=("request_id", "pos", *keep))
        lines = distinct_lines(typed.repartition("request_id")).join(ok, "request_id")
    bars = conform(rename_columns(lines), keys=("symbol", "provider", "request_id", "pos", *keep))
    if not numbered:
        return bars.withColumn("seq", F.lit(None).cast("long")).select(*BAR_OUTPUT, *keep)
    w = Window.partitionBy("request_id").orderBy(F.col("timestamp").asc_nulls_last(), F.col("pos").asc())
    return bars.withColumn("seq", (F.row_number().over(w) - 1).cast("long")).select(*BAR_OUTPUT, *keep)


def _usable_lines_single_pass(attempts: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct lines of ``ok`` tabular requests, from one scan of the landed lines.

    Lines are clustered by request once; de-duplication, the per-request statistics that
    decide the status (window aggregates) and the later numbering all reuse that
    clustering, so the largest table is read once and shuffled once.
    """
    req = distinct_requests(attempts.where(F.col("provider") == TABULAR_PROVIDER)).select(
        "request_id", F.col("symbol").alias("req_symbol"), "provider", "error")
    lines = history.repartition("request_id").dropDuplicates(["request_id", "pos"])
    per_request = Window.partitionBy("request_id")
    stats = {
        "lines": F.count(F.lit(1)).over(per_request),
        **{f"has_{c}": F.count(c).over(per_request) for c in ["date", "open", "high", "low", "close", "volume"]},
        "bad_dates": F.count_if(time.parse_failed("date")).over(per_request),
    }
    assessed = lines.withColumns(stats).join(req, "request_id")
    assessed = assessed.withColumns({c: F.lit(None) for c in JSON_STAT_COLUMNS})
    usable = assessed.where(status_column() == "ok")
    return usable.select(*history.columns, "req_symbol").withColumn("symbol", F.col("req_symbol"))


def tabular_status(attempts: DataFrame, history: DataFrame) -> DataFrame:
    """``response_status`` of tabular-feed requests (no JSON bodies needed)."""
    req = distinct_requests(attempts.where(F.col("provider") == TABULAR_PROVIDER))
    return status_from_stats(req, tabular_stats(history), None)


def json_status(attempts: DataFrame, payloads: DataFrame) -> DataFrame:
    """``response_status`` of JSON-feed requests (no tabular lines needed)."""
    req = distinct_requests(attempts.where(F.col("provider") == JSON_PROVIDER))
    return status_from_stats(req, None, json_stats(payloads))


def daily_json_bars(attempts: DataFrame, payloads: DataFrame, status: DataFrame | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical bars of every ``ok`` JSON request: one bar per date key, at 00:00 UTC.

    Entries are already unique and in date order inside each row, so ``posexplode``
    yields ``seq`` directly.  Values are taken as given (no split adjustment) and every
    day in the body is kept, whatever dates were asked.
    """
    if status is None:
        status = json_status(attempts, payloads)
    ok = ok_requests(status, JSON_PROVIDER).select("request_id", F.col("symbol").alias("req_symbol"))
    return json_bars(parsed_bodies(payloads).join(ok, "request_id"), keep)


def json_bars(parsed_ok: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bars of parsed bodies already known to be usable (``req_symbol`` is the request's symbol)."""
    p = parsed_ok
    x = p.select("request_id", "req_symbol", *keep, F.posexplode_outer("entries").alias("seq", "e")) \
        .where(F.col("e").isNotNull())
    v = F.col("e.value")
    return x.select(
        F.col("req_symbol").alias("symbol"),
        F.lit(JSON_PROVIDER).alias("provider"),
        "request_id",
        F.lit(None).cast("int").alias("pos"),
        time.parse_utc(F.col("e.key")).alias("timestamp"),
        *[measures.decimal_or_null(v[n]).alias(c) for c, n in list(schemas.JSON_FIELDS.items())[:4]],
        measures.integer_or_null(v["5. volume"]).alias("volume"),
        F.col("seq").cast("long").alias("seq"),
        *keep,
    )


def responses_to(attempts: DataFrame, history: DataFrame, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines and bodies that answer the requests in ``attempts``, for jobs on part of the log."""
    requests = attempts.select("request_id").distinct()
    return history.join(requests, "request_id", "left_semi"), payloads.join(requests, "request_id", "left_semi")


def materialized_status(attempts: DataFrame, history: DataFrame, payloads: DataFrame) -> DataFrame:
    """``response_status`` of every request, landed once in the checkpoint folder.

    One row per request: small next to the lines and bodies it summarises, and read by
    several later stages, so it is materialised rather than recomputed by each.
    """
    from barlake.session import cut_lineage

    return cut_lineage(response_status(attempts, history, payloads))


def delivered_bars(attempts: DataFrame, history: DataFrame, payloads: DataFrame,
                   status: DataFrame | None = None, numbered: bool = True) -> DataFrame:
    """Bars of every usable request of both feeds, in one canonical table."""
    if status is None:
        status = materialized_status(attempts, history, payloads)
    return history_bars(attempts, history, status=status, numbered=numbered).unionByName(
        daily_json_bars(attempts, payloads, status=status)
    )


def date_range(bars: DataFrame, attempts: DataFrame, default_start: str = "2015-01-01") -> DataFrame:
    """Keep each request's bars whose trading day lies in ``[start, end)``.

    ``start`` defaults to 2015-01-01 and ``end`` to the UTC date of ``requested_at``.
    Bars without a timestamp are kept so that validation can still see them.
    """
    req = distinct_requests(attempts).select(
        "request_id",
        F.coalesce(F.col("start"), F.lit(default_start).cast("date")).alias("lo"),
        F.coalesce(F.col("end"), time.utc_date("requested_at")).alias("hi"),
    )
    day = time.trading_day("timestamp")
    keep = F.col("timestamp").isNull() | ((day >= F.col("lo")) & (day < F.col("hi")))
    return bars.join(req, "request_id").where(keep).select(*bars.columns)
