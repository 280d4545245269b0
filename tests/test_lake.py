import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.plans import update
from barlake.sources import lake as lake_io
from barlake.sources import takeover
from tests import helpers as h

SYMBOLS = ["0700", "^GSPC", "EURUSD=X", "BRK/B", "004217"]


def _bars(spark, rows):
    return h.lake_rows(spark, rows).select(*schemas.BAR_COLUMNS)


def _files(root):
    return [f for f in glob.glob(f"{root}/**/*.parquet", recursive=True)]


def test_write_lake_layout_and_round_trip(spark, tmp_dir):
    rows = []
    for s in SYMBOLS:
        for t in ["2024-01-03T05:00:00Z", "2024-01-02T05:00:00Z", "2023-12-29T05:00:00Z", "2024-01-01T15:00:00Z"]:
            rows.append((s, t, 1.0, 2.0, 0.5, 1.5, 10))
    rows.append(rows[0])
    root = f"{tmp_dir}/lake"
    lake_io.write_lake(_bars(spark, rows), root)
    back = lake_io.read_root(spark, root)
    assert back.count() == len(rows)
    assert {r["symbol"] for r in back.collect()} == set(SYMBOLS)
    assert {(r["year"], r["month"]) for r in back.collect()} == {("2024", "01"), ("2023", "12")}
    parts = {os.path.dirname(f) for f in _files(root)}
    assert len(parts) == len(_files(root)) == len(SYMBOLS) * 2
    for f in _files(root):
        t = pq.read_table(f)
        assert str(t.schema.field("timestamp").type).startswith("timestamp[us")
        stamps = t.column("timestamp").to_pylist()
        assert stamps == sorted(stamps)


def test_write_lake_refuses_null_timestamps(spark, tmp_dir):
    bars = _bars(spark, [("A", "2024-01-02T05:00:00Z", 1.0, 2.0, 0.5, 1.5, 10)]).union(
        spark.createDataFrame([("A", None, 1.0, 2.0, 0.5, 1.5, 10)], _bars(spark, []).schema))
    with pytest.raises(Exception):
        lake_io.write_lake(bars, f"{tmp_dir}/lake")


def test_replace_partitions_keeps_untouched_months(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    old = h.lake_rows(spark, [
        ("A", "2023-01-10T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1),
        ("A", "2023-11-10T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1),
        ("A", "2024-03-05T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1, "2024.0", "3.0"),
        ("B", "2023-11-10T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1),
    ])
    lake_io.store_as_is(old, root)
    batch = _bars(spark, [("A", "2023-11-20T05:00:00Z", 2.0, 2.0, 2.0, 2.0, 2),
                          ("A", "2024-02-01T05:00:00Z", 2.0, 2.0, 2.0, 2.0, 2)])
    lake_io.replace_partitions(batch, root)
    lake_io.replace_partitions(batch, root)
    lake_io.replace_partitions(batch.limit(0), root)
    got = h.as_set(lake_io.read_root(spark, root), ["symbol", "year", "month", "close"])
    assert got == {("A", "2023", "01", 1.0), ("A", "2023", "11", 2.0), ("A", "2024", "02", 2.0),
                   ("A", "2024.0", "3.0", 1.0), ("B", "2023", "11", 1.0)}
    assert lake_io.read_root(spark, root).count() == 5


def test_read_lake_prunes_partitions(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    rows = [("A", f"2024-{m:02d}-10T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1) for m in range(1, 13)]
    rows.append(("A", "2024-06-11T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1, "2024.0", "6.0"))
    lake_io.store_as_is(h.lake_rows(spark, rows), root)
    df = lake_io.read_lake(spark, root, ["A"], "2024-05-01T00:00:00Z", "2024-07-01T00:00:00Z", margin_months=1)
    assert {(r["year"], r["month"]) for r in df.collect()} == {("2024", "05"), ("2024", "06"), ("2024.0", "6.0")}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "try_cast(year" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_months_outside_the_range_are_not_opened(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    rows = [("A", f"2024-{m:02d}-10T05:00:00Z", 1.0, 1.0, 1.0, float(m), 1) for m in range(1, 13)]
    rows += [("A", "2024-06-11T05:00:00Z", 1.0, 1.0, 1.0, 20.0, 1, "2024", "09"),
             ("A", "2024-06-12T05:00:00Z", 1.0, 1.0, 1.0, 21.0, 1, "unknown", "06"),
             ("A", "2024-06-13T05:00:00Z", 1.0, 1.0, 1.0, 22.0, 1, "2024.0", "6.0")]
    lake_io.store_as_is(h.lake_rows(spark, rows), root)
    for month in ("01", "03", "08", "12"):
        for path in _files(f"{root}/symbol=A/year=2024/month={month}"):
            with open(path, "wb") as f:
                f.write(b"not a Parquet file")
    asked = lake_io.read_lake(spark, root, None, "2024-05-01T00:00:00Z", "2024-07-01T00:00:00Z")
    assert sorted(r["close"] for r in asked.collect()) == [5.0, 6.0, 20.0, 21.0, 22.0]
    with pytest.raises(Exception):
        lake_io.read_lake(spark, root, None, "2024-08-01T00:00:00Z").collect()


def test_a_copy_by_month_has_files_for_months_only(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    rows = [(s, f"2024-{m}-10T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1) for s in ("004217", "ABCD/B", "^A", "B", "C", "D") for m in ("01", "02")]
    rows += [("B", "2024-02-11T05:00:00Z", 1.0, 1.0, 1.0, 2.0, 1, "2024.0", "2.0"), ("B", "2024-02-12T05:00:00Z", 1.0, 1.0, 1.0, 3.0, 1, "2024", "01")]
    lake_io.store_as_is(h.lake_rows(spark, rows), root, by_month=True)
    folders = {os.path.relpath(os.path.dirname(f), root) for f in _files(root) if "_misfiled" not in f}
    assert folders == {"year=2024/month=01", "year=2024/month=02", "year=2024.0/month=2.0"}
    keys = ["symbol", "year", "month", "close"]
    asked = lake_io.read_lake(spark, root, None, "2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z")
    want = {(r[0], "2024", "02", 1.0) for r in rows[:12]} | {("B", "2024.0", "2.0", 2.0), ("B", "2024", "01", 3.0)}
    assert h.as_set(asked, keys) == want and asked.count() == 8
    assert lake_io.read_lake(spark, root, ["004217"]).count() == 2


def test_new_and_stored_lakes_have_one_plain_file_a_month(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    bars = [(s, f"2024-{m:02d}-{d}T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1) for s in "ABC" for m in range(1, 13) for d in (20, 10)]
    for _ in range(2):
        lake_io.write_lake(_bars(spark, bars), root)
        files = _files(root)
        assert len(files) == len({os.path.dirname(f) for f in files}) == 36
        assert not glob.glob(f"{root}/symbol=*/**/.*.crc", recursive=True, include_hidden=True)
        assert lake_io.read_root(spark, root).count() == 72


def test_an_emptied_month_has_no_bars(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    rows = h.lake_rows(spark, [("A", "2024-01-05T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1), ("B", "2024-01-05T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1)])
    lake_io.store_as_is(rows, root)
    lake_io.write_partitions(rows.limit(0), root, emptied=lake_io.emptied(rows.where("symbol = 'A'")))
    assert {r["symbol"] for r in lake_io.read_root(spark, root).collect()} == {"B"}
    assert {r["symbol"] for r in lake_io.read_lake(spark, root).collect()} == {"B"}


def test_take_over_files_of_differing_types(spark, tmp_dir):
    import pandas as pd

    times = pd.to_datetime(["2024-01-05 05:00:00.000001", "2024-01-08 05:00"], format="ISO8601")
    prices = {"open": [1.0, 2.0], "high": [1.0, None], "low": [1.0, 2.0], "close": [1.0, 2.0], "year": "2024.0", "month": "1.0"}
    files = {
        "A/B": pd.DataFrame({"timestamp": times.astype("datetime64[ns]").tz_localize("UTC"), "volume": [3.0, None], **prices}),
        "004217": pd.DataFrame({"timestamp": times.astype("datetime64[us]"), "volume": [2**60 + 1, 5], **prices}),
        "^X=Y %41": pd.DataFrame({"timestamp": times[:1].astype("datetime64[ns]"), "open": [1], "high": [1], "low": [1], "close": [1], "volume": [7]}),
        "none": pd.DataFrame(columns=["timestamp", "open", "high", "low", "close", "volume"]),
    }
    for symbol, table in files.items():
        folder = f"{tmp_dir}/old/symbol={symbol}/year=2024.0/month=1.0"
        os.makedirs(folder)
        table.to_parquet(f"{folder}/data.parquet", index=False)
    new = takeover.migrate_lake(spark, f"{tmp_dir}/old", f"{tmp_dir}/new")
    got = h.as_set(new, ["symbol", "timestamp", "high", "volume", "year", "month"])
    first, second = h.ts("2024-01-05T05:00:00.000001Z"), h.ts("2024-01-08T05:00:00Z")
    got = {(s, h.ts(t.isoformat()), *rest) for s, t, *rest in got}
    assert got == {("A/B", first, 1.0, 3, "2024", "01"), ("A/B", second, None, None, "2024", "01"), ("004217", first, 1.0, 2**60 + 1, "2024", "01"),
                   ("004217", second, None, 5, "2024", "01"), ("^X=Y %41", first, 1.0, 7, "2024", "01")}


def test_single_files_are_opened_by_the_tasks(spark, tmp_dir):
    for folder in ("symbol=A/B/year=2024/month=01", "symbol=A/year=2024/month=01", "symbol=A/_old/year=2024/month=01"):
        os.makedirs(f"{tmp_dir}/old/{folder}")
        bars = _bars(spark, [("A", "2024-01-05T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1)]).drop("symbol").toPandas()
        bars.to_parquet(f"{tmp_dir}/old/{folder}/data.parquet", index=False)
    found = takeover.read_single_files(spark, f"{tmp_dir}/old")
    assert sorted(r["symbol"] for r in found.collect()) == ["A", "A/B"]
    assert "binaryFile" not in found._jdf.queryExecution().executedPlan().toString()


def test_compact_lake(spark, tmp_dir):
    rows = [("A", f"2024-{m:02d}-10T05:00:00Z", 1.0, 1.0, 1.0, float(m), 1) for m in range(1, 4)]
    rows += [("A", "2023-12-31T15:00:00Z", 1.0, 1.0, 1.0, 0.0, 1, "2024", "01")]
    lake = h.lake_rows(spark, rows)
    root = f"{tmp_dir}/compact"
    lake_io.compact_lake(lake, root)
    back = lake_io.read_compacted(spark, root)
    assert back.count() == 4
    assert {r["year"] for r in back.collect()} == {"2023", "2024"}
    assert len(_files(root)) == 2


def test_lake_inventory_misfiled(spark):
    lake = h.lake_rows(spark, [("A", "2024-03-05T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1, "2024.0", "3.0"),
                               ("A", "2024-03-06T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1, "2024", "03")])
    inv = {(r["year"], r["month"]): r["misfiled"] for r in lake_io.lake_inventory(lake).collect()}
    assert inv == {("2024.0", "3.0"): 1, ("2024", "03"): 0}


def test_carry_over_months(spark):
    stored = h.lake_rows(spark, [
        ("A", "2024-01-02T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1),
        ("A", "2024-01-03T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1),
        ("A", "2024-01-03T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1),
        ("A", "2024-01-31T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1),
        ("A", "2023-12-29T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1),
        ("B", "2024-01-02T05:00:00Z", 1.0, 1.0, 1.0, 1.0, 1),
    ])
    batch = lake_io.partition_keys(_bars(spark, [("A", "2024-01-03T00:00:00Z", 2.0, 2.0, 2.0, 2.0, 2),
                                                 ("A", "2024-01-10T05:00:00Z", 2.0, 2.0, 2.0, 2.0, 2)]))
    carried = update.carry_over_months(batch, stored)
    got = sorted((r["symbol"], r["timestamp"].day) for r in carried.collect())
    assert got == [("A", 2), ("A", 31)]


def test_read_lake_of_nanosecond_files(spark, tmp_dir):
    import pandas as pd
    import pyarrow as pa

    folder = f"{tmp_dir}/ns/symbol=0700/year=2024/month=01"
    os.makedirs(folder)
    base = int(pd.Timestamp("2024-01-02T01:00:00Z").value)
    stamps = [base + 123_456_789, base + 86_400_000_000_000]
    table = pa.table({"timestamp": pa.array(stamps, pa.timestamp("ns", tz="UTC")),
                      "open": [1.0, 2.0], "high": [1.0, 2.0], "low": [1.0, 2.0], "close": [1.0, 2.0],
                      "volume": pa.array([1, 2], pa.int64()), "__index_level_0__": [0, 1]})
    pq.write_table(table, f"{folder}/data.parquet")
    got = lake_io.read_lake(spark, f"{tmp_dir}/ns", None, "2024-01-02T00:00:00Z", "2024-01-03T00:00:00Z",
                            nanosecond_files=True).withColumn("m", F.unix_micros("timestamp")).collect()
    assert [(r["symbol"], r["year"], r["month"], r["m"]) for r in got] == \
        [("0700", "2024", "01", int(h.ts("2024-01-02T01:00:00Z").timestamp() * 1_000_000) + 123456)]


def test_rows_filed_under_a_far_month_are_read(spark, tmp_dir):
    rows = [("A", "2024-03-04T00:00:00Z", 1.0, 2.0, 0.5, 1.5, 10), ("A", "2024-03-05T00:00:00Z", 1.0, 2.0, 0.5, 1.5, 10, "2024", "06")]
    lake_io.store_as_is(h.lake_rows(spark, rows), f"{tmp_dir}/lake")
    assert lake_io.read_lake(spark, f"{tmp_dir}/lake", start="2024-03-01", end="2024-04-01").count() == 2


def test_write_lake_casts_to_the_lake_schema(spark, tmp_dir):
    bars = spark.createDataFrame([("A", "2024-01-02", "1", 2, 0.5, "1.5", "10")],
                                 "symbol string, timestamp string, open string, high int, low double, close string, volume string")
    lake_io.write_lake(bars, f"{tmp_dir}/lake")
    row = lake_io.read_lake(spark, f"{tmp_dir}/lake").first()
    assert (row["open"], row["high"], row["close"], row["volume"], row["year"], row["month"]) == (1.0, 2.0, 1.5, 10, "2024", "01")


def test_new_partitions_need_no_process_for_each_file(spark, tmp_dir):
    """Their folders are named as Spark names them, and partitions that exist are replaced whole."""
    symbols = [f"a{chr(c)}b" for c in range(1, 128)]
    bars = _bars(spark, [(s, "2024-01-02T05:00:00Z", 1.0, None, float("nan"), 1.5, None) for s in symbols])
    lake_io.write_lake(bars, f"{tmp_dir}/lake")
    lake_io.partition_keys(bars).write.partitionBy("symbol", "year", "month").parquet(f"{tmp_dir}/spark")
    folders = [{os.path.relpath(os.path.dirname(f), root) for f in _files(root)} for root in (f"{tmp_dir}/lake", f"{tmp_dir}/spark")]
    assert folders[0] == folders[1]
    assert {os.path.basename(f) for f in _files(f"{tmp_dir}/lake")} == {"bars.parquet"}
    more = _bars(spark, [(s, "2024-01-03T05:00:00Z", 1.0, 1.0, 1.0, 2.5, 1) for s in ("a/b", "new")])
    lake_io.write_lake(more, f"{tmp_dir}/lake")
    got = h.as_set(lake_io.read_root(spark, f"{tmp_dir}/lake"), ["symbol", "close", "volume"])
    assert got == {(s, 1.5, None) for s in symbols if s != "a/b"} | {("a/b", 2.5, 1), ("new", 2.5, 1)}
    assert not glob.glob(f"{tmp_dir}/lake/_staged*")


def test_a_refused_row_leaves_the_lake_as_it_was(spark, tmp_dir):
    lake_io.write_lake(_bars(spark, [("A", "2024-01-02T05:00:00Z", 1.0, 1.0, 1.0, 1.5, 1)]), f"{tmp_dir}/lake")
    bars = _bars(spark, [(s, "2024-01-03T05:00:00Z", 1.0, 1.0, 1.0, 2.5, 1) for s in "ABCD"])
    bad = bars.withColumn("timestamp", F.when(F.col("symbol") != "D", F.col("timestamp")))
    with pytest.raises(Exception):
        lake_io.write_lake(bad, f"{tmp_dir}/lake")
    assert h.as_set(lake_io.read_root(spark, f"{tmp_dir}/lake"), ["symbol", "close"]) == {("A", 1.5)}


def test_stored_months_are_replaced_in_place_and_read_from_their_files(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    old = [(s, f"2024-0{m}-02T05:00:00Z", 1.0, 2.0, 0.5, None, m) for s in SYMBOLS for m in (1, 2)]
    lake_io.write_lake(_bars(spark, old), root)
    files = {f: os.stat(f).st_ino for f in _files(root)}
    new = [(s, "2024-02-03T05:00:00Z", 3.0, 4.0, 2.5, 3.5, None) for s in SYMBOLS]
    lake_io.replace_partitions(_bars(spark, new), root)
    after = {f: os.stat(f).st_ino for f in _files(root)}
    assert after.keys() == files.keys()
    assert {f for f in files if after[f] != files[f]} == {f for f in files if "month=02" in f}
    back, spark_read = lake_io.read_root(spark, root), spark.read.schema(schemas.LAKE).parquet(root)
    assert back.schema == spark_read.select(*schemas.LAKE_COLUMNS).schema
    assert sorted(map(str, back.collect())) == sorted(map(str, spark_read.select(*schemas.LAKE_COLUMNS).collect()))
    assert back.count() == 2 * len(SYMBOLS)


def test_months_that_spark_wrote_are_replaced_whole(spark, tmp_dir):
    root = f"{tmp_dir}/lake"
    rows = h.lake_rows(spark, [("BRK/B", f"2024-01-0{d}T05:00:00Z", 1.0, 2.0, 0.5, 1.5, d) for d in (2, 3)])
    lake_io.partition_keys(rows).repartition(2, "volume").write.partitionBy("symbol", "year", "month").parquet(root)
    lake_io.replace_partitions(_bars(spark, [("BRK/B", "2024-01-09T05:00:00Z", 1.0, 2.0, 0.5, 1.5, 9)]), root)
    assert [r["volume"] for r in lake_io.read_root(spark, root).collect()] == [9]
