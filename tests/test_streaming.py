import datetime
import glob
import os
import random

import pyarrow.parquet as pq
import pytest
from barlake import schemas
from barlake.streaming import jobs


def _same(a, b, cols=None):
    cols = cols or a.columns
    return sorted(map(tuple, a.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, b.select(*cols).collect()), key=repr)


def _split(src: str, folder: str, parts: int, seed: int = 7) -> list[str]:
    """Cut a table into shuffled part files so a stream sees it arrive in pieces."""
    t = pq.read_table(src)
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for k in range(parts):
        chunk = t.take(sorted(idx[k::parts]))
        path = f"{folder}/part-{k:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_late_lines_revise_and_withdraw_results(spark, tmp_dir):
    """Made-up lines of one response that land one by one: fine, then a negative price, then a bad date."""
    day = datetime.datetime(2024, 3, 1)
    attempts = spark.createDataFrame([(1, 1, "AAA", "yahoo", None, None, day, None)], schemas.FETCH_ATTEMPTS)
    landing = f"{tmp_dir}/landing"
    seen = []
    for pos, (date, low) in enumerate([("2024-01-02", 1.0), ("2024-01-03", -1.0), ("no date", 1.0)]):
        line = ("AAA", 1, pos, date, 2.0, 3.0, low, 2.0, 10, 0.0, 0.0, day)
        spark.createDataFrame([line, line], schemas.HISTORY_ROWS).write.mode("append").parquet(landing)
        lines = spark.readStream.schema(schemas.HISTORY_ROWS).parquet(landing)
        bars = jobs.stream_history_upsert(spark, lines, attempts, f"{tmp_dir}/bars")
        alerts = jobs.stream_validation_alerts(spark, lines, attempts, f"{tmp_dir}/alerts")
        seen.append((bars.count(), [tuple(r) for r in alerts.collect()]))
    assert seen == [(1, []), (2, [(1, "AAA", "negative_low")]), (0, [])]
