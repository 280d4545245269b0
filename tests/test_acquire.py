import glob

from barlake.plans import acquire
from tests import helpers as h


def test_landing_calls_each_request_once_and_redacts(spark, tmp_dir):
    calls = f"{tmp_dir}/calls"

    def transport(request, attempt):
        # made-up failures and credentials for the test
        with open(f"{calls}-{request['request_id']}-{attempt}", "w") as f:
            f.write("x")
        if request["symbol"] == "B":
            raise RuntimeError("HTTP 429 for https://x.invalid/q?symbol=B&apikey=NOTREAL123&x=1")
        return "[]"

    requests = h.attempts(spark, [(1, 1, "A", "yahoo", None, None, "2026-03-01T00:00:00Z", None),
                                  (2, 1, "B", "yahoo", None, None, "2026-03-01T00:00:00Z", None)])
    landed = acquire.land_responses(requests, transport, f"{tmp_dir}/landed", max_attempts=2, delay=0.0)
    rows = {r["request_id"]: r for r in landed.collect()}
    assert rows[1]["body"] == "[]" and rows[1]["attempts"] == 1
    assert rows[2]["body"] is None and rows[2]["attempts"] == 2
    assert "apikey=***&x=1" in rows[2]["error"] and "NOTREAL123" not in rows[2]["error"]
    made = len(glob.glob(f"{calls}-*"))
    again = acquire.land_responses(requests, transport, f"{tmp_dir}/landed", max_attempts=2, delay=0.0)
    assert again.count() == 2 and len(glob.glob(f"{calls}-*")) == made == 3


def test_plan_requests_known_providers_only(spark):
    tickers = spark.createDataFrame([("A",), ("004217",)], "symbol string")
    got = {(r["symbol"], r["provider"], r["rank"], str(r["start"]), str(r["end"]))
           for r in acquire.plan_requests(tickers, h.priority(spark), "2027-01-04").collect()}
    assert got == {("A", "yahoo", 1, "2015-01-01", "2027-01-04"), ("A", "alpha_vantage", 2, "None", "None"),
                   ("004217", "yahoo", 1, "2015-01-01", "2027-01-04"), ("004217", "alpha_vantage", 2, "None", "None")}


def test_notes_are_retried_and_calls_run_in_parallel(spark, tmp_dir):
    calls = f"{tmp_dir}/calls"

    def transport(request, attempt):
        # made-up answers for the test: B's feed throttles once, C's always
        from pyspark import TaskContext

        with open(f"{calls}-{TaskContext.get().partitionId()}", "a") as f:
            f.write("x")
        if request["symbol"] == "C" or (request["symbol"] == "B" and attempt == 1):
            return '{"Note": "too many calls"}'
        return h.series_body({"2024-01-02": h.day_entry()})

    symbols = ["B", "C"] + [f"S{n}" for n in range(40)]
    path = f"{tmp_dir}/requests"
    h.attempts(spark, [(n, 1, s, "alpha_vantage", None, None, "2026-03-01T00:00:00Z", None)
                       for n, s in enumerate(symbols)]).coalesce(1).write.parquet(path)
    landed = acquire.retry_until_ok(spark.read.parquet(path), transport, f"{tmp_dir}/landed", max_attempts=2, delay=0.0)
    rows = {r["symbol"]: r for r in landed.collect()}
    assert len(rows) == len(symbols)
    assert rows["B"]["attempts"] == 2 and rows["B"]["succeeded"] and "Time Series" in rows["B"]["body"]
    assert rows["C"]["attempts"] == 2 and not rows["C"]["succeeded"] and "Note" in rows["C"]["body"]
    assert len(glob.glob(f"{calls}-*")) > 1
    # The landing time is kept, so it is the same at every read.
    times = [sorted(r["received_at"] for r in acquire.landed_as_payloads(landed).collect()) for _ in range(2)]
    assert times[0] == times[1]
