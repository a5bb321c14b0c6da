"""Streaming loads: restarts on a checkpoint and payload-dedupe expiry (made-up records)."""

import datetime as dt
import json
import os
import re
import tempfile
from shopsnap.streaming.payload_dedupe import KEPT, dedupe_payload_stream, kept_payloads

NOW = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
DAY_MS = 86_400_000
BASE_MS = 1_704_067_200_000  # 2024-01-01 00:00 UTC


def _object(root, snapshot, ms, records):
    folder = os.path.join(root, "carts", f"snapshot_date={snapshot}", f"ingestion_ts={ms}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"carts_{snapshot}_{ms}.json"), "w") as f:
        json.dump(records, f)


def test_payload_dedupe_forgets_after_the_retention(spark):
    # A comes back once it arrives more than 30 days after it was kept.
    arrivals = [("A", 0), ("A", 10), ("B", 40), ("A", 45), ("C", 50), ("A", 55)]
    kept = _dedupe(spark, arrivals)
    assert kept == [("A", 0), ("A", 45), ("B", 40), ("C", 50)]


def test_payload_dedupe_keeps_late_payloads(spark):
    # L was never seen and comes 40 days late; the late A is a repeat of day 0.
    assert _dedupe(spark, [("A", 0), ("B", 60), ("C", 61), ("L", 20), ("A", 21)]) == [
        ("A", 0), ("B", 60), ("C", 61), ("L", 20)]


def _dedupe(spark, arrivals):
    """Bodies and arrival days that remain when each arrival is a batch of its own."""
    src, out, ck = (tempfile.mkdtemp(prefix=p) for p in ("resp-", "out-", "ck-"))
    ddl = "domain STRING, snapshot_date DATE, ingestion_ts BIGINT, status INT, content_type STRING, body STRING"
    d = dt.date(2024, 1, 7)
    for i, (body, day) in enumerate(arrivals):
        rows = [("products", d, BASE_MS + day * DAY_MS, 200, "application/json", f'[{{"k": "{body}"}}]')]
        folder = os.path.join(src, f"batch={i:03d}")
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            # File arrival order is modification-time order: space the batches apart.
            os.utime(os.path.join(folder, name), (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    stream = (spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    dedupe_payload_stream(stream, out, ck).awaitTermination()
    return sorted((json.loads(r.body)[0]["k"], (r.ingestion_ts - BASE_MS) // DAY_MS) for r in spark.read.parquet(out).collect())


def test_payload_dedupe_reads_only_the_snapshots_of_a_batch(spark):
    out = tempfile.mkdtemp(prefix="kept-")
    rows = [("carts", dt.date(2024, 1, 7), 1, "a", "[]"), ("carts", dt.date(2024, 1, 14), 2, "b", "[]"), ("carts", None, 3, "c", "[]")]
    spark.createDataFrame(rows, KEPT).write.mode("append").partitionBy("snapshot_date").parquet(out)
    one = kept_payloads(spark, out, [dt.date(2024, 1, 14)])
    assert [r.body_sha256 for r in one.collect()] == ["b"]
    assert re.search(r"PartitionFilters: \[[^]]*snapshot_date", one._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert {r.body_sha256 for r in kept_payloads(spark, out, [None, dt.date(2024, 1, 7)]).collect()} == {"a", "c"}
    assert kept_payloads(spark, out).count() == 3
