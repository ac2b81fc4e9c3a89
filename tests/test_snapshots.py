"""Cumulative result snapshots from a stream of result messages."""

import datetime as dt
import json
import math

from codetally.streaming import snapshots

WHEN = dt.datetime(2026, 3, 2)


def _body(i):
    return json.dumps({
        "repository_url": f"https://git.example.org/r/{i}", "number of lines": i,
        "libraries": ["b", "a"], "nesting factor": 0, "code duplication": 0.5,
        "average parameters": 1.0, "average variables": 2,
    })


def test_snapshots_number_in_delivery_order_and_rerun_changes_nothing(spark, tmp_path):
    messages = str(tmp_path / "messages")
    tags = list(range(1, 23))
    invalid = {5, 7, 8, 9, 17}  # truncated bodies, made up for the test; chunk 3 has no other
    # Three single files written one after another, so the stream (one file
    # per micro-batch, in modification-time order) takes them in order.
    for part in (tags[:8], tags[8:15], tags[15:]):
        rows = [(t, _body(t)[:20] if t in invalid else _body(t), WHEN, "w1", False) for t in part]
        df = spark.createDataFrame(rows, snapshots.MESSAGE_SCHEMA).coalesce(1)
        df.write.mode("append").parquet(messages)
    out = str(tmp_path / "out")
    n = 3
    got = snapshots.results_snapshots(spark, messages, out, n)
    rows = sorted((r.seq, r.chunk, r.delivery_tag) for r in got.collect())
    assert rows == [(t, math.ceil(t / n), t) for t in tags if t not in invalid]
    last_chunk = math.ceil(len(tags) / n)
    for k in (1, 4, last_chunk):
        snap = snapshots.read_snapshot(spark, out, k)
        assert [r.seq for r in snap.collect()] == [t for t in tags if t not in invalid and math.ceil(t / n) <= k]
    again = snapshots.results_snapshots(spark, messages, out, n)
    assert sorted((r.seq, r.chunk, r.delivery_tag) for r in again.collect()) == rows


def test_late_messages_move_later_ones_up(spark, tmp_path):
    messages, out = str(tmp_path / "messages"), str(tmp_path / "out")
    invalid = {11, 21, 22}  # truncated bodies, made up for the test
    n, arrived = 2, []
    for part in ([10, 13, 11], [20, 21], [22, 12], [1, 2], [30]):
        rows = [(t, _body(t)[:20] if t in invalid else _body(t), WHEN, "w1", False) for t in part]
        spark.createDataFrame(rows, snapshots.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(messages)
        got = snapshots.results_snapshots(spark, messages, out, n)
        arrived = sorted(arrived + part)
        expected = [(i, math.ceil(i / n), t) for i, t in enumerate(arrived, 1) if t not in invalid]
        assert sorted((r.seq, r.chunk, r.delivery_tag) for r in got.collect()) == expected
        snap = snapshots.read_snapshot(spark, out, 1).collect()
        assert [(r.seq, r.delivery_tag) for r in snap] == [(s, t) for s, c, t in expected if c == 1]
    assert {r.delivery_tag for r in spark.read.parquet(f"{out}/quarantine").collect()} == invalid


def test_finished_chunks_are_left_alone(spark, tmp_path):
    messages, out = str(tmp_path / "messages"), str(tmp_path / "out")
    files = []
    for part in ([1, 2, 3], [4, 5, 6]):
        rows = [(t, _body(t), WHEN, "w1", False) for t in part]
        spark.createDataFrame(rows, snapshots.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(messages)
        snapshots.results_snapshots(spark, messages, out, 2)
        files.append({p.parent.name: p.name for p in (tmp_path / "out" / "chunks").glob("chunk=*/part-*")})
    assert files[0]["chunk=1"] == files[1]["chunk=1"]
    assert files[0]["chunk=2"] != files[1]["chunk=2"]
