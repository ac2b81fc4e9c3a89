"""Clustered landing and the per-micro-batch repository lookup."""

import datetime as dt
import glob

import pyarrow.parquet as pq

from codetally.sources import tables
from codetally.streaming import analyze

WHEN = dt.datetime(2026, 3, 2)
SCHEMA = ("file_id BIGINT, attempt_id BIGINT, repository_url STRING, path STRING, "
          "entry_type STRING, content BINARY, fetch_error STRING, fetched_at TIMESTAMP")


def _rows():
    rows = []
    # One hot repository with most rows, a few small ones, a failed fetch
    # and a re-landed copy.
    for i in range(400):
        rows.append((i, 1, "https://git.example.org/hot/mono", f"m{i}.py", "file", b"x = 1\n", None, WHEN))
    for r in range(20):
        for j in range(3):
            fid = 1000 + r * 10 + j
            rows.append((fid, 2, f"https://git.example.org/small/r{r:02d}", f"f{j}.py", "file",
                         b"y = 2\n", None, WHEN))
    rows.append((5000, 3, "https://git.example.org/gone/x", None, None, None, "fatal: not found", WHEN))
    rows.append(rows[0])
    return rows


def test_landing_keeps_rows_and_splits_hot_repository(spark, tmp_path):
    src = spark.createDataFrame(_rows(), SCHEMA)
    landed = tables.write_landing(src, str(tmp_path / "landed"), n_files=8)
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, src.collect()))
    files = glob.glob(str(tmp_path / "landed" / "*.parquet"))
    holding_hot = 0
    ranges = []
    for f in files:
        urls = pq.read_table(f, columns=["repository_url"]).column(0).to_pylist()
        holding_hot += "https://git.example.org/hot/mono" in urls
        assert urls == sorted(urls)
        ranges.append((min(urls), max(urls)))
    assert holding_hot >= 4
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_lookup_filter_and_semi_join_agree(spark, tmp_path, monkeypatch):
    src = spark.createDataFrame(_rows(), SCHEMA)
    landed = tables.write_landing(src, str(tmp_path / "landed"), n_files=4)
    names = ["https://git.example.org/small/r03", "https://git.example.org/hot/mono",
             "https://git.example.org/gone/x", "https://git.example.org/never/landed"]
    wanted = spark.createDataFrame([(n,) for n in names], "repository_url STRING")
    expected = sorted(r for r in map(tuple, src.collect()) if r[2] in names)
    pushed = analyze.landed_rows_of(landed, wanted)
    assert "In(repository_url" in pushed._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, pushed.collect())) == expected
    monkeypatch.setattr(analyze, "PUSHED_LOOKUP_MAX", 2)
    joined = analyze.landed_rows_of(landed, wanted)
    assert sorted(map(tuple, joined.collect())) == expected
