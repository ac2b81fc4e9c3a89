"""The incremental report equals a full one after every kind of change."""

import datetime as dt

from codetally.operators import facts as X
from codetally.operators import file_metrics as M
from codetally.operators import files as P
from codetally.operators import repo_metrics as R
from codetally.plans import incremental

SCHEMA = ("file_id BIGINT, attempt_id BIGINT, repository_url STRING, path STRING, "
          "entry_type STRING, content BINARY, fetch_error STRING, fetched_at TIMESTAMP")


def _file(i, repo, day):
    content = f"import m{i}\nfor a in b:\n    x = {i}\n".encode()
    return (i, 1, repo, f"f{i}.py", "file", content, None, dt.datetime(2026, 3, day))


def test_growing_list_and_late_landings(spark, tmp_path):
    state = str(tmp_path / "state")
    std = spark.createDataFrame([("2.7", "os")], "python_version STRING, module STRING")

    def run(urls, rows):
        """Updates the table, checks it, and returns the recomputed repositories."""
        listed = spark.createDataFrame(list(enumerate(urls)), "line_id BIGINT, value STRING")
        landed = spark.createDataFrame(rows, SCHEMA)
        before = incremental._versions(spark, f"{state}/stats")
        got = incremental.update_report(spark, listed, landed, std, state)
        stats = M.file_stats(X.parse_coded(P.cleaned_files(P.python_files(landed))), std)
        full = R.repo_report(listed, stats).drop("line_id").distinct()
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
        new = [v for v in incremental._versions(spark, f"{state}/stats") if v not in before]
        return {r.repository_url for v in new for r in spark.read.parquet(f"{state}/stats/v={v}").collect()}

    rows = [_file(1, "a", 5), _file(2, "a", 5), _file(3, "b", 6)]
    assert run(["a", " a", ""], rows) == {"a", "b"}
    # A URL that is listed only after its repository landed, and one that never did.
    assert run(["a", "b", "none"], rows) == set()
    # A repository that arrives late, with an older time, and a repeated row.
    rows += [_file(4, "c", 1), rows[0]]
    assert run(["a", "b", "c"], rows) == {"c"}
    assert run(["a", "b", "c"], rows) == set()
    reports = incremental._versions(spark, f"{state}/report")
    assert run(["c", "a", "b"], rows) == set()
    assert incremental._versions(spark, f"{state}/report") == reports
    # New files of a known repository; another one is gone.
    assert run(["a", "b"], [r for r in rows if r[2] != "c"] + [_file(5, "b", 7)]) == {"b"}
