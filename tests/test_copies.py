"""Re-landed copies are dropped before the parse."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from codetally.operators import facts as X
from codetally.operators import file_metrics as M
from codetally.operators import files as P
from codetally.plans import batch
from codetally.sources.tables import read_table

WHEN = dt.datetime(2026, 3, 2)
SCHEMA = ("file_id BIGINT, attempt_id BIGINT, repository_url STRING, path STRING, "
          "entry_type STRING, content BINARY, fetch_error STRING, fetched_at TIMESTAMP")


def _rows(copies_of_first_half: int):
    rows = []
    for i in range(60):
        content = f"import m{i % 7}\nfor a in b:\n    x = {i}\n".encode()
        row = (i, 1, f"https://git.example.org/r/{i % 5}", f"f{i}.py", "file", content, None, WHEN)
        rows.append(row)
        if i < 30:
            rows.extend([row] * copies_of_first_half)
    return rows


def _stats(spark, files):
    std = spark.createDataFrame([("2.7", "os")], "python_version STRING, module STRING")
    stats = M.file_stats(X.parse_coded(P.cleaned_files(files)), std)
    return sorted(map(tuple, stats.collect()))


def test_copies_are_dropped_before_the_parse(spark):
    many = spark.createDataFrame(_rows(2), SCHEMA)   # 60 of 120 rows are copies
    few = spark.createDataFrame(_rows(0), SCHEMA)
    parsed_texts = spark.sparkContext.accumulator(0)

    @F.udf("BINARY")
    def counted(content):
        parsed_texts.add(1)
        return content

    files = P.python_files(many).withColumn("content", counted("content"))
    assert files.agg(F.count("content")).first()[0] == parsed_texts.value == 60
    assert _stats(spark, P.python_files(many)) == _stats(spark, P.python_files(few))


@pytest.mark.parametrize("name", [
    "file_text_read", "print_rewrite", "blank_line_removal", "empty_file_filter", "line_normalize",
    "comment_line_filter", "syntax_nodes", "reached_nodes",
])
def test_building_a_job_reads_no_contents(spark, data_dir, name, monkeypatch):
    """All that building may run is the count of repeated ids, which reads no contents."""
    folder = os.path.join(data_dir, "sf0.001")
    counted = []
    monkeypatch.setattr(P, "bounded_broadcast", lambda df: counted.append(df) or F.broadcast(df))

    def jobs_started(group, build):
        spark.sparkContext.setJobGroup(group, group)
        build()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    opened = jobs_started(f"open {name}", lambda: read_table(spark, folder, "source_files"))
    assert jobs_started(f"build {name}", lambda: getattr(batch, name)(spark, folder)) == opened
    schemas = re.findall(r"ReadSchema: (\S+)", counted[0]._jdf.queryExecution().executedPlan().toString())
    assert len(counted) == 1 and schemas and not any("content" in x for x in schemas)


def test_copies_never_meet_in_a_shuffle(spark, tmp_path):
    spark.createDataFrame(_rows(2), SCHEMA).repartition(3).write.parquet(f"{tmp_path}/landed")
    files = P.file_text_read(P.python_files(spark.read.parquet(f"{tmp_path}/landed")))
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if re.search("(Exchange hash|Exchange Round|Sort ).*content", line)]
    assert sorted(r.file_id for r in files.collect()) == list(range(60))
