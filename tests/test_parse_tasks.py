"""Parsing is dealt out by the splits of the scan, holds few trees at once and leaves no names behind."""

import os
import sys

import pyarrow as pa
import pytest

from codetally.operators import facts
from codetally.operators import files as P

SCHEMA = "file_id BIGINT, repository_url STRING, path STRING, entry_type STRING, content BINARY"


def test_tasks_grow_with_the_splits(spark, tmp_path):
    rows = [(i, "r", f"f{i}.py", "file", b"x = 1\n" * 500) for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "t"))
    files = P.files_to_parse(landed := spark.read.parquet(str(tmp_path / "t")), tasks_a_split=50)
    assert files.rdd.getNumPartitions() == 50 * landed.rdd.getNumPartitions()
    assert sorted(r.file_id for r in files.select("file_id").collect()) == list(range(200))


def test_tasks_grow_with_the_size_of_the_splits(spark, tmp_path):
    landed = spark.range(48_000).selectExpr(
        "id AS file_id", "'r' AS repository_url", "concat('f', id, '.py') AS path", "'file' AS entry_type",
        "unhex(repeat(sha2(string(id), 512), 16)) AS content")
    landed.coalesce(1).write.option("compression", "none").parquet(str(tmp_path / "t"))  # 49 MB
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    files = P.files_to_parse(spark.read.parquet(str(tmp_path / "t")), tasks_a_split=1)
    assert 48 <= files.rdd.getNumPartitions() <= 52
    assert files.count() == 48_000 and spark.conf.get("spark.sql.files.maxPartitionBytes") == before


@pytest.mark.parametrize("udf", [facts.coded_facts_udf, facts.syntax_nodes_udf, facts.function_shapes_udf])
def test_a_batch_is_parsed_in_slices(udf):
    text = "def f(a):\n    return a\n" * (facts.SLICE_BYTES // 23 + 1)
    texts = pa.array([text, None, text, "x = (", "", text, "y = 1"])
    parts = list(udf.func(iter([texts, texts[:0], texts[-1:]])))
    assert [len(p) for p in parts] == [1, 2, 3, 1, 1]


def test_documented_facts_are_parsed_in_slices():
    text = "x = 1\n" * (facts.SLICE_BYTES // 6 + 1)
    plain, rewritten = pa.array([None, "print 1", None]), pa.array([text, "print(1)", text])
    parts = list(facts.documented_facts_udf.func(iter([(plain, rewritten)])))
    assert [p.to_pylist()[-1]["variant"] for p in parts] == ["plain", "plain"]
    assert parts[1].to_pylist()[0]["variant"] == "rewritten"


@pytest.mark.parametrize("udf", [facts.coded_facts_udf, facts.syntax_nodes_udf, facts.function_shapes_udf])
def test_a_worker_keeps_no_parsed_names(udf):
    texts = pa.array([f"{udf.func.__name__}_{i} = 1" for i in range(5000)])
    before = sys.getunicodeinternedsize()
    assert sum(len(part) for part in udf.func(iter([texts]))) == 5000
    assert sys.getunicodeinternedsize() - before < 1000


def test_a_parsing_process_that_dies_fails_the_task():
    with pytest.raises(RuntimeError, match="exit code 3"):
        list(facts._parse_apart(lambda rows: os._exit(3) if rows == [("b",)] else pa.array(["a"]),
                                [(pa.array(["a"]),), (pa.array(["b"]),)], pa.string()))
