"""Mixing against a direct computation of the targets."""

import random
import re

from codetally.llm import mixing as M
from codetally.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes):
    """Targets by handing out what full sources leave over, step by step."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in sizes if target[s] < 2 * sizes[s]]
        if not open_:
            break
        share = left / sum(weight[s] for s in open_)
        for s in open_:
            step = min(2 * sizes[s] - target[s], share * weight[s])
            target[s] += step
            left -= step
    return target


def check(rows, docs):
    sizes, largest, taken = {}, {}, {}
    for _, text, source in docs:
        n = len(WORD.findall(text or ""))
        sizes[source] = sizes.get(source, 0) + n
        largest[source] = max(largest.get(source, 0), n)
    targets = expected_targets(sizes)
    assert len(rows) == len(docs)
    text_of = {d[0]: d[1] for d in docs}
    for r in rows:
        assert r.size == len(WORD.findall(text_of[r.doc_id] or ""))
        assert r.source_size == sizes[r.source]
        assert abs(r.target - targets[r.source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= largest[s] + 1


def test_documents_meet_targets(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", "source").collect()]
    rows = M.mixed_documents(spark, folder).collect()
    check(rows, docs)
    assert sorted(rows) == sorted(M.mixed_documents(spark, folder).collect())


def test_odd_sources(spark, tmp_path):
    r = random.Random(2)
    sources = ["big"] * 300 + [None] * 20 + ["", "Z", "a", "é", "\U0001F600", "￮"] + ["empty"] * 3
    docs = [(i, "w " * r.randint(0, 90), s) for i, s in enumerate(sources)]
    docs = [(i, None if s == "empty" else t, s) for i, t, s in docs]
    schema = "doc_id BIGINT, text STRING, source STRING"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    check(M.mixed_documents(spark, str(tmp_path)).collect(), docs)


def test_rows_without_ids_follow_the_weights(spark):
    """All of one source's rows lack a doc_id, those of another share one."""
    rows = [(None, f"a{i} " * 5, "a") for i in range(100)] + [(7, f"b{i} " * 5, "b") for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING").selectExpr("*", "1 AS key", "2 AS copies")
    out = M.mix_documents(df, new_work_dir(spark, "t")).groupBy("source").count().collect()
    assert out and {r["source"]: r["count"] for r in out} == {"a": 200, "b": 100}


def test_mix_repeats_rows(spark):
    docs = [(i, "w " * (i % 7), "big" if i % 3 else None, i) for i in range(60)] + [(None, "x", "big", 1)]
    df = spark.createDataFrame(docs, "doc_id BIGINT, text STRING, source STRING, size INT")
    work = new_work_dir(spark, "t")
    taken = {r.doc_id: r.copies for r in M._mixed(df, f"{work}/a").collect()}
    out = M.mix_documents(df, f"{work}/b")
    assert out.columns == df.columns
    got = {}
    for row in out.collect():
        got[row.doc_id] = got.get(row.doc_id, 0) + 1
    assert got == {i: n for i, n in taken.items() if n}
    assert M.mix_documents(df.where("false"), f"{work}/c").count() == 0
