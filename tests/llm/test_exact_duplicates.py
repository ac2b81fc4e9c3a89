"""Exact duplicates against a plain grouping of all texts, and filters against their input."""

import hashlib
import random
import re

import numpy as np
import pytest

from codetally.llm import exact_duplicates as D
from codetally.session import new_work_dir


def expected(rows):
    groups = {}
    for n, (doc_id, text) in enumerate(rows):
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(bare, []).append((-len(text or ""), doc_id is None, doc_id or 0, n))
    out = []
    for bare, members in groups.items():
        first = min(members)
        sha = hashlib.sha256(bare.encode()).hexdigest()
        for m in members:
            keep_id = None if first[1] else first[2]
            out.append((None if m[1] else m[2], keep_id, len(members), m == first, sha))
    return sorted(out, key=repr)


def found(df):
    return sorted(map(tuple, df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()), key=repr)


@pytest.mark.parametrize("bits", [3, 20, 63])
def test_filters_lose_nothing(bits):
    r = random.Random(bits)
    for n in (1, 2, 7, 300):
        values = np.array(sorted({r.getrandbits(bits) for _ in range(n)}), np.uint64)
        counts = np.array([r.choice([1, 1, 2, 1 << 40]) for _ in values])
        back, back_counts = D.unpack(D.pack(values, counts, bits), bits)
        assert back.tolist() == values.tolist() and back_counts.tolist() == counts.tolist()


def test_repeated_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(D, "FILTER_SIZE", 50)
    r = random.Random(1)
    values = [r.choice([r.getrandbits(64) - (1 << 63), r.randrange(-40, 40), 7]) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint BIGINT").repartition(5)
    assert {tuple(x) for x in D.repeated_fingerprints(df).collect()} == {
        (v, values.count(v)) for v in values if values.count(v) > 1}


def test_odd_rows(spark):
    rows = [(5, "a b c"), (3, "abc"), (9, "a  b c"), (4, "ab\tc\n"), (1, None), (2, ""), (7, " \r\n"), (None, "abc  "),
            (8, "x"), (8, "x"), (8, "y"), (6, "\x1fx"), (None, "z"), (None, "z"), (10, "é" * 5000), (11, "é " * 5000)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").selectExpr("*", "1 AS row", "2 AS digest", "3 AS length")
    got = D.exact_duplicates(df.repartition(3), new_work_dir(spark, "t"))
    assert found(got) == expected(rows)
    none = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    assert D.exact_duplicates(none, new_work_dir(spark, "t")).count() == 0


def test_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert found(D.document_copies(spark, folder)) == expected(rows)
