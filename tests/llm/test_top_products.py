"""Top inner products against all products."""

import math
import random

import numpy as np

from codetally.llm import top_products as T
from codetally.session import new_work_dir


def expected(rows, k=5):
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            vectors[i] = [math.floor(256 * float(x)) for x in v]
    out = []
    for q in vectors:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i)
                            for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_odd_vectors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "BUCKET", 40)
    monkeypatch.setattr(T, "QUERIES", 3)
    r = random.Random(4)
    rows = [(i, [r.gauss(0, 1) * (1 + i % 5) for _ in range(6)]) for i in range(500)]
    rows += [(i, rows[i % 3][1]) for i in range(500, 560)]  # repeated vectors tie
    rows += [(600, [0.0] * 6), (601, None), (602, [None] + [1.0] * 5), (650, [math.nan] * 6),
             (700, [math.inf] + [0.0] * 5), (750, [1.0, 2.0]), (751, [3.0, 1.0]), (800, []), (None, [1.0] * 6)]
    rows += [rows[50], rows[50], rows[77]]  # repeated rows
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    as_float = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, T.nearest_embeddings(spark, str(tmp_path)).collect())) == expected(as_float)
    none = spark.createDataFrame([], "id BIGINT, vector ARRAY<BIGINT>")
    assert T.top_products(none, none, new_work_dir(spark, "t")).count() == 0


def test_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, T.nearest_embeddings(spark, folder).collect())) == expected(rows)
