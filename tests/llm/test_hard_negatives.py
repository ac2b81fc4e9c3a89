"""Hard negatives against all inner products."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from codetally.llm import hard_negatives as H
from codetally.session import new_work_dir


def expected(rows):
    kept = {}
    for i, label, v in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = ((label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * float(x)) for x in v])
            kept[i] = min(row, kept.get(i, row))
    out = []
    for a, (label, v) in kept.items():
        if a % 50:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other == label)
                        for i, (other, w) in kept.items() if i != a and len(w) == len(v))
        for s, i, _ in [x for x in scores if x[2]][:5]:
            fitting = [(n, t) for t, n, same in scores if not same and 50 * -s <= 100 * -t <= 95 * -s]
            out += [(a, i, r + 1, n, -s, -t) for r, (n, t) in enumerate(fitting[:3])]
    return sorted(out)


def run(spark, rows, path):
    spark.createDataFrame(rows, "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>").selectExpr("*", "1 AS id", "2 AS rank").write.parquet(
        f"{path}/embeddings.parquet")
    return sorted(map(tuple, H.embedding_negatives(spark, str(path)).collect()))


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_odd_vectors(spark, tmp_path, monkeypatch, spread):
    monkeypatch.setattr(H, "BLOCK", 20)
    monkeypatch.setattr(H, "ANCHORS", 3)
    monkeypatch.setattr(H, "BLOCKS_A_GROUP", 2)
    r = random.Random(4)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, i % 3, [float(np.float32(c + r.gauss(0, spread))) for c in centres[i % 4]]) for i in range(400)]
    rows += [(i, i % 4, rows[i % 9][2]) for i in range(400, 460)]  # repeated vectors tie
    rows += [(50, 1, rows[50][2]), (50, 2, rows[51][2]), (77, 1, rows[77][2]), (77, 1, rows[77][2])]
    rows += [(600, 1, [0.0] * 6), (601, 1, None), (602, 2, [None] + [1.0] * 5), (650, 2, [math.nan] * 6),
             (700, 1, [math.inf] + [0.0] * 5), (750, 1, [1.0, 2.0]), (751, 1, [3.0, 1.0]), (752, 2, [2.0, 0.5]),
             (800, 1, []), (801, None, [1.0] * 6), (850, 9, [1.0] * 6)]
    assert run(spark, rows, tmp_path) == expected(rows)


def test_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    assert sorted(map(tuple, H.embedding_negatives(spark, folder).collect())) == expected(rows)


def test_no_rows(spark):
    rows = spark.createDataFrame([(None, 1, [1]), (50, None, [1]), (100, 1, None)], "id BIGINT, label INT, vector ARRAY<BIGINT>")
    for df in (rows, rows.limit(0)):
        assert H.hard_negatives(df, F.col("id") % 50 == 0, new_work_dir(spark, "t")).count() == 0


def test_limits_hold_every_product():
    r = np.random.default_rng(5)
    x = np.concatenate([r.integers(-99, 99, (80, 5)), np.eye(5, dtype=int) * 7, -np.eye(5, dtype=int), np.zeros((1, 5), int)])
    lengths = np.linalg.norm(x, axis=1)
    unit = x / np.maximum(lengths, 1e-300)[:, None]
    angles = np.arccos(np.clip(unit @ unit[[3, 4, 81, 86]].T, -1, 1))
    low, high = H.score_limits(angles, angles, lengths, lengths)
    assert (low <= x @ x.T).all() and (x @ x.T <= high).all()
    assert (high < lengths[:, None] * lengths * 0.999).any()  # they do rule out some
