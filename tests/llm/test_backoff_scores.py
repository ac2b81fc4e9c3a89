"""Backoff scores against counts kept in dictionaries."""

import math
from collections import Counter

import pytest

from codetally.llm.backoff_scores import backoff_scores
from codetally.session import new_work_dir

# Invented texts: shared and private n-grams, repeats, odd texts, and rows whose ids repeat or are missing.
DOCS = [
    (1, "the cat sat on the mat"), (2, "The cat sat on a mat the cat"), (3, "zig zag zig zag"), (4, "a cat"), (5, None), (6, " \n"),
    (7, "mat"), (8, "the the the the"), (9, "a cat"), (10, "on the mat the cat sat"), (4, "sat on the cat"), (None, "zig zag"),
    (None, "the cat sat"), (None, None), (9, "a cat"),
]


def expected(docs, order):
    """``n_words, score`` of each row."""
    words = [(t or "").lower().split() for _, t in docs]
    grams = [Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    everywhere, total = sum(grams, Counter()), sum(map(len, words))
    scores = []
    for w, own in zip(words, grams, strict=True):
        logs = []
        for i in range(len(w)):
            factor = 1.0
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(w[i - n + 1:i + 1])
                if everywhere[gram] > own[gram]:
                    before = everywhere[gram[:-1]] - own[gram[:-1]] if n > 1 else total
                    logs.append(math.log10(factor * (everywhere[gram] - own[gram]) / before))
                    break
                factor *= 0.4
            else:
                logs.append(math.log10(factor / total))
        scores.append((len(w), sum(logs) / len(w) if w else None))
    return scores


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2] or 0))


@pytest.mark.parametrize("order, block_bytes", [(3, 1 << 20), (3, 20), (2, 20), (1, 1 << 20), (5, 40)])
def test_scores(spark, order, block_bytes):
    """One block of texts, and several."""
    df = spark.createDataFrame([(*d, 3) for d in DOCS], "doc_id BIGINT, text STRING, block INT")
    got = backoff_scores(df, new_work_dir(spark, "t"), order, block_bytes=block_bytes).collect()
    want = [(i, *scored) for (i, _), scored in zip(DOCS, expected(DOCS, order), strict=True)]
    for (i, n, score), (j, m, right) in zip(ordered(got), ordered(want), strict=True):
        assert (i, n) == (j, m)
        assert score is None if right is None else abs(score - right) < 1e-9


def test_real_prose_scores_above_shuffled_pairs(spark):
    """Invented texts: only three words in a row tell the last two apart."""
    docs = [(1, "a b c d e f"), (2, "a b c d e f"), (3, "x b c y"), (4, "a b c d"), (5, "x b c d")]
    got = {r.doc_id: r.score for r in backoff_scores(
        spark.createDataFrame(docs, "doc_id BIGINT, text STRING"), new_work_dir(spark, "t")).collect()}
    assert got[4] > got[5]


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id STRING, text STRING")
    assert backoff_scores(df, new_work_dir(spark, "t")).count() == 0
