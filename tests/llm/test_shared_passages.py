"""Shared passages: planted ones are found, and nothing else."""

import random

import numpy as np
import pyarrow as pa

from codetally.llm import shared_passages as P
from codetally.llm import words as W
from codetally.session import new_work_dir


def random_words(r, n):
    return " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyzéß你", k=r.randint(2, 9))) for _ in range(n))


def test_gear_hash_is_the_rolling_one():
    data = np.frombuffer(random_words(random.Random(1), 50).encode(), np.uint8)
    rolling, expected = 0, []
    for b in data.tolist():
        rolling = (rolling * 2 + int(P._GEAR[b])) % (1 << 32)
        expected.append(rolling)
    assert P.gear_hashes(data).tolist() == expected


def test_borders_are_the_lowest_hashes():
    data = np.frombuffer(random_words(random.Random(2), 400).encode(), np.uint8)
    hashes = P.gear_hashes(data).tolist()
    for radius in (1, 5, 24):
        lowest = [i + 1 for i, h in enumerate(hashes)
                  if h < min(hashes[max(0, i - radius):i] + hashes[i + 1:i + 1 + radius])]
        texts = W.Texts(data, np.array([0, len(data)]))
        assert P.borders(texts, radius).tolist() == sorted({0, len(data), *lowest})


def test_equal_texts_are_cut_alike_beside_any_neighbours():
    r = random.Random(4)
    for size in range(120, 251, 5):
        text = random_words(r, 60).encode()[:size].decode("utf-8", "ignore")
        alone = P._chunks(next(W.slices(pa.array([text]))), P.RADIUS).to_pylist()[0]
        beside = [random_words(r, 20), text, "", text, random_words(r, 3), text]
        cut = P._chunks(next(W.slices(pa.array(beside))), P.RADIUS).to_pylist()
        assert cut[1] == cut[3] == cut[5] == alone


def test_short_copies_are_found(spark):
    """Invented texts of 120 to 250 bytes, each twice, among others."""
    r = random.Random(5)
    copied = [random_words(r, 60)[:n] for n in range(120, 210, 3)]
    docs = []
    for text in copied * 2:
        docs += [(len(docs), text), (len(docs) + 1, random_words(r, r.randint(1, 40)))]
    df = spark.createDataFrame(docs, "doc_id BIGINT, text STRING").repartition(3)
    found = {(x.doc_id, x.start, x.end, x.first_doc_id) for x in P.shared_passages(df, new_work_dir(spark, "t")).collect()}
    n = 2 * len(copied)
    assert found == {(n + 2 * i, 0, len(t.encode()), 2 * i) for i, t in enumerate(copied)}


def test_passages_are_whole_words_up_to_where_texts_differ():
    assert P.equal_bytes(b" end of it. New", b" end of it. Now", True) == len(b" end of it. ")
    assert P.equal_bytes(b"a look at", b"the book at", False) == len(b" at")
    assert P.equal_bytes("好你".encode(), "好他".encode(), True) == 3
    assert P.equal_bytes(b"same", b"same and more", True) == P.equal_bytes(b"same", b"all same", False) == 4
    assert P.equal_bytes(b"", b"x", True) == P.equal_bytes(b"x", b"y", False) == 0


def test_passages_are_reported_to_their_last_word(spark):
    """Invented documents that share passages of 51 to 60 short words in pairs."""
    r = random.Random(6)
    docs, planted = [], {}
    for i in range(0, 200, 2):
        passage = " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 5))) for _ in range(r.randint(51, 60)))
        for doc_id in (i, i + 1):
            before = random_words(r, r.randint(5, 40))
            docs.append((doc_id, f"{before}. {passage} {random_words(r, r.randint(5, 40))}"))
            planted[doc_id] = (len(before.encode()) + 2, len(before.encode()) + 2 + len(passage))
    df = spark.createDataFrame(docs, "doc_id BIGINT, text STRING")
    found = {x.doc_id: x for x in P.shared_passages(df, new_work_dir(spark, "t")).collect()}
    assert set(found) == set(range(1, 200, 2))
    for doc_id, x in found.items():
        start, end = planted[doc_id]
        assert x.first_doc_id == doc_id - 1
        assert start - 8 <= x.start <= start and end <= x.end <= end + 8


def test_planted_passages(spark):
    """Invented documents; every third one holds a passage of 55 words."""
    r = random.Random(3)
    passage = random_words(r, 55)
    docs = []
    for i in range(90):
        before, after = random_words(r, r.randint(0, 60)), random_words(r, r.randint(0, 60))
        docs.append((i, f"{before} {passage} {after}" if i % 3 == 0 else f"{before} {after}"))
    docs += [(200, None), (201, ""), (202, "short"), (203, "short"), (None, passage), (204, "a" * 5000), (205, random_words(r, 20_000))]
    df = spark.createDataFrame(docs, "doc_id BIGINT, text STRING")
    work = new_work_dir(spark, "t")
    found = P.shared_passages(df, work).collect()
    planted = {i for i, _ in docs[:90] if i % 3 == 0}
    assert {x.doc_id for x in found} == planted - {0}
    assert {x.first_doc_id for x in found} <= planted
    texts = {i: (t or "").encode() for i, t in docs}
    for x in found:
        assert texts[x.doc_id][x.start:x.end] in f" {passage} ".encode()
    clean = {x.doc_id: x.text for x in P.drop_shared_passages(df, f"{work}/again").collect()}
    assert len(clean) == len(docs)
    for i, t in docs:
        if i in planted - {0}:
            assert len(clean[i]) < len(t) - len(passage) / 2
        else:
            assert clean[i] == t
    assert P.shared_passages(df.where("false"), f"{work}/none").count() == 0
