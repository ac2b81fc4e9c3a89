"""Near-duplicate groups against all pairs of full shingle sets."""

import random
import re

import pytest

from codetally.llm import near_duplicates as N
from codetally.operators.components import components
from codetally.llm.near_duplicates import drop_near_duplicates, near_duplicates
from codetally.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    text = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    w = WORD.findall(text)
    if not w:
        return frozenset()
    return frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1)))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def expected(docs, size):
    sets = {i: shingles(t, size) for i, t in docs}
    ids = sorted(i for i in sets if sets[i])
    linked = [(a, b) for a in ids for b in ids
              if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = smallest_reachable(sets, linked)
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def made_up_documents():
    """Invented texts: exact copies, chains of edits, a shared passage, odd texts."""
    r = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    base = r.choices(vocabulary, k=150)
    passage = r.choices(vocabulary, k=60)
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "One Two Three", "é É", "é É"]
    texts += [" ".join(base)] * 5
    for _ in range(60):  # near copies, more and less alike
        copy = list(base)
        for _ in range(r.randint(1, 6)):
            copy[r.randrange(len(copy))] = r.choice(vocabulary)
        texts.append(" ".join(copy))
    step = r.choices(vocabulary, k=100)
    for _ in range(15):  # a chain: each is near the one before it only
        step = step[4:] + r.choices(vocabulary, k=4)
        texts.append(" ".join(step))
    for _ in range(60):  # quote the same passage, else different
        texts.append(" ".join(passage + r.choices(vocabulary, k=r.randint(5, 40))))
    texts.append(" ".join(r.choices(vocabulary, k=20_000)))
    order = r.sample(range(1000), len(texts))
    return list(zip(order, texts, strict=True))


@pytest.mark.parametrize("size", [4, 5])
def test_groups_match_all_pairs(spark, size):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id BIGINT, text STRING, component STRING")
    got = near_duplicates(df, new_work_dir(spark, "t"), shingle_words=size).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(docs, size)


def test_documents_match_all_pairs(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    docs = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    got = near_duplicates(df, new_work_dir(spark, "t"), shingle_words=4).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(docs, 4)


def test_pages_of_one_template_meet_in_few_pairs(spark, monkeypatch):
    """Invented pages that share most words, but too few to be near duplicates."""
    r = random.Random(3)
    template = [f"t{i}" for i in range(340)]
    docs = [(i, " ".join(template + [f"w{r.random()}" for _ in range(60)])) for i in range(300)]
    docs += [(300 + i, docs[i][1] + " end") for i in range(20)]
    met = []

    def counted(mixed, min_percent, between=N._between_groups):
        pairs = between(mixed, min_percent)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(N, "_between_groups", counted)
    df = spark.createDataFrame(docs, "doc_id BIGINT, text STRING")
    got = near_duplicates(df, new_work_dir(spark, "t")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(docs, 5)
    assert met == [0]


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(3, text, "a"), (1, text, None), (2, text + " end", "a"), (None, "x y", "b"), (9, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, id STRING")
    out = drop_near_duplicates(docs, new_work_dir(spark, "t"))
    assert out.columns == docs.columns
    assert sorted(out.collect(), key=str) == sorted([docs.collect()[i] for i in (1, 3, 4)], key=str)
    assert drop_near_duplicates(docs.where("false"), new_work_dir(spark, "t")).count() == 0


def test_rows_are_dropped_one_by_one(spark):
    """Invented texts under repeated and missing doc_ids."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(5, a), (3, a + " end"), (5, b), (7, c), (7, c), (None, d), (None, d), (None, a), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    left = drop_near_duplicates(docs, new_work_dir(spark, "t")).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, [
        (3, a + " end"), (5, b), (7, c), (None, d), (None, ""), (None, None)]))


def test_components_of_chains_and_stars(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (50, 60)] * 2
    r.shuffle(links)
    links = [pair[::r.choice((1, -1))] for pair in links]
    got = components(spark.createDataFrame(links, "x BIGINT, y BIGINT"), new_work_dir(spark, "t"))
    root = smallest_reachable({n for pair in links for n in pair}, links)
    assert {row.node: row.component for row in got.collect()} == root
