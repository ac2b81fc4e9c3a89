"""Quality rules against a direct count on small texts."""

import re

import pytest

from codetally.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: repeats, symbols, odd white space, other scripts and edge cases.
PASSAGE = "one two three four five six seven eight nine ten"
TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    PASSAGE + " middle " + PASSAGE,
    "a " * 50,
    "a b " * 40 + "c",
    "\n".join([PASSAGE] * 3 + ["", "", "x", "x", "x\r"]),
    " ".join(f"w{i}" for i in range(300)),
    " ".join(f"w{i}" for i in range(250)) + " cut " + " ".join(f"w{i}" for i in range(250)) + " "
    + " ".join(f"u{i}" for i in range(1500)),
    "é ß 你好 #*$%&|<> \U0001F600 " + PASSAGE.upper(),
    "nul\x00 byte " + PASSAGE + " " + PASSAGE,
    " ".join(str(i % 7) + str(i % 11) for i in range(400)),
]


def expected(text):
    text = text or ""
    w = WORD.findall(text)
    windows = {}
    for i in range(len(w) - 7):
        windows.setdefault(tuple(w[i:i + 8]), []).append(i)
    repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    longest = 0
    for at in windows.values():
        for x in at:
            for y in at:
                if x < y:
                    k = 0
                    while y + k < len(w) and w[x + k] == w[y + k]:
                        k += 1
                    longest = max(longest, k)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    failed = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated),
            longest, failed, not failed and longest <= 200)


def test_measures_match_direct_count(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id BIGINT, text STRING")
    got = df.select("doc_id", repetition.quality_rules("text").alias("r")).select("doc_id", "r.*")
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_documents_match_direct_count(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r[0]: tuple(r[1:]) for r in repetition.text_quality(spark, folder).collect()}
    assert got == {i: expected(t) for i, t in texts.items()}


@pytest.mark.parametrize("rows", [[], [(None, None, "x", None, None, 1)], [(1, "a " * 9, None, "s", 1, 2)] * 2])
def test_keep_good_texts_keeps_columns(spark, rows):
    df = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, n_words INT")
    out = repetition.keep_good_texts(df)
    assert out.columns == df.columns
    assert out.count() == 0
