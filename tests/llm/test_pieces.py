"""Piece encoding against the SentencePiece library, and exact round trips."""

import random

import pytest
import sentencepiece

from codetally.llm import pieces as P


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=P.default_model())


def odd_texts():
    """Made-up texts: white space, scripts, missing characters, long runs."""
    r = random.Random(3)
    yield from ["", " ", "  ", "a", " a  b ", "\n", "a\n\n b\t\tc\r\n", "\x00 nul \x00\x00", "naïve café 你好 \U0001F600!",
                "aaaaaaaaaaaaaaaaaaaaaaaaaa", " " * 50 + "x" + " " * 33, "ﷺ ́ é", "https://example.org/a?b=1&c=%20",
                "<s> </s> <unk> <0x0A>", "x" * 30_000]
    for _ in range(300):
        yield "".join(r.choices("abcdefgheioutrns ETAN.,'-\n0123", k=r.randint(1, 80)))


def test_same_pieces_as_the_library(library, spark):
    texts = list(odd_texts())
    df = spark.createDataFrame(list(enumerate(texts)) + [(-1, None)], "doc_id INT, text STRING")
    got = {r.doc_id: r for r in P.encode_documents(df).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode(text), repr(text[:80])
        assert got[i].n_pieces == len(got[i].ids)
        assert got[i].round_trip
    assert tuple(got[-1]) == (-1, None, None, None)
    assert P.encode_documents(df.where("false")).count() == 0


def test_documents(library, spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in P.document_pieces(spark, folder).collect():
        assert r.ids == library.encode(texts[r.doc_id])
        assert r.round_trip


def test_decoding(spark):
    texts = list(odd_texts())
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text STRING")
    ids = df.select("text", P.encoded("text", P.default_model())["ids"].alias("ids"))
    back = ids.select("text", P.decoded("ids", P.default_model()).alias("again"))
    assert all(r.text == r.again for r in back.collect())
