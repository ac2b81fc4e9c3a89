"""Language-model scores of documents by stupid backoff, as joins.

The model is the corpus itself: how often each run of up to three words occurs.
A document is scored by the counts of all other documents, so it cannot vouch
for itself.

Almost every run of three words is rare, so one row per n-gram would be mostly
overhead.  Documents are dealt into blocks instead.  A block counts its n-grams
and sends them, packed, to count tables partitioned by n-gram hash; each table
sends the totals back, where they join the block's own n-grams and are summed
per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.llm import words as W
from codetally.llm.row_keys import keyed_rows
from codetally.session import new_work_dir
from codetally.sources.tables import read_table

# Words of the longest n-grams.
ORDER = 3
# What a score is multiplied by for each step back to a shorter n-gram.
BACKOFF = 0.4
# Text that is counted at once; there are as many count tables as blocks.
BLOCK_BYTES = 8 << 20

# N-grams of a count table are told apart by this many bytes of their hashes.  A
# table has a few million n-grams at most, however many tables there are.
KEY_BYTES = 5

COUNTS = "block BIGINT, part INT, keys BINARY, n BINARY"
TOTALS = "block BIGINT, part INT, n BINARY"


def _pack(values: np.ndarray, size: int) -> bytes:
    """The ``size`` lowest bytes of each value: all first bytes, then all second
    ones, and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1)[:, :size].T.tobytes()


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(size, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :size] = planes.T
    return values.view(np.int64).ravel()


def _key_bits(parts: int) -> int:
    return min(8 * KEY_BYTES, 64 - parts.bit_length())


def _ngrams(texts: pa.ChunkedArray, order: int, parts: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Keys of the n-grams that end at each word, one array for single words, one for
    pairs, and so on; and each word's text and place in it, which is ``order`` at most.  A key starts with the
    number of its count table.  Where a text has too few words before, it is 0."""
    keys, text, place, done = [[] for _ in range(order)], [], [], 0
    bits = _key_bits(parts)
    for part in (part for chunk in texts.chunks for part in W.slices(chunk)):
        word = W.words(part)
        alone = gram = W.span_hashes(part, word, lower=True)
        at = np.arange(len(alone)) - np.searchsorted(word.text, word.text)
        for before in range(order):
            if before:
                gram = W.mix(W.mix(np.roll(gram, 1) + np.uint64(1)) + alone)
            key = gram % np.uint64(parts) << np.uint64(bits) | gram >> np.uint64(64 - bits)
            keys[before].append(np.where(at >= before, key, np.uint64(0)))
        text.append((word.text + done).astype(np.int32))
        place.append(np.minimum(at, order).astype(np.int32))
        done += len(part)
    none = [np.zeros(0, np.int32)]
    return ([np.concatenate([np.zeros(0, np.uint64), *same]) for same in keys],
            np.concatenate(none + text), np.concatenate(none + place))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where a run of equal values starts."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def _count_block(block: pa.Table, order: int, parts: int) -> pa.Table:
    """How often each n-gram occurs in the block, one row for each count table."""
    keys, text, _ = _ngrams(block["text"], order, parts)
    keys = np.concatenate(keys)
    keys, n = np.unique(keys, return_counts=True)
    bits = _key_bits(parts)
    # The n-gram of no words occurs once per word.  It sorts last.
    keys, n = np.append(keys, np.uint64((parts << bits) - 1)), np.append(n, len(text)).astype(np.int32)
    bounds = np.arange(1, parts, dtype=np.uint64) << np.uint64(bits)
    edges = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
    used = np.flatnonzero(np.diff(edges))
    ranges = [slice(edges[i], edges[i + 1]) for i in used]
    keys &= np.uint64((1 << bits) - 1)
    return pa.table({
        "block": pa.array([block["block"][0].as_py()] * len(used), pa.int64()), "part": pa.array(used, pa.int32()),
        "keys": pa.array([_pack(keys[r], KEY_BYTES) for r in ranges], pa.binary()),
        "n": pa.array([_pack(n[r], 4) for r in ranges], pa.binary()),
    })


def _total_part(part: pa.Table) -> pa.Table:
    """The same rows, with the counts of all blocks in place of each one's."""
    keys = [_unpack(k, KEY_BYTES) for k in part["keys"].to_pylist()]
    n = np.concatenate([_unpack(k, 4) for k in part["n"].to_pylist()])
    _, number = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(number, weights=n).astype(np.int64)[number]
    ends = np.cumsum([len(k) for k in keys])
    packed = [_pack(t, 8) for t in np.split(totals, ends[:-1])]
    return part.select(["block", "part"]).append_column("n", pa.array(packed, pa.binary()))


def _score_block(block: pa.Table, totals: pa.Table, order: int, parts: int, backoff: float) -> pa.Table:
    keys, text, place = _ngrams(block["text"], order, parts)
    counted = np.concatenate(keys)
    counted.sort()
    counted = counted[_starts(counted)]
    everywhere = np.concatenate([_unpack(n, 8) for n in totals.sort_by("part")["n"].to_pylist()])
    n_words = max(everywhere[-1], 1)
    longest = np.minimum(place + 1, order)
    score = backoff ** longest / n_words
    others = None
    # One length at a time, to hold little at once; longer n-grams replace shorter ones.
    for before in range(order):
        by_key = np.argsort(keys[before], kind="stable")
        same = keys[before][by_key]
        keys[before] = None
        # Equal n-grams now stand together, and among them those of each text.
        new_key = _starts(same)
        total = everywhere[np.searchsorted(counted, same[new_key])]
        own = np.diff(np.append(np.flatnonzero(new_key | _starts(text[by_key])), len(same)))
        count = np.empty(len(same), np.int64)
        count[by_key] = total[np.cumsum(new_key) - 1] - np.repeat(own, own)
        context = np.maximum(np.roll(others, 1), 1) if before else n_words
        score = np.where((place >= before) & (count > 0), backoff ** (longest - 1.0 - before) * count / context, score)
        others = count
    n = np.bincount(text, minlength=len(block))
    total = np.bincount(text, weights=np.log10(score), minlength=len(block))
    return pa.table({
        "doc_id": block["doc_id"], "n_words": pa.array(n, pa.int64()),
        "score": pa.array(total / np.maximum(n, 1), pa.float64(), mask=n == 0),
    })


def backoff_scores(
    docs: DataFrame, work_dir: str, order: int = ORDER, backoff: float = BACKOFF, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``doc_id, n_words, score`` for each row: the mean logarithm (base 10) of each
    word's score after the ``order - 1`` words before it, by the counts of all
    other rows.

    An n-gram that no other row has falls back to the one without its first word,
    and a word that none has to a single count.  The first words of a text have
    only shorter n-grams.  Texts without words have a null score.  Each row is a
    document of its own, also where doc_ids repeat or are missing.

    ``docs`` is a table as read from Parquet files, or rows without any file,
    which are written to ``work_dir`` first."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    # A block follows from a row's place in its file, so a task that is run again
    # finds the same n-grams in it, and no doc_id or text can crowd one.
    texts = keyed_rows(docs.select("doc_id", "text"), work_dir).select(
        "row.*", F.pmod(F.xxhash64("key"), F.lit(n_blocks)).alias("block"))

    def count(block: pa.Table) -> pa.Table:
        return _count_block(block, order, n_blocks)

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(block, totals, order, n_blocks, backoff)

    totals = texts.groupBy("block").applyInArrow(count, COUNTS).groupBy("part").applyInArrow(_total_part, TOTALS)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, f"doc_id {doc_id}, n_words BIGINT, score DOUBLE")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document is predicted by all others."""
    return backoff_scores(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "document_scores"))
