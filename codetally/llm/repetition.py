"""Quality rules for whole texts: repeated passages found by a suffix array.

The words of each text are sorted as suffixes; neighbours in that order share
their longest common prefix, and those prefixes are exactly the text's maximal
repeated passages.  A text is rejected when such passages cover too large a
share of its words, or when a single one is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.llm import words as W
from codetally.sources.tables import read_table

# A repeat counts from this many words on.
REPEAT_WORDS = 8
# Texts below this many words are rejected.
MIN_WORDS = 20
# Rejected above this share of repeated words, in percent.
MAX_REPEATED_PERCENT = 30
# Rejected above this length of a single repeated passage, in words.
MAX_REPEAT_LENGTH = 200

RULES = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, longest_repeat BIGINT, base_failed BOOLEAN, kept BOOLEAN"
)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def repeat_lengths(words: np.ndarray, text: np.ndarray, least: int = REPEAT_WORDS) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and
    occurs again in the same text (overlaps included); 0 below ``least``.

    ``words`` holds one hash per word and ``text`` the ascending number of the
    text it is in.  Suffixes are sorted by their first 1, 2, 4, ... words; only
    those still tied are sorted again."""
    n = len(words)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    end = np.searchsorted(text, text, "right")
    _, group, size = np.unique(words ^ W.mix(text.astype(np.uint64) + np.uint64(1)),
                               return_inverse=True, return_counts=True)
    rank = (np.cumsum(size) - size)[group]
    ranks, width = [rank], 1
    tied = np.flatnonzero(size[group] > 1)
    repeated = tied
    while len(tied):
        after = tied + width
        following = np.where(after < end[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + following
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        place = np.arange(len(tied))
        old = rank[tied]
        new_group = np.append(True, key[1:] != key[:-1])
        new_old = np.append(True, old[1:] != old[:-1])
        first = np.maximum.accumulate(np.where(new_group, place, 0))
        rank = rank.copy()
        rank[tied] = old + first - np.maximum.accumulate(np.where(new_old, place, 0))
        tied = tied[~(new_group & np.append(new_group[1:], True))]
        ranks.append(rank)
        width *= 2
        if width <= least:
            repeated = tied
    # Longest common prefixes of neighbours in suffix order, by halving steps.
    repeated = repeated[np.argsort(rank[repeated])]
    a, b = repeated[:-1], repeated[1:]
    common = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        same = (x < n) & (y < n)
        same &= ranks[k][np.minimum(x, n - 1)] == ranks[k][np.minimum(y, n - 1)]
        common[same] += 1 << k
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    longest[longest < least] = 0
    return longest


def covered(longest: np.ndarray) -> np.ndarray:
    """Which words lie in the union of the repeated passages."""
    at = np.flatnonzero(longest)
    change = np.bincount(at, minlength=len(longest) + 1)
    change -= np.bincount(at + longest[at], minlength=len(longest) + 1)
    return np.cumsum(change[:-1]) > 0


def _measure(texts: W.Texts, limits: tuple[int, int, int]) -> pa.StructArray:
    n = len(texts)
    word = W.words(texts)
    # Words are all bytes but white space, so sums over the text's bytes do.
    ahead = np.zeros(len(texts.data) + 1, np.int64)

    def per_text(flags: np.ndarray) -> np.ndarray:
        np.cumsum(flags, out=ahead[1:])
        return np.diff(ahead[texts.offsets])

    n_words = W.counts(word.text, n)
    chars = per_text(W.word_bytes(texts) & ((texts.data & 0xC0) != 0x80))
    symbols = per_text(_SYMBOL[texts.data])

    line = W.lines(texts)
    filled = np.searchsorted(word.starts, line.starts) < np.searchsorted(word.starts, line.ends)
    hashes = W.span_hashes(texts, line) ^ W.mix(line.text.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(hashes[filled], return_index=True)
    dup_lines = W.counts(line.text[filled], n) - W.counts(line.text[filled][first], n)

    longest = repeat_lengths(W.span_hashes(texts, word), word.text)
    repeated = W.counts(word.text[covered(longest)], n)
    top = np.zeros(n, np.int64)
    np.maximum.at(top, word.text[longest > 0], longest[longest > 0])

    min_words, max_percent, max_length = limits
    failed = (n_words < min_words) | (100 * repeated > max_percent * n_words)
    columns = [n_words, chars, symbols, dup_lines, repeated, top, failed, ~failed & (top <= max_length)]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=[
        "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "longest_repeat", "base_failed", "kept"])


def quality_rules(
    text: Column | str,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    max_repeat_length: int = MAX_REPEAT_LENGTH,
) -> Column:
    """Measures and verdict for each text, as one struct (see ``RULES``).

    A null or empty text has no words, so it fails the base rules.  Each text
    is judged on its own: copies get equal results."""
    limits = (min_words, max_repeated_percent, max_repeat_length)

    @F.arrow_udf(RULES)
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_measure(part, limits) for part in W.slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], _measure(W.EMPTY, limits).type)

    return measure(text)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", quality_rules("text").alias("rules")).select("doc_id", "rules.*")


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    return docs.where(quality_rules("text")["kept"])
