"""Secrets in whole texts: known shapes, and values that are costly to guess.

Three shapes are always reported: assignments to a credential name, access
keys and long hexadecimal runs.  Other values that stand where a credential is
assigned are reported when guessing them would take many tries: the cheapest
way to build the value from words, dates, repeats, keyboard walks and single
characters sets its cost.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.sources.tables import read_table

# A value is a secret from this many guesses on, as a power of ten: most random
# passwords of eight characters cost more, most names and calls in code less.
MIN_GUESSES = 12.0

KINDS = ("assign", "access", "hex", "value")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Names that credentials are assigned to, and any value after them; one in quotes may hold spaces.
CONTEXT = re.compile(
    r"""(?ai:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private|auth)[_-]?key|credentials?)"""
    r"""["']?\x20*[:=]\x20*(?:"([^"\r\n]+)"|'([^'\r\n]+)'|([^\s"'<>,;]+))""")
# Texts without any of these, in RE2 syntax, hold no secret.
HINT = (
    r"(?i:password|passwd|passphrase|passcode|pwd|secret|token|key|credentials?)[\"']? *[:=]"
    r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
)

# Frequent passwords and password words, most frequent first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master", "secret", "test",
    "hello", "love", "sunshine", "princess", "football", "baseball", "shadow", "summer", "winter", "spring",
    "autumn", "change", "changeme", "default", "example", "user", "guest", "root", "server", "database",
    "pass", "word", "your", "token", "here", "none", "null", "true", "false", "required",
)
# Letters that follow each other in ordinary words.
LETTER_PAIRS = frozenset((
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic "
    "ne ea ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un "
    "lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev "
    "ld ry mp fe bl ab gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt oc fa ef cu "
    "rn sc gi da yo cr cl du ga qu ue ff ba ey ls va um pp ua up lu go ht ru ug ds lt pi rc rr eg au ck ew mu br bi pt "
    "ak pu ui rg ib tl ny ki rk ys ob mm fu ph og ms ye ud mb ip ub oi rl gu dr hr cc tw ft wn nu af hu nn eo vo rv yt "
    "nf xp gn sm fl iz ok nl my gl aw ju oa eq sy sl ps jo lf nv je nk kn gs dy hy ze ks xt bs ik dd xi sk tc lc rb bj"
).split())
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?a:(?:19|20)\d\d(?:[-/.]?[01]\d(?:[-/.]?[0-3]\d)?)?|[0-3]\d[-/.]?[01]\d[-/.]?(?:19|20)\d\d)")

FOUND = (
    "n_assign BIGINT, n_access BIGINT, n_hex BIGINT, n_value BIGINT, "
    "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
)

# Lengths of words that are counted in texts.
WORD_SIZES = (4, 20)
# The most frequent words that are ranked, and how often a word must occur.
MAX_WORDS = 20_000
MIN_COUNT = 20
# As CONTEXT, for Java: what follows a credential name.
_ASSIGNED = (
    r"""(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private|auth)[_-]?key|credentials?)"""
    r"""["']?\x20*[:=]\x20*(?:"[^"\r\n]+"|'[^'\r\n]+'|[^\s"'<>,;]+)""")

_NEXT_KEY = {(a, b) for row in KEY_ROWS for x, y in zip(row, row[1:], strict=False) for a, b in ((x, y), (y, x))}
_COMMON = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}


# Sizes of the sets that characters are drawn from.
_SETS = ((re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[0-9]"), 10), (re.compile("[^A-Za-z0-9]"), 33))
# Tries for one more letter of a word, as a power of ten, and letters from which on it is one.
WORD_LETTER = 0.7
WORD_LENGTH = 4


def guess_cost(value: str, words: dict[str, int] | None = None) -> float:
    """The power of ten of the tries that the cheapest way to build ``value``
    takes.  Each part costs its own tries and a factor of two for the choice
    of where it ends.  A character that no part explains costs as many tries as
    the sets of characters in ``value`` have members.  ``words`` maps lower-case
    words, of 20 letters at most, to their rank."""
    if words is None:
        words = _COMMON
    lower, n = value.lower(), len(value)
    best = [0.0] + [math.inf] * n
    dates: dict[int, list[int]] = {}
    for m in DATE.finditer(value):
        dates.setdefault(m.start(), []).append(m.end())
    # Where the run of equal characters, of neighbouring keys, or of letters as in words began.
    same = walk = spelt = 0
    in_word = math.inf  # the cheapest way that ends inside a word
    part = math.log10(2)
    single = math.log10(sum(size for kind, size in _SETS if kind.search(value)) or 1)
    for end in range(1, n + 1):
        c = lower[end - 1]
        if end > 1:
            if value[end - 1] != value[end - 2]:
                same = end - 1
            if (lower[end - 2], c) not in _NEXT_KEY:
                walk = end - 1
            if lower[end - 2:end] not in LETTER_PAIRS or value[end - 1].isupper() and value[end - 2].islower():
                spelt, in_word = end - 1, math.inf
        cost = best[end - 1] + single
        in_word += WORD_LETTER
        if end - spelt >= WORD_LENGTH:
            start = end - WORD_LENGTH
            capitals = value[start:end] != lower[start:end]
            in_word = min(in_word, best[start] + WORD_LETTER * WORD_LENGTH + part * (1 + capitals))
            cost = min(cost, in_word)
        for start in range(max(0, end - WORD_SIZES[1]), end):
            rank = words.get(lower[start:end])
            if rank:
                capitals = value[start:end] != lower[start:end]
                cost = min(cost, best[start] + math.log10(rank + 1) + part * (1 + capitals))
        if end - same >= 3:
            cost = min(cost, best[same] + single + math.log10(end - same) + part)
        if end - walk >= 3:
            cost = min(cost, best[walk] + math.log10(40 * (end - walk)) + part)
        best[end] = min(best[end], cost)
        for stop in dates.get(end - 1, ()):  # about 100 years of days
            best[stop] = min(best[stop], best[end - 1] + math.log10(36_500) + part)
    return best[n]


def ranked_words(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> dict[str, int]:
    """The most frequent words of all texts with their ranks, after ``COMMON_WORDS``.

    Values of credentials are not counted, so that no password becomes a word by
    being copied.  Equally frequent words rank by letters.  At most ``max_words``
    short words reach the driver."""
    letters = F.split(F.lower(F.regexp_replace("text", _ASSIGNED, " ")), r"\P{L}+")
    counted = docs.select(F.explode(letters).alias("word")).where(F.length("word").between(*WORD_SIZES)).groupBy("word").count()
    top = counted.where(F.col("count") >= min_count).orderBy(F.desc("count"), "word").limit(max_words)
    # Collected as one row, the tasks' own most frequent words are merged by a task and not by the driver.
    words = top.agg(F.collect_list(F.struct("count", "word"))).first()[0]
    ranks = dict(_COMMON)
    for _, word in sorted(words, key=lambda w: (-w[0], w[1])):
        ranks.setdefault(word, len(ranks) + 1)
    return ranks


def find_secrets(
    text: str, min_guesses: float = MIN_GUESSES, words: dict[str, int] | None = None
) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of every secret in order; kinds are numbered as in
    ``KINDS``, and positions are code points with an exclusive end."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    at = 0
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        while at < len(known) and known[at][1] <= start:
            at += 1
        covered = any(a <= start and end <= b for a, b in known[at:at + 3])
        if not covered and guess_cost(text[start:end], words) >= min_guesses:
            found.append((start, 3, end))
    return sorted(found)


def secrets(text: Column | str, min_guesses: float = MIN_GUESSES, words: dict[str, int] | None = None) -> Column:
    """Counts by kind and all spans of each text's secrets (see ``FOUND``); a
    null or empty text has none.  Spans of different kinds may overlap.  ``words``
    are those that make a value easy to guess (see ``ranked_words``)."""

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        hinted = pc.match_substring_regex(texts, HINT)
        found = [find_secrets(t.as_py(), min_guesses, words) if h.as_py() else []
                 for t, h in zip(texts, hinted, strict=True)]
        counts = [pa.array([sum(s[1] == k for s in one) for one in found], pa.int64()) for k in range(4)]
        spans = pa.array(
            [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in one] for one in found],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
        return pa.StructArray.from_arrays(
            [*counts, spans], names=["n_assign", "n_access", "n_hex", "n_value", "spans"])

    return scan(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts, spans, and a digest of the known shapes'.
    Words that are frequent in the documents make a value easy to guess."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secrets("text", words=ranked_words(docs)).alias("found")).select("doc_id", "found.*")
    known = F.filter("spans", lambda s: s["kind"] != "value")
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"), "n_value")


def redact(text: str, mark: str = "[secret]", min_guesses: float = MIN_GUESSES) -> str:
    """``text`` with ``mark`` in place of each secret; overlapping ones are one."""
    kept, at = [], 0
    for start, _, end in find_secrets(text, min_guesses):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redacted(text: Column | str) -> Column:
    """Each text with its secrets replaced; nulls stay null."""

    @F.arrow_udf("STRING")
    def replace(texts: pa.Array) -> pa.Array:
        hinted = pc.fill_null(pc.match_substring_regex(texts, HINT), False)
        return pa.array([redact(t.as_py()) if h.as_py() else t.as_py()
                         for t, h in zip(texts, hinted, strict=True)], pa.string())

    return replace(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """Every document with its secrets replaced and ``n_chars`` to match."""
    clean = docs.withColumn("text", redacted("text"))
    length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("bigint"))
    return clean.withColumn("n_chars", length).select(*docs.columns)
