"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are joined into one string and its suffixes are
sorted.  A binary search finds the range of suffixes that begin with each piece
of the vocabulary, so all occurrences of all pieces come out at once.  Sorted by
position in their word they are the edges of lattices, which are relaxed from
left to right, all words side by side: at each position stands the last piece of
the encoding of what lies before it.

The vocabulary is a BPE model.  A sequence of pieces is its encoding of a text
exactly when each two neighbours are the encoding of their own concatenation,
so one remembered piece per position is enough.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Encoded words that a task remembers before it starts anew.
REMEMBERED_WORDS = 200_000
# New words that are encoded side by side.
WORDS_AT_ONCE = 1 << 13
# Slots for checked pairs of pieces, and the odd number that spreads pairs over them.
PAIR_SLOT_BITS = 20
PAIR_MULTIPLIER = 0x1E3779B97F4A7C15

ENCODED = "ids ARRAY<INT>, n_pieces BIGINT, round_trip BOOLEAN"


@dataclass
class Vocabulary:
    """What encoding needs to know of a model: pieces with their ranks (lower
    is merged first), how each is put together, and the ids of single bytes."""

    ids: dict[str, int]
    rank: dict[str, float]
    parts: dict[str, tuple[str, str]]
    byte_ids: list[int]
    raw: list[bytes]

    def fits(self, left: str, right: str) -> bool:
        """Whether the encoding of ``left + right`` is these two pieces.

        Merges are undone from the last to the first.  If, at any moment, the
        pieces that meet at the border could have been merged before the one
        that used them up, they would have been."""
        x, y = left, right
        rank, until, from_left = self.rank, float("inf"), False
        while True:
            crossing = rank.get(x + y)
            # At equal rank the merge further left comes first.
            if crossing is not None and (crossing < until or crossing == until and not from_left):
                return False
            if len(x) == 1 and len(y) == 1:
                return True
            x_rank = rank[x] if len(x) > 1 else -1.0
            y_rank = rank[y] if len(y) > 1 else -1.0
            from_left = x_rank > y_rank
            if from_left:
                x, until = self.parts[x][1], x_rank
            else:
                y, until = self.parts[y][0], y_rank


def _last_merge(piece: str, rank: dict[str, float]) -> tuple[str, str] | None:
    """The last two parts that merging makes of ``piece``; None if it gets stuck."""
    parts = list(piece)
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: rank.get(parts[i] + parts[i + 1], float("inf")))
        if parts[best] + parts[best + 1] not in rank:
            return None
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


def load_vocabulary(model: bytes) -> Vocabulary:
    """Read a BPE model with byte fallback."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, rank, byte_ids, raw = {}, {}, [0] * 256, []
    for i in range(sp.get_piece_size()):
        piece = sp.id_to_piece(i)
        if sp.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            raw.append(bytes([int(piece[3:5], 16)]))
        elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
            raw.append(b"")
        else:
            ids[piece] = i
            rank[piece] = -sp.get_score(i)
            raw.append(piece.replace(SPACE, " ").encode())
    parts = {p: _last_merge(p, rank) for p in ids if len(p) > 1}
    stuck = [p for p, of in parts.items() if of is None]
    for p in stuck:  # no text is ever encoded with these
        del parts[p], ids[p]
    return Vocabulary(ids, rank, parts, byte_ids, raw)


def _suffix_order(codes: np.ndarray, width: int) -> np.ndarray:
    """The suffixes of a text in the order of their first ``width`` characters.

    As many characters as fit into one integer are compared at once; each
    further pass does the same with the ranks that the one before gave."""
    present = np.zeros(0x110000, bool)
    present[codes] = True
    rank, known = np.cumsum(present)[codes], 1
    while True:
        bits = int(rank.max()).bit_length()
        taken = min(63 // bits, -(-width // known))
        key = rank.copy()
        for i in range(1, taken):
            key <<= bits
            key[:max(0, len(key) - i * known)] |= rank[i * known:]
        order = np.argsort(key)
        known *= taken
        if known >= width:
            return order
        key = key[order]
        rank[order] = np.cumsum(np.concatenate(([True], key[1:] != key[:-1])))


class Encoder:
    """Encodes texts, remembering the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = np.array(sorted(vocabulary.ids))
        self.width = max(map(len, vocabulary.ids))
        self.names = self.pieces.tolist()
        self.ids = np.array([vocabulary.ids[p] for p in self.names])
        self.byte_ids = np.array(vocabulary.byte_ids)
        self.lengths = np.array([len(p) for p in self.names])
        # Everything that begins with a piece sorts before the piece followed
        # by the highest character.
        self.beyond = np.array([p + "\U0010FFFF" for p in self.names])
        # The ids of each word as 32-bit integers, which take the least memory as bytes.
        self.words: dict[str, bytes] = {}
        # Pairs of pieces checked so far, each in the slot that its number gives;
        # a pair that takes another's slot only means checking that one again.
        self.pairs = np.full(1 << PAIR_SLOT_BITS, -1)
        self.fitting = np.zeros(1 << PAIR_SLOT_BITS, bool)
        inner = {c for p in vocabulary.ids for c in p[1:]}
        crossing = any(SPACE in p.lstrip(SPACE) for p in vocabulary.ids)
        # Merges never reach across a space after a word, nor a line break.
        line = "" if "\n" in inner or any(p[0] == "\n" and len(p) > 1 for p in vocabulary.ids) else "\n"
        self.split = re.compile(
            f"{line}|{SPACE}*[^{SPACE}{line}]+|{SPACE}+" if line and not crossing else r"(?s:.+)").findall

    def occurrences(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces occur in ``text`` and which they are."""
        codes = np.frombuffer((text + "\0" * self.width).encode("utf-32-le"), np.uint32)
        n = len(text)
        windows = np.ndarray(n, f"<U{self.width}", codes.tobytes(), strides=(4,))
        suffixes = _suffix_order(codes[:n], self.width)
        ordered = windows[suffixes]
        first = np.searchsorted(ordered, self.pieces, "left")
        count = np.searchsorted(ordered, self.beyond, "left") - first
        piece = np.repeat(np.arange(len(self.pieces)), count)
        at = suffixes[np.repeat(first, count) + np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)]
        return at, piece

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each two pieces, whether they stay as they are side by side."""
        pair = left * len(self.names) + right
        slot = (pair * PAIR_MULTIPLIER & (1 << 62) - 1) >> 62 - PAIR_SLOT_BITS
        fits = self.fitting[slot]
        new = np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            fresh, of = np.unique(pair[new], return_inverse=True)
            names, check = self.names, self.vocabulary.fits
            checked = np.array([check(names[p // len(names)], names[p % len(names)]) for p in fresh.tolist()])
            fits[new] = checked[of]
            # Where two new pairs share a slot, both columns must name the same one.
            free, which = np.unique(slot[new], return_index=True)
            self.pairs[free] = pair[new][which]
            self.fitting[free] = fits[new][which]
        return fits

    def learn(self, words: list[str]) -> None:
        """Encode words by relaxing the lattices of all of them side by side.

        ``last`` is the piece that ends at each position, or -1 where anything
        may follow: at the start of a word, and after a character that is not in
        the vocabulary and is spelled in bytes."""
        text = "\0".join(words)
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes + 1) - sizes - 1
        at, piece = self.occurrences(text)
        within = (np.arange(len(text) + 1) - np.repeat(begins, sizes + 1))[at]
        order = np.argsort(within)
        at, piece = at[order], piece[order]
        last = np.full(len(text) + 1, -1)
        low = 0
        for high in np.cumsum(np.bincount(within)).tolist():
            start, name = at[low:high], piece[low:high]
            before = last[start]
            fits = before < 0
            inner = np.flatnonzero(~fits)
            fits[inner] = self.fit(before[inner], name[inner])
            name = name[fits]
            last[start[fits] + self.lengths[name]] = name
            low = high
        # Back from the ends of the words, to the pieces that lead there.
        step = np.where(last < 0, 1, self.lengths[last])
        used = np.zeros(len(text) + 1, bool)
        end, begin = begins + sizes, begins
        while len(end):
            used[end] = True
            end = end - step[end]
            more = end > begin
            end, begin = end[more], begin[more]
        ends = np.flatnonzero(used)
        name = last[ends]
        spelled = "".join([text[i - 1] for i in ends[name < 0].tolist()])
        codes = np.frombuffer(spelled.encode("utf-32-le"), np.uint32)
        n_ids = np.ones(len(ends), np.int64)
        n_ids[name < 0] += (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        ids = np.repeat(np.where(name < 0, -1, self.ids[name]), n_ids)
        ids[ids < 0] = self.byte_ids[np.frombuffer(spelled.encode(), np.uint8)]
        until = (4 * np.cumsum(n_ids)[np.searchsorted(ends, begins + sizes)]).tolist()
        flat = ids.astype(np.int32).tobytes()
        self.words.update(zip(words, [flat[a:b] for a, b in pairwise([0, *until])], strict=True))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray | None]:
        """The piece ids of each text; None for None."""
        split = [self.split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        new = list(set().union(*split).difference(self.words))
        for i in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[i:i + WORDS_AT_ONCE])
        known = self.words.__getitem__
        for text, words in zip(texts, split, strict=True):
            yield None if text is None else np.frombuffer(b"".join(map(known, words)), np.int32)


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of piece ids.  Bytes that are not UTF-8 become U+FFFD."""
    raw = vocabulary.raw
    return b"".join([raw[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def _groups(texts: pa.Array, size: int = 1 << 19) -> Iterator[list[str | None]]:
    """The texts in lists of about ``size`` characters."""
    group, n = [], 0
    for t in texts:
        text = t.as_py()
        group.append(text)
        n += len(text or "")
        if n >= size:
            yield group
            group, n = [], 0
    if group:
        yield group


def encoded(text: Column | str, model_path: str) -> Column:
    """Piece ids of each text, their number, and whether decoding them gives the
    text back (see ``ENCODED``).

    The model is read once, by the driver.  A null text gives nulls and an empty
    one no pieces.  Only texts that hold U+2581, which the model uses for
    spaces, do not come back as they were."""
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary(model)
        encoder = Encoder(vocabulary)
        for texts in batches:
            parts = []
            for group in _groups(texts):
                ids = list(encoder.encode(group))
                same = [None if x is None else decode(x.tolist(), vocabulary) == t for x, t in zip(ids, group, strict=True)]
                parts.append(pa.StructArray.from_arrays([
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array([None if x is None else len(x) for x in ids], pa.int64()),
                    pa.array(same, pa.bool_()),
                ], names=["ids", "n_pieces", "round_trip"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
                [("ids", pa.list_(pa.int32())), ("n_pieces", pa.int64()), ("round_trip", pa.bool_())]))

    return encode(text)


@dataclass
class _Decoder:
    model: bytes

    def column(self, ids: Column | str) -> Column:
        model = self.model

        @F.arrow_udf("STRING")
        def to_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = load_vocabulary(model)
            for batch in batches:
                yield pa.array([None if x is None else decode(x, vocabulary) for x in batch.to_pylist()], pa.string())

        return to_text(ids)


def decoded(ids: Column | str, model_path: str) -> Column:
    """The texts of arrays of piece ids; null for null."""
    with open(model_path, "rb") as file:
        return _Decoder(file.read()).column(ids)


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, ids, n_pieces, round_trip`` for every document."""
    pieces = encoded("text", model_path or default_model())
    return docs.select("doc_id", pieces.alias("pieces")).select("doc_id", "pieces.*")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text as piece ids."""
    return encode_documents(read_table(spark, tables_dir, "documents"))
