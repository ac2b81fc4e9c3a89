"""Passages that occur more than once across documents, by content-defined chunks.

A gear hash rolls over each text's bytes, and a chunk ends where it is lowest
within a radius.  Borders depend on nearby bytes only, so a passage is cut the
same way wherever it stands and whatever is inserted before it.  Chunks are
deduplicated by digest; neighbouring repeated chunks form a passage, which is
then extended byte by byte for as long as its original goes on alike.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetally.llm import words as W
from codetally.session import bounded_broadcast, new_work_dir, write_table
from codetally.sources.tables import read_table

# A border is the lowest hash among this many bytes on either side.
RADIUS = 24
# A repeated passage counts from this many bytes on.
MIN_BYTES = 120
# The gear hash depends on this many bytes.
HASH_BYTES = 32

CHUNKS = "ARRAY<STRUCT<digest: BINARY, start: BIGINT, end: BIGINT>>"
NEAR = "ARRAY<STRUCT<at: BIGINT, ahead: BOOLEAN, near: BINARY>>"

# A passage is extended by whole ones of these: words of letters of up to two
# bytes, and any other single character.
_UNIT = re.compile(rb"(?:[0-9A-Za-z]|[\xc2-\xdf][\x80-\xbf])+|[\xe0-\xf7][\x80-\xbf]+|.", re.DOTALL)

_GEAR = (W.mix(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """The gear hash after each byte: every step doubles it and adds the byte's
    value, so 32 bytes back nothing is left.  It starts anew at each text's
    offset.  Summed here in doubling steps."""
    offsets = np.array([0, len(data)]) if offsets is None else offsets
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        before = np.zeros_like(hashes)
        before[width:] = hashes[:-width] << np.uint32(width)
        before[place < width] = 0
        hashes = hashes + before
    return hashes


def borders(texts: W.Texts, radius: int = RADIUS) -> np.ndarray:
    """Where chunks begin or end: both ends of each text, and after each byte
    whose hash is the only lowest of its text within ``radius``."""
    hashes = gear_hashes(texts.data, texts.offsets)
    # Texts stand ``radius`` apart, so that none sees its neighbours.
    at = np.arange(len(hashes)) + radius * np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    around = np.full(len(hashes) + radius * (len(texts) + 1), np.iinfo(np.uint32).max, np.uint32)
    around[at + radius] = hashes
    # Lowest of the next 2**k, then of any window as two that overlap.
    width, low = 1, around
    while width * 2 <= radius:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (radius - width)], low[radius - width:])
    own = np.flatnonzero((hashes < low[at]) & (hashes < low[at + radius + 1])) + 1
    return np.union1d(own, texts.offsets)


def _chunks(texts: W.Texts, radius: int) -> pa.ListArray:
    cuts = borders(texts, radius)
    data = texts.data.tobytes()
    digests = [hashlib.blake2b(data[a:b], digest_size=12).digest()
               for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    first = np.searchsorted(cuts, texts.offsets)
    base = np.repeat(texts.offsets[:-1], np.diff(first))
    items = pa.StructArray.from_arrays(
        [pa.array(digests, pa.binary()), pa.array(cuts[:-1] - base), pa.array(cuts[1:] - base)],
        names=["digest", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), items)


def chunks(text: Column | str, radius: int = RADIUS) -> Column:
    """A text's chunks with their byte ranges; none for a null or empty text."""

    @F.arrow_udf(CHUNKS)
    def cut(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_chunks(part, radius) for part in W.slices(texts)] or [_chunks(W.EMPTY, radius)])

    return cut(text)


def _surroundings(text: Column | str, places: Column | str, radius: int) -> Column:
    """The bytes beside each of a text's ``places`` (``at``, and whether ``ahead``
    of it or before it), as far as an equal passage can go on there.

    A border depends on ``radius`` bytes after it and on ``radius`` and the hash's
    bytes before it.  Equal bytes beyond the next border and that many more
    would make the next chunk equal too."""
    reach = radius + HASH_BYTES + 1

    @F.arrow_udf(NEAR)
    def look(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for i, places in enumerate(wanted.to_pylist()):
            part = next(W.slices(texts.slice(i, 1)))
            cuts, data = borders(part, radius), part.data.tobytes()
            near = []
            for p in places:
                at, k = p["at"], int(np.searchsorted(cuts, p["at"]))
                if k < len(cuts) and cuts[k] == at:
                    low, high = ((at, int(cuts[min(k + 1, len(cuts) - 1)]) + reach) if p["ahead"]
                                 else (max(0, int(cuts[max(k - 1, 0)]) - reach), at))
                    near.append({**p, "near": data[low:high]})
            out.append(near)
        return pa.array(out, pa.list_(pa.struct([("at", pa.int64()), ("ahead", pa.bool_()), ("near", pa.binary())])))

    return look(text, places)


def equal_bytes(own: bytes, other: bytes, ahead: bool) -> int:
    """How many bytes of ``own`` go on as in ``other``, from their beginnings if
    ``ahead``, else back from their ends; a word that differs counts not at all."""
    n = min(len(own), len(other))
    a, b = (own[:n], other[:n]) if ahead else (own[len(own) - n:], other[len(other) - n:])
    # The first byte that differs holds the highest bit that does.
    order = "big" if ahead else "little"
    same = n - ((int.from_bytes(a, order) ^ int.from_bytes(b, order)).bit_length() + 7) // 8
    if same in (0, len(own)):
        return same
    ends = [0, *(m.end() for m in _UNIT.finditer(own))]
    if ahead:
        return max(e for e in ends if e <= same)
    return len(own) - min(e for e in ends if e >= len(own) - same)


def _equal_bytes(own: str, other: str, ahead: str) -> Column:

    @F.arrow_udf("BIGINT")
    def count(own: pa.Array, other: pa.Array, ahead: pa.Array) -> pa.Array:
        rows = zip(own.to_pylist(), other.to_pylist(), ahead.to_pylist(), strict=True)
        return pa.array([equal_bytes(*row) for row in rows], pa.int64())

    return count(own, other, ahead)


def _in_a_row(spans: DataFrame) -> DataFrame:
    """Add ``_run``: spans of a document that touch or overlap share one."""
    in_text = Window.partitionBy("doc_id").orderBy("start")
    starts_anew = F.coalesce(F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1)) < F.col("start"), F.lit(True))
    return spans.withColumn("_new", starts_anew.cast("int")).withColumn("_run", F.sum("_new").over(in_text))


def _extended(runs: DataFrame, docs: DataFrame, work_dir: str, radius: int) -> DataFrame:
    """``runs`` with ``start`` and ``end`` moved outwards for as long as the text
    goes on as beside the originals of their first and last chunk."""
    sides = runs.select("doc_id", F.col("start").alias("run"), F.explode(F.array(
        F.struct(F.lit(False).alias("ahead"), F.col("start").alias("at"), F.col("first.doc_id").alias("from_id"), F.col("first.start").alias("from_at")),
        F.struct(F.lit(True).alias("ahead"), F.col("end").alias("at"), F.col("last.doc_id").alias("from_id"), F.col("last.end").alias("from_at")),
    )).alias("s")).select("doc_id", "run", "s.*")
    places = sides.select("doc_id", "at", "ahead").union(sides.select("from_id", "from_at", "ahead")).distinct().groupBy(
        "doc_id").agg(F.collect_list(F.struct("at", "ahead")).alias("places"))
    places = write_table(places, f"{work_dir}/places")
    # Only texts with repeats move, as long as their ids are few enough to send.
    texts = docs.select("doc_id", "text").join(bounded_broadcast(places.select("doc_id")), "doc_id", "left_semi")
    near = texts.join(places, "doc_id").select("doc_id", F.explode(_surroundings("text", "places", radius)).alias("n"))
    near = write_table(near.groupBy("doc_id", "n.at", "n.ahead").agg(F.max("n.near").alias("near")), f"{work_dir}/near")
    other = near.select(F.col("doc_id").alias("from_id"), F.col("at").alias("from_at"), "ahead", F.col("near").alias("other"))
    more = sides.join(near, ["doc_id", "at", "ahead"]).join(other, ["from_id", "from_at", "ahead"]).select(
        "doc_id", F.col("run").alias("start"), "ahead", _equal_bytes("near", "other", "ahead").alias("more")
    ).groupBy("doc_id", "start").agg(
        F.max(F.when(~F.col("ahead"), F.col("more"))).alias("before"), F.max(F.when(F.col("ahead"), F.col("more"))).alias("after"))
    return runs.join(more, ["doc_id", "start"], "left").select(
        "doc_id", (F.col("start") - F.coalesce("before", F.lit(0))).alias("start"),
        (F.col("end") + F.coalesce("after", F.lit(0))).alias("end"), "first")


def shared_passages(
    docs: DataFrame, work_dir: str, radius: int = RADIUS, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """``doc_id, start, end, first_doc_id``: each passage that occurred before, in
    UTF-8 bytes, and the smallest doc_id that its first chunk stands in.

    Of all places of a chunk, the one with the smallest doc_id and position is
    its original; the others are repeats.  Repeats in a row are one passage.  It
    is extended by the bytes beside it that equal those beside its original, and
    kept from ``min_bytes`` on.  Texts without repeats give no row, nor do rows
    without a doc_id.  Rows that repeat a doc_id count as one document."""
    cut = write_table(
        docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(chunks("text", radius)).alias("c"))
        .select("doc_id", "c.*"), f"{work_dir}/chunks")
    place = F.struct("doc_id", "start")
    originals = cut.groupBy("digest").agg(
        F.min(place).alias("original"), F.max(place).alias("last")
    ).where("original <> last").select("digest", "original")
    repeats = cut.join(originals, "digest").where(place > F.col("original"))
    original_end = F.struct(F.col("original.doc_id"), (F.col("original.start") + F.col("end") - F.col("start")).alias("end"))
    runs = write_table(_in_a_row(repeats).groupBy("doc_id", "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.min_by("original", "start").alias("first"), F.max_by(original_end, "start").alias("last"),
    ).drop("_run"), f"{work_dir}/runs")
    return _in_a_row(_extended(runs, docs, work_dir, radius)).groupBy("doc_id", "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first", "start")["doc_id"].alias("first_doc_id"),
    ).where(F.col("end") - F.col("start") >= min_bytes).drop("_run")


def without_passages(text: Column | str, spans: Column | str) -> Column:
    """Each text without the given byte ranges (ascending ``start, end``)."""

    @F.arrow_udf("STRING")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts, ranges.to_pylist(), strict=True):
            if value.is_valid and own:
                data, kept, at = value.as_py().encode(), [], 0
                for span in own:
                    kept.append(data[at:span["start"]])
                    at = span["end"]
                # A border may stand inside a character; its rest goes too.
                out.append(b"".join([*kept, data[at:]]).decode("utf-8", "ignore"))
            else:
                out.append(value.as_py())
        return pa.array(out, pa.string())

    return cut(text, spans)


def drop_shared_passages(docs: DataFrame, work_dir: str) -> DataFrame:
    """``docs`` with each shared passage left in one place only."""
    found = shared_passages(docs, work_dir).groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    joined = docs.join(found, F.col("doc_id") == F.col("_id"), "left")
    return joined.withColumn("text", without_passages("text", "_spans")).select(*docs.columns)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that documents share, with where it was first."""
    docs = read_table(spark, tables_dir, "documents")
    return shared_passages(docs, new_work_dir(spark, "document_passages"))
