"""Exact duplicates by counting quotient filters.

Each text is reduced to a 64-bit fingerprint.  Every partition packs its
fingerprints into counting quotient filters, one for each range of fingerprints.
The filters drop no bit, so those of a range merge into what one filter over all
rows would hold.  Only texts whose fingerprint counts more than once are compared
byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.session import bounded_broadcast, new_work_dir, write_table
from codetally.sources.tables import read_table

# What two texts may differ in.
IGNORED = " \t\n\x0b\x0c\r"
# Fingerprints that a task holds before it packs them, and that a range holds when merged.
FILTER_SIZE = 1 << 20
MIN_RANGES = 256

FILTER = "range BIGINT, quotient_bits INT, runs BINARY, remainders BINARY, repeated BINARY, counts BINARY"


def merged(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``values`` in order, with the sum of their counts."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.add.reduceat(counts[order], first) if len(first) else counts


def pack(values: np.ndarray, counts: np.ndarray, bits: int) -> dict[str, int | bytes]:
    """A counting quotient filter of distinct ascending ``values`` of ``bits`` bits.

    A value's high bits are its quotient, which is stored as a place only: for
    each quotient, ``runs`` has a one for every value and then a zero.  The low
    bits, the remainders, follow in order.  Counts are kept where above one."""
    quotient_bits = min(bits, len(values).bit_length() - 1)
    low = np.uint64(bits - quotient_bits)
    quotients = (values >> low).astype(np.int64)
    runs = np.zeros(len(values) + (1 << quotient_bits), np.uint8)
    runs[np.arange(len(values)) + quotients] = 1
    remainders = (values & ((np.uint64(1) << low) - np.uint64(1))).astype("<u8")
    width = (int(low) + 7) // 8
    repeated = np.flatnonzero(counts > 1)
    return {
        "quotient_bits": quotient_bits, "runs": np.packbits(runs).tobytes(),
        "remainders": remainders.view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
        "repeated": repeated.astype("<i4").tobytes(), "counts": counts[repeated].astype("<i8").tobytes(),
    }


def unpack(row: dict[str, int | bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The values and counts that ``pack`` was given."""
    low = bits - row["quotient_bits"]
    runs = np.unpackbits(np.frombuffer(row["runs"], np.uint8))
    ones = np.flatnonzero(runs)
    quotients = (ones - np.arange(len(ones))).astype(np.uint64)
    padded = np.zeros((len(ones), 8), np.uint8)
    width = (low + 7) // 8
    padded[:, :width] = np.frombuffer(row["remainders"], np.uint8).reshape(len(ones), width)
    counts = np.ones(len(ones), np.int64)
    counts[np.frombuffer(row["repeated"], "<i4")] = np.frombuffer(row["counts"], "<i8")
    return (quotients << np.uint64(low)) | padded.view("<u8")[:, 0], counts


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint, copies`` for each value that the one BIGINT column of
    ``fingerprints`` (without nulls) holds more than once.

    A value takes one place in a filter however often it occurs, so a frequent
    one burdens no task."""
    ranges = max(MIN_RANGES, fingerprints.count() // FILTER_SIZE)
    range_bits = (ranges - 1).bit_length()
    bits = 64 - range_bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def filters() -> pa.RecordBatch:
            raw = np.concatenate(held).view(np.uint64)
            values, counts = merged(raw, np.ones(len(raw), np.int64))
            place = (values >> np.uint64(bits)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(place, prepend=-1))
            inside = values & np.uint64((1 << bits) - 1)
            return pa.RecordBatch.from_pylist([
                {"range": int(place[a]), **pack(inside[a:b], counts[a:b], bits)}
                for a, b in zip(cuts, np.append(cuts[1:], len(values)), strict=True)
            ], schema=schema)

        for batch in batches:
            held.append(np.asarray(batch[0]))
            if sum(map(len, held)) >= FILTER_SIZE:
                yield filters()
                held.clear()
        if sum(map(len, held)):
            yield filters()

    def merge(table: pa.Table) -> pa.Table:
        parts = [unpack(row, bits) for row in table.to_pylist()]
        values, counts = merged(*map(np.concatenate, zip(*parts, strict=True)))
        often = counts > 1
        high = np.uint64(table["range"][0].as_py() << bits)
        return pa.table({"fingerprint": (values[often] | high).view(np.int64), "copies": counts[often]})

    kinds = {"BIGINT": pa.int64(), "INT": pa.int32(), "BINARY": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in FILTER.split(", "))])
    return fingerprints.mapInArrow(build, FILTER).groupBy("range").applyInArrow(merge, "fingerprint BIGINT, copies BIGINT")


def _compared(text: Column | str) -> Column:
    """What is left of a text for the comparison; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), IGNORED, "")


def _digest(compared: str) -> Column:
    return F.unhex(F.sha2(F.col(compared).cast("binary"), 256))


def exact_duplicates(docs: DataFrame, work_dir: str) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs``
    (``doc_id, text``; other columns are ignored).

    Texts are equal when they are the same bytes without ASCII white space; a null
    text counts as empty, and all empty texts are equal.  Of a group, the row with
    the longest original text stays, then the one with the smallest doc_id (a
    missing one comes last).  Of rows that repeat both, one stays.

    Rows are reduced to a small table under ``work_dir``.  Texts are read a second
    time to compare those with a repeated fingerprint: grouped by their bytes,
    copies are counted before they are moved."""
    texts = docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("length"), _compared("text").alias("compared"))
    rows = write_table(texts.select(
        "doc_id", "length", F.xxhash64("compared").alias("fingerprint"), _digest("compared").alias("digest"),
        F.monotonically_increasing_id().alias("row")), f"{work_dir}/rows")
    repeated = write_table(repeated_fingerprints(rows.select("fingerprint")), f"{work_dir}/repeated")

    candidates = texts.select("compared", F.xxhash64("compared").alias("fingerprint")).join(
        bounded_broadcast(repeated), "fingerprint", "left_semi")
    equal = write_table(
        candidates.groupBy("compared").agg(F.count("*").alias("group_size")).where("group_size > 1")
        .select(_digest("compared").alias("digest"), "group_size"), f"{work_dir}/equal")
    first = F.min(F.struct((-F.col("length")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = write_table(
        rows.join(bounded_broadcast(equal), "digest").groupBy("digest", "group_size").agg(first.alias("first"))
        .select("digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row")),
        f"{work_dir}/groups")
    alone = F.col("group_size").isNull()
    return rows.join(bounded_broadcast(groups), "digest", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "document_copies"))
