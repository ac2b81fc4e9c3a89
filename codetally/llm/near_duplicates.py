"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles, each hashed once.  Its sketch is
the lowest hashes.  Documents that retain a common value meet in that value's
inverted list; the sketch of their union estimates their similarity, and the
full sets of those that may be similar enough decide.  Linked documents form
groups, of which the smallest doc_id is kept.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.llm import words as W
from codetally.operators.components import components
from codetally.llm.row_keys import keyed_rows
from codetally.session import bounded_broadcast, new_work_dir, write_table
from codetally.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Retained hashes per document, and how many of them get inverted lists.
SKETCH_SIZE = 64
LISTED = 24
# A similar pair is missed with at most this probability.
MISS = 1e-6

# Classes of hashes whose parities bound the difference of two sets.
PARITY_BITS = 1024

FULL_SET = "n_shingles BIGINT, values ARRAY<BIGINT>, parity ARRAY<BIGINT>"
SIGNATURE = "n_shingles BIGINT, digest_a BIGINT, digest_b BIGINT, sketch ARRAY<BIGINT>"


def shingle_sets(texts: W.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and the offset at
    which each text's begin.  A shorter text is one shingle."""
    word = W.words(texts)
    hashes = W.span_hashes(texts, word, lower=True)
    n = len(hashes)
    last = np.searchsorted(word.text, word.text, "right")
    first = np.searchsorted(word.text, word.text, "left")
    at = np.flatnonzero((np.arange(n) + size <= last) | (np.arange(n) == first))
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < last[at]
        total += np.where(inside, W.mix(hashes[np.minimum(at + k, n - 1)] + np.uint64(2 * k + 1)), 0)
    total = W.mix(total) >> np.uint64(1)
    text = word.text[at]
    order = np.lexsort((total, text))
    total, text = total[order], text[order]
    new = np.append(True, (total[1:] != total[:-1]) | (text[1:] != text[:-1]))[:len(total)]
    total, text = total[new], text[new]
    return total.view(np.int64), np.searchsorted(text, np.arange(len(texts) + 1))


def _signatures(texts: W.Texts, size: int) -> pa.StructArray:
    values, offsets = shingle_sets(texts, size)
    sums = []
    for salt in (1, 2):
        ahead = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(W.mix(values.view(np.uint64) * np.uint64(2) + np.uint64(salt)), out=ahead[1:])
        sums.append((ahead[offsets[1:]] - ahead[offsets[:-1]]).view(np.int64))
    n = np.diff(offsets)
    lowest = np.arange(len(values)) - np.repeat(offsets[:-1], n) < SKETCH_SIZE
    ends = np.append(0, np.cumsum(np.minimum(n, SKETCH_SIZE))).astype(np.int32)
    sketch = pa.ListArray.from_arrays(pa.array(ends), pa.array(values[lowest]))
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(sums[0]), pa.array(sums[1]), sketch],
        names=["n_shingles", "digest_a", "digest_b", "sketch"])


def signature(text: Column | str, size: int) -> Column:
    """Set size, set digest and bottom-k sketch of a text (see ``SIGNATURE``)."""

    @F.arrow_udf(SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        parts = [_signatures(part, size) for part in W.slices(texts)]
        return pa.concat_arrays(parts or [_signatures(W.EMPTY, size)])

    return sign(text)


def _full_sets(texts: W.Texts, size: int) -> pa.StructArray:
    values, offsets = shingle_sets(texts, size)
    n = np.diff(offsets)
    bits = np.repeat(np.arange(len(texts)), n) * PARITY_BITS + values % PARITY_BITS
    odd = (np.bincount(bits, minlength=len(texts) * PARITY_BITS) & 1).astype(np.uint8)
    longs = np.packbits(odd).view(np.int64)
    ends = np.arange(len(texts) + 1, dtype=np.int32) * (PARITY_BITS // 64)
    return pa.StructArray.from_arrays([
        pa.array(n), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values)),
        pa.ListArray.from_arrays(pa.array(ends), pa.array(longs)),
    ], names=["n_shingles", "values", "parity"])


def full_set(text: Column | str, size: int) -> Column:
    """All shingle hashes of a text, and for each of ``PARITY_BITS`` classes of
    hashes whether it holds an odd number (see ``FULL_SET``)."""

    @F.arrow_udf(FULL_SET)
    def cut(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_full_sets(part, size) for part in W.slices(texts)] or [_full_sets(W.EMPTY, size)])

    return cut(text)


def similar(a: Column | str, b: Column | str, size: int, min_percent: int) -> Column:
    """Whether two texts' full shingle sets reach the similarity."""

    @F.arrow_udf("BOOLEAN")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(left), 256):
            sides = []
            for column in (left, right):
                sets = []
                for part in W.slices(column[at:at + 256]):
                    values, offsets = shingle_sets(part, size)
                    sets += np.split(values, offsets[1:-1])
                sides.append(sets)
            for x, y in zip(*sides, strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * common >= min_percent * (len(x) + len(y) - common) > 0)
        return pa.array(found, pa.bool_())

    return compare(a, b)


def least_common(drawn: int, min_percent: int) -> int:
    """How many of the ``drawn`` lowest hashes of a union are in both sets, at
    least, if the sets are similar enough (but for a chance of ``MISS``)."""
    p, chance = min_percent / 100, 0.0
    for k in range(drawn + 1):
        chance += math.comb(drawn, k) * p**k * (1 - p) ** (drawn - k)
        if chance > MISS:
            return k
    return drawn


def _listings(sets: DataFrame, drawn: Column, common: Column) -> DataFrame:
    """``value, id, n_shingles, alone``: the inverted lists of ``sets`` (``id,
    n_shingles, values``).  ``alone`` counts the values that no one else has.

    Of their ``drawn`` values, similar documents have ``common`` or more in
    common, so each may leave out as many of its most frequent values less one,
    and they still meet.  That keeps passages which many documents quote out of
    the lists, except those of documents that consist of little else."""
    listed = sets.select("id", "n_shingles", F.explode("values").alias("value"))
    shared = listed.groupBy("value").agg(F.count("*").alias("frequency")).where("frequency > 1")
    per_id = (
        listed.join(shared, "value")
        .groupBy("id", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("frequency", "value"))).alias("values"))
        .withColumn("alone", (drawn - F.size("values")).cast("bigint"))
    )
    take = F.greatest(F.lit(0), drawn - F.greatest(common, F.lit(1)) + 1 - F.col("alone"))
    return per_id.select(
        "id", "n_shingles", "alone",
        F.explode(F.slice("values", F.lit(1), take.cast("int"))["value"]).alias("value"))


def _to_heads(lists: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of each list's head with its other members.  The head is who has
    the fewest values alone: in a group of edited copies, the one that most of
    the others are closest to."""
    head = F.min(F.struct("alone", "id", "n_shingles")).alias("head")
    heads = lists.groupBy("value").agg(head, F.count("*").alias("n")).where("n > 1").select("value", "head")
    return lists.join(heads, "value").where(
        (F.col("id") != F.col("head.id")) & _sizes_fit("n_shingles", "head.n_shingles", min_percent)
    ).select(F.least("id", "head.id").alias("a"), F.greatest("id", "head.id").alias("b")).distinct()


def _in_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists of more than one group, with each member's ``component``."""
    grouped = lists.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    # The largest group of each list.
    mixed = (
        grouped.groupBy("value", "component").agg(F.count("*").alias("n"))
        .groupBy("value").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                              F.count("*").alias("groups"))
        .where("groups > 1").select("value", "main")
    )
    return grouped.join(mixed, "value")


def _between_groups(mixed: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of different groups that can be similar enough: everyone outside a
    list's largest group with all of its other groups.

    A value that a document has alone is in no intersection.  Someone with many of
    those is tied: only a document smaller than itself can be similar enough.  So
    two tied ones never are, and meet in no join; pages that share a template and
    little else are all tied.  Two exact limits on each pair are part of the
    joins: the sizes, and that each class of hashes whose parity differs holds a
    value that only one of the two has."""
    columns = ["id", "component", "n_shingles", "shared", "parity"]
    whole = 100 + min_percent
    members = mixed.withColumn("shared", F.col("n_shingles") - F.col("alone")).select(
        "value", F.struct(*columns).alias("m"), (F.col("component") == F.col("main")).alias("in_main"),
        (F.col("shared") * whole < 2 * min_percent * F.col("n_shingles")).alias("tied"))
    outside, x, y = members.where("NOT in_main"), F.col("x"), F.col("y")
    total = x["n_shingles"] + y["n_shingles"]
    differing = sum((F.bit_count(x["parity"][i].bitwiseXOR(y["parity"][i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    fits = (
        (x["component"] != y["component"])
        & (F.least(x["shared"], y["shared"]) * whole >= total * min_percent)
        & (differing * whole <= total * (100 - min_percent))
    )
    free = outside.where("NOT tied").select("value", F.col("m").alias("x"))
    others = members.select("value", F.col("m").alias("y"), (~F.col("in_main") & ~F.col("tied")).alias("also_free"))
    tied = outside.where("tied").select("value", F.col("m").alias("x"))
    main = members.where("in_main AND NOT tied").select("value", F.col("m").alias("y"))
    pairs = free.join(others, "value").where(fits & (~F.col("also_free") | (x["id"] < y["id"]))).select("x.id", "y.id").union(
        tied.join(main, "value").where(fits).select("x.id", "y.id")).toDF("x", "y")
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _likely(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Those pairs whose union sketch allows for enough similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"))
    right = sets.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    common = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    least = least_common(SKETCH_SIZE, min_percent) / SKETCH_SIZE
    return pairs.join(right, "b").join(left, "a").where(common >= least * F.size(union)).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Those pairs whose full sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    needed = texts.join(bounded_broadcast(wanted), "id", "left_semi")
    left = needed.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = needed.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(right, "b").join(left, "a")
    return both.where(similar("text_a", "text_b", size, min_percent)).select("a", "b")


def _sizes_fit(a: str, b: str, min_percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * min_percent


def near_duplicates(
    docs: DataFrame,
    work_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``
    (``doc_id, text``; other columns are ignored).

    Equal sets are one class, compared through its smallest doc_id.  Everyone
    is first compared with the heads of the lists it is in, which joins large
    groups of near copies without forming all their pairs.  Lists that still
    hold several groups are made anew from the full sets of their members, which
    are far more selective, and then all pairs between groups are compared.
    Steps are tables under ``work_dir``.

    Texts without words are linked with nothing.  Groups tell rows apart by
    doc_id, which is to be unique.  A row without a doc_id takes the group of an equal text
    that has one, else its component_id is null and it is kept."""
    signed = write_table(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), signature("text", shingle_words).alias("s"))
        .select("doc_id", "s.*"), f"{work_dir}/signatures")
    same_set = ["n_shingles", "digest_a", "digest_b"]
    filled = signed.where("n_shingles > 0")
    classes = write_table(
        filled.where("doc_id IS NOT NULL").groupBy(*same_set).agg(
            F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), f"{work_dir}/classes")
    sets = classes.select("id", "n_shingles", "sketch")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        likely = write_table(_likely(pairs, sets, min_percent), f"{work_dir}/{name}_likely")
        return write_table(_verified(likely, texts, shingle_words, min_percent), f"{work_dir}/{name}")

    n = F.col("n_shingles")
    share = F.ceil(n * min_percent / 100)
    lists = write_table(_listings(
        sets.withColumn("values", F.slice("sketch", 1, LISTED)), F.least(F.lit(LISTED), n),
        F.least(F.lit(least_common(LISTED, min_percent)), share)), f"{work_dir}/lists")
    links = linked(_to_heads(lists, min_percent), "links")
    groups = components(links, f"{work_dir}/groups")

    open_ids = write_table(_in_groups(lists, groups).select("id").distinct(), f"{work_dir}/open")
    full = write_table(
        texts.join(bounded_broadcast(open_ids), "id", "left_semi")
        .select("id", full_set("text", shingle_words).alias("s")).select("id", "s.*"), f"{work_dir}/full")
    lists = write_table(_listings(full, n, share), f"{work_dir}/full_lists")
    links = links.union(linked(_to_heads(_in_groups(lists, groups), min_percent), "more_links"))
    groups = components(links, f"{work_dir}/more_groups")
    mixed = write_table(
        _in_groups(lists, groups).join(full.select("id", "parity"), "id"), f"{work_dir}/mixed")
    rest = _between_groups(mixed, min_percent)
    links = links.union(linked(rest, "last_links"))
    groups = components(links, f"{work_dir}/all_groups")

    of_class = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        *same_set, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(of_class, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group, on four-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs, new_work_dir(spark, "document_groups"), shingle_words=4)


def drop_near_duplicates(docs: DataFrame, work_dir: str) -> DataFrame:
    """``docs`` with one row left of each group: the one with the smallest doc_id,
    and one without a doc_id only if no other has one.

    ``docs`` is a table as read from Parquet files, or rows without any file.
    Rows are told apart by keys of their own, so doc_ids may repeat or be missing."""
    keyed = keyed_rows(docs, work_dir)
    texts = keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))
    judged = write_table(near_duplicates(texts, work_dir), f"{work_dir}/judged")
    # Only groups of several rows have any that are not kept.
    shared = judged.where("NOT kept").select("component_id").distinct()
    members = write_table(
        judged.join(bounded_broadcast(shared), "component_id", "left_semi").select(F.col("doc_id").alias("key"), "component_id")
        .join(keyed.select("key", "row.doc_id"), "key"), f"{work_dir}/members")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))["key"].alias("key"))
    dropped = members.select("key").join(first.select("key"), "key", "left_anti")
    return keyed.join(bounded_broadcast(dropped), "key", "left_anti").select("row.*")
