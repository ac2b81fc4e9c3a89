"""Hard negatives for contrastive training, by angular triangle filtering.

Every vector stores its angles to a few reference directions.  By the triangle
inequality these limit the angle between any two vectors, and so, times their
lengths, their inner product.  An anchor looks for scores in windows: first for
its best matches of the same label, then for rows of other labels that score a
little lower.  Only what the limits let into a window is multiplied out, in
whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetally.llm.row_keys import one_row_each
from codetally.llm.top_products import whole_numbers
from codetally.session import bounded_broadcast, new_work_dir, write_table
from codetally.sources.tables import read_table

POSITIVES = 5
NEGATIVES = 3
# A negative scores at least and at most so many percent of the positive.
LOW_PERCENT = 50
HIGH_PERCENT = 95

# Reference directions, and the most rows that they are chosen from.
REFERENCES = 8
SAMPLE_ROWS = 1024
# Vectors and anchors per block, and blocks that share one copy of the anchors.
BLOCK = 2048
ANCHORS = 512
BLOCKS_A_GROUP = 16

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
# Limits are widened by this share of the two lengths' product, for rounding.
SLACK = 1e-6

PLACED = "id BIGINT, label INT, dimension INT, nearest INT, vector BINARY, angles BINARY, length DOUBLE"
PACKED = ("dimension INT, label INT, ids BINARY, vectors BINARY, angles BINARY, lengths BINARY, windows BINARY, "
          "near ARRAY<DOUBLE>, far ARRAY<DOUBLE>, longest DOUBLE, lowest BIGINT")
FOUND = "anchor_id BIGINT, window INT, id BIGINT, score BIGINT"


def directions(rows: DataFrame) -> dict[int, np.ndarray]:
    """For each dimension, unit vectors that point apart, chosen from
    ``SAMPLE_ROWS`` rows.  They affect the speed alone."""
    sample = rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_ROWS).collect()
    by_size: dict[int, list[np.ndarray]] = {}
    for row in sample:
        vector = np.array(row["vector"], float)
        if vector.any():
            by_size.setdefault(len(vector), []).append(vector / np.linalg.norm(vector))
    chosen = {}
    for size, vectors in by_size.items():
        unit = np.array(vectors)
        picked, closest = [0], unit @ unit[0]
        while len(picked) < min(REFERENCES, len(unit)):
            picked.append(int(np.argmin(closest)))
            closest = np.maximum(closest, unit @ unit[picked[-1]])
        chosen[size] = unit[picked]
    return chosen


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (``id, label, vector``) with their angles to the references."""
    references = directions(rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                vector = np.array(row["vector"], np.int64)
                length = float(np.linalg.norm(vector.astype(float)))
                refs = references.get(len(vector), np.zeros((0, len(vector))))
                angles = np.arccos(np.clip(refs @ vector / length, -1, 1)) if length else np.full(len(refs), np.pi / 2)
                out.append({
                    "id": row["id"], "label": row["label"], "dimension": len(vector), "length": length,
                    "nearest": int(np.argmin(angles)) if len(refs) else 0, "vector": vector.tobytes(), "angles": angles.tobytes()})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    kinds = {"BIGINT": pa.int64(), "INT": pa.int32(), "BINARY": pa.binary(), "DOUBLE": pa.float64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in PLACED.split(", "))])
    return rows.mapInArrow(place, PLACED)


def _packed(placed: DataFrame, size: int) -> DataFrame:
    """Blocks (``PACKED``, and the ``part`` and ``area`` they are of) of about
    ``size`` rows that share a label and a nearest reference.

    ``placed`` also has ``windows``: pairs of the lowest and the highest score wanted."""
    area = ["dimension", "label", "nearest"]
    sizes = placed.groupBy(*area).agg(F.ceil(F.count("*") / size).alias("parts"))
    dealt = placed.join(bounded_broadcast(sizes), area).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))

    def joined(column: pa.ChunkedArray) -> bytes:
        return b"".join(column.to_pylist())

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")  # so that ties are in order
        n, lengths = len(table), np.asarray(table["length"])
        angles = np.frombuffer(joined(table["angles"])).reshape(n, -1)
        windows = np.array(table["windows"].to_pylist(), np.int64).reshape(n, -1, 2)
        return pa.table({
            "dimension": pa.array([table["dimension"][0].as_py()], pa.int32()), "label": pa.array([table["label"][0].as_py()], pa.int32()),
            "ids": [np.asarray(table["id"]).tobytes()], "vectors": [joined(table["vector"])], "angles": [angles.tobytes()],
            "lengths": [lengths.tobytes()], "windows": [windows.tobytes()],
            "near": pa.array([angles.min(0).tolist()], pa.list_(pa.float64())), "far": pa.array([angles.max(0).tolist()], pa.list_(pa.float64())),
            "longest": [float(lengths.max())], "lowest": pa.array([windows[:, :, 0].min(initial=HIGHEST)], pa.int64()),
            "nearest": pa.array([table["nearest"][0].as_py()], pa.int32()), "part": [table["part"][0].as_py()],
        })

    return dealt.groupBy(*area, "part").applyInArrow(pack, PACKED + ", nearest INT, part BIGINT")


def score_limits(a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that each pair of vectors can have,
    given the ``angles`` of both sides to the references and their lengths."""
    low, high = np.full((len(a), len(b)), -1.0), np.full((len(a), len(b)), 1.0)
    for x, y in zip(a.T, b.T, strict=True):
        # cos(x + y) and cos(x - y): the vectors are at most x + y and at least |x - y| apart.
        even, odd = np.outer(np.cos(x), np.cos(y)), np.outer(np.sin(x), np.sin(y))
        np.maximum(low, even - odd, out=low)
        np.minimum(high, even + odd, out=high)
    both = np.outer(a_lengths, b_lengths)
    return (low - SLACK) * both, (high + SLACK) * both


def best_in_windows(
    scores: np.ndarray, ids: np.ndarray, windows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``scores`` (whose columns are of ``ids``, ascending) and each
    of its windows, the ``k`` highest scores inside and their ids.  Missing ones
    score ``LOWEST``, which counts as no score."""
    order = np.argsort(-1 - scores, axis=1, kind="stable")  # -1 - x is order-reversing and never overflows
    ranked = np.take_along_axis(scores, order, 1)
    too_high = (ranked[:, None, :] > windows[:, :, 1, None]).sum(2)
    at = too_high[:, :, None] + np.arange(k)
    inside = at < scores.shape[1]
    at = np.minimum(at, scores.shape[1] - 1)
    rows = np.arange(len(scores))[:, None, None]
    best = ranked[rows, at]
    best = np.where(inside & (best >= windows[:, :, :1]), best, LOWEST)
    return best, ids[order[rows, at]]


def _searched(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best (``FOUND``) in each window of each anchor over the blocks it
    meets in a task.  Each row holds a block of anchors (columns ``a_``) and one of
    vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, best = None, []  # the anchors at hand, and the best scores and ids so far

        def found() -> pa.RecordBatch:
            score, other = best
            row, window, at = np.nonzero(score != LOWEST)
            return pa.RecordBatch.from_arrays([
                pa.array(anchor_ids[row]), pa.array(window.astype(np.int32)), pa.array(other[row, window, at]),
                pa.array(score[row, window, at])], names=["anchor_id", "window", "id", "score"])

        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                size = row["dimension"]
                if (row["a_ids"], row["a_label"]) != anchors:
                    if anchors:
                        yield found()
                    anchors = row["a_ids"], row["a_label"]
                    anchor_ids, a_lengths = np.frombuffer(row["a_ids"], np.int64), np.frombuffer(row["a_lengths"])
                    n = len(anchor_ids)
                    a_vectors, a_angles = np.frombuffer(row["a_vectors"], np.int64).reshape(n, size), np.frombuffer(row["a_angles"]).reshape(n, -1)
                    windows = np.frombuffer(row["a_windows"], np.int64).reshape(n, -1, 2).copy()
                    best = [np.full((n, windows.shape[1], k), LOWEST), np.zeros((n, windows.shape[1], k), np.int64)]
                ids, lengths = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"])
                vectors, angles = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), size), np.frombuffer(row["angles"]).reshape(len(ids), -1)
                low, high = score_limits(a_angles, angles, a_lengths, lengths)
                open_pairs = reduce(np.logical_or, (
                    (high >= windows[:, j, :1]) & (low <= windows[:, j, 1:]) for j in range(windows.shape[1])))
                rows, columns = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
                if not len(rows):
                    continue
                # Doubles hold these products exactly below 2**53, and multiply faster.
                kind = float if a_lengths.max() * lengths.max() < 2**52 else np.int64
                scores = (a_vectors[rows].astype(kind) @ vectors[columns].T.astype(kind)).astype(np.int64)
                scores[~open_pairs[np.ix_(rows, columns)] | (anchor_ids[rows, None] == ids[columns])] = LOWEST
                score, other = best_in_windows(scores, ids[columns], windows[rows], k)
                score, other = np.concatenate([best[0][rows], score], 2), np.concatenate([best[1][rows], other], 2)
                order = np.lexsort((other, -1 - score), axis=2)[:, :, :k]
                best[0][rows], best[1][rows] = (np.take_along_axis(x, order, 2) for x in (score, other))
                # A full list leaves room for nothing below its last score.
                windows[:, :, 0] = np.maximum(windows[:, :, 0], best[0][:, :, -1])
        if anchors:
            yield found()

    return pairs.mapInArrow(search, FOUND)


def _best(anchors: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``FOUND`` with ``rank``: the ``k`` best in each window of each anchor among
    the rows of ``blocks`` with the same label, or with any other.

    Each group of blocks gets one copy of the anchors that have to do with it.
    Blocks that cannot reach an anchor's lowest window are ruled out in the join."""
    label = F.col("a_label") == F.col("label") if same_label else F.col("a_label") != F.col("label")
    renamed = anchors.select("dimension", *(F.col(c).alias(f"a_{c}") for c in anchors.columns if c not in ("dimension", "nearest", "part")))
    places = blocks.select("dimension", "label", "group").distinct()
    copies = renamed.join(bounded_broadcast(places), "dimension").where(label).drop("label")
    gap = F.array_max(F.zip_with(
        F.zip_with("near", "a_far", lambda x, y: x - y), F.zip_with("a_near", "far", lambda x, y: x - y), lambda x, y: F.greatest(x, y)))
    reach = F.greatest(F.cos(F.greatest(F.coalesce(gap, F.lit(0.0)), F.lit(0.0))), F.lit(0.0)) + SLACK
    pairs = copies.join(blocks.drop("nearest", "part"), ["dimension", "group"]).where(
        label & (F.col("longest") * F.col("a_longest") * reach >= F.col("a_lowest")))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return _searched(pairs, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    work_dir: str,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``id BIGINT, label INT, vector ARRAY<BIGINT>``; rows with a null in
    any of them take no part, and of rows that repeat an id one does.  A score is an inner product,
    which must fit 64 bits; vectors are only compared with others of their length.
    Higher scores come first, then smaller ids.

    Rows for which ``is_anchor`` holds are anchors.  An anchor's positives are its
    first other rows of the same label.  For each, its negatives are the first rows of
    other labels whose score is ``low_percent`` to ``high_percent`` of the
    positive's.  Steps are tables under ``work_dir``."""
    whole = rows.select("id", "label", "vector").where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    placed = write_table(_placed(one_row_each(whole, "id")), f"{work_dir}/placed")
    anchors = placed.where(is_anchor)
    window = "ARRAY<STRUCT<low: BIGINT, high: BIGINT>>"
    group = F.xxhash64("dimension", "label", "nearest", F.floor(F.col("part") / BLOCKS_A_GROUP)).alias("group")
    blocks = write_table(
        _packed(placed.withColumn("windows", F.array().cast("ARRAY<ARRAY<BIGINT>>")), BLOCK).select("*", group), f"{work_dir}/blocks")

    def with_windows(windows: DataFrame | Column, name: str) -> DataFrame:
        asked = anchors.withColumn("windows", windows) if isinstance(windows, Column) else anchors.join(windows, "id")
        return write_table(_packed(asked, ANCHORS), f"{work_dir}/{name}")

    any_score = F.array(F.array(F.lit(LOWEST + 1), F.lit(HIGHEST)))
    matches = write_table(
        _best(with_windows(any_score, "anchors"), blocks, True, positives)
        .select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        f"{work_dir}/positives")
    # Whole-number limits; a negative score has no range below it.
    score = F.col("positive_score").cast("decimal(38,0)")
    low, high = F.ceil(score * low_percent / 100), F.floor(score * high_percent / 100)
    closed = F.array(F.lit(HIGHEST), F.lit(LOWEST))
    limits = F.when(score >= 0, F.array(low.cast("bigint"), high.cast("bigint"))).otherwise(closed)
    listed = matches.groupBy(F.col("anchor_id").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("place", limits.alias("limits")))).alias("by_place"))
    windows = listed.select("id", F.transform(
        F.sequence(F.lit(1), F.lit(positives)), lambda p: F.coalesce(F.try_element_at("by_place", p), closed)).alias("windows"))
    found = _best(with_windows(windows, "anchors_with_positives"), blocks, False, negatives)
    return found.withColumn("place", F.col("window") + 1).join(matches, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every 50th embedding.  The label of every seventh is moved
    on by one first, as a stand-in for labelling errors."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), label.cast("int").alias("label"), whole_numbers("embedding").alias("vector"))
    return hard_negatives(rows, F.col("id") % 50 == 0, new_work_dir(spark, "embedding_negatives"))
