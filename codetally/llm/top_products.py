"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are grouped by length into buckets.  Against a query's k-th best score
so far, a bucket's longest vector sets the cosine that a member needs.  Above 1
the bucket is skipped; if it is high, single coordinates rule out most members;
if low, only the members' lengths do.  The products of the rest decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetally.llm.row_keys import one_row_each
from codetally.session import new_work_dir, write_table
from codetally.sources.tables import read_table

# Vectors per bucket, queries per block, and buckets that share one copy of the queries.
BUCKET = 4096
QUERIES = 512
BUCKETS_A_COPY = 4
# From this cosine on, coordinates are looked at before products.
COORDINATE_COSINE = 0.5
FOCUS = 4

NO_FLOOR = -(1 << 63)
BLOCK = "dimension INT, block BIGINT, ids BINARY, vectors BINARY, floors BINARY, lowest BIGINT, longest DOUBLE"
BEST = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def whole_numbers(embedding: Column | str, scale: int = 256) -> Column:
    """Each component as ``floor(scale * x)``; null if the vector or a component
    is null or not finite."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale).cast("bigint")))


def _blocks(rows: DataFrame, size: int, path: str) -> DataFrame:
    """``id, vector, floor`` packed into blocks of vectors of similar length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimension = np.asarray(batch["dimension"])
            cuts = np.flatnonzero(np.diff(dimension, prepend=-1))
            for first, last in zip(cuts, np.append(cuts[1:], len(batch)), strict=True):
                for at in range(first, last, size):
                    part = batch.slice(at, min(size, last - at))
                    vectors = np.asarray(part["vector"].flatten(), np.int64)
                    squares = vectors.reshape(len(part), dimension[at]).astype(float) ** 2
                    yield pa.RecordBatch.from_arrays([
                        pa.array([dimension[at]], pa.int32()), pa.array([part["id"][0].as_py()], pa.int64()),
                        pa.array([np.asarray(part["id"]).tobytes()]), pa.array([vectors.tobytes()]),
                        pa.array([np.asarray(part["floor"]).tobytes()]), pa.array([np.asarray(part["floor"]).min()]),
                        pa.array([float(np.sqrt(squares.sum(1).max()))]),
                    ], names=["dimension", "block", "ids", "vectors", "floors", "lowest", "longest"])

    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    keyed = rows.where("id IS NOT NULL AND vector IS NOT NULL").select(
        F.size("vector").alias("dimension"), length.alias("length"), "id", "vector", "floor")
    order = ["dimension", F.desc("length"), "id"]
    in_order = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return write_table(in_order.drop("length").mapInArrow(pack, BLOCK), path)


def candidates(query: np.ndarray, lengths: np.ndarray, unit: np.ndarray, floor: int) -> np.ndarray:
    """Members of a bucket (their ``lengths`` and ``unit`` vectors) whose product
    with ``query`` can reach ``floor``."""
    length = float(np.sqrt((query.astype(float) ** 2).sum()))
    if floor <= 0:
        return np.arange(len(lengths))
    longest = float(lengths.max())
    if length * longest * (1 + 1e-9) < floor:
        return np.arange(0)
    cosine = floor / (length * longest) * (1 - 1e-9)
    keep = lengths * (length * (1 + 1e-9)) >= floor
    if cosine >= COORDINATE_COSINE:
        # Within this cosine of q, component f of a unit vector is within
        # q_f * cosine +- sqrt((1 - cosine^2)(1 - q_f^2)), or beyond at a pole.
        q = query / length
        for f in np.argsort(-np.abs(q))[:FOCUS]:
            spread = np.sqrt(max(0.0, (1 - cosine**2) * (1 - q[f] ** 2))) + 1e-9
            if q[f] < cosine:
                keep &= unit[:, f] <= q[f] * cosine + spread
            if q[f] > -cosine:
                keep &= unit[:, f] >= q[f] * cosine - spread
    return np.flatnonzero(keep)


def _searched(pairs: DataFrame, k: int) -> DataFrame:
    """The k best of each query in each bucket it meets, none below its floor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                ids, query_ids, floors = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids", "query_floors"))
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), row["dimension"])
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), row["dimension"])
                lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
                unit = vectors / np.maximum(lengths, 1e-300)[:, None]
                found = [np.zeros((0, 3), np.int64)]
                for query_id, query, floor in zip(query_ids, queries, floors, strict=True):
                    at = candidates(query, lengths, unit, floor)
                    score = vectors[at] @ query
                    good = (score >= floor) & (ids[at] != query_id)
                    at, score = at[good], score[good]
                    best = np.lexsort((ids[at], -score))[:k]
                    found.append(np.stack([np.full(len(best), query_id), ids[at][best], score[best]], 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in np.concatenate(found).T], names=["query_id", "vec_id", "score"])

    return pairs.mapInArrow(search, BEST)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, queries: DataFrame, work_dir: str, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best inner products of each query
    with all ``vectors`` but those of its own id; ties go to the smaller id.

    Both tables have ``id BIGINT, vector ARRAY<BIGINT>``, and products must fit
    64 bits.  Rows with a null take no part, of rows that repeat an id one does, and vectors are
    only compared with others of their dimension.  Queries and vectors meet in
    blocks.  The bucket of the longest vectors comes first: the k-th best score
    there is a floor, which later rules out only what cannot be among the best."""
    no_floor = F.lit(NO_FLOOR).cast("bigint").alias("floor")
    vectors, queries = (
        one_row_each(t.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL"), "id") for t in (vectors, queries))
    buckets = _blocks(vectors.select("id", "vector", no_floor), BUCKET, f"{work_dir}/buckets").drop("floors", "lowest")

    def renamed(blocks: DataFrame) -> DataFrame:
        return blocks.select("dimension", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                             F.col("floors").alias("query_floors"), "lowest", F.col("longest").alias("longest_query"))

    blocks = renamed(_blocks(queries.select("id", "vector", no_floor), QUERIES, f"{work_dir}/queries"))
    # One bucket for each dimension.
    longest = buckets.groupBy("dimension").agg(
        F.max_by(F.struct("ids", "vectors"), F.struct("longest", "block")).alias("b")).select("dimension", "b.*")
    first = _top(_searched(blocks.join(longest, "dimension"), k), k)
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    with_floors = queries.select("id", "vector").join(floors, "id", "left").select(
        "id", "vector", F.coalesce("floor", no_floor).alias("floor"))
    blocks = renamed(_blocks(with_floors, QUERIES, f"{work_dir}/queries_with_floors"))

    # Each group of buckets gets its own copy of the queries.
    groups = buckets.count() // BUCKETS_A_COPY + 1
    spread = buckets.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)))
    copied = blocks.withColumn("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))))
    # Buckets whose longest vector cannot reach any floor of a block are ruled out here.
    hopeful = F.col("longest") * F.col("longest_query") * (1 + 1e-9) >= F.col("lowest")
    found = _searched(spread.join(copied, ["dimension", "group"]).where(hopeful), k)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whole_numbers("embedding").alias("vector"))
    return top_products(vectors, vectors.where("id % 50 = 0"), new_work_dir(spark, "nearest_embeddings"))
