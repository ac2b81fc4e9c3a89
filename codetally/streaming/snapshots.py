"""Cumulative snapshots of published results, every ``n`` results.

Result messages are read as a stream.  ``seq`` is a message's rank by delivery
tag among all messages so far and ``chunk = ceil(seq / n)``.  Each micro-batch
goes to ``arrivals/batch_id=<id>`` and its invalid bodies to
``quarantine/batch_id=<id>``; an invalid message keeps its seq slot.

A snapshot k holds every accepted row with ``chunk <= k``.  Rather than
copying all earlier rows again for every snapshot, each chunk is written
once as one JSON array file (at most ``n`` objects) under
``chunks/chunk=<k>``, and snapshot k is a file that names its last chunk.
A micro-batch numbers and writes anew the chunks from its smallest delivery
tag on.  While messages arrive in order that is the last, partial one and any
it starts; a late message moves all that come after it up by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.operators.results import JSON_KEYS, REPORT_FIELDS, decode_body
from codetally.session import with_row_number, write_table

MESSAGE_SCHEMA = (
    "delivery_tag BIGINT, body STRING, published_at TIMESTAMP, worker STRING, redelivered BOOLEAN"
)
SNAPSHOT_COLUMNS = ["seq", "chunk", "delivery_tag"] + REPORT_FIELDS
# The smallest delivery tag of each chunk that a micro-batch wrote.
BOUNDS_SCHEMA = "chunk BIGINT, first_tag BIGINT, batch_id BIGINT"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _chunk_of(spark: SparkSession, out_dir: str, batch_id: int, tag: int) -> tuple[int, int | None]:
    """The chunk that ``tag`` falls into as earlier micro-batches left them, and
    that chunk's smallest tag; (1, None) when it comes before all of them."""
    path = f"{out_dir}/bounds"
    if not _exists(spark, path):
        return 1, None
    written = spark.read.schema(BOUNDS_SCHEMA).parquet(path).where(F.col("batch_id") < batch_id)
    current = written.groupBy("chunk").agg(F.max_by("first_tag", "batch_id").alias("first_tag"))
    found = current.where(F.col("first_tag") <= tag).agg(F.max("chunk"), F.max("first_tag")).first()
    return (found[0], found[1]) if found[0] is not None else (1, None)


def snapshot_writer(spark: SparkSession, out_dir: str, n: int):
    """The ``foreachBatch`` function of the snapshot stream.  A batch that is
    re-run after a stop writes the same files again."""

    def write(batch: DataFrame, batch_id: int) -> None:
        arrivals = f"{out_dir}/arrivals"
        arrived = write_table(
            batch.select("delivery_tag", "body", decode_body(F.col("body")).alias("r")),
            f"{arrivals}/batch_id={batch_id}",
        )
        arrived.where(F.col("r").isNull()).select("delivery_tag", "body").write.mode(
            "overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        tag = arrived.agg(F.min("delivery_tag")).first()[0]
        if tag is None:
            return
        first, first_tag = _chunk_of(spark, out_dir, batch_id, tag)
        rows = spark.read.parquet(arrivals).where(F.col("batch_id") <= batch_id).select("delivery_tag", "r")
        if first_tag is not None:
            rows = rows.where(F.col("delivery_tag") >= first_tag)
        numbered = with_row_number(rows, "delivery_tag", start=(first - 1) * n + 1).withColumn(
            "chunk", F.ceil(F.col("seq") / n).cast("long"))
        _write_chunks(numbered, out_dir)
        bounds = write_table(
            numbered.groupBy("chunk").agg(F.min("delivery_tag").alias("first_tag")),
            f"{out_dir}/bounds/batch_id={batch_id}",
        )
        _write_snapshots(spark, out_dir, first, bounds.agg(F.max("chunk")).first()[0])

    return write


def _write_chunks(numbered: DataFrame, out_dir: str) -> None:
    """Write each chunk's accepted rows as one JSON array (at most n objects)."""
    obj = F.to_json(F.struct(
        "seq", "delivery_tag", *[F.col(f"r.{c}").alias(k) for k, c in JSON_KEYS]
    ))
    item = F.when(F.col("r").isNotNull(), F.struct("seq", obj.alias("o")))
    arrays = numbered.groupBy("chunk").agg(F.array_sort(F.collect_list(item)).alias("items"))
    text = arrays.select(
        "chunk",
        F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["o"]), ","), F.lit("]"))
        .alias("value"),
    )
    (
        text.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("chunk").text(f"{out_dir}/chunks")
    )


def _write_snapshots(spark: SparkSession, out_dir: str, first: int, last: int) -> None:
    """Snapshots ``first`` to ``last``, each the number of its last chunk."""
    snapshots = spark.range(first, last + 1).select(
        F.col("id").alias("snapshot"), F.col("id").cast("string").alias("value"))
    (
        snapshots.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot").text(f"{out_dir}/snapshots")
    )


def results_snapshots(
    spark: SparkSession, messages_dir: str, out_dir: str, n: int = 1000, max_files_per_trigger: int = 1
) -> DataFrame:
    """Drain the result-message folder into chunk files and snapshots; return
    the accepted rows with their seq and chunk."""
    if n < 1:
        raise ValueError("n must be positive")
    stream = (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(messages_dir)
    )
    query = (
        stream.writeStream.foreachBatch(snapshot_writer(spark, out_dir, n))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_snapshot_rows(spark, out_dir)


def read_snapshot_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted rows of all chunks."""
    schema = "seq BIGINT, delivery_tag BIGINT, " + ", ".join(
        f"`{k_}` {t}" for k_, t in [
            ("repository_url", "STRING"), ("number of lines", "BIGINT"),
            ("libraries", "ARRAY<STRING>"), ("nesting factor", "DOUBLE"),
            ("code duplication", "DOUBLE"), ("average parameters", "DOUBLE"),
            ("average variables", "DOUBLE"),
        ]
    )
    raw = spark.read.schema(f"{schema}, chunk BIGINT").option("multiLine", True).json(f"{out_dir}/chunks")
    return raw.select("seq", "chunk", "delivery_tag", *[F.col(f"`{k_}`").alias(c) for k_, c in JSON_KEYS]).select(
        *SNAPSHOT_COLUMNS)


def read_snapshot(spark: SparkSession, out_dir: str, k: int) -> DataFrame:
    """Snapshot k read from its chunk files: rows with chunk <= k, by seq."""
    last = int(spark.read.text(f"{out_dir}/snapshots/snapshot={k}").first()[0])
    return read_snapshot_rows(spark, out_dir).where(F.col("chunk") <= last).drop("chunk").orderBy("seq")
