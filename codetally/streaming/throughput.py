"""What each worker published hour by hour, read from the result messages as a stream.

Every micro-batch is reduced to sums per worker, hour of publication and
repository, and these replace one partition of a table.  Sums of late messages
are added to their own hour like any others, however late, so no state is held
between batches.  A batch that runs again after a stop replaces its own sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.operators.results import decode_body

MESSAGE_SCHEMA = "delivery_tag BIGINT, body STRING, published_at TIMESTAMP, worker STRING, redelivered BOOLEAN"


def message_sums(messages: DataFrame) -> DataFrame:
    """Messages per worker, hour and repository; invalid ones have no repository."""
    repository = decode_body(F.col("body"))["repository_url"]
    hour = F.timestamp_seconds(F.floor(F.unix_micros("published_at") / 3_600_000_000) * 3600)  # in UTC, whatever the session's zone
    return messages.select(
        "worker", hour.alias("hour_start"), repository.alias("repository_url"), "redelivered",
    ).groupBy("worker", "hour_start", "repository_url").agg(
        F.count("*").alias("n_messages"), F.count_if("redelivered").alias("n_redelivered"))


def throughput(sums: DataFrame) -> DataFrame:
    """``message_sums`` of any number of batches, per worker and hour."""
    invalid = F.when(F.col("repository_url").isNull(), F.col("n_messages"))
    per_repository = sums.groupBy("worker", "hour_start", "repository_url").agg(
        *(F.sum(c).alias(c) for c in ("n_messages", "n_redelivered")))
    return per_repository.groupBy("worker", "hour_start").agg(
        F.sum("n_messages").alias("n_messages"), F.sum("n_redelivered").alias("n_redelivered"),
        F.coalesce(F.sum(invalid), F.lit(0)).alias("n_invalid"), F.count("repository_url").alias("n_repositories"))


def worker_throughput(spark: SparkSession, messages_dir: str, out_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read all messages that are in ``messages_dir`` and not yet counted, stop, and
    return the figures so far.  Calling it again with the same ``out_dir`` goes on
    from there, after a failure too."""

    def write(batch: DataFrame, batch_id: int) -> None:
        message_sums(batch).write.mode("overwrite").parquet(f"{out_dir}/sums/batch_id={batch_id}")

    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(messages_dir)
    stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return throughput(spark.read.parquet(f"{out_dir}/sums"))
