"""Reports as files holding one JSON array each.

Rows are cut into chunks of at most ``n`` inside each task (no global
ordering or numbering), each chunk is gathered as one bounded group, and
every chunk is written as a file of its own.  Reading back uses the
multi-line JSON reader, which turns each array into its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.operators.results import BODY_SCHEMA, JSON_KEYS

ARRAY_SCHEMA = f"`line_id` BIGINT, {BODY_SCHEMA}"

# Bits of monotonically_increasing_id() that hold the row's index in its task.
_ROW_BITS = 33


def write_json_arrays(report: DataFrame, path: str, n: int = 1000) -> None:
    """Write ``report`` (with ``line_id``) as JSON array files of at most ``n``."""
    if n < 1:
        raise ValueError("n must be positive")
    obj = F.to_json(F.struct(F.col("line_id"), *[F.col(c).alias(k) for k, c in JSON_KEYS]))
    rid = F.monotonically_increasing_id()
    chunked = report.select(
        F.spark_partition_id().alias("part"),
        F.floor((rid.bitwiseAND((1 << _ROW_BITS) - 1)) / n).alias("piece"),
        obj.alias("obj"),
    )
    arrays = chunked.groupBy("part", "piece").agg(
        F.concat(F.lit("["), F.array_join(F.collect_list("obj"), ","), F.lit("]")).alias("value")
    )
    named = arrays.select(F.format_string("%d_%d", "part", "piece").alias("chunk"), "value")
    named.write.mode("overwrite").partitionBy("chunk").text(path)


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array files back into report rows."""
    raw = spark.read.schema(ARRAY_SCHEMA).option("multiLine", True).json(path)
    return raw.select("line_id", *[F.col(f"`{k}`").alias(c) for k, c in JSON_KEYS])
