"""Session-level helpers: where jobs write, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/codetally/{job}/{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven small, else ``df`` unchanged,
    so that the join falls back to a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back, which also cuts
    the lineage so later steps never recompute the inputs."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def with_row_number(df: DataFrame, order_col: str, name: str = "seq", start: int = 1) -> DataFrame:
    """Add a dense 1-based rank of ``order_col`` (unique values) without a
    single-partition window: range-sort, count rows per sorted partition,
    turn the counts into offsets (one small row per partition), join back.

    The partition and row ids are written once by a reliable checkpoint (to
    the shared folder of ``spark.checkpoint.dir``): computed twice, the sort
    could be split into partitions differently each time."""
    from pyspark.sql import Window

    ordered = df.orderBy(order_col).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_rid"),
    ).checkpoint(eager=True)
    parts = ordered.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_rid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    j = ordered.join(bounded_broadcast(offsets), "_part")
    rank = F.col("_offset") + F.col("_rid") - F.col("_first") + F.lit(start)
    return j.select(*df.columns, rank.cast("long").alias(name))
