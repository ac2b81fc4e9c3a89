"""Named Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_landing(source_files: DataFrame, path: str, n_files: int | None = None) -> DataFrame:
    """Write landed rows clustered by repository and return them read back.

    Rows are range-partitioned on ``(repository_url, file_id)`` and sorted
    the same way inside each file, so each file and row group covers a
    narrow range of repositories and a filter on ``repository_url`` skips
    the rest by their statistics.  Because ``file_id`` is part of the range
    key, a repository holding a large share of all rows is split over many
    files instead of landing in one.  ``n_files`` defaults to the number of
    partitions the input is read in, which follows its size."""
    n = n_files or source_files.rdd.getNumPartitions()
    (
        source_files.repartitionByRange(n, "repository_url", "file_id")
        .sortWithinPartitions("repository_url", "file_id")
        .write.mode("overwrite").parquet(path)
    )
    return source_files.sparkSession.read.parquet(path)
