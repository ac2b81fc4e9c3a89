"""Keys that tell the rows of a table apart, whatever their columns hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codetally.session import bounded_broadcast, write_table


def keyed_rows(docs: DataFrame, work_dir: str) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``key``, a number of its own for each row.

    It follows from the file that a row is in and its place there, so every read
    gives the same.  Only rows that are in no file yet are written first."""
    if not docs.inputFiles():
        docs = write_table(docs, f"{work_dir}/docs")
    path = F.col("_metadata.file_path").alias("path")
    numbered = F.row_number().over(Window.orderBy("path")).alias("file")  # one row for each file
    files = write_table(docs.select(path).distinct().select("path", numbered), f"{work_dir}/files")
    placed = docs.select(F.struct("*").alias("row"), path, F.col("_metadata.row_index").alias("at"))
    key = F.shiftleft(F.col("file").cast("bigint"), 40) + F.col("at")
    return placed.join(bounded_broadcast(files), "path").select("row", key.alias("key"))


def one_row_each(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with one row per ``key``: the smallest by its other columns.  Only
    rows whose key repeats are shuffled."""
    others = [c for c in rows.columns if c != key]
    repeated = bounded_broadcast(rows.groupBy(key).count().where("count > 1").select(key))
    least = rows.join(repeated, key, "left_semi").groupBy(key).agg(F.min(F.struct(*others)).alias("row"))
    return rows.join(repeated, key, "left_anti").select(key, *others).union(least.select(key, *(f"row.{c}" for c in others)))
