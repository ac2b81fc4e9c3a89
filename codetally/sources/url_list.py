"""A text file of repository URLs, one record per line.

Blank and repeated lines are kept as they are; a line ends at LF, CRLF or a
lone CR (the line reader's default).  The file is read in parallel splits;
line numbers come from per-split line counts turned into offsets, so no task
ever holds the whole file and no global sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetally.session import bounded_broadcast


def url_list_scan(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (1-based, within its file), ``value`` and ``file`` for
    every line of the text file(s) at ``path``."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
    )
    # Within a split, lines are read in order and get consecutive ids.
    blocks = lines.groupBy("file", "block").agg(
        F.count("*").alias("n"), F.min("rid").alias("first_rid")
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file", "block", "first_rid", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    numbered = lines.join(bounded_broadcast(offsets), ["file", "block"])
    return numbered.select(
        (F.col("offset") + F.col("rid") - F.col("first_rid") + 1).cast("long").alias("line_no"),
        "value",
        "file",
    )
