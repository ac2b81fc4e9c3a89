"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetally.session import write_table


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest one around it."""
    both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(
        F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = links.withColumnRenamed("high", "node").join(least, "node").where("low > least")
    return (
        moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(least.select("node", "least"))
        .distinct()
    )


def components(links: DataFrame, path: str) -> DataFrame:
    """``node, component`` for every linked node; ``component`` is the smallest
    node that it reaches.

    ``links`` has two BIGINT columns; order, repeats, self-links and nulls do
    not matter.  Stars are formed and merged until nothing changes, which takes
    about the logarithm of the longest chain; each step is a table under
    ``path``, so a lost executor repeats one step at most."""
    a, b = (F.col(c) for c in links.columns)
    table = write_table(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        f"{path}/start")
    state, step = None, 0
    while True:
        now = table.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return table.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                table.select("low", "low").distinct())
        state, step = now, step + 1
        table = write_table(_large_star(table), f"{path}/large_{step}")
        table = write_table(_small_star(table), f"{path}/small_{step}")
