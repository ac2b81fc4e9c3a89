"""Functions copied within a repository, whatever their names and values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetally.session import bounded_broadcast

# Smaller functions look alike by chance.
MIN_STATEMENTS = 4


def function_clones(shapes: DataFrame, min_statements: int = MIN_STATEMENTS) -> DataFrame:
    """Each function whose shape another one of its repository has, with the number
    of those functions and the first of them.

    ``shapes`` is the written output of ``facts.function_shapes``.  A shape used
    very often is counted per task before it is moved, and functions find their
    group by a join that leaves them where they are while the groups are few."""
    functions = shapes.where(F.col("n_statements") >= min_statements)
    groups = functions.groupBy("repository_url", "shape").agg(
        F.count("*").alias("n_functions"), F.min(F.struct("file_id", "lineno", "col")).alias("first"),
    ).where(F.col("n_functions") > 1)
    return functions.join(bounded_broadcast(groups), ["repository_url", "shape"]).select(
        "file_id", "lineno", "col", "repository_url", "name", "n_functions",
        F.col("first.file_id").alias("first_file_id"), F.col("first.lineno").alias("first_lineno"),
        F.col("first.col").alias("first_col"))
