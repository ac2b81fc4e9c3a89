"""Packages that repositories use together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetally.session import bounded_broadcast

# A pair counts from so many percent of the repositories on.
MIN_PERCENT = 1


def library_associations(packages: DataFrame, min_percent: float = MIN_PERCENT) -> DataFrame:
    """Per pair of packages that enough repositories use both of, the strength of
    their association.

    ``packages`` is a written table of the distinct ``repository_url, package``.
    Packages that are too rare for any pair are dropped first.  What is left of a
    repository is a short list, however many repositories there are, and its pairs
    are counted within each task before they are moved."""
    n = packages.select("repository_url").distinct().count()
    used = packages.groupBy("package").agg(F.count("*").alias("uses")).where(F.col("uses") * 100 >= n * F.lit(min_percent))
    lists = packages.join(bounded_broadcast(used), "package").groupBy("repository_url").agg(
        F.sort_array(F.collect_list(F.struct("package", "uses"))).alias("l"))
    pairs = F.flatten(F.transform("l", lambda a, i: F.transform(
        F.slice("l", i + 2, F.size("l")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counted = lists.select(F.explode(pairs).alias("p")).groupBy("p").agg(F.count("*").alias("n_both")).where(
        F.col("n_both") * 100 >= n * F.lit(min_percent))
    n_both, n_a, n_b = F.col("n_both"), F.col("p.a.uses"), F.col("p.b.uses")
    return counted.select(
        F.col("p.a.package").alias("package_a"), F.col("p.b.package").alias("package_b"), "n_both",
        n_a.alias("n_a"), n_b.alias("n_b"), (n_both / n_a).alias("confidence_ab"), (n_both / n_b).alias("confidence_ba"),
        (n_both * n / (n_a * n_b)).alias("lift"))
