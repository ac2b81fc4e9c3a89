"""The state of a whole analysis run: lost work, and how its results are distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codetally.functions import text as T
from codetally.operators import results as J
from codetally.session import bounded_broadcast, write_table

PERCENTILES = (10, 25, 50, 75, 90, 99)


def run_reconciliation(
    repo_urls: DataFrame, url_queue: DataFrame, fetch_attempts: DataFrame, source_files: DataFrame, result_messages: DataFrame,
) -> DataFrame:
    """Per repository found in any table, how far it got from the URL list to a report.

    Each table gives rows of one common form, of which one aggregate over their
    union makes one row per repository.  Landed entries are counted by the number
    of rows with a ``file_id`` of their own, so a large repository is spread over many tasks."""
    yes = F.lit(True)
    attempts = fetch_attempts.select(
        "repository_url", F.struct("started_at", "attempt_id", "outcome").alias("attempt"))
    landed = source_files.where(F.col("path").isNotNull() & F.col("fetch_error").isNull())
    reports = J.valid_results(result_messages).select(
        "repository_url", F.struct("published_at", "delivery_tag", "number_of_lines").alias("report"))
    rows = repo_urls.select(T.py_strip("value").alias("repository_url"), yes.alias("listed"))
    for part in (
        J.queued_urls(url_queue).select("repository_url", yes.alias("queued")), attempts,
        source_files.select("repository_url").distinct(),
        landed.select("repository_url", "file_id").distinct().select("repository_url", F.lit(1).alias("entry")), reports,
    ):
        rows = rows.unionByName(part, allowMissingColumns=True)
    per_url = rows.where(T.py_strip("repository_url") != "").groupBy("repository_url").agg(
        F.count("listed").alias("listed"), F.count("queued").alias("queued"), F.max("attempt").alias("attempt"),
        F.count("entry").alias("n_entries"), F.max("report").alias("report"))
    lines, outcome = F.col("report.number_of_lines"), F.col("attempt.outcome")
    state = (
        F.when(F.col("listed") == 0, "unlisted").when(F.col("queued") == 0, "not_queued")
        .when(F.col("attempt").isNull(), "not_fetched").when(~outcome.eqNullSafe("ok"), "fetch_failed")
        .when(F.col("n_entries") == 0, "no_files").when(lines.isNull(), "not_reported")
        .when(lines == 0, "zero_report").otherwise("done"))
    return per_url.select(
        "repository_url", (F.col("listed") > 0).alias("listed"), (F.col("queued") > 0).alias("queued"),
        outcome.alias("last_fetch"), "n_entries", lines.alias("reported_lines"), state.alias("state"))


def metric_distribution(reports: DataFrame, work_dir: str) -> DataFrame:
    """How each metric is distributed over all ``reports`` (one per repository)
    that have lines: mean, extremes and exact percentiles.

    A percentile is the smallest value that at least so many percent do not
    exceed.  Equal values are counted first.  The counts are sorted in ranges over
    many tasks, and a range's place follows from the sizes of those before it."""
    metrics = {
        "number_of_lines": F.col("number_of_lines"), "n_libraries": F.size("libraries"), "nesting_factor": F.col("nesting_factor"),
        "code_duplication": F.col("code_duplication"), "average_parameters": F.col("average_parameters"),
        "average_variables": F.col("average_variables"),
    }
    values = F.map_from_arrays(F.array(*map(F.lit, metrics)), F.array(*(c.cast("double") for c in metrics.values())))
    counts = reports.where("number_of_lines > 0").select(F.explode(values).alias("metric", "value")).groupBy("metric", "value").agg(
        F.count("*").alias("n"))
    ranges = write_table(
        counts.repartitionByRange("metric", "value").withColumn("range", F.spark_partition_id()), f"{work_dir}/counts")
    sizes = ranges.groupBy("metric", "range").agg(F.sum("n").alias("size"))
    before = Window.partitionBy("metric").orderBy("range")
    starts = sizes.select(
        "metric", "range", (F.sum("size").over(before) - F.col("size")).alias("start"),
        F.sum("size").over(Window.partitionBy("metric")).alias("total"))
    inside = Window.partitionBy("metric", "range").orderBy("value")
    reached = ranges.join(bounded_broadcast(starts), ["metric", "range"]).withColumn("below", F.col("start") + F.sum("n").over(inside))
    measured = reached.groupBy("metric").agg(
        F.first("total").alias("n_repositories"), (F.sum(F.col("value") * F.col("n")) / F.first("total")).alias("mean"),
        F.min("value").alias("minimum"),
        *(F.min(F.when(F.col("below") * 100 >= F.col("total") * q, F.col("value"))).alias(f"p{q}") for q in PERCENTILES),
        F.max("value").alias("maximum"))
    names = reports.sparkSession.createDataFrame([(m,) for m in metrics], "metric STRING")
    return names.join(measured, "metric", "left").fillna(0, ["n_repositories"])
