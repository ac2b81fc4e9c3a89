"""Per-repository aggregates and the repository report.

The six report metrics come from one ``groupBy(repository_url)`` over the
ok files.  Sums and counts are carried and divided at the end, so Spark's
partial (map-side) aggregation does most of the work before the shuffle;
a repository holding a large share of all files therefore sends one partial
row per task, not one row per file.  Libraries are collected as a set, which
stays bounded by the number of distinct names, not files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetally.functions import text as T

REPORT_COLUMNS = [
    "repository_url", "number_of_lines", "libraries", "nesting_factor",
    "code_duplication", "average_parameters", "average_variables",
]


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def repo_totals(stats: DataFrame) -> DataFrame:
    """Carried sums and counts per repository over its ok files."""
    ok = stats.where(F.col("status") == "ok")
    # One row per (file, library), or one with NULL for a file without any;
    # the numeric columns are counted on the first row of each file only.
    rows = ok.select(
        "repository_url", "num_lines", "num_vars", "funcs", "loop_depth", "duplicate_code",
        F.posexplode_outer("libraries").alias("lib_pos", "library"),
    )
    first = F.coalesce(F.col("lib_pos"), F.lit(0)) == 0

    def once(c):
        return F.sum(F.when(first, c))

    return rows.groupBy("repository_url").agg(
        once(F.lit(1)).alias("n_files"),
        once(F.col("num_lines")).alias("lines"),
        once(F.col("loop_depth.sum_of_loops")).alias("loop_sum"),
        once(F.col("loop_depth.number_of_loops")).alias("loop_heights"),
        once(F.col("duplicate_code.ratio")).alias("ratio_sum"),
        once(F.col("funcs.num_params")).alias("params"),
        once(F.col("funcs.num_funcs")).alias("funcs"),
        once(F.col("num_vars")).alias("vars"),
        F.collect_set("library").alias("libs"),
    )


def repo_metrics(stats: DataFrame) -> DataFrame:
    """The six metrics for every repository that has at least one ok file."""
    t = repo_totals(stats)
    return t.select(
        "repository_url",
        F.col("lines").cast("long").alias("number_of_lines"),
        F.sort_array("libs").alias("libraries"),
        _ratio(F.col("loop_sum"), F.col("loop_heights")).alias("nesting_factor"),
        _ratio(F.col("ratio_sum"), F.col("n_files")).alias("code_duplication"),
        _ratio(F.col("params"), F.col("funcs")).alias("average_parameters"),
        _ratio(F.col("vars"), F.col("n_files")).alias("average_variables"),
    )


def zero_filled(keys: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join metrics onto ``keys`` (which has ``repository_url``); a key
    without metrics gets 0 and [] (a failed fetch, no usable file, a blank or
    unknown URL)."""
    j = keys.join(metrics, "repository_url", "left")
    fills = {
        "number_of_lines": F.lit(0).cast("long"),
        "libraries": F.array().cast("array<string>"),
    }
    out = []
    for c in keys.columns:
        out.append(F.col(c))
    for c in REPORT_COLUMNS[1:]:
        out.append(F.coalesce(F.col(c), fills.get(c, F.lit(0.0))).alias(c))
    return j.select(*out)


def listed_urls(repo_urls: DataFrame) -> DataFrame:
    """Each line of the URL list with its stripped URL."""
    return repo_urls.select("line_id", T.py_strip("value").alias("repository_url"))


def repo_report(repo_urls: DataFrame, stats: DataFrame) -> DataFrame:
    """One report row per line of the URL list."""
    return zero_filled(listed_urls(repo_urls), repo_metrics(stats))


def repositories(source_files: DataFrame) -> DataFrame:
    """Distinct repository URLs of the landed trees."""
    return source_files.select("repository_url").distinct()


def per_repository(source_files: DataFrame, stats: DataFrame, columns: list[str]) -> DataFrame:
    """Selected report metrics for every landed repository."""
    full = zero_filled(repositories(source_files), repo_metrics(stats))
    return full.select("repository_url", *columns)


def repo_file_outcomes(source_files: DataFrame, stats: DataFrame) -> DataFrame:
    """Python files found per repository and those that did not fail."""
    counts = stats.groupBy("repository_url").agg(
        F.count_if(F.col("status").isin("ok", "empty")).alias("files_not_failed"),
        F.count("*").alias("files_found"),
    )
    j = repositories(source_files).join(counts, "repository_url", "left")
    return j.select(
        "repository_url",
        F.coalesce("files_not_failed", F.lit(0)).cast("long").alias("files_not_failed"),
        F.coalesce("files_found", F.lit(0)).cast("long").alias("files_found"),
    )


def repo_zero_fill(repo_urls: DataFrame, source_files: DataFrame, stats: DataFrame) -> DataFrame:
    """Every listed line with its number of ok files and its fetch error."""
    ok_counts = stats.where(F.col("status") == "ok").groupBy("repository_url").agg(
        F.count("*").alias("n_ok_files")
    )
    failures = (
        source_files.where(F.col("fetch_error").isNotNull())
        .groupBy("repository_url").agg(F.min("fetch_error").alias("fetch_error"))
    )
    j = listed_urls(repo_urls).join(ok_counts, "repository_url", "left").join(
        failures, "repository_url", "left"
    )
    return j.select(
        "line_id", "repository_url",
        F.coalesce("n_ok_files", F.lit(0)).cast("long").alias("n_ok_files"),
        "fetch_error",
    )


def library_repo_counts(stats: DataFrame) -> DataFrame:
    """How many repositories use each non-standard imported name."""
    pairs = (
        stats.where(F.col("status") == "ok")
        .select("repository_url", F.explode("libraries").alias("library"))
        .distinct()
    )
    return pairs.groupBy("library").agg(F.count("*").cast("long").alias("n_repositories"))
