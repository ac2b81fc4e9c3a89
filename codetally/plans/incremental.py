"""Keeping the report table current as new landings arrive.

The state holds the metrics of every landed repository, with the number and a
digest of the entries they were computed from.  Each run compares these with
the landed table, which reads only its key columns, and recomputes the
repositories whose entries differ, however late they arrived.  The report joins
the URL list to the metrics, so the list may change at any time.

Tables are written as a new version per run.  A run with nothing new leaves
metrics and report as they are, and a run that follows a stop takes up where that one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.operators import facts as X
from codetally.operators import file_metrics as M
from codetally.operators import files as P
from codetally.operators import repo_metrics as R
from codetally.session import bounded_broadcast, write_table


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, state_dir: str) -> list[int]:
    p, fs = _hadoop_fs(spark, state_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def _latest(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """The number and content of the last complete version under ``path``."""
    v = _versions(spark, path)
    return (v[-1], spark.read.parquet(f"{path}/v={v[-1]}")) if v else (0, None)


def current_report(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The latest complete version of the report table, if any."""
    return _latest(spark, f"{state_dir}/report")[1]


# What tells whether a repository's landed entries are still the same.
ENTRIES = ["repository_url", "n_entries", "entries_digest"]


def landed_entries(source_files: DataFrame) -> DataFrame:
    """Number and digest of each repository's distinct entries."""
    return source_files.select("repository_url", "file_id").distinct().groupBy("repository_url").agg(
        F.count("*").alias("n_entries"), F.bit_xor(F.xxhash64("file_id")).alias("entries_digest")
    )


def _update_metrics(
    spark: SparkSession, source_files: DataFrame, stdlib_modules: DataFrame, state_dir: str, version: int,
    known: DataFrame | None,
) -> DataFrame | None:
    """Write the metrics of all landed repositories, recomputing those that
    changed; None when none did."""
    landed = write_table(landed_entries(source_files), f"{state_dir}/landed/v={version}")
    changed = landed
    if known is not None:
        changed = landed.join(known, ENTRIES, "left_anti")
        if changed.isEmpty() and known.join(landed, ENTRIES, "left_anti").isEmpty():
            return None
    urls = bounded_broadcast(changed.select("repository_url"))
    files = P.files_to_parse(source_files.join(urls, "repository_url", "left_semi"))
    stats = write_table(
        M.file_stats(X.parse_coded(P.cleaned_files(files)), stdlib_modules),
        f"{state_dir}/stats/v={version}",
    )
    metrics = changed.join(R.repo_metrics(stats), "repository_url", "left")
    if known is not None:
        metrics = metrics.unionByName(known.join(landed, ENTRIES, "left_semi"))
    return write_table(metrics, f"{state_dir}/metrics/v={version}")


def update_report(
    spark: SparkSession,
    repo_urls: DataFrame,
    source_files: DataFrame,
    stdlib_modules: DataFrame,
    state_dir: str,
) -> DataFrame:
    """Bring the report table under ``state_dir`` up to date with the URL list
    and the landed rows in ``source_files``, and return it: one row per
    distinct URL of the list."""
    metrics_version, known = _latest(spark, f"{state_dir}/metrics")
    report_version, current = _latest(spark, f"{state_dir}/report")
    version = max(metrics_version, report_version) + 1
    metrics = _update_metrics(spark, source_files, stdlib_modules, state_dir, version, known)
    listed = R.listed_urls(repo_urls).select("repository_url").distinct()
    if metrics is None:
        if current is not None and report_version >= metrics_version:
            reported = current.select("repository_url")
            if listed.subtract(reported).isEmpty() and reported.subtract(listed).isEmpty():
                return current
        metrics = known
    return write_table(R.zero_filled(listed, metrics), f"{state_dir}/report/v={version}")


def incremental_repo_report(
    spark: SparkSession, repo_urls: DataFrame, landings: list[DataFrame], stdlib_modules: DataFrame,
    state_dir: str,
) -> DataFrame:
    """Apply ``landings`` (each the landed table as it stands after one more
    arrival) in order, then once more with nothing new; return the table."""
    table = None
    for landed in landings + landings[-1:]:
        table = update_report(spark, repo_urls, landed, stdlib_modules, state_dir)
    return table
