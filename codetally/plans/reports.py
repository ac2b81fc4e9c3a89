"""Repository report jobs over a folder of landed tables.

``repo_report`` is the main job.  It runs in three written steps, so each
file is parsed exactly once and a lost executor only recomputes its own
step:

1. per-file statistics of every Python file -> ``file_stats``
2. the files that are not ``ok``, with their status -> ``rejected_files``
3. one report row per line of the URL list -> ``report``

Tables are written under the cluster's shared folder
(``spark.checkpoint.dir``), or under ``out_dir`` when given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.operators import facts as X
from codetally.operators import file_metrics as M
from codetally.operators import files as P
from codetally.operators import repo_metrics as R
from codetally.session import new_work_dir, write_table
from codetally.sources.tables import read_table


def parsed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct Python file, cleaned and parsed once."""
    source_files = read_table(spark, tables_dir, "source_files")
    return X.parse_coded(P.cleaned_files(P.files_to_parse(source_files)))


def compute_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-file statistics record of every distinct Python file (lazy)."""
    stdlib = read_table(spark, tables_dir, "stdlib_modules")
    return M.file_stats(parsed_files(spark, tables_dir), stdlib)


def write_file_stats(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the per-file statistics and the reject table; return the former."""
    stats = write_table(compute_file_stats(spark, tables_dir), f"{out_dir}/file_stats")
    write_table(
        stats.where(F.col("status") != "ok").select("file_id", "repository_url", "path", "status"),
        f"{out_dir}/rejected_files",
    )
    return stats


def repo_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per line of the URL list, the seven-field report of its repository."""
    out_dir = out_dir or new_work_dir(spark, "repo_report")
    stats = write_file_stats(spark, tables_dir, out_dir)
    repo_urls = read_table(spark, tables_dir, "repo_urls")
    return write_table(R.repo_report(repo_urls, stats), f"{out_dir}/report")


def file_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per Python file, its status and the complete statistics record."""
    out_dir = out_dir or new_work_dir(spark, "file_stats")
    return write_file_stats(spark, tables_dir, out_dir)
