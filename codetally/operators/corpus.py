"""Corpus-wide summaries and cross-file duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetally.functions import text as T
from codetally.operators import fetch_log as L
from codetally.session import bounded_broadcast, write_table

STATUSES = ["ok", "empty", "no_code", "syntax_error", "decode_error"]


def corpus_totals(repo_urls: DataFrame, source_files: DataFrame, stats: DataFrame) -> DataFrame:
    """One row: URLs, repositories, failed fetches, files by status, lines.

    The three inputs are tagged and unioned, then reduced by one global
    aggregate (partial per task, so the final step sees one row per task)."""
    urls = L.listed_repositories(repo_urls).select(
        F.lit("url").alias("kind"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("long").alias("num_lines"), F.lit(None).cast("int").alias("failed"),
    )
    repos = source_files.groupBy("repository_url").agg(
        F.max(F.col("fetch_error").isNotNull().cast("int")).alias("failed")
    ).select(
        F.lit("repo").alias("kind"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("long").alias("num_lines"), "failed",
    )
    files = stats.select(
        F.lit("file").alias("kind"), "status", "num_lines", F.lit(None).cast("int").alias("failed")
    )
    kind, status = F.col("kind"), F.col("status")
    totals = urls.unionByName(repos).unionByName(files).agg(
        F.count_if(kind == "url").alias("n_urls"),
        F.count_if(kind == "repo").alias("n_repositories"),
        F.count_if((kind == "repo") & (F.col("failed") == 1)).alias("n_fetch_failed"),
        F.count_if(kind == "file").alias("n_python_files"),
        *[F.count_if((kind == "file") & (status == s)).alias(f"n_{s}") for s in STATUSES],
        F.sum(F.when((kind == "file") & (status == "ok"), F.col("num_lines"))).alias("total_lines"),
    )
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in totals.columns])


def _blocks(code: DataFrame) -> DataFrame:
    """Every block of four code lines with a 64-bit hash of its text."""
    blocks = code.select("repository_url", "file_id", F.explode_outer(T.shingles("code")).alias("shingle"))
    return blocks.where(F.col("shingle").isNotNull()).withColumn("hash", F.xxhash64("shingle"))


def repo_duplicate_blocks(code: DataFrame, work_dir: str) -> DataFrame:
    """Blocks of four code lines that occur in two or more files of the same repository.

    ``code`` is a written table of each file's code lines (``file_metrics.file_code``).
    Most blocks are in one file only, so hashes are compared first (and written under
    ``work_dir``); text is moved and counted exactly only where a hash occurs in
    several files.  That count is by (repository, block, file) first, so that a block
    pasted into very many files of one repository is spread over many tasks."""
    several = write_table(
        _blocks(code).groupBy("repository_url", "hash").agg(F.min("file_id").alias("first"), F.max("file_id").alias("last"))
        .where("first <> last").select("repository_url", "hash"), f"{work_dir}/repeated")
    per_file = _blocks(code).join(bounded_broadcast(several), ["repository_url", "hash"], "left_semi").groupBy(
        "repository_url", "shingle", "file_id").agg(F.count("*").alias("n"))
    per_block = per_file.groupBy("repository_url", "shingle").agg(
        F.count("*").cast("long").alias("n_files"), F.sum("n").cast("long").alias("n_occurrences")
    )
    return per_block.where(F.col("n_files") >= 2)
