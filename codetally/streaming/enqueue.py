"""Seeding the work queue from the URL list.

Only URLs that are not queued yet are added, each once, so re-running the
seed after a partial drain never queues a repository twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetally.functions import text as T
from codetally.operators.results import queued_urls
from codetally.session import with_row_number, write_table


def new_queue_entries(repo_urls: DataFrame, url_queue: DataFrame) -> DataFrame:
    """Distinct list URLs (blank included) that no queued body equals, with
    the first line that holds each."""
    listed = repo_urls.select("line_id", T.py_strip("value").alias("repository_url"))
    per_url = listed.groupBy("repository_url").agg(F.min("line_id").alias("first_line_id"))
    queued = queued_urls(url_queue).where(F.col("repository_url").isNotNull())
    return per_url.join(queued.select("repository_url").distinct(), "repository_url", "left_anti")


def as_messages(entries: DataFrame, first_id: int) -> DataFrame:
    """Queue rows for new entries: body is the URL plus LF, message ids
    ``first_id, first_id + 1, ...`` in list order."""
    numbered = with_row_number(entries, "first_line_id", "msg_id", start=first_id)
    return numbered.select(
        "msg_id",
        F.encode(F.concat("repository_url", F.lit("\n")), "UTF-8").alias("body"),
        F.current_timestamp().alias("published_at"),
        F.lit(False).alias("redelivered"),
    )


def url_enqueue(repo_urls: DataFrame, url_queue: DataFrame, queue_path: str, work_dir: str) -> DataFrame:
    """Append the new URLs to the queue table at ``queue_path`` and return
    the entries added.  A second run finds nothing new and appends nothing.

    The entries are written to ``work_dir`` first, so what is appended and
    what is returned are the same rows even though the queue then grows."""
    entries = write_table(new_queue_entries(repo_urls, url_queue), f"{work_dir}/entries")
    top = url_queue.agg(F.max("msg_id").alias("top")).first()["top"] or 0
    as_messages(entries, top + 1).write.mode("append").parquet(queue_path)
    return entries
