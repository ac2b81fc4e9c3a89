"""Analysing queued URLs as a stream.

The queue table is read with ``readStream``; ``trigger(availableNow=True)``
drains what is queued and stops.  Each micro-batch looks up its messages'
repositories in the landed files, so only those repositories are parsed.
A micro-batch naming at most ``PUSHED_LOOKUP_MAX`` repositories looks them
up with a literal ``isin`` filter, which reaches the Parquet scan: when the
landed files are written sorted by ``repository_url`` (see
``codetally.sources.tables.write_landing``), row-group statistics skip all
other repositories instead of reading the whole table per micro-batch.
Larger micro-batches use a size-checked broadcast semi-join.  Each batch
computes its reports exactly as the batch report does, and writes the rows to ``results/batch_id=<id>`` with
overwrite.  A batch that is re-run after a stop therefore replaces its own
output, and Spark's checkpoint decides which batches are still to run:
no message is lost and none appears twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.operators import facts as X
from codetally.operators import file_metrics as M
from codetally.operators import files as P
from codetally.operators import repo_metrics as R
from codetally.operators.results import queued_urls
from codetally.session import bounded_broadcast

QUEUE_SCHEMA = "msg_id BIGINT, body BINARY, published_at TIMESTAMP, redelivered BOOLEAN"


# Largest number of repositories a micro-batch looks up with a pushed filter.
PUSHED_LOOKUP_MAX = 1000


def landed_rows_of(source_files: DataFrame, wanted: DataFrame) -> DataFrame:
    """The landed rows of the repositories in ``wanted`` (``repository_url``).

    At most ``PUSHED_LOOKUP_MAX`` names (checked by fetching one more) become
    an ``isin`` filter pushed to the scan; more stay a semi-join."""
    names = [r["repository_url"] for r in wanted.limit(PUSHED_LOOKUP_MAX + 1).collect()]
    if len(names) <= PUSHED_LOOKUP_MAX:
        return source_files.where(F.col("repository_url").isin(names))
    joined = source_files.join(bounded_broadcast(wanted), "repository_url", "left_semi")
    return joined.select(*source_files.columns)


def analyze_messages(messages: DataFrame, source_files: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Report rows for queued messages, one per message."""
    urls = queued_urls(messages)
    wanted = urls.select("repository_url").where(F.col("repository_url").isNotNull()).distinct()
    landed = landed_rows_of(source_files, wanted)
    parsed = X.parse_coded(P.cleaned_files(P.files_to_parse(landed, task_bytes=None)))
    stats = M.file_stats(parsed, stdlib)
    return R.zero_filled(urls, R.repo_metrics(stats))


def batch_writer(
    source_files: DataFrame, stdlib: DataFrame, results_path: str
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: analyse one micro-batch and overwrite
    its own partition of the results table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = analyze_messages(batch, source_files, stdlib)
        rows.write.mode("overwrite").parquet(f"{results_path}/batch_id={batch_id}")

    return write


def run_queue_stream(
    spark: SparkSession,
    queue_dir: str,
    writer: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Drain the queue folder through ``writer`` and stop."""
    stream = (
        spark.readStream.schema(QUEUE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(queue_dir)
    )
    query = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_analyze(
    spark: SparkSession,
    queue_dir: str,
    source_files: DataFrame,
    stdlib: DataFrame,
    out_dir: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Drain the queue, appending one results partition per micro-batch;
    return the results table.  Restarting with the same ``out_dir`` resumes
    from the checkpoint."""
    results = f"{out_dir}/results"
    run_queue_stream(
        spark, queue_dir, batch_writer(source_files, stdlib, results),
        f"{out_dir}/checkpoint", max_files_per_trigger,
    )
    return read_results(spark, results)


def read_results(spark: SparkSession, results_path: str) -> DataFrame:
    """The results table without its batch partition column."""
    return spark.read.parquet(results_path).drop("batch_id")
