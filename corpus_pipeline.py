"""From raw documents to training data: filter, deduplicate, redact, mix, encode.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is
written and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codetally.llm import mixing, near_duplicates, pieces, repetition, secrets
from codetally.session import new_work_dir, write_table
from codetally.sources.tables import read_table

# Documents are long rows: a task hands them to Python in batches of this many,
# so that few of them are in memory at a time.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size, which applies when a stage is written.
    ``run`` restores it; who calls stages one by one restores it after the write."""
    rows = int(spark.conf.get(BATCH_SETTING))
    if rows <= 0 or rows > BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Only documents that pass the quality rules."""
    _use_small_batches(spark)
    return repetition.keep_good_texts(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    _use_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs, new_work_dir(spark, "drop_near_duplicates"))


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, with its secrets replaced."""
    _use_small_batches(spark)
    return secrets.redact_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixing.mix_documents(docs, new_work_dir(spark, "mix_documents"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document."""
    _use_small_batches(spark)
    return pieces.encode_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("secrets", redact),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    work_dir = new_work_dir(spark, "corpus_pipeline")
    before = spark.conf.get(BATCH_SETTING)
    try:
        for number, (_, stage) in enumerate(STAGES):
            docs = write_table(stage(spark, docs, tables_dir), f"{work_dir}/{number}")
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
