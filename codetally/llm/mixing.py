"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the words in the mix.  Its documents stand in a
line, each as long as its expected number of copies; the line starts at one
random offset, and a document is taken once for every whole number that its
stretch crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codetally.llm.row_keys import keyed_rows
from codetally.session import bounded_broadcast, new_work_dir, write_table
from codetally.sources.tables import read_table

# Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# Size of the mix in relation to all words, and the most copies of a document.
MIX_SHARE = 1.5
MAX_COPIES = 2

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column | str) -> Column:
    """The number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def ranked(df: DataFrame, group: str | None, order: list[str], path: str, name: str = "rank") -> DataFrame:
    """Add the 0-based rank of each row within its ``group`` (null is a group).

    Rows are sorted in ranges over the whole table and written; a range's first
    rank follows from the sizes of those before it.  So a group of any size is
    spread over many tasks."""
    keys = ([group] if group else []) + order
    nulls_last = [F.col(k).asc_nulls_last() for k in keys]
    sorted_rows = write_table(
        df.repartitionByRange(*nulls_last).sortWithinPartitions(*nulls_last)
        .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")),
        path)
    group_key = F.struct(F.col(group).isNull(), F.coalesce(group, F.lit(""))) if group else F.lit(0)
    keyed = sorted_rows.withColumn("_group", group_key)
    sizes = keyed.groupBy("_group", "_range").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_group", "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return keyed.join(starts, ["_group", "_range"]).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(name))


def targets(sources: DataFrame, mix_share: float = MIX_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to ``sources`` (``source_size, weight``): words in
    proportion to the weights, at most ``max_copies`` times the source.

    What a full source leaves over goes to the others by weight, until none is
    above its limit.  Each turn is one aggregate over the sources."""
    limit = F.col("source_size") * F.lit(float(max_copies))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * mix_share
    level = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")).otherwise(0))).first()
        if not weight:
            break
        raised = (total - taken) / weight
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def copies(
    docs: DataFrame,
    weights: DataFrame,
    work_dir: str,
    mix_share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """``docs`` (``doc_id, source, size``, and maybe a ``key`` to tell equal rows apart) with ``source_size, target, copies``.

    ``weights`` has one row per source (null included): ``source, source_size,
    weight``.  Documents stand in order of size, so those taken are of all
    sizes and the words taken differ from the target by one document's at
    most.  Equal rows may differ in their copies; reruns agree.  Sources
    without words have a target of 0 and nothing is taken."""
    mixed = targets(weights, mix_share, max_copies).withColumnRenamed("source", "_source")
    order = ["size", "doc_id", *({"key"} & set(docs.columns))]
    in_line = ranked(docs, "source", order, f"{work_dir}/in_line", "_rank")
    joined = in_line.join(mixed, F.col("source").eqNullSafe(F.col("_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A fraction in [0, 1) that only depends on the source and the seed.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor((F.col("_rank") + 1) * rate + offset) - F.floor(F.col("_rank") * rate + offset)
    return joined.select(
        *docs.columns, "source_size", "target", F.least(crossed, F.ceil(rate)).cast("bigint").alias("copies"))


def ordered_weights(docs: DataFrame, work_dir: str) -> DataFrame:
    """``source, source_size, weight`` with ``WEIGHTS`` dealt in code-point
    order, null last."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = ranked(sizes, None, ["source"], f"{work_dir}/sources")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    return write_table(in_order.select("source", "source_size", weight.alias("weight")), f"{work_dir}/weights")


def _mixed(docs: DataFrame, work_dir: str) -> DataFrame:
    """``docs`` (``doc_id, source, text`` and maybe a ``key``) without the texts, and
    with what ``copies`` adds."""
    sized = write_table(docs.withColumn("size", n_words("text")).drop("text"), f"{work_dir}/sized")
    return copies(sized, ordered_weights(sized, work_dir), work_dir)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the words that the mix takes from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return _mixed(docs, new_work_dir(spark, "mixed_documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def mix_documents(docs: DataFrame, work_dir: str) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken.

    ``docs`` is a table as read from Parquet files, or rows without any file.  Rows
    are told apart by keys of their own, so doc_ids may repeat or be missing."""
    keyed = keyed_rows(docs, work_dir)
    taken = _mixed(keyed.select("row.doc_id", "row.source", "row.text", "key"), work_dir)
    changed = write_table(taken.where("copies <> 1").select("key", "copies"), f"{work_dir}/changed")
    number = F.coalesce("copies", F.lit(1)).cast("int")
    repeated = keyed.join(bounded_broadcast(changed), "key", "left").withColumn("copy", F.explode(F.array_repeat(F.lit(0), number)))
    return repeated.select("row.*")
