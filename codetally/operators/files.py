"""Selecting, validating and cleaning landed source files.

Input is the landed-tree table (``source_files``): one row per tree entry,
``content`` as raw bytes, and one row with ``path`` NULL and ``fetch_error``
set for a repository whose fetch failed.  A landing may have been loaded
twice, so rows with equal ``file_id`` are identical copies.

All steps here are built-in expressions; none needs Python.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetally.functions import text as T
from codetally.functions.sql_text import duckdb_strip
from codetally.session import bounded_broadcast

PYTHON_EXT = ".py"
# Parse tasks for each split of a scan.
TASKS_A_SPLIT = 16
# Of the files of a landed table, about so much for each parse task at most.
TASK_BYTES = 1 << 20


def is_python_entry(ext: str = PYTHON_EXT):
    """Predicate of a Python file entry: a regular file whose path, stripped
    of Python whitespace, ends in ``ext`` (case-sensitive)."""
    return (
        (F.col("entry_type") == "file")
        & F.col("path").isNotNull()
        & T.py_strip("path").endswith(ext)
    )


def distinct_files(df: DataFrame) -> DataFrame:
    """One row per ``file_id``; copies of a re-landed row collapse."""
    return df.dropDuplicates(["file_id"])


def extension_filter(source_files: DataFrame, ext: str = PYTHON_EXT) -> DataFrame:
    """Distinct entries that are Python files; the path is kept as landed."""
    return distinct_files(
        source_files.where(is_python_entry(ext)).select("file_id", "repository_url", "path")
    )


def source_file_validation(source_files: DataFrame, ext: str = PYTHON_EXT) -> DataFrame:
    """Every distinct entry with the reason it is quarantined, or NULL when
    it is accepted for analysis: ``fetch_failed``, ``symlink``, ``not_python``."""
    reason = (
        F.when(F.col("path").isNull() | F.col("fetch_error").isNotNull(), "fetch_failed")
        .when(F.col("entry_type") == "symlink", "symlink")
        .when(~is_python_entry(ext), "not_python")
    )
    return distinct_files(
        source_files.select("file_id", "repository_url", "path", reason.alias("reason"))
    )


def _has_places(table: DataFrame) -> bool:
    """Whether rows know their file and their place in it (Parquet scans do)."""
    try:
        table.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return False
    return True


def python_files(source_files: DataFrame, ext: str = PYTHON_EXT) -> DataFrame:
    """Distinct Python file entries with their bytes.

    Copies of a re-landed file are dropped here, before its text is read or
    parsed.  They are found by ``file_id`` alone, and each is known by its file and
    its place there, so contents stay where they are read while the repeated ids are
    few enough to broadcast.  Rows that come from no Parquet scan are shuffled."""
    columns = ["file_id", "repository_url", "path", "content"]
    found = source_files.where(is_python_entry(ext))
    if not _has_places(source_files):
        return distinct_files(found.select(*columns))
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    repeated = found.select("file_id", place).groupBy("file_id").agg(
        F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").select("file_id", "first")
    placed = found.select(*columns, place).join(bounded_broadcast(repeated), "file_id", "left")
    return placed.where(F.col("first").isNull() | (F.col("place") == F.col("first"))).select(*columns)


def _splits_of(table: DataFrame, size: int) -> int:
    """The number of splits if a scan of ``table`` had splits of ``size`` bytes; starts no job."""
    conf = table.sparkSession.conf
    wanted = {"spark.sql.files.maxPartitionBytes": str(size), "spark.sql.files.openCostInBytes": "0"}
    before = {key: conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            conf.set(key, value)
        return table.select("*").rdd.getNumPartitions()
    finally:
        for key, value in before.items():
            conf.set(key, value)


def files_to_parse(
    source_files: DataFrame, tasks_a_split: int = TASKS_A_SPLIT, task_bytes: int | None = TASK_BYTES,
) -> DataFrame:
    """``python_files``, dealt out in ``tasks_a_split`` tasks for each split of the scan,
    or one for every ``task_bytes`` of the table if that is more.

    Parsing takes far longer than reading, so the splits of a scan, which follow the
    compressed size and the layout of its files, would make few and long tasks.  Splits
    also grow with the table before they grow in number, hence ``task_bytes``; None is
    for a few rows of a large table."""
    files, cores = python_files(source_files), source_files.sparkSession.sparkContext.defaultParallelism
    tasks = max(4 * cores, tasks_a_split * source_files.rdd.getNumPartitions())
    if task_bytes:
        tasks = max(tasks, _splits_of(source_files, task_bytes))
    return files.repartition(tasks, "file_id")


def file_text_read(files: DataFrame) -> DataFrame:
    """Decoded text with universal newlines, or NULL and ``decode_error``."""
    text = T.universal_newlines(T.decode_utf8("content"))
    return files.select(
        "file_id",
        text.alias("text"),
        F.when(text.isNull(), "decode_error").otherwise("ok").alias("status"),
    )


def print_rewrite(files: DataFrame) -> DataFrame:
    """Decodable files with Python 2 print statements rewritten to calls."""
    read = file_text_read(files).where(F.col("text").isNotNull())
    return read.select("file_id", T.rewrite_print("text").alias("text"))


def blank_line_removal(files: DataFrame) -> DataFrame:
    """Rewritten text without blank lines, and the number of lines kept."""
    rewritten = print_rewrite(files)
    cleaned = T.drop_blank_lines("text")
    return rewritten.select(
        "file_id",
        cleaned.alias("text"),
        F.when(cleaned == "", F.lit(0)).otherwise(F.size(F.split(cleaned, "\n", -1)))
        .cast("long").alias("n_lines"),
    )


def cleaned_files(files: DataFrame, rewrite: bool = True) -> DataFrame:
    """Add ``cleaned`` (the text that is parsed) and ``pre_status``:
    ``decode_error`` or ``empty`` when the file is settled before parsing,
    NULL when it still has to be parsed."""
    cleaned = T.clean_source("content", rewrite=rewrite)
    return files.withColumn("cleaned", cleaned).withColumn(
        "pre_status",
        F.when(F.col("cleaned").isNull(), "decode_error").when(F.col("cleaned") == "", "empty"),
    )


def empty_file_filter(files: DataFrame) -> DataFrame:
    """For each decodable file, whether nothing is left after cleaning."""
    c = cleaned_files(files).where(F.col("cleaned").isNotNull())
    return c.select("file_id", (F.col("cleaned") == "").alias("is_empty"))


def line_normalize(files: DataFrame) -> DataFrame:
    """One row per line of each non-empty cleaned text, stripped and with
    every space removed; ``pos`` is the 1-based line number."""
    c = cleaned_files(files).where(F.col("pre_status").isNull())
    lines = c.select("file_id", F.posexplode(T.normalized_lines("cleaned")).alias("pos0", "line"))
    return lines.select("file_id", (F.col("pos0") + 1).cast("int").alias("pos"), "line")


def comment_line_filter(files: DataFrame) -> DataFrame:
    """Normalised lines that do not start with '#', renumbered per file;
    ``orig_pos`` keeps the line number before the comment lines were dropped."""
    c = cleaned_files(files).where(F.col("pre_status").isNull())
    numbered = F.transform(
        T.normalized_lines("cleaned"),
        lambda line, i: F.struct((i + 1).cast("int").alias("orig_pos"), line.alias("line")),
    )
    kept = F.filter(numbered, lambda x: ~x["line"].startswith("#"))
    exploded = c.select("file_id", F.posexplode(kept).alias("pos0", "x"))
    return exploded.select(
        "file_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("x.orig_pos").alias("orig_pos"),
        F.col("x.line").alias("line"),
    )


# Reference SQL (DuckDB, tables as views under their names).
EXTENSION_FILTER_SQL = f"""
SELECT DISTINCT file_id, repository_url, path
FROM source_files
WHERE entry_type = 'file' AND path IS NOT NULL AND ends_with({duckdb_strip('path')}, '.py')
"""

SOURCE_FILE_VALIDATION_SQL = f"""
SELECT DISTINCT file_id, repository_url, path,
  CASE WHEN path IS NULL OR fetch_error IS NOT NULL THEN 'fetch_failed'
       WHEN entry_type = 'symlink' THEN 'symlink'
       WHEN NOT (entry_type = 'file' AND ends_with({duckdb_strip('path')}, '.py')) THEN 'not_python'
  END AS reason
FROM source_files
"""

# The cleaning steps in DuckDB, as CTEs over the distinct Python files.
# DuckDB's regular expressions have no lookahead, so the print rule is
# spelled in two passes: the group starts with a non-space, or with a space
# and then anything but 'e'; the one case left, a lone space at the end of
# a line or text, is the second pass.  A match runs to the end of its line,
# so the passes never meet.
_SQL_LINE_BREAK = "\\r\\n|[\\n\\r\\x0b\\x0c\\x1c\\x1d\\x1e\\x{85}\\x{2028}\\x{2029}]"
_CLEANING_CTES = f"""
py AS (
  SELECT DISTINCT file_id, content FROM source_files
  WHERE entry_type = 'file' AND path IS NOT NULL AND ends_with({duckdb_strip('path')}, '.py')),
rd AS (
  SELECT file_id, regexp_replace(try(decode(content)), '\\r\\n?', chr(10), 'g') AS text FROM py),
pr AS (
  SELECT file_id, regexp_replace(
    regexp_replace(text, 'print ([^ \\n][^\\n]*| [^e\\n][^\\n]*)', 'print(\\1)', 'g'),
    'print  (\\n|$)', 'print( )\\1', 'g') AS text
  FROM rd WHERE text IS NOT NULL),
cl AS (
  SELECT file_id, array_to_string(list_filter(
    regexp_split_to_array(text, '{_SQL_LINE_BREAK}'), lambda x: {duckdb_strip('x')} <> ''), chr(10)) AS text
  FROM pr),
nl AS (
  SELECT file_id, list_transform(string_split(text, chr(10)),
    lambda x: replace({duckdb_strip('x')}, ' ', '')) AS l
  FROM cl WHERE text <> ''),
rows AS (
  SELECT file_id, unnest(range(1, len(l) + 1))::INT AS pos, unnest(l) AS line FROM nl)
"""

FILE_TEXT_READ_SQL = f"""
WITH {_CLEANING_CTES}
SELECT file_id, text, CASE WHEN text IS NULL THEN 'decode_error' ELSE 'ok' END AS status FROM rd
"""

PRINT_REWRITE_SQL = f"WITH {_CLEANING_CTES} SELECT file_id, text FROM pr"

BLANK_LINE_REMOVAL_SQL = f"""
WITH {_CLEANING_CTES}
SELECT file_id, text,
  (CASE WHEN text = '' THEN 0 ELSE len(string_split(text, chr(10))) END)::BIGINT AS n_lines
FROM cl
"""

EMPTY_FILE_FILTER_SQL = f"WITH {_CLEANING_CTES} SELECT file_id, text = '' AS is_empty FROM cl"

LINE_NORMALIZE_SQL = f"WITH {_CLEANING_CTES} SELECT file_id, pos, line FROM rows"

COMMENT_LINE_FILTER_SQL = f"""
WITH {_CLEANING_CTES}
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY pos))::INT AS pos,
  pos AS orig_pos, line
FROM rows WHERE NOT starts_with(line, '#')
"""
