"""Per-file metrics over the parsed facts.

All metrics are array expressions over each file's facts, so they are computed
in the same stage as the parse and nothing is shuffled after it.  Re-landed
copies are gone before the parse (see ``files.python_files``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codetally.functions import text as T
from codetally.session import bounded_broadcast

STDLIB_VERSION = "2.7"

STATS_SCHEMA = (
    "file_id BIGINT, repository_url STRING, path STRING, status STRING, num_lines BIGINT, "
    "libraries ARRAY<STRING>, num_vars BIGINT, "
    "funcs STRUCT<num_funcs: BIGINT, num_params: BIGINT>, "
    "loop_depth STRUCT<sum_of_loops: BIGINT, number_of_loops: BIGINT, average: BIGINT>, "
    "duplicate_code STRUCT<size: BIGINT, ratio: DOUBLE>"
)


def stdlib_names(stdlib_modules: DataFrame, version: str = STDLIB_VERSION) -> DataFrame:
    """Standard-library module names of one Python version, as ``name``."""
    return (
        stdlib_modules.where(F.col("python_version") == version)
        .select(F.col("module").alias("name"))
        .distinct()
    )


def _sum_field(arr: Column, field: str) -> Column:
    return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x[field])


def loop_entries(loops: Column) -> Column:
    """Signed height entries: +1 at each loop's height, -1 at each absorbed one."""
    return F.flatten(F.transform(loops, lambda l: F.concat(
        F.array(F.struct(l["height"].alias("h"), F.lit(1).alias("w"))),
        F.transform(l["absorbed"], lambda a: F.struct(a.alias("h"), F.lit(-1).alias("w"))),
    )))


def loop_histogram(entries: Column) -> Column:
    """Net number of loops per height from ``loop_entries`` (a column
    reference); heights whose net count is at or below 0 are dropped."""
    heights = F.array_distinct(F.transform(entries, lambda e: e["h"]))
    buckets = F.transform(heights, lambda h: F.struct(
        h.alias("height"),
        F.aggregate(entries, F.lit(0).cast("long"),
                    lambda acc, e: acc + F.when(e["h"] == h, e["w"]).otherwise(0)).alias("n"),
    ))
    return F.filter(buckets, lambda b: b["n"] > 0)


def loop_summary(hist: Column, n_comp: Column) -> Column:
    """``sum_of_loops`` (height times count), ``number_of_loops`` (distinct
    heights) and ``average`` from a histogram column; without histogram rows
    both counts fall back to ``n_comp``, the number of comprehension clauses."""
    has = F.size(hist) > 0
    total = F.aggregate(hist, F.lit(0).cast("long"), lambda acc, b: acc + b["height"] * b["n"])
    return F.struct(
        F.when(has, total).otherwise(n_comp).alias("sum_of_loops"),
        F.when(has, F.size(hist).cast("long")).otherwise(n_comp).alias("number_of_loops"),
        F.when(has, F.greatest(F.lit(1), F.size(hist)).cast("long")).otherwise(F.lit(1).cast("long"))
        .alias("average"),
    )


def file_stats(parsed: DataFrame, stdlib_modules: DataFrame) -> DataFrame:
    """The complete statistics record of every distinct Python file.

    ``parsed`` is ``facts.parse_coded`` output.  Files that are not ``ok`` keep
    their row with NULL statistics.  Intermediate arrays are named columns of
    their own projection, so each is computed once."""
    ok = F.col("status") == "ok"
    arrays = parsed.select(
        "file_id", "repository_url", "path", "status", "facts",
        F.when(ok, T.code_lines("cleaned")).alias("code"),
        F.when(ok, loop_entries(F.col("facts.loops"))).alias("entries"),
    )
    staged = arrays.select(
        "file_id", "repository_url", "path", "status", "facts",
        T.duplicate_size("code").alias("dup_size"),
        loop_histogram(F.col("entries")).alias("hist"),
    )
    facts = F.col("facts")
    num_lines = facts["num_lines"].cast("long")
    names = F.array_compact(F.transform(facts["imports"], lambda i: i["name"]))
    # One array of a few hundred names, computed once for the whole query.
    standard = stdlib_names(stdlib_modules).agg(F.collect_set("name")).scalar()
    return staged.select(
        "file_id", "repository_url", "path", "status",
        F.when(ok, num_lines).alias("num_lines"),
        F.when(ok, F.sort_array(F.array_except(names, standard))).alias("libraries"),
        F.when(ok, _sum_field(facts["assigns"], "n_vars")).alias("num_vars"),
        F.when(ok, F.struct(
            F.size(facts["functions"]).cast("long").alias("num_funcs"),
            _sum_field(facts["functions"], "n_params").alias("num_params"),
        )).alias("funcs"),
        F.when(ok, loop_summary(F.col("hist"), F.size(facts["comprehensions"]).cast("long")))
        .alias("loop_depth"),
        F.when(ok, F.struct(
            F.col("dup_size").alias("size"),
            F.least(F.lit(1.0), F.try_divide(F.col("dup_size"), num_lines)).alias("ratio"),
        )).alias("duplicate_code"),
    )


def ok_stats(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("status") == "ok")


def file_code_lines(stats: DataFrame) -> DataFrame:
    return ok_stats(stats).select("file_id", "num_lines")


def file_libraries(stats: DataFrame) -> DataFrame:
    return ok_stats(stats).select("file_id", "libraries")


def file_function_totals(stats: DataFrame) -> DataFrame:
    return ok_stats(stats).select("file_id", "funcs.num_funcs", "funcs.num_params")


def file_variable_total(stats: DataFrame) -> DataFrame:
    return ok_stats(stats).select("file_id", "num_vars")


def file_loop_summary(stats: DataFrame) -> DataFrame:
    return ok_stats(stats).select(
        "file_id", "loop_depth.sum_of_loops", "loop_depth.number_of_loops", "loop_depth.average"
    )


def file_duplicate_size(stats: DataFrame) -> DataFrame:
    return ok_stats(stats).select("file_id", F.col("duplicate_code.size").alias("size"))


def file_duplicate_ratio(stats: DataFrame) -> DataFrame:
    return ok_stats(stats).select("file_id", F.col("duplicate_code.ratio").alias("ratio"))


def external_imports(import_names: DataFrame, stdlib_modules: DataFrame) -> DataFrame:
    """Distinct (file_id, name) whose name is no standard-library module."""
    std = bounded_broadcast(stdlib_names(stdlib_modules))
    return import_names.select("file_id", "name").join(std, "name", "left_anti").select(
        "file_id", "name"
    ).distinct()


def loop_height_histogram(loops: DataFrame) -> DataFrame:
    """Rows (file_id, height, n) with the net loop count per height, n > 0."""
    signed = loops.select(
        "file_id",
        F.explode(F.concat(
            F.array(F.struct(F.col("height").alias("h"), F.lit(1).alias("w"))),
            F.transform("absorbed", lambda a: F.struct(a.alias("h"), F.lit(-1).alias("w"))),
        )).alias("e"),
    )
    hist = signed.groupBy("file_id", F.col("e.h").alias("height")).agg(
        F.sum("e.w").cast("long").alias("n")
    )
    return hist.where(F.col("n") > 0)


def file_code(parsed: DataFrame) -> DataFrame:
    """``file_id, repository_url, code``: the code lines of each file; NULL unless it is ok."""
    return parsed.select(
        "file_id", "repository_url", F.when(F.col("status") == "ok", T.code_lines("cleaned")).alias("code"))


def line_shingles(parsed: DataFrame) -> DataFrame:
    """Every run of four consecutive code lines of each ok file, joined with
    no separator; ``pos`` is the run's first line."""
    # An inner explode would have Spark build the shingles twice, once to filter.
    rows = file_code(parsed).select("file_id", F.posexplode_outer(T.shingles("code")).alias("pos0", "shingle"))
    return rows.where(F.col("pos0").isNotNull()).select("file_id", (F.col("pos0") + 1).cast("int").alias("pos"), "shingle")
