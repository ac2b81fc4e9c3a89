"""URL filters: written rules first, then templates learned from what they judge.

Paths of a host form a tree of templates.  Segments that vary become wildcards,
and branches whose labels are statistically alike are merged.  A URL is judged by
its own template or, if that has no labels, by the nearest one above it that has
several branches alike.  A template is blocked when nearly all of its labelled
URLs are, after smoothing, so that a few labels never suffice.  Everything is
built-in Spark expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.session import bounded_broadcast
from codetally.sources.tables import read_table

# Host and path prefix, and the verdict for the host, its subdomains and such paths.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# A segment position of a host is a wildcard above this many different values.
MAX_BRANCHES = 50
# Branches differ when their blocked shares are this many standard errors apart.
ERRORS = 2.0
# Blocked from this smoothed share of blocked labels on.
MIN_PURITY = 0.9
# A template speaks for branches without labels when this many with labels are alike.
MIN_ALIKE = 2


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host in lower case, and path, of a URL; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    begin = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(begin > 0, F.substr(url, begin + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, with its verdict; null if none does."""
    choices = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rule_path}")
        choices.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*choices)


def _templates(urls: DataFrame) -> DataFrame:
    """Add ``template``: the path with its variable segments as ``*``.

    Hosts with such positions have many URLs each, so they are few; if they can be
    sent to all tasks, a host with very many URLs does not crowd one task."""
    split = urls.withColumn("segments", F.transform(
        F.split("path", "/"), lambda s: F.when(s.rlike(r"[0-9]"), "*").otherwise(s)))
    values = split.select("host", F.posexplode("segments").alias("depth", "value")).distinct()
    varied = (
        values.groupBy("host", "depth").agg(F.count("*").alias("n")).where(F.col("n") > MAX_BRANCHES)
        .groupBy(F.col("host").alias("_host")).agg(F.collect_set("depth").alias("varied"))
    )
    wild = F.transform("segments", lambda s, i: F.when(F.array_contains("varied", i), "*").otherwise(s))
    return split.join(bounded_broadcast(varied), F.col("host") == F.col("_host"), "left").withColumn(
        "template", F.array_join(F.when(F.col("varied").isNull(), F.col("segments")).otherwise(wild), "/"))


def _with_nodes(templates: DataFrame) -> DataFrame:
    """One row for each template and each node on its way down the tree: ``node``,
    the ``parent`` above it (null at the top) and its ``depth``."""
    parts = F.split("template", "/")
    node = F.transform(parts, lambda _, i: F.struct(
        F.array_join(F.slice(parts, 1, i + 1), "/").alias("node"),
        F.when(i > 0, F.array_join(F.slice(parts, 1, i), "/")).alias("parent"), i.alias("depth")))
    return templates.select("*", F.explode(node).alias("_at")).select("*", "_at.*").drop("_at")


def _tree(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From rows with ``blocked``: ``host, node, purity`` of each template with labels,
    and ``host, node, purity`` of what the branches of a node have in common."""
    counted = labelled.groupBy("host", "template").agg(F.count("*").alias("n"), F.sum(F.col("blocked").cast("int")).alias("bad"))
    nodes = _with_nodes(counted).groupBy("host", "parent", "node").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.max(F.col("node") == F.col("template")).alias("whole"))
    above = nodes.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    share = (F.col("all_bad") + 1) / (F.col("all_n") + 2)
    apart = F.abs(F.col("bad") / F.col("n") - share) > ERRORS * F.sqrt(share * (1 - share) / F.col("n"))
    same_place = nodes["host"].eqNullSafe(above["host"]) & nodes["parent"].eqNullSafe(above["parent"])
    placed = nodes.join(above, same_place).select(nodes["*"], apart.alias("apart"))
    # A branch unlike its siblings stands for itself, all others for one.
    purity = (F.col("bad") + 1) / (F.col("n") + 2)
    merged = placed.where("NOT apart").groupBy("host", "parent").agg(
        F.count("*").alias("alike"), F.sum("n").alias("n"), F.sum("bad").alias("bad")
    ).select(F.col("host").alias("_host"), F.col("parent").alias("_parent"), "alike", purity.alias("shared"))
    same_place = F.col("host").eqNullSafe(F.col("_host")) & F.col("parent").eqNullSafe(F.col("_parent"))
    own = placed.where("whole").join(merged, same_place, "left").select(
        "host", "node", F.when(F.col("apart"), purity).otherwise(F.col("shared")).alias("purity"))
    common = merged.where((F.col("alike") >= MIN_ALIKE) & F.col("_parent").isNotNull()).select(
        F.col("_host").alias("host"), F.col("_parent").alias("node"), F.col("shared").alias("purity"))
    return own, common


def _purity(placed: DataFrame) -> DataFrame:
    """``host, template, purity`` of each template that its own labels or those of
    a template above it can judge, from rows with ``by_rule``."""
    own, common = _tree(placed.where("by_rule IS NOT NULL").withColumn("blocked", F.col("by_rule") == "block"))
    templates = placed.select("host", "template").distinct()
    by_own = templates.join(own.withColumnRenamed("node", "template"), ["host", "template"])
    # Own labels come first, then the deepest node.
    by_above = _with_nodes(templates).join(common, ["host", "node"])
    found = by_own.select("host", "template", "purity", F.lit(2**31 - 1).alias("depth")).union(
        by_above.select("host", "template", "purity", "depth"))
    return found.groupBy("host", "template").agg(F.max_by("purity", "depth").alias("purity"))


def judge_urls(
    pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, min_purity: float = MIN_PURITY
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id,
    url``; other columns are ignored).

    URLs that a rule fits follow it, and are the labels that templates are
    judged by.  URLs that no labels speak for are allowed, and so are null and
    malformed ones, which have an empty host and path."""
    host, path = host_and_path("url")
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("fit", rule_of(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "fit.rule", F.col("fit.verdict").alias("by_rule"))
    placed = _templates(ruled)
    purity = bounded_broadcast(_purity(placed))
    learned = F.when(F.col("purity") >= min_purity, "block").otherwise("allow")
    return placed.join(purity, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", learned).alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
