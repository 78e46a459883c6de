"""Judge urls by rules, and otherwise by what is known of pages with like paths.

The paths of each host form a tree. From the root down, segments that vary
(numbers, or one of very many siblings) turn into wildcards, and so do branches
whose share of bad pages does not differ from that of their siblings. The paths
that remain are templates. A template is blocked if its labelled pages, smoothed
by the overall share, are too often bad; unlabelled pages share its verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrank.llm import tables

# Segments of a path beyond this depth count as one last segment.
DEPTH = 8
# A segment with more siblings than this is one value of a variable.
SIBLINGS = 50
# Branches whose share of good pages is fewer standard errors away from their siblings' are merged.
DIFFERENT = 2.5
# Labelled pages that the overall share counts for, and the least share of good pages.
PRIOR_PAGES = 20
LEAST_PURITY = 0.5

# Verdict, host and path. A rule holds for its host and all hosts below it.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a url; both are empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; null if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _shape(path: Column) -> Column:
    """The path's segments with digits replaced; the last may stand for several."""
    parts = F.split(F.regexp_replace(path, "[0-9]+", "*"), "/")
    parts = F.slice(parts, 2, F.lit(2**31 - 1))
    rest = F.array_join(F.slice(parts, DEPTH, F.lit(2**31 - 1)), "/")
    return F.when(F.size(parts) > DEPTH, F.concat(F.slice(parts, 1, DEPTH - 1), F.array(rest))).otherwise(parts)


def path_templates(pages: DataFrame) -> DataFrame:
    """Template and purity of each host's path shapes.

    ``pages`` needs ``host``, ``shape`` (an array of segments) and ``bad`` (1,
    0, or null where unknown). Returns ``host``, ``shape``, ``template``,
    ``purity`` and ``labelled``, one row per distinct host and shape. Pages are
    counted by shape before anything else, so a large host is no larger a group
    than its shapes are many.
    """
    sums = [F.sum(name).alias(name) for name in ("pages", "labelled", "bad")]
    shapes = tables.stored(
        pages.groupBy("host", "shape").agg(
            F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
        ),
        "path-shapes",
    )
    tree = shapes.withColumn("template", F.lit(""))
    for depth in range(shapes.agg(F.max(F.size("shape"))).first()[0] or 0):
        tree = tree.withColumn("segment", F.get("shape", F.lit(depth)))
        branches = tree.where("segment is not null").groupBy("host", "template", "segment").agg(*sums)
        parents = branches.groupBy("host", "template").agg(
            F.count("*").alias("siblings"), F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad")
        )
        share = (F.col("all_bad") + 1) / (F.col("all_labelled") + 2)
        error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
        similar = F.abs(F.col("bad") / F.greatest("labelled", F.lit(1)) - share) < DIFFERENT * error
        merged = (F.col("siblings") > SIBLINGS) & (F.col("labelled") < PRIOR_PAGES) | (F.col("labelled") == 0) | similar
        branches = branches.join(parents, ["host", "template"]).select(
            "host", "template", "segment", F.when(merged, "*").otherwise(F.col("segment")).alias("general")
        )
        tree = tree.join(branches, ["host", "template", "segment"], "left").withColumn(
            "template", F.concat("template", F.coalesce(F.concat(F.lit("/"), "general"), F.lit("")))
        )
        tree = tables.stored(tree.select("host", "shape", "template", "pages", "labelled", "bad"), "path-tree")
    bad, labelled = tree.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("labelled"), F.lit(0))).first()
    totals = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    prior = F.lit(PRIOR_PAGES * (bad + 1) / (labelled + 2))
    purity = 1 - (F.col("bad") + prior) / (F.col("labelled") + PRIOR_PAGES)
    return tree.select("host", "shape", "template").join(
        totals.select("host", "template", "labelled", purity.alias("purity")), ["host", "template"]
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict``.

    ``pages`` needs ``url`` and ``bad``: 1 or 0 for labelled pages, else null.
    The rule decides if one fits (see :func:`rule_for`), else the template. A
    url that is null or has no ``://`` has an empty host and path, and is judged
    with all others like it. Columns of ``pages`` with these names are replaced.
    """
    pages = pages.drop("template", "purity", "rule", "verdict")
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).withColumn("shape", _shape(F.col("path")))
    templates = tables.stored(path_templates(pages), "path-templates").drop("labelled")
    name, decision = rule_for(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return pages.join(templates, ["host", "shape"], "left").select(
        *(F.col(c) for c in pages.columns if c not in ("bad", "shape")),
        "template",
        "purity",
        name.alias("rule"),
        F.coalesce(decision, learned).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every url of ``pages``.

    A page shows the document whose number ends its path; it is bad if that
    document is labelled toxic or of low quality.
    """
    pages = tables.read(spark, tables_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(host_and_path(F.col("url"))[1], "/([0-9]{1,18})[^/0-9]*/?$", 1)
    pages = pages.withColumn("doc_id", number.try_cast("long"))
    bad = F.greatest(F.col("toxic") == 1, F.col("quality") == 0).cast("int")
    labels = tables.read(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    judged = judge_urls(pages.join(labels, "doc_id", "left").select("page_id", "url", "bad"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity")
