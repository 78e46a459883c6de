"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrank.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked document's component.

    ``links`` holds two long columns, ``a`` and ``b``, in any order and with
    repeats; loops are ignored. Returns ``node`` and ``component`` for every
    node of a link. The links are contracted towards each node's smallest
    neighbour until they form one star per component, which takes a number of
    rounds that grows with the logarithm of the longest chain. Each round is
    written to the shared folder; only a count and a checksum reach the driver.
    """
    edges = _ordered(links)
    edges, before = _round(edges)
    while True:
        edges, after = _round(_small_star(_large_star(edges)))
        if after == before:
            break
        before = after
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller node first."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _round(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = stored(edges, "components")
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return edges, tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return _ordered(
        both.where(F.col("other") > F.col("node")).join(least, "node").select(F.col("root").alias("a"), F.col("other").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("root"))
    moved = edges.join(least, "b")
    return _ordered(
        moved.select(F.col("root").alias("a"), "b").union(moved.select(F.col("root").alias("a"), F.col("a").alias("b")))
    )
