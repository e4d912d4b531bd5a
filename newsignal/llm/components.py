"""Connected components of a graph of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsignal.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node and component (the smallest node within reach) for each node of ``links``.

    Alternates two steps that tie each node's neighbours to the smallest of
    them, first the larger neighbours and then the smaller ones, until every
    component is a star around its smallest node.  The number of rounds grows
    with the logarithm of the longest chain.
    """
    edges = cut_lineage(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Written out, so that the join with a node of very many links can be split.
        least = cut_lineage(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        tied = larger.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(tied.unionByName(least.select("u", F.col("m").alias("v"))).distinct())


def label_components(rows: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with component_id: the smallest id that links reach, or the row's own."""
    found = cut_lineage(connected_components(links).select(F.col("node").alias("__node"), F.col("component").alias("__component")))
    joined = rows.join(found, F.col(id_col) == F.col("__node"), "left")
    return joined.withColumn("component_id", F.coalesce("__component", F.col(id_col))).drop("__node", "__component")
