"""Strongly connected blocks of a directed graph: vertices that reach each other both ways.

Edges that no ring can contain are taken off first, again and again: those from a vertex that nothing
leads to, or into one that leads nowhere.  Every vertex left then learns the smallest id that leads to it
and the smallest id that it leads to.  If both are the same, the vertex is in that id's block.  Two
vertices of one block always learn the same, so all other edges between differing vertices go, and what
is left starts again.  Each pass settles at least one block of every connected part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdnet.sources.storage import stored


def _within(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Links with both ends among ``ids``."""
    for end in ("src", "dst"):
        links = links.join(ids.select(F.col("id").alias(end)), end, "left_semi")
    return links.select("src", "dst")


def _without_loose_ends(links: DataFrame) -> tuple[DataFrame, int]:
    """Links between vertices that have both a link in and a link out, and their number."""
    n = links.count()
    while n:
        ends = links.select(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
            links.select(F.col("dst").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into"))
        )
        through = ends.groupBy("id").agg(F.max("out").alias("out"), F.max("into").alias("into")).where("out + into = 2")
        links = stored(_within(links, stored(through.select("id"), "through")), "ring-links")
        left = links.count()
        if left == n:
            break
        n = left
    return links, n


def _smallest_each_way(links: DataFrame) -> DataFrame:
    """``(id, above, below)``: the smallest ids that lead to a vertex and that it leads to, itself included."""
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = stored(ids.select("id", F.col("id").alias("above"), F.col("id").alias("below")), "ring-labels")
    seen = None
    while True:
        # Labels only ever fall, so equal sums mean that none has changed.
        total = labels.agg(*(F.sum(F.col(c).cast("decimal(38,0)")) for c in ("above", "below"))).first()
        if total == seen:
            return labels
        seen = total
        none = F.lit(None).cast("long")
        down = links.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "above", none.alias("below"))
        up = links.join(labels.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), none.alias("above"), "below")
        labels = stored(
            labels.unionByName(down).unionByName(up).groupBy("id").agg(F.min("above").alias("above"), F.min("below").alias("below")),
            "ring-labels",
        )


def strong_blocks(edges: DataFrame) -> DataFrame:
    """``(id, block_id)`` for every vertex of ``edges(src, dst)`` in a block of two or more, the block named by
    its smallest id."""
    links = stored(edges.select("src", "dst").where("src <> dst").distinct(), "block-links")
    found = links.select(F.col("src").alias("id"), F.col("src").alias("block_id")).limit(0)
    while True:
        links, n = _without_loose_ends(links)
        if not n:
            break
        labels = _smallest_each_way(links)
        found = found.unionByName(labels.where("above = below").select("id", F.col("above").alias("block_id")))
        open_ = stored(labels.where("above <> below"), "open-labels")
        for end in ("src", "dst"):
            links = links.join(open_.select(F.col("id").alias(end), F.struct("above", "below").alias(f"{end}_labels")), end)
        links = stored(links.where("src_labels = dst_labels").select("src", "dst"), "block-links")
    found = stored(found, "blocks")
    sizes = stored(found.groupBy("block_id").agg(F.count(F.lit(1)).alias("block_size")).where("block_size > 1"), "block-sizes")
    return found.join(sizes, "block_id").select("id", "block_id", "block_size")
