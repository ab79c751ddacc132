"""Edges whose loss would split their connected part: the bridges of an undirected graph.

A breadth-first tree spans every part.  Only its edges can be bridges, and a tree edge is none if some
other edge leads out of the subtree below it.  Every other edge gets a 64-bit hash, which both its ends
take on.  Combined by XOR over a subtree, the hash of an edge that stays inside meets itself and vanishes,
while one that leads out remains.  So a subtree with nothing left hangs on its tree edge alone.  That
two or more hashes cancel out by chance is possible but has odds of one in 2**64 per edge.

Each step of the search compares its finds with the last two levels only: no edge leads further up.
Subtrees are added up by doubling: each vertex hands its sum to the vertex 1, 2, 4, ... steps above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdnet.operators.components import connected_components
from holdnet.session import new_work_dir
from holdnet.sources.storage import RoundStore, stored


def _tree(links: DataFrame) -> DataFrame:
    """``(id, up, root)`` for every vertex of ``links(x, y)``, each pair once: its parent, null for a root."""
    spark = links.sparkSession
    parts = connected_components(
        links.select(F.col("x").alias("src"), F.col("y").alias("dst")), RoundStore(spark, new_work_dir(spark, "parts"))
    )
    both = stored(
        links.select(F.col("x").alias("src"), F.col("y").alias("dst")).union(links.select("y", "x")), "both-ways"
    )
    store = RoundStore(spark, new_work_dir(spark, "levels"))
    roots = parts.where("id = component_id").select("id", F.lit(None).cast("long").alias("up"), F.col("id").alias("root"))
    level = store.save(0, level=roots)["level"]
    k, known = 0, level.select("id")
    while not level.isEmpty():
        # A neighbour of a level that is neither on it nor on the one before is new.
        near = level.select(F.col("id").alias("src"), "root").join(both, "src")
        found = near.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("up"), F.min("root").alias("root"))
        before, k = level.select("id"), k + 1
        level = store.save(k, level=found.join(known, "id", "left_anti"))["level"]
        known = before.union(level.select("id"))
    return store.load_all_from("level", 0, k, level.schema)


def _subtree_sums(vertices: DataFrame) -> DataFrame:
    """``(id, mark, size)``: the XOR of ``mark`` and the number of vertices at and below each vertex."""
    state = vertices
    while not state.where("up is not null").isEmpty():
        gained = stored(
            state.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.bit_xor("mark").alias("more"), F.sum("size").alias("added")),
            "subtree-parts",
        )
        further = state.select(F.col("id").alias("up"), F.col("up").alias("next"))
        state = state.join(gained, "id", "left").join(further, "up", "left").select(
            "id",
            F.col("next").alias("up"),
            F.col("mark").bitwiseXOR(F.coalesce("more", F.lit(0).cast("long"))).alias("mark"),
            (F.col("size") + F.coalesce("added", F.lit(0).cast("long"))).alias("size"),
        )
        state = stored(state, "subtree-sums")
    return state.select("id", "mark", "size")


def bridges(edges: DataFrame) -> DataFrame:
    """Rows of ``edges(src, dst, ...)`` that alone hold their connected part together, with ``n_src`` and
    ``n_dst``, the numbers of vertices that stay connected to each end without the row.

    Direction is ignored, and several rows between the same two ends secure each other.
    """
    pair = [F.greatest("src", "dst").alias("x"), F.least("src", "dst").alias("y")]
    rows = stored(edges.where("src <> dst").select("*", *pair), "undirected-edges")
    links = stored(rows.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_rows")), "links")
    tree = _tree(links.select("x", "y"))
    branch = tree.where("up is not null").select(
        F.greatest("id", "up").alias("x"), F.least("id", "up").alias("y"), F.col("id").alias("lower"), "root"
    )
    branch = stored(branch, "tree-links")
    others = links.join(branch, ["x", "y"], "left_anti").select(F.explode(F.array("x", "y")).alias("id"), F.xxhash64("x", "y").alias("mark"))
    marks = stored(others.groupBy("id").agg(F.bit_xor("mark").alias("mark")), "vertex-marks")
    start = tree.join(marks, "id", "left").select(
        "id", "up", F.coalesce("mark", F.lit(0).cast("long")).alias("mark"), F.lit(1).cast("long").alias("size")
    )
    sums = stored(_subtree_sums(stored(start, "subtree-sums")), "subtrees")
    single = branch.join(links.where("n_rows = 1").select("x", "y"), ["x", "y"])
    held = single.join(sums.where("mark = 0").select(F.col("id").alias("lower"), F.col("size").alias("below")), "lower")
    whole = sums.select(F.col("id").alias("root"), F.col("size").alias("whole"))
    split = stored(held.join(whole, "root").select("x", "y", "lower", "below", (F.col("whole") - F.col("below")).alias("rest")), "bridge-links")
    src_below = F.col("src") == F.col("lower")
    return rows.join(split, ["x", "y"]).select(
        *edges.columns,
        F.when(src_below, F.col("below")).otherwise(F.col("rest")).alias("n_src"),
        F.when(src_below, F.col("rest")).otherwise(F.col("below")).alias("n_dst"),
    )
