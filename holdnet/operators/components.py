"""Weakly connected components by contraction.

In each round every vertex picks the first of its neighbours and itself, in an order of the ids that changes
from round to round.  A vertex that nobody picked hands its edges to the one it picked and is settled: it
belongs wherever that vertex belongs.  At least about half of the vertices settle in a round, whatever the
shape of the component, so the number of rounds grows with the logarithm of its size, not its diameter, and
all rounds together handle little more than the first.  A hub costs one grouped minimum (combined map-side).

Once no edge is left, settled vertices get their component from the last round back to the first.
Each round is written to a ``RoundStore``, so the job resumes after a stop.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdnet.sources.storage import RoundStore, stored


def computed_key(name: str) -> Column:
    """The column ``name`` as the outcome of an expression, for a grouped table that joins on its own key.

    A table grouped by its key already lies divided by it, so Spark joins it where it is, and then can't
    split a key that very many rows of the other side share.  It doesn't see through the expression, so it
    divides the small grouped table once more and is free to split the other side.
    """
    return F.bitwise_not(F.bitwise_not(F.col(name)))


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Undirected ``(x, y)`` with ``x > y``, self-loops dropped; pairs may repeat."""
    return edges.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("x"), F.least("src", "dst").alias("y"))


def star_round(e: DataFrame, order: int = -1, merge: bool = True) -> DataFrame:
    """One contraction of ``e``: the edges that are left, and with ``settled`` the vertices ``x`` that now belong to ``y``.

    Vertices are picked in ascending order of their ids, after the bits set in ``order`` are flipped in them:
    0 picks the smallest id first, -1 the largest.  ``merge`` drops repeated edges from those that are left.
    """
    flip = F.lit(order).cast("long")
    ends = F.col("x").bitwiseXOR(flip), F.col("y").bitwiseXOR(flip)
    e = e.select(F.greatest(*ends).alias("late"), F.least(*ends).alias("early"))
    # A vertex that is never the later end picks itself, so it stays.
    picked = e.groupBy("late").agg(F.min("early").alias("early"))
    leaving = stored(picked.join(picked.select(F.col("early").alias("late")).distinct(), "late", "left_anti"), "leaving")
    # Both joins take the same table, so Spark divides it once.  Each leaving vertex is the later end of the edge
    # to the one it picked; that edge ends here, before the others are divided again by their earlier ends.
    onward = leaving.select(F.col("late").alias("end"), F.col("early").alias("to"))
    half = e.join(onward, F.col("late") == F.col("end"), "left").select(F.coalesce("to", "late").alias("x"), "early").where("x <> early")
    moved = half.join(onward, F.col("early") == F.col("end"), "left").select("x", F.coalesce("to", "early").alias("y")).where("x <> y")
    left = moved.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y"))
    left = (left.distinct() if merge else left).withColumn("settled", F.lit(False))
    both = left.unionByName(leaving.select(F.col("late").alias("x"), F.col("early").alias("y"), F.lit(True).alias("settled")))
    return both.select(F.col("x").bitwiseXOR(flip).alias("x"), F.col("y").bitwiseXOR(flip).alias("y"), "settled")


def connected_components(edges: DataFrame, store: RoundStore, max_iter: int = 64) -> DataFrame:
    """``(id, component_id)`` for every end of ``edges`` (``src``, ``dst``), the component
    named by its smallest id.  A vertex with only self-loops is its own component.
    Raises ``RuntimeError`` if ``max_iter`` rounds do not settle all vertices.
    """
    k = store.last_completed() or 0
    current = store.load(k, "edges").where("not settled").select("x", "y") if k else canonical_edges(edges)
    while k == 0 or not current.isEmpty():
        if k >= max_iter:
            raise RuntimeError(f"connected components did not converge within {max_iter} rounds")
        k += 1
        order = Random(k).getrandbits(63)
        # Few edges coincide after a single round, so repeated ones are dropped in every second.
        current = store.save(k, edges=star_round(current, order, merge=k % 2 == 0))["edges"].where("not settled").select("x", "y")
    found = _settled(store, k)
    for earlier in range(k - 1, 0, -1):
        onward = found.select(F.col("id").alias("component_id"), F.col("component_id").alias("further"))
        joined = _settled(store, earlier).join(onward, "component_id", "left")
        joined = joined.select("id", F.coalesce("further", "component_id").alias("component_id"))
        # Late rounds are small and go into one table.  The first hold most vertices, which are written only once.
        found = stored(found.unionByName(joined), "settled") if earlier > 3 else found.unionByName(stored(joined, "settled"))
    # The last vertex of a component has not been settled and need not be its smallest.
    smallest = found.groupBy("component_id").agg(F.min("id").alias("least")).select(
        computed_key("component_id").alias("component_id"), F.least("least", "component_id").alias("least")
    )
    smallest = stored(smallest, "smallest")
    named = found.join(smallest, "component_id").select("id", F.col("least").alias("component_id"))
    last = smallest.select(F.col("component_id").alias("id"), F.col("least").alias("component_id"))
    linked = stored(named.unionByName(last), "components")
    # Stored, so that Spark knows how few they mostly are and leaves the components where they lie.
    loops = stored(edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("id")).distinct(), "loops")
    alone = loops.join(linked.join(loops, "id", "left_semi"), "id", "left_anti")
    alone = stored(alone.select("id", F.col("id").alias("component_id")), "components")
    return linked.unionByName(alone)


def _settled(store: RoundStore, k: int) -> DataFrame:
    return store.load(k, "edges").where("settled").select(F.col("x").alias("id"), F.col("y").alias("component_id"))
