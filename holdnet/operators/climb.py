"""The ownership climb: from each start vertex up through best holders.

Best holders form a functional graph: every held vertex has at most one
upward pointer ``(dst -> src, weight)``.  The climb from a vertex follows
pointers until a vertex has none (``ok``, or ``no_parent`` at depth 0) or the
next holder is already on the way (``cycle``).

Rather than move every start one level per round, the job doubles chain
segments: each vertex keeps the ids and weights of the next stretch of its
chain, and one round appends the stretch kept by the vertex where its own ends.
A chain of depth D is complete after about log2(D) + 1 rounds.  A segment stops
growing once it reaches a vertex without holder or contains a repeat, so loops
end too.  Cumulative stakes are then multiplied from the start upward along the
weight list, one factor at a time, exactly as a hop-by-hop climb would.

Every round writes only the segments it extended to a ``RoundStore``; finished
segments stay in the round that finished them.  That cuts the lineage, keeps
the write volume to the unfinished part, gives AQE real sizes for the next
join, and lets a stopped job resume from the last completed round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.sources.storage import RoundStore


def _initial_segments(best: DataFrame) -> DataFrame:
    v = F.col("dst").cast("long")
    return best.select(
        v.alias("v"),
        F.array(F.col("src").cast("long")).alias("ids"),
        F.array(F.col("weight").cast("double")).alias("ws"),
        (F.col("src") == F.col("dst")).alias("done"),
    )


def _double(active: DataFrame, lookup: DataFrame) -> DataFrame:
    """One round: extend every unfinished segment in ``active`` by the segment ``lookup``
    keeps for the vertex where it ends.  Returns only the extended rows."""
    a = active.withColumn("_tail", F.element_at("ids", -1))
    other = lookup.select(
        F.col("v").alias("_tail"),
        F.col("ids").alias("_ids"),
        F.col("ws").alias("_ws"),
        F.col("done").alias("_done"),
    )
    j = a.join(other, "_tail", "left")
    found = F.col("_ids").isNotNull()
    ids = F.when(found, F.concat("ids", "_ids")).otherwise(F.col("ids"))
    ws = F.when(found, F.concat("ws", "_ws")).otherwise(F.col("ws"))
    extended = j.select("v", ids.alias("ids"), ws.alias("ws"), found.alias("_found"), "_done")
    repeat = F.array_contains("ids", F.col("v")) | (F.size(F.array_distinct("ids")) < F.size("ids"))
    done = ~F.col("_found") | F.col("_done") | repeat
    return extended.select("v", "ids", "ws", done.alias("done"))


def _first_repeat(path: Column) -> Column:
    """0-based index of the first element of ``path`` already seen before it, else null."""
    idx = F.sequence(F.lit(1), F.size(path) - 1)
    hits = F.transform(
        idx, lambda i: F.when(F.array_position(F.slice(path, 1, i), F.element_at(path, i + 1)) > 0, i)
    )
    return F.array_min(hits)


def product(ws: Column) -> Column:
    """Product of a weight list, multiplied left to right starting from 1.0."""
    return F.aggregate(ws, F.lit(1.0).cast("double"), lambda acc, w: acc * w)


def climb(
    spark: SparkSession,
    best: DataFrame,
    starts: DataFrame,
    store: RoundStore,
    max_iter: int = 64,
) -> DataFrame:
    """Climb from each ``company_id`` of ``starts`` through ``best`` ``(dst, src, weight)``.

    Returns one row per start: ``company_id``, ``path`` (start first, then each
    holder reached), ``weights`` (one per hop), ``depth``, ``status`` and
    ``next_id`` (the repeated holder that stopped a ``cycle``).  Resumes from
    ``store`` when it holds completed rounds; raises ``RuntimeError`` rather
    than return partial rows if ``max_iter`` rounds do not finish every chain.
    """
    last = store.last_completed()
    if last is None:
        k = 0
        initial = _initial_segments(best)
        first = initial.where(F.col("done")).unionByName(_double(initial.where(~F.col("done")), initial))
        latest = store.save(0, segments=first)["segments"]
    else:
        k = last
        latest = store.load(k, "segments")
    while latest.where(~F.col("done")).limit(1).count() > 0:
        if k >= max_iter:
            raise RuntimeError(f"ownership climb did not finish within {max_iter} rounds")
        finished = store.load_all_from("segments", 0, k, latest.schema).where("done")
        active = latest.where(~F.col("done"))
        k += 1
        latest = store.save(k, segments=_double(active, finished.unionByName(active)))["segments"]
    segments = store.load_all_from("segments", 0, k, latest.schema).where("done")

    s = starts.select(F.col("company_id").cast("long").alias("company_id")).distinct()
    j = s.join(segments, s.company_id == segments.v, "left")
    full = F.concat(F.array("company_id"), F.col("ids"))
    with_rep = j.select("company_id", full.alias("full"), "ws", _first_repeat(full).alias("rep"), "ids")
    no_holder = F.col("ids").isNull()
    cyc = F.col("rep").isNotNull()
    depth = (
        F.when(no_holder, F.lit(0)).when(cyc, F.col("rep") - 1).otherwise(F.size("ids")).cast("int")
    )
    return with_rep.select(
        "company_id",
        F.when(no_holder, F.array("company_id")).otherwise(F.slice("full", 1, depth + 1)).alias("path"),
        F.when(no_holder, F.array().cast("array<double>"))
        .otherwise(F.slice("ws", 1, depth))
        .alias("weights"),
        depth.alias("depth"),
        F.when(no_holder, F.lit("no_parent")).when(cyc, F.lit("cycle")).otherwise(F.lit("ok")).alias("status"),
        F.when(cyc, F.element_at("full", F.col("rep") + 1)).alias("next_id"),
    )
