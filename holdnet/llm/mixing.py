"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots.  Slot ``i`` gets the point ``frac(i * golden ratio)``, and the
source whose stretch between 0 and 1 holds the point fills it.  So every stretch of the sequence,
long or short, is close to the target weights.  The stretches are set so that each source gets just
the slots that its target needs.

Each source's documents, in a shuffled order, form one stream of words that starts over at its end.
The stream is cut into blocks of equal length, and the source's slot of rank ``r`` joins its block
``r``.  The last slot takes what is left of the target, so that small sources meet theirs to the word too.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdnet.llm.storage import read_table, stored

_GOLDEN = 0x9E3779B97F4A7C15  # the golden ratio's fraction in 64 bits
_SHARDS = 1024  # parts of a source whose documents are put in order together
_RUN = 4096  # slots that are ranked together


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Split the total of ``sizes`` by ``weights``; no source gets over ``most`` times its size.

    What a full source can't take is shared among the others by their weights.
    """
    target, total = [0.0] * len(sizes), float(sum(sizes))
    full: set[int] = set()
    while len(full) < len(sizes):
        left = total - sum(target[k] for k in full)
        weight = sum(w for k, w in enumerate(weights) if k not in full)
        for k, w in enumerate(weights):
            if k not in full:
                target[k] = left * w / weight
        over = {k for k in range(len(sizes)) if k not in full and target[k] > most * sizes[k]}
        if not over:
            break
        for k in over:
            target[k] = float(most * sizes[k])
        full |= over
    return target


def _floor_sum(n: int, m: int, a: int, b: int) -> int:
    """The sum of ``(a * i + b) // m`` over ``i`` from 0 to ``n - 1``."""
    total = 0
    while n > 0:
        total += n * (n - 1) // 2 * (a // m) + n * (b // m)
        a, b = a % m, b % m
        top = a * n + b
        n, b, m, a = top // m, top % m, a, m
    return total


def _edge(slots: int, wanted: int) -> int:
    """A number with the points of just ``wanted`` of the slots 1 to ``slots`` below it, in 64 bits."""
    low, high, whole = 0, 1 << 64, 1 << 64
    every = _floor_sum(slots, whole, _GOLDEN, _GOLDEN)
    while True:
        middle = (low + high) // 2
        below = every - _floor_sum(slots, whole, _GOLDEN, _GOLDEN + whole - middle) + slots
        if below == wanted or high - low < 2:
            return middle
        low, high = (middle, high) if below < wanted else (low, middle)


def slot_schedule(spark: SparkSession, counts: Sequence[int]) -> DataFrame:
    """``(slot, number, rank)``: the source number of each slot and the slot's rank within it.

    Source ``k`` gets ``counts[k]`` slots.
    """
    total = sum(counts)
    edges = np.array([_edge(total, int(n)) for n in np.cumsum(counts)[:-1]], dtype=np.uint64)

    def assign(batches):
        for pdf in batches:
            with np.errstate(over="ignore"):
                point = pdf["slot"].to_numpy().astype(np.uint64) * np.uint64(_GOLDEN)
            yield pd.DataFrame({"slot": pdf["slot"], "number": np.searchsorted(edges, point, "right")})

    slots = spark.range(1, total + 1).withColumnRenamed("id", "slot")
    placed = slots.mapInPandas(assign, "slot long, number long").withColumn("run", F.floor(F.col("slot") / _RUN))
    before = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    earlier = placed.groupBy("number", "run").agg(F.count(F.lit(1)).alias("n")).select(
        "number", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    inside = F.row_number().over(Window.partitionBy("number", "run").orderBy("slot")) - 1
    return placed.withColumn("inside", inside).join(earlier, ["number", "run"]).select(
        "slot", "number", (F.col("earlier") + F.col("inside")).alias("rank")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_passes: int = 3, block: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(documents, schedule, pieces)`` of a mix as long as all documents together.

    The sources, by code point and null last, get ``weights`` in turn.  ``documents`` has
    ``doc_id, size, source_size, target, taken``: words of the document and of its source, the
    words the source should give, and the words the mix takes of the document, repeats counted.
    No document is taken more than ``most_passes`` times.  ``schedule`` has ``slot, number, start,
    words``: the slot takes so many words of its source's stream, from ``start`` on, counted through
    all passes.  ``pieces`` has ``slot, at, doc_id, first, words``: the mix itself.  From word ``at``
    of the slot on stand so many words of the document, beginning with its word ``first``.

    Each source gives its target, rounded to whole words.  Empty and null texts have size 0 and
    nothing is taken; rows repeated under one id are documents of their own.  Equal input gives an
    equal mix, and an empty table an empty one.

    ``block`` is the slot length in words, by default a 16,384th of the mix but 1 to 1,024.
    One row per source comes to the driver.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = capped_targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], most_passes)
    block = block or min(1024, max(1, sum(sizes) // 16384))
    words = [round(t) for t in targets]
    table = spark.createDataFrame(
        [(r["source"], k, r["size"], t, n) for k, (r, t, n) in enumerate(zip(sources, targets, words))],
        "name string, number long, source_size long, target double, due long",
    )

    order = F.xxhash64(F.lit("mix"), "doc_id")
    known = stored(
        sized.join(table, sized["source"].eqNullSafe(table["name"]))
        .withColumn("order", order)
        .withColumn("shard", F.pmod(F.shiftright("order", 20), F.lit(_SHARDS)))
        .select("doc_id", "size", "number", "source_size", "target", "due", "order", "shard"),
        "shuffled",
    )
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = known.groupBy("number", "shard").agg(F.sum("size").alias("n")).select(
        "number", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")
    )
    inside = Window.partitionBy("number", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    stream = (
        known.where("size > 0")
        .withColumn("ahead", F.sum("size").over(inside) - F.col("size"))
        .join(shards, ["number", "shard"])
        .withColumn("start", F.col("shard_start") + F.col("ahead"))
    )

    begin = F.col("rank") * block
    schedule = stored(
        slot_schedule(spark, [-(-n // block) for n in words]).join(F.broadcast(table), "number").select(
            "slot", "number", begin.alias("start"), F.least(F.lit(block), F.col("due") - begin).cast("long").alias("words")
        ),
        "schedule",
    )
    placed = stored(_placed(stream, schedule, block), "placed")
    result = ["doc_id", "size", "source_size", "target"]
    taken = placed.groupBy("number", "start", *result).agg(F.coalesce(F.sum("words"), F.lit(0)).alias("taken"))
    documents = taken.select(*result, "taken").union(known.where("size = 0").select(*result, F.lit(0).cast("long")))
    return documents, schedule, placed.where("slot is not null").select("slot", "at", "doc_id", "first", "words")


def _placed(stream: DataFrame, schedule: DataFrame, block: int) -> DataFrame:
    """The rows of ``stream`` once for each block they reach into, with the slot that takes the block.

    A document stands in its source's stream once in each pass.  ``slot`` is null where no slot
    takes a block.
    """
    passes = F.greatest(F.lit(1), F.ceil(F.col("due") / F.col("source_size")))
    again = stream.withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
    again = again.withColumn("begin", F.col("start") + F.col("pass") * F.col("source_size"))
    reached = F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))
    parts = again.withColumn("block", F.explode(reached))
    slots = schedule.select(
        "slot", "number", F.floor(F.col("start") / block).alias("block"), F.col("start").alias("from"), F.col("words").alias("room")
    )
    first = F.greatest("begin", "from")
    words = F.least(F.col("begin") + F.col("size"), F.col("from") + F.col("room")) - first
    return (
        parts.join(slots, ["number", "block"], "left")
        .withColumn("words", F.when(F.col("slot").isNotNull() & (words > 0), words))
        .withColumn("slot", F.when(F.col("words").isNotNull(), F.col("slot")))
        .select(
            "number", "start", "doc_id", "size", "source_size", "target",
            "slot", (first - F.col("from")).alias("at"), (first - F.col("begin")).alias("first"), "words",
        )
    )


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each of them."""
    return mix_sources(read_table(spark, data_dir, "documents"))[0]
