"""The closest names in a pool, by edit distance, without comparing all pairs.

Two names match if their distance is at most a tenth of the longer one's length.  ``b`` edits spoil at
most ``b`` pieces of a name.  So every pool name is cut into somewhat more than ``b + 1`` pieces, and a
matching name holds at least one of the ``b + 1`` rarest of them, moved by at most ``b`` places.  Only
pairs with such a piece in common are compared.  The rarest pieces are taken so that endings such as
"Holding Co., Ltd." don't bring together everyone who has them.

Equal names are settled first, then names one and two edits apart, which long rare pieces find, and
then the rest.  A name that has found its closest ones takes no part in what follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdnet.sources.storage import stored

_LONGEST_PIECE = 16


def plain_name(name: Column) -> Column:
    """Lower case, runs of white space as one blank and none at the ends; null if nothing is left."""
    text = F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))
    return F.when(text != "", text)


def _pieces(budget: Column) -> Column:
    """Into how many pieces a name is cut to survive ``budget`` edits."""
    return budget + 1 + F.greatest(F.lit(1), F.floor(budget / 2))


def _budget(edits: Column) -> Column:
    """``edits`` rounded up a little, so that long names share few different budgets."""
    step = F.pow(F.lit(2), F.greatest(F.lit(0), F.floor(F.log2(edits)) - 2))
    return (F.ceil(edits / step) * step).cast("int")


def _piece_length(length: Column, budget: Column) -> Column:
    return F.least(F.floor(length / _pieces(budget)), F.lit(_LONGEST_PIECE)).cast("int")


def _pool_pieces(pool: DataFrame) -> DataFrame:
    """``(id, length, budget, at, piece)``: the rarest pieces of ``pool(id, name, length, budget)``."""
    b, n = F.col("budget"), F.col("length")
    stride = F.floor(n / _pieces(b)).cast("int")
    cut = F.transform(
        F.sequence(F.lit(0), (_pieces(b) - 1).cast("int")),
        lambda i: F.struct(
            (i * stride).alias("at"), F.substring(F.col("name"), i * stride + 1, _piece_length(n, b)).alias("piece")
        ),
    )
    pieces = stored(pool.select("id", "length", "budget", F.explode(cut).alias("p")).select("id", "length", "budget", "p.*"), "name-pieces")
    counts = stored(pieces.groupBy("budget", "piece").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    ordered = F.sort_array(F.collect_list(F.struct("n", "at", "piece")))
    rarest = pieces.join(counts, ["budget", "piece"]).groupBy("id", "length", "budget").agg(ordered.alias("ordered"))
    rarest = rarest.select("id", "length", "budget", F.explode(F.slice("ordered", 1, b + 1)).alias("p"))
    return rarest.select("id", "length", "budget", "p.at", "p.piece")


def _name_pieces(names: DataFrame) -> DataFrame:
    """``(id, length, budget, at, piece)``: all pieces of ``names`` that a pool name may share."""
    b, n = F.col("budget"), F.col("length")
    sizes = F.array_distinct(F.transform(F.sequence(n - b, n + b), lambda other: _piece_length(other, b)))
    sized = names.select("*", F.explode(F.filter(sizes, lambda w: (w > 0) & (w <= n))).alias("size"))
    placed = sized.withColumn("at", F.explode(F.sequence(F.lit(0), n - F.col("size"))))
    return placed.select("id", "length", "budget", "at", F.substring(F.col("name"), F.col("at") + 1, F.col("size")).alias("piece"))


def _within(names: DataFrame, pool: DataFrame) -> DataFrame:
    """``(id, pool_id, distance)`` of all matches that need no more edits than the budget of the name."""
    other = _pool_pieces(pool).select(
        "budget", "piece", F.col("id").alias("pool_id"), F.col("length").alias("pool_length"), F.col("at").alias("pool_at")
    )
    near = (F.abs(F.col("at") - F.col("pool_at")) <= F.col("budget")) & (F.abs(F.col("length") - F.col("pool_length")) <= F.col("budget"))
    pairs = _name_pieces(names).join(other, ["budget", "piece"]).where(near).select("id", "pool_id", "budget").distinct()
    texts = pool.select(F.col("id").alias("pool_id"), F.col("name").alias("pool_name")).distinct()
    both = pairs.join(names.select("id", "name"), "id").join(texts, "pool_id")
    measured = both.withColumn("distance", F.expr("levenshtein(name, pool_name, budget)"))
    longer = F.greatest(F.length("name"), F.length("pool_name"))
    return measured.where((F.col("distance") >= 0) & (F.col("distance") * 10 <= longer)).select("id", "pool_id", "distance")


def closest_names(names: DataFrame, pool: DataFrame) -> DataFrame:
    """``(name, distance, match)``: for each name of ``names`` every name of ``pool`` at the smallest
    distance, if that is at most a tenth of the longer name's length."""

    def numbered(table: DataFrame, label: str) -> DataFrame:
        rows = table.select("name").where("name is not null").distinct()
        return stored(rows.select(F.monotonically_increasing_id().alias("id"), "name", F.length("name").alias("length")), label)

    every, right = numbered(names, "names"), numbered(pool, "name-pool")
    left = every
    n = F.col("length")
    # No match needs more than a ninth of the name's length; the pool's names may be that much longer.
    most = F.floor(n / 9)
    reach = F.sequence(F.floor((n - F.floor(n / 10)) / 9), F.floor((n + F.floor(n / 9)) / 9))
    reach = F.array_distinct(F.transform(F.filter(reach, lambda d: d > 2), _budget))

    equal = left.join(right.select("name", F.col("id").alias("pool_id")), "name")
    found = [stored(equal.select("id", "pool_id", F.lit(0).alias("distance")), "equal-names")]
    for edits in (1, 2, 3):
        left = stored(left.join(found[-1], "id", "left_anti").where(most >= edits), "open-names")
        if edits < 3:
            asked, offered = F.lit(edits), F.array(F.lit(edits))
        else:
            asked, offered = _budget(most), reach
        candidates = right.where(n >= 8 * edits).withColumn("budget", F.explode(offered))
        near = stored(_within(left.withColumn("budget", asked), candidates), "similar-names")
        best = stored(near.groupBy("id").agg(F.min("distance").alias("distance")), "closest-names")
        found.append(stored(near.join(best, ["id", "distance"]).select("id", "pool_id", "distance"), "closest-pairs"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    matches = right.select(F.col("id").alias("pool_id"), F.col("name").alias("match"))
    return pairs.join(every.select("id", "name"), "id").join(matches, "pool_id").select("name", "distance", "match")
