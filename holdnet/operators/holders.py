"""Who holds whom: corporate stakes, the best holder per company, control marks.

All of these group by the held company, which may have a huge number of holders.
Grouped results combine map-side.  Where rows must meet their company's result
again, that result is stored first, so that AQE can split a hot company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdnet.functions.codes import CONTROL, MINORITY
from holdnet.operators.components import computed_key
from holdnet.sources.storage import stored


def corporate_holdings(valid_stakes: DataFrame, companies: DataFrame) -> DataFrame:
    """Valid stakes whose holder is a company; every input row is kept.  One fund may hold a tenth of all stakes."""
    return valid_stakes.join(companies.select(computed_key("id").alias("src")), "src", "left_semi").select(
        "src", "dst", "weight"
    )


def best_holders(corporate: DataFrame) -> DataFrame:
    """Per held vertex its best holder: largest weight, lowest holder id on ties.

    Parallel rows compete one by one; they are never summed.  Returns
    ``(dst, src, weight)`` with one row per ``dst``.
    """
    key = F.min(F.struct((-F.col("weight")).alias("nw"), F.col("src").alias("src")))
    return corporate.groupBy("dst").agg(key.alias("k")).select(
        "dst", F.col("k.src").alias("src"), (-F.col("k.nw")).alias("weight")
    )


def top_corporate_holder(corporate: DataFrame) -> DataFrame:
    """Best holder per company with the number of distinct corporate holders and whether
    another holder ties at the top weight.

    The stakes are stored first: a task that joins those of a large fund then only sorts them, and the
    tasks that start to count get even parts.
    """
    pairs = stored(corporate, "corporate-stakes").groupBy("dst", "src").agg(F.max("weight").alias("pw"))
    per_weight = pairs.groupBy("dst", "pw").agg(F.min("src").alias("src"), F.count(F.lit(1)).alias("n"))
    per_dst = per_weight.groupBy("dst").agg(
        F.min(F.struct((-F.col("pw")).alias("nw"), "src", "n")).alias("k"),
        F.sum("n").alias("n_corporate_holders"),
    )
    return per_dst.select(
        F.col("dst").alias("company_id"),
        F.col("k.src").alias("holder_id"),
        (-F.col("k.nw")).alias("weight"),
        F.col("n_corporate_holders").cast("long"),
        (F.col("k.n") > 1).alias("tied"),
    )


def classify_control(valid_stakes: DataFrame) -> DataFrame:
    """Mark each stake 100 (controlling) when it equals the largest weight into its company,
    else 104 (minority).  Every tied holder controls; holders of any kind count."""
    top = stored(valid_stakes.groupBy("dst").agg(F.max("weight").alias("_top")), "largest-stakes")
    rel = F.when(F.col("weight") == F.col("_top"), F.lit(CONTROL)).otherwise(F.lit(MINORITY))
    return valid_stakes.join(top, "dst").select("src", "dst", "weight", rel.cast("int").alias("rel"))
