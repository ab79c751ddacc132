"""Dense positions in a global sort order, without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task,
and over a hot partition key it loads one task with the whole group.  Here the
rows are range-partitioned by the full sort key (a hot key spreads over many
partitions), numbered inside each partition, and shifted by the row counts of
the partitions before them.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_positions(df: DataFrame, order: list[Column], work_path: str) -> DataFrame:
    """``df`` with ``pos``, the 0-based position of each row in ``order`` (ties broken by
    ``order`` itself, so make it a total order)."""
    spark = df.sparkSession
    df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(
        work_path
    )
    numbered = spark.read.parquet(work_path).withColumn("_part", F.shiftright("_mid", _PART_SHIFT))
    counts = sorted(
        (r["_part"], r["n"]) for r in numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    offsets = spark.createDataFrame(
        [(p, s) for (p, _), s in zip(counts, starts)], "_part long, _offset long"
    )
    within = F.col("_mid") - F.shiftleft(F.col("_part"), _PART_SHIFT)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn("pos", F.col("_offset") + within)
        .drop("_mid", "_part", "_offset")
    )
