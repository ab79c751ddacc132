"""The dated history of every shareholding over the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.operators.ranking import global_positions
from holdnet.plans.changes import good_changes
from holdnet.session import new_work_dir
from holdnet.sources.storage import stored
from holdnet.sources.tables import read_table


def stake_history(stakes: DataFrame, changes: DataFrame) -> DataFrame:
    """``(src, dst, weight, valid_from, valid_to)``: one row per period in which a stake stood.

    A row of ``stakes`` stands from an unknown start (null) to its pair's first good change; each ``U``
    stands from its own time to that of the pair's next good change.  A stake that still stands has no
    end.  Changes follow each other by ``changed_at``, then ``change_id``.  They are numbered in one sort
    over all pairs and meet their successors by number, so a pair with very many changes is spread like
    all others.
    """
    order = ["src", "dst", "changed_at", "change_id"]
    good = good_changes(changes).select(*order, "op", "weight")
    numbered = stored(global_positions(good, [F.col(c) for c in order], new_work_dir(good.sparkSession, "changes")), "ordered-changes")
    after = numbered.select((F.col("pos") - 1).alias("pos"), *(F.col(c).alias(f"next_{c}") for c in ("src", "dst", "changed_at")))
    same_pair = (F.col("src") == F.col("next_src")) & (F.col("dst") == F.col("next_dst"))
    valid_to = F.when(same_pair, F.col("next_changed_at"))
    set_ = numbered.join(after, "pos", "left").where("op = 'U'").select(
        "src", "dst", "weight", F.col("changed_at").alias("valid_from"), valid_to.alias("valid_to")
    )
    set_ = set_.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    first = stored(numbered.groupBy("src", "dst").agg(F.min("changed_at").alias("valid_to")), "first-changes")
    given = stakes.join(first, ["src", "dst"], "left").select(
        "src", "dst", "weight", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"
    )
    return given.unionByName(set_)


def stakes_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The shareholdings ``(src, dst, weight)`` that stood at ``moment``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select("src", "dst", "weight")


def stake_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stake_history(read_table(spark, data_dir, "stakes"), read_table(spark, data_dir, "stake_changes"))
