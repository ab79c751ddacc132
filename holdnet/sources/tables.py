"""Readers for the graph tables, each splitting usable rows from quarantined ones.

The tables are Parquet, one folder or file per table below a data directory:
``nodes``, ``stakes``, ``relations``, ``person_addresses``, ``stake_changes``,
``group_parents``, ``enterprise_dump`` and ``investment_dump``.  Reading only
declares the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.codes import KNOWN_RELATIONS, valid_weight


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Split(NamedTuple):
    """Usable rows and the rows set aside, each of the latter with a ``reason``."""

    good: DataFrame
    bad: DataFrame


def split_stakes(stakes: DataFrame) -> Split:
    """Valid stakes (weight present, a number, not negative) and the rest with a reason."""
    w = F.col("weight")
    reason = (
        F.when(w.isNull(), F.lit("null_weight"))
        .when(F.isnan(w), F.lit("nan_weight"))
        .when(w < 0, F.lit("negative_weight"))
    )
    good = stakes.where(valid_weight(w)).select("src", "dst", "weight")
    bad = stakes.where(~F.coalesce(valid_weight(w), F.lit(False))).withColumn("reason", reason)
    return Split(good, bad.select("src", "dst", "weight", "reason"))


def split_relations(relations: DataFrame, known=KNOWN_RELATIONS) -> Split:
    """Relations with a known code and the rest, with reason ``null_rel`` or ``unknown_rel``."""
    rel = F.col("rel")
    good = relations.where(rel.isin(*known)).select("src", "dst", "rel")
    bad = relations.where(rel.isNull() | ~rel.isin(*known)).withColumn(
        "reason", F.when(rel.isNull(), F.lit("null_rel")).otherwise(F.lit("unknown_rel"))
    )
    return Split(good, bad.select("src", "dst", "rel", "reason"))


def coded_relations(relations: DataFrame) -> DataFrame:
    """Relation rows with src, dst and rel all present; codes are not checked."""
    return relations.where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("rel").isNotNull()
    ).select("src", "dst", "rel")


def seeds_of(group_parents: DataFrame) -> DataFrame:
    """Distinct watched parents as a one-column ``seed`` table."""
    return group_parents.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("seed")
    ).distinct()
