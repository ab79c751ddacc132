"""Reading corpus tables and storing intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.operators.components import connected_components
from holdnet.session import new_work_dir
from holdnet.sources.storage import RoundStore, stored


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def smallest_linked(links: DataFrame, name: str) -> DataFrame:
    """``(id, component_id)`` of every end of ``links(src, dst)``: the smallest id reachable."""
    spark = links.sparkSession
    return stored(connected_components(links, RoundStore(spark, new_work_dir(spark, name))), f"{name}-ids")


def with_component(ids: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """``ids`` with ``component_id``; an id without links is its own component."""
    found = components.select(F.col("id").alias(key), "component_id")
    return ids.join(found, key, "left").withColumn("component_id", F.coalesce("component_id", key))
