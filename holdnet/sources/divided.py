"""Graphs stored ready for traversal: both tables divided into buckets by vertex id.

Vertices are divided by their id and edges by one of their ends, into equally many buckets.  A join of
the restored edges with anything keyed by that end, the vertices first of all, then reads bucket beside
bucket and moves no edge row.  Edges are divided by ``dst`` unless told otherwise: companies have few
holders, while a single fund may hold a tenth of all edges, which would fill one bucket.

Each save is a folder of its own below the graph's root, and readers take the newest complete one.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdnet.sources.storage import current_version, list_children, touch


class Graph(NamedTuple):
    vertices: DataFrame
    edges: DataFrame


def _table_name(folder: str) -> str:
    """The catalog's name for a stored table, the same in every session."""
    version, part = folder.rsplit("/", 2)[-2:]
    return f"graph_{version}_{part}".replace("-", "_")


def _write(table: DataFrame, folder: str, part: str, key: str, buckets: int) -> None:
    path = f"{folder}/{part}-{key}-{buckets}"
    table.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(_table_name(path))


def save_divided_graph(vertices: DataFrame, edges: DataFrame, root: str, key: str = "dst", buckets: int | None = None) -> None:
    """Store ``vertices(id, ...)`` and ``edges(src, dst, ...)`` as the graph at ``root``; an earlier one is replaced.

    ``key`` is the end of the edges that traversals start from.  By default there are as many buckets
    as the session has shuffle partitions.
    """
    spark = vertices.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = f"{root.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _write(vertices, folder, "vertices", "id", buckets)
    _write(edges, folder, "edges", key, buckets)
    touch(spark, f"{folder}/_SUCCESS")


def load_divided_graph(spark: SparkSession, root: str) -> Graph:
    """The graph last saved at ``root``, also by another session."""
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no complete graph at {root}")
    tables = {}
    for name in list_children(spark, folder):
        if name == "_SUCCESS":
            continue
        part, key, buckets = name.split("-")
        path = f"{folder}/{name}"
        table = _table_name(path)
        if not spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
            spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'"
            )
        tables[part] = spark.table(table)
    return Graph(**tables)
