"""Plain-text edge lists: ``src dst weight`` lines for tools that read edge lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.sources.registry import decimal_value
from holdnet.sources.storage import read_current, write_version


def edge_lines(edges: DataFrame) -> DataFrame:
    """One ``src dst weight`` line per edge.  The weight is written as the shortest
    decimal that reads back as the same double, with at least one digit after the
    point, in plain notation from 0.001 to below 10^7 (``0.5``, ``106.0``)."""
    return edges.select(
        F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string"), F.col("weight").cast("string"))
        .alias("line")
    )


def write_graph_text(edges: DataFrame, path: str) -> str:
    """Publish the edge lines as a new version of the text table at ``path``; a rerun
    replaces what readers see instead of appending to it.  Returns the version folder."""
    return write_version(edge_lines(edges), path, fmt="text")


def read_graph_text(spark: SparkSession, path: str) -> DataFrame:
    """The current edge lines at ``path``."""
    return read_current(spark, path, fmt="text").withColumnRenamed("value", "line")


def parse_graph_text(lines: DataFrame) -> DataFrame:
    """Edge rows back from ``src dst weight`` lines."""
    parts = F.split(F.col("line"), " ")
    return lines.select(
        parts[0].cast("long").alias("src"), parts[1].cast("long").alias("dst"), parts[2].cast("double").alias("weight")
    )


# Readers for space-separated graph files: ``id type``, ``src dst weight``, ``src dst code``.
# A short line, a field that is not a number or a negative share is a bad row: ``on_bad='fail'`` raises,
# ``'drop'`` leaves it out.  Both run as one pass over the lines.

_LAYOUTS = {
    "vertices": (("id", "long"), ("type_code", "int")),
    "stakes": (("src", "long"), ("dst", "long"), ("weight", "double")),
    "relations": (("src", "long"), ("dst", "long"), ("rel", "int")),
}


def parse_space_lines(lines: DataFrame, layout: str) -> DataFrame:
    """Typed columns from ``value`` lines plus ``_bad`` (true for an unusable line)."""
    cols = _LAYOUTS[layout]
    parts = F.split(F.col("value"), " ")

    def value(i: int, kind: str) -> Column:
        if kind != "double":
            return F.get(parts, i).try_cast(kind)
        share = decimal_value(F.get(parts, i))
        return F.when(share >= 0, share)

    typed = [value(i, kind).alias(name) for i, (name, kind) in enumerate(cols)]
    bad = F.array_contains(F.array(*[value(i, kind).isNull() for i, (_, kind) in enumerate(cols)]), True)
    return lines.select(*typed, bad.alias("_bad"))


def read_space_separated(spark: SparkSession, path: str, layout: str, on_bad: str = "fail") -> DataFrame:
    """Read a space-separated graph file (``layout`` vertices, stakes or relations)."""
    if on_bad not in ("fail", "drop"):
        raise ValueError("on_bad must be 'fail' or 'drop'")
    parsed = parse_space_lines(spark.read.text(path), layout)
    if on_bad == "fail" and parsed.where(F.col("_bad")).limit(1).count() > 0:
        raise ValueError(f"bad {layout} lines in {path}")
    return parsed.where(~F.col("_bad")).drop("_bad")
