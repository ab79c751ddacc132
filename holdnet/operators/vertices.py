"""Vertex tables: one kind per id, and vertex sets derived from edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdnet.functions.codes import (
    COMPANY,
    OTHER,
    PERSON,
    UNLISTED,
    kind_from_codes,
    type_code_of_kind,
)


def dedupe_vertices(nodes: DataFrame) -> DataFrame:
    """One row per listed id: its kind, type code, how often it is listed, and whether
    its listings disagree.  The kind prefers company, then person, then other; an id
    listed only with a null type is ``unknown`` with a null code.
    """
    tc = F.col("type_code")
    agg = nodes.groupBy("id").agg(
        F.max((tc == COMPANY).cast("int")).alias("_c"),
        F.max((tc == PERSON).cast("int")).alias("_p"),
        F.max((tc == OTHER).cast("int")).alias("_o"),
        F.count(F.lit(1)).alias("n_listings"),
        F.count_distinct(tc).alias("_codes"),
    )
    kind = kind_from_codes(F.col("_c") == 1, F.col("_p") == 1, F.col("_o") == 1)
    return agg.select(
        "id",
        kind.alias("kind"),
        type_code_of_kind(kind).alias("type_code"),
        "n_listings",
        (F.col("_codes") >= 2).alias("conflicting"),
    )


def vertex_kinds(nodes: DataFrame) -> DataFrame:
    """``(id, kind)`` for every listed id."""
    return dedupe_vertices(nodes).select("id", "kind")


def company_ids(nodes: DataFrame) -> DataFrame:
    """Ids listed at least once as a company."""
    return nodes.where(F.col("type_code") == COMPANY).select("id").distinct()


def person_ids(nodes: DataFrame) -> DataFrame:
    """Ids whose kind is person: listed as 101 and never as a company."""
    return vertex_kinds(nodes).where(F.col("kind") == "person").select("id")


def edge_ends(edges: DataFrame) -> DataFrame:
    """Each distinct end of each edge row, one row per (row, end); a self-loop gives one."""
    return edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))


def graph_from_edges(kinds: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex set made of edge ends only, typed, with ``unlisted``/110 for ids the listing
    lacks or lists only with a null type.  Vertices without edges are left out."""
    ends = edge_ends(edges).distinct()
    joined = ends.join(kinds, "id", "left")
    known = F.col("kind").isin("company", "person", "other")
    kind = F.when(known, F.col("kind")).otherwise(F.lit("unlisted"))
    code = F.when(known, type_code_of_kind(F.col("kind"))).otherwise(F.lit(UNLISTED)).cast("int")
    return joined.select("id", kind.alias("kind"), code.alias("type_code"))


def graph_from_tables(kinds: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex set of listed ids (isolated ones included) plus unlisted edge ends, with
    whether each is listed and how many edge rows touch it (a self-loop once)."""
    degree = edge_ends(edges).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    listed = kinds.withColumn("listed", F.lit(True))
    both = listed.join(degree, "id", "full_outer")
    kind = F.coalesce(F.col("kind"), F.lit("unknown"))
    return both.select(
        "id",
        kind.alias("kind"),
        type_code_of_kind(kind).alias("type_code"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree"),
    )


def triplets(kinds: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge row with the kinds of both ends (``unknown`` when not listed)."""
    src_k = kinds.select(F.col("id").alias("src"), F.col("kind").alias("src_kind"))
    dst_k = kinds.select(F.col("id").alias("dst"), F.col("kind").alias("dst_kind"))
    return (
        edges.join(src_k, "src", "left")
        .join(dst_k, "dst", "left")
        .select(
            *[c for c in edges.columns],
            F.coalesce("src_kind", F.lit("unknown")).alias("src_kind"),
            F.coalesce("dst_kind", F.lit("unknown")).alias("dst_kind"),
        )
    )


def subgraph(edges: DataFrame, vertices: DataFrame, edge_pred: Column | None = None) -> DataFrame:
    """Edges passing ``edge_pred`` whose both ends are in ``vertices`` (an ``id`` column)."""
    ids = vertices.select("id").distinct()
    kept = edges if edge_pred is None else edges.where(edge_pred)
    kept = kept.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    kept = kept.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return kept.select(*edges.columns)
