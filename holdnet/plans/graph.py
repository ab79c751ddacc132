"""Graph-table jobs: loading with quarantine, vertex sets, views and size checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.codes import MEMBERSHIP_RELATIONS, group_type_code_of_kind, type_code_of_kind
from holdnet.operators.holders import classify_control
from holdnet.operators.vertices import (
    company_ids,
    dedupe_vertices,
    edge_ends,
    graph_from_edges,
    graph_from_tables,
    subgraph,
    triplets,
    vertex_kinds,
)
from holdnet.session import durable_root
from holdnet.sources.divided import Graph, load_divided_graph, save_divided_graph
from holdnet.sources.storage import publish_quarantine, read_current, stored, write_version
from holdnet.sources.tables import Split, coded_relations, read_table, split_relations, split_stakes
from holdnet.sources.text import read_graph_text, write_graph_text


def save_graph(vertices: DataFrame, edges: DataFrame, path: str) -> None:
    """Store a graph as two versioned Parquet tables, ``path/vertices`` and
    ``path/edges``; saving again publishes new versions that replace the old ones."""
    write_version(vertices, f"{path}/vertices")
    write_version(edges, f"{path}/edges")


def load_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Restore a graph stored by ``save_graph``: ``(vertices, edges)``."""
    return read_current(spark, f"{path}/vertices"), read_current(spark, f"{path}/edges")


def relation_graph(nodes: DataFrame, relations: DataFrame) -> Graph:
    """Every relation row as it is, and a vertex for each listed id and each end of a relation."""
    listed = dedupe_vertices(nodes)
    kind = F.lit("unknown")
    missing = edge_ends(relations).where("id is not null").distinct().join(listed, "id", "left_anti")
    missing = missing.select(
        "id", kind.alias("kind"), type_code_of_kind(kind).alias("type_code"),
        F.lit(0).cast("long").alias("n_listings"), F.lit(False).alias("conflicting"),
    )
    return Graph(listed.unionByName(missing), relations.select("src", "dst", "rel"))


def relations_with_kinds(graph: Graph) -> DataFrame:
    """Each edge with the kinds of its ends.  The end by which a restored graph is divided comes first
    and needs no exchange of edges."""
    return graph.edges.join(
        graph.vertices.select(F.col("id").alias("dst"), F.col("kind").alias("dst_kind")), "dst", "left"
    ).join(graph.vertices.select(F.col("id").alias("src"), F.col("kind").alias("src_kind")), "src", "left").select(
        "src", "dst", "rel", F.coalesce("src_kind", F.lit("unknown")).alias("src_kind"),
        F.coalesce("dst_kind", F.lit("unknown")).alias("dst_kind"),
    )


def unlisted_endpoints(nodes: DataFrame, stakes: DataFrame, relations: DataFrame) -> DataFrame:
    """Edge ends missing from the vertex listing, with how many rows of each table use them."""
    s = edge_ends(stakes).groupBy("id").agg(F.count(F.lit(1)).alias("n_stake_rows"))
    r = edge_ends(relations).groupBy("id").agg(F.count(F.lit(1)).alias("n_relation_rows"))
    both = s.join(r, "id", "full_outer").join(nodes.select("id").distinct(), "id", "left_anti")
    return both.select(
        "id",
        F.coalesce("n_stake_rows", F.lit(0)).cast("long").alias("n_stake_rows"),
        F.coalesce("n_relation_rows", F.lit(0)).cast("long").alias("n_relation_rows"),
    )


def graph_summary(nodes: DataFrame, stakes: DataFrame, relations: DataFrame) -> DataFrame:
    """Vertex counts by kind, relation rows by code, stake rows by validity."""
    v = dedupe_vertices(nodes).groupBy("kind").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("vertices").alias("section"), F.col("kind").alias("label"), "n"
    )
    r = relations.groupBy("rel").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("relations").alias("section"),
        F.coalesce(F.col("rel").cast("string"), F.lit("null")).alias("label"),
        "n",
    )
    w = F.col("weight")
    valid = w.isNotNull() & ~F.isnan(w) & (w >= 0)
    s = stakes.groupBy(F.when(F.coalesce(valid, F.lit(False)), F.lit("valid")).otherwise(F.lit("invalid")).alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.lit("stakes").alias("section"), "label", "n")
    return v.unionByName(r).unionByName(s).select("section", "label", F.col("n").cast("long"))


def export_relation_graph_text(spark: SparkSession, nodes: DataFrame, relations: DataFrame, path: str) -> DataFrame:
    """Publish ``id type`` and ``src dst rel`` lines as the text tables ``vertices`` and ``edges``
    below ``path``; return ``(part, line)`` as read back.  A rerun replaces both."""

    def lines(*fields: Column) -> Column:
        return F.concat_ws(" ", *[f.cast("string") for f in fields]).alias("line")

    tables = {
        "vertices": dedupe_vertices(nodes).select(lines(F.col("id"), group_type_code_of_kind(F.col("kind")))),
        "edges": split_relations(relations).good.select(lines(F.col("src"), F.col("dst"), F.col("rel"))),
    }
    vertices, edges = (
        spark.read.text(write_version(table, f"{path}/{part}", fmt="text")).select(F.lit(part).alias("part"), F.col("value").alias("line"))
        for part, table in tables.items()
    )
    return vertices.unionByName(edges)


def load_stake_graph_text(spark: SparkSession, vertex_path: str, stake_path: str) -> Split:
    """Stakes delivered as ``src dst weight`` lines, with the companies as a file of bare ids.

    ``good`` has ``src, dst, weight, src_type, dst_type``, the type 1 for a listed company and null
    for any other id.  ``bad`` has each unusable ``line`` with its reason.
    """
    listed = spark.read.text(vertex_path).select(F.expr("try_cast(value as bigint)").alias("id")).where("id is not null")
    companies = stored(listed.distinct(), "listed-companies")
    parts = F.split("value", " ")
    src, dst = (F.get(parts, k).try_cast("long") for k in (0, 1))
    text = F.get(parts, 2)
    weight = F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    reason = (
        F.when(src.isNull() | dst.isNull(), "bad_id")
        .when(text.isNull() | (text == ""), "no_weight")
        .when(weight.isNull(), "weight_not_a_number")
        .when(weight < 0, "negative_weight")
    )
    lines = spark.read.text(stake_path).select(
        F.col("value").alias("line"), src.alias("src"), dst.alias("dst"), weight.alias("weight"), reason.alias("reason")
    )
    good = lines.where("reason is null").select("src", "dst", "weight")
    for end in ("src", "dst"):
        good = good.join(companies.select(F.col("id").alias(end), F.lit(1).alias(f"{end}_type")), end, "left")
    return Split(good.select("src", "dst", "weight", "src_type", "dst_type"), lines.where("reason is not null").select("line", "reason"))


# Entry points reading the tables from a data folder.


def _t(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def read_stakes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stakes; the others go to the quarantine table ``stakes``."""
    stakes = split_stakes(read_table(spark, data_dir, "stakes"))
    publish_quarantine(stakes.bad, "stakes")
    return stakes.good


def read_relations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid relations; the others go to the quarantine table ``relations``."""
    relations = split_relations(read_table(spark, data_dir, "relations"))
    publish_quarantine(relations.bad, "relations")
    return relations.good


def dedupe_vertices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_vertices(read_table(spark, data_dir, "nodes"))


def save_and_load_graph_query(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, stakes = _t(spark, data_dir, "nodes", "stakes")
    path = f"{durable_root(spark)}/holdnet/stake-graph"
    save_graph(dedupe_vertices(nodes).select("id", "kind", "type_code"), split_stakes(stakes).good, path)
    return load_graph(spark, path)[0]


def restore_relation_graph_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every relation of the stored relation graph with the kinds of its ends, as restored."""
    root = f"{durable_root(spark)}/holdnet/relation-graph"
    graph = relation_graph(*_t(spark, data_dir, "nodes", "relations"))
    save_divided_graph(graph.vertices, graph.edges, root)
    return relations_with_kinds(load_divided_graph(spark, root))


def write_graph_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{durable_root(spark)}/holdnet/stake-graph-text"
    write_graph_text(split_stakes(read_table(spark, data_dir, "stakes")).good, path)
    return read_graph_text(spark, path)


def export_relation_graph_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{durable_root(spark)}/holdnet/relation-graph-text"
    return export_relation_graph_text(spark, *_t(spark, data_dir, "nodes", "relations"), path)


def unlisted_endpoints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlisted_endpoints(*_t(spark, data_dir, "nodes", "stakes", "relations"))


def graph_from_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, stakes = _t(spark, data_dir, "nodes", "stakes")
    return graph_from_edges(vertex_kinds(nodes), split_stakes(stakes).good)


def graph_from_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, stakes = _t(spark, data_dir, "nodes", "stakes")
    return graph_from_tables(vertex_kinds(nodes), split_stakes(stakes).good)


def triplets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, stakes = _t(spark, data_dir, "nodes", "stakes")
    return triplets(vertex_kinds(nodes), split_stakes(stakes).good)


def company_subgraph_query(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, relations = _t(spark, data_dir, "nodes", "relations")
    return subgraph(coded_relations(relations), company_ids(nodes))


def filter_relations(relations: DataFrame, codes=MEMBERSHIP_RELATIONS) -> DataFrame:
    """Relation rows whose code is in ``codes`` (by default the membership codes)."""
    return relations.where(F.col("rel").isin(*codes)).select("src", "dst", "rel")


def filter_relations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_relations(read_table(spark, data_dir, "relations"))


def classify_control_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_control(split_stakes(read_table(spark, data_dir, "stakes")).good)


def graph_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_summary(*_t(spark, data_dir, "nodes", "stakes", "relations"))
