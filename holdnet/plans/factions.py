"""Enterprise-group (faction) membership by label spreading over relations.

A vertex carries the label of watched parent ``s`` when some direct neighbour of
``s`` (over any relation) is joined to it by allowed relations (control, legal
representative, executive, outside post), direction ignored.  Spreading labels
round by round would shuffle seeds x members every round; instead the job finds
the connected components of the allowed relations once and hands each seed the
components its neighbours sit in.  A neighbour outside every allowed relation
labels only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.codes import MEMBERSHIP_RELATIONS, group_type_code_of_kind, type_code_of_kind
from holdnet.operators.bridges import bridges
from holdnet.operators.components import computed_key, connected_components
from holdnet.operators.vertices import dedupe_vertices, subgraph
from holdnet.session import durable_root, new_work_dir
from holdnet.sources.storage import RoundStore, close_run, open_run, read_current, stored, write_version
from holdnet.sources.tables import coded_relations, read_table, seeds_of


def allowed_relations(relations: DataFrame, allowed=MEMBERSHIP_RELATIONS) -> DataFrame:
    return coded_relations(relations).where(F.col("rel").isin(*allowed))


def relation_components(
    spark: SparkSession, relations: DataFrame, allowed=MEMBERSHIP_RELATIONS, state_dir=None, max_iter=64
) -> DataFrame:
    """``(id, component_id)`` over allowed relations, the component named by its smallest id."""
    store = RoundStore(spark, state_dir or new_work_dir(spark, "components"))
    return connected_components(allowed_relations(relations, allowed), store, max_iter)


def seed_neighbors(relations: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per seed, every vertex joined to it by a relation row of any code, either direction,
    with the sorted set of codes between them.  A self-loop makes a seed its own neighbour."""
    r = coded_relations(relations)
    both = r.select(F.col("src").alias("seed"), F.col("dst").alias("id"), "rel").unionByName(
        r.select(F.col("dst").alias("seed"), F.col("src").alias("id"), "rel")
    )
    return (
        both.join(seeds, "seed", "left_semi")
        .groupBy("seed", "id")
        .agg(F.array_sort(F.collect_set("rel")).alias("rel_codes"))
    )


def _seed_components(nbrs: DataFrame, comp: DataFrame):
    """Split seed neighbours into (seed, component) pairs and neighbours outside all components.

    Both steps are stored: the watched parents mostly have few neighbours, and once Spark knows
    their number it sends them to the components instead of dividing all components anew.
    """
    nbrs = stored(nbrs.select("seed", "id"), "seed-neighbors")
    inside = stored(comp.join(nbrs, "id").select("seed", "id", "component_id"), "seed-components")
    return inside.select("seed", "component_id").distinct(), nbrs.join(inside, ["seed", "id"], "left_anti").select("id", "seed")


def _component_sizes(in_comp: DataFrame, comp: DataFrame, name: str) -> DataFrame:
    """How many vertices the components of ``in_comp`` have, as ``name``; others are not counted."""
    members = comp.join(in_comp.select("component_id").distinct(), "component_id", "left_semi")
    return members.groupBy("component_id").agg(F.count(F.lit(1)).alias(name))


def faction_labels(
    spark: SparkSession,
    relations: DataFrame,
    seeds: DataFrame,
    allowed=MEMBERSHIP_RELATIONS,
    first_hop: str = "any",
    state_dir: str | None = None,
    max_iter: int = 64,
) -> DataFrame:
    """Distinct ``(id, seed)``: which watched parents each vertex is linked to.

    ``first_hop='any'`` lets the first step from a seed use any relation (a
    minority stake passes the label); ``'allowed'`` restricts it to allowed codes,
    so a vertex carries ``s`` exactly when allowed relations connect it to ``s``.
    """
    comp = relation_components(spark, relations, allowed, state_dir, max_iter)
    if first_hop == "allowed":
        seed_comp = stored(seeds.join(comp.withColumnRenamed("id", "seed"), "seed"), "seed-components")
        return seed_comp.join(comp, "component_id").select("id", "seed")
    if first_hop != "any":
        raise ValueError("first_hop must be 'any' or 'allowed'")
    in_comp, lone = _seed_components(seed_neighbors(relations, seeds), comp)
    spread = in_comp.join(comp, "component_id").select("id", "seed")
    return spread.unionByName(lone)


def faction_seed_sets(
    spark: SparkSession, relations: DataFrame, seeds: DataFrame, state_dir: str | None = None, max_iter: int = 64
) -> DataFrame:
    """``(id, seeds)``: every labelled vertex with the sorted set of its labels.

    The seeds are collected once per component, and its members share the result, so no
    (vertex, seed) pairs are shuffled.
    """
    comp = relation_components(spark, relations, state_dir=state_dir, max_iter=max_iter)
    in_comp, lone = _seed_components(seed_neighbors(relations, seeds), comp)
    found = F.array_sort(F.collect_set("seed")).alias("seeds")
    sets = stored(in_comp.groupBy("component_id").agg(found), "component-seeds")
    return comp.join(sets, "component_id").select("id", "seeds").unionByName(lone.groupBy("id").agg(found))


def faction_members(seed_sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per labelled vertex: kind, type code and the sorted seeds it carries."""
    kinds = dedupe_vertices(nodes).select("id", "kind")
    joined = seed_sets.join(kinds, "id", "left").withColumn("kind", F.coalesce("kind", F.lit("unknown")))
    return joined.select("id", "kind", type_code_of_kind(F.col("kind")).alias("type_code"), "seeds")


def faction_edges(relations: DataFrame, members: DataFrame, allowed=MEMBERSHIP_RELATIONS) -> DataFrame:
    """Distinct allowed relations whose two ends are both members."""
    return subgraph(allowed_relations(relations, allowed), members).distinct()


def faction_report_lines(members: DataFrame) -> DataFrame:
    """The fixed report layout: id, '1', group type code, '2', comma-joined seeds."""
    seeds = F.array_join(F.transform("seeds", lambda s: s.cast("string")), ",")
    line = F.format_string("%d  1   %d    2    %s", F.col("id"), group_type_code_of_kind(F.col("kind")), seeds)
    return members.select("id", line.alias("line"))


def write_faction_report(spark: SparkSession, members: DataFrame, path: str) -> DataFrame:
    """Publish the report as a new version of the text table at ``path`` (readers see it
    replace the earlier one, never appended to it); return the lines read back."""
    write_version(faction_report_lines(members).select("line"), path, fmt="text")
    back = read_current(spark, path, fmt="text").withColumnRenamed("value", "line")
    return back.select(F.split("line", " ")[0].cast("long").alias("id"), "line")


def faction_sizes(labels: DataFrame, nodes: DataFrame, seeds: DataFrame) -> DataFrame:
    """Members per seed split by kind; seeds without members get zeros."""
    kinds = dedupe_vertices(nodes).select("id", "kind")
    lk = labels.join(kinds, "id", "left").withColumn("kind", F.coalesce("kind", F.lit("unknown")))
    counts = lk.groupBy("seed").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count_if(F.col("kind") == "company").alias("n_companies"),
        F.count_if(F.col("kind") == "person").alias("n_persons"),
        F.count_if(F.col("kind") == "other").alias("n_other"),
        F.count_if(F.col("kind") == "unknown").alias("n_unknown"),
    )
    cols = ["n_members", "n_companies", "n_persons", "n_other", "n_unknown"]
    out = seeds.join(counts, "seed", "left")
    return out.select("seed", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def faction_overlap(spark: SparkSession, relations: DataFrame, seeds: DataFrame, state_dir=None) -> DataFrame:
    """Pairs of seeds sharing members and how many they share.

    Shared members are counted per component (its size) rather than per member,
    so the pairing works on seeds x components, never on every shared vertex.
    """
    comp = relation_components(spark, relations, state_dir=state_dir)
    in_comp, lone = _seed_components(seed_neighbors(relations, seeds), comp)
    sizes = _component_sizes(in_comp, comp, "size")
    a = in_comp.select(F.col("seed").alias("seed_a"), "component_id")
    b = in_comp.select(F.col("seed").alias("seed_b"), "component_id")
    by_comp = (
        a.join(b, "component_id")
        .where(F.col("seed_a") < F.col("seed_b"))
        .join(sizes, "component_id")
        .select("seed_a", "seed_b", F.col("size").alias("n"))
    )
    la = lone.select("id", F.col("seed").alias("seed_a"))
    lb = lone.select("id", F.col("seed").alias("seed_b"))
    by_lone = la.join(lb, "id").where(F.col("seed_a") < F.col("seed_b")).select(
        "seed_a", "seed_b", F.lit(1).cast("long").alias("n")
    )
    return (
        by_comp.unionByName(by_lone)
        .groupBy("seed_a", "seed_b")
        .agg(F.sum("n").cast("long").alias("n_shared"))
    )


def faction_member_counts(spark: SparkSession, relations: DataFrame, seeds: DataFrame, state_dir=None) -> DataFrame:
    """Member count per seed from component sizes, without listing members.

    Exact, and as cheap as an estimate: the work is seeds x components touched.
    """
    comp = relation_components(spark, relations, state_dir=state_dir)
    in_comp, lone = _seed_components(seed_neighbors(relations, seeds), comp)
    sizes = _component_sizes(in_comp, comp, "n")
    from_comp = in_comp.join(sizes, "component_id").select("seed", "n")
    from_lone = lone.groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
    return (
        from_comp.unionByName(from_lone)
        .groupBy("seed")
        .agg(F.sum("n").cast("double").alias("approx_members"))
    )


def component_table(comp: DataFrame) -> DataFrame:
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    sizes = sizes.withColumn("component_id", computed_key("component_id"))
    return comp.join(sizes, "component_id").select("id", "component_id", "component_size")


def critical_relations(relations: DataFrame, allowed=MEMBERSHIP_RELATIONS) -> DataFrame:
    """Allowed relations that alone hold their group together, with the sizes of the two halves that
    would remain.  Exact repeated rows are one relation."""
    return bridges(allowed_relations(relations, allowed).distinct())


# Entry points reading the tables from a data folder.


def _rel_seeds(spark, data_dir):
    return read_table(spark, data_dir, "relations"), seeds_of(read_table(spark, data_dir, "group_parents"))


def faction_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return faction_labels(spark, *_rel_seeds(spark, data_dir))


def faction_labels_allowed_first_hop_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return faction_labels(spark, *_rel_seeds(spark, data_dir), first_hop="allowed")


def faction_members_query(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Members of the watched groups, written as a table and returned as read back."""
    members = faction_members(faction_seed_sets(spark, *_rel_seeds(spark, data_dir)), read_table(spark, data_dir, "nodes"))
    out = output_dir or f"{durable_root(spark)}/holdnet/faction-members"
    write_version(members, out)
    return read_current(spark, out)


def faction_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    relations, seeds = _rel_seeds(spark, data_dir)
    return faction_edges(relations, faction_seed_sets(spark, relations, seeds).select("id"))


def faction_report_query(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    members = faction_members(faction_seed_sets(spark, *_rel_seeds(spark, data_dir)), read_table(spark, data_dir, "nodes"))
    return write_faction_report(spark, members, output_dir or f"{durable_root(spark)}/holdnet/faction-report")


def seed_neighbors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_neighbors(*_rel_seeds(spark, data_dir))


def faction_sizes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    relations, seeds = _rel_seeds(spark, data_dir)
    return faction_sizes(faction_labels(spark, relations, seeds), read_table(spark, data_dir, "nodes"), seeds)


def faction_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return faction_overlap(spark, *_rel_seeds(spark, data_dir))


def approx_faction_sizes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return faction_member_counts(spark, *_rel_seeds(spark, data_dir))


def relation_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return component_table(relation_components(spark, read_table(spark, data_dir, "relations")))


def critical_relations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return critical_relations(read_table(spark, data_dir, "relations"))


def resumable_faction_members(
    spark: SparkSession,
    nodes: DataFrame,
    relations: DataFrame,
    seeds: DataFrame,
    state_dir: str,
    output_dir: str,
    max_iter: int = 64,
) -> DataFrame:
    """Group members with component rounds saved in ``state_dir``; after a stop, a rerun over
    the same relations resumes from the last completed round.  Changed relations, or a run that
    was finished, start afresh.  The table is published as a new version at ``output_dir`` and
    returned as read back."""
    run = open_run(spark, state_dir, relations.select("src", "dst", "rel"))
    sets = faction_seed_sets(spark, relations, seeds, state_dir=run, max_iter=max_iter)
    version = write_version(faction_members(sets, nodes), output_dir)
    close_run(spark, run)
    return spark.read.parquet(version)


def resumable_faction_members_query(spark: SparkSession, data_dir: str) -> DataFrame:
    relations, seeds = _rel_seeds(spark, data_dir)
    work = f"{durable_root(spark)}/holdnet/resumable-faction-members"
    return resumable_faction_members(
        spark, read_table(spark, data_dir, "nodes"), relations, seeds, f"{work}/state", f"{work}/table"
    )
