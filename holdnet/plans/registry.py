"""Registry jobs: raw company and investment dumps to graph tables.

``prepare_ownership_graph`` builds vertices and weighted ownership edges;
``prepare_faction_graph`` builds relation-coded edges for group work, marking
each company's largest investors as controlling.  Ids are
``node_id(namespace, key)`` with namespaces ``company``, ``org``, ``person`` and
``rep`` (one legal representative per company, keyed by the company key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.codes import LEGAL_REP, OWNERSHIP_LEGAL_REP
from holdnet.functions.ids import legacy_node_id, node_id, registry_id
from holdnet.operators.climb import climb
from holdnet.operators.holders import best_holders, classify_control
from holdnet.plans.ownership import parents_from_climb
from holdnet.session import durable_root, new_work_dir
from holdnet.sources.registry import (
    enterprises,
    field,
    investments,
    split_enterprise_lines,
    split_investment_lines,
    tag_enterprise_lines,
    tag_investment_lines,
)
from holdnet.sources.storage import RoundStore, publish_quarantine, read_current, stored, write_version
from holdnet.sources.tables import read_table


def _dumps(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "enterprise_dump"), read_table(spark, data_dir, "investment_dump")


def company_keys(good_enterprise_lines: DataFrame) -> DataFrame:
    return good_enterprise_lines.select(field(F.col("f"), 1).alias("company_key"))


def investment_edges(inv: DataFrame) -> DataFrame:
    """One weighted edge per good investment line: investor id to company id."""
    return inv.select(F.col("investor_id").alias("src"), F.col("company_id").alias("dst"), "weight")


def legal_rep_edges(companies: DataFrame, code: int, scheme: str = "hash") -> DataFrame:
    """One edge per good enterprise line from its legal representative to the company."""
    return companies.select(
        registry_id("rep", F.col("company_key"), scheme).alias("src"),
        registry_id("company", F.col("company_key"), scheme).alias("dst"),
        F.lit(code).cast("int").alias("rel"),
    )


def all_edges(companies: DataFrame, inv: DataFrame, scheme: str = "hash") -> DataFrame:
    """Investment edges (weight, null rel) and legal-representative edges (null weight, 105)."""
    shares = investment_edges(inv).withColumn("rel", F.lit(None).cast("int"))
    reps = legal_rep_edges(companies, OWNERSHIP_LEGAL_REP, scheme).select(
        "src", "dst", F.lit(None).cast("double").alias("weight"), "rel"
    )
    return shares.unionByName(reps)


def registry_vertices(companies: DataFrame, inv: DataFrame, scheme: str = "hash") -> DataFrame:
    """Distinct vertices: companies, their representatives and all investors.  A vertex is a
    company (100) if any source makes it a company or organisation, else a person (101)."""
    company_id = registry_id("company", F.col("company_key"), scheme)
    rep_id = registry_id("rep", F.col("company_key"), scheme)
    rows = (
        companies.select(company_id.alias("id"), F.lit(True).alias("corp"))
        .unionByName(companies.select(rep_id.alias("id"), F.lit(False).alias("corp")))
        .unionByName(inv.select(F.col("investor_id").alias("id"), (~F.col("is_person")).alias("corp")))
    )
    per_id = rows.groupBy("id").agg(F.max(F.col("corp").cast("int")).alias("corp"))
    corp = F.col("corp") == 1
    return per_id.select(
        "id",
        F.when(corp, F.lit("company")).otherwise(F.lit("person")).alias("kind"),
        F.when(corp, F.lit(100)).otherwise(F.lit(101)).cast("int").alias("type_code"),
    )


def faction_relations(companies: DataFrame, inv: DataFrame, scheme: str = "hash") -> DataFrame:
    """Investor to company rows coded 100 when the share is the company's largest (ties all
    100, persons included), else 104; plus representative rows coded 101."""
    coded = classify_control(investment_edges(inv)).select("src", "dst", "rel")
    return coded.unionByName(legal_rep_edges(companies, LEGAL_REP, scheme))


def linked_investment_edges(good_enterprise_lines: DataFrame, inv: DataFrame) -> DataFrame:
    """Investment edges whose organisation investors are matched to registered companies:
    an organisation whose registration code belongs to exactly one company key takes
    that company's id, so ownership chains run across levels.

    Only organisations with a code take part in the join; persons, who have none, would
    otherwise all meet in one task."""
    f = F.col("f")
    codes = (
        good_enterprise_lines.select(field(f, 3).alias("org_code"), field(f, 1).alias("company_key"))
        .where(F.col("org_code").isNotNull() & (F.col("org_code") != ""))
        .groupBy("org_code")
        .agg(F.count_distinct("company_key").alias("n"), F.min("company_key").alias("company_key"))
        .where(F.col("n") == 1)
        .select("org_code", node_id("company", F.col("company_key")).alias("linked_id"))
    )
    coded = ~F.col("is_person") & F.col("org_code").isNotNull()
    organisations = inv.where(coded).join(stored(codes, "registration-codes"), "org_code", "left").select(
        F.coalesce("linked_id", "investor_id").alias("src"),
        F.col("company_id").alias("dst"),
        "weight",
        F.col("linked_id").isNotNull().alias("linked"),
    )
    return organisations.unionByName(investment_edges(inv.where(~coded)).withColumn("linked", F.lit(False)))


def classify_investors(inv: DataFrame) -> DataFrame:
    """Distinct investors with their key, kind, id and number of good lines."""
    return inv.groupBy("investor_key", "is_person").agg(
        F.first("investor_id").alias("investor_id"), F.count(F.lit(1)).alias("n_lines")
    )


def assign_node_ids(good_enterprise_lines: DataFrame, inv: DataFrame) -> DataFrame:
    """Every registry key with its id, flagging ids that several distinct keys share."""
    ent_keys = company_keys(good_enterprise_lines)
    keys = (
        ent_keys.select(F.lit("company").alias("namespace"), F.col("company_key").alias("key"))
        .unionByName(inv.select(F.lit("company").alias("namespace"), F.col("company_key").alias("key")))
        .unionByName(ent_keys.select(F.lit("rep").alias("namespace"), F.col("company_key").alias("key")))
        .unionByName(
            inv.select(
                F.when(F.col("is_person"), F.lit("person")).otherwise(F.lit("org")).alias("namespace"),
                F.col("investor_key").alias("key"),
            )
        )
        .distinct()
    )
    with_id = keys.withColumn("id", node_id(F.col("namespace"), F.col("key")))
    shared = with_id.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return with_id.join(shared, "id").select("namespace", "key", "id", (F.col("n") > 1).alias("collides"))


def legacy_node_ids(good_enterprise_lines: DataFrame) -> DataFrame:
    """The original numeric id of each company key and of its representative (key + '1'),
    flagging keys whose id another key or another key's representative also gets."""
    keys = company_keys(good_enterprise_lines).distinct()
    ids = keys.select(
        "company_key",
        legacy_node_id(F.col("company_key")).alias("legacy_id"),
        legacy_node_id(F.concat(F.col("company_key"), F.lit("1"))).alias("rep_legacy_id"),
    )
    claims = ids.select(F.col("legacy_id").alias("lid"), "company_key").unionByName(
        ids.select(F.col("rep_legacy_id").alias("lid"), "company_key")
    )
    holders = claims.groupBy("lid").agg(F.count_distinct("company_key").alias("n"))
    return ids.join(holders, ids.legacy_id == holders.lid).select(
        "company_key", "legacy_id", "rep_legacy_id", (F.col("n") > 1).alias("collides")
    )


def restated_enterprises(good_enterprise_lines: DataFrame) -> DataFrame:
    """Company keys delivered on two or more distinct good lines."""
    distinct_lines = good_enterprise_lines.select("value", field(F.col("f"), 1).alias("company_key")).distinct()
    return (
        distinct_lines.groupBy("company_key")
        .agg(F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )


def _parsed_dumps(enterprise_dump: DataFrame, investment_dump: DataFrame, id_scheme: str):
    """``(company keys, investors, bad lines by dump)`` from tables into which each dump is parsed once.
    They hold the few fields that graphs need, and the text of bad lines only."""
    line = F.when(F.col("reason").isNotNull(), F.col("value")).alias("line")
    companies = stored(
        tag_enterprise_lines(enterprise_dump).select(line, "reason", field(F.col("f"), 1).alias("company_key")), "parsed-enterprises"
    )
    inv = investments(tag_investment_lines(investment_dump).select(line, "reason", "f"), id_scheme, keep=("line", "reason"))
    inv = stored(inv.select("line", "reason", "investor_id", "company_id", "weight", "is_person"), "parsed-investments")
    bad = {name: t.where("reason is not null").select("line", "reason") for name, t in (("enterprises", companies), ("investments", inv))}
    good = [t.where("reason is null").drop("line", "reason") for t in (companies, inv)]
    return *good, bad


def prepare_ownership_graph(
    spark: SparkSession, enterprise_dump, investment_dump, out_dir: str, id_scheme: str = "hash"
) -> DataFrame:
    """Publish ``vertices``, ``edges`` and the two quarantine tables below ``out_dir``, each
    a versioned table in its own folder, so a rerun replaces instead of appending; return
    the vertex table read back."""
    companies, inv, bad = _parsed_dumps(enterprise_dump, investment_dump, id_scheme)
    write_version(registry_vertices(companies, inv, id_scheme), f"{out_dir}/vertices")
    write_version(all_edges(companies, inv, id_scheme), f"{out_dir}/edges")
    for name, rows in bad.items():
        write_version(rows, f"{out_dir}/quarantine_{name}")
    return read_current(spark, f"{out_dir}/vertices")


def prepare_faction_graph(
    spark: SparkSession, enterprise_dump, investment_dump, out_dir: str, id_scheme: str = "hash"
) -> DataFrame:
    """Publish group-coded ``vertices`` (company 1, person 2), ``relations`` and quarantines
    below ``out_dir`` as versioned tables, replacing an earlier run; return the relations
    read back."""
    companies, inv, bad = _parsed_dumps(enterprise_dump, investment_dump, id_scheme)
    vertices = registry_vertices(companies, inv, id_scheme).select(
        "id", F.when(F.col("kind") == "company", F.lit(1)).otherwise(F.lit(2)).cast("int").alias("type_code")
    )
    write_version(vertices, f"{out_dir}/vertices")
    write_version(faction_relations(companies, inv, id_scheme), f"{out_dir}/relations")
    for name, rows in bad.items():
        write_version(rows, f"{out_dir}/quarantine_{name}")
    return read_current(spark, f"{out_dir}/relations")


def registry_ultimate_parents(
    spark: SparkSession, good_enterprise_lines: DataFrame, inv: DataFrame, max_iter: int = 64
) -> DataFrame:
    """Per registered company its ultimate corporate parent, by registry key.

    Only organisations can be climbed to, registered or not.  ``parent_key`` is null for a parent
    that isn't registered.  Parent columns are null unless ``status`` is ``ok``.
    """
    f = F.col("f")
    companies = stored(
        good_enterprise_lines.groupBy(field(f, 1).alias("company_key"))
        .agg(F.min(field(f, 2)).alias("name"))
        .withColumn("company_id", node_id("company", F.col("company_key"))),
        "registered-companies",
    )
    organisations = inv.where(~F.col("is_person"))
    edges = linked_investment_edges(good_enterprise_lines, organisations).select("src", "dst", "weight")
    store = RoundStore(spark, new_work_dir(spark, "registry-climb"))
    parents = parents_from_climb(climb(spark, best_holders(edges), companies.select("company_id"), store, max_iter))
    registered = companies.select(F.col("company_id").alias("parent_id"), F.col("company_key").alias("parent_key"), "name")
    named = organisations.groupBy(F.col("investor_id").alias("parent_id")).agg(F.min("investor_name").alias("investor_name"))
    return (
        companies.select("company_id", "company_key")
        .join(parents, "company_id")
        .join(registered, "parent_id", "left")
        .join(stored(named, "organisation-names"), "parent_id", "left")
        .select(
            "company_key", "parent_id", "parent_key", F.coalesce("name", "investor_name").alias("parent_name"), "stake", "depth", "status"
        )
    )


# Entry points reading the dumps from a data folder.


def read_enterprises_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed companies; unusable lines go to the quarantine table ``enterprise_dump``."""
    lines = split_enterprise_lines(_dumps(spark, data_dir)[0])
    publish_quarantine(lines.bad, "enterprise_dump")
    return enterprises(lines.good)


def read_investments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed investments; unusable lines go to the quarantine table ``investment_dump``."""
    lines = split_investment_lines(_dumps(spark, data_dir)[1])
    publish_quarantine(lines.bad, "investment_dump")
    inv = investments(lines.good)
    return inv.select("company_key", "weight", "org_code", "investor_name", "investor_type", "person_key", "is_person")


def quarantine_investment_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_investment_lines(_dumps(spark, data_dir)[1]).bad


def classify_investors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_investors(investments(split_investment_lines(_dumps(spark, data_dir)[1]).good))


def assign_node_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ent, inv = _dumps(spark, data_dir)
    return assign_node_ids(split_enterprise_lines(ent).good, investments(split_investment_lines(inv).good))


def legacy_node_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy_node_ids(split_enterprise_lines(_dumps(spark, data_dir)[0]).good)


def investment_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return investment_edges(investments(split_investment_lines(_dumps(spark, data_dir)[1]).good))


def all_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ent, inv = _dumps(spark, data_dir)
    return all_edges(company_keys(split_enterprise_lines(ent).good), investments(split_investment_lines(inv).good))


def prepare_ownership_graph_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_ownership_graph(spark, *_dumps(spark, data_dir), f"{durable_root(spark)}/holdnet/ownership-graph")


def prepare_faction_graph_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_faction_graph(spark, *_dumps(spark, data_dir), f"{durable_root(spark)}/holdnet/faction-graph")


def prepare_ownership_graph_linked_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ent, inv = _dumps(spark, data_dir)
    return linked_investment_edges(split_enterprise_lines(ent).good, investments(split_investment_lines(inv).good))


def restated_enterprises_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated_enterprises(split_enterprise_lines(_dumps(spark, data_dir)[0]).good)


def registry_ultimate_parents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ultimate parents from the raw dumps; unusable lines go to their quarantine tables."""
    enterprise_dump, investment_dump = _dumps(spark, data_dir)
    ent, inv = split_enterprise_lines(enterprise_dump), split_investment_lines(investment_dump)
    publish_quarantine(ent.bad, "enterprise_dump")
    publish_quarantine(inv.bad, "investment_dump")
    return registry_ultimate_parents(spark, ent.good, investments(inv.good))
