"""Ownership jobs: ultimate parents, control chains, holder rankings and checks.

The DataFrame-level functions take ``nodes`` and ``stakes`` tables; the
``*_query`` functions read them from a data folder and are the entry points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from holdnet.operators.climb import climb, product
from holdnet.operators.components import computed_key
from holdnet.operators.holders import best_holders, corporate_holdings, top_corporate_holder
from holdnet.operators.ranking import global_positions
from holdnet.operators.vertices import company_ids, vertex_kinds
from holdnet.session import durable_root, new_work_dir
from holdnet.sources.storage import RoundStore, close_run, open_run, stored, write_version
from holdnet.sources.tables import read_table, seeds_of, split_stakes



def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "nodes"), read_table(spark, data_dir, "stakes")


def ownership_best(nodes: DataFrame, stakes: DataFrame) -> DataFrame:
    """Best corporate holder pointer per held vertex: ``(dst, src, weight)``."""
    return best_holders(corporate_holdings(split_stakes(stakes).good, company_ids(nodes)))


def run_climb(
    spark: SparkSession,
    nodes: DataFrame,
    stakes: DataFrame,
    starts: DataFrame | None = None,
    state_dir: str | None = None,
    max_iter: int = 64,
) -> DataFrame:
    """Climb from ``starts`` (``company_id``; all companies by default)."""
    if starts is None:
        starts = company_ids(nodes).select(F.col("id").alias("company_id"))
    store = RoundStore(spark, state_dir or new_work_dir(spark, "climb"))
    return climb(spark, ownership_best(nodes, stakes), starts, store, max_iter)


def parents_from_climb(climbs: DataFrame) -> DataFrame:
    ok = F.col("status") == "ok"
    return climbs.select(
        "company_id",
        F.when(ok, F.element_at("path", -1)).alias("parent_id"),
        F.when(ok, product(F.col("weights"))).alias("stake"),
        "depth",
        "status",
    )


def ultimate_parent(spark, nodes, stakes, starts=None, state_dir=None, max_iter=64) -> DataFrame:
    """Per start vertex: the ultimate corporate parent, cumulative stake, depth and status
    (``ok``, ``no_parent`` or ``cycle``)."""
    return parents_from_climb(run_climb(spark, nodes, stakes, starts, state_dir, max_iter))


def chain_hops(climbs: DataFrame) -> DataFrame:
    """One row per hop of each climb: holder reached, chosen weight, running stake."""
    hops = climbs.where(F.col("depth") > 0).select(
        "company_id", "path", "weights", F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("depth")
    )
    return hops.select(
        "company_id",
        F.col("depth").cast("int").alias("depth"),
        F.element_at("path", F.col("depth") + 1).alias("holder_id"),
        F.element_at("weights", F.col("depth")).alias("weight"),
        product(F.slice("weights", 1, F.col("depth"))).alias("stake"),
    )


def control_chain(spark, nodes, stakes, max_iter=64) -> DataFrame:
    """Every hop of every company's climb with holder, chosen weight and running stake."""
    return chain_hops(run_climb(spark, nodes, stakes, max_iter=max_iter))


def control_cycles(spark, nodes, stakes, max_iter=64) -> DataFrame:
    """Cross-holding loops of best-holder pointers, with the companies whose climb ends in each.

    A company on a loop climbs once around it and stops at itself, so its path is
    exactly the loop; companies feeding a loop stop at one of its members.
    """
    ended = run_climb(spark, nodes, stakes, max_iter=max_iter).where(F.col("status") == "cycle")
    loops = (
        ended.where(F.col("next_id") == F.col("company_id"))
        .select(F.array_sort("path").alias("members"))
        .select(F.col("members")[0].alias("cycle_id"), "members")
        .dropDuplicates(["cycle_id"])
    )
    member_of = loops.select(F.explode("members").alias("next_id"), "cycle_id")
    feeding = ended.join(member_of, "next_id").groupBy("cycle_id").agg(F.count(F.lit(1)).alias("n_feeding"))
    return loops.join(feeding, "cycle_id").select(
        "cycle_id", "members", F.size("members").alias("length"), F.col("n_feeding").cast("long")
    )


def parent_portfolio(parents: DataFrame) -> DataFrame:
    """Per ultimate parent: companies ending there, their depths and cumulative stakes."""
    return (
        parents.where(F.col("status") == "ok")
        .groupBy("parent_id")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.max("depth").cast("int").alias("max_depth"),
            F.avg("depth").cast("double").alias("mean_depth"),
            F.min("stake").alias("min_stake"),
            F.max("stake").alias("max_stake"),
        )
    )


def parent_stake_distribution(parents: DataFrame) -> DataFrame:
    """Per ultimate parent and depth: how many companies, and the spread of their cumulative stakes.

    Quartiles are stakes that occur, found by rank.  All companies are ranked in one sort and each group
    starts at its smallest rank, so the largest parent is sorted by many tasks.
    """
    spark = parents.sparkSession
    group = ["parent_id", "depth"]
    ok = parents.where("status = 'ok'").select(*group, "stake", "company_id")
    order = [F.col(c) for c in (*group, "stake", "company_id")]
    ranked = stored(global_positions(ok, order, new_work_dir(spark, "ranked-stakes")), "stake-ranks")
    spread = ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.min("pos").alias("first"),
        F.min("stake").alias("min_stake"),
        F.max("stake").alias("max_stake"),
        F.avg("stake").alias("mean_stake"),
    )
    quarters = F.array(*(F.struct(F.lit(f"q{25 * k}").alias("name"), F.lit(k).alias("k")) for k in (1, 2, 3)))
    asked = stored(spread, "stake-spread").withColumn("q", F.explode(quarters))
    # The smallest stake that a quarter, half or three quarters of the companies do not exceed.
    asked = asked.withColumn("pos", F.col("first") + F.ceil(F.col("n_companies") * F.col("q.k") / 4) - 1)
    found = asked.join(ranked.select("pos", "stake"), "pos")
    fixed = ["n_companies", "min_stake", "max_stake", "mean_stake"]
    values = [F.max(F.when(F.col("q.name") == q, F.col("stake"))).alias(q) for q in ("q25", "q50", "q75")]
    return found.groupBy(*group, *fixed).agg(*values).select(
        *group, "n_companies", "min_stake", "q25", "q50", "q75", "max_stake", "mean_stake"
    )


def ownership_depth_profile(parents: DataFrame) -> DataFrame:
    """Number of companies at each (status, depth) of the climb."""
    return parents.groupBy("status", "depth").agg(F.count(F.lit(1)).alias("n_companies"))


def mutual_holdings(stakes: DataFrame) -> DataFrame:
    """Unordered pairs a < b holding valid stakes in each other, largest stake each way."""
    pairs = (
        split_stakes(stakes).good.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.max("weight").alias("w"))
    )
    fwd = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("w").alias("a_to_b")
    )
    back = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("w").alias("b_to_a")
    )
    return fwd.join(back, ["a", "b"]).select("a", "b", "a_to_b", "b_to_a")


def top_holders(nodes: DataFrame, stakes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` holders with valid stakes in the most companies (ties by lower id)."""
    per_src = split_stakes(stakes).good.groupBy("src").agg(
        F.count_distinct("dst").alias("n_companies"), F.sum("weight").alias("total_weight")
    )
    top = per_src.orderBy(F.col("n_companies").desc(), F.col("src").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_companies").desc(), F.col("src").asc()))
    )
    return ranked.join(vertex_kinds(nodes).withColumnRenamed("id", "src"), "src", "left").select(
        F.col("rank").cast("int"),
        F.col("src").alias("holder_id"),
        F.coalesce("kind", F.lit("unknown")).alias("kind"),
        F.col("n_companies").cast("long"),
        "total_weight",
    )


def overallocated_companies(stakes: DataFrame, limit: float = 1.000001) -> DataFrame:
    """Companies whose distinct valid stakes add up to more than ``limit``."""
    distinct_rows = split_stakes(stakes).good.distinct()
    per_dst = distinct_rows.groupBy("dst").agg(
        F.sum("weight").alias("total_weight"), F.count_distinct("src").alias("n_holders")
    )
    return per_dst.where(F.col("total_weight") > limit).select(
        F.col("dst").alias("company_id"), "total_weight", F.col("n_holders").cast("long")
    )


def person_controlled_companies(nodes: DataFrame, stakes: DataFrame) -> DataFrame:
    """Companies whose largest shareholder (any kind) includes a natural person.

    Stakes are stored once their holders' kinds are known, so that the tasks which start to group them get
    even parts, however many stakes one holder has.
    """
    kinds = vertex_kinds(nodes)
    into_companies = split_stakes(stakes).good.join(
        kinds.where(F.col("kind") == "company").select(F.col("id").alias("dst")), "dst", "left_semi"
    )
    holders = into_companies.join(kinds.select(computed_key("id").alias("src"), F.col("kind").alias("src_kind")), "src", "left")
    per_weight = stored(holders, "typed-stakes").groupBy("dst", "weight").agg(
        F.min(F.when(F.col("src_kind") == "person", F.col("src"))).alias("person_id"),
        F.count_distinct("src").alias("n_top"),
    )
    top = per_weight.groupBy("dst").agg(F.max(F.struct("weight", "person_id", "n_top")).alias("top"))
    per_dst = top.select("dst", "top.*")
    return per_dst.where(F.col("person_id").isNotNull()).select(
        F.col("dst").alias("company_id"), "person_id", "weight", (F.col("n_top") > 1).alias("shared")
    )


def approx_weight_quantiles(nodes: DataFrame, stakes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of valid stake weights per holder kind (exact counts).

    ``percentile_approx`` keeps a mergeable sketch per group, so the cost stays
    flat however large a kind is; ``accuracy`` 10000 bounds the rank error at 0.01%.
    """
    kinds = vertex_kinds(nodes).select(F.col("id").alias("src"), "kind")
    rows = split_stakes(stakes).good.join(kinds, "src", "left").withColumn(
        "holder_kind", F.coalesce("kind", F.lit("unknown"))
    )
    q = F.percentile_approx("weight", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("holder_kind").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "holder_kind",
        F.col("n").cast("long"),
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


# Entry points reading the tables from a data folder.


def ultimate_parent_query(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, stakes = _inputs(spark, data_dir)
    return ultimate_parent(spark, nodes, stakes)


def control_chain_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_chain(spark, *_inputs(spark, data_dir))


def control_cycles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_cycles(spark, *_inputs(spark, data_dir))


def top_corporate_holder_query(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, stakes = _inputs(spark, data_dir)
    return top_corporate_holder(corporate_holdings(split_stakes(stakes).good, company_ids(nodes)))


def corporate_holdings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, stakes = _inputs(spark, data_dir)
    return corporate_holdings(split_stakes(stakes).good, company_ids(nodes))


def ultimate_parent_of_watch_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, stakes = _inputs(spark, data_dir)
    starts = seeds_of(read_table(spark, data_dir, "group_parents")).select(
        F.col("seed").alias("company_id")
    )
    return ultimate_parent(spark, nodes, stakes, starts=starts)


def parent_portfolio_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parent_portfolio(ultimate_parent_query(spark, data_dir))


def parent_stake_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parent_stake_distribution(ultimate_parent(spark, *_inputs(spark, data_dir)))


def ownership_depth_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership_depth_profile(ultimate_parent_query(spark, data_dir))


def mutual_holdings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual_holdings(read_table(spark, data_dir, "stakes"))


def top_holders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_holders(*_inputs(spark, data_dir))


def overallocated_companies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return overallocated_companies(read_table(spark, data_dir, "stakes"))


def person_controlled_companies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_controlled_companies(*_inputs(spark, data_dir))


def approx_weight_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_weight_quantiles(*_inputs(spark, data_dir))


def resumable_ultimate_parent(
    spark: SparkSession,
    nodes: DataFrame,
    stakes: DataFrame,
    state_dir: str,
    output_dir: str,
    max_iter: int = 64,
) -> DataFrame:
    """Ultimate parents with climb progress kept in ``state_dir`` after every round.

    Run again with the same ``state_dir`` and the same rows after a stop, and the climb
    continues from the last completed round.  Changed rows, or a run that was finished, start
    afresh.  The answer is published as a new version of the table at ``output_dir`` and
    returned as read back from there.
    """
    run = open_run(spark, state_dir, nodes.select("id", "type_code"), stakes.select("src", "dst", "weight"))
    version = write_version(ultimate_parent(spark, nodes, stakes, state_dir=run, max_iter=max_iter), output_dir)
    close_run(spark, run)
    return spark.read.parquet(version)


def resumable_ultimate_parent_query(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, stakes = _inputs(spark, data_dir)
    work = f"{durable_root(spark)}/holdnet/resumable-ultimate-parent"
    return resumable_ultimate_parent(spark, nodes, stakes, f"{work}/state", f"{work}/table")


def ownership_concentration(stakes: DataFrame) -> DataFrame:
    """Per company: distinct holders, total share, the Herfindahl index of the holders'
    shares of that total, and the largest holder's share of it.

    Each holder counts once with its largest valid stake (parallel rows are not
    summed), matching how the climb ranks holders.  A company whose stakes are all
    zero has no shares to compare and is left out.
    """
    per_pair = split_stakes(stakes).good.groupBy("dst", "src").agg(F.max("weight").alias("w"))
    totals = per_pair.groupBy("dst").agg(
        F.count(F.lit(1)).alias("n_holders"),
        F.sum("w").alias("total_weight"),
        F.sum(F.col("w") * F.col("w")).alias("squares"),
        F.max("w").alias("top"),
    )
    return totals.where(F.col("total_weight") > 0).select(
        F.col("dst").alias("company_id"),
        F.col("n_holders").cast("long"),
        "total_weight",
        (F.col("squares") / F.col("total_weight") / F.col("total_weight")).alias("hhi"),
        (F.col("top") / F.col("total_weight")).alias("top_share"),
    )


def ownership_concentration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership_concentration(read_table(spark, data_dir, "stakes"))
