"""One component that holds nearly all vertices is split over many tasks."""

import pytest
from pyspark.sql import functions as F

from holdnet.operators.components import connected_components, star_round
from holdnet.plans.factions import component_table, faction_labels
from holdnet.session import new_work_dir
from holdnet.sources.storage import RoundStore

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
}


@pytest.fixture
def no_broadcast(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k in before:
        spark.conf.set(k, SETTINGS[k])
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_dominant_component_is_split(spark, no_broadcast):
    store = RoundStore(spark, new_work_dir(spark, "star"))
    star = spark.range(1, 60_000, 1, 12).select(F.col("id").alias("x"), F.lit(0).cast("long").alias("y"))
    star = store.save(0, edges=star)["edges"]
    assert "SortMergeJoin(skew=true)" in final_plan(star_round(star))
    ids = star.select(F.col("x").alias("id"), F.col("y").alias("component_id"))
    assert "SortMergeJoin(skew=true)" in final_plan(component_table(ids))


def test_settled_vertices_leave_the_rounds(spark):
    # Chains and stars of 20 vertices with scattered ids: most vertices settle early, each of them once.
    rows = [(k * 7919 % 4001, (k - (1 if k % 40 < 20 else k % 20)) * 7919 % 4001) for k in range(4000) if k % 20]
    store = RoundStore(spark, new_work_dir(spark, "settled"))
    found = dict(map(tuple, connected_components(spark.createDataFrame(rows, "src long, dst long"), store).collect()))
    groups = [[k * 7919 % 4001 for k in range(g, g + 20)] for g in range(0, 4000, 20)]
    assert found == {i: min(group) for group in groups for i in group}
    rounds = [store.load(k, "edges") for k in sorted(store.completed())]
    assert len(rounds) > 2 and sum(r.where("settled").count() for r in rounds) == 3800
    assert sum(r.count() for r in rounds) < 3 * len(rows)


def test_a_round_divides_settled_vertices_once(spark, no_broadcast):
    chain = spark.range(1, 20_000, 1, 4).select(F.col("id").alias("x"), (F.col("id") - 1).alias("y"))
    plan = final_plan(star_round(chain, order=0b1011))
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("first_hop", ["any", "allowed"])
def test_few_neighbors_leave_components_where_they_lie(spark, no_broadcast, first_hop):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "30000")
    pairs = spark.range(0, 60_000, 2, 4).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"), F.lit(100).alias("rel"))
    labels = faction_labels(spark, pairs, spark.createDataFrame([(0,), (10,)], "seed long"), first_hop=first_hop)
    assert "SortMergeJoin" not in final_plan(labels)
    assert sorted(map(tuple, labels.collect())) == [(0, 0), (1, 0), (10, 10), (11, 10)]
