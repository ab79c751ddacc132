"""The five group rules on the two-group sample, and crowded addresses."""

import pytest

from holdnet.plans.groups import GroupContext, crowded_addresses
from test_factions import sample_nodes, sample_relations


@pytest.fixture(scope="module")
def ctx(spark, tmp_path_factory):
    # Persons 700 and 1600 share a registered address; 2000 lives elsewhere alone.
    addresses = spark.createDataFrame([(700, 1), (1600, 1), (2000, 2)], "person_id long, address_id long")
    parents = spark.createDataFrame([(100,), (200,)], "parent_id long")
    return GroupContext(
        spark, sample_relations(spark), parents, nodes=sample_nodes(spark), addresses=addresses,
        work_dir=str(tmp_path_factory.mktemp("groups")),
    )


def pairs(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.parent_id, set()).add(r.member_id)
    return out


EXPECTED = {
    "by_investment": {100: {200, 1800, 1900}, 200: {500}},
    "by_control": {100: {1900, 2000, 2100}, 200: {500}},
    "by_personal_control": {100: {1300, 1400, 1700}, 200: {800, 900}},
    "by_post": {100: {1200, 1500}, 200: {1000}},
    "by_address": {100: {800}, 200: {100, 1700}},
}


@pytest.mark.parametrize("rule", list(EXPECTED))
def test_rules_on_sample(ctx, rule):
    assert pairs(getattr(ctx, rule)()) == EXPECTED[rule]


def test_all_rules_roster(ctx):
    rows = {(r.parent_id, r.member_id): (r.rules, r.n_rules) for r in ctx.all_rules().collect()}
    assert rows[(100, 1900)] == (["R1", "R2"], 2)
    assert rows[(200, 800)] == (["R3"], 1)
    assert len(rows) == sum(len(m) for m in _union().values())


def _union():
    out = {}
    for per_parent in EXPECTED.values():
        for p, ms in per_parent.items():
            out.setdefault(p, set()).update((p, m) for m in ms)
    return out


def test_officers_controllers_subsidiaries(ctx):
    officers = {(r.parent_id, r.officer_id): (r.roles, r.n_companies) for r in ctx.officer_table().collect()}
    assert officers == {(100, 400): ([101], 1), (100, 300): ([102], 1), (200, 700): ([101], 1), (200, 600): ([102], 1)}
    assert {(r.parent_id, r.controller_id) for r in ctx.ultimate_controllers.collect()} == {(100, 1600)}
    subs = {(r.parent_id, r.member_id): r.depth for r in ctx.subsidiaries.collect()}
    assert subs == {(100, 1900): 1, (100, 2000): 2, (100, 2100): 3, (200, 500): 1}


def test_cycle_back_to_parent(spark, tmp_path):
    rel = spark.createDataFrame([(1, 2, 100), (2, 3, 100), (3, 1, 100)], "src long, dst long, rel int")
    parents = spark.createDataFrame([(1,)], "parent_id long")
    c = GroupContext(spark, rel, parents, work_dir=str(tmp_path))
    assert {(r.member_id, r.depth) for r in c.subsidiaries.collect()} == {(2, 1), (3, 2)}
    assert c.ultimate_controllers.count() == 0


def test_crowded_addresses(spark):
    rows = [(1, 10, "a"), (2, 10, "A "), (2, 10, "a"), (3, 11, None), (3, 11, None)]
    df = spark.createDataFrame(rows, "person_id long, address_id long, address_line string")
    assert [tuple(r) for r in crowded_addresses(df).collect()] == [(10, 2)]
