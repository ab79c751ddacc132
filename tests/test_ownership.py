"""Ultimate parent, control chain and holder rankings."""

from pathlib import Path

import pytest

import holdnet.plans as plans_pkg
from holdnet.plans import ownership as own
from comparison import norm

NODE_SCHEMA = "id long, type_code int"
STAKE_SCHEMA = "src long, dst long, weight double"


def parents_of(spark, nodes, stakes, starts=None):
    n = spark.createDataFrame(nodes, NODE_SCHEMA)
    s = spark.createDataFrame(stakes, STAKE_SCHEMA)
    st = None if starts is None else spark.createDataFrame([(x,) for x in starts], "company_id long")
    return {r.company_id: (r.parent_id, r.stake, r.depth, r.status) for r in own.ultimate_parent(spark, n, s, st).collect()}


def test_chain_sample(spark):
    # A chain of companies with side holders; vertex 1 is a person, 10 an undefined type.
    nodes = [(1, 101), (10, 102)] + [(i, 100) for i in list(range(2, 10)) + list(range(11, 16))]
    chain = [(10, 9), (9, 8), (8, 7), (7, 6), (6, 5), (5, 4), (4, 3), (3, 2)]
    stakes = [(a, b, 106.0) for a, b in chain] + [(1, 2, 105.0)]
    stakes += [(11, 2, 1.0), (11, 3, 1.0), (11, 4, 1.0), (12, 5, 1.0), (13, 6, 1.0), (14, 7, 1.0), (15, 8, 1.0), (15, 9, 1.0)]
    got = parents_of(spark, nodes, stakes)
    assert got[2] == (15, 150363025899136.0, 8, "ok")
    assert got[8] == (15, 106.0, 2, "ok")
    assert got[9] == (15, 1.0, 1, "ok")
    for c in range(11, 16):
        assert got[c] == (None, None, 0, "no_parent")


CASES = [
    ("greedy, not best product", [(2, 1, 0.6), (3, 1, 0.4), (4, 2, 0.1), (5, 3, 0.9)], (4, 0.06, 2, "ok")),
    ("tie to lower id", [(3, 1, 0.5), (2, 1, 0.5)], (2, 0.5, 1, "ok")),
    ("person skipped", [(9, 1, 0.9), (2, 1, 0.1)], (2, 0.1, 1, "ok")),
    ("unlisted holder", [(7, 1, 0.9)], (None, None, 0, "no_parent")),
    ("parallel edges not summed", [(2, 1, 0.3), (2, 1, 0.3), (3, 1, 0.4)], (3, 0.4, 1, "ok")),
    ("cross-holding", [(2, 1, 0.6), (1, 2, 0.6)], (None, None, 1, "cycle")),
    ("self-holding", [(1, 1, 0.6), (2, 1, 0.4)], (None, None, 0, "cycle")),
    ("id zero", [(0, 1, 0.6)], (0, 0.6, 1, "ok")),
    ("invalid weights ignored", [(2, 1, float("nan")), (3, 1, -0.5), (4, 1, None), (5, 1, 0.2)], (5, 0.2, 1, "ok")),
]


@pytest.mark.parametrize("name,stakes,expected", CASES, ids=[c[0] for c in CASES])
def test_edge_cases(spark, name, stakes, expected):
    nodes = [(i, 100) for i in range(6)] + [(9, 101)]
    got = parents_of(spark, nodes, stakes)[1]
    assert got[0] == expected[0] and got[2:] == expected[2:]
    if expected[1] is None:
        assert got[1] is None
    else:
        assert got[1] == pytest.approx(expected[1], rel=1e-12)


def test_watch_list_target_of_any_kind(spark):
    nodes = [(1, 101), (2, 100), (3, 100)]
    got = parents_of(spark, nodes, [(2, 1, 0.5), (3, 2, 0.5)], starts=[1, 42])
    assert got[1] == (3, 0.25, 2, "ok")
    assert got[42] == (None, None, 0, "no_parent")


def test_round_limit_raises(spark):
    nodes = [(i, 100) for i in range(40)]
    stakes = [(i + 1, i, 0.9) for i in range(39)]
    with pytest.raises(RuntimeError):
        parents_of_limit = own.ultimate_parent(
            spark, spark.createDataFrame(nodes, NODE_SCHEMA), spark.createDataFrame(stakes, STAKE_SCHEMA), max_iter=2
        )
        parents_of_limit.collect()


def test_chain_agrees_with_parents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    parents = {r.company_id: r for r in own.ultimate_parent_query(spark, data_dir).collect()}
    hops = {}
    for r in own.control_chain_query(spark, data_dir).collect():
        hops.setdefault(r.company_id, []).append(r)
    for cid, p in parents.items():
        rows = sorted(hops.get(cid, []), key=lambda r: r.depth)
        assert [r.depth for r in rows] == list(range(1, p.depth + 1))
        if p.status == "ok":
            assert rows[-1].holder_id == p.parent_id and rows[-1].stake == p.stake


def test_cycles_cover_cycle_status(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    n_cycle = sum(1 for r in own.ultimate_parent_query(spark, data_dir).collect() if r.status == "cycle")
    loops = own.control_cycles_query(spark, data_dir).collect()
    assert sum(r.n_feeding for r in loops) == n_cycle
    for r in loops:
        assert r.cycle_id == min(r.members) and r.length == len(r.members)


def test_top_holders_ranking(spark):
    # Holder 1 holds three companies, 2 holds two, 3 holds one twice over parallel rows.
    nodes = spark.createDataFrame([(1, 100), (2, 101)], NODE_SCHEMA)
    stakes = spark.createDataFrame(
        [(1, 10, 0.1), (1, 11, 0.2), (1, 12, 0.3), (2, 10, 0.5), (2, 11, 0.5), (3, 10, 0.1), (3, 10, 0.2), (4, 9, None)],
        STAKE_SCHEMA,
    )
    rows = own.top_holders(nodes, stakes).collect()
    assert [(r.rank, r.holder_id, r.kind, r.n_companies) for r in rows] == [
        (1, 1, "company", 3), (2, 2, "person", 2), (3, 3, "unknown", 1)
    ]
    assert rows[2].total_weight == pytest.approx(0.3)


def test_mutual_and_overallocated(spark):
    stakes = spark.createDataFrame(
        [(1, 2, 0.6), (1, 2, 0.7), (2, 1, 0.3), (3, 3, 0.5), (4, 5, 0.9), (6, 5, 0.9), (6, 5, 0.9)], STAKE_SCHEMA
    )
    assert [tuple(r) for r in own.mutual_holdings(stakes).collect()] == [(1, 2, 0.7, 0.3)]
    over = {r.company_id: (r.total_weight, r.n_holders) for r in own.overallocated_companies(stakes).collect()}
    assert over == {2: (pytest.approx(1.3), 1), 5: (pytest.approx(1.8), 2)}


def test_stakes_are_grouped_apart_from_the_join_with_their_holders(spark):
    """A task that joins the stakes of a large fund must not hold their groups as well."""
    from holdnet.operators.holders import corporate_holdings, top_corporate_holder
    from holdnet.plans.ownership import person_controlled_companies

    nodes = spark.createDataFrame([(1, 100), (2, 100), (3, 101)], "id long, type_code int")
    stakes = spark.createDataFrame([(1, 2, 0.4), (1, 2, 0.4), (3, 2, 0.6), (2, 1, 0.1)], "src long, dst long, weight double")
    top = top_corporate_holder(corporate_holdings(stakes, nodes.where("type_code = 100")))
    by_person = person_controlled_companies(nodes, stakes)
    assert sorted(map(tuple, top.collect())) == [(1, 2, 0.1, 1, False), (2, 1, 0.4, 1, False)]
    assert [tuple(r) for r in by_person.collect()] == [(2, 3, 0.6, False)]
    for table in (top, by_person):
        assert "Join" not in table._jdf.queryExecution().optimizedPlan().toString()
