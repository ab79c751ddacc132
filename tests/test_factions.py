"""Group labels, members, report lines and components."""

from pathlib import Path

import pytest

import holdnet.plans as plans_pkg
from holdnet.plans import factions as fx
from comparison import norm

REL_SCHEMA = "src long, dst long, rel int"

# The two-group sample: persons 300, 400, 600, 700, 1600; 1100 is an isolated other entity.
SAMPLE_EDGES = """100>200:104 100>1800:104
1600>100:100 1600>1700:100 100>1900:100 1900>2000:100 2000>2100:100 200>500:100
300>1300:100 400>1400:100 600>900:100 700>800:100
400>100:101 700>200:101 300>100:102 600>200:102
300>1200:103 400>1500:103 600>1000:103"""
GROUP_A = {100, 300, 400, 1200, 1300, 1400, 1500, 1600, 1700, 1900, 2000, 2100}
GROUP_B = {200, 500, 600, 700, 800, 900, 1000}


def sample_relations(spark):
    rows = []
    for tok in SAMPLE_EDGES.split():
        ends, code = tok.split(":")
        a, b = ends.split(">")
        rows.append((int(a), int(b), int(code)))
    return spark.createDataFrame(rows, REL_SCHEMA)


def sample_nodes(spark):
    persons = {300, 400, 600, 700, 1600}
    rows = [(i, 101 if i in persons else 102 if i == 1100 else 100) for i in range(100, 2101, 100)]
    return spark.createDataFrame(rows, "id long, type_code int")


def seeds(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "seed long")


def labels(spark, rel, seed_ids, first_hop="any"):
    return {(r.id, r.seed) for r in fx.faction_labels(spark, rel, seeds(spark, seed_ids), first_hop=first_hop).collect()}


def test_sample_two_seeds(spark):
    got = labels(spark, sample_relations(spark), [100, 200])
    expected = {(i, s) for i in GROUP_A | GROUP_B for s in (100, 200)} | {(1800, 100)}
    assert got == expected and len(got) == 39


def test_sample_allowed_first_hop(spark):
    got = labels(spark, sample_relations(spark), [100, 200], first_hop="allowed")
    assert got == {(i, 100) for i in GROUP_A} | {(i, 200) for i in GROUP_B}


def test_sample_members_edges_and_report(spark, tmp_path):
    rel, nodes = sample_relations(spark), sample_nodes(spark)
    members = fx.faction_members(fx.faction_seed_sets(spark, rel, seeds(spark, [100, 200])), nodes)
    assert members.count() == 20
    assert fx.faction_edges(rel, members).count() == 17
    report = {r.id: r.line for r in fx.write_faction_report(spark, members, str(tmp_path / "report")).collect()}
    assert report[300] == "300  1   2    2    100,200"
    again = fx.write_faction_report(spark, members, str(tmp_path / "report")).collect()
    assert len(again) == 20


CASES = [
    ("seed outside its own faction", [(1, 2, 104)], [1], {(2, 1)}),
    ("minority stake blocks a later hop", [(1, 2, 100), (2, 3, 104)], [1], {(1, 1), (2, 1)}),
    ("minority stake passes the first hop", [(1, 2, 104), (2, 3, 100)], [1], {(2, 1), (3, 1)}),
    ("adjacent seeds swap labels", [(1, 2, 104)], [1, 2], {(1, 2), (2, 1)}),
    ("direction ignored", [(2, 1, 100), (2, 3, 103)], [1], {(1, 1), (2, 1), (3, 1)}),
    ("cycle", [(1, 2, 100), (2, 3, 100), (3, 1, 100)], [1], {(1, 1), (2, 1), (3, 1)}),
    ("seed without edges", [(2, 3, 100)], [1], set()),
    ("null and unknown codes", [(1, 2, None), (1, 3, 200), (3, 4, 105)], [1], {(3, 1)}),
]


@pytest.mark.parametrize("name,rows,seed_ids,expected", CASES, ids=[c[0] for c in CASES])
def test_label_cases(spark, name, rows, seed_ids, expected):
    assert labels(spark, spark.createDataFrame(rows, REL_SCHEMA), seed_ids) == expected


def test_sizes_overlap_and_counts_agree(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    lab = fx.faction_labels_query(spark, data_dir).collect()
    per_seed = {}
    for r in lab:
        per_seed.setdefault(r.seed, set()).add(r.id)
    sizes = {r.seed: r for r in fx.faction_sizes_query(spark, data_dir).collect()}
    for s, ids in per_seed.items():
        r = sizes[s]
        assert r.n_members == len(ids) == r.n_companies + r.n_persons + r.n_other + r.n_unknown
    counts = {r.seed: r.approx_members for r in fx.approx_faction_sizes_query(spark, data_dir).collect()}
    assert counts == {s: float(len(ids)) for s, ids in per_seed.items()}
    overlap = {(r.seed_a, r.seed_b): r.n_shared for r in fx.faction_overlap_query(spark, data_dir).collect()}
    brute = {}
    seeds_sorted = sorted(per_seed)
    for i, a in enumerate(seeds_sorted):
        for b in seeds_sorted[i + 1:]:
            n = len(per_seed[a] & per_seed[b])
            if n:
                brute[(a, b)] = n
    assert overlap == brute


def test_components_match_brute_force(spark, data_root):
    import duckdb

    data_dir = f"{data_root}/odd"
    rows = duckdb.sql(
        f"SELECT src, dst FROM '{data_dir}/relations.parquet' WHERE rel IN (100, 101, 102, 103) AND src IS NOT NULL AND dst IS NOT NULL"
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.id: (r.component_id, r.component_size) for r in fx.relation_components_query(spark, data_dir).collect()}
    assert got == expected
