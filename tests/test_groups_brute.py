"""Group rules on the real tables against a plain Python implementation of the rules."""

from collections import defaultdict, deque

import duckdb
import pytest
from holdnet.plans.groups import group_context


def load(data_dir):
    con = duckdb.connect()
    rel = con.execute(f"SELECT src, dst, rel FROM '{data_dir}/relations.parquet' WHERE rel IS NOT NULL").fetchall()
    nodes = con.execute(f"SELECT id, type_code FROM '{data_dir}/nodes.parquet'").fetchall()
    addr = con.execute(f"SELECT DISTINCT person_id, address_id FROM '{data_dir}/person_addresses.parquet'").fetchall()
    parents = [r[0] for r in con.execute(f"SELECT DISTINCT parent_id FROM '{data_dir}/group_parents.parquet'").fetchall()]
    return rel, nodes, addr, parents


def brute(rel, nodes, addr, parents):
    codes = defaultdict(set)
    for t_id, code in [(i, c) for i, c in nodes]:
        codes[t_id].add(code)
    company = {i for i, c in codes.items() if 100 in c}
    person = {i for i, c in codes.items() if 100 not in c and 101 in c}
    down, up, by_code = defaultdict(set), defaultdict(set), defaultdict(list)
    for s, d, r in rel:
        by_code[r].append((s, d))
        if r == 100:
            down[s].add(d)
            up[d].add(s)
    controlled = {d for s, d in by_code[100]}

    def bfs(start, nbrs):
        depth, q = {}, deque([(start, 0)])
        seen = set()
        while q:
            v, k = q.popleft()
            for w in nbrs.get(v, ()):
                if w not in seen:
                    seen.add(w)
                    depth[w] = k + 1
                    q.append((w, k + 1))
        return depth

    people_at = defaultdict(set)
    for p_id, a in addr:
        people_at[a].add(p_id)
    addrs_of = defaultdict(set)
    for p_id, a in addr:
        addrs_of[p_id].add(a)
    out = {r: set() for r in ("R1", "R2", "R3", "R4", "R5")}
    for p in parents:
        reached = bfs(p, down)
        subs = set(reached) - {p}
        group = {p} | set(reached)
        officers = {s for r in (101, 102) for s, d in by_code[r] if d in group}
        ucs = {v for v in bfs(p, up) if v not in controlled and v != p}

        def add(rule, members):
            out[rule].update((p, m) for m in members if m != p)

        add("R1", {d for r in (100, 104) for s, d in by_code[r] if s == p})
        holders = {s for s, d in by_code[100] if d in reached and s in company}
        add("R2", subs | {d for s, d in by_code[100] if s in holders})
        add("R3", {d for s, d in by_code[100] if s in ucs | officers})
        add("R4", {d for s, d in by_code[103] if s in officers})
        keys = ucs | officers
        sharers = set()
        for k in keys:
            for a in addrs_of.get(k, ()):
                sharers.update(q for q in people_at[a] if q != k and q in person)
        add("R5", {d for s, d in by_code[100] if s in sharers})
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = brute(*load(data_dir))
    ctx = group_context(spark, data_dir)
    got = {
        "R1": ctx.by_investment(), "R2": ctx.by_control(), "R3": ctx.by_personal_control(),
        "R4": ctx.by_post(), "R5": ctx.by_address(),
    }
    for rule, df in got.items():
        assert {(r.parent_id, r.member_id) for r in df.collect()} == expected[rule], rule
