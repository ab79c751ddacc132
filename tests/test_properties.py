"""Property tests on small random graphs against plain Python versions."""

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from holdnet.plans import factions as fx
from holdnet.plans import ownership as own

ids = st.integers(min_value=0, max_value=12)
weights = st.sampled_from([0.1, 0.25, 0.5, 0.5, 0.75, 1.0, 2.0, -0.1, float("nan"), None])
stake_rows = st.lists(st.tuples(ids, ids, weights), max_size=30)
type_rows = st.lists(st.tuples(ids, st.sampled_from([100, 100, 101, 102, None])), max_size=20)


def plain_climb(nodes, stakes):
    company = {i for i, t in nodes if t == 100}
    best = {}
    for s, d, w in stakes:
        if s in company and w is not None and not math.isnan(w) and w >= 0:
            if d not in best or (-w, s) < (-best[d][1], best[d][0]):
                best[d] = (s, w)
    out = {}
    for c in company:
        at, stake, depth, path = c, 1.0, 0, [c]
        status = None
        while at in best:
            nxt, w = best[at]
            if nxt in path:
                status = "cycle"
                break
            stake, depth, at = stake * w, depth + 1, nxt
            path.append(nxt)
        if status == "cycle":
            out[c] = (None, None, depth, "cycle")
        elif depth == 0:
            out[c] = (None, None, 0, "no_parent")
        else:
            out[c] = (at, stake, depth, "ok")
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(nodes=type_rows, stakes=stake_rows)
def test_climb_matches_plain_climb(spark, nodes, stakes):
    n = spark.createDataFrame(nodes or [(99, 101)], "id long, type_code int")
    s = spark.createDataFrame(stakes or [(98, 97, 0.5)], "src long, dst long, weight double")
    got = {r.company_id: (r.parent_id, r.stake, r.depth, r.status) for r in own.ultimate_parent(spark, n, s).collect()}
    assert got == plain_climb(nodes or [(99, 101)], stakes or [(98, 97, 0.5)])


rel_rows = st.lists(st.tuples(ids, ids, st.sampled_from([100, 101, 102, 103, 104, 0, None])), max_size=30)


def plain_labels(rel, seeds):
    und = defaultdict(set)
    for a, b, r in rel:
        if r in (100, 101, 102, 103):
            und[a].add(b)
            und[b].add(a)
    out = set()
    for s in seeds:
        start = {b for a, b, r in rel if r is not None and a == s} | {a for a, b, r in rel if r is not None and b == s}
        seen, stack = set(start), list(start)
        while stack:
            v = stack.pop()
            for w in und[v]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        out.update((v, s) for v in seen)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rel=rel_rows, seeds=st.sets(ids, min_size=1, max_size=3))
def test_labels_match_plain_search(spark, rel, seeds):
    r = spark.createDataFrame(rel or [(50, 51, 100)], "src long, dst long, rel int")
    s = spark.createDataFrame([(x,) for x in seeds], "seed long")
    got = {(row.id, row.seed) for row in fx.faction_labels(spark, r, s).collect()}
    assert got == plain_labels(rel or [(50, 51, 100)], seeds)
