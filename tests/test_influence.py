"""Ownership added up over all chains, against plain versions on the whole graph at once."""

import random
from collections import defaultdict

import numpy as np
import pytest

from holdnet.operators.blocks import strong_blocks

STAKES = "src long, dst long, weight double"
COMPANIES, PERSONS = range(1, 41), range(100, 115)


def registry(seed):
    """Random holdings with rings, self-holdings, repeated, parallel and unusable rows."""
    rng = random.Random(seed)
    rows = []
    for c in COMPANIES:
        for _ in range(rng.randint(0, 4)):
            upper = rng.randint(max(1, c - 6), min(40, c + 2))
            holder = rng.choice([upper, upper, rng.choice(PERSONS), 200])
            rows.append((holder, c, rng.choice([0.1, 0.3, 0.6, 2.0, 40.0, 0.0])))
    rows += rows[:9] + [(s, d, w / 2) for s, d, w in rows[5:12]]
    rows += [(1, 2, None), (1, 3, float("nan")), (2, 3, -1.0), (3, 4, float("inf")), (50, 51, 0.0)]
    # Two companies hold nearly all of each other, two others hold all of each other.
    rows += [(41, 42, 0.999), (42, 41, 0.999), (100, 41, 0.001), (101, 42, 0.001), (43, 44, 1.0), (44, 43, 1.0), (44, 45, 1.0)]
    nodes = [(c, 100) for c in [*COMPANIES, *range(41, 52)]] + [(p, 101) for p in PERSONS] + [(200, 102)]
    return nodes, rows


def plain_shares(rows):
    held, totals = defaultdict(float), defaultdict(float)
    for s, d, w in set(rows):
        if w is not None and 0 <= w < float("inf"):
            held[s, d] += w
            totals[d] += w
    return {(s, d): w / totals[d] if totals[d] else None for (s, d), w in held.items()}


def mutual(edges):
    """Blocks of two or more vertices that reach each other, by searching from every vertex."""
    reached = {}
    for v in {x for e in edges for x in e}:
        seen, todo = set(), [v]
        while todo:
            at = todo.pop()
            fresh = {d for s, d in edges if s == at} - seen
            seen |= fresh
            todo += fresh
        reached[v] = seen
    blocks = {v: {u for u in reached if u in reached[v] and v in reached[u]} | {v} for v in reached}
    return {(v, min(b), len(b)) for v, b in blocks.items() if len(b) > 1}


def test_chained_and_nested_rings(spark):
    rng = random.Random(8)
    edges = {(k, k + 1) for k in range(60)} | {(k + 3, k) for k in range(0, 60, 7)} | {(99, 0), (60, 98), (5, 5)}
    edges |= {tuple(rng.sample(range(200, 260), 2)) for _ in range(75)}
    table = spark.createDataFrame(sorted(edges), "src long, dst long")
    assert {tuple(r) for r in strong_blocks(table).collect()} == mutual(edges)
    assert strong_blocks(table.limit(0)).count() == 0
