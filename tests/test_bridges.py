"""Critical relations against removing each one in turn."""

import random

import pytest

from holdnet.plans.factions import critical_relations


def part_size(rows, start):
    seen, todo = {start}, [start]
    while todo:
        at = todo.pop()
        fresh = ({d for s, d, _ in rows if s == at} | {s for s, d, _ in rows if d == at}) - seen
        seen |= fresh
        todo += fresh
    return seen


def by_removal(rows):
    rows = {r for r in rows if r[2] in (100, 101, 102, 103)}
    out = set()
    for r in rows:
        rest = rows - {r}
        left = part_size(rest, r[0])
        if r[1] not in left:
            out.add((*r, len(left), len(part_size(rest, r[1]))))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_critical_relations_match_removal(spark, seed):
    rng = random.Random(seed)
    rows = [(*rng.sample(range(60), 2), rng.choice([100, 101, 104, 105, None])) for _ in range(95)]
    rows += [(k, k + 1, 102) for k in range(100, 140)] + [(120, 110, 100), (130, 130, 100), (139, 140, 103), (100, 5, 101)]
    rows += [(200, k, 100) for k in range(201, 230)] + [(201, 202, 100)] + rows[:20]
    got = critical_relations(spark.createDataFrame(rows, "src long, dst long, rel int")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == by_removal(rows)


def test_no_relations(spark):
    assert critical_relations(spark.createDataFrame([(1, 1, 100)], "src long, dst long, rel int")).count() == 0
