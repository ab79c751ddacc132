"""Closest names against a version that compares all pairs."""

import random

from comparison import norm
from holdnet.operators.similar_names import closest_names, plain_name
from holdnet.plans.crosswalk import match_investors_by_name


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(names, pool):
    out = []
    for a in names:
        near = [(distance(a, b), b) for b in pool]
        near = [(d, b) for d, b in near if 10 * d <= max(len(a), len(b))]
        out += [(a, d, b) for d, b in near if d == min(near)[0]]
    return out


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", "ü", text[at] + "q"]) + text[at + 1 :]
    return text


def test_closest_names_match_all_pairs(spark):
    rng = random.Random(11)
    parts = ["hong", "li", "jin", "é", "tai", "ba", "nü", "da"]
    endings = [" holding co., ltd.", " trading limited", "", " & partners (formerly " + "west wind trading " * 6 + ")"]
    pool = {"".join(rng.choices(parts, k=rng.randint(1, 7))) + rng.choice(endings) for _ in range(160)}
    names = {edited(rng, rng.choice(sorted(pool)), rng.choice([0, 1, 2, 3, 4, 6, 12])) for _ in range(160)} - {""}
    names |= {"a", "123456789", "1234567890"}
    pool |= {"b", "12345678", "123456789x"}
    got = closest_names(*(spark.createDataFrame([(n,) for n in sorted(t)], "name string") for t in (names, pool)))
    assert norm(got.collect()) == norm(all_pairs(names, pool))


def test_crosswalk(spark):
    companies = [("K1", " West  Wind　Trading Ltd"), ("K1", "west wind trading ltd"), ("K2", "North Star Shipping"),
                 ("k2", "NORTH STAR SHIPPING"), ("K3", None), ("K4", "  ")]
    investors = [("West Wind Trading Ltd.", False), ("west wind trading ltd.", False), ("North Star Shiping", False),
                 ("Somebody Else", False), ("West Wind Trading Ltd", True), (None, False), (" ", False)]
    got = match_investors_by_name(
        spark.createDataFrame(companies, "company_key string, name string"),
        spark.createDataFrame(investors, "investor_name string, is_person boolean"),
    )
    assert norm(got.collect()) == norm([
        ("west wind trading ltd.", 2, 1, 1, "K1"), ("north star shiping", 1, 1, 2, None), ("somebody else", 1, None, 0, None)
    ])


def test_no_names(spark):
    none, one = spark.createDataFrame([], "name string"), spark.createDataFrame([("one",), (None,)], "name string")
    assert closest_names(none, one).count() == closest_names(one, none).count() == 0
    assert one.select(plain_name(one.name)).count() == 2
