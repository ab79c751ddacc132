"""Ranked search against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from holdnet.llm import search as module
from holdnet.llm.search import best_in_grid, build_index, grid_of, opened_grid, packed_grid, search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCS = "doc_id long, text string, item long, score string"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def plain_search(docs, items, top):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        asked = terms(text)
        scores = []
        for d, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in asked
                if t in c
            )
            scores.append((-score, d))
        out += [(item_id, k, d, -s) for k, (s, d) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    pool = [w + s for w in ("tree", "Sea", "étoile", "x9", "ÉA", "日本") for s in ("", "s", "1", "2b", "Q", "z")]
    pick = [1 / (k + 1) for k in range(len(pool))]
    docs = [(k, rng.choice(" .\n_").join(rng.choices(pool, pick, k=rng.randint(0, 120)))) for k in range(700)]
    docs += [(1000 + k, docs[5][1]) for k in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "... \x00 !"), (2003, "tree " * 50_000), (2004, "q" * 100_000)]
    items = [(k, " ".join(rng.choices(pool, k=rng.randint(1, 40)))) for k in range(30)]
    return docs, items + [(50, docs[5][1]), (51, None), (52, "?"), (53, "unheard of"), (54, "TREE tree")]


@pytest.mark.parametrize("block_docs", [2048, 64])
def test_search_matches_plain_version(spark, texts, monkeypatch, block_docs):
    docs, items = texts
    monkeypatch.setattr(module, "_BLOCK_DOCS", block_docs)
    monkeypatch.setattr(module, "_PACK_ITEMS", block_docs // 8)
    index = build_index(spark.createDataFrame([(*d, 0, "x") for d in docs], DOCS))
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string")
    assert sorted(map(tuple, search(index, asked).collect())) == plain_search(docs, items, 20)


def test_few_open_paths_change_nothing(monkeypatch):
    rng = np.random.default_rng(2)
    cells = np.unique(rng.integers(0, [90, 40], (900, 2)), axis=0)
    impacts = rng.integers(1, 1000, len(cells))
    grid = grid_of(np.arange(500, 590), cells[:, 0], cells[:, 1].astype(np.uint64), impacts)
    assert all((a == b).all() for a, b in zip(grid, opened_grid(packed_grid(grid))))
    item, term = np.repeat(np.arange(12), 5), rng.integers(0, 45, 60).astype(np.uint64)
    weight = rng.integers(1, 50, 60)
    whole = best_in_grid(grid, item, term, weight, 7)
    monkeypatch.setattr(module, "_OPEN_PATHS", 1)
    assert all((a == b).all() for a, b in zip(whole, best_in_grid(grid, item, term, weight, 7)))


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b", 0, "x"), (None, "a", 0, "x")], DOCS)
    items = spark.createDataFrame([(7, "b")], "item_id long, text string")
    assert search(build_index(none), items).count() == 0
    assert search(build_index(one), items.limit(0)).count() == 0
    assert [r["doc_id"] for r in search(build_index(one), items).collect()] == [1]
