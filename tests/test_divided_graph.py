"""Graphs stored in buckets: what comes back, replacement, and joins that move no edges."""

import re
import subprocess
import sys

import pytest

from comparison import norm
from holdnet.plans.graph import load_graph, relation_graph, relations_with_kinds, save_graph
from holdnet.session import new_work_dir
from holdnet.sources.divided import load_divided_graph, save_divided_graph

NODES = [(1, 100), (1, 100), (2, 101), (2, 100), (3, None), (4, 102)]
RELATIONS = [(1, 2, 100), (1, 2, 100), (2, 2, None), (9, 1, 999), (3, 4, 101), (4, 8, 104)]


@pytest.fixture
def graph(spark):
    nodes = spark.createDataFrame(NODES, "id long, type_code int")
    return relation_graph(nodes, spark.createDataFrame(RELATIONS, "src long, dst long, rel int"))


def test_restored_rows_are_those_stored(spark, graph):
    root = new_work_dir(spark, "graph")
    save_divided_graph(*graph, root)
    back = load_divided_graph(spark, root)
    assert norm(back.edges.select("src", "dst", "rel").collect()) == norm(RELATIONS)
    kinds = {r["id"]: r["kind"] for r in back.vertices.collect()}
    assert kinds == {1: "company", 2: "company", 3: "unknown", 4: "other", 8: "unknown", 9: "unknown"}
    expected = [(*r, kinds[r[0]], kinds[r[1]]) for r in RELATIONS]
    assert norm(relations_with_kinds(back).collect()) == norm(expected)


def test_second_save_replaces_the_first(spark, graph):
    root = new_work_dir(spark, "graph")
    save_divided_graph(*graph, root)
    save_divided_graph(graph.vertices.where("id = 1"), graph.edges.where("rel = 101"), root, buckets=3)
    back = load_divided_graph(spark, root)
    assert [tuple(r) for r in back.edges.select("src", "dst", "rel").collect()] == [(3, 4, 101)]
    assert [r["id"] for r in back.vertices.collect()] == [1]


def test_plain_graph_keeps_rows_over_two_saves(spark, graph):
    root = new_work_dir(spark, "graph")
    save_graph(*graph, root)
    save_graph(graph.vertices, graph.edges.where("rel = 100"), root)
    vertices, edges = load_graph(spark, root)
    assert norm(edges.collect()) == norm([(1, 2, 100), (1, 2, 100)])
    assert norm(vertices.collect()) == norm(graph.vertices.collect())


@pytest.mark.parametrize("key", ["src", "dst"])
def test_join_at_the_dividing_end_moves_no_edges(spark, graph, key):
    root = new_work_dir(spark, "graph")
    save_divided_graph(*graph, root, key=key)
    back = load_divided_graph(spark, root)
    joined = back.edges.hint("merge").join(back.vertices.withColumnRenamed("id", key), key)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and not re.search("Exchange|Broadcast", plan)


def test_another_session_restores_the_graph(spark, graph):
    root = new_work_dir(spark, "graph")
    save_divided_graph(*graph, root)
    code = (
        "import sys; from holdnet.session import local_session; from holdnet.sources.divided import load_divided_graph; "
        "g = load_divided_graph(local_session(cores=2), sys.argv[1]); "
        "p = g.edges.hint('merge').join(g.vertices.withColumnRenamed('id', 'dst'), 'dst'); "
        "print('rows', p.count(), 'Exchange' in p._jdf.queryExecution().executedPlan().toString())"
    )
    out = subprocess.run([sys.executable, "-c", code, root], capture_output=True, text=True, timeout=300)
    assert f"rows {len(RELATIONS)} False" in out.stdout, out.stderr[-2000:]
