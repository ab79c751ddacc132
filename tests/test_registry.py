"""Registry parsing, ids and the graph-building jobs."""

import hashlib

import pytest
from pyspark.sql import functions as F

from holdnet.functions.ids import legacy_node_id, node_id
from holdnet.plans import changes, graph
from holdnet.plans import registry as reg
from holdnet.sources.registry import decimal_value, enterprises, investments, split_enterprise_lines, split_investment_lines
from holdnet.sources.storage import quarantine_root, read_current

SEP = "\u0001"


def md5_id(ns, key):
    return int(hashlib.md5(f"{ns}:{key}".encode()).hexdigest()[:15], 16)


def test_legacy_ids(spark):
    keys = ["123", "A1", "中", "1234567890", "9234567890"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.i for r in df.select("k", legacy_node_id(F.col("k")).alias("i")).collect()}
    assert got == {
        "123": 111111111111495051,
        "A1": 111111111111116549,
        "中": 111111111111120013,
        "1234567890": 505152535455565748,
        "9234567890": 505152535455565748,
    }


def test_node_id_matches_md5(spark):
    keys = ["C1", "", "中文", "x" * 500]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.i for r in df.select("k", node_id("company", F.col("k")).alias("i")).collect()}
    assert got == {k: md5_id("company", k) for k in keys}


def inv_line(company, share, code, name, itype, person=""):
    return SEP.join(["1", company, share, code, name, itype] + [""] * 27 + [person])


def test_investment_line_reasons(spark):
    # Made-up register lines covering each way a line can be unusable.
    lines = [
        inv_line("C1", "0.5", "R1", "Org One", "10"),
        inv_line("C1", "45", "", "Zhang San", "20", "P1"),
        SEP.join(["1", "C1", "0.2", "R2", "Org Two", "11"] + [""] * 15),
        "1" + SEP + "C1",
        inv_line("", "0.5", "R1", "Org", "10"),
        inv_line("C1", "abc", "R1", "Org", "10"),
        inv_line("C1", "-0.1", "R1", "Org", "10"),
        inv_line("C1", "NaN", "R1", "Org", "10"),
        inv_line("C1", "0.3", "", "Li Si", "20", ""),
        SEP.join(["1", "C1", "0.3", "", "Wang Wu", "21"] + [""] * 15),
    ]
    split = split_investment_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert sorted(r.reason for r in split.bad.collect()) == sorted(
        ["short", "no_company", "bad_share", "bad_share", "bad_share", "no_person_key", "no_person_key"]
    )
    good = {r.investor_name: r for r in investments(split.good).collect()}
    assert good["Zhang San"].weight == 45.0 and good["Zhang San"].is_person
    assert good["Zhang San"].investor_id == md5_id("person", "P1")
    org_key = hashlib.md5("Org One".encode()).hexdigest() + "R1"
    assert good["Org One"].investor_id == md5_id("org", org_key)
    assert good["Org Two"].person_key is None and not good["Org Two"].is_person


def test_enterprise_parsing(spark):
    # Made-up register lines: three date layouts, a bad date, a short line, an empty key.
    def ent(key, date, capital):
        return SEP.join(["1", key, "Name", "REG", "Rep", date, "1", "Addr", capital, "CNY", "C01", "1100"])

    lines = [ent("K1", "2019-11-14", "142.07"), ent("K2", "20191114", ""), ent("K3", "2019/11/14", "x"),
             ent("K4", "14.11.2019", "5"), "7", ent("", "2019-11-14", "1")]
    split = split_enterprise_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert sorted(r.reason for r in split.bad.collect()) == ["no_company", "short"]
    rows = {r.company_key: r for r in enterprises(split.good).collect()}
    assert str(rows["K1"].est_date) == str(rows["K2"].est_date) == str(rows["K3"].est_date) == "2019-11-14"
    assert rows["K4"].est_date is None
    assert rows["K1"].capital == 142.07 and rows["K2"].capital is None and rows["K3"].capital is None


def test_control_marks_and_vertices(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rel = reg.prepare_faction_graph_query(spark, data_dir)
    edges = reg.all_edges_query(spark, data_dir)
    assert rel.count() == edges.count()
    inv = rel.where(F.col("rel").isin(100, 104))
    top = inv.join(
        reg.investment_edges_query(spark, data_dir).groupBy("dst").agg(F.max("weight").alias("m")), "dst"
    )
    assert top.where(F.col("rel") == 100).select("dst").distinct().count() == top.select("dst").distinct().count()
    vertices = reg.prepare_ownership_graph_query(spark, data_dir)
    assert vertices.count() == vertices.select("id").distinct().count()


def test_linked_edges_keep_every_line(spark, data_root):
    data_dir = f"{data_root}/odd"
    linked = reg.prepare_ownership_graph_linked_query(spark, data_dir)
    assert linked.count() == reg.investment_edges_query(spark, data_dir).count()
    assert linked.where("linked").count() > 0


def test_legacy_scheme_in_faction_graph(spark, data_root, tmp_path):
    from holdnet.sources.tables import read_table

    data_dir = f"{data_root}/sf0.001"
    ent, inv = read_table(spark, data_dir, "enterprise_dump"), read_table(spark, data_dir, "investment_dump")
    hashed = reg.prepare_faction_graph(spark, ent, inv, str(tmp_path / "h"))
    legacy = reg.prepare_faction_graph(spark, ent, inv, str(tmp_path / "l"), id_scheme="legacy")
    assert hashed.count() == legacy.count()
    rep_ids = {r.src for r in legacy.where("rel = 101").collect()}
    assert all(100000000000000000 <= i < 1000000000000000000 for i in rep_ids)


def test_decimal_text_only(spark):
    texts = ["0.5", ".5", "5.", "1e-3", "-2", "0.5d", "1f", "0x1p-1", " 0.5 ", "0.5\n", "NaN", "1e999", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_value(F.col("t")).alias("x")).collect()
    assert [r["x"] for r in rows] == [0.5, 0.5, 5.0, 0.001, -2.0] + [None] * 9


@pytest.mark.parametrize(
    ("name", "query"),
    [
        ("stakes", graph.read_stakes_query),
        ("relations", graph.read_relations_query),
        ("enterprise_dump", reg.read_enterprises_query),
        ("investment_dump", reg.read_investments_query),
    ],
)
def test_readers_publish_rejected_rows(spark, data_root, name, query):
    source = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").count()
    for _ in range(2):  # a rerun replaces the table
        good = query(spark, f"{data_root}/sf0.001").count()
        bad = read_current(spark, quarantine_root(spark, name))
        assert good + bad.count() == source
        assert bad.where("reason is null").count() == 0


def test_merge_publishes_bad_changes(spark, data_root):
    changes.apply_stake_changes_query(spark, f"{data_root}/sf0.001")
    bad = read_current(spark, quarantine_root(spark, "stake_changes"))
    expected = changes.quarantine_stake_changes_query(spark, f"{data_root}/sf0.001")
    assert bad.count() == expected.count() and bad.exceptAll(expected).count() == 0


def test_registry_parents_match_a_plain_climb(spark, data_root):
    enterprise_dump, investment_dump = (
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("enterprise_dump", "investment_dump")
    )
    companies = split_enterprise_lines(enterprise_dump).good
    inv = investments(split_investment_lines(investment_dump).good)
    best = {}
    for r in reg.linked_investment_edges(companies, inv.where("not is_person")).collect():
        held = (-r["weight"], r["src"])
        best[r["dst"]] = min(best.get(r["dst"], held), held)
    keys = reg.company_keys(companies).distinct()
    ids = dict(map(tuple, keys.select("company_key", node_id("company", F.col("company_key"))).collect()))
    rows = reg.registry_ultimate_parents(spark, companies, inv).collect()
    assert sorted(r["company_key"] for r in rows) == sorted(ids)
    for r in rows:
        at, stake, way = ids[r["company_key"]], 1.0, [ids[r["company_key"]]]
        while at in best and best[at][1] not in way:
            stake, at = stake * -best[at][0], best[at][1]
            way.append(at)
        status = "cycle" if at in best else "ok" if len(way) > 1 else "no_parent"
        parent = (at, stake) if status == "ok" else (None, None)
        assert (r["status"], r["depth"], r["parent_id"], r["stake"]) == (status, len(way) - 1, *parent)
        assert r["parent_key"] is None or ids[r["parent_key"]] == r["parent_id"]
