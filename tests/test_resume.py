"""Resumable jobs: stop after some rounds, restart from saved state, same answer."""

import pytest

from holdnet.plans import factions as fx
from holdnet.plans import ownership as own
from holdnet.session import durable_root
from holdnet.sources.storage import list_children
from holdnet.sources.tables import read_table, seeds_of


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ultimate_parent_resumes(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    nodes, stakes = read_table(spark, data_dir, "nodes"), read_table(spark, data_dir, "stakes")
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    with pytest.raises(RuntimeError):
        own.resumable_ultimate_parent(spark, nodes, stakes, state, out, max_iter=1)
    resumed = own.resumable_ultimate_parent(spark, nodes, stakes, state, out)
    assert rows(resumed) == rows(own.ultimate_parent_query(spark, data_dir))
    again = own.resumable_ultimate_parent(spark, nodes, stakes, state, out)
    assert rows(again) == rows(resumed)


def test_changed_stakes_start_afresh(spark, tmp_path):
    nodes = spark.createDataFrame([(1, 100), (2, 100), (3, 100)], "id long, type_code int")
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    for holder, weight in [(1, 0.5), (2, 0.9)]:
        stakes = spark.createDataFrame([(holder, 3, weight)], "src long, dst long, weight double")
        found = {r["company_id"]: r for r in own.resumable_ultimate_parent(spark, nodes, stakes, state, out).collect()}
        assert (found[3]["parent_id"], found[3]["stake"]) == (holder, weight)


def test_registered_job_takes_up_a_stopped_run(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    nodes, stakes = read_table(spark, data_dir, "nodes"), read_table(spark, data_dir, "stakes")
    work = f"{durable_root(spark)}/holdnet/resumable-ultimate-parent"
    with pytest.raises(RuntimeError):
        own.resumable_ultimate_parent(spark, nodes, stakes, f"{work}/state", f"{work}/table", max_iter=0)
    stopped = list_children(spark, f"{work}/state")
    found = own.resumable_ultimate_parent_query(spark, data_dir)
    assert list_children(spark, f"{work}/state") == stopped
    assert rows(found) == rows(own.ultimate_parent_query(spark, data_dir))
    own.resumable_ultimate_parent_query(spark, data_dir)
    assert len(list_children(spark, f"{work}/state")) == len(stopped) + 1


def test_faction_members_resume(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    nodes, rel = read_table(spark, data_dir, "nodes"), read_table(spark, data_dir, "relations")
    seeds = seeds_of(read_table(spark, data_dir, "group_parents"))
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    with pytest.raises(RuntimeError):
        fx.resumable_faction_members(spark, nodes, rel, seeds, state, out, max_iter=2).collect()
    resumed = fx.resumable_faction_members(spark, nodes, rel, seeds, state, out)
    assert rows(resumed) == rows(fx.faction_members_query(spark, data_dir))
