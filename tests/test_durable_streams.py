"""Streams that go on where they were, and tables that readers see after each batch."""

import shutil

import duckdb

from comparison import norm
from holdnet.plans.changes import apply_stake_changes, apply_stake_changes_query
from holdnet.plans.registry import investment_edges_query
from holdnet.sources.storage import list_children, read_current
from holdnet.sources.tables import read_table
from holdnet.streaming.investment_feed import stream_investment_edges_query
from holdnet.streaming.stake_feed import start_stake_feed, stream_stake_changes, stream_stake_changes_query


def delivered(data_root, tmp_path):
    """A data folder whose feeds are folders of files, with the first of two files delivered."""
    data, later = tmp_path / "data", tmp_path / "later"
    later.mkdir()
    data.mkdir()
    for name in ("stakes", "enterprise_dump"):
        shutil.copy(f"{data_root}/odd/{name}.parquet", data / f"{name}.parquet")
    for name, order in (("stake_changes", "received_at"), ("investment_dump", "value")):
        (data / f"{name}.parquet").mkdir()
        for part, folder in ((1, data / f"{name}.parquet"), (2, later)):
            duckdb.execute(
                f"COPY (SELECT * EXCLUDE part FROM (SELECT *, ntile(2) OVER (ORDER BY {order}) AS part "
                f"FROM '{data_root}/odd/{name}.parquet') WHERE part = {part}) TO '{folder}/{name}-{part}.parquet' (FORMAT parquet)"
            )
    return data, later


def test_second_call_takes_only_new_files(spark, data_root, tmp_path):
    data, later = delivered(data_root, tmp_path)
    jobs = {
        "stake_changes": (stream_stake_changes_query, apply_stake_changes_query),
        "investment_dump": (stream_investment_edges_query, investment_edges_query),
    }
    for name, (stream, batch) in jobs.items():
        for _ in range(2):
            assert norm(stream(spark, str(data)).collect()) == norm(batch(spark, str(data)).collect())
        (later / f"{name}-2.parquet").rename(data / f"{name}.parquet" / f"{name}-2.parquet")
        assert norm(stream(spark, str(data)).collect()) == norm(batch(spark, str(data)).collect())


def test_each_batch_publishes_the_stake_table(spark, data_root, tmp_path):
    data, later = delivered(data_root, tmp_path)
    (later / "stake_changes-2.parquet").rename(data / "stake_changes.parquet" / "stake_changes-2.parquet")
    table = f"{tmp_path}/table"
    start_stake_feed(
        spark, f"{data}/stake_changes.parquet", f"{tmp_path}/layer", f"{tmp_path}/bad", f"{tmp_path}/progress",
        base_stakes=read_table(spark, str(data), "stakes"), table_root=table,
    ).awaitTermination()
    assert len(list_children(spark, table)) == 2
    assert norm(read_current(spark, table).collect()) == norm(apply_stake_changes_query(spark, str(data)).collect())


def test_table_is_written_a_few_times_however_many_files_arrive(spark, tmp_path):
    stakes = spark.range(500).selectExpr("id AS src", "id % 50 AS dst", "0.1D AS weight")
    changes = spark.range(2000).selectExpr(
        "id AS change_id", "id % 700 AS src", "id % 50 AS dst", "IF(id % 3 = 0, 'D', 'U') AS op", "id % 10 / 10D AS weight",
        "timestamp_seconds(id * 7919 % 2003) AS changed_at", "timestamp_seconds(id + 3000) AS received_at",
    )
    feed = f"{tmp_path}/feed"
    changes.repartition(12).write.parquet(feed)
    got = stream_stake_changes(spark, stakes, feed, f"{tmp_path}/work")
    assert norm(got.collect()) == norm(apply_stake_changes(stakes, changes).collect())
    assert 2 < len(list_children(spark, f"{tmp_path}/work/stakes")) <= 6
