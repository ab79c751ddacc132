"""The investment-edge stream: feed the dump as files, stop, add files, restart."""

import duckdb

from holdnet.plans.registry import investment_edges_query, quarantine_investment_lines_query
from holdnet.streaming.investment_feed import start_investment_feed
from comparison import norm


def test_edges_match_batch_after_restart(spark, tmp_path, data_root):
    data_dir = f"{data_root}/odd"
    staged, src = tmp_path / "staged", tmp_path / "feed"
    staged.mkdir()
    src.mkdir()
    con = duckdb.connect()
    for i in range(3):
        con.execute(
            f"COPY (SELECT value FROM (SELECT value, ntile(3) OVER (ORDER BY value) AS part "
            f"FROM '{data_dir}/investment_dump.parquet') WHERE part = {i + 1}) "
            f"TO '{staged}/dump-{i}.parquet' (FORMAT parquet)"
        )
    work = tmp_path / "work"

    def run():
        for q in start_investment_feed(spark, str(src), f"{work}/edges", f"{work}/bad", f"{work}/ckpt"):
            q.awaitTermination()

    (staged / "dump-0.parquet").rename(src / "dump-0.parquet")
    run()
    for i in (1, 2):
        (staged / f"dump-{i}.parquet").rename(src / f"dump-{i}.parquet")
    run()
    run()
    edges = spark.read.parquet(f"{work}/edges")
    bad = spark.read.parquet(f"{work}/bad")
    assert norm(edges.collect()) == norm(investment_edges_query(spark, data_dir).collect())
    assert norm(bad.collect()) == norm(quarantine_investment_lines_query(spark, data_dir).collect())
