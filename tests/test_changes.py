"""Change feed: merge, audit, replay log, and the streaming merge."""

import math
from datetime import datetime, timedelta, timezone

import duckdb
import pytest

from holdnet.plans import changes as ch
from comparison import norm

CHANGE_SCHEMA = "change_id long, src long, dst long, op string, weight double, changed_at timestamp, received_at timestamp"
T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(hours):
    return T0 + timedelta(hours=hours)


def change_rows():
    # Made-up feed: a late change, a redelivery, bad ops and weights, a tie on changed_at.
    return [
        (1, 10, 1, "U", 0.4, at(1), at(1)),
        (2, 10, 1, "U", 0.1, at(0), at(50)),
        (3, 11, 1, "U", 0.5, at(2), at(2)),
        (3, 11, 1, "U", 0.5, at(2), at(2)),
        (4, 12, 2, "D", None, at(3), at(3)),
        (5, 13, 2, " U", 0.9, at(3), at(3)),
        (6, 13, 2, "U", float("nan"), at(4), at(4)),
        (7, 14, 3, "U", 0.2, at(5), at(5)),
        (8, 14, 3, "D", None, at(5), at(6)),
        (9, 15, 4, "U", 0.7, at(6), at(6)),
    ]


def base_rows():
    return [(10, 1, 0.9), (10, 1, 0.8), (12, 2, 0.3), (16, 2, None), (14, 3, 0.6)]


def test_merge(spark):
    stakes = spark.createDataFrame(base_rows(), "src long, dst long, weight double")
    changes = spark.createDataFrame(change_rows(), CHANGE_SCHEMA)
    got = sorted(tuple(r) for r in ch.apply_stake_changes(stakes, changes).collect())
    assert got == sorted([(10, 1, 0.4), (11, 1, 0.5), (16, 2, None), (15, 4, 0.7)], key=repr)
    bad = {r.change_id: r.reason for r in ch.quarantine_stake_changes(changes).collect()}
    assert bad == {5: "bad_op", 6: "bad_weight"}


def test_merge_into_table_twice_is_stable(spark, tmp_path):
    from holdnet.sources.storage import write_version

    stakes = spark.createDataFrame(base_rows(), "src long, dst long, weight double")
    changes = spark.createDataFrame(change_rows(), CHANGE_SCHEMA)
    root = str(tmp_path / "stakes")
    write_version(stakes, root)
    once = sorted(map(tuple, ch.merge_into_stake_table(spark, root, changes).collect()), key=repr)
    twice = sorted(map(tuple, ch.merge_into_stake_table(spark, root, changes).collect()), key=repr)
    assert once == twice


def test_stream_matches_batch_with_restart(spark, tmp_path, data_root):
    """Feed the change table as files in arrival order: half, stop, the rest, restart."""
    data_dir = f"{data_root}/sf0.01"
    staged, src = tmp_path / "staged", tmp_path / "feed"
    staged.mkdir()
    src.mkdir()
    con = duckdb.connect()
    parts = 4
    for i in range(parts):
        con.execute(
            f"COPY (SELECT * FROM (SELECT *, ntile({parts}) OVER (ORDER BY received_at, change_id) AS part "
            f"FROM '{data_dir}/stake_changes.parquet') WHERE part = {i + 1}) "
            f"TO '{staged}/changes-{i:03d}.parquet' (FORMAT parquet)"
        )
    stakes = spark.read.parquet(f"{data_dir}/stakes.parquet")
    work = str(tmp_path / "work")
    from holdnet.streaming.stake_feed import current_stakes, quarantined_changes, start_stake_feed

    def run():
        q = start_stake_feed(spark, str(src), f"{work}/layer", f"{work}/q", f"{work}/ckpt", compact_every=2)
        q.awaitTermination()

    for i in range(2):
        (staged / f"changes-{i:03d}.parquet").rename(src / f"changes-{i:03d}.parquet")
    run()
    for i in range(2, parts):
        (staged / f"changes-{i:03d}.parquet").rename(src / f"changes-{i:03d}.parquet")
    run()
    run()
    changes = spark.read.parquet(f"{data_dir}/stake_changes.parquet")
    expected = ch.apply_stake_changes(stakes, changes)
    assert norm(current_stakes(spark, stakes, f"{work}/layer").collect()) == norm(expected.collect())
    assert norm(quarantined_changes(spark, f"{work}/q").collect()) == norm(ch.quarantine_stake_changes(changes).collect())


def brute_change_log(nodes, stakes, changes):
    companies = {i for i, t in nodes if t == 100}
    valid = lambda w: w is not None and not math.isnan(w) and w >= 0
    uniq = {c[0]: c for c in changes}.values()
    good = sorted((c for c in uniq if c[3] == "D" or (c[3] == "U" and valid(c[4]))), key=lambda c: (c[5], c[0]))
    state = {}
    for s, d, w in stakes:
        state.setdefault((s, d), []).append(w)

    def best(d):
        cands = [(-max(w for w in ws if valid(w)), s) for (s, dd), ws in state.items()
                 if dd == d and s in companies and any(valid(w) for w in ws)]
        return min(cands)[1] if cands else None

    out = set()
    for cid, s, d, op, w, t, _ in good:
        old = best(d)
        if op == "U":
            state[(s, d)] = [w]
        else:
            state.pop((s, d), None)
        new = best(d)
        if old != new:
            out.add((d, cid, old, new))
    return out


def test_change_log_brute_force(spark, tmp_path):
    nodes = [(i, 100) for i in range(10, 16)] + [(16, 101)]
    changes = change_rows() + [(20, 16, 1, "U", 0.99, at(7), at(7)), (21, 13, 1, "U", 0.4, at(8), at(8)),
                               (22, 11, 1, "D", None, at(9), at(9)), (23, 10, 1, "U", 0.5, at(9), at(9))]
    n = spark.createDataFrame(nodes, "id long, type_code int")
    s = spark.createDataFrame(base_rows(), "src long, dst long, weight double")
    c = spark.createDataFrame(changes, CHANGE_SCHEMA)
    got = {(r.company_id, r.change_id, r.old_holder_id, r.new_holder_id)
           for r in ch.controller_change_log(n, s, c, str(tmp_path / "w")).collect()}
    assert got == brute_change_log(nodes, base_rows(), changes)


def test_daily_summary(spark):
    rows = ch.daily_change_summary(spark.createDataFrame(change_rows(), CHANGE_SCHEMA)).collect()
    day = {r.day.isoformat(): r for r in rows}
    r = day["2025-03-01"]
    assert (r.n_upserts, r.n_deletes, r.n_bad) == (5, 2, 2)
    assert r.max_delay_seconds == 50 * 3600


def test_controller_tenure_brute_force(spark, tmp_path):
    nodes = [(i, 100) for i in range(10, 16)] + [(16, 101)]
    changes = change_rows() + [(21, 13, 1, "U", 0.4, at(8), at(8)), (23, 10, 1, "U", 0.5, at(9), at(9))]
    n = spark.createDataFrame(nodes, "id long, type_code int")
    s = spark.createDataFrame(base_rows(), "src long, dst long, weight double")
    c = spark.createDataFrame(changes, CHANGE_SCHEMA)
    got = {(r.company_id, r.holder_id): r.seconds for r in ch.controller_tenure(n, s, c, str(tmp_path / "w")).collect()}
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    end = datetime(2026, 1, 1, tzinfo=timezone.utc)
    log = sorted(
        (cid, d, new) for d, cid, old, new in brute_change_log(nodes, base_rows(), changes)
    )
    times = {c[0]: c[5] for c in changes}
    initial = {1: 10, 2: 12, 3: 14}
    companies = set(initial) | {d for _, d, _ in log}
    expected = {}
    for company in companies:
        holder = initial.get(company)
        events = sorted((times[cid], cid, new) for cid, d, new in log if d == company)
        points = [(start, holder)] + [(t, new) for t, _, new in events] + [(end, None)]
        for (t0, h), (t1, _) in zip(points, points[1:]):
            if h is not None:
                expected[(company, h)] = expected.get((company, h), 0) + int((t1 - t0).total_seconds())
    assert got == expected


def test_concentration(spark):
    from holdnet.plans.ownership import ownership_concentration

    stakes = spark.createDataFrame(
        [(1, 9, 0.5), (1, 9, 0.2), (2, 9, 0.25), (3, 9, 0.25), (4, 8, 0.0), (5, 7, float("nan")), (6, 7, 0.4)],
        "src long, dst long, weight double",
    )
    got = {r.company_id: r for r in ownership_concentration(stakes).collect()}
    assert set(got) == {9, 7}
    assert got[9].n_holders == 3 and got[9].hhi == pytest.approx(0.25 + 0.0625 + 0.0625)
    assert got[9].top_share == pytest.approx(0.5) and got[7].hhi == pytest.approx(1.0)
