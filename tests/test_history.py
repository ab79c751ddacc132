"""Periods of stakes: what stood when, on a small made-up change feed."""

from datetime import datetime

from comparison import norm
from holdnet.plans.changes import apply_stake_changes
from holdnet.plans.history import stake_history, stakes_as_of
from pyspark.sql import functions as F


def day(n):
    return datetime(2025, 1, n)


def test_history_and_stakes_as_of(spark):
    stakes = spark.createDataFrame([(1, 2, 0.5), (1, 2, None), (3, 4, 0.1)], "src long, dst long, weight double")
    feed = [(11, 1, 2, "U", 0.6, 5), (10, 1, 2, "U", 0.7, 5), (12, 1, 2, "D", None, 9), (13, 1, 2, "U", 0.2, 20),
            (13, 1, 2, "U", 0.2, 20), (14, 3, 4, "x", 0.9, 2), (15, 7, 8, "U", 1.0, 3), (16, 3, 4, "U", -1.0, 4)]
    changes = spark.createDataFrame(
        [(i, s, d, op, w, day(t), day(28)) for i, s, d, op, w, t in feed],
        "change_id long, src long, dst long, op string, weight double, changed_at timestamp, received_at timestamp",
    )
    history = stake_history(stakes, changes)
    assert norm(history.collect()) == norm([
        (1, 2, 0.5, None, day(5)), (1, 2, None, None, day(5)), (3, 4, 0.1, None, None),
        (1, 2, 0.6, day(5), day(9)), (1, 2, 0.2, day(20), None), (7, 8, 1.0, day(3), None),
    ])
    assert norm(stakes_as_of(history, F.lit(day(6))).collect()) == norm([(1, 2, 0.6), (3, 4, 0.1), (7, 8, 1.0)])
    assert norm(stakes_as_of(history, F.lit(day(28))).collect()) == norm(apply_stake_changes(stakes, changes).collect())
