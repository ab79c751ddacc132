"""The stake change feed: merge into the shareholding table, audit, replay.

Each row of ``stake_changes`` sets (``U``) or deletes (``D``) the stake of one
``(src, dst)`` pair.  A change id may be delivered more than once (identical
copies), and rows arrive in ``received_at`` order, some late.  What counts is
effect time: per pair the good change with the latest ``changed_at`` (ties to
the larger ``change_id``) wins, whatever the arrival order.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.codes import valid_weight
from holdnet.operators.holders import corporate_holdings
from holdnet.operators.ranking import global_positions
from holdnet.operators.vertices import company_ids
from holdnet.plans.ownership import ownership_best, ultimate_parent
from holdnet.session import new_work_dir
from holdnet.sources.storage import publish_quarantine, read_current, write_version
from holdnet.sources.tables import read_table, split_stakes

MICROS_PER_DAY = 86_400_000_000


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per change id (redeliveries are identical copies)."""
    return changes.dropDuplicates(["change_id"])


def bad_change_reason(op, weight):
    """Null for a good change, else ``bad_op`` or ``bad_weight``."""
    good_op = op.isin("U", "D")
    return F.when(~F.coalesce(good_op, F.lit(False)), F.lit("bad_op")).when(
        (op == "U") & ~F.coalesce(valid_weight(weight), F.lit(False)), F.lit("bad_weight")
    )


def good_changes(changes: DataFrame) -> DataFrame:
    u = unique_changes(changes)
    return u.where(bad_change_reason(F.col("op"), F.col("weight")).isNull())


def quarantine_stake_changes(changes: DataFrame) -> DataFrame:
    """Bad change rows, once per change id, with the reason."""
    u = unique_changes(changes).withColumn("reason", bad_change_reason(F.col("op"), F.col("weight")))
    return u.where(F.col("reason").isNotNull()).select("change_id", "op", "reason")


def winning_changes(good: DataFrame) -> DataFrame:
    """Per pair the good change that takes effect last: ``(src, dst, op, weight, changed_at, change_id)``."""
    order = F.struct("changed_at", "change_id")
    win = F.max_by(F.struct("op", "weight", "changed_at", "change_id"), order)
    return good.groupBy("src", "dst").agg(win.alias("w")).select("src", "dst", "w.*")


def merge_winners(stakes: DataFrame, winners: DataFrame) -> DataFrame:
    """Stakes after the winners: untouched pairs keep every row (even invalid ones); a pair
    won by ``U`` becomes that one row; a pair won by ``D`` disappears."""
    kept = stakes.join(winners.select("src", "dst"), ["src", "dst"], "left_anti").select("src", "dst", "weight")
    upserts = winners.where(F.col("op") == "U").select("src", "dst", "weight")
    return kept.unionByName(upserts)


def apply_stake_changes(stakes: DataFrame, changes: DataFrame) -> DataFrame:
    return merge_winners(stakes, winning_changes(good_changes(changes)))


def merge_into_stake_table(spark: SparkSession, table_root: str, changes: DataFrame) -> DataFrame:
    """Publish the merged stakes as the new current version of the table at ``table_root``.

    The old version stays readable until the new one commits; merging the same feed
    again gives the same rows.
    """
    merged = apply_stake_changes(read_current(spark, table_root), changes)
    write_version(merged, table_root)
    return read_current(spark, table_root)


def daily_change_summary(changes: DataFrame) -> DataFrame:
    """Per UTC day of ``changed_at``: good upserts, deletes, bad rows and the largest delay."""
    u = unique_changes(changes).withColumn("bad_reason", bad_change_reason(F.col("op"), F.col("weight")))
    day = F.date_from_unix_date(F.floor(F.unix_micros("changed_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1_000_000)).cast("long")
    return u.groupBy(day.alias("day")).agg(
        F.count_if(F.col("bad_reason").isNull() & (F.col("op") == "U")).alias("n_upserts"),
        F.count_if(F.col("bad_reason").isNull() & (F.col("op") == "D")).alias("n_deletes"),
        F.count_if(F.col("bad_reason").isNotNull()).alias("n_bad"),
        F.max(delay).alias("max_delay_seconds"),
    )


def _shl(x, n):
    return F.call_function("shiftleft", x, n)


def _shr(x, n):
    return F.call_function("shiftright", x, n)


def _blocks(start, end, level):
    """Canonical dyadic blocks at ``level`` of the index interval [start, end): at most two."""
    size = _shl(F.lit(1).cast("long"), level)
    lo = _shr(start + size - 1, level)
    hi = _shr(end, level)
    lo_up = _shr(start + 2 * size - 1, level + 1)
    hi_up = _shr(end, level + 1)
    first = F.when(lo < F.least(hi, 2 * lo_up), lo)
    second_b = F.greatest(lo, 2 * hi_up)
    second = F.when(second_b < hi, second_b)
    return F.filter(F.array(first, second), lambda b: b.isNotNull())


def controller_change_log(nodes: DataFrame, stakes: DataFrame, changes: DataFrame, work_dir: str) -> DataFrame:
    """Good changes after which the best corporate holder of their company differs.

    Changes are replayed per company in effect order.  Instead of walking each
    company's events in one task, every pair state (a stake value alive between
    two events on the pair) becomes an interval over that company's event index,
    split into at most two dyadic blocks per level.  The best holder after event
    ``t`` is the best key among the blocks containing ``t``: one grouped minimum
    per block and one per event, all spread over (company, level, block) keys.
    """
    companies = company_ids(nodes).select(F.col("id").alias("src"))
    events = good_changes(changes).join(companies, "src", "left_semi").select(
        "change_id", "src", "dst", "op", "weight", "changed_at"
    )
    ranked = global_positions(events, [F.col("dst"), F.col("changed_at"), F.col("change_id")], f"{work_dir}/by_dst")
    first = ranked.groupBy("dst").agg(F.min("pos").alias("_first"), F.count(F.lit(1)).alias("n_events"))
    indexed = ranked.join(first, "dst").withColumn("idx", F.col("pos") - F.col("_first") + 1).drop("pos", "_first")
    by_pair = global_positions(
        indexed.select("dst", "src", "idx"), [F.col("dst"), F.col("src"), F.col("idx")], f"{work_dir}/by_pair"
    )
    nxt = by_pair.select(
        (F.col("pos") - 1).alias("pos"), F.col("dst").alias("_d"), F.col("src").alias("_s"), F.col("idx").alias("next_idx")
    )
    with_next = (
        by_pair.join(nxt, "pos", "left")
        .select(
            "dst",
            "src",
            "idx",
            F.when((F.col("_d") == F.col("dst")) & (F.col("_s") == F.col("src")), F.col("next_idx")).alias("next_idx"),
        )
        .join(indexed.select("dst", "idx", "op", "weight", "n_events"), ["dst", "idx"])
    )
    end_of = F.coalesce(F.col("next_idx"), F.col("n_events") + 1)
    from_events = with_next.where(F.col("op") == "U").select(
        "dst", "src", "weight", F.col("idx").alias("s"), end_of.alias("e"), "n_events"
    )
    first_touch = with_next.groupBy("dst", "src").agg(F.min("idx").alias("first_idx"), F.first("n_events").alias("n_events"))
    initial_pairs = corporate_holdings(split_stakes(stakes).good, company_ids(nodes)).groupBy("dst", "src").agg(
        F.max("weight").alias("weight")
    )
    dst_events = first.select("dst", "n_events")
    initial = (
        initial_pairs.join(dst_events, "dst")
        .join(first_touch.drop("n_events"), ["dst", "src"], "left")
        .select(
            "dst",
            "src",
            "weight",
            F.lit(0).cast("long").alias("s"),
            F.coalesce(F.col("first_idx"), F.col("n_events") + 1).alias("e"),
            "n_events",
        )
    )
    intervals = from_events.unionByName(initial).withColumn("levels", F.length(F.bin(F.col("n_events") + 1)))
    key = F.struct((-F.col("weight")).alias("nw"), F.col("src").alias("src"))
    pieces = intervals.select(
        "dst", key.alias("key"), "s", "e", F.explode(F.sequence(F.lit(0), F.col("levels"))).alias("level")
    ).select("dst", "key", "level", F.explode(_blocks(F.col("s"), F.col("e"), F.col("level"))).alias("block"))
    block_best = pieces.groupBy("dst", "level", "block").agg(F.min("key").alias("key"))

    points = indexed.select("dst", "idx", "n_events").unionByName(
        dst_events.select("dst", F.lit(0).cast("long").alias("idx"), "n_events")
    )
    ancestors = points.select(
        "dst", "idx", F.explode(F.sequence(F.lit(0), F.length(F.bin(F.col("n_events") + 1)))).alias("level")
    ).withColumn("block", _shr(F.col("idx"), F.col("level")))
    best_at = (
        ancestors.join(block_best, ["dst", "level", "block"], "left")
        .groupBy("dst", "idx")
        .agg(F.min("key").alias("key"))
        .select("dst", "idx", F.col("key.src").alias("holder"))
    )
    after = best_at.select("dst", "idx", F.col("holder").alias("new_holder_id"))
    before = best_at.select("dst", (F.col("idx") + 1).alias("idx"), F.col("holder").alias("old_holder_id"))
    log = indexed.select("dst", "idx", "change_id", "changed_at").join(after, ["dst", "idx"]).join(before, ["dst", "idx"])
    return log.where(~F.col("old_holder_id").eqNullSafe(F.col("new_holder_id"))).select(
        F.col("dst").alias("company_id"), "change_id", "changed_at", "old_holder_id", "new_holder_id"
    )


def controller_tenure(nodes: DataFrame, stakes: DataFrame, changes: DataFrame, work_dir: str) -> DataFrame:
    """Seconds each corporate holder spent as a company's best holder over the feed's
    calendar years: from the first January of the earliest change to the first January
    after the latest.  Companies without changes keep their holder for the whole span.

    Built on ``controller_change_log``: the holder before the first change, then each
    new holder from its change until the next change of that company (positions in
    one global sort, so a company with a huge feed is not one task).
    """
    bounds = changes.agg(
        F.min(F.unix_micros("changed_at")).alias("lo"), F.max(F.unix_micros("changed_at")).alias("hi")
    ).first()
    if bounds["lo"] is None:
        return nodes.sparkSession.createDataFrame([], "company_id long, holder_id long, seconds long")

    def new_year(micros: int, add: int) -> Column:
        year = datetime.fromtimestamp(micros / 1e6, tz=timezone.utc).year + add
        return F.timestamp_micros(F.lit(int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000))

    start, end = new_year(bounds["lo"], 0), new_year(bounds["hi"], 1)
    initial = ownership_best(nodes, stakes).select(
        F.col("dst").alias("company_id"), start.alias("ts"), F.lit(-1).cast("long").alias("change_id"),
        F.col("src").alias("holder_id"),
    )
    log = controller_change_log(nodes, stakes, changes, f"{work_dir}/log").select(
        "company_id", F.col("changed_at").alias("ts"), "change_id", F.col("new_holder_id").alias("holder_id")
    )
    spans = global_positions(
        initial.unionByName(log), [F.col("company_id"), F.col("ts"), F.col("change_id")], f"{work_dir}/spans"
    )
    following = spans.select(
        (F.col("pos") - 1).alias("pos"), F.col("company_id").alias("_c"), F.col("ts").alias("_next")
    )
    timed = spans.join(following, "pos", "left").select(
        "company_id",
        "holder_id",
        "ts",
        F.when(F.col("_c") == F.col("company_id"), F.col("_next")).otherwise(end).alias("until"),
    )
    seconds = F.floor((F.unix_micros("until") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("long")
    return (
        timed.where(F.col("holder_id").isNotNull())
        .groupBy("company_id", "holder_id")
        .agg(F.sum(seconds).alias("seconds"))
    )


# Entry points reading the tables from a data folder.


def controller_tenure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return controller_tenure(
        read_table(spark, data_dir, "nodes"),
        read_table(spark, data_dir, "stakes"),
        read_table(spark, data_dir, "stake_changes"),
        new_work_dir(spark, "tenure"),
    )


def apply_stake_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole feed into a copy of the stake table and return the new version.  Bad
    changes go to the quarantine table ``stake_changes``."""
    table = new_work_dir(spark, "stake-table")
    write_version(read_table(spark, data_dir, "stakes"), table)
    changes = read_table(spark, data_dir, "stake_changes")
    publish_quarantine(quarantine_stake_changes(changes), "stake_changes")
    return merge_into_stake_table(spark, table, changes)


def quarantine_stake_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_stake_changes(read_table(spark, data_dir, "stake_changes"))


def daily_change_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_change_summary(read_table(spark, data_dir, "stake_changes"))


def ultimate_parent_after_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = read_table(spark, data_dir, "nodes")
    merged = apply_stake_changes(read_table(spark, data_dir, "stakes"), read_table(spark, data_dir, "stake_changes"))
    return ultimate_parent(spark, nodes, merged)


def controller_change_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return controller_change_log(
        read_table(spark, data_dir, "nodes"),
        read_table(spark, data_dir, "stakes"),
        read_table(spark, data_dir, "stake_changes"),
        new_work_dir(spark, "change-log"),
    )
