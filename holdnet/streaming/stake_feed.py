"""Keep the shareholding table current from the change feed as a Structured Stream.

Each micro-batch upserts into a *change layer*: the winning change per
``(src, dst)`` (latest ``changed_at``, ties to the larger ``change_id``).  A
batch writes only its own winners, so its cost follows the batch, not the
table; once the batches have outgrown the last snapshot, the layer is folded into a new one.
The layer as of now is the snapshot plus the later batch files, reduced to one
winner per pair.  The current stake table is the base stakes with that layer
applied; if a table is named, every batch publishes it there as a new version, so
plain readers see each batch once it is done.  Because each pair keeps its latest effect time, a late change never
overrides a newer one; because picking a winner is idempotent, a redelivered
change id or a batch replayed after a restart changes nothing.  Progress lives
in the stream's checkpoint folder, so a restart resumes after the last
committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdnet.plans.changes import bad_change_reason, merge_winners, unique_changes, winning_changes
from holdnet.session import durable_root
from holdnet.sources.storage import (
    current_version,
    delivery_key,
    exists,
    list_children,
    read_current,
    stream_source,
    total_bytes,
    write_version,
)
from holdnet.sources.tables import read_table, table_path

CHANGE_SCHEMA = (
    "change_id long, src long, dst long, op string, weight double, changed_at timestamp, received_at timestamp"
)
_BATCHES = 4  # a batch takes this part of the stake table and its feed
LAYER_COLUMNS = ["src", "dst", "op", "weight", "changed_at", "change_id"]


def _committed(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """(batch id, folder) of committed folders named ``<prefix><batch>-<attempt>``."""
    out = []
    for name in list_children(spark, root):
        head = name[len(prefix):].split("-", 1)[0]
        if name.startswith(prefix) and head.isdigit() and exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append((int(head), f"{root}/{name}"))
    return sorted(out)


def change_layer(spark: SparkSession, layer_root: str) -> DataFrame | None:
    """One winning change per pair: the newest snapshot plus the batches after it."""
    snaps = _committed(spark, f"{layer_root}/snapshots", "u")
    upto, paths = -1, []
    if snaps:
        upto, snap = snaps[-1]
        paths.append(snap)
    paths += [path for b, path in _committed(spark, f"{layer_root}/batches", "b") if b > upto]
    if not paths:
        return None
    return winning_changes(spark.read.parquet(*paths)).select(*LAYER_COLUMNS)


def _outgrown(spark: SparkSession, layer_root: str) -> bool:
    """Whether the batches after the newest snapshot take up as much room as the snapshot.

    Folding them in then costs no more, over time, than writing them did.
    """
    snaps = _committed(spark, f"{layer_root}/snapshots", "u")
    upto, size = (snaps[-1][0], total_bytes(spark, snaps[-1][1])) if snaps else (-1, 0)
    return size <= sum(total_bytes(spark, path) for b, path in _committed(spark, f"{layer_root}/batches", "b") if b > upto)


def fold_batch(
    spark: SparkSession,
    batch: DataFrame,
    layer_root: str,
    quarantine_root: str,
    batch_id: int,
    compact_every: int = 20,
) -> None:
    """Upsert one micro-batch into the change layer and record its bad rows.

    Every ``compact_every`` batches the layer is folded into a snapshot, if it has grown enough for that.
    """
    attempt = uuid.uuid4().hex[:8]
    tagged = unique_changes(batch).withColumn("reason", bad_change_reason(F.col("op"), F.col("weight")))
    bad = tagged.where(F.col("reason").isNotNull()).select("change_id", "op", "reason")
    bad.write.parquet(f"{quarantine_root}/b{batch_id:010d}-{attempt}")
    good = tagged.where(F.col("reason").isNull()).select(*LAYER_COLUMNS)
    winning_changes(good).select(*LAYER_COLUMNS).write.parquet(f"{layer_root}/batches/b{batch_id:010d}-{attempt}")
    if compact_every and (batch_id + 1) % compact_every == 0 and _outgrown(spark, layer_root):
        layer = change_layer(spark, layer_root)
        if layer is not None:
            layer.write.parquet(f"{layer_root}/snapshots/u{batch_id:010d}-{attempt}")


def start_stake_feed(
    spark: SparkSession,
    source_path: str,
    layer_root: str,
    quarantine_root: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    file_glob: str = "*.parquet",
    compact_every: int = 20,
    base_stakes: DataFrame | None = None,
    table_root: str | None = None,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream over the Parquet change files at ``source_path``.

    With ``base_stakes``, the shareholdings before the first change, and ``table_root``, the merged
    shareholdings are published there after every batch.  That writes the whole table, so a busy feed
    should take many files per batch: ``bytes_per_batch`` replaces ``files_per_batch`` by a size.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fold_batch(spark, batch, layer_root, quarantine_root, batch_id, compact_every)
        if table_root is not None:
            write_version(current_stakes(spark, base_stakes, layer_root), table_root)

    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    stream = (
        spark.readStream.schema(CHANGE_SCHEMA)
        .option(*limit)
        .option("pathGlobFilter", file_glob)
        .parquet(source_path)
    )
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_stakes(spark: SparkSession, base_stakes: DataFrame, layer_root: str) -> DataFrame:
    """The stake table as of the last committed batch."""
    layer = change_layer(spark, layer_root)
    if layer is None:
        return base_stakes.select("src", "dst", "weight")
    return merge_winners(base_stakes, layer)


def quarantined_changes(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Bad change rows seen so far, once per change id (a replayed batch writes a second
    copy of its rows; the copies are identical)."""
    return (
        spark.read.parquet(f"{quarantine_root}/b*")
        .dropDuplicates(["change_id"])
        .select("change_id", "op", "reason")
    )


def stream_stake_changes(
    spark: SparkSession, stakes: DataFrame, source_dir: str, work_dir: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Run the stream over the change files in ``source_dir`` that ``work_dir`` has no record of yet; return
    the stake table ``work_dir/stakes``, which every batch brings up to date.

    Every batch writes the table anew, so each takes a fixed part of what the table and the feed hold
    together.  However many files arrive, the table is then written a few times only.
    """
    table = f"{work_dir}/stakes"
    if current_version(spark, table) is None:
        write_version(stakes.select("src", "dst", "weight"), table)
    held = total_bytes(spark, current_version(spark, table)) + total_bytes(spark, f"{source_dir}/{file_glob}")
    query = start_stake_feed(
        spark,
        source_dir,
        f"{work_dir}/layer",
        f"{work_dir}/quarantine",
        f"{work_dir}/checkpoint",
        file_glob=file_glob,
        base_stakes=stakes,
        table_root=table,
        bytes_per_batch=max(1, held // _BATCHES),
    )
    query.awaitTermination()
    return read_current(spark, table)


def stream_stake_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stakes after all changes.  Progress is kept, so a later call only takes what has arrived since."""
    key = delivery_key(spark, *(table_path(data_dir, name) for name in ("stakes", "stake_changes")))
    folder, files = stream_source(spark, table_path(data_dir, "stake_changes"))
    work = f"{durable_root(spark)}/holdnet/stake-feed/{key}"
    return stream_stake_changes(spark, read_table(spark, data_dir, "stakes"), folder, work, file_glob=files)
