"""Durable storage for iterative state and for tables that are replaced whole.

Two layouts, both plain Parquet folders on the cluster file system:

* ``RoundStore`` keeps the state of an iterative job, one folder per completed
  round.  A round counts only once its ``_DONE`` marker exists, so a job that
  stops mid-round resumes from the last complete one.  Every attempt writes
  into its own folder, so nothing written earlier is ever overwritten.
* Versioned tables (``write_version`` / ``read_current``) publish a new
  version of a table next to the old ones.  Spark writes ``_SUCCESS`` only when
  the job commits, so readers see either the old or the new version, never a
  half-written one.  This gives atomic replacement and lets a job read the
  current version of a table while it writes the next one.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.session import durable_root, new_work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Size of all files and folders that match ``pattern``, 0 if there are none."""
    fs, p = _fs(spark, pattern)
    return sum(fs.getContentSummary(s.getPath()).getLength() for s in fs.globStatus(p) or [])


def stream_source(spark: SparkSession, path: str) -> tuple[str, str]:
    """``(folder, file pattern)`` by which a stream reads the table at ``path``, a file or a folder of files."""
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return path, "*.parquet"
    folder, _, name = path.rpartition("/")
    return folder, name


def delivery_key(spark: SparkSession, *paths: str) -> str:
    """A digest that stays the same while files are added to the tables at ``paths``, and changes if their
    first files are replaced.  It names the folder where a stream over them keeps its progress."""
    digest = hashlib.sha256()
    for path in paths:
        fs, p = _fs(spark, path)
        first = min((s for s in fs.listStatus(p) if s.isFile() and s.getLen()), key=lambda s: s.getPath().getName())
        digest.update(f"{path} {first.getPath().getName()} {first.getLen()} {first.getModificationTime()};".encode())
    return digest.hexdigest()[:16]


class RoundStore:
    """Round-by-round state of an iterative job under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = uuid.uuid4().hex[:10]

    def completed(self) -> dict[int, str]:
        """Completed rounds, mapped to the folder of one complete attempt."""
        done: dict[int, str] = {}
        for name in list_children(self.spark, self.root):
            if not name.startswith("r") or "-" not in name:
                continue
            head = name[1:].split("-", 1)[0]
            if not head.isdigit():
                continue
            folder = f"{self.root}/{name}"
            if exists(self.spark, f"{folder}/_DONE"):
                done.setdefault(int(head), folder)
        return done

    def last_completed(self) -> int | None:
        done = self.completed()
        return max(done) if done else None

    def save(self, k: int, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write the tables of round ``k``, mark the round done, return them read back."""
        folder = f"{self.root}/r{k:05d}-{self.attempt}"
        out = {}
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")
            out[name] = self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        touch(self.spark, f"{folder}/_DONE")
        return out

    def load(self, k: int, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.completed()[k]}/{name}")

    def load_all_from(self, name: str, first: int, last: int, schema=None) -> DataFrame:
        """The ``name`` table of rounds ``first``..``last`` as one DataFrame; pass the
        ``schema`` when known to skip reading the footers of every round."""
        done = self.completed()
        paths = [f"{done[k]}/{name}" for k in range(first, last + 1)]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)


def fingerprint(*tables: DataFrame) -> str:
    """A digest of the rows of ``tables``, whatever their order."""
    digest = hashlib.sha256()
    for table in tables:
        h = F.xxhash64(*table.columns)
        row = table.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(20,0)")), F.bit_xor(h)).first()
        digest.update(repr(tuple(row)).encode())
    return digest.hexdigest()[:16]


def open_run(spark: SparkSession, root: str, *inputs: DataFrame) -> str:
    """Folder below ``root`` for the rounds of a job over ``inputs``: that of a run which was
    stopped on the same rows, else a new one."""
    key = fingerprint(*inputs)
    for name in list_children(spark, root):
        if name.startswith(f"{key}-") and not exists(spark, f"{root}/{name}/_CLOSED"):
            return f"{root}/{name}"
    return f"{root}/{key}-{uuid.uuid4().hex[:8]}"


def close_run(spark: SparkSession, folder: str) -> None:
    """Mark a run as finished, so the next one computes afresh."""
    touch(spark, f"{folder}/_CLOSED")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    Spark splits a hot key of a join only when both sides come straight from a shuffle.  An
    aggregate on the join key does not; the same aggregate read back from a table does.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Publish ``df`` as the newest version of the table at ``root``; return its folder.

    Earlier versions are left in place; readers move to the new one once its
    write has committed.  ``fmt`` is ``parquet`` or ``text`` (one string column).
    """
    version = f"{root.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(fmt).save(version)
    return version


def quarantine_root(spark: SparkSession, name: str) -> str:
    """Where the rejected rows of the source ``name`` are kept, as a versioned table."""
    return f"{durable_root(spark)}/holdnet/quarantine/{name}"


def publish_quarantine(bad: DataFrame, name: str) -> None:
    """Make ``bad``, rows with the reason they were rejected, the current quarantine of ``name``."""
    write_version(bad, quarantine_root(bad.sparkSession, name))


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version of the table at ``root``."""
    root = root.rstrip("/")
    for name in reversed(list_children(spark, root)):
        if name.startswith("v") and exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version of the table at {root}")
    return spark.read.format(fmt).load(version)
