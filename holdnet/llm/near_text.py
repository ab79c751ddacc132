"""Near-duplicate documents by min-max hashing.

Each document becomes the set of its word shingles.  Every hash function yields two signature
values, the smallest and the largest hash of the set, so a signature needs half the hash
evaluations of plain MinHash.  Both values of two documents agree with a probability equal to
their Jaccard similarity.  Signatures are cut into bands; documents that share a band are
candidates, and full sets, built for the candidates alone, decide.

Groups of copies never turn into all their pairs:

1. Documents with equal sets form a class; only the smallest id of a class goes on.
2. The documents that share a band form a group, named by the smallest id.  All are compared
   with that one, which links most of a group.
3. In groups that are still in parts, the documents outside the largest part are compared with
   the whole group, in packs.  A pair of packs is one row.

So every pair that shares a band is either in one component already or compared on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.llm.storage import read_table, smallest_linked, stored, with_component
from holdnet.llm.words import shingle_sets

_ROWS = 5
_WIDTH = 6  # bytes kept of a shingle hash: two different shingles agree once in 2**48
_PACK = 256  # documents of one pack


def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2**62, (n, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_max_bands(values: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of the min-max signature of a non-empty set."""
    hashed = values[None, :] * factors
    signature = np.stack([hashed.min(axis=1), hashed.max(axis=1)], axis=1).ravel()[: bands * _ROWS]
    keys = np.full(bands, 1, dtype=np.uint64)
    for column in signature.reshape(bands, _ROWS).T:
        keys = (keys ^ column) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _packed(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 8)[:, :_WIDTH].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // _WIDTH, 8), dtype=np.uint8)
    wide[:, :_WIDTH] = np.frombuffer(data, dtype=np.uint8).reshape(-1, _WIDTH)
    return wide.view(np.uint64).ravel()


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(_packed(values), digest_size=16).digest()


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    for values in shingle_sets(column, words):
        yield np.unique(values & np.uint64((1 << 8 * _WIDTH) - 1))


def _signatures(words: int, bands: int):
    factors = _factors(-(-bands * _ROWS // 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for values in _sets(batch.column(1), words):
                sizes.append(len(values))
                digests.append(_digest(values) if len(values) else None)
                keys.append(min_max_bands(values, factors, bands) if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return run


def _full_sets(words: int):
    """``(doc_id, shingles)`` of ``(doc_id, text, digest)``, for the rows whose set has the digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), _sets(batch.column(1), words), batch.column(2).to_pylist())
            found = [(i, _packed(values)) for i, values, digest in rows if _digest(values) == digest]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in found], pa.int64()), pa.array([d for _, d in found], pa.binary())],
                ["doc_id", "shingles"],
            )

    return run


def _links(percent: int):
    """Compares packs of sets: links that join the components which similar documents belong to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for row in batch.to_pylist():
                members = [_unpacked(m["shingles"]) for m in row["members"]]
                sizes = np.array([len(m) for m in members])
                joined, starts = np.concatenate(members), np.concatenate([[0], np.cumsum(sizes)[:-1]])
                root: dict[int, int] = {}

                def find(x: int) -> int:
                    while root.setdefault(x, x) != x:
                        x = root[x]
                    return x

                for query in row["queries"]:
                    own = _unpacked(query["shingles"])
                    found = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
                    common = np.add.reduceat(found, starts, dtype=np.int64)
                    for k in np.flatnonzero(100 * common >= percent * (len(own) + sizes - common)):
                        ours, theirs = find(query["component_id"]), find(row["members"][k]["component_id"])
                        if ours != theirs:
                            root[ours] = theirs
                            src.append(query["doc_id"])
                            dst.append(row["members"][k]["doc_id"])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return run


def _packs(placed: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """``(group, <name>)``: the sets of each group's documents in packs of about ``_PACK``."""
    sizes = placed.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    pack = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / _PACK))
    return (
        placed.join(sizes, "group")
        .withColumn("pack", pack)
        .join(sets, "doc_id")
        .groupBy("group", "pack")
        .agg(F.collect_list(F.struct("doc_id", "component_id", "shingles")).alias(name))
        .drop("pack")
    )


def confirmed_links(queries: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: links between similar documents of ``queries`` and ``members``, both
    ``(group, doc_id, component_id)``, within a group and between different components.

    What similar documents join is joined by the links; they aren't all pairs.
    """
    packs = _packs(queries, sets, "queries").join(_packs(members, sets, "members"), "group")
    return packs.select("queries", "members").mapInArrow(_links(percent), "src long, dst long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80, bands: int | None = None
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document of ``docs(doc_id, text)``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``similarity_percent``.  ``component_id`` is the smallest id reachable by links, and only
    that document is ``kept``.  A null text, an empty one and one without words have an empty
    set, are linked with nothing and kept.  Rows without an id are left out; rows repeated under
    one id count once, with the row of most shingles.  Other columns are ignored.

    By default there are as many bands as make a pair right at the threshold share none of them
    less than once in a million cases.
    """
    if bands is None:
        bands = int(np.ceil(np.log(1e-6) / np.log(1 - (similarity_percent / 100) ** _ROWS)))
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    signed = stored(rows.mapInArrow(_signatures(shingle_words, bands), schema), "signatures")

    ids = signed.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "digest")).alias("s")).select("doc_id", "s.*")
    classes = stored(
        ids.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")),
        "equal-sets",
    )
    first = classes.select(F.col("first").alias("doc_id"), "digest")
    keys = signed.join(first, ["doc_id", "digest"], "left_semi").select(
        "doc_id", "digest", F.posexplode("bands").alias("band", "key")
    )
    shared = keys.groupBy("band", "key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(keys.join(stored(shared.drop("n"), "shared-bands"), ["band", "key"]), "buckets")
    candidates = buckets.select("doc_id", "digest").distinct()
    sets = stored(
        rows.join(candidates, "doc_id").select("doc_id", "text", "digest").mapInArrow(
            _full_sets(shingle_words), "doc_id long, shingles binary"
        ),
        "candidate-sets",
    )

    groups = stored(buckets.select(F.col("hub").alias("group"), "doc_id").distinct(), "groups")
    alone = groups.withColumn("component_id", F.col("doc_id"))
    links = stored(
        confirmed_links(alone.where("doc_id != group"), alone.where("doc_id = group"), sets, similarity_percent), "links"
    )
    components = smallest_linked(links, "star-components")

    placed = stored(with_component(groups, "doc_id", components), "placed")
    parts = placed.groupBy("group", "component_id").agg(F.count(F.lit(1)).alias("n"))
    split = parts.groupBy("group").agg(F.max(F.struct("n", "component_id")).alias("top"), F.count(F.lit(1)).alias("parts"))
    members = placed.join(split.where("parts > 1").select("group", "top.component_id").withColumnRenamed("component_id", "main"), "group")
    rest = members.where("component_id != main")
    more = stored(confirmed_links(rest, members, sets, similarity_percent), "more-links")

    copies = ids.join(classes.where("n > 1"), "digest").select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))
    known = components.select(F.col("id").alias("src"), F.col("component_id").alias("dst"))
    merged = smallest_linked(copies.unionByName(known).unionByName(more), "components")
    return with_component(ids.select("doc_id", "n_shingles"), "doc_id", merged).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 3, 85)
