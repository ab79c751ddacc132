"""Clusters of 64-component vectors around centroids, worked out on packed bit planes.

Components are whole numbers of 1/256.  Bit ``p`` of all 64 components of a vector fits one 64-bit
word, its plane ``p``.  The dot product of two vectors is then a weighted sum over pairs of planes:
how many bits both have in common, times the planes' values.  That is exact, and so are all
distances and centroids.

The planes are written once and read in every round.  A task returns one sum per cluster, so the
driver gets as many rows as there are clusters and components, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.llm.storage import read_table, stored

COMPONENTS = 64
_SCALE = 256
_LARGEST = 1 << 27  # squared distances of larger components may pass 64 bits
_CHUNK = 4096


def plane_values(planes: int) -> np.ndarray:
    """What a bit of each plane is worth; the last plane holds the sign (two's complement)."""
    values = np.int64(1) << np.arange(planes, dtype=np.int64)
    values[-1] = -values[-1]
    return values


def pack_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 integers as rows of ``planes`` words."""
    bits = (numbers[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack_planes(words: np.ndarray) -> np.ndarray:
    """The integers behind rows of words."""
    octets = np.ascontiguousarray(words)[:, :, None].view(np.uint8)
    bits = np.unpackbits(octets, axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits, plane_values(words.shape[1]))


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All dot products of two sets of packed vectors."""
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for p, a in enumerate(plane_values(left.shape[1])):
        for q, b in enumerate(plane_values(right.shape[1])):
            total += a * b * np.bitwise_count(left[:, p, None] & right[None, :, q])
    return total


def _packed(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``(vec_id, planes)`` of the usable vectors as a stored table, and the number of planes."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where((F.size("embedding") == COMPONENTS) & ~unusable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    largest = usable.agg(F.max(F.greatest(F.array_max("embedding"), -F.array_min("embedding")))).first()[0] or 0.0
    if largest * _SCALE >= _LARGEST:
        raise ValueError(f"components must stay below {_LARGEST // _SCALE}, found {largest}")
    planes = int(np.ceil(largest * _SCALE)).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                part = batch.slice(at, _CHUNK)
                numbers = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
                words = pack_planes(np.floor(_SCALE * numbers).astype(np.int64), planes)
                rows = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(8 * planes), len(words), [None, pa.py_buffer(np.ascontiguousarray(words))]
                )
                yield pa.RecordBatch.from_arrays([part.column(0), rows.cast(pa.binary())], ["vec_id", "planes"])

    return stored(usable.mapInArrow(pack, "vec_id long, planes binary"), "bit-planes"), planes


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """``(ids, words, cluster, squared distance)`` of chunks of vectors; ties go to the smaller cluster."""
    planes = centroids.shape[1]
    size = np.diag(dot_products(centroids, centroids))
    for batch in batches:
        for at in range(0, batch.num_rows, _CHUNK):
            part = batch.slice(at, _CHUNK)
            words = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype="<u8").reshape(-1, planes)
            own = (unpack_planes(words) ** 2).sum(axis=1)
            distance = own[:, None] + size[None, :] - 2 * dot_products(words, centroids)
            cluster = distance.argmin(axis=1)
            yield part.column(0), words, cluster, distance[np.arange(len(words)), cluster]


def _moved(packed: DataFrame, centroids: np.ndarray, planes: int) -> np.ndarray:
    """The centroids after one round: each the floor of its vectors' mean, or as before without any."""
    n = len(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(n, np.int64), np.zeros((n, COMPONENTS), np.int64)
        for _, words, cluster, _ in _nearest(batches, centroids):
            member = (cluster[None, :] == np.arange(n)[:, None]).astype(np.float64)
            count += member.sum(axis=1).astype(np.int64)
            total += (member @ unpack_planes(words).astype(np.float64)).astype(np.int64)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(count[held]), pa.array(list(total[held]), pa.list_(pa.int64()))], ["cluster", "n", "total"]
        )

    parts = packed.mapInArrow(sums, "cluster long, n long, total array<long>")
    means = (
        parts.select("cluster", "n", F.posexplode("total").alias("component", "part"))
        .groupBy("cluster", "component")
        .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    )
    moved = unpack_planes(centroids)
    for cluster, component, count, total in means.collect():
        moved[cluster, component] = int(total) // count
    return pack_planes(moved, planes)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """``(vec_id, cluster, distance)`` per vector of ``vectors(vec_id, embedding)``, and
    ``(cluster, centroid, n_vectors, inertia)`` per cluster that holds any.

    Takes vectors of 64 components, none of them null, NaN or infinite; others are left out.  A
    component of 2**19 or more in either direction is an error.  The first centroids are the vectors
    with the smallest hash of seed and id, fewer if there are fewer vectors; equal ids go by their
    components, and a null id comes last.  Distances are squared and in units of 1/256; equal ones
    go to the smaller cluster.  Repeated rows count each.  Empty tables give empty tables, and other
    columns are ignored.
    """
    spark = vectors.sparkSession
    packed, planes = _packed(vectors)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = packed.orderBy(order, "planes").limit(clusters).select("planes").collect()
    centroids = np.frombuffer(b"".join(bytes(r[0]) for r in first), dtype="<u8").reshape(-1, planes)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(packed, centroids, planes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _nearest(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    assigned = stored(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered-vectors")
    places = spark.createDataFrame(
        [(k, c) for k, c in enumerate(unpack_planes(centroids).tolist())], "cluster int, centroid array<long>"
    )
    totals = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_vectors"), F.sum("distance").alias("inertia"))
    return assigned, places.join(totals, "cluster")


def clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster with its distance, the spread of clusters and a digest of centroids."""
    assigned, found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    rows = found.collect()
    overall = sum(r["inertia"] for r in rows)
    clusters = spark.createDataFrame(
        [(r["cluster"], r["inertia"], overall, r["centroid"]) for r in rows],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    ).select("cluster", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
