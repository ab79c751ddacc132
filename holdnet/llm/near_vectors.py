"""Near-duplicate embeddings by Euclidean p-stable hashing.

For vectors of length 1, a cosine of 0.9 is a distance of 0.45.  A hash is a random projection,
shifted and cut into steps of equal width; near vectors mostly fall into the same step (Datar et
al., 2004).  Vectors that agree in all hashes of a table share a bucket, and every pair in a
bucket is checked by its cosine in double precision.

Equal vectors are compared as one, with the number of its copies.  Buckets are compared in packs,
so none has to fit in one task.  A pair is counted in the first table where it shares a bucket, so
counts need no list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from holdnet.llm.storage import read_table, smallest_linked, stored, with_component

_WIDTH = 2.0
_PACK = 2048
_CROWD = 1024  # unrelated vectors in a bucket; more of them means fewer tables to ship vectors to


def same_step(distance: float) -> float:
    """Probability that one hash agrees for two vectors at ``distance``."""
    c = _WIDTH / distance
    tail = math.erfc(c / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * c) * (1 - math.exp(-c * c / 2))


def table_plan(n: int, cosine: float, recall: float) -> tuple[int, int]:
    """``(hashes per table, tables)``: at most ``_CROWD`` unrelated vectors of ``n`` in a bucket, and the
    asked share of pairs right at the threshold found."""
    hashes = max(4, math.ceil(math.log(max(n, 1) / _CROWD + 1) / -math.log(same_step(math.sqrt(2)))))
    found = same_step(math.sqrt(2 - 2 * cosine)) ** hashes
    return hashes, math.ceil(math.log(1 - recall) / math.log(1 - found))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow on the way."""
    units = vectors.astype(np.float64)
    units /= np.abs(units).max(axis=1, keepdims=True)
    return units / np.linalg.norm(units, axis=1, keepdims=True)


def _hashed(hashes: int, tables: int, kind: type):
    """``(vec_id, copies, vector, keys)`` of the vectors that can be compared; ``vector`` holds the
    bytes of its numbers, and ``keys`` its bucket in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length = {}
            for vec_id, copies, values in zip(*(c.to_pylist() for c in batch.columns)):
                by_length.setdefault(len(values), []).append((vec_id, copies, [np.nan if v is None else v for v in values]))
            for length, rows in by_length.items():
                vectors = np.array([row[2] for row in rows], dtype=kind).reshape(len(rows), length)
                usable = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
                if not usable.any():
                    continue
                vectors = vectors[usable]
                rng = np.random.default_rng(length)
                plane, shift = rng.normal(size=(length, tables * hashes)), rng.uniform(0, _WIDTH, tables * hashes)
                steps = np.floor((_units(vectors) @ plane + shift) / _WIDTH).astype(np.int64).reshape(-1, tables, hashes)
                key = np.full(steps.shape[:2], length, dtype=np.uint64)
                for k in range(hashes):
                    key = (key ^ steps[:, :, k].view(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
                    key ^= key >> np.uint64(32)
                ids, copies = (np.array([row[k] for row in rows])[usable] for k in (0, 1))
                keys = key.astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(copies), pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(keys.tolist(), pa.list_(pa.int32()))],
                    ["vec_id", "copies", "vector", "keys"],
                )

    return run


def _compared(cosine: float, kind: type):
    """``(vec_id, n, linked)`` for two packs of a bucket, or for one whose ``theirs`` is null: new
    links, and the smallest id they lead to."""

    def side(rows: list[dict]) -> tuple[np.ndarray, ...]:
        return (
            np.array([r["vec_id"] for r in rows]),
            np.array([r["copies"] for r in rows]),
            _units(np.array([np.frombuffer(r["vector"], dtype=kind) for r in rows])),
            np.array([r["keys"] for r in rows]),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            ids, a_copies, a, a_keys = ours = side(row["ours"])
            others, b_copies, b, b_keys = side(row["theirs"]) if row["theirs"] else ours
            near = a @ b.T >= cosine
            if not row["theirs"]:
                near = np.triu(near, 1)
            x, y = np.nonzero(near)
            if not len(x):
                continue
            weight_a, weight_b = a_copies[x], b_copies[y]
            new = ~(a_keys[x, : row["band"]] == b_keys[y, : row["band"]]).any(axis=1)
            nodes, place = np.unique(np.concatenate([ids, others]), return_inverse=True)
            x, y = place[: len(ids)][x], place[len(ids) :][y]
            counts = np.zeros(len(nodes), dtype=np.int64)
            np.add.at(counts, x[new], weight_b[new])
            np.add.at(counts, y[new], weight_a[new])
            label, before = np.arange(len(nodes)), None
            while before is None or (label != before).any():
                before = label.copy()
                np.minimum.at(label, x, label[y])
                np.minimum.at(label, y, label[x])
            linked = np.unique(np.concatenate([x, y]))
            columns = nodes[linked], counts[linked], nodes[label[linked]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["vec_id", "n", "linked"])

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked when their cosine is at least ``cosine``; pairs right at the threshold
    are found with a probability of ``recall``, closer ones more surely, and no pair below it is
    linked.  ``component_id`` is the smallest id reachable by links.  Vectors that are null,
    empty, zero, or hold a null or a non-finite number are linked with nothing, as are vectors of
    different length.  Rows without an id are left out; of rows repeated under one id the first by
    value counts.
    """
    rows = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    rows = stored(rows, "vectors")
    distinct = stored(
        rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    kind = np.float32 if rows.schema["embedding"].dataType.elementType == FloatType() else np.float64
    hashes, tables = table_plan(distinct.count(), cosine, recall)
    hashed = stored(
        distinct.select("vec_id", "copies", "embedding").mapInArrow(
            _hashed(hashes, tables, kind), "vec_id long, copies long, vector binary, keys array<int>"
        ),
        "hashed",
    )

    bucket = ["length", "band", "key"]
    places = hashed.select("vec_id", F.length("vector").alias("length"), F.posexplode("keys").alias("band", "key"))
    sizes = stored(places.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket-sizes")
    parts = F.ceil(F.col("n") / _PACK)
    packs = stored(
        places.join(sizes.select(*bucket, parts.alias("parts")), bucket)
        .withColumn("pack", F.pmod(F.xxhash64("vec_id"), "parts"))
        .join(hashed, "vec_id")
        .groupBy(*bucket, "parts", "pack")
        .agg(F.collect_list(F.struct("vec_id", "copies", "vector", "keys")).alias("ours")),
        "packs",
    )
    split = packs.where("parts > 1")
    others = split.select(*bucket, F.col("pack").alias("other"), F.col("ours").alias("theirs"))
    across = split.join(others, bucket).where("pack < other").select("band", "ours", "theirs")
    within = packs.select("band", "ours", F.lit(None).cast(packs.schema["ours"].dataType).alias("theirs"))
    found = stored(within.unionByName(across).mapInArrow(_compared(cosine, kind), "vec_id long, n long, linked long"), "links")

    links = found.where("vec_id != linked").select(F.col("vec_id").alias("src"), F.col("linked").alias("dst")).distinct()
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    linked = with_component(hashed.select("vec_id", "copies"), "vec_id", smallest_linked(links, "components")).join(counts, "vec_id", "left")
    linked = linked.select("vec_id", "component_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    linked = stored(distinct.select("vec_id", "embedding").join(linked, "vec_id").drop("vec_id"), "linked-vectors")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(linked, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def near_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
