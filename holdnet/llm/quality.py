"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of 64 words.  Every passage is encoded, a gated attention
network weighs the passages, and a logistic layer scores the weighted mean.  So only document
labels are needed, and one bad passage in a long clean text can still count
(Ilse et al., "Attention-based Deep Multiple Instance Learning", 2018).

A passage is described by how often each pair of character classes follows another, by how
often words repeat shortly after themselves, and by its word lengths.  These hold for any
language and need neither ids nor source names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from holdnet.llm.storage import read_table, stored
from holdnet.llm.words import text_blocks, word_hashes, word_spans

_PASSAGE_WORDS = 64
_LAGS = (1, 2, 3, 5)
_BATCH = 256  # documents per step of learning
_GROUP_DOCS, _GROUP_PASSAGES = 2_000, 50_000  # about what one task learns from at once
_CLASSES = ("\n", " \t\r\v\f", "0123456789", ".,", "!?", "#$%&*", "|", "\"'()-:;", "/\\<>=_@~^`+[]{}")
_N_CLASSES = len(_CLASSES) + 4  # and upper case, lower case, bytes above 127, the rest
N_FEATURES = _N_CLASSES**2 + len(_LAGS) + 1


def _byte_classes() -> np.ndarray:
    table = np.full(256, _N_CLASSES - 1, dtype=np.int64)
    for k, chars in enumerate(_CLASSES):
        table[[ord(c) for c in chars]] = k
    table[65:91], table[97:123], table[128:] = len(_CLASSES), len(_CLASSES) + 1, len(_CLASSES) + 2
    return table


_CLASS = _byte_classes()


def passage_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(features, first passage of each text)`` for runs of texts; an empty text is one
    passage of zeros."""
    for _, data, bounds in text_blocks(column):
        starts, ends, _ = word_spans(data, bounds)
        hashes, at = word_hashes(data, bounds)
        counts = np.maximum(1, -(-np.diff(at) // _PASSAGE_WORDS))
        first = np.concatenate([[0], np.cumsum(counts)])
        text = np.repeat(np.arange(len(counts)), np.diff(at))
        passage = first[text] + (np.arange(len(hashes)) - at[text]) // _PASSAGE_WORDS

        n = first[-1]
        out = np.zeros((n, N_FEATURES), dtype=np.float32)
        classes = _CLASS[data]
        begins = starts[np.flatnonzero(np.diff(passage, prepend=-1))]
        of_byte = np.zeros(len(data), dtype=np.int64)
        if len(begins):
            of_byte[begins] = np.diff(passage[np.searchsorted(starts, begins)], prepend=0)
            of_byte = np.cumsum(of_byte)
        pairs = of_byte[1:] * _N_CLASSES**2 + classes[:-1] * _N_CLASSES + classes[1:]
        table = np.bincount(pairs, minlength=n * _N_CLASSES**2).reshape(n, -1)
        out[:, : _N_CLASSES**2] = np.sqrt(table / np.maximum(1, table.sum(axis=1, keepdims=True)))
        words = np.maximum(1, np.bincount(passage, minlength=n))
        for k, lag in enumerate(_LAGS):
            again = (hashes[lag:] == hashes[:-lag]) & (passage[lag:] == passage[:-lag])
            out[:, _N_CLASSES**2 + k] = np.bincount(passage[lag:][again], minlength=n) / words
        out[:, -1] = np.log1p(np.bincount(passage, weights=ends - starts, minlength=n) / words)
        yield out, first


@dataclass
class QualityModel:
    """Weights of the encoder, the gated attention and the classifier."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        energy = (view * gate) @ w["attend"]
        sizes = np.diff(first)
        attention = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first[:-1]), sizes))
        attention /= np.repeat(np.add.reduceat(attention, first[:-1]), sizes)
        pooled = np.add.reduceat(code * attention[:, None], first[:-1], axis=0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["score_bias"], -30, 30)))
        return {"code": code, "view": view, "gate": gate, "attention": attention, "pooled": pooled, "score": score}

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.scale, first)["score"]

    def _gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, f, sizes = self.weights, self._forward(x, first), np.diff(first)
        error = (f["score"] - label) / len(label)
        to_pooled = np.repeat(error, sizes)[:, None] * w["score"]
        pull = f["attention"] * ((f["code"] - np.repeat(f["pooled"], sizes, axis=0)) * to_pooled).sum(axis=1)
        to_view = pull[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        to_gate = pull[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        to_code = f["attention"][:, None] * to_pooled + to_view @ w["view"].T + to_gate @ w["gate"].T
        inner = to_code * (1 - f["code"] ** 2)
        return {
            "encode": x.T @ inner,
            "encode_bias": inner.sum(axis=0),
            "view": f["code"].T @ to_view,
            "gate": f["code"].T @ to_gate,
            "attend": (f["view"] * f["gate"]).T @ pull,
            "score": f["pooled"].T @ error,
            "score_bias": error.sum(keepdims=True),
        }

    @classmethod
    def start(cls, mean: np.ndarray, scale: np.ndarray, seed: int = 3) -> QualityModel:
        """A model that has learned nothing yet and gives every text 0.5."""
        rng = np.random.default_rng(seed)
        shapes = {"encode": (N_FEATURES, 24), "view": (24, 12), "gate": (24, 12), "attend": (12,)}
        weights = {k: (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
        weights |= {"encode_bias": np.zeros(24, np.float32), "score": np.zeros(24, np.float32), "score_bias": np.zeros(1, np.float32)}
        return cls(mean, scale, weights)

    def learn(self, bags: list[np.ndarray], labels: np.ndarray, steps: int) -> QualityModel:
        """The model after Adam with weight decay; every step takes up the next ``_BATCH`` documents."""
        weights = dict(self.weights)
        model = QualityModel(self.mean, self.scale, weights)
        x = (np.concatenate(bags) - self.mean) / self.scale
        first = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
        starts = range(0, len(bags), _BATCH)
        slow, fast = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
        for t in range(1, max(steps, len(starts)) + 1):
            begin = starts[(t - 1) % len(starts)]
            some = first[begin : begin + _BATCH + 1]
            for k, g in model._gradients(x[some[0] : some[-1]], some - some[0], labels[begin : begin + _BATCH]).items():
                g = g + 1e-4 * weights[k]
                slow[k] = 0.9 * slow[k] + 0.1 * g
                fast[k] = 0.99 * fast[k] + 0.01 * g * g
                step = slow[k] / (1 - 0.9**t) / (np.sqrt(fast[k] / (1 - 0.99**t)) + 1e-8)
                weights[k] = (weights[k] - 0.01 * step).astype(np.float32)
        return model


def held_out() -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = []
        for features, first in passage_features(batch.column(2)):
            bags += [features[start:stop].astype(np.float16).tobytes() for start, stop in zip(first[:-1], first[1:])]
        columns = [batch.column(0), batch.column(1), pa.array(bags, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "bag"])


def _features_of(bag: bytes) -> np.ndarray:
    return np.frombuffer(bag, dtype=np.float16).reshape(-1, N_FEATURES).astype(np.float32)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task the number of documents and of passages, and the sums of the features and their squares."""
    docs, passages, sums = 0, 0, np.zeros((2, N_FEATURES))
    for batch in batches:
        for bag in batch.column(0):
            x = _features_of(bag.as_py()).astype(np.float64)
            docs, passages, sums = docs + 1, passages + len(x), sums + [x.sum(axis=0), (x * x).sum(axis=0)]
    columns = [pa.array([docs]), pa.array([passages]), pa.array([sums.tobytes()], pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, ["docs", "passages", "sums"])


def fit_quality(docs: DataFrame, labels: DataFrame, rounds: int = 3, steps: int = 100) -> QualityModel:
    """Learn from all labelled documents outside the held-out fifth, and all their passages.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are skipped).  The documents are divided
    by a hash into groups that fit a task.  In each round every group improves the common model on its own
    documents, and the mean of the results, weighted by documents, is the next common model (McDonald et al.,
    "Distributed Training Strategies for the Structured Perceptron", 2010).  Without labels every score is 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("label"))
    # Labels are as many as documents, so they are never sent whole to every task.
    texts = docs.select("doc_id", "text").join(usable.hint("merge"), "doc_id").select("doc_id", F.col("label").cast("int"), "text")
    bags = stored(texts.mapInArrow(_bags, "doc_id long, label int, bag binary"), "passages")
    parts = bags.select("bag").mapInArrow(_moments, "docs long, passages long, sums binary").collect()
    n_docs, n_passages = sum(r["docs"] for r in parts), sum(r["passages"] for r in parts)
    if not n_docs:
        return QualityModel.start(np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32))
    mean, square = sum(np.frombuffer(r["sums"]).reshape(2, -1) for r in parts) / n_passages
    scale = np.sqrt(np.maximum(square - mean**2, 0)) + 0.02
    # Rounded, as the order of adding up may change the last digits.
    model = QualityModel.start(mean.round(6).astype(np.float32), scale.round(6).astype(np.float32))
    n_groups = 1 + max(n_docs // _GROUP_DOCS, n_passages // _GROUP_PASSAGES)
    groups = bags.withColumn("part", F.pmod(F.xxhash64("doc_id", "bag"), F.lit(n_groups)))
    for _ in range(rounds):
        model = _improved(groups, model, steps)
    return model


def _improved(groups: DataFrame, model: QualityModel, steps: int) -> QualityModel:
    """The mean of what each ``part`` of ``groups`` makes of ``model``."""
    names = sorted(model.weights)

    def learn(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[c].to_pylist() for c in ("doc_id", "bag", "label"))))
        order = np.random.default_rng(len(rows)).permutation(len(rows))
        bags = [_features_of(rows[k][1]) for k in order]
        found = model.learn(bags, np.array([rows[k][2] for k in order], dtype=np.float32), steps).weights
        flat = np.concatenate([found[k].ravel() for k in names]).astype(np.float32)
        return pa.table({"part": table["part"][:1], "n": pa.array([len(rows)]), "weights": pa.array([flat.tobytes()], pa.binary())})

    found = groups.groupBy("part").applyInArrow(learn, "part long, n long, weights binary").collect()
    found.sort(key=lambda r: r["part"])
    mean = sum(r["n"] * np.frombuffer(r["weights"], dtype=np.float32).astype(np.float64) for r in found) / sum(r["n"] for r in found)
    ends = np.cumsum([model.weights[k].size for k in names])[:-1]
    weights = {k: w.reshape(model.weights[k].shape).astype(np.float32) for k, w in zip(names, np.split(mean, ends))}
    return QualityModel(model.mean, model.scale, weights)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for label 1) and ``predicted`` (0 or 1).

    Every row gets a score from its whole text; null and empty texts count as one passage
    without words.  Columns of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(x, first) for x, first in passage_features(batch.column(at))]
            score = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, "score"])

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
