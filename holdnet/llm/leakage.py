"""Benchmark decontamination by latent semantic retrieval.

Documents are cut into overlapping passages.  Words are hashed to features and weighted by TF-IDF
with counts over all documents.  A randomised SVD of the passage matrix gives a few latent
directions (Halko, Martinsson and Tropp, 2011): tasks add up ``A'(A W)`` for a random ``W``, and
only that small matrix comes to the driver.  Each direction is divided by its singular value, and
rare words weigh most, or what all passages of a language have in common would hide the rest.  A passage close to a benchmark item in the latent
space is a candidate.  It leaks the item if it has most of the item's words in order (longest
common subsequence), or fewer but the item's answer, its last sentence, nearly whole.  Items of a
few words are looked up word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdnet.llm.storage import read_table, stored
from holdnet.llm.words import joined_hashes, text_blocks, word_hashes

_FEATURES = 1 << 14
_DIRECTIONS = 40
_PASSAGE = 8
_HITS = "doc_id long, item_id long, overlap double, word long"
_COMPARED = 256  # items that are compared with passages at once
_SHORT = 8  # items with fewer words are looked up as they are


def _passages(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, hashes, word bounds, passage of each word, first passage of each text)``."""
    for row, data, bounds in text_blocks(column):
        hashes, at = word_hashes(data, bounds)
        first = np.concatenate([[0], np.cumsum(-(-np.diff(at) // _PASSAGE))])
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        yield row, hashes, at, first[text] + (np.arange(len(hashes)) - at[text]) // _PASSAGE, first


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_FEATURES - 1)).astype(np.int64)


def _by_place(features: np.ndarray, passage: np.ndarray, n: int) -> np.ndarray:
    """``features`` with one row per passage and one column per place, ``_FEATURES`` where a passage is shorter."""
    out = np.full((n, _PASSAGE), _FEATURES, dtype=np.uint16)
    begins = np.searchsorted(passage, np.arange(n))
    out[passage, np.arange(len(passage)) - begins[passage]] = features
    return out


def _passage_sums(vectors: np.ndarray, features: np.ndarray, passage: np.ndarray, n: int) -> np.ndarray:
    """The ``vectors`` of all words added up per passage."""
    vectors = np.concatenate([vectors, np.zeros((1, _DIRECTIONS), dtype=np.float32)])
    out = np.zeros((n, _DIRECTIONS), dtype=np.float32)
    for place in _by_place(features, passage, n).T:
        out += vectors[place]
    return out


def _passage_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, total = np.zeros(_FEATURES, dtype=np.int64), 0
    for batch in batches:
        for _, hashes, _, passage, first in _passages(batch.column(0)):
            held = np.sort(_by_place(_features(hashes), passage, int(first[-1])), axis=1)
            held[:, 1:][held[:, 1:] == held[:, :-1]] = _FEATURES
            counts += np.bincount(held.ravel(), minlength=_FEATURES + 1)[:_FEATURES]
            total += int(first[-1])
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array([-1, *used.tolist()], pa.int64()), pa.array([total, *counts[used].tolist()], pa.int64())], ["feature", "n"]
    )


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """``log((1 + passages) / (0.5 + passages with the feature))`` over all texts; always above 0."""
    rows = texts.mapInArrow(_passage_counts, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    counts = {r["feature"]: r["n"] for r in rows}
    held = np.array([counts.get(k, 0) for k in range(_FEATURES)], dtype=np.float64)
    return np.log((1 + counts.get(-1, 0)) / (0.5 + held)).astype(np.float32)


def latent_directions(texts: DataFrame, idf: np.ndarray, seed: int = 5) -> np.ndarray:
    """The first right singular vectors of the TF-IDF passages of all texts, each divided by its
    singular value."""
    random = np.random.default_rng(seed).normal(size=(_FEATURES, _DIRECTIONS))
    probe = (random * idf[:, None]).astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_DIRECTIONS, _FEATURES))
        for batch in batches:
            for _, hashes, _, passage, first in _passages(batch.column(0)):
                feature = _features(hashes)
                seen = _passage_sums(probe, feature, passage, int(first[-1])).T.astype(np.float64)
                for k, direction in enumerate(seen):
                    total[k] += np.bincount(feature, direction[passage], minlength=_FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array([total.T.astype(np.float32).tobytes()], pa.binary())], ["part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_FEATURES * _DIRECTIONS, dtype=np.float32)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py(), dtype=np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    parts = texts.mapInArrow(sketch, "part binary").repartition(8).mapInArrow(add, "part binary").collect()
    total = sum(np.frombuffer(r["part"], dtype=np.float32).astype(np.float64) for r in parts)
    total = total.reshape(_FEATURES, -1) * idf[:, None]
    small = random.T @ total
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    used = values > 1e-6 * max(values.max(), 1e-12)
    left, singular, _ = np.linalg.svd(total @ (vectors[:, used] / np.sqrt(values[used])), full_matrices=False)
    out = np.zeros((_FEATURES, _DIRECTIONS), dtype=np.float32)
    out[:, : len(singular)] = left / np.maximum(singular, 1e-12)
    return out


def word_vectors(directions: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """The latent vector of each word feature, its length the squared IDF."""
    length = np.linalg.norm(directions, axis=1, keepdims=True)
    return (directions / np.maximum(length, 1e-12) * idf[:, None] ** 2).astype(np.float32)


def common_words(item: dict[int, int], words: list[int]) -> int:
    """Length of the longest common subsequence; ``item`` has a bit mask of places per word."""
    full = (1 << (max(item.values(), default=0).bit_length())) - 1
    row = full
    for word in words:
        if mask := item.get(word):
            both = row & mask
            row = ((row + both) | (row - both)) & full
    return full.bit_count() - row.bit_count()


def _places(words: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for k, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << k
    return out


def _words(text: str) -> list[int]:
    return [h for _, data, bounds in text_blocks(pa.array([text])) for h in word_hashes(data, bounds)[0].tolist()]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.6,
    overlap: float = 0.75,
    with_answer: float = 0.6,
    items_at_once: int = 5_000,
) -> DataFrame:
    """``(doc_id, item_id, overlap, word)``: the benchmark items that a document leaks.

    ``overlap`` is the share of the item's words found in order, and ``word`` about where the
    passage starts.  At least ``overlap`` of the words are needed, or ``with_answer`` of them
    together with 80% of the item's last sentence.  Items of under 8 words must occur word for word,
    which very short ones also do by chance; null and empty texts leak nothing.  Rows repeated under one id count once.

    Word counts and latent directions cover all documents.  The benchmark is taken in parts of
    ``items_at_once`` items, so the driver and the tasks hold no more than that.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    idf = inverse_frequencies(texts)
    space = word_vectors(latent_directions(texts, idf), idf)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hits = docs.sparkSession.createDataFrame([], _HITS)
    known = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct().toLocalIterator()
    while part := list(islice(known, items_at_once)):
        hits = hits.union(_search(rows, part, space, similarity, overlap, with_answer))
    best = F.max(F.struct("overlap", (-F.col("word")).alias("before"))).alias("best")
    return hits.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.overlap", (-F.col("best.before")).alias("word")
    )


def _search(
    docs: DataFrame, benchmark: list[Row], space: np.ndarray, similarity: float, overlap: float, with_answer: float
) -> DataFrame:
    """``(doc_id, item_id, overlap, word)`` of all places where ``docs`` leak the given items."""
    items, short = [], {}
    for row in benchmark:
        sentences = [s for s in row["text"].replace("\n", " ").split(". ") if s.strip()]
        words = _words(row["text"])
        if 0 < len(words) < _SHORT:
            key = int(joined_hashes(np.array(words, dtype=np.uint64), len(words))[0])
            short.setdefault(len(words), {}).setdefault(key, []).append(row["item_id"])
        elif words:
            answer = _words(sentences[-1])
            items.append((row["item_id"], len(words), _places(words), len(answer), _places(answer)))
    vectors = np.array([_item_vector(places, space) for _, _, places, _, _ in items], dtype=np.float32).reshape(-1, _DIRECTIONS)
    lengths = np.array([n for _, n, _, _, _ in items])
    fitting = _by_width(lengths)
    shared = docs.sparkSession.sparkContext.broadcast((space, items, vectors, fitting, short))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, items, vectors, fitting, short = shared.value
        for batch in batches:
            ids, found = batch.column(0), []
            for row, hashes, at, passage, first in _passages(batch.column(1)):
                latent = _passage_sums(space, _features(hashes), passage, int(first[-1]))
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for n, keys in short.items():
                    for t, word, key in _exact(hashes, at, n, keys):
                        found.extend((ids[row + t].as_py(), item_id, 1.0, word) for item_id in keys[key])
                total = np.zeros((len(latent) + 1, _DIRECTIONS))
                np.cumsum(latent, axis=0, dtype=np.float64, out=total[1:])
                for width, chosen in fitting:
                    end = np.minimum(np.arange(len(text)) + width, first[text + 1])
                    stretch = (total[end] - total[:-1]).astype(np.float32)
                    stretch /= np.linalg.norm(stretch, axis=1, keepdims=True) + 1e-9
                    for p, i in zip(*np.nonzero(stretch @ vectors[chosen].T >= similarity)):
                        item_id, n, places, n_answer, answer = items[chosen[i]]
                        begin, stop = at[text[p]], at[text[p] + 1]
                        start = begin + (p - first[text[p]]) * _PASSAGE
                        words = hashes[max(begin, start - _PASSAGE) : min(stop, start + max(width * _PASSAGE, n) + _PASSAGE)].tolist()
                        share = common_words(places, words) / n
                        if share >= overlap or share >= with_answer and common_words(answer, words) >= 0.8 * n_answer:
                            found.append((ids[row + int(text[p])].as_py(), item_id, share, int(start - begin)))
            columns = list(zip(*found)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "overlap", "word"]
            )

    hits = stored(docs.mapInArrow(search, _HITS), "leaks")
    shared.unpersist()
    return hits


def _by_width(lengths: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Lengths of the searched stretches, in passages, each with some of the items it is nearest to.
    They go up to the longest item."""
    widths = [3, 4, 6, 8]
    while widths[-1] * _PASSAGE < lengths.max(initial=0):
        widths.append(widths[-1] * 4 // 3)
    nearest = np.abs(np.maximum(lengths / _PASSAGE, widths[0])[:, None] - np.array(widths)).argmin(axis=1)
    fitting = [(widths[k], np.flatnonzero(nearest == k)) for k in np.unique(nearest)]
    return [(width, items[k : k + _COMPARED]) for width, items in fitting for k in range(0, len(items), _COMPARED)]


def _exact(hashes: np.ndarray, at: np.ndarray, n: int, keys: dict[int, list[int]]) -> Iterator[tuple[int, int, int]]:
    """``(text, word, key)`` where a text first has the ``n`` words of each key."""
    runs = joined_hashes(hashes, n)
    places = np.flatnonzero(np.isin(runs, np.array(list(keys), dtype=np.uint64)))
    text = np.searchsorted(at, places, "right") - 1
    whole = places + n <= at[text + 1]
    places, text = places[whole], text[whole]
    _, first = np.unique(np.stack([text.astype(np.uint64), runs[places]]), axis=1, return_index=True)
    for k in first:
        yield int(text[k]), int(places[k] - at[text[k]]), int(runs[places[k]])


def _item_vector(places: dict[int, int], space: np.ndarray) -> np.ndarray:
    feature = _features(np.array(list(places), dtype=np.uint64))
    counts = np.array([mask.bit_count() for mask in places.values()], dtype=np.float32)
    vector = counts @ space[feature]
    return vector / (np.linalg.norm(vector) + 1e-9)


def leaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
