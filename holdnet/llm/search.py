"""Ranked lexical search over a grid of terms and documents.

Documents are taken in blocks.  In each, terms are the rows of a grid, documents the columns, and a
filled cell holds the impact of a term on a document, its share of the score before the term's
weight.  The grid is stored as a quadtree that keeps filled quarters only, each with the largest
impact inside.

A query follows the rows of all its terms down the tree at once.  At each step the documents left are
a set of column ranges, and the terms' maxima bound every score in a range.  A first descent takes
only the most promising ranges and so learns a score to beat; a second takes all ranges that can
reach it, so nothing is missed.

Queries travel to the blocks in packs of limited size.  Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdnet.llm.storage import read_table, stored
from holdnet.llm.words import text_blocks, word_hashes, word_spans

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_GAPS = np.ones(256, dtype=bool)
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_BLOCK_DOCS = 2048
_BLOCK_CELLS = 1 << 20
_PACK_ITEMS = 256
_SHARD_BLOCKS = 8
_OPEN_PATHS = 1 << 22
_PART_SHIFT = 33


class Grid(NamedTuple):
    """One block: document ids, term hashes, documents per term, and the quadtree from its root down.

    ``quarters`` has four bits per inner node for its filled quarters, ``tops`` the largest impact
    below every node, leaves included.  A node's quarters follow each other in the next level.
    """

    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    quarters: np.ndarray
    tops: np.ndarray


_TYPES = {"docs": "<i8", "terms": "<u8", "counts": "<i4", "quarters": "<u1", "tops": "<u4"}


def _levels(quarters: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """From the root down: a level's nodes, the next level's nodes, and how many of those each has."""
    children = np.bitwise_count(quarters).astype(np.int64)
    here = slice(0, 1)
    while here.start < len(quarters):
        below = slice(here.stop, here.stop + int(children[here].sum()))
        yield here, below, children[here]
        here = below


def packed_grid(grid: Grid) -> list[bytes]:
    """The arrays of a grid, compressed.  A node's impact is kept as what it lacks to that above it, which
    is mostly nothing."""
    drops = grid.tops.copy()
    for here, below, children in _levels(grid.quarters):
        drops[below] = np.repeat(grid.tops[here], children) - grid.tops[below]
    raw = [np.asarray(v, kind).tobytes() for v, kind in zip(grid._replace(tops=drops), _TYPES.values())]
    return [len(v).to_bytes(8, "little") + pa.compress(v, "zstd", asbytes=True) for v in raw]


def _opened(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), kind)


def opened_grid(parts: list[bytes]) -> Grid:
    grid = Grid(*(_opened(part, kind) for part, kind in zip(parts, _TYPES.values())))
    tops = grid.tops.astype(np.int64)
    for here, below, children in _levels(grid.quarters):
        tops[below] = np.repeat(tops[here], children) - tops[below]
    return grid._replace(tops=tops)


class Index(NamedTuple):
    """The stored blocks and the number of documents that hold any term."""

    blocks: DataFrame
    n_docs: int


def _spread(x: np.ndarray) -> np.ndarray:
    """32-bit values with a zero bit put before each bit."""
    x = x.astype(np.uint64)
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)
    ):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def grid_of(docs: np.ndarray, columns: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> Grid:
    """The grid of cells ``(column, term, impact)``; frequent terms come first, so cells lie close together."""
    names, row, counts = np.unique(terms, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    codes = (_spread(place[row]) << np.uint64(1)) | _spread(columns)
    sort = np.argsort(codes)
    codes, top = codes[sort], impacts[sort]
    tops, quarters = [top], []
    for _ in range(max(1, int(max(len(names), len(docs)) - 1).bit_length())):
        above = codes >> np.uint64(2)
        first = np.flatnonzero(np.diff(above, prepend=~above[:1]))
        quarters.append(np.bitwise_or.reduceat(np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), first))
        codes, top = above[first], np.maximum.reduceat(top, first)
        tops.append(top)
    return Grid(docs, names[order], counts[order], np.concatenate(quarters[::-1]), np.concatenate(tops[::-1]))


class _Descent:
    """Walks of several queries down one grid.  ``item``, ``row`` and ``weight`` list the terms of the queries."""

    def __init__(self, grid: Grid):
        self.grid = grid
        self.height = max(1, int(max(len(grid.terms), len(grid.docs)) - 1).bit_length())
        children = np.bitwise_count(grid.quarters).astype(np.int64)
        self.first = 1 + np.cumsum(children) - children

    def scores(
        self, item: np.ndarray, row: np.ndarray, weight: np.ndarray, least: np.ndarray, width: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(item, column, score)`` of documents with a score of ``least[item]`` or more.

        With ``width``, each query follows only its most promising ranges in each level.
        """
        items, path = np.unique(item, return_inverse=True)
        column, node = np.zeros(len(items), np.int64), np.zeros(len(row), np.int64)
        bound = np.zeros(len(items))
        for level in range(self.height - 1, -1, -1):
            mask = self.grid.quarters[node]
            halves = []
            for half in (0, 1):
                slot = (((row >> level) & 1) * 2 + half).astype(np.uint8)
                bit = np.uint8(1) << slot
                held = np.flatnonzero(mask & bit)
                before = np.bitwise_count(mask[held] & (bit[held] - np.uint8(1)))
                halves.append((held, path[held] * 2 + half, self.first[node[held]] + before))
            held, path, node = (np.concatenate(parts) for parts in zip(*halves))
            row, weight = row[held], weight[held]
            bound = np.bincount(path, weights=weight * self.grid.tops[node], minlength=2 * len(items))
            items, column = np.repeat(items, 2), np.repeat(column * 2, 2) + np.tile([0, 1], len(column))
            kept = (bound > 0) & (bound >= least[items])
            if width is not None:
                order = np.lexsort((-bound, items))
                rank = np.arange(len(order)) - np.searchsorted(items[order], items[order])
                kept[order[rank >= width]] = False
            number = np.cumsum(kept) - 1
            alive = kept[path]
            path, node, row, weight = number[path[alive]], node[alive], row[alive], weight[alive]
            items, column, bound = items[kept], column[kept], bound[kept]
        return items, column, bound.astype(np.int64)


def best_in_grid(grid: Grid, item: np.ndarray, term: np.ndarray, weight: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """``(item, doc_id, score)`` of each query's ``top`` documents in the block, equal scores by id."""
    order = np.argsort(grid.terms)
    at = np.minimum(np.searchsorted(grid.terms, term, sorter=order), len(order) - 1)
    row = order[at]
    known = (grid.terms[row] == term) & (weight > 0)
    item, row, weight = item[known], row[known], weight[known]
    descent = _Descent(grid)
    least = np.zeros(int(item.max()) + 1 if len(item) else 0)

    def ranked(items: np.ndarray, column: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
        best = np.lexsort((grid.docs[column], -score, items))
        rank = np.arange(len(best)) - np.searchsorted(items[best], items[best])
        best = best[rank < top]
        return items[best], grid.docs[column[best]], score[best], rank[rank < top]

    sort = np.argsort(item, kind="stable")
    item, row, weight = item[sort], row[sort], weight[sort]
    if not len(item):
        return item, item, weight
    # Queries are taken a few at a time, so that the open paths fit in memory.
    starts = np.flatnonzero(np.diff(item, prepend=-1))
    groups = starts // max(1, _OPEN_PATHS // len(grid.docs))
    found = []
    for part in np.split(np.arange(len(item)), starts[np.flatnonzero(np.diff(groups)) + 1]):
        terms = item[part], row[part], weight[part]
        items, _, score, rank = ranked(*descent.scores(*terms, least, width=4 * top))
        least[items[rank == top - 1]] = score[rank == top - 1]
        found.append(ranked(*descent.scores(*terms, least))[:3])
    return tuple(np.concatenate(c) for c in zip(*found))


def _term_rows(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first text, terms per text, text, term, occurrences)`` for runs of texts."""
    for first, data, bounds in text_blocks(column):
        terms, at = word_hashes(data, bounds, _GAPS)
        sizes = np.diff(at)
        names, name = np.unique(terms, return_inverse=True)
        keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(names) + name, return_counts=True)
        text, name = np.divmod(keys, max(1, len(names)))
        yield first, sizes, text, names[name], times


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts with a term, and of terms."""
    n_docs = n_terms = 0
    for batch in batches:
        for _, data, bounds in text_blocks(batch.column(0)):
            sizes = np.diff(word_spans(data, bounds, _GAPS)[2])
            n_docs, n_terms = n_docs + np.count_nonzero(sizes), n_terms + int(sizes.sum())
    yield pa.RecordBatch.from_arrays([pa.array([n_docs]), pa.array([n_terms])], ["n_docs", "n_terms"])


def build_index(docs: DataFrame) -> Index:
    """Index all of ``docs(doc_id, text)``, in blocks written to the shared work folder.

    Rows without an id are left out; repeated ids are documents of their own.  Other columns are ignored.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = rows.select("text").mapInArrow(_sizes, "n_docs long, n_terms long")
    n_docs, n_terms = sizes.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.sum("n_terms")).first()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, number = TaskContext.get().partitionId() << _PART_SHIFT, 0
        waiting, docs_held, cells = [], 0, 0

        def block() -> pa.RecordBatch:
            ids, column, term, impact = (np.concatenate(c) for c in zip(*waiting))
            grid = grid_of(ids, column, term, impact)
            values = [pa.array([part], pa.binary()) for part in packed_grid(grid)]
            return pa.RecordBatch.from_arrays([pa.array([base + number]), *values], ["block", *_TYPES])

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, sizes, text, term, tf in _term_rows(batch.column(1)):
                used = np.flatnonzero(sizes)
                if not len(used):
                    continue
                length = 75 + 25 * sizes[text].astype(np.int64) * n_docs // n_terms
                impact = 10**9 * tf // (1000 * tf + 12 * length)
                waiting.append((ids[first + used], np.searchsorted(used, text) + docs_held, term, impact))
                docs_held, cells = docs_held + len(used), cells + len(term)
                if docs_held >= _BLOCK_DOCS or cells >= _BLOCK_CELLS:
                    yield block()
                    waiting, docs_held, cells, number = [], 0, 0, number + 1
        if waiting:
            yield block()

    schema = "block long, " + ", ".join(f"{k} binary" for k in _TYPES)
    return Index(stored(rows.mapInArrow(blocks, schema), "term-grid"), n_docs)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        item = batch.column(0).to_numpy()
        for first, _, text, term, times in _term_rows(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(item[first + text]), pa.array(term.view(np.int64)), pa.array(times)], ["item", "term", "times"]
            )


def _with_packs(blocks: DataFrame, terms: DataFrame, value: str, packs: int) -> DataFrame:
    """Every block once for each pack of query terms.  A pack is repeated for groups of a few blocks, so
    no key of the join grows with the index."""
    shards = blocks.count() // _SHARD_BLOCKS + 1
    pack = F.pmod(F.xxhash64("item"), F.lit(packs)).cast("int")
    asked = terms.groupBy(pack.alias("pack")).agg(
        F.collect_list("item").alias("item"), F.collect_list("term").alias("term"), F.collect_list(value).alias("value")
    )
    asked = stored(asked, "query-packs").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    spread = blocks.withColumn("shard", F.pmod(F.xxhash64("block"), F.lit(shards)).cast("int"))
    spread = spread.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
    return spread.join(asked, ["pack", "shard"]).drop("pack", "shard", "block")


def search(index: Index, items: DataFrame, top: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for each row of ``items(item_id, text)``.

    A score sums weight times impact over the item's terms, repeats included; only scores above 0
    count, and equal ones go by document id.  Repeated rows of ``items`` are searched once.  Items
    without a term give nothing, as does an empty index.
    """
    queries = stored(
        items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()), "queries"
    )
    packs = queries.count() // _PACK_ITEMS + 1
    terms = stored(queries.select("item", "text").mapInArrow(_query_terms, "item long, term long, times long"), "query-terms")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, counts, _, asked, _ in zip(*(c for c in batch.columns)):
                names, counts = _opened(names.as_py(), "<u8"), _opened(counts.as_py(), "<i4")
                held = np.isin(names, np.array(asked.as_py(), np.int64).view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[held].view(np.int64)), pa.array(counts[held].astype(np.int64))], ["term", "df"]
                )

    once = terms.groupBy("term").agg(F.min("item").alias("item"), F.sum("times").alias("times"))
    parts = _with_packs(index.blocks.select("block", "terms", "counts"), once, "times", packs).mapInArrow(
        holders, "term long, df long"
    )
    df = parts.groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * index.n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = terms.join(df, "term").select("item", "term", (weight * F.col("times")).alias("weight"))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *parts, item, term, value in zip(*batch.columns):
                grid = opened_grid([part.as_py() for part in parts])
                numbers, item = np.unique(np.array(item.as_py(), np.int64), return_inverse=True)
                term = np.array(term.as_py(), np.int64).view(np.uint64)
                found, doc_id, score = best_in_grid(grid, item, term, np.array(value.as_py(), np.int64), top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[found]), pa.array(doc_id), pa.array(score)], ["item", "doc_id", "score"]
                )

    found = _with_packs(index.blocks, weighted, "weight", packs).mapInArrow(best, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.join(queries.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
