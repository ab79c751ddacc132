"""Removal of passages that occur earlier in the corpus.

Every byte covered by a 100-byte string that also starts earlier goes.  To find such strings without
sorting all suffixes, each one is filed under an anchor: of all its 48-byte grams the one with the
smallest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003).  Equal strings have equal anchors.
Neighbouring strings mostly share theirs, and such a stretch is one row.

1. Bit maps of fixed size tell which anchors have several stretches, and which have different ones.
2. Equal stretches meet by their hash.  All but the first are repeats.
3. First stretches are taken apart where others with their anchor differ.  Their strings get longer
   anchors in the same way, and those whose anchor is shared meet by hash.
4. The repeated spans of each document are cut out of its text.

Where rows meet, only the earliest goes on, and tasks settle what they can before they send rows.
So a passage that very many documents share costs each task a few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.llm.storage import read_table, stored
from holdnet.llm.words import byte_sums, mixed, span_hashes, spans_hashes, text_blocks

_GRAM = 48
_LONG_REACH = 8  # long anchors are this much shorter than strings, less one
_PIECE = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
_MAP_WORDS = 1 << 21  # of 63 bits
_SLOTS = 1 << 16  # places that a task remembers
_PLACES = "anchor value doc_id start end"


def _least_places(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Where the smallest of every ``reach`` neighbouring hashes stands."""
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & _PLACE).astype(np.int64)


def _stretches(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(bytes, anchors, hashes, texts, offsets in text, starts, ends)`` of the stretches of strings
    with one anchor; starts and ends are byte positions in ``bytes``."""
    reach = length - _GRAM + 1
    for row, data, bounds in text_blocks(column):
        for begin in range(0, max(1, len(data) - length + 1), _PIECE):
            part = data[begin : begin + _PIECE + length - 1]
            if len(part) < length:
                continue
            sums = byte_sums(part)
            grams = span_hashes(sums, _GRAM)
            place = _least_places(grams, reach)
            at = np.arange(len(place)) + begin
            text = np.searchsorted(bounds, at, "right") - 1
            whole = at + length <= bounds[text + 1]
            key = np.where(whole, place, -1)
            edge = np.flatnonzero((np.diff(key, prepend=-2) != 0) | (np.diff(text, prepend=-1) != 0))
            stop = np.append(edge[1:], len(key))
            kept = whole[edge]
            edge, stop = edge[kept], stop[kept]
            stop += length - 1
            anchors, hashes = grams[place[edge]].view(np.int64), spans_hashes(sums, edge, stop).view(np.int64)
            yield part, anchors, hashes, row + text[edge], at[edge] - bounds[text[edge]], edge, stop


def _shared_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """Two bit maps: of every anchor with two or more stretches, and of those whose stretches differ.
    Each holds few others."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, anchor, value, *_ in _stretches(batch.column(1), length):
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(value)], ["anchor", "value"])

    found = docs.mapInArrow(anchors, "anchor long, value long").groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    return _bit_maps(found.where("n > 1"), [F.lit(True), F.col("low") < F.col("high")])


def _bit_maps(anchors: DataFrame, tests: list[Column]) -> np.ndarray:
    """For each test a bit map of the anchors that pass it."""
    bit = F.expr("shiftleft(1L, cast(pmod(shiftright(anchor, 32), 63) as int))")
    none = F.lit(0).cast("long")
    words = anchors.groupBy(F.pmod("anchor", F.lit(_MAP_WORDS)).alias("word")).agg(
        *[F.bit_or(F.when(test, bit).otherwise(none)).alias(f"map{k}") for k, test in enumerate(tests)]
    )
    table = np.zeros((len(tests), _MAP_WORDS), dtype=np.int64)
    rows = words.toArrow()
    for k in range(len(tests)):
        table[k, rows["word"].to_numpy()] = rows[f"map{k}"].to_numpy()
    return table


def _marked(table: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return (table[anchors % _MAP_WORDS] >> ((anchors >> 32) % 63)) & 1 == 1


class _Earliest:
    """Finds repeats among the rows that a task sees.

    Of the rows with one ``(anchor, value)`` the one with the smallest ``(doc_id, start)`` is the
    first.  A table of fixed size remembers first rows.  Its last entry is always the last key seen,
    so if rows come in the order of all four columns, every repeat is found.
    """

    def __init__(self) -> None:
        self._seen = np.full((4, _SLOTS), np.iinfo(np.int64).max)

    def split(self, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(firsts, repeats)``: row numbers.  Rows at the place of a first one are in neither."""
        order = np.lexsort(columns[::-1])
        rows = np.stack([c[order] for c in columns])
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        leader = rows[2:, np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        slot = (rows[0] ^ rows[1]) & (_SLOTS - 1)
        seen = self._seen[:, slot]
        earlier = (seen[2] < leader[0]) | ((seen[2] == leader[0]) & (seen[3] <= leader[1]))
        known = (seen[:2] == rows[:2]).all(axis=0) & earlier
        again = (rows[2:] != np.where(known, seen[2:], leader)).any(axis=0)
        first = fresh & ~known
        self._seen[:, slot[first]] = rows[:, first]
        return order[first], order[again]


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans with those that touch or overlap made one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    shift = np.cumsum(np.diff(doc, prepend=doc[:1]) != 0) << 40
    reach = np.maximum.accumulate(end + shift)
    fresh = np.ones(len(doc), dtype=bool)
    fresh[1:] = (start + shift)[1:] > reach[:-1]
    fresh[1:] |= doc[1:] != doc[:-1]
    last = np.append(np.flatnonzero(fresh)[1:], len(doc)) - 1
    return doc[fresh], start[fresh], (reach - shift)[last] if len(doc) else end


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names.split())


def _with_stretch(rows: pa.RecordBatch, settled: bool, stretches: pa.Array | None = None) -> pa.RecordBatch:
    more = [pa.array(np.full(len(rows), settled)), pa.nulls(len(rows), pa.binary()) if stretches is None else stretches]
    return pa.RecordBatch.from_arrays([*rows.columns, *more], [*rows.schema.names, "settled", "stretch"])


def _settled(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Repeated spans, under keys that spread them over all tasks."""
    doc, start, end = _joined(doc, start, end)
    key = mixed((doc ^ start).view(np.uint64)).view(np.int64)
    return _with_stretch(_batch(_PLACES, key, start, doc, start, end), True)


def _repeated_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settles equal stretches and keeps the first ones that have to be taken apart."""
    earliest = _Earliest()
    for batch in batches:
        settled = batch.column(5).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(~settled)
        columns = [batch.column(k).to_numpy() for k in range(5)]
        first, again = earliest.split(*(c[rows] for c in columns[:4]))
        done = np.concatenate([np.flatnonzero(settled), rows[again]])
        yield _settled(*(c[done] for c in columns[2:]))
        kept = batch.take(pa.array(rows[first]))
        yield kept.filter(kept.column(6).is_valid())


def _strings(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """``(long anchors, hashes, doc_ids, starts, places of the anchors)`` of all strings in the stretches."""
    doc, start, stretch = (batch.column(k) for k in range(3))
    data = np.frombuffer(b"".join(stretch.to_pylist()), dtype=np.uint8)
    sizes = pc.binary_length(stretch).to_numpy().astype(np.int64) - length + 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(owner)) + owner * (length - 1)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    sums = byte_sums(data)
    grams = span_hashes(sums, length - _LONG_REACH + 1)
    place = _least_places(grams, _LONG_REACH)[at]
    hashes = span_hashes(sums, length)[at].view(np.int64)
    return grams[place].view(np.int64), hashes, doc.to_numpy()[owner], start.to_numpy()[owner] + inside, place


def _repeated_strings(stretches: DataFrame, length: int) -> DataFrame:
    """``(doc_id, start, end)`` of the strings in ``stretches(doc_id, start, stretch)`` that occur earlier there."""

    def long_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                anchors, *_, place = _strings(batch, length)
                yield _batch("anchor", anchors[np.diff(place, prepend=-1) != 0])

    counts = stretches.mapInArrow(long_anchors, "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    shared = stretches.sparkSession.sparkContext.broadcast(_bit_maps(counts.where("n > 1"), [F.lit(True)]))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = _Earliest()
        for batch in batches:
            if batch.num_rows:
                *columns, _ = _strings(batch, length)
                held = _marked(shared.value[0], columns[0])
                columns = [c[held] for c in columns]
                first, again = earliest.split(*columns)
                names = "anchor value doc_id start again"
                yield _batch(names, *(c[first] for c in columns), np.zeros(len(first), dtype=np.int64))
                # Repeats have nobody left to meet, so they are dealt out by their places.
                doc, start = columns[2][again], columns[3][again]
                yield _batch(names, mixed((doc ^ start).view(np.uint64)).view(np.int64), start, doc, start, np.ones(len(doc), dtype=np.int64))

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = _Earliest()
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            known = columns[4] == 1
            rows = np.flatnonzero(~known)
            _, again = earliest.split(*(c[rows] for c in columns[:4]))
            found = np.concatenate([np.flatnonzero(known), rows[again]])
            doc, start = columns[2][found], columns[3][found]
            yield _batch("doc_id start end", *_joined(doc, start, start + length))

    placed = stretches.mapInArrow(strings, "anchor long, value long, doc_id long, start long, again long")
    return _met(placed).mapInArrow(repeats, "doc_id long, start long, end long")


def _met(rows: DataFrame) -> DataFrame:
    """Rows with equal keys together, the earliest first."""
    return rows.repartition("anchor", "value").sortWithinPartitions("anchor", "value", "doc_id", "start")


def _spans_of_documents(spans: DataFrame, length: int) -> DataFrame:
    """``(doc_id, parts)``: single strings as bits, one number for 63 places, so that the list of a
    very long document stays short."""
    single = F.col("end") - F.col("start") == length
    bit = F.expr("shiftleft(1L, cast(start % 63 as int))")
    parts = spans.groupBy("doc_id", F.expr("start div 63").alias("part")).agg(
        F.bit_or(F.when(single, bit)).alias("bits"), F.collect_set(F.when(~single, F.struct("start", "end"))).alias("spans")
    )
    return parts.groupBy("doc_id").agg(F.collect_list(F.struct("part", "bits", "spans")).alias("parts"))


def _removed(parts: list[dict], length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, ends)`` of the maximal runs that ``parts`` cover."""
    pairs = np.array([(s["start"], s["end"]) for p in parts for s in p["spans"]], dtype=np.int64).reshape(-1, 2)
    base = np.array([p["part"] * 63 for p in parts], dtype=np.int64)
    bits = np.array([p["bits"] or 0 for p in parts], dtype="<i8")
    row, place = np.nonzero(np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    start = np.concatenate([pairs[:, 0], base[row] + place])
    end = np.concatenate([pairs[:, 1], base[row] + place + length])
    return _joined(np.zeros(len(start), dtype=np.int64), start, end)[1:]


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, parts in zip(*(c.to_pylist() for c in batch.columns)):
                data, kept, at, removed = (text or "").encode(), [], 0, 0
                starts, ends = _removed(parts or [], length)
                for start, end in zip(starts.tolist(), ends.tolist()):
                    kept.append(data[at:start])
                    removed += end - start
                    at = end
                kept = b"".join([*kept, data[at:]])
                out.append((doc_id, len(data), removed, len(starts), hashlib.sha256(kept).hexdigest(), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = list(zip(*out)) or [[]] * 6
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` per row of ``docs(doc_id, text)``.

    Documents are in the order of their ids, and texts are UTF-8 bytes.  ``kept`` is what is left
    once every byte is gone that is covered by a string of ``length`` bytes which also starts
    earlier; a cut may fall inside a character.  Strings are judged on the input and never cross
    documents.  Null is empty, and an empty table gives an empty one.  Rows repeated under one id
    don't count as earlier text for each other.  Rows without an id are left out, and so are further
    columns of ``docs``.  Strings are compared by two 64-bit hashes.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = docs.sparkSession.sparkContext.broadcast(_shared_anchors(rows, length))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = _Earliest()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for data, *columns in _stretches(batch.column(1), length):
                held = _marked(anchors.value[0], columns[0])
                anchor, value, text, offset, start, end = (c[held] for c in columns)
                differ = _marked(anchors.value[1], anchor)
                doc = ids[text]
                first, again = earliest.split(anchor, value, doc, offset)
                bytes_ = data.tobytes()
                stretches = [bytes_[a:b] if d else None for a, b, d in zip(*(c[first].tolist() for c in (start, end, differ)))]
                stop = offset + end - start
                kept = _batch(_PLACES, *(c[first] for c in (anchor, value, doc, offset, stop)))
                yield _with_stretch(kept, False, pa.array(stretches, pa.binary()))
                yield _settled(doc[again], offset[again], stop[again])

    columns = "anchor long, value long, doc_id long, start long, end long, settled boolean, stretch binary"
    stretches = _met(rows.mapInArrow(candidates, columns)).mapInArrow(_repeated_stretches, columns)
    stretches = stored(stretches.select("doc_id", "start", "end", "settled", "stretch"), "stretches")
    strings = _repeated_strings(stretches.where("not settled").select("doc_id", "start", "stretch"), length)
    spans = stretches.where("settled").select("doc_id", "start", "end").union(strings)
    cuts = stored(_spans_of_documents(spans, length), "repeated-spans")
    return rows.join(cuts, "doc_id", "left").select("doc_id", "text", "parts").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def repeats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
