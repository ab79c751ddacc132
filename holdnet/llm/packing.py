"""Packing tokenised documents into training sequences by harmonic classes.

A sequence holds ``capacity`` tokens.  Documents are cut into pieces of a reciprocal of that, the
whole capacity, a half, a third and so on, each time the largest that fits.  What is left below a
32nd stays whole.  A class takes the pieces of which exactly ``k`` fill a sequence, so a sequence is
complete after a fixed number of pieces and nothing is searched or sorted.

Every task fills the sequences of its own documents; no token is shuffled.  At its end the unfinished
sequences are laid end to end and cut at full sequences and then at powers of two, which need no
padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.llm.storage import read_table

END = 1  # the token that ends each document
_RECIPROCALS = 32
_KNOWN_WORDS = 3 << 19
_RUN = 1 << 22  # characters that are tokenised together
_PART_SHIFT = 33
_ROWS = 2048

#: A run of one document's tokens: its id, where the run begins there, its tokens, the document's length.
Piece = tuple[int | None, int, np.ndarray, int]

PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokens:
    """Token ids of texts, with the ids of every word kept once found.

    For tokenizers that drop white space and never join words across it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        # A line break never is a word; its place is taken by the end token.
        self.number = {"\n": 0}
        self.ids, self.sizes = np.array([END], dtype="<u4"), np.ones(1, dtype=np.int64)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        # All words are encoded as one text, with a special token between them that is then taken out.
        between, token = next(iter(self.tokenizer.get_added_tokens_decoder().items()))
        ids = np.array(self._encoded([token.content.join(words)])[0], dtype="<u4")
        cuts = np.flatnonzero(ids == between)
        if len(cuts) == len(words) - 1:
            sizes = np.diff(cuts, prepend=-1, append=len(ids)) - 1
            ids = ids[ids != between]
        else:  # A word holds the special token itself.
            found = self._encoded(words)
            sizes, ids = np.array([len(f) for f in found]), np.fromiter(chain.from_iterable(found), "<u4")
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """For each text its ids and the end token."""
        split = [(text.replace("\n", " ") + " \n").split(" ") for text in texts]
        words = list(chain.from_iterable(split))
        if len(self.number) > _KNOWN_WORDS:
            self._forget()
        if fresh := set(words).difference(self.number):
            self._learn(list(fresh))
        number = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        sizes, first = self.sizes[number], (np.cumsum(self.sizes) - self.sizes)[number]
        end = np.cumsum(sizes)
        ids = self.ids[np.repeat(first - end + sizes, sizes) + np.arange(int(end[-1]) if len(end) else 0)]
        last = np.cumsum([len(w) for w in split])
        return np.split(ids, end[last[:-1] - 1]) if texts else []


@cache
def word_tokens(path: str) -> WordTokens:
    """One per worker process, so that later tasks know the words of earlier ones."""
    return WordTokens(path)


def _tokenised(batches: Iterator[pa.RecordBatch], tokens: WordTokens) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of rows ``(doc_id, text)``, taken in runs of a few megabytes."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(*batch.columns):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > _RUN:
                yield from zip(ids, tokens(texts))
                ids, texts, size = [], [], 0
        yield from zip(ids, tokens(texts))


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: the largest reciprocal of the capacity that fits, again
    and again, then what is left below the smallest."""
    lengths = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left >= capacity // _RECIPROCALS:
        k = capacity // left
        k += capacity // k > left
        lengths.append(capacity // k)
        left -= capacity // k
    return [*lengths, left] if left else lengths


def harmonic_sequences(documents: Iterator[tuple[int | None, np.ndarray]], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of pieces; each class of lengths has one open sequence."""
    waiting: dict[int, list[Piece]] = defaultdict(list)
    for doc_id, ids in documents:
        start = 0
        for length in cut_lengths(len(ids), capacity):
            k = capacity // length
            waiting[k].append((doc_id, start, ids[start : start + length].copy(), len(ids)))
            start += length
            if len(waiting[k]) == k:
                yield waiting.pop(k)
    yield from _closed([piece for k in sorted(waiting) for piece in waiting[k]], capacity)


def _closed(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """The last pieces as full sequences and sequences of ever smaller powers of two."""
    left = sum(len(ids) for _, _, ids, _ in pieces)
    room, sequence = 0, []
    for doc_id, start, ids, tokens in pieces:
        while len(ids):
            if not room:
                room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
            part = ids[:room]
            sequence.append((doc_id, start, part, tokens))
            start, ids = start + len(part), ids[len(part) :]
            room, left = room - len(part), left - len(part)
            if not room:
                yield sequence
                sequence = []


def _rows(sequences: Iterator[list[Piece]], first_id: int) -> Iterator[pa.RecordBatch]:
    names = [field.split(" ")[0] for field in PACKED.split(", ")]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    rows: list[tuple] = []
    for number, sequence in enumerate(sequences, first_id):
        offset = 0
        for doc_id, start, ids, tokens in sequence:
            rows.append((doc_id, start, len(ids), ids.tobytes(), tokens, number, offset))
            offset += len(ids)
        if len(rows) >= _ROWS:
            yield batch(rows)
            rows = []
    if rows:
        yield batch(rows)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of ``docs(doc_id, text)``: ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``.

    ``tokenizer`` is the path of a vocabulary file that every worker can read, of a kind that
    drops white space.  A document's tokens are those of its text, then the end token; a null or empty
    text has the end token alone.  ``ids`` are little-endian 32-bit numbers.  A sequence is full, a
    few tokens short, or a power of two long.  Rows without an id or with a repeated one are packed as
    they are.  An empty table gives an empty one, and other columns are ignored.  Sequences depend on
    how the table is divided among tasks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenised(batches, word_tokens(tokenizer))
        yield from _rows(harmonic_sequences(documents, capacity), TaskContext.get().partitionId() << _PART_SHIFT)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PACKED)


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies among the packed sequences, with a checksum of its tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
