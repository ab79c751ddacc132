"""Packed sequences give back every document's tokens, with little padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from holdnet.llm.packing import cut_lengths, pack_documents

DOCS = "doc_id long, text string, length int, ids string"
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("tokens", [1, 63, 64, 65, 300, 2047, 2048, 2049, 9999])
def test_pieces_cover_a_document(tokens):
    lengths = cut_lengths(tokens, 2048)
    assert sum(lengths) == tokens
    assert all(n < 64 or n == 2048 // (2048 // n) for n in lengths)
    assert len(lengths) <= tokens // 2048 + 6


def check_packing(rows, texts, capacity):
    """Every token once, in order, in gapless sequences; returns the share of padding."""
    tokenizer = Tokenizer.from_file(PATH)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        documents[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(documents) == set(texts)
    for doc_id, text in texts.items():
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [i for _, ids, _ in sorted(documents[doc_id]) for i in ids] == expected
        assert {n for *_, n in documents[doc_id]} == {len(expected)}
    total = padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert 0 < end <= capacity
        total += end
        padding += 0 if end & (end - 1) == 0 else capacity - end
    return padding / (total + padding)


def test_documents_survive_packing(spark):
    rng = random.Random(5)
    pool = ["Tree", "don't", "naïve", "été", "x1234", "a.b,c", "日本語", "é", "<|endoftext|>", "!!", " ", "\x1c", "ΣΑΣ"]
    texts = {k: rng.choice(" \n\t").join(rng.choices(pool, k=rng.randint(1, 900))) for k in range(300)}
    texts |= {1000: None, 1001: "", 1002: " \n ", 1003: "word " * 60_000, 1004: "q" * 30_000}
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in texts.items()], DOCS)
    assert check_packing(pack_documents(docs, PATH).collect(), texts, 2048) < 0.01
    assert check_packing(pack_documents(docs.coalesce(1), PATH, capacity=512).collect(), texts, 512) < 0.02


def test_odd_rows(spark):
    assert pack_documents(spark.createDataFrame([], DOCS), PATH).count() == 0
    rows = pack_documents(spark.createDataFrame([(None, "one two", 0, "x"), (5, "six", 0, "x"), (5, "six", 0, "x")], DOCS), PATH)
    assert sorted((r["doc_id"] or 0, r["doc_tokens"]) for r in rows.collect() if r["start"] == 0) == [(0, 3), (5, 2), (5, 2)]
