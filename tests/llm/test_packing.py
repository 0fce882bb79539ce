"""Packed sequences hold every token of every document once, and there are few of them."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ventana.llm import packing
from ventana.llm.bpe import tokenizer_file
from ventana.llm.packing import cut_documents, evolve, fewest_sequences, pack_pieces

TEXTS = [
    None, "", " ", "Hello, world. It's 2024!", "ΑΣ Σ. ÉCOLE école é İstanbul", "a\x1cb\x1f c d\x85e", "<|endoftext|> x<|endoftext|>y",
    "word, " * 900, "x" * 30_000, "a.b,c., ,. .. don't DON'T 'Sun", "日本語 текст́ ﬁne", "the quick brown fox " * 3000,
]


@pytest.fixture(scope="module")
def description():
    with open(tokenizer_file(name="word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_hold_the_ids_of_the_library(spark, description, monkeypatch):
    monkeypatch.setattr(packing, "_PORTION", 5000)
    library = Tokenizer.from_str(description)
    docs = spark.createDataFrame([(k, x, "clash") for k, x in enumerate(TEXTS)], "doc_id long, text string, piece string")
    expected = set()
    for k, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for number, start in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[start : start + 256], "<u4")
            expected.add((k, number, start, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(r) for r in cut_documents(docs, description, 256).collect()} == expected


def _check(rows, size):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


def test_every_piece_is_packed_once_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 300)
    rng = np.random.default_rng(2)
    lengths = np.append(rng.integers(1, 700, 1900), [1000] * 40).tolist()
    rows = [(k // 2 or None, k % 2, 0, x, k) for k, x in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length int, ids_crc32 long")
    packed = pack_pieces(pieces, 1000).collect()
    assert sorted((r.ids_crc32, r.length) for r in packed) == list(enumerate(lengths))
    assert _check(packed, 1000) <= 1.005 * fewest_sequences(np.array(lengths), 1000)


def test_nothing_to_pack(spark):
    pieces = spark.createDataFrame([], "doc_id long, piece int, start long, length int, ids_crc32 long")
    assert pack_pieces(pieces, 100).collect() == []


def test_evolution_improves_on_best_fit():
    # Triples that fill a sequence exactly: best fit by length alone wastes room.
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, 40)
    second = rng.integers(260, 300, 40)
    lengths = np.concatenate([first, second, 1000 - first - second])
    assert fewest_sequences(lengths, 1000) == 40
    start = np.full(120, -1)
    packing._best_fit(lengths, np.argsort(-lengths), start, [], 1000)
    found = evolve(lengths, 1000, [start], rng)
    assert np.bincount(found, lengths).max() <= 1000 and found.min() == 0
    assert found.max() < start.max()


def test_bound_counts_pieces_that_cannot_meet():
    assert fewest_sequences(np.array([51] * 7), 100) == 7
    assert fewest_sequences(np.array([60, 60, 50, 50, 40]), 100) == 3
    assert fewest_sequences(np.array([70, 70, 40, 40]), 100) == 3
    assert fewest_sequences(np.array([], int), 100) == 0


def test_vocabulary_folder_is_a_parameter():
    assert tokenizer_file("folder", "a.json") == os.path.join("folder", "a.json")
