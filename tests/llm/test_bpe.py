"""The streaming encoder against the public tokenizer library, and round trips."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as Reference

from ventana.llm.bpe import decode_documents, encode_documents, load_tokenizer, round_trip_digests, tokenizer_file

OURS = load_tokenizer(tokenizer_file())
THEIRS = Reference.from_file(tokenizer_file())
TEXTS = [
    None, "", " ", "Hello world's  end\n\n x", "a" * 3000, "-" * 700 + "=" * 333 + "_" * 65, "ab" * 900, "thth" * 500 + "e", "ñandú 你好 🙂🙂 é",
    "x<|endoftext|><|endoftext|> y", "\u0085\x1c  z\t\t", "1234567890 " * 50, "ÃĥÂĥ" * 200, "the of and " * 30_000,
]


def _ours(text):
    return [k for part in OURS.encode(text) for k in part]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_same_tokens(text):
    ids = THEIRS.encode(text or "", add_special_tokens=False).ids
    assert _ours(text) == ids
    assert "".join(OURS.decode([ids])) == THEIRS.decode(ids, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=60) | st.text(alphabet="aeinorst 'ls-=\n", max_size=80))
def test_same_tokens_for_any_text(text):
    assert _ours(text) == THEIRS.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 50256), max_size=12))
def test_any_tokens_decode_alike(ids):
    assert "".join(OURS.decode([[k] for k in ids])) == THEIRS.decode(ids, skip_special_tokens=False)


def test_tokens_are_emitted_before_the_end():
    stream = OURS.stream(b"thing" * 100_000)
    assert next(stream) == THEIRS.encode("thing" * 100).ids[0]


def test_documents(spark):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)] + [(1, "", None)], "doc_id long, text string, tokens string")
    tokenizer = OURS
    rows = {r.doc_id: r for r in round_trip_digests(docs, tokenizer).collect()}
    encoded = encode_documents(docs, tokenizer)
    texts = {r.doc_id: r.text for r in decode_documents(encoded, tokenizer).collect()}
    for k, text in enumerate(TEXTS):
        ids = THEIRS.encode(text or "", add_special_tokens=False).ids
        assert texts[k] == (text or "")
        assert (rows[k].n_tokens, rows[k].ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert rows[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert round_trip_digests(docs.limit(0), tokenizer).count() == 0
