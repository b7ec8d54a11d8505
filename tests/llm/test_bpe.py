"""Encoding and decoding against the tokenizers library itself."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.bpe import decode_tokens, encode_and_decode, encode_texts, encoder, vocabulary_file


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_file()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary)


def odd_texts():
    """Made-up texts with control tokens, combining marks, long runs and other scripts."""
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyzéß漢字!?.0123456789'"
    return [
        "", " ", "\n\t ", "Hello, World! it's I'LL 12345", "a<|endoftext|>b <|startoftext|>", "<|endof text|>",
        "é ́x 가", "x y z\x1c\x85w", "ΣΑΣ İstanbul ẞ", "🙂🙂👩‍👩‍👧 漢字かな",
        "".join(rng.choice(letters) for _ in range(6000)), "q" * 3000, "=-" * 900, "don't'll've 'S", "\x01 a\x01b \x01", "<<|startoftext|>>",
    ] + ["".join(rng.choice(letters + "  ") for _ in range(rng.randint(1, 90))) for _ in range(150)]


def test_equals_the_library(documents, vocabulary, library):
    texts = odd_texts()
    rows = list(enumerate(texts)) + [(900, None), (None, "no id"), (901, "twice"), (901, "twice")]
    encoded = encode_and_decode(documents(rows), vocabulary)
    got = encoded.collect()
    assert len(got) == len(rows)
    assert sorted(decode_tokens(encoded, vocabulary).select("token_ids", "text").collect()) == sorted(r[1:] for r in got)
    for row in got:
        text = dict(rows).get(row.doc_id) or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert row.token_ids == want, text[:50]
        assert row.text == library.decode(want, skip_special_tokens=False)
    assert encode_texts(documents([]), vocabulary).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_any_text_equals_the_library(vocabulary, library, text):
    ids = encoder(vocabulary).encode([text])
    want = library.encode(text, add_special_tokens=False).ids
    assert ids.to_pylist() == [want]
    assert encoder(vocabulary).decode(ids).to_pylist() == [library.decode(want, skip_special_tokens=False)]
