"""Fingerprints of whole, shifted and edited texts."""

from __future__ import annotations

import random

import pyarrow as pa

from quayside.llm.fingerprints import fingerprints, likeness, with_fingerprint, with_likeness


def prose(rng, n):
    """Made-up words."""
    return " ".join("".join(rng.choice("abcdeéfghilmnorst") for _ in range(rng.randint(1, 9))) for _ in range(n))


def test_shifted_text_keeps_its_chunks():
    text = prose(random.Random(2), 2000)
    a, b, c = fingerprints(pa.array([text, "inserted at the start " + text, prose(random.Random(3), 2000)]))
    assert likeness(a, b) > 0.95 and likeness(a, c) == 0.0 and likeness("", a) == 0.0


def test_edited_ends(documents):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randint(0, 300))) for i in range(90)] + [(800, ""), (801, None), (802, "é"), (0, "again")]
    texts = documents(rows)
    edited = with_fingerprint(texts).selectExpr(
        "*", "concat(substring(text, 1, length(text) - length(text) div 4), substring(reverse(text), 1, length(text) div 4)) changed"
    )
    found = with_likeness(with_fingerprint(edited, "changed", "other"), {"near": ("fingerprint", "other")}).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.fingerprint == fingerprints(pa.array([row.text], pa.string()))[0]
        assert 0 <= row.near <= 1
        if row.text and len(row.text) > 500:
            assert row.near > 0.6
    assert with_fingerprint(documents([])).count() == 0
