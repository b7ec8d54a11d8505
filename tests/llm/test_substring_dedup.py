"""Repeated passages against a brute-force scan of all windows."""

from __future__ import annotations

import random
import re

from quayside.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, window):
    """Kept text by document, from a dictionary of every window's first place."""
    first = {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(split):
        for s in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][s : s + window]), (i, s))
    out = {}
    for i, words in split.items():
        gone = set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s : s + window])] != (i, s):
                gone.update(range(s, s + window))
        out[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


def made_up_rows(seed=3, n=160):
    """Made-up documents with shared passages, copies, runs of one word and odd texts."""
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(30)] + ["é", "ß x", "the", "a"]
    shared = [[rng.choice(vocab) for _ in range(rng.randint(8, 60))] for _ in range(6)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(shared) if rng.random() < 0.6 else [rng.choice(vocab) for _ in range(rng.randint(1, 40))]
        rows.append((i * 3 - 40, rng.choice([" ", "\n", "  ", "\t"]).join(words)))
    rows += [(1000, ""), (1001, None), (1002, "same " * 70), (1003, "same " * 71), (1004, "x" * 300 + " y" * 25), (1005, " \n ")]
    rows += [(1006 + k, rows[5][1]) for k in range(5)]
    rng.shuffle(rows)
    return rows


def test_matches_brute_force(documents):
    rows = made_up_rows()
    for window in (20, 5):
        got = {r.doc_id: r for r in remove_repeated_passages(documents(rows).repartition(5), window).collect()}
        want = brute_force(rows, window)
        assert len(got) == len(rows)
        for i, text in want.items():
            assert (got[i].text or "") == text
            assert got[i].n_words - got[i].n_removed == len(re.findall(r"[^\x20\x09-\x0D]+", text))


def test_odd_rows(documents, spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text), (1, text), (None, text), (2, text), (3, None)]
    got = sorted((str(r.doc_id), r.text) for r in remove_repeated_passages(documents(rows)).collect())
    assert got == sorted([("1", text), ("1", text), ("None", text), ("2", ""), ("3", None)], key=str)
    assert remove_repeated_passages(documents([])).count() == 0
