"""Known secrets against Python's re; random strings against ordinary ones."""

from __future__ import annotations

import random
import re

from quayside.llm.secret_scan import FORMS, find_secrets


def expected(text):
    out = {}
    for k, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        found = re.finditer(pattern, text or "", re.ASCII)
        out[kind] = [(m.start(), k, m.end()) for m in found if len(m[group]) >= least]
    return out


def test_known_forms_and_random_strings(documents):
    # all credentials are made up
    rng = random.Random(11)
    token = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    hexes, upper, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcXYZkqwvj0123456789MNBVC"
    words = ["internationalisation", "the", "counterrevolutionary", "é", "of", "snake_case_identifier"]
    rows = []
    for i in range(200):
        parts = [rng.choice(words) for _ in range(rng.randint(0, 60))]
        if i % 2:
            parts.insert(0, rng.choice([f"password={token(hexes, 18)}", f'token = "{token(hexes, 40)}"', f"AKIA{token(upper, 16)}", f"API_key:{token(mixed, 5)}"]))
        rows.append((i, " ".join(parts)))
    planted = token(mixed, 32)
    rows += [
        (900, None), (901, ""), (902, "password: token: abcdefghij"), (903, "é🙂 secret='x.y-z=12' " * 3), (904, "AKIA" * 9),
        (905, "ſecret=abcdefgh PASSWD=abcdefgh"), (906, f"see {planted} here"), (907, "f" * 23 + " " + "0" * 24), (907, "again"),
    ]
    found = find_secrets(documents(rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id != 907:
            want = expected(dict(rows)[row.doc_id])
            assert {k: [tuple(s) for s in row[k]] for k in FORMS} == want, dict(rows)[row.doc_id]
        if row.doc_id < 900:
            assert not row.random
    assert [tuple(s)[::2] for s in next(r for r in found if r.doc_id == 906).random] == [(4, 36)]
    assert find_secrets(documents([])).count() == 0


def test_ordinary_identifiers_are_left_alone(spark, data_root, documents):
    # made-up paths, dates, numbers and constants against made-up keys, judged by a model of real text
    rng = random.Random(12)
    words = "docs reference python library json connection pool size max retry count user account report month total".split()
    some = lambda n: [rng.choice(words) for _ in range(n)]
    ordinary = ["docs/reference/python/library/json", "2024-01-02-15-30-00", "978-3-16-148410-0-12", "MAX_CONNECTION_POOL_SIZE_2"]
    for _ in range(100):
        ordinary += ["/".join(some(5)), "_".join(some(4)).upper(), "-".join(some(4)), f"{rng.randint(2000, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}_backup_{rng.choice(words)}"]
    chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choice(chars) for _ in range(rng.randint(24, 44))) for _ in range(400)]
    texts = {k: f"see {t} here" for k, t in enumerate(ordinary + keys)}
    corpus = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    docs = corpus.unionByName(documents([(-1 - k, t) for k, t in texts.items()]).select("doc_id", "text"))
    found = {-1 - r.doc_id for r in find_secrets(docs).where("doc_id < 0 and size(random) > 0").collect()}
    assert not found & set(range(4))
    assert len([k for k in found if k < len(ordinary)]) <= 0.01 * len(ordinary)
    assert len([k for k in found if k >= len(ordinary)]) >= 0.95 * len(keys)
