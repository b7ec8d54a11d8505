"""Target-like sampling against a plain loop over all words."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm.target_sampling import draw_like_target, feature_buckets

SEPARATOR = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text: str | None) -> list[int]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in SEPARATOR.split(lower) if w]
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return [zlib.crc32(run.encode()) % 10_000 for run in runs]


def plain_draw(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    features = [plain_features(text) for _, text in docs]
    s, t = Counter(b for f in features for b in f), Counter(b for text in target for b in plain_features(text))
    every, wanted = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (every + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in range(10_000)]
    rows = []
    for (i, _), own in zip(docs, features):
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(order[: 25 * len(order) // 100], 1)}
    return sorted(r + (rank.get(r[0]),) for r in rows)


def test_equals_plain_loop(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    target = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    got = sorted(map(tuple, draw_like_target(docs, target).collect()))
    assert got == plain_draw([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])


def test_equal_scores_go_to_smaller_ids(spark, documents):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("abcdefgh") for _ in range(rng.randint(15, 40)))) for i in range(-3000, 3000)]
    target = spark.createDataFrame([("a b c",), (None,)], "text string")
    got = sorted(map(tuple, draw_like_target(documents(rows), target).collect()), key=lambda r: r[0])
    assert got == plain_draw(rows, ["a b c", None])
    assert len({r[3] for r in got}) < len(got)  # some scores tie


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from("aB z-\n\x7f")), max_size=60))
def test_any_text_has_the_plain_features(text):
    assert sorted(feature_buckets(text)) == sorted(plain_features(text))


def test_odd_rows(spark, documents):
    target = spark.createDataFrame([], "text string")
    rows = documents([(1, None), (2, ""), (3, "!!"), (4, "word " * 100_000), (5, "x" * 100_000), (None, "a " * 50), (6, "b " * 50), (6, "b " * 50)])
    got = draw_like_target(rows.withColumns({"rank": F.lit(9), "features": F.lit("own")}), target).collect()
    assert len(got) == 8
    assert {r.doc_id: r.n_features for r in got} == {1: 0, 2: 0, 3: 0, 4: 199_999, 5: 1, None: 99, 6: 99}
    assert all((r.score is None and r["rank"] is None) for r in got if r.doc_id is None)
    assert draw_like_target(documents([]), target).count() == 0
