"""Whitened embeddings against plain numpy and exact integer arithmetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.whitening import cross_products, fit_whitening, identity_error, whitened_embeddings, with_whitened

SCHEMA = "vec_id bigint, embedding array<float>"


def whole(vector) -> list[int]:
    return [math.floor(1024 * float(np.float32(c))) + 100_000 for c in vector]


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 5).flatmap(lambda d: st.lists(st.lists(st.integers(-(2**51), 2**51), min_size=d, max_size=d), min_size=1, max_size=140)))
def test_cross_products_are_exact(rows):
    got = cross_products(np.array(rows, np.int64))
    for a in range(len(rows[0])):
        for b in range(len(rows[0])):
            assert got[a, b] == sum(r[a] * r[b] for r in rows)


@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_equals_plain_whitening(spark, request, size):
    folder = request.getfixturevalue(size)
    held = {r.vec_id: whole(r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding is not None}
    n, x = len(held), np.array(list(held.values()))
    sums = x.sum(0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    got = whitened_embeddings(spark, folder).toPandas()
    assert len(got) == 8 * n and set(got.n) == {n}
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-8
    deviation = dict(zip(held, [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]))
    assert all(deviation[r.vec_id] == r.deviation for r in got.itertuples())
    for k in range(1, 9):
        part = got[got.component == k].set_index("vec_id").loc[list(held)]
        want = centred @ axes[:, -k] / np.sqrt(values[-k])
        assert min(abs(part.whitened - want).max(), abs(part.whitened + want).max()) < 1e-6
        assert np.allclose(part.explained, values[-k] / np.trace(covariance), rtol=1e-9)


def test_odd_rows(spark):
    rng = random.Random(2)
    good = [(i, [rng.gauss(0, 1) for _ in range(3)]) for i in range(40)]
    odd = [(100, None), (101, []), (102, [1.0, None, 2.0]), (103, [math.nan] * 3), (104, [math.inf, 0.0, 0.0]), (105, [1.0, 2.0]), (None, [9.0, -9.0, 9e8]), good[0]]
    vectors = spark.createDataFrame(good + odd, SCHEMA).selectExpr("*", "1 as whitened", "2 as deviation")
    model = fit_whitening(vectors)
    rows = with_whitened(vectors, model).collect()
    kept = good + [good[0], (None, [9.0, -9.0, 9e8])]
    assert model.n == len(rows) == 42
    sums = [sum(c) for c in zip(*(whole(v) for _, v in kept))]
    want = sorted(sum((42 * c - s) ** 2 for c, s in zip(whole(v), sums)) for _, v in kept)
    assert sorted(int(r.deviation) for r in rows) == want
    assert identity_error(vectors, model) < 1e-4


def test_vectors_without_spread(spark):
    vectors = spark.createDataFrame([(i, [0.5, float(i % 2)]) for i in range(6)], SCHEMA)
    model = fit_whitening(vectors)
    assert np.allclose(model.explained, [1, 0])
    assert all(abs(abs(r.whitened[0]) - 1) < 1e-9 and r.whitened[1] is None for r in with_whitened(vectors, model).collect())
    alike = spark.createDataFrame([(1, [0.5]), (2, [0.5])], SCHEMA)
    assert [r.whitened for r in with_whitened(alike, fit_whitening(alike)).collect()] == [[None], [None]]
    assert identity_error(alike, fit_whitening(alike)) == 0
    assert fit_whitening(spark.createDataFrame([(1, None)], SCHEMA)) is None
