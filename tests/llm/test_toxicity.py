"""Toxicity scores on labelled and on made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm.language_id import held_out
from quayside.llm.toxicity import RANK, TermMachine, document_toxicity, hashed_terms, toxicity_scores, train_toxicity_model


def batch(texts):
    return pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])


def made_up_posts(count: int, seed: int):
    """Made-up posts: toxic only where the mild insult and the group stand together."""
    rng = random.Random(seed)
    texts, toxic = [], []
    for k in range(count):
        words = [rng.choice("we met them near a small town on some day with rain".split()) for _ in range(30)]
        marks = [["silly"] * 2, ["islanders"] * 2, ["silly", "islanders"], []][k % 4]
        for mark in marks:
            words[rng.randrange(30)] = mark
        texts.append(" ".join(words))
        toxic.append("silly" in words and "islanders" in words)
    return texts, np.array(toxic)


def test_pairs_of_terms_count():
    machine = TermMachine()
    machine.train(batch(made_up_posts(800, 1)[0]), made_up_posts(800, 1)[1])
    texts, toxic = made_up_posts(400, 2)
    assert ((machine.scores(pa.array(texts)) >= 0.5) == toxic).mean() > 0.98


def test_score_equals_the_sum_over_all_pairs():
    texts, toxic = made_up_posts(100, 3)
    machine = TermMachine()
    machine.train(batch(texts), toxic, steps=20)
    text = "Silly, silly islanders; a rainy-day TOWN"
    terms, _, words = hashed_terms(pa.array([text]))
    slots, counts = np.unique([machine.slot[t] for t in terms if machine.slot[t] >= 0], return_counts=True)
    values = [min(n * 100 / words[0], 3) for n in counts]
    want = machine.bias[0] + sum(x * machine.weight[s] for s, x in zip(slots, values))
    for i in range(len(slots)):
        for j in range(i):
            want += values[i] * values[j] * sum(machine.vector[slots[i], k] * machine.vector[slots[j], k] for k in range(RANK))
    assert abs(machine.scores(pa.array([text]))[0] - 1 / (1 + np.exp(-want))) < 1e-9


def test_held_out_accuracy(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").toPandas()
    found = scored.predicted == 1
    assert found[scored.toxic == 1].mean() > 0.9
    assert found[scored.toxic == 0].mean() < 0.01


def test_odd_rows(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, None), (None, 1)], "doc_id bigint, toxic int").withColumn("text", F.lit("x"))
    rows = documents([(1, "bad words"), (2, "good words"), (3, None), (4, ""), (4, ""), (None, "x " * 50_000)]).withColumn("score", F.lit("extra"))
    scored = toxicity_scores(rows, train_toxicity_model(rows, labels)).collect()
    assert len(scored) == 6 and all(0 <= r.score <= 1 for r in scored)
    assert toxicity_scores(documents([]), train_toxicity_model(documents([]), labels)).count() == 0


def test_without_both_classes_every_text_is_clean(spark, documents):
    docs = documents([(i, f"made up text {i}") for i in range(10)])
    for labels in ([], [(1, 1)], [(1, 0), (2, 0)], [(1, None)]):
        known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
        assert {r.score for r in toxicity_scores(docs, train_toxicity_model(docs, known)).collect()} == {0.0}
