"""Quality scores on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm.language_id import held_out
from quayside.llm.quality import FactorisationMachine, drop_low_quality, features, train_quality_model, with_quality


def test_pair_sum_identity():
    machine = FactorisationMachine(seed=3)
    words, count, figures = features(pa.array(["a few made up words a", "", "b"]))
    got, _ = machine.raw(words, count, figures)
    start = 0
    for row, n in enumerate(count):
        active = [(machine.words[w], 1 / np.sqrt(n)) for w in words[start : start + n]]
        active += list(zip(machine.figures, figures[row]))
        start += n
        want = sum(x * f[0] for f, x in active)
        want += sum(active[i][1] * active[j][1] * (active[i][0][1:] @ active[j][0][1:]) for i in range(len(active)) for j in range(i))
        assert abs(got[row] - want) < 1e-6


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    apart = held_out(F.col("doc_id"), 3, 1)
    machine = train_quality_model(docs, labels.where(~apart))
    scored = with_quality(docs, machine).join(labels.where(apart), "doc_id").select("score", "quality").toPandas()
    right = (scored.score >= 0.5) == (scored.quality == 1)
    assert right.mean() > 0.97
    assert right[scored.quality == 1].mean() > 0.98


def test_odd_rows(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None)], "doc_id bigint, quality int")
    rows = documents([(1, "good words"), (2, "bad"), (3, None), (3, ""), (None, "x" * 5000)]).withColumn("quality", F.lit("kept"))
    scored = with_quality(rows, train_quality_model(rows, labels)).collect()
    assert len(scored) == 5 and all(0 <= r.score <= 1 and r.quality == "kept" for r in scored)
    assert with_quality(documents([]), train_quality_model(documents([]), labels)).count() == 0


def test_without_labels_all_documents_stay(spark, documents):
    docs = documents([(i, f"made up text {i} " * (i % 7)) for i in range(40)])
    for labels in ([], [(1, None)], [(999, 1)]):
        assert drop_low_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int")).count() == 40
