"""Verdict-status model: learns a planted signal, holds its own on real data."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quayside.plans import model
from quayside.plans.feeds import SAMPLE


def test_learns_a_planted_signal(spark):
    # made-up samples whose status follows a word in the analysis report
    rng = random.Random(7)
    words = {0: "benign", 1: "dropper", 2: "worm", 3: "ransom"}
    rows = []
    for i in range(800):
        status = rng.randrange(4)
        report = f"{words[status]} {rng.choice(['x', 'y', 'z'])} trace{rng.randrange(50)}"
        values = dict.fromkeys(SAMPLE.payload)
        values.update(sha256=f"h{i}", mid=str(i), status=str(status), analysis=report,
                      update_date="2022-01-01 00:00:00", family="fam", size=str(rng.randrange(1000)))
        rows.append(tuple(values[c] for c in SAMPLE.payload))
    samples = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SAMPLE.payload))
    empty = spark.createDataFrame([], "mid string, matched_signatures bigint, categories array<string>")
    frame = model.model_frame(samples, empty)
    fitted, _, holdout = model.fit_status_model(frame)
    assert model.accuracy(model.score(fitted, holdout)) > 0.9


def test_scores_every_current_sample(spark, small_dir):
    out = model.sample_status_model(spark, small_dir)
    latest = spark.read.parquet(f"{small_dir}/malware_samples.parquet").select("sha256").distinct().count()
    assert out.count() == latest
    assert {r.split for r in out.select("split").distinct().collect()} <= {"train", "holdout", "unlabelled"}
    assert out.where(F.col("confidence").isNull() | (F.col("confidence") < 0.25)).count() == 0
    holdout = out.where("split = 'holdout'")
    majority = holdout.groupBy("status").count().orderBy(F.desc("count")).first()[1] / holdout.count()
    assert model.accuracy(holdout) >= majority - 0.1
