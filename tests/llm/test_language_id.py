"""Language predictions on made-up languages."""

from __future__ import annotations

import random

from quayside.llm.language_id import predict_languages, train_language_model

SYLLABLES = {"aa": ["the", "ing", "ou", "er", "wh"], "bb": ["ció", "ñ", "as", "que", "rr"], "cc": ["sch", "ung", "ü", "ein", "ß"]}


def text(rng, lang):
    """Made-up words of one language's syllables."""
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(3, 200)))


def test_held_out_accuracy(spark):
    rng = random.Random(12)
    schema = "doc_id bigint, text string, lang string, score string"
    rows = [(i, text(rng, lang), lang, "x") for i in range(600) for lang in [rng.choice("abc") * 2]]
    odd = [(1000, None, "aa", None), (1001, "", "bb", None), (1002, "123 !? 5", None, None), (1002, "the thing", None, None)]
    network = train_language_model(spark.createDataFrame(rows[:300] + odd, schema))
    assert network.classes == ["aa", "bb", "cc"]
    found = predict_languages(spark.createDataFrame(rows[300:] + odd, schema), network).collect()
    assert len(found) == 304 and all(0 <= r.score <= 1 for r in found)
    want = {r[0]: r[2] for r in rows}
    assert sum(r.lang_pred == want[r.doc_id] for r in found if r.doc_id < 1000) >= 0.98 * 300
    assert sorted(r.lang_pred for r in found if r.doc_id >= 1000)[-3:] == ["und"] * 3
    empty = spark.createDataFrame([], schema)
    assert predict_languages(empty, network).count() == 0
    assert predict_languages(spark.createDataFrame(odd, schema), train_language_model(empty)).first().lang_pred == "und"
