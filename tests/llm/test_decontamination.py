"""Benchmark items planted in made-up documents."""

from __future__ import annotations

import random

from quayside.llm import decontamination
from quayside.llm.decontamination import drop_contaminated, find_benchmark_items


def words(rng, n):
    """Made-up words, a few of them very frequent."""
    return " ".join(rng.choice(["the", "of", "a"]) if rng.random() < 0.4 else f"w{rng.randint(0, 3000)}" for _ in range(n))


def test_planted_items_are_found(spark, documents):
    rng = random.Random(4)
    items = [(i, f"{words(rng, rng.randint(8, 50))}. {words(rng, rng.randint(2, 9))}") for i in range(70)]
    rows, want = [], set()
    for i in range(150):
        text = words(rng, rng.randint(0, 400))
        if i % 3 == 0:
            item = rng.choice(items)
            text = f"{text} {item[1].upper()}! {words(rng, rng.randint(0, 300))}"
            want.add((i, item[0]))
        rows.append((i, text))
    rows += [(900, None), (901, ""), (902, items[5][1]), (None, "the of")]
    want.add((902, 5))
    held = spark.createDataFrame([*items, (98, None), (99, "")], "item_id int, text string")
    found = find_benchmark_items(documents(rows), held).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all(r.score > 0.99 and r.question_overlap == 1 for r in found)
    clean = drop_contaminated(documents(rows), held)
    assert clean.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert clean.count() == len(rows) - len({d for d, _ in want})


def test_half_an_item_is_no_leak(spark, documents):
    item = " ".join(f"word{i}" for i in range(40))
    held = spark.createDataFrame([(1, item)], "item_id int, text string")
    rows = [(1, " ".join(item.split()[:20])), (2, item.replace("word20 ", "other "))]
    assert [r.doc_id for r in find_benchmark_items(documents(rows), held).collect()] == [2]
    assert find_benchmark_items(documents([]), held).count() == 0
    assert find_benchmark_items(documents(rows), held.limit(0)).count() == 0


def test_items_with_one_word_replaced_are_found(spark, documents):
    question, answer = [f"q{i}" for i in range(14)], [f"a{i}" for i in range(6)]  # a made-up item
    held = spark.createDataFrame([(1, f"{' '.join(question)}. {' '.join(answer)}")], "item_id int, text string")
    rows = []
    for k in range(20):
        words = [*question, *answer]
        words[k] = "other"
        rows.append((k, f"before it {' '.join(words)} after it"))
    rows += [(50, " ".join([*question, *reversed(answer)])), (51, " ".join(question))]
    assert sorted(r.doc_id for r in find_benchmark_items(documents(rows), held).collect()) == list(range(20))


def test_rows_without_id_are_dropped_if_they_leak(spark, documents):
    item = " ".join(f"word{i}" for i in range(20))
    held = spark.createDataFrame([(1, item)], "item_id int, text string")
    rows = [(None, f"text with {item}"), (None, "text without"), (3, item), (4, "more text")]
    assert sorted(r.text for r in drop_contaminated(documents(rows), held).collect()) == ["more text", "text without"]


def test_scores_do_not_depend_on_the_number_of_sets(spark, documents, monkeypatch):
    rng = random.Random(5)
    items = [(i, f"{words(rng, rng.randint(20, 50))}. {words(rng, rng.randint(8, 12))}") for i in range(60)]
    held = spark.createDataFrame([*items, (98, None), (99, "")], "item_id int, text string")
    rows = [(i, text.replace(text.split()[3], "other")) for i, text in items]

    def scores():
        return {(r.doc_id, r.item_id): round(r.score, 9) for r in find_benchmark_items(documents(rows), held).collect()}

    whole = scores()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 40)
    assert len(whole) > 30 and min(whole.values()) < 1
    assert scores() == whole
