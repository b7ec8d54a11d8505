"""Near-duplicate classes against all pairs of exact sets."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quayside.llm.similarity_join import keep_one_of_each, near_duplicate_classes


def sets(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Class ids and links between distinct texts, from all pairs."""
    first = {}
    for i, t in sorted(rows):
        first.setdefault(t or "", i)
    parent = {i: i for i in first.values()}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    held, links = [(i, sets(t)) for t, i in first.items()], dict.fromkeys(first.values(), 0)
    for k, (a, one) in enumerate(held):
        for b, two in held[:k]:
            if one and two and len(one & two) / len(one | two) >= 0.8:
                links[a] += 1
                links[b] += 1
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (root(first[t or ""]), links[first[t or ""]]) for i, t in rows}


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randint(0, 9999)}"
    return " ".join(words)


def made_up_rows():
    """Made-up documents: originals, near and exact copies, a common passage, odd texts."""
    rng = random.Random(6)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = []
    for i in range(60):
        text = " ".join(f"w{rng.randint(0, 400)}" for _ in range(rng.randint(3, 300)))
        rows.append(text)
        rows += [edited(rng, text, rng.randint(1, 4)) for _ in range(rng.choice([0, 0, 1, 3]))]
        rows += [text] * rng.choice([0, 0, 2])
    rows += [f"{passage} {' '.join(f'u{rng.randint(0, 4000)}' for _ in range(20))}" for _ in range(80)]
    rows += ["", None, "", "short one", "short one", "short two", " \n", "z " * 500, "z " * 700]
    rng.shuffle(rows)
    return list(enumerate(rows, 10))


def test_classes_match_all_pairs(documents):
    rows = made_up_rows()
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(documents(rows).repartition(4)).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    assert sum(got[i] != want[i] for i in want) <= 0.02 * len(want)


def test_large_group_of_near_copies_is_one_class(documents):
    rng = random.Random(7)
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(0, text)] + [(i, edited(rng, text, 1)) for i in range(1, 400)] + [(i, text) for i in range(400, 600)]
    found = near_duplicate_classes(documents(rows).repartition(6)).collect()
    assert len(found) == 600 and {r.class_id for r in found} == {0}
    kept = keep_one_of_each(documents([*rows, (900, "alone"), (None, "no id")]))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "900", "None"]


@pytest.mark.parametrize("tasks", [1, 4, 8])
def test_copies_that_are_only_near_their_original_are_one_class(documents, tasks):
    rng = random.Random(8)  # made-up copies, alike to the original but not to each other
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(i, text if i == 150 else edited(rng, text, 5)) for i in range(300)]
    found = near_duplicate_classes(documents(rows).repartition(tasks)).collect()
    classes = Counter(r.class_id for r in found)
    assert classes.most_common(1)[0][1] >= 0.98 * len(rows)


def test_every_link_of_a_large_group_counts(documents):
    rng = random.Random(10)  # made-up copies: one edit each, so that all are alike, and a looser group
    text, other = (" ".join(f"{c}{i}" for i in range(200)) for c in "vw")
    rows = [(i, edited(rng, text, 1)) for i in range(700)] + [(i, edited(rng, other, 3)) for i in range(700, 850)]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(documents(rows).repartition(4)).collect()}
    assert got == brute_force(rows)


def test_empty_table(documents):
    assert near_duplicate_classes(documents([])).count() == 0
