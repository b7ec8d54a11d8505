"""Repeated and edited lines against all pairs of lines."""

from __future__ import annotations

import random

from quayside.llm.line_dedup import drop_repeated_lines, remove_repeated_lines


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    k = 0
    while k < min(len(a), len(b)) and a[k] == b[k]:
        k += 1
    if len(a) == len(b):
        return a[k + 1 :] == b[k + 1 :]
    return a[k + 1 :] == b[k:] if len(a) > len(b) else a[k:] == b[k + 1 :]


def brute_force(rows):
    lines = [(i, p, l.split(" ")) for i, t in sorted(rows) if t is not None for p, l in enumerate(t.split("\n"))]
    gone = set()
    for k, (i, p, a) in enumerate(lines):
        for _, _, b in lines[:k]:
            if len(a) >= 5 and (a == b or min(len(a), len(b)) >= 10 and one_edit(a, b)):
                gone.add((i, p))
                break
    return {i: "\n".join(l for p, l in enumerate(t.split("\n")) if (i, p) not in gone) for i, t in rows if t is not None}


def made_up_rows():
    """Made-up documents of shared, edited and unique lines."""
    rng = random.Random(9)
    shared = [[f"w{rng.randint(0, 60)}" for _ in range(rng.randint(2, 30))] for _ in range(12)]
    rows = []
    for i in range(70):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(shared)) if rng.random() < 0.6 else [f"u{rng.randint(0, 999)}" for _ in range(rng.randint(1, 25))]
            at, kind = rng.randrange(len(line)), rng.randint(0, 5)
            if kind == 1:
                line[at] = f"x{rng.randint(0, 9)}"
            elif kind == 2:
                line.insert(at, "extra")
            elif kind == 3:
                del line[at]
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))
    return rows + [(500, ""), (501, None), (502, "a a a a a a a a a a a a"), (503, "a a a a a a a a a a a"), (504, "\n\n ")]


def test_matches_all_pairs(documents):
    rows = made_up_rows()
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(rows).repartition(4)).collect()}
    want = brute_force(rows)
    assert got.pop(501) is None
    assert got == want


def test_copies_are_dropped_and_other_columns_stay(spark, documents):
    text = "one two three four five six\nshort"
    rows = [(1, text), (2, text), (2, text), (3, "alone in the whole wide table"), (None, text), (4, None), (5, "short")]
    docs = documents(rows).selectExpr("*", "'x' as line", "1 as pos", "2 as h1")
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "5", "None"]
    assert drop_repeated_lines(documents([])).count() == 0


def test_long_lines_with_few_spaces_are_compared(documents):
    lines = ["这是一个没有空格的很长的句子，它在两个文档中完全相同。", "name\tvalue\tunit\tsource\tyear", "https://example.org/a/long/path", "short line"]
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines, "another long-winded sentence"]))]
    got = {r.doc_id: (r.text, r._n_lines, r._n_removed) for r in remove_repeated_lines(documents(rows)).collect()}
    assert got == {1: (rows[0][1], 3, 0), 2: ("short line\nanother long-winded sentence", 4, 3)}


def test_short_lines_of_its_own_keep_a_document(documents):
    licence = "free to use for any purpose at all"
    rows = [(1, f"{licence}\nred"), (2, f"{licence}\nred\nblue\n"), (3, f"{licence}\nblue\nred"), (4, f"{licence}\n \n")]
    kept = {r.doc_id: (r.text, r.n_chars) for r in drop_repeated_lines(documents(rows)).collect()}
    assert kept == {1: (rows[0][1], len(rows[0][1])), 2: ("red\nblue\n", 9)}
