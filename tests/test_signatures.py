"""Signature upkeep against SQL and brute force."""

from __future__ import annotations

import random

import pytest

from quayside.plans import signatures as S

from conftest import assert_matches_sql, rows_of

REPORTS = [
    (S.redundant_signatures, S.REDUNDANT_SIGNATURES_SQL),
    (S.attribute_missing_families, S.ATTRIBUTE_MISSING_FAMILIES_SQL),
    (S.sample_detection_report, S.SAMPLE_DETECTION_REPORT_SQL),
    (S.orphan_link_trend, S.ORPHAN_LINK_TREND_SQL),
    (S.protection_per_version, S.PROTECTION_PER_VERSION_SQL),
    (S.detections_as_exported, S.DETECTIONS_AS_EXPORTED_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, size, job, sql):
    data_dir = request.getfixturevalue(size)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_covered_signatures_with_a_hot_one(spark):
    rng = random.Random(4)
    matched = {f"s{k}": {f"m{rng.randrange(400)}" for _ in range(rng.randint(1, 60))} for k in range(40)}
    matched["hot"] = {f"m{k}" for k in range(400)} - {"m7"}
    for k in range(20):  # nearly contained in another one, at and around the limit
        base = sorted(matched[f"s{k}"])
        matched[f"c{k}"] = set(base[: max(1, len(base) * rng.choice([90, 50]) // 100)]) | {f"m{rng.randrange(400)}" for _ in range(k % 4)}
    matched["twin"] = set(matched["s1"])
    pairs = spark.createDataFrame([(m, s) for s, held in matched.items() for m in held], "mid string, sid string")
    want = [
        (a, b, len(x), len(x & y), round(len(x & y) / len(x), 6))
        for a, x in matched.items() for b, y in matched.items() if a != b and 10 * len(x & y) >= 9 * len(x)
    ]
    assert rows_of(S.covered_signatures(pairs)) == sorted(want)


def test_votes_less_the_usual_share(spark):
    # "all" matches everything and says nothing; "few" speaks for b although a is commoner
    rows = [("1", " A "), ("2", "a"), ("3", "a"), ("4", "B"), ("5", None), ("6", ""), ("7", "  "), ("5", None)]
    links = [(str(m), "all") for m in range(1, 8)] + [("4", "few"), ("5", "few"), ("7", "unseen")]
    got = S.attribute_families(spark.createDataFrame(rows, "mid string, family string"), spark.createDataFrame(links, "mid string, sid string"))
    assert [(r.mid, r.family, None if r.score is None else str(r.score)) for r in got.orderBy("mid").collect()] == [
        ("5", "b", "0.750000000"), ("6", None, None), ("7", None, None)
    ]


def test_votes_for_the_samples_of_a_common_signature_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(S, "ASKED_TOGETHER", 7)
    rows = [(f"n{k}", "a" if k % 4 else "b") for k in range(40)] + [("other", "b")] * 2 + [(f"u{k}", None) for k in range(100)]
    pairs = [(m, "common") for m, _ in rows if m != "other"]
    got = S.attribute_families(spark.createDataFrame(rows, "mid string, family string"), spark.createDataFrame(pairs, "mid string, sid string"))
    assert {(r.family, str(r.score)) for r in got.collect()} == {("a", "0.018292683")}
    assert got.count() == 100


def test_value_in_force_and_latest_value_come_from_one_join(spark):
    versions = spark.createDataFrame([("k", None, "x"), ("k", 5, None), ("k", 9, "z"), ("late", 5, "y")], "key string, since int, status string")
    asked = [("k", None), ("k", 4), ("k", 5), ("k", 8), ("k", 9), ("late", None), ("late", 4), ("late", 6), ("gone", 6), (None, 6)]
    met = S.with_value_at(spark.createDataFrame(asked, "key string, at int"), versions, "key", "status", "at")
    want = [None, "x", None, None, "z", None, None, "y", None, None]
    latest = {"k": "z", "late": "y"}
    assert sorted(map(tuple, met.collect()), key=repr) == sorted(((k, t, v, latest.get(k)) for (k, t), v in zip(asked, want)), key=repr)
    assert met._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_package_is_filled_greedily(spark, request, size):
    data_dir = request.getfixturevalue(size)
    known = {r.sid for r in S.signatures(spark, data_dir).collect()}
    matched: dict[str, set] = {}
    for r in S.links(spark, data_dir).collect():
        if r.mid is not None and r.sid in known:
            matched.setdefault(r.sid, set()).add(r.mid)
    want, seen = [], set()
    while len(want) < 100:
        sid = min(matched, key=lambda s: (-len(matched[s] - seen), s))
        new = len(matched[sid] - seen)
        if not new:
            break
        seen |= matched[sid]
        want.append((len(want) + 1, sid, new, len(seen)))
    assert [tuple(r) for r in S.signature_package_selection(spark, data_dir).orderBy("position").collect()] == want
