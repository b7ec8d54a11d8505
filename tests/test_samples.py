"""Sample, signature and link analytics against DuckDB check SQL or brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quayside.plans import samples as S

from conftest import assert_matches_sql, rows_of, sql_rows

REPORTS = [
    (S.latest_sample_per_hash, S.LATEST_SAMPLE_PER_HASH_SQL),
    (S.dedupe_link_rows, S.DEDUPE_LINK_ROWS_SQL),
    (S.samples_per_signature, S.SAMPLES_PER_SIGNATURE_SQL),
    (S.top_signatures_by_samples, S.TOP_SIGNATURES_BY_SAMPLES_SQL),
    (S.orphan_links, S.ORPHAN_LINKS_SQL),
    (S.family_signature_category_matrix, S.FAMILY_SIGNATURE_CATEGORY_MATRIX_SQL),
    (S.family_daily_new_samples, S.FAMILY_DAILY_NEW_SAMPLES_SQL),
    (S.filetype_size_stats, S.FILETYPE_SIZE_STATS_SQL),
    (S.approx_top_families, S.EXACT_TOP_FAMILIES_SQL),
    (S.duplicate_hash_conflicts, S.DUPLICATE_HASH_CONFLICTS_SQL),
    (S.hash_format_validation, S.HASH_FORMAT_VALIDATION_SQL),
    (S.signature_version_range_check, S.SIGNATURE_VERSION_RANGE_CHECK_SQL),
    (S.signature_category_monthly_share, S.SIGNATURE_CATEGORY_MONTHLY_SHARE_SQL),
    (S.link_fanout_per_sample, S.LINK_FANOUT_PER_SAMPLE_SQL),
    (S.platform_activity_span, S.PLATFORM_ACTIVITY_SPAN_SQL),
    (S.signature_first_match_lag, S.SIGNATURE_FIRST_MATCH_LAG_SQL),
    (S.family_signature_coverage, S.FAMILY_SIGNATURE_COVERAGE_SQL),
    (S.sample_status_by_source, S.SAMPLE_STATUS_BY_SOURCE_SQL),
    (S.signature_revision_churn, S.SIGNATURE_REVISION_CHURN_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, size, job, sql):
    data_dir = request.getfixturevalue(size)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_version_history_matches_sql(spark, request, size):
    data_dir = request.getfixturevalue(size)
    assert_matches_sql(S.sample_version_history(S.samples(spark, data_dir)), data_dir, S.SAMPLE_VERSION_HISTORY_SQL)


def test_approx_distinct_samples_within_bound(spark, mid_dir):
    got = dict(rows_of(S.approx_distinct_samples_per_signature(spark, mid_dir)))
    exact = dict(sql_rows(mid_dir, S.EXACT_DISTINCT_SAMPLES_PER_SIGNATURE_SQL))
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, odd_dir):
    got = {r.filetype: r for r in S.approx_sample_size_quantiles(spark, odd_dir).collect()}
    df = S.samples(spark, odd_dir).where(F.col("size").rlike(r"^[0-9]+\z"))
    groups: dict = {}
    for r in df.select("filetype", F.col("size").cast("bigint").alias("s")).collect():
        groups.setdefault(r.filetype, []).append(r.s)
    assert set(got) == set(groups)
    for ft, sizes in groups.items():
        sizes.sort()
        n = len(sizes)
        assert got[ft].n == n
        slack = max(1, int(0.01 * n))
        for q, v in zip(S.QUANTILES, (got[ft].p50, got[ft].p90, got[ft].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, s in pairs:
        parent[find(("m", m))] = find(("s", s))
    comps: dict = {}
    for node in list(parent):
        if node[0] == "m":
            comps.setdefault(find(node), []).append(node[1])
    return comps


def _numeric_first(v):
    return (0, int(v), v) if v.isdigit() else (1, 0, v)


def test_components_match_union_find(spark):
    # made-up links: two clusters joined through a shared signature, a lone
    # pair, a numeric tie ('007' vs '7') and a non-numeric id
    pairs = [("10", "a"), ("9", "a"), ("9", "b"), ("100", "b"), ("007", "c"), ("7", "c"),
             ("x1", "d"), ("5", "e"), ("x0", "e"), ("200", "f"), ("3", "g"), ("200", "g")]
    edges = spark.createDataFrame(pairs, "mid string, sid string")
    from quayside.operators import graph

    got = {r.mid: (r.cluster_id, r.cluster_size) for r in graph.bipartite_components(edges, "mid", "sid").collect()}
    want = {}
    for members in _union_find_components(pairs).values():
        root = min(members, key=_numeric_first)
        for m in members:
            want[m] = (root, len(set(members)))
    assert got == want


def test_components_on_links(spark, small_dir):
    got = {r.mid: (r.cluster_id, r.cluster_size) for r in S.sample_signature_components(spark, small_dir).collect()}
    pairs = [(r.mid, r.sid) for r in S.links(spark, small_dir).where("mid is not null and sid is not null").collect()]
    want = {}
    for members in _union_find_components(pairs).values():
        members = set(members)
        root = min(members, key=_numeric_first)
        for m in members:
            want[m] = (root, len(members))
    assert got == want


def test_version_history_with_a_hot_key_matches_window(spark):
    from pyspark.sql import Window

    from quayside.operators import versions

    # made-up versions: one key holds most rows, spread over many partitions
    rows = [("hot", i, f"v{i:05d}") for i in range(3000)] + [(f"k{i % 7}", i, f"w{i}") for i in range(200)]
    rows += [(None, 1, "n1"), (None, 2, "n2"), ("k1", None, "tie-null")]
    df = spark.createDataFrame(rows, "k string, t int, p string")
    got = versions.version_history(df, ["k"], [F.col("t"), F.col("p")], F.col("t"))
    w = Window.partitionBy("k").orderBy("t", "p")
    want = df.select(
        "*", F.row_number().over(w).alias("version_no"), F.col("t").alias("valid_from"),
        F.lead("t").over(w).alias("valid_to"), F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
    )
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_upserts_reach_latest_state_and_are_idempotent(spark, request, size, scratch):
    import uuid

    data_dir = request.getfixturevalue(size)
    db = f"u_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    early = F.coalesce(S.version_time() < F.lit("2021-01-01 00:00:00").cast("timestamp_ntz"), F.lit(True))
    samples, sigs, links = S.samples(spark, data_dir), S.signatures(spark, data_dir), S.links(spark, data_dir)
    S.create_sample_state(spark, samples.where(early), f"{db}.s", buckets=8)
    S.latest_signatures(sigs.where(early)).write.format("parquet").saveAsTable(f"{db}.g")
    S.upsert_links(spark, links.where((F.col("id").try_cast("decimal(38,0)") % 2) == 0), f"{db}.l")
    for _ in range(2):
        s_out = S.upsert_samples(spark, samples, f"{db}.s")
        g_out = S.upsert_signatures(spark, sigs, f"{db}.g")
        l_out = S.upsert_links(spark, links, f"{db}.l")
        assert_matches_sql(s_out, data_dir, S.LATEST_SAMPLE_PER_HASH_SQL)
        assert_matches_sql(g_out, data_dir, S.LATEST_SIGNATURE_PER_SID_SQL)
        assert_matches_sql(l_out, data_dir, S.LINK_PER_ID_SQL)


def test_hot_signature_partition_is_split(spark, scratch):
    # made-up feeds: one signature id carries a third of all link rows
    n = 300_000
    links = spark.range(n).select(
        (F.col("id") % 40_000).cast("string").alias("mid"),
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("100003")).otherwise((F.col("id") % 5_000 + 200_000).cast("string")).alias("sid"),
    )
    links.write.parquet(f"{scratch}/sample_signature_links.parquet")
    spark.range(40_000).select(F.col("id").cast("string").alias("mid")).write.parquet(f"{scratch}/malware_samples.parquet")
    spark.range(4_000).select((F.col("id") + 200_000).cast("string").alias("sid")).write.parquet(f"{scratch}/signatures.parquet")
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1048576",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1048576",
    }
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = S.orphan_links(spark, scratch)
        got = out.groupBy("missing").count().collect()
        orphans = dict((r.missing, r["count"]) for r in got)
        out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert "skewed" in plan
    # sids 200000..204999 exist only up to 203999; 100003 never exists
    assert orphans == {"signature": n // 3 + sum(1 for i in range(n) if i % 3 and i % 5_000 >= 4_000)}


def test_components_match_union_find_again(spark, small_dir):
    got = {r.mid: (r.cluster_id, r.cluster_size) for r in S.sample_signature_components(spark, small_dir).collect()}
    pairs = [(r.mid, r.sid) for r in S.links(spark, small_dir).where("mid is not null and sid is not null").collect()]
    want = {}
    for members in _union_find_components(pairs).values():
        members = set(members)
        root = min(members, key=_numeric_first)
        for m in members:
            want[m] = (root, len(members))
    assert got == want
