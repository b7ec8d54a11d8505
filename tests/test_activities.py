"""CRM activity reports against their DuckDB check SQL, on two data sizes."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.plans import activities as A

from conftest import assert_matches_sql, rows_of

REPORTS = [
    (A.external_meeting_uids_report, A.EXTERNAL_MEETING_UIDS_SQL),
    (A.external_meetings_per_account, A.EXTERNAL_MEETINGS_PER_ACCOUNT_SQL),
    (A.meetings_per_account_local_day, A.MEETINGS_PER_ACCOUNT_LOCAL_DAY_SQL),
    (A.top_accounts_by_external_meetings, A.TOP_ACCOUNTS_BY_EXTERNAL_MEETINGS_SQL),
    (A.account_activity_summary, A.ACCOUNT_ACTIVITY_SUMMARY_SQL),
    (A.accounts_without_recent_meetings, A.ACCOUNTS_WITHOUT_RECENT_MEETINGS_SQL),
    (A.activity_lookback_cutoff, A.ACTIVITY_LOOKBACK_CUTOFF_SQL),
    (A.activities_within_lookback, A.ACTIVITIES_WITHIN_LOOKBACK_SQL),
    (A.format_activity_times_utc, A.FORMAT_ACTIVITY_TIMES_UTC_SQL),
    (A.activity_type_profile, A.ACTIVITY_TYPE_PROFILE_SQL),
    (A.activity_uid_conflicts, A.ACTIVITY_UID_CONFLICTS_SQL),
    (A.typed_activities, A.TYPED_ACTIVITIES_SQL),
    (A.account_crm_id_conflicts, A.ACCOUNT_CRM_ID_CONFLICTS_SQL),
    (A.participant_email_domains, A.PARTICIPANT_EMAIL_DOMAINS_SQL),
    (A.orphan_participants, A.ORPHAN_PARTICIPANTS_SQL),
    (A.meeting_participant_counts, A.MEETING_PARTICIPANT_COUNTS_SQL),
    (A.account_meeting_gaps, A.ACCOUNT_MEETING_GAPS_SQL),
    (A.participant_domain_mix_per_account, A.PARTICIPANT_DOMAIN_MIX_PER_ACCOUNT_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, size, job, sql):
    data_dir = request.getfixturevalue(size)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_flagship_is_sorted(spark, mid_dir):
    uids = [r.uid for r in A.external_meeting_uids_report(spark, mid_dir).collect()]
    assert uids == sorted(uids) and len(uids) == len(set(uids)) and uids


def test_approx_distinct_within_bound(spark, mid_dir):
    from conftest import sql_rows

    got = dict((r[0], r[1]) for r in rows_of(A.approx_distinct_meetings_per_account(spark, mid_dir)))
    exact = dict(sql_rows(mid_dir, A.EXACT_DISTINCT_MEETINGS_PER_ACCOUNT_SQL))
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_meeting_predicate_edges(spark):
    # made-up rows covering case, spacing and NULL flag variants
    rows = [
        ("a", "Meeting", "TRUE", None, "false", True),
        ("b", " Meeting", "true", None, None, False),
        ("c", "MEETING", "true", "False", "FALSE", True),
        ("d", "meeting", None, None, None, False),
        ("e", "meeting", "yes", None, None, False),
        ("f", "meeting", "true", "yes", None, False),
        ("g", "meeting", "true", "true", None, False),
    ]
    df = spark.createDataFrame(rows, "uid string, activity_type string, external string, deleted string, is_source_hard_deleted string, want boolean")
    out = df.select("uid", A.is_external_meeting().alias("got"), "want").collect()
    assert all(r.got == r.want for r in out), out


def test_local_date_across_dst(spark):
    from quayside.functions import times

    df = spark.createDataFrame([("2022-12-15 07:59:59+00",), ("2023-03-16 06:59:59+00",), ("2023-03-16 07:00:00.5+00",)], "t string")
    got = [r.d for r in df.select(times.local_date(times.parse_utc_timestamp("t"), "America/Los_Angeles").alias("d")).collect()]
    assert got == [dt.date(2022, 12, 14), dt.date(2023, 3, 15), dt.date(2023, 3, 16)]


def test_activity_report_by_type(spark, small_dir):
    acts = A.activities(spark, small_dir)
    calls = A.activity_report(acts, A.REPORT_ACCOUNT, "Call", A.REPORT_START, A.REPORT_END)
    meetings = A.activity_report(acts, A.REPORT_ACCOUNT, "MEETING", A.REPORT_START, A.REPORT_END)
    assert rows_of(meetings) == rows_of(A.external_meeting_uids_report(spark, small_dir))
    assert not set(rows_of(calls)) & set(rows_of(meetings))


@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_partitioned_by_local_month(spark, request, size, scratch):
    data_dir = request.getfixturevalue(size)
    out = A.activities_partitioned_by_local_month(spark, data_dir, f"{scratch}/by_month")
    assert_matches_sql(out, data_dir, A.ACTIVITIES_BY_LOCAL_MONTH_SQL)
