"""CRM activity reporting: meetings per account, lookbacks, profiles and checks.

Raw activity rows carry their instant as text with a ``+00`` suffix and their
flags as free-form boolean text.  Every job here parses them the same way:

* instant: the text without its trailing zero offset, read as UTC wall-clock
  time with an optional fraction (``timestamp_ntz``); unreadable text is NULL;
* local date: the instant's calendar date in a named zone, DST-aware;
* an external, undeleted meeting: lower-cased type equal to ``meeting`` (no
  trimming), ``external`` true in any case, and both delete flags NULL or
  false in any case.

Distinct counts per account use Spark's two-level distinct aggregation, whose
first shuffle is keyed on (account, uid): one account holding a large share of
the rows is spread over many tasks before its per-account total is combined.

Each job has DuckDB SQL beside it that states the same result over the same
tables, used by the test suite as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import numbers, text, times
from quayside.operators import filters, relational
from quayside.sinks import files as file_sinks
from quayside.session import run_folder
from quayside.sources.tables import read_data_table, read_query

# Report parameters: the reporting account, the local date range (inclusive)
# and the zone whose calendar the dates are in.
REPORT_ACCOUNT = "0018c00002ZzHotAAA"
REPORT_START = "2022-12-15"
REPORT_END = "2023-03-15"
REPORT_ZONE = "America/Los_Angeles"
# Lookback parameters: the as-of date and the window length in days.
LOOKBACK_AS_OF = "2023-06-30"
LOOKBACK_DAYS = 90
TOP_ACCOUNTS = 20
# HLL sketch size (log2 of buckets): about 0.8% relative standard error, and
# exact for small groups.
HLL_LG_K = 14

DELETE_FLAGS = ("deleted", "is_source_hard_deleted")


# ---------------------------------------------------------------- expressions

def activity_instant(c: str = "activity_timestamp") -> Column:
    """The activity instant (UTC ``timestamp_ntz``) parsed from its text."""
    return times.parse_utc_timestamp(c)


def is_external_meeting() -> Column:
    """An external, undeleted meeting row."""
    cond = (F.lower(F.col("activity_type")) == "meeting") & numbers.flag_is_true("external")
    for f in DELETE_FLAGS:
        cond = cond & numbers.flag_is_not_true(f)
    return cond


def activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw activity extract of a data folder."""
    return read_data_table(spark, data_dir, "crm_activities")


def external_meetings(acts: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Qualifying meeting rows with ``activity_at`` and ``local_date`` added."""
    return (
        acts.where(is_external_meeting())
        .withColumn("activity_at", activity_instant())
        .withColumn("local_date", times.local_date("activity_at", zone))
    )


# ------------------------------------------------------------------- reports

def activity_report(
    acts: DataFrame,
    account: str,
    activity_type: str,
    start: str,
    end: str,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Sorted distinct uids of one account's external, undeleted activities of
    a type (compared lower-cased, untrimmed) whose local date lies in
    ``start..end`` (inclusive) in ``zone``.

    The account test is a bare-column equality, pushed into the scan.
    """
    rows = filters.filter_equals(acts, "account_crm_id", account)
    rows = filters.filter_equals_ignore_case(rows, "activity_type", activity_type)
    rows = filters.filter_flag_true(rows, "external")
    rows = filters.filter_not_deleted(rows, DELETE_FLAGS)
    rows = rows.where(filters.in_local_date_range(activity_instant(), zone, start, end))
    return relational.sort_rows(relational.distinct_keys(rows, ["uid"]), ["uid"])


def external_meeting_uids(
    acts: DataFrame, account: str, start: str, end: str, zone: str = REPORT_ZONE
) -> DataFrame:
    """Sorted distinct uids of one account's external, undeleted meetings whose
    local date lies in ``start..end``."""
    return activity_report(acts, account, "meeting", start, end, zone)


def external_meeting_uids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: distinct uids of the reporting account's external,
    undeleted meetings over the report's Los Angeles date range, sorted."""
    return external_meeting_uids(activities(spark, data_dir), REPORT_ACCOUNT, REPORT_START, REPORT_END, REPORT_ZONE)


def external_meetings_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct external, undeleted meetings per account over the report range."""
    acts = activities(spark, data_dir)
    rows = acts.where(is_external_meeting() & F.col("account_crm_id").isNotNull())
    rows = rows.where(filters.in_local_date_range(activity_instant(), REPORT_ZONE, REPORT_START, REPORT_END))
    return rows.groupBy("account_crm_id").agg(F.countDistinct("uid").alias("meeting_count"))


def meetings_per_account_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct external, undeleted meetings per account by local date."""
    rows = external_meetings(activities(spark, data_dir))
    rows = rows.where(F.col("account_crm_id").isNotNull() & F.col("local_date").isNotNull())
    return rows.groupBy("account_crm_id", "local_date").agg(F.countDistinct("uid").alias("meeting_count"))


def top_accounts_by_external_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts with the most distinct external, undeleted meetings."""
    acts = activities(spark, data_dir)
    per = (
        acts.where(is_external_meeting() & F.col("account_crm_id").isNotNull())
        .groupBy("account_crm_id")
        .agg(F.countDistinct("uid").alias("meeting_count"))
    )
    ranked = relational.top_n(per, TOP_ACCOUNTS, [F.col("meeting_count").desc(), F.col("account_crm_id").asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int")).select("rank", "account_crm_id", "meeting_count")


def approx_distinct_meetings_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct external, undeleted meetings per account, all time.

    Each task folds its rows into a fixed-size HLL sketch per account before
    the shuffle, so the exchanged data is bounded by accounts times sketch
    size, whatever an account's share of the rows.
    """
    acts = activities(spark, data_dir)
    rows = acts.where(is_external_meeting() & F.col("account_crm_id").isNotNull())
    return rows.groupBy("account_crm_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("uid").isNotNull(), F.xxhash64("uid")), HLL_LG_K)).cast("double").alias("approx_meetings")
    )


def account_meeting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: distinct local days with an external, undeleted meeting,
    the first and last such day, and the longest gap in days between two
    consecutive meeting days (NULL with a single day).

    Rows are reduced to distinct (account, local day) pairs before the
    per-account window, so the window never holds more rows than the account
    has meeting days, whatever its share of the activity rows.
    """
    days = (
        external_meetings(activities(spark, data_dir))
        .where(F.col("account_crm_id").isNotNull() & F.col("local_date").isNotNull())
        .select("account_crm_id", "local_date")
        .distinct()
    )
    w = Window.partitionBy("account_crm_id").orderBy("local_date")
    gaps = days.withColumn("gap", F.datediff("local_date", F.lag("local_date").over(w)))
    return gaps.groupBy("account_crm_id").agg(
        F.count(F.lit(1)).alias("meeting_days"),
        F.min("local_date").alias("first_meeting_day"),
        F.max("local_date").alias("last_meeting_day"),
        F.max("gap").alias("longest_gap_days"),
    )


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CRM account row: activity rows, distinct uids and the latest instant.

    Activities are aggregated per account id before the join, so the join sees
    one row per id on the activity side.
    """
    accounts = read_data_table(spark, data_dir, "crm_accounts").select("id", "account_crm_id")
    per = activities(spark, data_dir).groupBy("account_crm_id").agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.countDistinct("uid").alias("distinct_uids"),
        F.max(activity_instant()).alias("last_activity_at"),
    )
    joined = accounts.join(per, "account_crm_id", "left")
    return joined.select(
        "id",
        "account_crm_id",
        F.coalesce("activity_rows", F.lit(0)).cast("bigint").alias("activity_rows"),
        F.coalesce("distinct_uids", F.lit(0)).cast("bigint").alias("distinct_uids"),
        "last_activity_at",
    )


def accounts_without_recent_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with no external, undeleted meeting since the lookback cutoff,
    with their last such meeting (NULL if none)."""
    cutoff = times.lookback_start(LOOKBACK_AS_OF, LOOKBACK_DAYS, REPORT_ZONE)
    last = (
        external_meetings(activities(spark, data_dir))
        .groupBy("account_crm_id")
        .agg(F.max("activity_at").alias("last_meeting_at"))
    )
    accounts = read_data_table(spark, data_dir, "crm_accounts").select("account_crm_id").distinct()
    joined = accounts.join(last, "account_crm_id", "left")
    return joined.where(F.col("last_meeting_at").isNull() | (F.col("last_meeting_at") < cutoff))


def activity_lookback_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local activity date, the UTC instant where a lookback window starts."""
    days = (
        activities(spark, data_dir)
        .select(times.local_date(activity_instant(), REPORT_ZONE).alias("local_date"))
        .where(F.col("local_date").isNotNull())
        .distinct()
    )
    return days.withColumn("cutoff_utc", times.lookback_start(F.col("local_date"), LOOKBACK_DAYS, REPORT_ZONE))


def activities_within_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows at or after the start of a UTC lookback from the as-of date."""
    acts = activities(spark, data_dir)
    timed = acts.withColumn("_qs_at", activity_instant())
    return filters.filter_within_days(timed, "_qs_at", LOOKBACK_AS_OF, LOOKBACK_DAYS, "UTC").drop("_qs_at")


def format_activity_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each activity instant as UTC text to the millisecond, 24-hour clock."""
    acts = activities(spark, data_dir)
    return acts.select("uid", "activity_timestamp", times.format_utc(activity_instant()).alias("formatted"))


def activity_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct activities per exact activity_type spelling."""
    acts = activities(spark, data_dir)
    per = acts.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("uid").alias("distinct_uids")
    )
    return per.select("activity_type", text.normalised_key("activity_type").alias("normalised"), "rows", "distinct_uids")


VERSION_COLUMNS = (
    "account_crm_id", "activity_timestamp", "activity_type", "external",
    "deleted", "is_source_hard_deleted", "lead_id",
)


def activity_uid_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity ids whose synced rows disagree: more than one distinct version.

    Versions are counted by grouping on (uid, version) first, which treats NULL
    as equal to NULL and pre-aggregates repeated rows before the per-uid step.
    """
    acts = activities(spark, data_dir)
    versions = acts.groupBy("uid", *VERSION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per = versions.groupBy("uid").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("version_count")
    )
    return per.where(F.col("version_count") > 1)


def conform_activities(acts: DataFrame) -> DataFrame:
    """Typed activity rows: instant as ``timestamp_ntz``, flags as booleans."""
    return acts.select(
        "uid",
        "lead_id",
        "account_crm_id",
        activity_instant().alias("activity_at"),
        "activity_type",
        numbers.parse_flag("external").alias("external"),
        numbers.parse_flag("deleted").alias("deleted"),
        numbers.parse_flag("is_source_hard_deleted").alias("is_source_hard_deleted"),
    )


def typed_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity rows conformed to typed columns; text stays unchanged."""
    return conform_activities(activities(spark, data_dir))


def activities_partitioned_by_local_month(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Write typed activities to ``dst`` partitioned by Los Angeles calendar
    month (``YYYY-MM``), replacing the folder, and return it as read back.
    Without ``dst`` a fresh folder under the shared checkpoint folder is used."""
    dst = dst or run_folder(spark, "activities-by-local-month")
    typed = conform_activities(activities(spark, data_dir))
    out = typed.withColumn(
        "local_month", F.date_format(times.local_date("activity_at", REPORT_ZONE), "yyyy-MM")
    )
    file_sinks.write_parquet(out, dst, partition_by=["local_month"])
    return spark.read.parquet(dst).withColumn("local_month", F.col("local_month").cast("string"))


def account_crm_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM ids carried by more than one account row, with those rows' ids.

    Ids are only gathered for keys already known to repeat, so the arrays hold
    exactly the conflicting rows.
    """
    accounts = read_data_table(spark, data_dir, "crm_accounts")
    repeated = accounts.groupBy("account_crm_id").count().where(F.col("count") >= 2).select("account_crm_id")
    rows = accounts.join(relational.per_key_side(repeated), "account_crm_id", "left_semi")
    return rows.groupBy("account_crm_id").agg(
        F.count(F.lit(1)).alias("account_count"), F.sort_array(F.collect_list("id")).alias("ids")
    )


def participant_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants per e-mail domain; malformed addresses group under NULL."""
    parts = read_data_table(spark, data_dir, "activity_participants")
    return parts.groupBy(text.email_domain("email").alias("domain")).agg(F.count(F.lit(1)).alias("participants"))


def activity_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct activity ids of the extract, as ``activity_uid``."""
    return activities(spark, data_dir).select(F.col("uid").alias("activity_uid")).distinct()


def orphan_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participant rows whose activity is missing from the activity extract."""
    parts = read_data_table(spark, data_dir, "activity_participants")
    uids = relational.per_key_side(activity_uids(spark, data_dir))
    return parts.join(uids, "activity_uid", "left_anti").select(*parts.columns)


def meeting_participant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants per existing activity, split into internal and external.

    Participants are aggregated per activity first; only the aggregate is
    matched against the activity ids.
    """
    parts = read_data_table(spark, data_dir, "activity_participants")
    low = F.lower(F.col("is_internal"))
    per = parts.groupBy("activity_uid").agg(
        F.count(F.lit(1)).alias("participants"),
        F.count(F.when(low == "true", 1)).alias("internal"),
        F.count(F.when(low == "false", 1)).alias("external"),
    )
    return per.join(activity_uids(spark, data_dir), "activity_uid", "left_semi")


def participant_domain_mix_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and participant e-mail domain: participants of the
    account's external, undeleted meetings, split into internal and external.

    Meetings are reduced to distinct (uid, account) pairs first (a re-synced
    activity can name more than one account; it counts for each), and that
    per-key side is prepared so an activity with very many participants can
    be joined by several tasks.
    """
    meetings = relational.per_key_side(
        activities(spark, data_dir)
        .where(is_external_meeting() & F.col("account_crm_id").isNotNull())
        .select(F.col("uid").alias("activity_uid"), "account_crm_id")
        .distinct()
    )
    parts = read_data_table(spark, data_dir, "activity_participants")
    joined = parts.join(meetings, "activity_uid")
    low = F.lower(F.col("is_internal"))
    return joined.groupBy("account_crm_id", text.email_domain("email").alias("domain")).agg(
        F.count(F.lit(1)).alias("participants"),
        F.count(F.when(low == "true", 1)).alias("internal"),
        F.count(F.when(low == "false", 1)).alias("external"),
    )


def materialize_activity_type_counts(spark: SparkSession, table: str) -> DataFrame:
    """Run a statement over the registered ``crm_activities`` catalog table,
    store the result as ``table`` and return it as read back."""
    return read_query(spark, ACTIVITY_TYPE_COUNTS_STATEMENT, materialize_as=table)


ACTIVITY_TYPE_COUNTS_STATEMENT = (
    "SELECT activity_type, COUNT(*) AS n FROM crm_activities GROUP BY activity_type"
)


# ------------------------------------------------------------ DuckDB check SQL
# DuckDB statements over the raw tables (registered as views by name) that
# state what each report returns.

_ACTIVITY_PARSED_SQL = r"""
WITH parsed AS (
  SELECT *,
         TRY_CAST(regexp_replace(activity_timestamp, '\+00(:?00)?$', '') AS TIMESTAMP) AS activity_at,
         lower(activity_type) = 'meeting'
           AND coalesce(lower(external) = 'true', false)
           AND (deleted IS NULL OR lower(deleted) = 'false')
           AND (is_source_hard_deleted IS NULL OR lower(is_source_hard_deleted) = 'false') AS qualifies
  FROM crm_activities
), located AS (
  SELECT *, CAST(timezone('America/Los_Angeles', timezone('UTC', activity_at)) AS DATE) AS local_date
  FROM parsed
)
"""

EXTERNAL_MEETING_UIDS_SQL = _ACTIVITY_PARSED_SQL + """
SELECT DISTINCT uid FROM located
WHERE qualifies AND account_crm_id = '0018c00002ZzHotAAA'
  AND local_date BETWEEN DATE '2022-12-15' AND DATE '2023-03-15'
ORDER BY uid
"""

EXTERNAL_MEETINGS_PER_ACCOUNT_SQL = _ACTIVITY_PARSED_SQL + """
SELECT account_crm_id, count(DISTINCT uid) AS meeting_count FROM located
WHERE qualifies AND account_crm_id IS NOT NULL
  AND local_date BETWEEN DATE '2022-12-15' AND DATE '2023-03-15'
GROUP BY account_crm_id
"""

MEETINGS_PER_ACCOUNT_LOCAL_DAY_SQL = _ACTIVITY_PARSED_SQL + """
SELECT account_crm_id, local_date, count(DISTINCT uid) AS meeting_count FROM located
WHERE qualifies AND account_crm_id IS NOT NULL AND local_date IS NOT NULL
GROUP BY account_crm_id, local_date
"""

TOP_ACCOUNTS_BY_EXTERNAL_MEETINGS_SQL = _ACTIVITY_PARSED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY meeting_count DESC, account_crm_id) AS INTEGER) AS rank,
       account_crm_id, meeting_count
FROM (SELECT account_crm_id, count(DISTINCT uid) AS meeting_count FROM located
      WHERE qualifies AND account_crm_id IS NOT NULL GROUP BY account_crm_id)
ORDER BY meeting_count DESC, account_crm_id
LIMIT 20
"""

EXACT_DISTINCT_MEETINGS_PER_ACCOUNT_SQL = _ACTIVITY_PARSED_SQL + """
SELECT account_crm_id, CAST(count(DISTINCT uid) AS DOUBLE) AS approx_meetings FROM located
WHERE qualifies AND account_crm_id IS NOT NULL
GROUP BY account_crm_id
"""

ACCOUNT_MEETING_GAPS_SQL = _ACTIVITY_PARSED_SQL + """
SELECT account_crm_id, count(*) AS meeting_days, min(local_date) AS first_meeting_day,
       max(local_date) AS last_meeting_day, max(gap) AS longest_gap_days
FROM (SELECT account_crm_id, local_date,
             CAST(local_date - lag(local_date) OVER (PARTITION BY account_crm_id ORDER BY local_date) AS INTEGER) AS gap
      FROM (SELECT DISTINCT account_crm_id, local_date FROM located
            WHERE qualifies AND account_crm_id IS NOT NULL AND local_date IS NOT NULL))
GROUP BY account_crm_id
"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = _ACTIVITY_PARSED_SQL + """
SELECT a.id, a.account_crm_id,
       CAST(count(p.account_crm_id) AS BIGINT) AS activity_rows,
       CAST(count(DISTINCT p.uid) AS BIGINT) AS distinct_uids,
       max(p.activity_at) AS last_activity_at
FROM crm_accounts a LEFT JOIN parsed p ON p.account_crm_id = a.account_crm_id
GROUP BY a.id, a.account_crm_id
"""

ACCOUNTS_WITHOUT_RECENT_MEETINGS_SQL = _ACTIVITY_PARSED_SQL + """
SELECT a.account_crm_id, max(q.activity_at) AS last_meeting_at
FROM (SELECT DISTINCT account_crm_id FROM crm_accounts) a
LEFT JOIN (SELECT account_crm_id, activity_at FROM parsed WHERE qualifies) q
  ON q.account_crm_id = a.account_crm_id
GROUP BY a.account_crm_id
HAVING coalesce(max(q.activity_at) < TIMESTAMP '2023-04-01 07:00:00', true)
"""

ACTIVITY_LOOKBACK_CUTOFF_SQL = _ACTIVITY_PARSED_SQL + """
SELECT local_date,
       timezone('UTC', timezone('America/Los_Angeles', CAST(CAST(local_date - INTERVAL 90 DAY AS DATE) AS TIMESTAMP))) AS cutoff_utc
FROM (SELECT DISTINCT local_date FROM located WHERE local_date IS NOT NULL)
"""

ACTIVITIES_WITHIN_LOOKBACK_SQL = _ACTIVITY_PARSED_SQL + """
SELECT uid, lead_id, account_crm_id, activity_timestamp, activity_type, external, deleted, is_source_hard_deleted
FROM parsed WHERE activity_at >= TIMESTAMP '2023-04-01 00:00:00'
"""

FORMAT_ACTIVITY_TIMES_UTC_SQL = _ACTIVITY_PARSED_SQL + """
SELECT uid, activity_timestamp, strftime(activity_at, '%Y-%m-%d %H:%M:%S.%g') AS formatted FROM parsed
"""

ACTIVITY_TYPE_PROFILE_SQL = r"""
SELECT activity_type,
       lower(regexp_replace(activity_type, '^\s+|\s+$', '', 'g')) AS normalised,
       count(*) AS rows, count(DISTINCT uid) AS distinct_uids
FROM crm_activities GROUP BY activity_type
"""

ACTIVITY_UID_CONFLICTS_SQL = """
SELECT uid, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count
FROM (SELECT uid, account_crm_id, activity_timestamp, activity_type, external, deleted,
             is_source_hard_deleted, lead_id, count(*) AS n
      FROM crm_activities
      GROUP BY uid, account_crm_id, activity_timestamp, activity_type, external, deleted,
               is_source_hard_deleted, lead_id)
GROUP BY uid HAVING count(*) > 1
"""

TYPED_ACTIVITIES_SQL = _ACTIVITY_PARSED_SQL + """
SELECT uid, lead_id, account_crm_id, activity_at, activity_type,
       CASE lower(external) WHEN 'true' THEN true WHEN 'false' THEN false END AS external,
       CASE lower(deleted) WHEN 'true' THEN true WHEN 'false' THEN false END AS deleted,
       CASE lower(is_source_hard_deleted) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_source_hard_deleted
FROM parsed
"""

ACTIVITIES_BY_LOCAL_MONTH_SQL = _ACTIVITY_PARSED_SQL + """
SELECT uid, lead_id, account_crm_id, activity_at, activity_type,
       CASE lower(external) WHEN 'true' THEN true WHEN 'false' THEN false END AS external,
       CASE lower(deleted) WHEN 'true' THEN true WHEN 'false' THEN false END AS deleted,
       CASE lower(is_source_hard_deleted) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_source_hard_deleted,
       strftime(local_date, '%Y-%m') AS local_month
FROM located
"""

ACCOUNT_CRM_ID_CONFLICTS_SQL = """
SELECT account_crm_id, count(*) AS account_count, list_sort(list(id)) AS ids
FROM crm_accounts GROUP BY account_crm_id HAVING count(*) >= 2
"""

PARTICIPANT_EMAIL_DOMAINS_SQL = r"""
SELECT CASE WHEN regexp_full_match(clean, '[^@]+@[^@]+') THEN split_part(clean, '@', 2) END AS domain,
       count(*) AS participants
FROM (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS clean FROM activity_participants)
GROUP BY 1
"""

ORPHAN_PARTICIPANTS_SQL = """
SELECT * FROM activity_participants p
WHERE NOT EXISTS (SELECT 1 FROM crm_activities a WHERE a.uid = p.activity_uid)
"""

MEETING_PARTICIPANT_COUNTS_SQL = """
SELECT activity_uid, count(*) AS participants,
       count(*) FILTER (WHERE lower(is_internal) = 'true') AS internal,
       count(*) FILTER (WHERE lower(is_internal) = 'false') AS external
FROM activity_participants p
WHERE EXISTS (SELECT 1 FROM crm_activities a WHERE a.uid = p.activity_uid)
GROUP BY activity_uid
"""

PARTICIPANT_DOMAIN_MIX_PER_ACCOUNT_SQL = _ACTIVITY_PARSED_SQL + r"""
SELECT m.account_crm_id,
       CASE WHEN regexp_full_match(lower(regexp_replace(p.email, '^\s+|\s+$', '', 'g')), '[^@]+@[^@]+')
            THEN split_part(lower(regexp_replace(p.email, '^\s+|\s+$', '', 'g')), '@', 2) END AS domain,
       count(*) AS participants,
       count(*) FILTER (WHERE lower(p.is_internal) = 'true') AS internal,
       count(*) FILTER (WHERE lower(p.is_internal) = 'false') AS external
FROM activity_participants p
JOIN (SELECT DISTINCT uid, account_crm_id FROM parsed WHERE qualifies AND account_crm_id IS NOT NULL) m
  ON m.uid = p.activity_uid
GROUP BY 1, 2
"""

ACTIVITY_TYPE_COUNTS_SQL = """
SELECT activity_type, count(*) AS n FROM crm_activities GROUP BY activity_type
"""
