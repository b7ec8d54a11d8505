"""Malware sample, signature and link analytics.

Feed values arrive as text exactly as the dump held them.  Keys compare as
exact text; families compare lower-cased without surrounding white space.
A version of a sample (or signature) is ranked by its ``update_date`` read as
``YYYY-MM-DD HH:MM:SS`` (unreadable text ranks lowest), then by its columns in
payload order as binary text with NULL lowest.

The link feed is the largest input and one signature is matched by a tenth of
all links.  Jobs over it aggregate before they join (distinct (mid, sid)
pairs, per-key aggregates with map-side combining) and join only per-key
aggregates of the other feeds; those are prepared with
``relational.per_key_side`` so that adaptive execution can split the hot
key's join partition.  Broadcasts are limited to results of proven size (a
top-k).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import numbers, text, times
from quayside.operators import relational, versions
from quayside.plans.feeds import SAMPLE, SIGNATURE
from quayside.session import run_database
from quayside.sources.tables import read_data_table

TOP_SIGNATURES = 100
HLL_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Heavy hitters: families holding at least this share of all sample rows.
HEAVY_HITTER_SHARE = 0.01


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample feed table of a data folder."""
    return read_data_table(spark, data_dir, "malware_samples")


def signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signature feed table of a data folder."""
    return read_data_table(spark, data_dir, "signatures")


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample-signature link feed table of a data folder."""
    return read_data_table(spark, data_dir, "sample_signature_links")


def version_time(c: str = "update_date") -> Column:
    """Version instant of a row; NULL when unreadable (ranks lowest)."""
    return times.parse_wall_clock(c, fraction=False)


def version_rank(payload) -> Column:
    """Total order of versions: version time, then the payload columns."""
    return F.struct(version_time().alias("_t"), *[F.col(c) for c in payload])


def family_key(c: str = "family") -> Column:
    """A family name lower-cased without surrounding white space."""
    return text.normalised_key(c)


# ------------------------------------------------------------ current state

def latest_samples(df: DataFrame) -> DataFrame:
    """One row per sha256: its latest version."""
    return versions.latest_per_key(df, ["sha256"], version_rank(SAMPLE.payload))


def latest_sample_per_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample feed reduced to its current state, one row per sha256."""
    return latest_samples(samples(spark, data_dir))


def latest_signatures(df: DataFrame) -> DataFrame:
    """One row per sid: its latest revision."""
    return versions.latest_per_key(df, ["sid"], version_rank(SIGNATURE.payload))


def sample_version_history(df: DataFrame) -> DataFrame:
    """Validity history of each sample's distinct versions."""
    return versions.version_history(
        df.dropDuplicates(),
        ["sha256"],
        [version_time(), *[F.col(c) for c in SAMPLE.payload]],
        version_time(),
    )


def write_sample_version_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Build the sample history and save it as ``table`` (replaced); without a
    name, as a table of a fresh database under the shared checkpoint folder."""
    from quayside.sinks.tables import replace_table

    table = table or f"{run_database(spark, 'history')}.sample_history"
    return replace_table(spark, sample_version_history(samples(spark, data_dir)), table)


def create_sample_state(spark: SparkSession, rows: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Create the current-state sample table, keyed by sha256 hash buckets."""
    from quayside.sinks.tables import create_keyed_table

    return create_keyed_table(spark, latest_samples(rows), table, ["sha256"], buckets).select(*SAMPLE.payload)


def create_signature_state(spark: SparkSession, rows: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Create the current-state signature table, keyed by sid hash buckets."""
    from quayside.sinks.tables import create_keyed_table

    return create_keyed_table(spark, latest_signatures(rows), table, ["sid"], buckets).select(*SIGNATURE.payload)


def upsert_samples(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Merge sample rows into the current-state table keyed by sha256; a newer
    or equal version replaces the stored one.  Rerunning changes nothing."""
    from quayside.sinks.tables import merge_latest

    return merge_latest(spark, table, batch.select(*SAMPLE.payload), ["sha256"], version_rank(SAMPLE.payload))


def sync_samples(spark: SparkSession, dump: DataFrame, table: str) -> DataFrame:
    """Bring the current-state sample table in line with a full dump: samples that the dump
    lacks are deleted, all others get its latest version.  Returns the changes."""
    from quayside.sinks.tables import sync_keyed_table

    return sync_keyed_table(spark, table, latest_samples(dump.select(*SAMPLE.payload)), ["sha256"])


def upsert_signatures(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Merge signature rows into the current-state table keyed by sid."""
    from quayside.sinks.tables import merge_latest

    return merge_latest(spark, table, batch.select(*SIGNATURE.payload), ["sid"], version_rank(SIGNATURE.payload))


def upsert_links(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Merge link rows into a link table keyed by link id; among differing rows
    of one id the greatest (sid, mid) stands, so reruns never duplicate."""
    from quayside.sinks.tables import merge_latest

    return merge_latest(spark, table, batch.select("mid", "id", "sid"), ["id"], F.struct("sid", "mid"))


# ------------------------------------------------------------------- links

def dedupe_link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link feed without exact repeated rows (NULL equals NULL)."""
    return relational.drop_duplicate_rows(links(spark, data_dir))


def samples_per_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows and distinct matched samples per signature id."""
    return links(spark, data_dir).groupBy("sid").agg(
        F.count(F.lit(1)).alias("link_rows"), F.countDistinct("mid").alias("distinct_samples")
    )


def sketched(name: str) -> Column:
    """A text column as a sketch takes it: hashed, since sketches skip empty text."""
    return F.when(F.col(name).isNotNull(), F.xxhash64(name))


def approx_distinct_samples_per_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct samples per signature from per-task HLL sketches."""
    rows = links(spark, data_dir).where(F.col("sid").isNotNull())
    return rows.groupBy("sid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(sketched("mid"), HLL_LG_K)).cast("double").alias("approx_samples")
    )


def sid_number_order() -> list[Column]:
    """Signature ids ascending as numbers, then as text."""
    return [numbers.digits_to_number("sid").asc_nulls_last(), F.col("sid").asc()]


def top_signatures_by_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signatures matching the most distinct samples, with current name and
    category.  The top-k is bounded, so it is broadcast to pick out the
    matching signature rows before their latest revision is found."""
    per = (
        links(spark, data_dir)
        .where(F.col("sid").isNotNull())
        .groupBy("sid")
        .agg(F.countDistinct("mid").alias("distinct_samples"))
    )
    top = relational.top_n(per, TOP_SIGNATURES, [F.col("distinct_samples").desc(), *sid_number_order()])
    sigs = signatures(spark, data_dir).join(F.broadcast(top.select("sid")), "sid", "left_semi")
    order = F.struct(version_time().alias("_t"), F.col("name"), F.col("category"))
    latest = sigs.groupBy("sid").agg(F.max_by(F.struct("name", "category"), order).alias("_s"))
    out = top.join(F.broadcast(latest), "sid", "left")
    return out.select(
        F.col("rank").cast("int").alias("rank"), "sid", "distinct_samples", F.col("_s.name").alias("name"),
        F.col("_s.category").alias("category"),
    )


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows whose sample or signature is missing from its feed.

    Each side is reduced to its distinct keys before the join, so a key
    repeated in the feed cannot multiply link rows.
    """
    known_mids = relational.per_key_side(
        samples(spark, data_dir).select("mid").where(F.col("mid").isNotNull()).distinct().withColumn("_s", F.lit(True))
    )
    known_sids = relational.per_key_side(
        signatures(spark, data_dir).select("sid").where(F.col("sid").isNotNull()).distinct().withColumn("_g", F.lit(True))
    )
    # one scan of the links; the partition of a hot or NULL key is split at run time
    flagged = links(spark, data_dir).join(known_mids, "mid", "left").join(known_sids, "sid", "left")
    no_s, no_g = F.col("_s").isNull(), F.col("_g").isNull()
    missing = F.when(no_s & no_g, "both").when(no_s, "sample").when(no_g, "signature")
    return flagged.where(no_s | no_g).select("mid", "id", "sid", missing.alias("missing"))


def family_signature_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matched samples per (normalised family, signature category).

    Links shrink to distinct (mid, sid) pairs first; each feed contributes only
    its distinct (key, attribute) pairs, so every pairing of sample and
    signature rows is counted once per mid.
    """
    pairs = links(spark, data_dir).select("mid", "sid").where(F.col("mid").isNotNull() & F.col("sid").isNotNull()).distinct()
    fams = samples(spark, data_dir).select("mid", family_key().alias("family_key")).distinct()
    cats = relational.per_key_side(signatures(spark, data_dir).select("sid", "category").distinct())
    joined = pairs.join(cats, "sid").join(fams, "mid")
    return joined.groupBy("family_key", "category").agg(F.countDistinct("mid").alias("samples"))


def signature_category_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signature category and creation month of samples: distinct matched
    samples, all distinct samples created that month, and the share.

    A sample's month comes from any of its rows with a readable create_date; a
    sample created in two months counts in both.  Every side is reduced to
    distinct pairs before the joins; the month totals hold one row per month.
    """
    month = F.date_format(times.parse_wall_clock("create_date", fraction=False), "yyyy-MM")
    made = samples(spark, data_dir).select("mid", month.alias("month")).where(F.col("month").isNotNull() & F.col("mid").isNotNull()).distinct()
    totals = made.groupBy("month").agg(F.count(F.lit(1)).alias("month_samples"))
    pairs = links(spark, data_dir).select("mid", "sid").where(F.col("mid").isNotNull() & F.col("sid").isNotNull()).distinct()
    cats = relational.per_key_side(
        signatures(spark, data_dir).select("sid", "category").where(F.col("category").isNotNull()).distinct()
    )
    matched = pairs.join(cats, "sid").select("mid", "category").distinct().join(made, "mid")
    per = matched.groupBy("category", "month").agg(F.countDistinct("mid").alias("matched_samples"))
    out = per.join(totals, "month")
    return out.select(
        "category", "month", "matched_samples", "month_samples",
        (F.col("matched_samples") / F.col("month_samples")).alias("share"),
    )


def link_fanout_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked sample id: link rows, distinct matched signatures, and distinct
    categories among the matched signatures present in the signature feed.

    Links are counted per (mid, sid) pair first; categories join on the pairs,
    not on raw link rows.
    """
    lk = links(spark, data_dir).where(F.col("mid").isNotNull() & F.col("sid").isNotNull())
    pairs = lk.groupBy("mid", "sid").agg(F.count(F.lit(1)).alias("n"))
    cats = relational.per_key_side(
        signatures(spark, data_dir).select("sid", "category").where(F.col("category").isNotNull()).distinct()
    )
    per = pairs.groupBy("mid").agg(F.sum("n").cast("bigint").alias("link_rows"), F.count(F.lit(1)).alias("signatures"))
    per_cat = pairs.join(cats, "sid").groupBy("mid").agg(F.countDistinct("category").alias("categories"))
    out = per.join(per_cat, "mid", "left")
    return out.select("mid", "link_rows", "signatures", F.coalesce("categories", F.lit(0)).alias("categories"))


def signature_first_match_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signature with a readable create_date and at least one matched
    sample with a readable create_date: the signature's earliest creation, the
    earliest creation of a sample it matches, and the lag in days from that
    sample to the signature (negative when the signature came first).

    Both feeds are reduced to one earliest instant per key before the link
    pairs are joined; the per-signature minimum combines map-side, so the
    generic signature's many links cost no more than any other's.
    """
    created = times.parse_wall_clock("create_date", fraction=False)
    sig_first = signatures(spark, data_dir).groupBy("sid").agg(F.min(created).alias("signature_created")).where(
        F.col("signature_created").isNotNull()
    )
    sample_first = samples(spark, data_dir).groupBy("mid").agg(F.min(created).alias("sample_created")).where(
        F.col("sample_created").isNotNull()
    )
    pairs = links(spark, data_dir).select("mid", "sid").where(F.col("mid").isNotNull() & F.col("sid").isNotNull()).distinct()
    first_match = pairs.join(sample_first, "mid").groupBy("sid").agg(F.min("sample_created").alias("first_sample_created"))
    out = first_match.join(sig_first, "sid")
    lag = F.datediff(F.to_date("signature_created"), F.to_date("first_sample_created"))
    return out.select("sid", "signature_created", "first_sample_created", lag.alias("lag_days"))


def family_signature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised family and creation month: distinct samples created, how
    many of them at least one link matches, and the covered share.

    Samples are reduced to distinct (family, month, mid) first and links to
    their distinct mids, so the coverage test is a join of two per-key sides.
    """
    month = F.date_format(times.parse_wall_clock("create_date", fraction=False), "yyyy-MM")
    made = (
        samples(spark, data_dir)
        .select(family_key().alias("family_key"), month.alias("month"), "mid")
        .where(F.col("month").isNotNull() & F.col("mid").isNotNull())
        .distinct()
    )
    linked = relational.per_key_side(
        links(spark, data_dir).where(F.col("mid").isNotNull() & F.col("sid").isNotNull())
        .select("mid").distinct().withColumn("_linked", F.lit(1))
    )
    flagged = made.join(linked, "mid", "left")
    per = flagged.groupBy("family_key", "month").agg(
        F.countDistinct("mid").alias("samples"),
        F.countDistinct(F.when(F.col("_linked").isNotNull(), F.col("mid"))).alias("matched_samples"),
    )
    return per.withColumn("coverage", F.col("matched_samples") / F.col("samples"))


def sample_status_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed source and creation month: samples (current versions, one per
    sha256) by delivered status, and each status's share of the month's
    samples from that source.

    The current versions come from a ``max_by`` reduction; the share divides
    by a window over one (source, month) group's statuses, which holds one
    row per distinct status text.
    """
    current = latest_samples(samples(spark, data_dir))
    month = F.date_format(times.parse_wall_clock("create_date", fraction=False), "yyyy-MM")
    rows = current.select("source", month.alias("month"), "status").where(F.col("month").isNotNull())
    per = rows.groupBy("source", "month", "status").agg(F.count(F.lit(1)).alias("samples"))
    total = F.sum("samples").over(Window.partitionBy("source", "month"))
    return per.withColumn("share", F.col("samples") / total)


def signature_revision_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signature category and month of revision: distinct revisions
    (signature id and readable update_date), distinct signatures revised, and
    revisions per signature, to spot unstable rule sets.

    Rows reduce to distinct (category, month, sid, update instant) before the
    per-group counts, which are combined map-side.
    """
    at = version_time()
    rows = signatures(spark, data_dir).select(
        "category", F.date_format(at, "yyyy-MM").alias("month"), "sid", at.alias("_at")
    ).where(F.col("_at").isNotNull() & F.col("sid").isNotNull()).distinct()
    per = rows.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("revisions"), F.countDistinct("sid").alias("signatures")
    )
    return per.withColumn("revisions_per_signature", F.col("revisions") / F.col("signatures"))


def platform_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised platform (NULL is one group): first and last creation
    day, distinct samples and distinct active creation days, over rows with a
    readable create_date."""
    day = F.to_date(times.parse_wall_clock("create_date", fraction=False))
    rows = samples(spark, data_dir).select(text.normalised_key("platform").alias("platform_key"), day.alias("day"), "sha256")
    rows = rows.where(F.col("day").isNotNull())
    return rows.groupBy("platform_key").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.countDistinct("sha256").alias("samples"),
        F.countDistinct("day").alias("active_days"),
    )


# ----------------------------------------------------------------- samples

def family_daily_new_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct samples per normalised family and creation day."""
    df = samples(spark, data_dir)
    day = F.to_date(times.parse_wall_clock("create_date", fraction=False))
    rows = df.select(family_key().alias("family_key"), day.alias("create_day"), "sha256").where(F.col("create_day").isNotNull())
    return rows.groupBy("family_key", "create_day").agg(F.countDistinct("sha256").alias("samples"))


def filetype_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and mean size per file type over numeric sizes."""
    df = samples(spark, data_dir)
    size = numbers.try_decimal("size")
    rows = df.select("filetype", size.alias("size")).where(F.col("size").isNotNull())
    return rows.groupBy("filetype").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.avg("size").cast("double").alias("avg_size"),
    )


def approx_sample_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 size per file type (digit-only sizes).

    ``percentile_approx`` keeps a bounded summary per group and task, so a file
    type with most of the rows is summarised before the shuffle.
    """
    df = samples(spark, data_dir)
    rows = df.where(F.col("size").rlike(numbers.DIGITS)).select(
        "filetype", numbers.digits_to_number("size", "bigint").alias("size")
    )
    per = rows.groupBy("filetype").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("size", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"),
    )
    return per.select(
        "filetype", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_top_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families holding at least 1% of all sample rows, with their row counts.

    Per-family counts combine map-side, so counting every family exactly costs
    one small shuffle and meets any error bound; the total is a scalar
    subquery, not a join.
    """
    df = samples(spark, data_dir)
    total = df.select(F.count(F.lit(1))).scalar()
    per = (
        df.select(family_key().alias("family_key"))
        .where(F.col("family_key").isNotNull())
        .groupBy("family_key")
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    return per.where(F.col("est_rows") >= total * F.lit(HEAVY_HITTER_SHARE))


def duplicate_hash_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """sha256 values whose rows disagree on md5, sha1 (case-insensitive) or mid."""
    df = samples(spark, data_dir)
    per = df.groupBy("sha256").agg(
        F.countDistinct(F.lower("md5")).alias("md5_variants"),
        F.countDistinct(F.lower("sha1")).alias("sha1_variants"),
        F.countDistinct("mid").alias("mid_variants"),
    )
    return per.where((F.col("md5_variants") > 1) | (F.col("sha1_variants") > 1) | (F.col("mid_variants") > 1))


def hash_format_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows with a malformed sha256, sha1 or md5 (NULL sha1/md5 allowed)."""
    df = samples(spark, data_dir)
    checks = []
    for name, length in text.DIGEST_LENGTHS.items():
        ok = text.is_hex_digest(name, length)
        bad = ~F.coalesce(ok, F.lit(False)) if name == "sha256" else (F.col(name).isNotNull() & ~ok)
        checks.append((name, bad))
    out = df.select("mid", "sha256", text.named_flags(checks).alias("bad_fields"))
    return out.where(F.size("bad_fields") > 0)


def signature_version_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signature rows whose digit-only minimum version exceeds the maximum."""
    df = signatures(spark, data_dir)
    return df.where(numbers.digits_exceed("min_version", "max_version")).select("sid", "min_version", "max_version")


def sample_signature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of samples connected through shared signatures.

    cluster_id is the smallest mid of the cluster, comparing digit strings as
    numbers, other text as binary text, numbers first.
    """
    from quayside.operators import graph

    edges = links(spark, data_dir).where(F.col("mid").isNotNull() & F.col("sid").isNotNull()).select("mid", "sid")
    return graph.bipartite_components(edges, "mid", "sid")


def clustered_sample_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rewrite the sample table clustered on mid: rows with decimal-text mid,
    mid as ``decimal(38,9)``, each file a disjoint sorted mid range.  Without a
    name, the table goes to a fresh database under the shared checkpoint
    folder."""
    from quayside.sinks.tables import write_clustered_table

    table = table or f"{run_database(spark, 'clustered')}.malware_samples"
    df = samples(spark, data_dir)
    rows = df.where(numbers.is_decimal_text("mid")).withColumn("mid", numbers.cast_numeric("mid"))
    return write_clustered_table(spark, rows, table, ["mid"])


# ------------------------------------------------------------ DuckDB check SQL

_VERSION_ORDER_SAMPLE = ", ".join(
    ["try_strptime(update_date, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in SAMPLE.payload]
)

LATEST_SAMPLE_PER_HASH_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sha256 ORDER BY {_VERSION_ORDER_SAMPLE}) AS rn
  FROM malware_samples)
WHERE rn = 1
"""

_VERSION_ORDER_SIGNATURE = ", ".join(
    ["try_strptime(update_date, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in SIGNATURE.payload]
)

LATEST_SIGNATURE_PER_SID_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sid ORDER BY {_VERSION_ORDER_SIGNATURE}) AS rn
  FROM signatures)
WHERE rn = 1
"""

LINK_PER_ID_SQL = """
SELECT mid, id, sid FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY sid DESC NULLS LAST, mid DESC NULLS LAST) AS rn
  FROM sample_signature_links)
WHERE rn = 1
"""

SAMPLE_VERSION_HISTORY_SQL = f"""
SELECT *,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       try_strptime(update_date, '%Y-%m-%d %H:%M:%S') AS valid_from,
       lead(try_strptime(update_date, '%Y-%m-%d %H:%M:%S')) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM malware_samples)
WINDOW w AS (PARTITION BY sha256 ORDER BY {_VERSION_ORDER_SAMPLE.replace(' DESC NULLS LAST', ' ASC NULLS FIRST')})
"""

DEDUPE_LINK_ROWS_SQL = "SELECT DISTINCT mid, id, sid FROM sample_signature_links"

SAMPLES_PER_SIGNATURE_SQL = """
SELECT sid, count(*) AS link_rows, count(DISTINCT mid) AS distinct_samples
FROM sample_signature_links GROUP BY sid
"""

EXACT_DISTINCT_SAMPLES_PER_SIGNATURE_SQL = """
SELECT sid, CAST(count(DISTINCT mid) AS DOUBLE) AS approx_samples
FROM sample_signature_links WHERE sid IS NOT NULL GROUP BY sid
"""

TOP_SIGNATURES_BY_SAMPLES_SQL = """
WITH per AS (
  SELECT sid, count(DISTINCT mid) AS distinct_samples FROM sample_signature_links
  WHERE sid IS NOT NULL GROUP BY sid
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY distinct_samples DESC,
           CASE WHEN regexp_full_match(sid, '[0-9]+') THEN TRY_CAST(sid AS DECIMAL(38,0)) END ASC NULLS LAST,
           sid) AS INTEGER) AS rank, sid, distinct_samples
  FROM per
), latest AS (
  SELECT sid, name, category FROM (
    SELECT sid, name, category, row_number() OVER (PARTITION BY sid ORDER BY
      try_strptime(update_date, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, name DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM signatures) WHERE rn = 1
)
SELECT t.rank, t.sid, t.distinct_samples, l.name, l.category
FROM top t LEFT JOIN latest l ON l.sid = t.sid
WHERE t.rank <= 100
"""

ORPHAN_LINKS_SQL = """
SELECT mid, id, sid,
       CASE WHEN s IS NULL AND g IS NULL THEN 'both' WHEN s IS NULL THEN 'sample' ELSE 'signature' END AS missing
FROM (
  SELECT l.*,
         (SELECT true FROM malware_samples m WHERE m.mid = l.mid LIMIT 1) AS s,
         (SELECT true FROM signatures g WHERE g.sid = l.sid LIMIT 1) AS g
  FROM sample_signature_links l)
WHERE s IS NULL OR g IS NULL
"""

FAMILY_SIGNATURE_CATEGORY_MATRIX_SQL = r"""
SELECT lower(regexp_replace(m.family, '^\s+|\s+$', '', 'g')) AS family_key, g.category,
       count(DISTINCT l.mid) AS samples
FROM sample_signature_links l
JOIN malware_samples m ON m.mid = l.mid
JOIN signatures g ON g.sid = l.sid
GROUP BY 1, 2
"""

SIGNATURE_CATEGORY_MONTHLY_SHARE_SQL = """
WITH made AS (
  SELECT DISTINCT mid, strftime(try_strptime(create_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month
  FROM malware_samples WHERE mid IS NOT NULL AND try_strptime(create_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), totals AS (SELECT month, count(*) AS month_samples FROM made GROUP BY month),
matched AS (
  SELECT DISTINCT g.category, m.month, m.mid
  FROM (SELECT DISTINCT mid, sid FROM sample_signature_links WHERE mid IS NOT NULL AND sid IS NOT NULL) l
  JOIN (SELECT DISTINCT sid, category FROM signatures WHERE category IS NOT NULL) g ON g.sid = l.sid
  JOIN made m ON m.mid = l.mid
)
SELECT category, month, count(*) AS matched_samples, t.month_samples,
       count(*) / t.month_samples AS share
FROM matched JOIN totals t USING (month)
GROUP BY category, month, t.month_samples
"""

LINK_FANOUT_PER_SAMPLE_SQL = """
WITH pairs AS (
  SELECT mid, sid, count(*) AS n FROM sample_signature_links
  WHERE mid IS NOT NULL AND sid IS NOT NULL GROUP BY mid, sid
), cats AS (SELECT DISTINCT sid, category FROM signatures WHERE category IS NOT NULL)
SELECT p.mid, CAST(sum(p.n) AS BIGINT) AS link_rows, count(*) AS signatures,
       coalesce((SELECT count(DISTINCT c.category) FROM pairs q JOIN cats c ON c.sid = q.sid WHERE q.mid = p.mid), 0) AS categories
FROM pairs p GROUP BY p.mid
"""

SIGNATURE_FIRST_MATCH_LAG_SQL = """
WITH sig AS (
  SELECT sid, min(try_strptime(create_date, '%Y-%m-%d %H:%M:%S')) AS signature_created
  FROM signatures GROUP BY sid HAVING min(try_strptime(create_date, '%Y-%m-%d %H:%M:%S')) IS NOT NULL
), smp AS (
  SELECT mid, min(try_strptime(create_date, '%Y-%m-%d %H:%M:%S')) AS sample_created
  FROM malware_samples GROUP BY mid HAVING min(try_strptime(create_date, '%Y-%m-%d %H:%M:%S')) IS NOT NULL
), firsts AS (
  SELECT l.sid, min(s.sample_created) AS first_sample_created
  FROM (SELECT DISTINCT mid, sid FROM sample_signature_links WHERE mid IS NOT NULL AND sid IS NOT NULL) l
  JOIN smp s ON s.mid = l.mid GROUP BY l.sid
)
SELECT f.sid, g.signature_created, f.first_sample_created,
       CAST(CAST(g.signature_created AS DATE) - CAST(f.first_sample_created AS DATE) AS INTEGER) AS lag_days
FROM firsts f JOIN sig g ON g.sid = f.sid
"""

FAMILY_SIGNATURE_COVERAGE_SQL = r"""
WITH made AS (
  SELECT DISTINCT lower(regexp_replace(family, '^\s+|\s+$', '', 'g')) AS family_key,
         strftime(try_strptime(create_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, mid
  FROM malware_samples
  WHERE mid IS NOT NULL AND try_strptime(create_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), linked AS (SELECT DISTINCT mid FROM sample_signature_links WHERE mid IS NOT NULL AND sid IS NOT NULL)
SELECT family_key, month, count(DISTINCT m.mid) AS samples,
       count(DISTINCT CASE WHEN l.mid IS NOT NULL THEN m.mid END) AS matched_samples,
       count(DISTINCT CASE WHEN l.mid IS NOT NULL THEN m.mid END) / count(DISTINCT m.mid) AS coverage
FROM made m LEFT JOIN linked l ON l.mid = m.mid
GROUP BY family_key, month
"""

SAMPLE_STATUS_BY_SOURCE_SQL = f"WITH current AS ({LATEST_SAMPLE_PER_HASH_SQL})" + """
SELECT source, month, status, samples, samples / sum(samples) OVER (PARTITION BY source, month) AS share
FROM (SELECT source, strftime(try_strptime(create_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, status, count(*) AS samples
      FROM current WHERE try_strptime(create_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      GROUP BY 1, 2, 3)
"""

SIGNATURE_REVISION_CHURN_SQL = """
SELECT category, month, count(*) AS revisions, count(DISTINCT sid) AS signatures,
       count(*) / count(DISTINCT sid) AS revisions_per_signature
FROM (SELECT DISTINCT category, strftime(try_strptime(update_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS month, sid,
             try_strptime(update_date, '%Y-%m-%d %H:%M:%S') AS at
      FROM signatures WHERE sid IS NOT NULL AND try_strptime(update_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
GROUP BY category, month
"""

PLATFORM_ACTIVITY_SPAN_SQL = r"""
SELECT lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')) AS platform_key,
       min(d) AS first_day, max(d) AS last_day, count(DISTINCT sha256) AS samples, count(DISTINCT d) AS active_days
FROM (SELECT *, CAST(try_strptime(create_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS d FROM malware_samples)
WHERE d IS NOT NULL
GROUP BY 1
"""

FAMILY_DAILY_NEW_SAMPLES_SQL = r"""
SELECT lower(regexp_replace(family, '^\s+|\s+$', '', 'g')) AS family_key,
       CAST(try_strptime(create_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS create_day,
       count(DISTINCT sha256) AS samples
FROM malware_samples
WHERE try_strptime(create_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
"""

FILETYPE_SIZE_STATS_SQL = r"""
SELECT filetype, count(*) AS rows,
       min(CAST(size AS DECIMAL(38,9))) AS min_size, max(CAST(size AS DECIMAL(38,9))) AS max_size,
       avg(CAST(size AS DECIMAL(38,9)))::DOUBLE AS avg_size
FROM malware_samples WHERE regexp_full_match(size, '[+-]?[0-9]+(\.[0-9]+)?')
GROUP BY filetype
"""

EXACT_TOP_FAMILIES_SQL = r"""
SELECT family_key, count(*) AS est_rows FROM (
  SELECT lower(regexp_replace(family, '^\s+|\s+$', '', 'g')) AS family_key FROM malware_samples)
WHERE family_key IS NOT NULL
GROUP BY family_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM malware_samples)
"""

DUPLICATE_HASH_CONFLICTS_SQL = """
SELECT sha256, count(DISTINCT lower(md5)) AS md5_variants, count(DISTINCT lower(sha1)) AS sha1_variants,
       count(DISTINCT mid) AS mid_variants
FROM malware_samples GROUP BY sha256
HAVING count(DISTINCT lower(md5)) > 1 OR count(DISTINCT lower(sha1)) > 1 OR count(DISTINCT mid) > 1
"""

HASH_FORMAT_VALIDATION_SQL = """
SELECT mid, sha256, bad_fields FROM (
  SELECT mid, sha256, list_filter([
      CASE WHEN sha256 IS NULL OR NOT regexp_full_match(sha256, '[0-9a-fA-F]{64}') THEN 'sha256' END,
      CASE WHEN sha1 IS NOT NULL AND NOT regexp_full_match(sha1, '[0-9a-fA-F]{40}') THEN 'sha1' END,
      CASE WHEN md5 IS NOT NULL AND NOT regexp_full_match(md5, '[0-9a-fA-F]{32}') THEN 'md5' END],
    lambda x: x IS NOT NULL) AS bad_fields
  FROM malware_samples)
WHERE len(bad_fields) > 0
"""

SIGNATURE_VERSION_RANGE_CHECK_SQL = """
SELECT sid, min_version, max_version FROM signatures
WHERE regexp_full_match(min_version, '[0-9]+') AND regexp_full_match(max_version, '[0-9]+')
  AND CAST(min_version AS DECIMAL(38,0)) > CAST(max_version AS DECIMAL(38,0))
"""
