"""Signature upkeep: redundant signatures, families of unnamed samples, detections per
sample, and orphaned links over time.

All jobs start from the link feed, whose commonest signature is matched by a tenth of
all links.  None of them compares samples with each other: signatures are compared by a few
of their samples, and samples get what their signatures have gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import numbers, times
from quayside.operators import relational
from quayside.plans.feeds import SAMPLE, SIGNATURE
from quayside.plans.samples import family_key, links, samples, signatures, version_rank, version_time
from quayside.session import run_database, run_folder
from quayside.sinks.tables import replace_table
from quayside.sources.tables import read_data_table


def matched_pairs(rows: DataFrame) -> DataFrame:
    """Distinct (mid, sid) of link rows that have both."""
    return rows.select("mid", "sid").where(F.col("mid").isNotNull() & F.col("sid").isNotNull()).distinct()


# ------------------------------------------------------------ redundancy

def covered_signatures(pairs: DataFrame) -> DataFrame:
    """Ordered pairs of signatures where the second matches at least nine tenths of the
    first one's samples.

    A covering signature can miss at most a tenth of the samples.  So among any fifth of
    them it must have half, and only signatures that do are compared on all samples.  The
    samples with the fewest signatures make up that fifth, which keeps candidates few, also
    for a signature that matches a large share of all samples.

    ``pairs`` has distinct (mid, sid).
    """
    sizes = relational.per_key_side(pairs.groupBy("sid").agg(F.count(F.lit(1)).alias("samples")))
    spread = relational.per_key_side(pairs.groupBy("mid").agg(F.count(F.lit(1)).alias("signatures")))
    sized = pairs.join(sizes, "sid").join(spread, "mid")
    numbered = relational.number_rows(sized, [F.col("signatures"), F.col("mid")], ["sid"], "place").checkpoint()

    missed = F.floor(F.col("samples") / 10)
    taken = F.least(F.col("samples"), 2 * missed + 2)
    first = numbered.where(F.col("place") <= taken).select("mid", "sid", "samples")
    other = numbered.select("mid", F.col("sid").alias("covered_by"), F.col("samples").alias("_size"))
    likely = (
        first.join(other, "mid")
        .where((F.col("sid") != F.col("covered_by")) & (F.col("_size") * 10 >= F.col("samples") * 9))
        .groupBy("sid", "covered_by", "samples").agg(F.count(F.lit(1)).alias("_common"))
        .where(F.col("_common") >= taken - missed).drop("_common")
    )
    both = likely.join(numbered.select("sid", "mid"), "sid").join(other.drop("_size"), ["covered_by", "mid"])
    counted = both.groupBy("sid", "covered_by", "samples").agg(F.count(F.lit(1)).alias("shared"))
    return counted.where(F.col("shared") * 10 >= F.col("samples") * 9).select(
        "sid", "covered_by", "samples", "shared", (F.col("shared") / F.col("samples")).alias("share")
    )


def redundant_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signatures whose samples are nearly all matched by another signature too, as
    candidates to retire, with the share that the other one matches."""
    known = relational.per_key_side(signatures(spark, data_dir).select("sid").distinct())
    return covered_signatures(matched_pairs(links(spark, data_dir)).join(known, "sid", "left_semi"))


# -------------------------------------------------------------- families

def billionths(part: str, whole: str) -> Column:
    """The ratio of two counts in billionths, rounded half-up, in whole numbers throughout."""
    return F.expr(f"(2000000000 * cast({part} AS decimal(20,0)) + {whole}) div (2 * {whole})")


ASKED_TOGETHER = 1_000  # samples of one signature that one task gives its votes to


def attribute_families(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """A likely family for every sample (distinct mid) that has none.

    Each signature votes for the families of its samples, with their share among its samples less
    their share among all samples, so a signature that matches everything says little.  Votes are
    gathered once for each signature and added up for each sample.  Shares are whole billionths,
    so the sums are exact and don't depend on their order.  The samples of a common signature are
    dealt out over several tasks, each with a copy of its votes.
    """
    named = rows.select("mid", F.nullif(family_key(), F.lit("")).alias("family")).where("mid is not null").distinct()
    has_family = named.where("family is not null")
    known = relational.per_key_side(named.groupBy("mid").agg(F.max(F.col("family").isNotNull()).alias("known")))
    unnamed = known.where("not known").select("mid")

    total = known.agg(F.count_if("known").alias("all"))
    base = has_family.groupBy("family").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(total))  # one row
    base = base.select("family", billionths("n", "all").alias("base"))

    matched = pairs.join(known, "mid")
    voters = matched.groupBy("sid").agg(F.count_if("known").alias("all"), F.count_if(~F.col("known")).alias("asked")).where("all > 0 and asked > 0")
    voters = relational.per_key_side(voters.select("sid", "all", F.ceil(F.col("asked") / ASKED_TOGETHER).cast("int").alias("parts")))
    votes = pairs.join(has_family, "mid").groupBy("sid", "family").agg(F.count(F.lit(1)).alias("n"))
    votes = votes.join(voters, "sid").select(
        "sid", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "family", billionths("n", "all").alias("share")
    )

    asked = matched.where("not known").join(voters, "sid").select("mid", "sid", F.pmod(F.xxhash64("mid"), "parts").cast("int").alias("part"))
    asked_of = relational.per_key_side(asked.groupBy("mid").agg(F.count(F.lit(1)).alias("signatures")))
    # Spark would merge or broadcast these rows, which are few and small, but each meets many votes.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summed = asked.repartition(tasks, "sid", "part").join(votes.hint("merge"), ["sid", "part"]).groupBy("mid", "family").agg(F.sum("share").alias("share"))
    scored = summed.join(relational.per_key_side(base), "family").join(asked_of, "mid")
    score = F.col("share") - F.col("signatures") * F.col("base")
    best = scored.where(score > 0).groupBy("mid").agg(F.min(F.struct((-score).alias("lost"), "family")).alias("_best"))
    exact = (-F.col("_best.lost")).cast("decimal(20,0)") * F.lit("0.000000001").cast("decimal(9,9)")
    return unnamed.join(best, "mid", "left").select("mid", "_best.family", exact.cast(numbers.WAREHOUSE_DECIMAL).alias("score"))


def attribute_missing_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a malware family for every sample that has none, from the families of the
    samples that the same signatures match; NULL where nothing speaks for one."""
    return attribute_families(samples(spark, data_dir), matched_pairs(links(spark, data_dir)))


# ------------------------------------------------------------ detections

def detection_report(rows: DataFrame, signature_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Current samples with the number of current signatures that detect them and the most
    severe one; samples without signatures stay."""
    current = rows.groupBy("mid").agg(F.max_by(F.struct("sha256", "family", "status"), version_rank(SAMPLE.payload)).alias("_now"))
    severity = F.when(numbers.is_decimal_text("_now.severity"), F.col("_now.severity").try_cast(numbers.WAREHOUSE_DECIMAL))
    rules = signature_rows.groupBy("sid").agg(F.max_by(F.struct("severity", "name"), version_rank(SIGNATURE.payload)).alias("_now"))
    rules = relational.per_key_side(rules.select("sid", severity.alias("severity"), F.col("_now.name").alias("name")))
    worst = F.when(F.col("severity").isNotNull(), F.struct((-F.col("severity")).alias("less"), "sid", "name"))
    detected = pairs.join(rules, "sid").groupBy("mid").agg(F.count(F.lit(1)).alias("signatures"), F.min(worst).alias("_top"))
    return current.join(detected, "mid", "left").select(
        "mid", "_now.sha256", "_now.family", "_now.status", F.coalesce("signatures", F.lit(0)).cast("bigint").alias("signatures"),
        (-F.col("_top.less")).cast(numbers.WAREHOUSE_DECIMAL).alias("max_severity"),
        F.col("_top.sid").alias("top_sid"), F.col("_top.name").alias("top_name"),
    )


def sample_detection_report(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Build the detection report and save it as ``table`` (replaced); without a name, as a
    table of a fresh database under the shared checkpoint folder."""
    report = detection_report(samples(spark, data_dir), signatures(spark, data_dir), matched_pairs(links(spark, data_dir)))
    return replace_table(spark, report, table or f"{run_database(spark, 'detections')}.sample_detections")


def version_values(rows: DataFrame, key: str, payload, value: str) -> DataFrame:
    """``(key, since, value)``: a feed's value from each of its version times on; NULL is before
    any time.  Of versions with one time the last in version order counts."""
    order = F.struct(*[F.col(c) for c in payload])
    per = rows.groupBy(key, version_time().alias("since")).agg(F.max_by(F.struct(value), order).alias("_v"))
    return per.select(key, "since", F.col(f"_v.{value}").alias(value))


def with_value_at(asked: DataFrame, versions: DataFrame, key: str, value: str, at: str) -> DataFrame:
    """Add the value in force at each row's time, and the latest one as ``current_<value>``.

    Every version lasts until the next one of its key, so a row meets exactly one: that in force, or the
    first one if none had begun or the row has no time.  One join serves both columns, and
    the rows are dealt out by the key once."""
    in_order = Window.partitionBy(key).orderBy(F.col("since").asc_nulls_first())
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    periods = versions.select(
        F.col(key).alias("_key"), "since", F.lead("since").over(in_order).alias("_until"), F.col(value).alias("_then"),
        (F.row_number().over(in_order) == 1).alias("_first"), F.last(value).over(whole).alias(f"current_{value}"),
    )
    time, since, until = F.col(at), F.col("since"), F.col("_until")
    begun = since.isNull() | (since <= time)
    meets = (begun & (until.isNull() | (time < until))) | (F.col("_first") & (time.isNull() | (time < since)))
    met = asked.join(relational.per_key_side(periods), (F.col(key) == F.col("_key")) & meets, "left")
    return met.select(*asked.columns, F.when(time.isNotNull() & begun, F.col("_then")).alias(value), f"current_{value}")


def detections_as_exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct link the sample's status and the signature's severity that were in
    force when it was first exported, beside today's, to audit past detections."""
    log = read_data_table(spark, data_dir, "link_exports").groupBy(F.col("link_id").alias("id")).agg(F.min("exported_at").alias("exported_at"))
    out = links(spark, data_dir).select("id", "mid", "sid").distinct().join(log, "id", "left")
    out = out.withColumn("_at", times.instant_to_utc(F.col("exported_at")))
    sides = ((samples, "mid", SAMPLE, "status"), (signatures, "sid", SIGNATURE, "severity"))
    for feed, key, layout, value in sides:
        versions = version_values(feed(spark, data_dir).where(F.col(key).isNotNull()), key, layout.payload, value)
        out = with_value_at(out, versions, key, value, "_at")
    return out.select("id", "mid", "sid", "exported_at", "status", "severity", "current_status", "current_severity")


# -------------------------------------------------------------- protection

VERSION_NUMBER = r"^[0-9]{1,18}\z"
NO_END = 10**18  # above every version number


def protection(signature_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per product version that a signature's range begins or ends with: the signatures that apply
    to it, and the samples that at least one of them matches.

    Nothing is compared version by version.  A range adds one where it begins and takes it away
    behind its end, and running totals give the counts.  The ranges of one sample's signatures are
    first merged where they overlap, so that the sample counts once.
    """
    current = signature_rows.groupBy("sid").agg(F.max_by(F.struct("min_version", "max_version"), version_rank(SIGNATURE.payload)).alias("_now"))
    low, high = F.col("_now.min_version"), F.col("_now.max_version")
    number = lambda c: F.when(c.rlike(VERSION_NUMBER), c.try_cast("bigint"))
    ranges = current.select("sid", number(low).alias("low"), F.when(high.isNull(), F.lit(NO_END)).otherwise(number(high)).alias("high"))
    ranges = ranges.where("low <= high")

    spans = pairs.join(relational.per_key_side(ranges), "sid").select("mid", "low", "high").distinct()
    by_low = Window.partitionBy("mid").orderBy("low", "high")
    reached = F.max("high").over(by_low.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_starts", F.coalesce(F.col("low") > reached, F.lit(True)).cast("int"))
    spans = spans.withColumn("_part", F.sum("_starts").over(by_low)).groupBy("mid", "_part").agg(F.min("low").alias("low"), F.max("high").alias("high"))

    def steps(rows: DataFrame, signature: int, sample: int) -> DataFrame:
        ends = F.array(
            *[F.struct(v.alias("version"), F.lit(n * signature).alias("signatures"), F.lit(n * sample).alias("samples"), F.lit(named).alias("named"))
              for v, n, named in ((F.col("low"), 1, bool(signature)), (F.col("high") + 1, -1, False), (F.col("high"), 0, bool(signature)))]
        )
        return rows.select(F.inline(ends))

    changes = steps(ranges, 1, 0).unionAll(steps(spans, 0, 1)).where(F.col("version") < NO_END)
    each = changes.groupBy("version").agg(F.sum("signatures").alias("signatures"), F.sum("samples").alias("samples"), F.max("named").alias("named"))
    return relational.running_totals(each, "version", ["signatures", "samples"]).where("named").drop("named")


def protection_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many signatures apply to every product version and how many samples they detect."""
    return protection(signatures(spark, data_dir), matched_pairs(links(spark, data_dir)))


# --------------------------------------------------------------- packages

PACKAGE_SIZE = 100


def select_package(pairs: DataFrame, size: int = PACKAGE_SIZE) -> DataFrame:
    """Fill a package one signature at a time, next the one that adds the most samples (of equally
    good ones the smallest text); it ends early when none adds any.

    Samples with the same signatures count as one row with a number, so a choice needs no join:
    rows that have a chosen signature drop out, and the others' numbers are added up by signature.
    These rows are written once and read for every choice; one row a choice reaches the driver.
    """
    spark = pairs.sparkSession
    kinds = pairs.groupBy("mid").agg(F.sort_array(F.collect_set("sid")).alias("sids"))
    folder = run_folder(spark, "package")
    kinds.groupBy("sids").agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)
    kinds = spark.read.parquet(folder).persist()
    chosen: list[tuple] = []
    while len(chosen) < size:
        taken = F.lit([sid for _, sid, *_ in chosen]).cast("array<string>")
        left = kinds.where(~F.arrays_overlap("sids", taken)).select(F.explode("sids").alias("sid"), "n")
        best = left.groupBy("sid").agg(F.sum("n").alias("new")).orderBy(F.desc("new"), "sid").first()
        if best is None:
            break
        chosen.append((len(chosen) + 1, best.sid, best.new, best.new + (chosen[-1][3] if chosen else 0)))
    kinds.unpersist()
    return spark.createDataFrame(chosen, "position int, sid string, new_samples bigint, detected_samples bigint")


def signature_package_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the signatures for a size-limited package so that each adds the most samples not
    yet detected."""
    known = relational.per_key_side(signatures(spark, data_dir).select("sid").distinct())
    return select_package(matched_pairs(links(spark, data_dir)).join(known, "sid", "left_semi"))


# --------------------------------------------------------------- orphans

def orphan_link_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export batch, the links that went out in it, how many lack their sample or
    signature, and their share, to catch extracts cut at the wrong moment.

    Links and log are reduced to one row for each link, and for each link and batch, before they
    meet, so rows that either side repeats count once.  Links that the log lacks count under
    the NULL batch.
    """
    mids = relational.per_key_side(samples(spark, data_dir).select("mid").where("mid is not null").distinct().withColumn("_s", F.lit(True)))
    sids = relational.per_key_side(signatures(spark, data_dir).select("sid").where("sid is not null").distinct().withColumn("_g", F.lit(True)))
    found = links(spark, data_dir).join(mids, "mid", "left").join(sids, "sid", "left")
    each = found.groupBy(F.col("id").alias("link_id")).agg(
        F.max(F.col("_s").isNull()).alias("no_sample"), F.max(F.col("_g").isNull()).alias("no_signature")
    )
    log = read_data_table(spark, data_dir, "link_exports").groupBy("link_id", "export_batch").agg(F.min("exported_at").alias("exported_at"))
    counted = each.join(log, "link_id", "left").groupBy("export_batch").agg(
        F.min("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("links"),
        F.count_if("no_sample").alias("missing_sample"),
        F.count_if("no_signature").alias("missing_signature"),
        F.count_if(F.col("no_sample") | F.col("no_signature")).alias("orphans"),
    )
    return counted.withColumn("orphan_share", F.col("orphans") / F.col("links"))


# ------------------------------------------------------------- check SQL

_PAIRS = "SELECT DISTINCT mid, sid FROM sample_signature_links WHERE mid IS NOT NULL AND sid IS NOT NULL"

REDUNDANT_SIGNATURES_SQL = f"""
WITH p AS (SELECT * FROM ({_PAIRS}) WHERE sid IN (SELECT sid FROM signatures)),
n AS (SELECT sid, count(*) AS samples FROM p GROUP BY sid)
SELECT a.sid, b.sid AS covered_by, n.samples, count(*) AS shared, count(*) / n.samples AS share
FROM p a JOIN p b ON a.mid = b.mid AND a.sid <> b.sid JOIN n ON n.sid = a.sid
GROUP BY a.sid, b.sid, n.samples HAVING 10 * count(*) >= 9 * n.samples
"""

ATTRIBUTE_MISSING_FAMILIES_SQL = rf"""
WITH p AS ({_PAIRS}),
f AS (SELECT DISTINCT mid, lower(regexp_replace(family, '^\s+|\s+$', '', 'g')) AS family FROM malware_samples),
h AS (SELECT * FROM f WHERE family <> ''),
u AS (SELECT DISTINCT mid FROM f WHERE mid NOT IN (SELECT mid FROM h)),
base AS (SELECT family, (2000000000 * count(*)::HUGEINT + any_value(n)) // (2 * any_value(n)) AS base
         FROM h, (SELECT count(DISTINCT mid) AS n FROM h) GROUP BY family),
voters AS (SELECT sid, count(*) AS n FROM p WHERE mid IN (SELECT mid FROM h) GROUP BY sid),
asked AS (SELECT p.* FROM p SEMI JOIN u USING (mid) SEMI JOIN voters USING (sid)),
share AS (SELECT p.sid, h.family, (2000000000 * count(*)::HUGEINT + any_value(n)) // (2 * any_value(n)) AS share
          FROM p JOIN h USING (mid) JOIN voters v ON v.sid = p.sid GROUP BY 1, 2),
score AS (SELECT a.mid, b.family, sum(coalesce(s.share, 0) - b.base)::HUGEINT AS score
          FROM asked a CROSS JOIN base b LEFT JOIN share s ON s.sid = a.sid AND s.family = b.family GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY score DESC, family) AS r FROM score WHERE score > 0)
SELECT mid, family, CAST(score AS DECIMAL(28,0)) * 0.000000001 AS score FROM u LEFT JOIN (SELECT * FROM best WHERE r = 1) USING (mid)
"""


def _current(table: str, key: str, payload) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in payload)
    at = "CASE WHEN regexp_full_match(update_date, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') THEN try_cast(update_date AS TIMESTAMP) END"
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {at} DESC NULLS LAST, {order}) = 1"


SAMPLE_DETECTION_REPORT_SQL = f"""
WITH s AS ({_current("malware_samples", "mid", SAMPLE.payload)}),
g AS (SELECT sid, name, CASE WHEN regexp_full_match(severity, '[+-]?[0-9]{{1,29}}(\\.[0-9]+)?') THEN CAST(severity AS DECIMAL(38,9)) END AS severity
      FROM ({_current("signatures", "sid", SIGNATURE.payload)})),
d AS (SELECT p.mid, g.*, count(*) OVER (PARTITION BY mid) AS n,
             row_number() OVER (PARTITION BY mid ORDER BY severity DESC NULLS LAST, sid) AS r FROM ({_PAIRS}) p JOIN g USING (sid))
SELECT s.mid, sha256, family, status, coalesce(d.n, 0) AS signatures, d.severity AS max_severity,
       CASE WHEN d.severity IS NOT NULL THEN d.sid END AS top_sid, CASE WHEN d.severity IS NOT NULL THEN d.name END AS top_name
FROM s LEFT JOIN d ON d.mid = s.mid AND d.r = 1
"""

ORPHAN_LINK_TREND_SQL = """
WITH l AS (SELECT id, bool_or(mid IS NULL OR mid NOT IN (SELECT mid FROM malware_samples WHERE mid IS NOT NULL)) AS s,
                  bool_or(sid IS NULL OR sid NOT IN (SELECT sid FROM signatures WHERE sid IS NOT NULL)) AS g
           FROM sample_signature_links GROUP BY id),
e AS (SELECT link_id, export_batch, min(exported_at) AS exported_at FROM link_exports GROUP BY ALL)
SELECT export_batch, min(exported_at) AS exported_at, count(*) AS links, count(*) FILTER (s) AS missing_sample,
       count(*) FILTER (g) AS missing_signature, count(*) FILTER (s OR g) AS orphans, count(*) FILTER (s OR g) / count(*) AS orphan_share
FROM l LEFT JOIN e ON e.link_id = l.id GROUP BY export_batch
"""

PROTECTION_PER_VERSION_SQL = f"""
WITH c AS ({_current("signatures", "sid", SIGNATURE.payload)}),
r AS (SELECT sid, CAST(min_version AS BIGINT) AS low, CAST(coalesce(max_version, '{NO_END}') AS BIGINT) AS high FROM c
      WHERE regexp_full_match(min_version, '[0-9]{{1,18}}') AND (max_version IS NULL OR regexp_full_match(max_version, '[0-9]{{1,18}}'))),
a AS (SELECT * FROM r WHERE low <= high),
v AS (SELECT low AS version FROM a UNION SELECT high FROM a WHERE high < {NO_END})
SELECT version, count(DISTINCT a.sid) AS signatures, count(DISTINCT mid) AS samples
FROM v JOIN a ON version BETWEEN low AND high LEFT JOIN ({_PAIRS}) p ON p.sid = a.sid GROUP BY version
"""


def _in_force(table: str, key: str, payload, value: str, at: str) -> str:
    at_column = "CASE WHEN regexp_full_match(update_date, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') THEN try_cast(update_date AS TIMESTAMP) END"
    order = ", ".join(f"{c} DESC NULLS LAST" for c in payload)
    return f"""SELECT l.id, l.mid, l.sid, v.{value} FROM l JOIN (SELECT *, {at_column} AS since FROM {table}) v ON v.{key} = l.{key}
  WHERE {at} QUALIFY row_number() OVER (PARTITION BY l.id, l.mid, l.sid ORDER BY since DESC NULLS LAST, {", ".join(f"v.{o}" for o in order.split(", "))}) = 1"""


_THEN = "since IS NULL AND exported_at IS NOT NULL OR since <= exported_at AT TIME ZONE 'UTC'"
_SAME = "{0}.id = l.id AND {0}.mid IS NOT DISTINCT FROM l.mid AND {0}.sid = l.sid"
DETECTIONS_AS_EXPORTED_SQL = f"""
WITH l AS (SELECT DISTINCT id, mid, sid, exported_at FROM sample_signature_links
           LEFT JOIN (SELECT link_id, min(exported_at) AS exported_at FROM link_exports GROUP BY 1) ON link_id = id),
a AS ({_in_force("malware_samples", "mid", SAMPLE.payload, "status", _THEN)}),
b AS ({_in_force("signatures", "sid", SIGNATURE.payload, "severity", _THEN)}),
c AS ({_in_force("malware_samples", "mid", SAMPLE.payload, "status", "true")}),
d AS ({_in_force("signatures", "sid", SIGNATURE.payload, "severity", "true")})
SELECT l.id, l.mid, l.sid, exported_at, a.status, b.severity, c.status AS current_status, d.severity AS current_severity
FROM l LEFT JOIN a ON {_SAME.format("a")} LEFT JOIN b ON {_SAME.format("b")} LEFT JOIN c ON {_SAME.format("c")} LEFT JOIN d ON {_SAME.format("d")}
"""
