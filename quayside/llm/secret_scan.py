"""Find secrets in text: known forms by pattern, others by character statistics.

Known forms are assignments (``password = ...``), access keys and long hex strings.
Further long strings are judged by two first-order Markov models of characters,
one of random strings and one of ordinary identifiers: a string whose characters
follow each other more as in a random string, by the mean log-likelihood ratio of
its transitions, is reported too.

The models learn from labelled samples of the corpus itself: what the patterns find
is random, other words, in either case, and numbers are ordinary.  Signs such as slashes
and hyphens join both kinds, in paths and dates as in keys, so they say nothing.  Both
samples are bounded.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# kind: pattern, group that holds the secret, its least length
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# equal to the form for hits that are long enough, and quicker to search
_QUICK = {"hex": r"[0-9a-f]{24,}", "access": r"AKIA[A-Z0-9]{16,}"}
OTHER = r"[A-Za-z0-9+/_=-]{16,}"
# whole words of letters or of digits; longer mixed strings could be either kind
ORDINARY = r"(?<![A-Za-z0-9+/_=-])(?:[A-Za-z_-]{6,}+|[0-9]{6,}+)(?![A-Za-z0-9+/_=-])"
SIGNS = "+/_=-"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789" + SIGNS
SAMPLE_DOCUMENTS = 2_000
LEAST_RATIO = 0.3

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, kind: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Code-point spans of all matches whose group is long enough.

    The text between the matches and the matches themselves alternate, so their
    lengths add up to the positions."""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    held = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(_SPANS).alias("spans"))

    def add(state: Column, hit: Column) -> Column:
        at = state["at"] + F.length(hit["gap"])
        end = at + F.length(hit["hit"])
        span = F.array(F.struct(at.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        long = F.length(hit["held"]) >= least
        spans = F.when(long, F.concat(F.coalesce(state["spans"], F.array().cast(_SPANS)), span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.filter(
        F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), held.alias("held")), lambda x: x["hit"].isNotNull()
    )
    walked = F.aggregate(found, start, add, lambda state: state["spans"])
    none = F.array().cast(_SPANS)
    return F.when(text.rlike(pattern), F.coalesce(walked, none)).otherwise(none)


def known_secrets(text: Column) -> dict[str, Column]:
    """Spans of each known form."""
    return {
        kind: _spans(text, k, _QUICK.get(kind, pattern), group, least)
        for k, (kind, (pattern, group, least)) in enumerate(FORMS.items())
    }


def _transitions(strings: Column) -> Column:
    """Index of each pair of neighbouring characters in the alphabet's square."""
    chars = F.transform(F.split(strings, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return F.transform(
        F.sequence(F.lit(0), F.size(chars) - 2), lambda i: F.get(chars, i) * len(ALPHABET) + F.get(chars, i + 1)
    )


def learn_ratios(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of every pair of characters.

    At most ``documents`` documents with a known secret and as many of all
    documents are read, chosen by a hash of their ids.  A fifth of each model is
    uniform, since its sample never joins all characters that may follow each other.
    """
    texts = docs.where("text is not null").select(F.xxhash64("doc_id").alias("order"), "doc_id", "text")
    any_form = "|".join(f"(?:{_QUICK.get(k, p[0])})" for k, p in FORMS.items())
    counts = []
    for random, held in ((True, texts.where(F.col("text").rlike(any_form))), (False, texts)):
        last = held.select("order").orderBy("order").limit(documents).agg(F.max("order")).first()[0]
        sample = held.where(F.col("order") <= F.lit(last))
        if random:
            strings = F.concat(*(F.regexp_extract_all("text", F.lit(_QUICK.get(k, p)), F.lit(g)) for k, (p, g, _) in FORMS.items()))
            strings = F.transform(strings, lambda s: F.regexp_replace(s, r"[^A-Za-z0-9+/_=-]", ""))
        else:
            strings = F.regexp_extract_all(F.regexp_replace("text", any_form, " "), F.lit(ORDINARY), F.lit(0))
            strings = F.concat(strings, F.transform(strings, F.upper))
        pairs = sample.select(F.explode(strings).alias("s")).where(F.length("s") > 5).select(F.explode(_transitions(F.col("s"))).alias("pair"))
        counts.append({r["pair"]: r["count"] for r in pairs.groupBy("pair").count().collect()})  # at most one row per pair
    size, ratios = len(ALPHABET), []
    for first in range(size):
        random, ordinary = ([c.get(first * size + k, 0) for k in range(size)] for c in counts)
        for second, a, b in zip(ALPHABET, random, ordinary):
            if second in SIGNS or ALPHABET[first] in SIGNS:
                ratios.append(0.0)
                continue
            likely = [0.8 * n / max(1, sum(own)) + (0.2 if sum(own) else 1.0) / size for n, own in ((a, random), (b, ordinary))]
            ratios.append(math.log(likely[0] / likely[1]))
    return ratios


def find_secrets(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``(doc_id, assign, access, hex, random)`` for every row, each an array of
    ``(start, kind, end)`` spans in code points, end exclusive.

    ``random`` holds strings that only the character models find; they overlap no
    known form.  A NULL text is empty; repeated rows are scanned like any others.
    """
    ratios = F.split(F.lit(",".join(f"{r:.4f}" for r in learn_ratios(docs, documents))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select("doc_id", "text", *(spans.alias(kind) for kind, spans in known_secrets(F.col("text")).items()))
    rows = rows.withColumn("long", _spans(F.col("text"), len(FORMS), OTHER))

    def is_random(span: Column) -> Column:
        pairs = _transitions(F.substr("text", span["start"] + 1, span["end"] - span["start"]))
        total = F.aggregate(pairs, F.lit(0.0), lambda sum_, pair: sum_ + F.get(ratios, pair))
        return total / F.size(pairs) >= least_ratio

    known = F.concat(*FORMS)
    apart = lambda span: ~F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
    return rows.select("doc_id", *FORMS, F.filter("long", lambda s: apart(s) & is_random(s)).alias("random"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    kinds = F.array(*map(F.lit, [*FORMS, "random"]))
    named = F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"]))
    return F.array_join(named, ",")


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: counts by known form and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    known = F.concat(*FORMS)
    return found.select(
        "doc_id",
        *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in FORMS),
        F.sha2(describe(known), 256).alias("base_sha256"),
        describe(F.concat(known, F.col("random"))).alias("spans"),
    )
