"""Remove lines that an earlier line of the corpus repeats, exactly or with one word edited.

Lines are compared by words, the pieces between single spaces.  Two lines are near
copies if one word inserted, deleted or replaced turns one into the other.  All
lines within that bound of each other have a *variant* in common, the line without
the edited word, so an equality join of hashed variants finds them.

Every line has as many variants as words.  To emit them only where they can match,
lines first meet by halves: one edit leaves either the first or the last half of
the words untouched.  A line whose halves no other line has needs no variants.

The edit distance of every candidate is verified on the words, and the earlier
line stays: the one in the document with the smaller id, or higher up.  Everything
runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.textbytes import any_extra_columns
from quayside.operators.relational import per_key_side
from quayside.session import shared_dir

LEAST_WORDS = 5
LEAST_CHARS = 20
LEAST_WORDS_EDITED = 10
_MASK = (1 << 61) - 1


def _long_enough(line: Column) -> Column:
    """Whether a line has enough words, or enough characters in text without spaces."""
    return (F.size(F.split(line, " ", LEAST_WORDS)) >= LEAST_WORDS) | (F.length(line) >= LEAST_CHARS)


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, pos, line, n)`` for the lines that are long enough to compare."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), "text")
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    spaces = F.length("line") - F.length(F.replace(F.col("line"), F.lit(" "), F.lit("")))
    return lines.withColumn("n", spaces + 1).where((F.col("n") >= LEAST_WORDS) | (F.length("line") >= LEAST_CHARS))


def _line_hashes() -> list[Column]:
    return [F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")]


def _half(side: int, shorter: int) -> Column:
    """Hash of the first (1) or last (-1) half of the words, as counted in a line
    with ``shorter`` words less."""
    return F.expr(f"xxhash64({side}, (n - {shorter}) div 2, substring_index(line, ' ', {side} * cast((n - {shorter}) div 2 as int)))")


def _pair_hash(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b).bitwiseAND(F.lit(_MASK))


def _variants(lines: DataFrame) -> DataFrame:
    """``(key, slot, place)``: the hash of every line (slot 0) and of the line
    without its word number ``slot``.

    A line's hash is the sum of the hashes of neighbouring words, so that each
    variant follows from the whole with three hashes."""
    words = F.concat(F.array(F.lit("\n")), F.split("line", " ", -1), F.array(F.lit("\n")))
    pairs = F.transform(F.sequence(F.lit(0), F.size("w") - 2), lambda i: _pair_hash(F.get("w", i), F.get("w", i + 1)))
    add = lambda total, x: (total + x).bitwiseAND(F.lit(_MASK))
    without = lambda i: (
        F.col("total") - F.get("p", i - 1) - F.get("p", i) + _pair_hash(F.get("w", i - 1), F.get("w", i + 1))
    ).bitwiseAND(F.lit(_MASK))
    keyed = (
        lines.select("place", words.alias("w"))
        .select("place", "w", pairs.alias("p"))
        .select("place", "w", "p", F.aggregate("p", F.lit(0).cast("bigint"), add).alias("total"))
    )
    slots = F.sequence(F.lit(0), F.size("w") - 2)
    return keyed.select(
        "place", F.posexplode(F.transform(slots, lambda i: F.when(i == 0, F.col("total")).otherwise(without(i)))).alias("slot", "key")
    )


def _without_word(line: str, slot: str) -> Column:
    words = F.split(line, " ", -1)
    left = F.slice(words, F.lit(1), F.greatest(F.col(slot) - 1, F.lit(0)))
    return F.when(F.col(slot) == 0, words).otherwise(F.concat(left, F.slice(words, F.col(slot) + 1, F.size(words))))


def edited_lines(docs: DataFrame, heads: DataFrame) -> DataFrame:
    """``(h1, h2)`` of the lines that an earlier line equals but for one word."""
    long = heads.where(F.col("n") >= LEAST_WORDS_EDITED)
    halves = long.select("first", F.explode(F.array_distinct(F.array("a0", "a1", "b0", "b1"))).alias("half"))
    met = halves.groupBy("half").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select("half")
    wanted = halves.join(met.repartition(F.xxhash64("half")), "half", "left_semi").select("first").distinct()
    by_document = wanted.groupBy(F.col("first.doc_id").alias("id")).agg(F.collect_set("first.pos").alias("places"))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    lines = (
        texts.join(by_document, F.col("doc_id") == F.col("id"))
        .select("doc_id", F.split("text", "\n", -1).alias("lines"), F.explode("places").alias("pos"))
        .select(F.struct("doc_id", "pos").alias("place"), F.get("lines", F.col("pos")).alias("line"))
        .checkpoint()
    )
    variants = _variants(lines)
    # the earliest line of each variant stands for all lines that differ in the same word
    leaders = variants.groupBy("key", "slot").agg(F.min("place").alias("leader")).withColumnRenamed("slot", "leader_slot")
    pairs = (
        variants.where("slot > 0")
        .join(leaders.repartition(F.xxhash64("key")), "key")
        .where("place <> leader and (leader_slot = slot or leader_slot = 0)")
        .select(
            F.greatest("place", "leader").alias("later"), F.least("place", "leader").alias("earlier"),
            F.when(F.col("place") > F.col("leader"), F.col("slot")).otherwise(F.col("leader_slot")).alias("later_slot"),
            F.when(F.col("place") > F.col("leader"), F.col("leader_slot")).otherwise(F.col("slot")).alias("earlier_slot"),
        )
        .distinct()
    )
    one = lines.select(F.col("place").alias("later"), F.col("line").alias("later_line"))
    two = lines.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line"))
    checked = pairs.join(one, "later").join(two, "earlier").where(
        _without_word("later_line", "later_slot") == _without_word("earlier_line", "earlier_slot")
    )
    return checked.select(F.col("later_line").alias("line")).select(*_line_hashes()).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, pos)`` of every line to remove."""
    lines = _lines(docs)
    keyed = lines.select("doc_id", "pos", "n", *_line_hashes(), *(
        _half(side, less).alias(f"{name}{less}") for side, name in ((1, "a"), (-1, "b")) for less in (0, 1)
    ))
    heads = keyed.groupBy("h1", "h2").agg(
        F.min(F.struct("doc_id", "pos")).alias("first"), F.count(F.lit(1)).alias("copies"),
        *(F.min(c).alias(c) for c in ("n", "a0", "a1", "b0", "b1")),
    )
    edited = edited_lines(docs, heads).withColumn("edited", F.lit(True))
    bad = (
        heads.select("h1", "h2", "first", "copies").join(edited, ["h1", "h2"], "left").where("copies > 1 or edited")
        .select("h1", "h2", "first", F.coalesce("edited", F.lit(False)).alias("edited"))
        .repartition(F.xxhash64("h1", "h2"))  # lets a line with very many copies be split over tasks
    )
    places = lines.select("doc_id", "pos", *_line_hashes())
    return places.join(bad, ["h1", "h2"]).where(
        F.col("edited") | (F.struct("doc_id", "pos") != F.col("first"))
    ).select("doc_id", "pos")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with repeated lines cut out of ``text``, and
    ``_n_lines`` and ``_n_removed``, the lines that were compared and removed.

    Lines of fewer than ``LEAST_WORDS`` words and ``LEAST_CHARS`` characters recur by
    chance and always stay; lines of fewer than ``LEAST_WORDS_EDITED`` words only go if
    they are equal.
    Rows without id or text stay as they are.  Rows that share an id are one
    document: a line at the same place doesn't repeat itself.
    """
    return _cut(docs, _places(docs))


def _places(docs: DataFrame) -> DataFrame:
    """``(_id, _gone)``: the places of each document's repeated lines."""
    shared_dir(docs.sparkSession)
    return repeated_lines(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("pos").alias("_gone"))


def _cut(docs: DataFrame, gone: DataFrame) -> DataFrame:
    joined = docs.join(gone, docs["doc_id"].cast("bigint") == gone["_id"], "left")
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    )
    compared = F.size(F.filter("_lines", _long_enough))
    return (
        joined.withColumn("_lines", lines)
        .withColumns({
            "text": text,
            "_n_lines": F.when(F.col("text").isNull(), 0).otherwise(compared),
            "_n_removed": F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")),
        })
        .select(*docs.columns, "_n_lines", "_n_removed")
    )


def _with_own_lines(docs: DataFrame, cut: DataFrame) -> DataFrame:
    """``_own``: ids of the documents in ``cut`` with a short line that no earlier
    document holds."""
    left = cut.select(F.col("doc_id").cast("bigint").alias("_own"), F.explode(F.split("text", "\n", -1)).alias("line"))
    left = left.where(F.col("line").rlike(r"\S")).select("_own", *_line_hashes()).distinct()
    texts = docs.where("doc_id is not null and text is not null")
    short = texts.select(F.col("doc_id").cast("bigint"), F.explode(F.split("text", "\n", -1)).alias("line"))
    short = short.where(~_long_enough(F.col("line"))).select("doc_id", *_line_hashes())
    first = short.join(per_key_side(left.select("h1", "h2").distinct()), ["h1", "h2"]).groupBy("h1", "h2").agg(F.min("doc_id").alias("first"))
    return left.join(per_key_side(first), ["h1", "h2"]).where("first = _own").select("_own").distinct()


@any_extra_columns
def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, and without the documents that hold nothing
    of their own: every compared line repeats an earlier one, and every short line
    occurs in an earlier document.  ``n_chars`` follows the new text."""
    gone = _places(docs).checkpoint()
    cut = _cut(docs, gone)
    bare = "_n_removed > 0 and _n_removed >= _n_lines"
    own = _with_own_lines(docs, cut.where(bare))
    kept = cut.join(own, cut["doc_id"].cast("bigint") == own["_own"], "left").where(f"not ({bare}) or _own is not null")
    kept = kept.select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else kept


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its repeated lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select(
        "doc_id", "text", F.col("_n_lines").alias("n_lines"), F.col("_n_removed").alias("n_removed")
    )
