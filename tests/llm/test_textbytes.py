"""Word hashes of very long words, and extra columns of filtering stages."""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.quality import drop_low_quality
from quayside.llm.similarity_join import keep_one_of_each
from quayside.llm.textbytes import hash_words, split_words, text_bytes


def test_long_words_of_the_same_blocks_differ():
    blocks = ["a" * 64, "b" * 64, "ab" * 32, "b" * 64, "a" * 64]
    words = sorted({"".join(order) for order in permutations(blocks)}) + ["a" * n for n in range(60, 200)]
    data, offsets = text_bytes(pa.array([" ".join(words)]))
    starts, ends, _ = split_words(data, offsets)
    assert len(set(hash_words(data, starts, ends).tolist())) == len(words)


def test_stages_keep_extra_columns_of_any_name(spark, documents):
    docs = documents([(i, f"made up line number {i} of a text\nshared line that all the documents hold") for i in range(12)])
    extra = ["_gone", "_own", "_lines", "_id", "_n_lines", "_score", "_leaking", "_extra", "class_id", "item_id", "h1", "line", "score", "quality"]
    wide = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in extra})
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id bigint, quality int")
    items = spark.createDataFrame([(1, "no document holds this made up question and its answer")], "item_id bigint, text string")
    for stage, rest in ((drop_repeated_lines, ()), (drop_low_quality, (labels,)), (keep_one_of_each, ()), (drop_contaminated, (items,))):
        kept = stage(wide, *rest)
        assert kept.columns == wide.columns
        assert all(r[c] == f"{c}{r.doc_id}" for r in kept.collect() for c in extra)
        assert kept.count() == stage(docs, *rest).count()
