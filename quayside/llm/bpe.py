"""Byte-pair encoding and decoding of whole texts with forced-boundary splitting.

A merge can only join two neighbouring bytes if some vocabulary token contains
them side by side.  A pair of bytes that no token contains is therefore a certain
cut: the fragments on both sides encode independently, and their ids only need to
be concatenated.  White space occurs in no token, so a text falls apart into words
that repeat a great deal.  New words are cut at every other such pair, and their
fragments encoded one by one; a worker remembers the ids of what it has met, so most of a
text is put together by looking words up.

The vocabulary comes from a ``tokenizers`` JSON file whose path the caller gives.
Results equal that library's own ``encode`` (without added special tokens) and
``decode`` (special tokens kept).
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.textbytes import slices

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 500_000
CACHED_BYTES = 64 << 20
LOT = 1_000  # new words that are normalised together
_MARK = "\x01"  # stands between them


class FragmentEncoder:
    """Encodes texts word by word, and words fragment by fragment."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        config = json.loads(vocabulary)
        self.tokenizer = Tokenizer.from_str(vocabulary)
        suffix = config["model"].get("end_of_word_suffix") or ""
        config["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(config)).model  # for fragments that don't end a word
        self.last = self.tokenizer.model
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.odd = re.compile(b"|".join(map(re.escape, map(str.encode, [_MARK, *self.special]))))
        # byte pairs, in the vocabulary's spelling, that stand in no token; words end with a line break
        self.apart = np.ones((512, 512), bool)
        self.apart[:, ord("\n")] = False
        for token in config["model"]["vocab"]:
            codes = list(map(ord, token.removesuffix(suffix)))
            self.apart[codes[:-1], codes[1:]] = False
        self.tokens = pa.array([self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())])
        self.forget()
        (self.mark,) = self.fragments(_MARK)

    def forget(self) -> None:
        # ids, four bytes a token, of fragments and of pieces without white space
        self.known: dict[str, bytes] = {}
        self.ids: dict[bytes, bytes] = {}
        self.held = 0

    def fragments(self, text: str) -> list[str]:
        """The text's words, cut at all pairs that no token contains; a fragment that ends
        its word ends with a line break."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        words = "".join([f"{word}\n" for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)])
        codes = np.frombuffer(words.encode("utf-16-le"), np.uint16)
        cuts = [0, *(np.flatnonzero(self.apart[codes[:-1], codes[1:]]) + 1).tolist(), len(words)]
        found = [words[a:b] for a, b in pairwise(cuts) if a < b]
        for fragment in {f for f in found if f not in self.known}:
            model = self.last if fragment[-1] == "\n" else self.inner
            self.known[fragment] = array("i", [t.id for t in model.tokenize(fragment.rstrip("\n"))]).tobytes()
        return found

    def keep(self, piece: bytes, parts: Iterable[bytes]) -> None:
        self.ids[piece] = b"".join(parts)
        self.held += 2 * len(piece) + len(self.ids[piece])

    def with_specials(self, text: str) -> Iterator[bytes]:
        """Ids, in parts, of a text that may hold special tokens or the mark."""
        at = 0
        for found in self.specials.finditer(text):
            yield from map(self.known.__getitem__, self.fragments(text[at : found.start()]))
            yield array("i", [self.special[found[0]]]).tobytes()
            at = found.end()
        yield from map(self.known.__getitem__, self.fragments(text[at:]))

    def learn(self, pieces: set[bytes]) -> None:
        """Encode new pieces of text without white space."""
        odd = list(filter(self.odd.search, pieces))
        for piece in odd:
            self.keep(piece, self.with_specials(piece.decode()))
        plain = list(pieces.difference(odd))
        for start in range(0, len(plain), LOT):
            lot, parts = iter(plain[start : start + LOT]), []
            for fragment in self.fragments("".join(f"{p.decode()} {_MARK} " for p in plain[start : start + LOT])):
                if fragment == self.mark:
                    self.keep(next(lot), parts)
                    parts = []
                else:
                    parts.append(self.known[fragment])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of every text."""
        pieces = [text.encode().split() for text in texts]
        if len(self.ids) > CACHED_WORDS or self.held > CACHED_BYTES:
            self.forget()
        self.learn({p for p in set(chain.from_iterable(pieces)) if p not in self.ids})
        ids = [b"".join(map(self.ids.__getitem__, own)) for own in pieces]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of every list of ids; NULL lists are empty."""
        ids = pc.fill_null(ids, [])
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.tokens.take(ids.flatten())), " ")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> FragmentEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
    return FragmentEncoder(vocabulary)


def _encode(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in batches:
            for part in slices(batch):
                ids = own.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, own.decode(ids)], names=["doc_id", "token_ids", "text"])

    return run


def _decode(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part.column("token_ids")
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, own.decode(ids)], names=["doc_id", "token_ids", "text"])

    return run


def vocabulary_file(path: str | None = None) -> str:
    """The vocabulary's JSON text; by default from the folder in ``TOKENIZER_DIR``.

    It is read once, where the job starts, and travels with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, token_ids, text)`` for every row, with the text that the ids decode to;
    a NULL or empty text has no tokens.

    Repeated rows and NULL ids are kept as they are; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _encode(vocabulary), "doc_id bigint, token_ids array<int>, text string"
    )


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, token_ids)`` for every row, as :func:`encode_and_decode` gives them."""
    return encode_and_decode(docs, vocabulary).drop("text")


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, token_ids, text)`` with the text that the ids decode to."""
    return encoded.select("doc_id", "token_ids").mapInArrow(
        _decode(vocabulary), "doc_id bigint, token_ids array<int>, text string"
    )


def token_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by one space."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count with digests of its ids and of the decoded text."""
    encoded = encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_file())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        token_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
