"""Number of subword tokens of every document, without ever holding a document's ids.

A text falls into pre-tokens, which no piece of the vocabulary spans, so its
number of pieces is the sum over them. Every distinct pre-token of the corpus
is encoded once. Its number of pieces is then joined to the pre-tokens of each
document: the most frequent ones from a broadcast table of bounded size, the
rest by a shuffle of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cohortlab.session import cut_lineage

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in the vocabulary, and so equals one in a text
PRE_TOKEN = re.compile("(?:\n| +)[^ \n]*")
FREQUENT = 300_000
KEY_CHARS = 64


def pre_tokens(text: str | None) -> list[str]:
    """The text cut before every run of spaces and every line feed, without the first of the spaces.

    The encoder puts a space before the text, so every pre-token begins with a space or a line feed.
    """
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " ":
        return [word.removeprefix(" ") for word in PRE_TOKEN.findall(" " + text)]
    return text.replace("\n", " \n").split(" ")


def _key(word: str) -> str:
    """The pre-token, or a digest of a long one; two line feeds never begin a pre-token."""
    return word if len(word) <= KEY_CHARS else "\n\n" + sha256(word.encode()).hexdigest()


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-tokens of each batch of texts with their number."""
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column(0):
            counts.update(pre_tokens(text.as_py()))
        yield pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


@cache
def _encoder(model_file: str) -> SentencePieceProcessor:
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_file=model_file)
    pieces = map(encoder.id_to_piece, range(encoder.vocab_size()))
    if any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in pieces):
        raise ValueError(f"{model_file} has pieces that span pre-tokens")
    return encoder


def _encode_once(words: DataFrame, model_file: str) -> DataFrame:
    """(key, n, pieces) of each of ``words`` (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        extra = len(encoder.encode("\n"))  # in front of the line feed the encoder puts a space, not before the word
        for batch in batches:
            own = batch.column(0).to_pylist()
            ids = encoder.encode([("\n" if word[:1] == "\n" else "\n ") + word for word in own], num_threads=1)
            yield pa.record_batch([pa.array(map(_key, own), pa.string()), batch.column(1), pa.array(
                [len(i) - extra for i in ids], pa.int64())], names=["key", "n", "pieces"])

    return words.mapInArrow(count, "key string, n long, pieces long")


def _frequent(known: DataFrame) -> dict[str, int]:
    """Pieces of the most frequent keys, at most FREQUENT: those from a count on that so few reach."""
    size = F.floor(F.log2("n") * 8)
    least, found = None, 0
    for row in known.groupBy(size.alias("size")).agg(F.count("*").alias("keys")).orderBy(F.desc("size")).collect():
        found += row["keys"]
        if found > FREQUENT:
            break
        least = row["size"]
    return {row["key"]: row["pieces"] for row in known.where(size >= F.lit(least)).select("key", "pieces").collect()}


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs``: UTF-8 bytes and tokens of the whole text.

    ``model_file`` is a SentencePiece model none of whose pieces holds a line
    feed or a space after another character; every executor must be able to
    read it. Begin and end tokens don't count. Null and empty texts have no
    bytes and no tokens. Repeated rows each get their row, also with a null
    doc_id; other columns are ignored.
    """
    words = docs.select("text").mapInArrow(_distinct, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    known = cut_lineage(_encode_once(words, model_file))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(known))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = frequent.value
        for batch in batches:
            tokens, rare = [], []
            for text in batch.column(1):
                own = pre_tokens(text.as_py())
                found = list(map(pieces.get, own))
                if None in found:
                    keys = [_key(word) for word, n in zip(own, found) if n is None]
                    found = [n for n in found if n is not None] + [pieces[key] for key in keys if key in pieces]
                    rare.append([key for key in keys if key not in pieces])
                else:
                    rare.append([])
                tokens.append(sum(found))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(tokens, pa.int64()), pa.array(
                rare, pa.list_(pa.string()))], names=["doc_id", "n_bytes", "tokens", "rare"])

    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    doc = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", n_bytes.alias("n_bytes")).mapInArrow(
        add, f"doc_id {doc}, n_bytes long, tokens long, rare array<string>")
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
    rest = rows.select("row", F.explode("rare").alias("key")).join(known, "key").groupBy("row").agg(
        F.sum("pieces").alias("more"))
    return rows.join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
