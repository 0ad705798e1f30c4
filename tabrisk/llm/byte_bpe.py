"""Byte-level BPE with the ``tiktoken`` library and a local rank file.

Long texts are cut where white space follows other characters. No match of the split pattern holds white
space after something else, so a cut there changes no token, and the library never meets a huge string
(unless it has no white space at all). Decoding joins the raw bytes of the ids, so texts come back byte
for byte even where a token holds part of a character.

A null text counts as empty. Rows are answered one by one, repeated ones too; other columns are ignored.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.token_counts import batches_by_bytes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 1 << 16
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \n]")


@lru_cache(maxsize=2)
def load_encoding(ranks: str, pattern: str = SPLIT_PATTERN):
    """The encoding of a rank file, without special tokens."""
    import tiktoken

    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def pieces(text: str, length: int = LONG_TEXT) -> Iterator[str]:
    """The text in pieces of at least ``length`` characters that can be encoded on their own."""
    start = 0
    while cut := SAFE_BOUNDARY.search(text, start + length):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding, text: str) -> np.ndarray:
    found = [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text)]
    return found[0] if len(found) == 1 else np.concatenate(found)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(rows).astype(np.int32)))


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids)`` of every row; ``ranks`` is a rank file that all workers can read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in batches:
            ids, first = batch.column(0), 0
            for texts in batches_by_bytes(batch.column(1).to_pylist()):
                found = [encode_text(encoding, text.decode()) for text in texts]
                yield pa.RecordBatch.from_arrays([ids.slice(first, len(texts)), _lists(found)], ["doc_id", "ids"])
                first += len(texts)

    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the rows of ``encode`` with the raw bytes that their ids stand for; null ids give none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        table = np.array([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)], dtype=object)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [b"".join(table[row.values.to_numpy()]) if row.is_valid else b"" for row in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    rows = tokens.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def encode_checked(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every row, after each text has come back unchanged from its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in batches:
            ids, first = batch.column(0), 0
            for texts in batches_by_bytes(batch.column(1).to_pylist()):
                found = [encode_text(encoding, text.decode()) for text in texts]
                if any(encoding.decode_bytes(x.tolist()) != text for x, text in zip(found, texts)):
                    raise ValueError("a text does not come back from its token ids")
                yield pa.RecordBatch.from_arrays([ids.slice(first, len(texts)), pa.array(map(len, found), pa.int64()), _lists(found)], ["doc_id", "n_tokens", "ids"])
                first += len(texts)

    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids array<int>")


def token_digests(decoded: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of decoded rows, to compare tokenizations cheaply."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
