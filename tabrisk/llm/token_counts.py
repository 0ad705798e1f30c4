"""Token counts of whole texts by a ``tokenizers`` vocabulary that drops white space.

Words between ASCII white space are encoded on their own, and so are full stops and commas that end one:
no token of a lower-case word vocabulary reaches across these boundaries, so a text's count is the sum
over its parts, however long the text. Arrow functions return the lengths only. A worker keeps the counts of the words it has met, up to a bound, and sends the
library new words in batches of about equal bytes.

A null text counts as empty. Rows are answered one by one, repeated ones too; other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20
#: The library keeps far more than a word's bytes until a batch is counted, so it gets small batches.
LIBRARY_BYTES = 1 << 16
KNOWN_WORDS = 1 << 18
WORD_END = re.compile(rb"(?<=[A-Za-z0-9])([.,]+)(?=[\s]|$)")


def split_words(text: bytes) -> list[bytes]:
    """The parts of a text that can be encoded on their own, in lower case unless a special token may be among them."""
    return WORD_END.sub(rb" \1", text if b"<|" in text else text.lower()).split()


class WordCounter:
    """Counts the tokens of texts, remembering up to ``KNOWN_WORDS`` words."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> list[int]:
        words = [split_words(text) for text in texts]
        new = set().union(*words).difference(self._known)
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._known = {}
            new = set().union(*words)
        for batch in batches_by_bytes(sorted(new, key=len), LIBRARY_BYTES):
            found = self._tokenizer.encode_batch_fast([word.decode() for word in batch], add_special_tokens=False)
            self._known.update(zip(batch, map(len, found)))
        known = self._known.__getitem__
        return [sum(map(known, parts)) for parts in words]


def batches_by_bytes(texts: Iterable[bytes], most: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of up to ``most`` bytes; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


@lru_cache(maxsize=2)
def _counter(path: str) -> WordCounter:
    return WordCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row; ``vocabulary`` is a tokenizer file that all workers can read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            ids, first = batch.column(0), 0
            for texts in batches_by_bytes(text.as_py() for text in batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), pa.array(map(len, texts), pa.int64()), pa.array(counter.count(texts), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )
                first += len(texts)

    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
