"""Compression of vectors to short codes, one codebook entry for each part of a vector.

Vectors become whole numbers and are cut into equal parts. Each part's codebook is refined in rounds over the
distinct parts of all vectors, kept once and sorted as the leaves of a trie whose levels are the part's
dimensions. A walk over the trie in depth-first order adds up, node by node, the squared distance to every
entry, so parts that begin alike share that work; a leaf takes the nearest entry and adds its part to it,
weighted by how many vectors have it.

Vectors that are null, or hold a null, NaN or infinite number, get no code, nor do those of another length
than the vector with the smallest id. Whole numbers beyond 2**28 either way are held at that bound. Tables
with fewer vectors than entries get fewer entries; an empty table gets none. Rows that repeat an id are coded
each for itself. Other columns are kept on request.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.store import stored
from tabrisk.llm.vector_search import is_finite

LARGEST = 1 << 28
#: Leaves of the trie that are walked at once.
LEAVES = 16_384


def whole_numbers(vectors: DataFrame, scale: int = 4096, keep: Sequence[str] = ()) -> DataFrame:
    """``(vec_id, ..., numbers)`` of the vectors that can be coded: floor(scale * x) of every x of ``embedding``,
    beside the columns named in ``keep``."""
    def whole(x):
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")

    good = vectors.where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    return good.select("vec_id", *keep, F.transform("embedding", whole).alias("numbers"))


def entry_distances(leaves: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of sorted parts to all entries, added up once for each common prefix."""
    sums = np.zeros((1, len(entries)), np.int64)
    node = np.zeros(len(leaves), np.int64)  # the node of each leaf at the level above
    new = np.zeros(len(leaves), bool)
    new[:1] = True
    for level in range(leaves.shape[1]):
        values = leaves[:, level]
        new[1:] |= values[1:] != values[:-1]
        heads = np.flatnonzero(new)
        sums = sums[node[heads]] + (values[heads, None] - entries[:, level]) ** 2
        node = np.cumsum(new) - 1
    return sums[node]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each sorted part (the first of equals) and its squared distance."""
    chosen, errors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(parts), LEAVES):
        distances = entry_distances(parts[first : first + LEAVES], entries)
        best = distances.argmin(axis=1)
        chosen.append(best)
        errors.append(distances[np.arange(len(best)), best])
    return np.concatenate(chosen), np.concatenate(errors)


def _as_bytes(parts: np.ndarray) -> pa.Array:
    """Parts as byte strings whose order is that of their numbers."""
    raw = pa.py_buffer(np.ascontiguousarray((parts + (1 << 31)).astype(">u4")))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * parts.shape[1]), len(parts), [None, raw]).cast(pa.binary())


def _from_bytes(column: pa.Array, width: int) -> np.ndarray:
    _, offsets, data = column.buffers()
    first = int(np.frombuffer(offsets, np.int32)[column.offset])
    return np.frombuffer(data, ">u4", len(column) * width, first).reshape(-1, width).astype(np.int64) - (1 << 31)


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct parts, which of them each row is, and how many rows each has."""
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    which = np.empty(len(parts), np.int64)
    which[order] = np.cumsum(new) - 1
    return ranked[new], which, np.diff(np.flatnonzero(new), append=len(parts))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _trie(numbers: DataFrame, parts: int, width: int) -> DataFrame:
    """``(position, part, vectors)``: the parts of all vectors in the order of their trie, with how many have each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(0))
            for position in range(parts):
                some, _, counts = _distinct(matrix[:, position * width : (position + 1) * width])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), position, np.int32)), _as_bytes(some), pa.array(counts)], ["position", "part", "vectors"])

    pieces = numbers.select("numbers").mapInArrow(cut, "position int, part binary, vectors long")
    return pieces.repartitionByRange("position", "part").sortWithinPartitions("position", "part")


def _refined(trie: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry moves to the floored mean of the parts nearest to it."""
    shared = trie.sparkSession.sparkContext.broadcast(books)
    width = books.shape[2]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        totals = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            positions, weights = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            leaves = _from_bytes(batch.column(1), width)
            for position in np.unique(positions):
                own = positions == position
                some, weight = leaves[own], weights[own]
                chosen, _ = nearest_entries(some, books[position])
                np.add.at(totals[position], chosen, np.column_stack([some * weight[:, None], weight]))
        position, entry, place = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(position.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(totals[position, entry, place])],
            ["position", "entry", "place", "total"],
        )

    found = trie.mapInArrow(walk, "position int, entry int, place int, total long")
    totals = np.zeros((*books.shape[:2], width + 1), object)
    for row in found.groupBy("position", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[row.position, row.entry, row.place] = int(row.total)
    shared.destroy()
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books).astype(np.int64)


def fit_codebooks(numbers: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks as an array of (part, entry, number), from the ``numbers`` of all vectors.

    Each starts as the parts of the vectors with the smallest ids and is refined ``rounds`` times; entries
    that no part is nearest to stay as they are.
    """
    first = numbers.select("vec_id", "numbers").orderBy("vec_id", "numbers").limit(1).collect()
    length = len(first[0].numbers) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} numbers can't be cut into {parts} equal parts")
    same = numbers.where(F.size("numbers") == length)
    start = np.array([row.numbers for row in same.select("vec_id", "numbers").orderBy("vec_id", "numbers").limit(entries).collect()], np.int64)
    books = np.swapaxes(start.reshape(len(start), parts, length // parts), 0, 1)
    if length:
        trie = stored(_trie(same, parts, length // parts), "part-trie")
        for _ in range(rounds):
            books = _refined(trie, books)
    return books


def encode(numbers: DataFrame, books: np.ndarray, keep: Sequence[str] = ()) -> DataFrame:
    """``(vec_id, ..., code, error)`` of the vectors that the codebooks fit: the nearest entry of each part, in hex,
    and the squared distances to them, added up."""
    shared = numbers.sparkSession.sparkContext.broadcast(books)
    parts, entries, width = books.shape
    digits = max(2, len(f"{max(entries - 1, 0):x}"))
    columns = ["vec_id", *keep]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([f"{entry:0{digits}x}" for entry in range(entries)], object)
        for batch in batches:
            matrix = _matrix(batch.column(len(columns)))
            codes, errors = np.full(len(batch), "", object), np.zeros(len(batch), np.int64)
            for position in range(parts):
                leaves, which, _ = _distinct(matrix[:, position * width : (position + 1) * width])
                chosen, error = nearest_entries(leaves, shared.value[position])
                codes, errors = codes + names[chosen[which]], errors + error[which]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], pa.array(codes, pa.string()), pa.array(errors)], names=[*batch.schema.names[: len(columns)], "code", "error"])

    kinds = [f"`{name}` {numbers.schema[name].dataType.simpleString()}" for name in columns]
    fitting = numbers.where((F.size("numbers") == parts * width) & F.lit(entries > 0)).select(*columns, "numbers")
    return fitting.mapInArrow(assign, ", ".join([*kinds, "code string", "error long"]))


def digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
