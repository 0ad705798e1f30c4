"""Exact search for the vectors with the largest inner products.

Queries and vectors are dealt into parts of bounded size, and every pair of parts is one task's work: tiles
of queries times tiles of vectors, of which only each query's best few are kept. The short lists of a query
then merge in a tree, so that no task reads more than a few of them. Every product is computed; equal ones
rank by the smaller id.

Vectors that are null, or hold a null, NaN or infinite number, take no part, nor do rows without an id. Only
vectors of a query's own length are compared with it, and never its own id. Rows that repeat a query's id
count as one query, with the smallest of their vectors; rows that repeat a vector's id are found each for
itself. Products of whole numbers are exact while their sums stay below 2**53. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.store import stored

#: Numbers (rows times length) in a part of the queries and of the vectors.
QUERY_NUMBERS, VECTOR_NUMBERS = 1 << 19, 1 << 22
#: Rows of the tiles that are multiplied.
QUERY_TILE, VECTOR_TILE = 256, 8192
#: Lists of one query that merge at once.
FAN_IN = 16


def is_finite(vector: Column) -> Column:
    """Whether a vector and all its numbers are there and finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good, F.lit(False))


def _keep_first_of_equal(products: np.ndarray, kept: np.ndarray, floor: np.ndarray, k: int) -> None:
    """Of entries equal to their row's floor, keep only as many, from the left, as ``k`` leaves room for."""
    for row in np.flatnonzero(kept.sum(axis=1) > k):
        equal = np.flatnonzero(products[row] == floor[row])
        above = int((products[row] > floor[row]).sum())
        kept[row, equal[max(k - above, 0) :]] = False


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, id, product)`` of every query row's ``k`` largest products, best first."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    found = []
    for first in range(0, len(queries), QUERY_TILE):
        own = query_ids[first : first + QUERY_TILE]
        rows, hits, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        floor = np.full(len(own), -np.inf)
        for start in range(0, len(vectors), VECTOR_TILE):
            tile = ids[start : start + VECTOR_TILE]
            products = queries[first : first + QUERY_TILE] @ vectors[start : start + VECTOR_TILE].T
            lows, highs = np.searchsorted(tile, own), np.searchsorted(tile, own, side="right")
            for row in np.flatnonzero(highs > lows):
                products[row, lows[row] : highs[row]] = -np.inf
            kept = (products >= floor[:, None]) & (products > -np.inf)
            crowded = np.flatnonzero(kept.sum(axis=1) > k)
            if len(crowded):
                floor[crowded] = np.partition(products[crowded], -k, axis=1)[:, -k]
                kept[crowded] = products[crowded] >= floor[crowded, None]
                _keep_first_of_equal(products, kept, floor, k)
            more, columns = np.nonzero(kept)
            rows, hits = np.append(rows, more), np.append(hits, tile[columns])
            scores = np.append(scores, products[more, columns])
            best = np.lexsort((hits, -scores, rows))
            place = np.arange(len(best)) - np.searchsorted(rows[best], rows[best])
            best = best[place < k]
            rows, hits, scores = rows[best], hits[best], scores[best]
            last = np.flatnonzero(np.bincount(rows, minlength=len(own)) == k)
            floor[last] = scores[np.searchsorted(rows, last, side="right") - 1]
        found.append((rows + first, hits, scores))
    return tuple(np.concatenate(column) for column in zip(*found))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("id").to_numpy(), values.reshape(len(table), -1)


def _parts(rows: DataFrame, numbers: int) -> int:
    total = rows.agg(F.coalesce(F.sum(F.size("vector").cast("long")), F.lit(0))).first()[0]
    return max(1, -(-total // numbers))


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """For each of ``queries(query_id, vector)`` the ``k`` rows of ``vectors(vec_id, vector)`` with the largest
    inner products: ``(query_id, rank, vec_id, score)``, all rows where there are fewer."""
    asked = queries.where(F.col("query_id").isNotNull() & is_finite(F.col("vector"))).groupBy(F.col("query_id").cast("long").alias("id")).agg(F.min(F.col("vector").cast("array<double>")).alias("vector"))
    given = vectors.where(F.col("vec_id").isNotNull() & is_finite(F.col("vector"))).select(F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    asked, given = stored(asked, "query-vectors"), stored(given, "searched-vectors")
    down, across = _parts(asked, QUERY_NUMBERS), _parts(given, VECTOR_NUMBERS)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).cast("int")
        rows = rows.select(F.size("vector").alias("length"), "id", "vector", spread.alias(own))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "part", "best"]
        kind = pa.list_(pa.struct([("below", pa.float64()), ("vec_id", pa.int64())]))
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], kind)], names)
        own, matrix = _matrix(left)
        rows, hits, scores = best_products(own, matrix, *_matrix(right), k)
        bounds = np.searchsorted(rows, np.arange(len(own) + 1)).astype(np.int32)
        entries = pa.StructArray.from_arrays([pa.array(-scores), pa.array(hits)], ["below", "vec_id"])
        part = np.full(len(own), right.column("across")[0].as_py(), np.int32)
        return pa.table([pa.array(own), pa.array(part), pa.ListArray.from_arrays(pa.array(bounds), entries)], names)

    left = dealt(asked, "down", down, "across", across).groupBy("length", "down", "across")
    right = dealt(given, "across", across, "down", down).groupBy("length", "down", "across")
    lists = left.cogroup(right).applyInArrow(search, "query_id long, part int, best array<struct<below: double, vec_id: long>>")
    while True:
        lists = lists.groupBy("query_id", F.expr(f"part div {FAN_IN}").cast("int").alias("part")).agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
        across = -(-across // FAN_IN)
        if across == 1:
            break
    ranked = lists.select("query_id", F.posexplode("best").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score"))
