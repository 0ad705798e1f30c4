"""Ranked lexical search with posting lists cut into blocks of similar documents.

Documents are scored by the summed weights of an item's terms in them (terms are runs of letters, digits
and non-ASCII characters, with A-Z read as a-z; each counts once). The corpus is searched in shards of bounded size. In a
shard, each term's posting list is clustered by document similarity, and every block of the list keeps the
largest score that each term reaches in any of its documents. The sum of these maxima over an item's terms
bounds the score of all documents of the block, so a block is skipped only when that bound shows that none
of them can enter the item's list. Whole posting lists are skipped by the same argument. Results are exact.

Items are read in blocks whose terms fit a worker's memory, and the corpus is searched once for each block.
Terms are told apart by 64-bit hashes. Null and empty texts have no terms; items without terms or id give no
rows, and rows that repeat an item's id add their terms to it. Documents without an id count in the
statistics but are not ranked; each row of a repeated id is ranked for itself. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabrisk.llm.store import stored
from tabrisk.llm.words import ALPHANUMERIC, hash_words, text_blocks

#: Terms of the items that one search of the corpus serves.
ITEM_TERMS = 1_000_000
#: A shard ends at this many postings or documents, whichever comes first.
SHARD_POSTINGS, SHARD_DOCUMENTS = 2_000_000, 32_768
#: Documents in a block of a posting list, on average.
BLOCK = 64
#: Numbers in the table of a posting list's documents and terms that is held at once.
TABLE_CELLS = 2_000_000
#: Numbers in the sketch by which documents are compared.
SKETCH = 16


def _item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, terms)``: the distinct term hashes of every item."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                bounds, (terms,) = hash_words(block, ALPHANUMERIC)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(terms.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(lists)), lists], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    found = items.where("item_id is not null").select("item_id", text).mapInArrow(read, f"item_id {kind}, terms array<long>")
    return found.select("item_id", F.explode("terms").alias("term")).distinct().groupBy("item_id").agg(F.collect_list("term").alias("terms"))


class Items(NamedTuple):
    """Items as rows of term numbers: item i holds ``terms[bounds[i]:bounds[i + 1]]``, numbers into ``vocabulary``."""

    ids: list
    bounds: np.ndarray
    terms: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Items:
        hashes = np.array([term for row in rows for term in row.terms], np.int64).view(np.uint64)
        vocabulary, terms = np.unique(hashes, return_inverse=True)
        return cls([row.item_id for row in rows], np.cumsum([0, *(len(row.terms) for row in rows)]), terms, vocabulary)


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(doc_id, length, terms, counts)`` per document: its number of terms, and which items' terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                bounds, (words,) = hash_words(block, ALPHANUMERIC)
                spot = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hit = known[spot] == words
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                cells, counts = np.unique(row[hit] * len(known) + spot[hit], return_counts=True)
                ends = np.searchsorted(cells, np.arange(len(bounds)) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(bounds) - 1), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array((cells % len(known)).astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.astype(np.int64)))],
                    ["doc_id", "length", "terms", "counts"],
                )

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(read, "doc_id long, length long, terms array<int>, counts array<long>")


class Scoring(NamedTuple):
    """Corpus statistics: documents with terms, all their terms, and the weight of each term."""

    documents: int
    length: int
    weights: np.ndarray

    def scores(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each posting adds to the score of its document."""
        norm = 10 + 90 * lengths * self.documents // self.length
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm))


def _scoring(postings: DataFrame, size: int) -> Scoring:
    total = postings.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(size, np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    return Scoring(total[0], total[1], np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64))


class Best:
    """The ``k`` best documents of every item so far, and the score that a document needs to join them."""

    def __init__(self, items: int, k: int) -> None:
        self._k = k
        self.needed = np.ones(items, np.int64)
        self.scores = [np.zeros(0, np.int64)] * items
        self.ids = [np.zeros(0, np.int64)] * items

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.needed[item]
        scores, ids = np.append(self.scores[item], scores[good]), np.append(self.ids[item], ids[good])
        best = np.lexsort((ids, -scores))[: self._k]
        self.scores[item], self.ids[item] = scores[best], ids[best]
        if len(best) == self._k:
            self.needed[item] = max(self.scores[item][-1], 1)


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions starts[i] to starts[i] + sizes[i] - 1 of all i in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Shard:
    """Some documents with their posting lists; a row of ``terms`` and ``scores`` lists a document's postings."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, scores: np.ndarray, vocabulary: int) -> None:
        self.ids, self.sizes, self.terms, self.scores = ids, sizes, terms, scores
        self.starts = np.cumsum(sizes) - sizes
        rows = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(terms, kind="stable")
        self.lists = rows[order]
        self.ends = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.highest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.highest, terms, scores)
        signs = np.random.default_rng(3).choice([-1.0, 1.0], (SKETCH, vocabulary))
        sketch = np.stack([np.bincount(rows, scores * row[terms], len(ids)) for row in signs], axis=1)
        self.sketch = (sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)).astype(np.float32)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The posting list of a term, ordered by its blocks of similar documents, and where each block begins."""
        rows = self.lists[self.ends[term] : self.ends[term + 1]]
        if len(rows) <= BLOCK:
            return rows, np.zeros(1, np.int64)
        centres = self.sketch[rows[BLOCK // 2 :: BLOCK]]
        nearest = np.argmax(self.sketch[rows] @ centres.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        return rows[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))

    def table(self, rows: np.ndarray, column: np.ndarray) -> np.ndarray:
        """What each term adds to each of some documents; ``column`` numbers the wanted terms from 0 (others: -1)."""
        sizes = self.sizes[rows]
        spots = _gather(self.starts[rows], sizes)
        columns = column[self.terms[spots]]
        kept = np.flatnonzero(columns >= 0)
        cells = np.zeros((len(rows), int(column.max()) + 1), np.int64)
        cells[np.repeat(np.arange(len(rows)), sizes)[kept], columns[kept]] = self.scores[spots[kept]]
        return cells

    def search(self, items: Items, best: Best) -> None:
        """Enter the shard's documents into the lists of all items."""
        turn = np.argsort(np.argsort(-self.highest, kind="stable"))  # lists are read from the highest score down
        owner = np.repeat(np.arange(len(items.ids)), np.diff(items.bounds))
        left = np.zeros(len(items.ids), np.int64)  # what the lists not yet read can add up to
        np.add.at(left, owner, self.highest[items.terms])
        order = np.lexsort((owner, turn[items.terms]))
        terms, owners = items.terms[order], owner[order]
        begins = np.flatnonzero(np.diff(terms, prepend=-1))
        for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(terms)]):
            term = terms[begin]
            if not self.highest[term]:
                break
            active = owners[begin:end]
            reachable = left[active] >= best.needed[active]
            left[active] -= self.highest[term]
            if reachable.any():
                self._read_list(term, active[reachable], items, turn, best)

    def _read_list(self, term: int, active: np.ndarray, items: Items, turn: np.ndarray, best: Best) -> None:
        rows, begins = self.blocks(term)
        own = [items.terms[items.bounds[i] : items.bounds[i + 1]] for i in active]
        wanted = np.unique(np.concatenate(own))
        column = np.full(len(turn), -1)
        column[wanted] = np.arange(len(wanted))
        # Documents with an earlier term of the item were judged there, so only the later ones count.
        later = [column[terms[turn[terms] >= turn[term]]] for terms in own]
        earlier = [column[terms[turn[terms] < turn[term]]] for terms in own]
        # Long lists are read some blocks at a time.
        per_read = max(1, TABLE_CELLS // len(wanted) // BLOCK)
        for first in range(0, len(begins), per_read):
            starts = begins[first : first + per_read + 1]
            end = starts[-1] if len(starts) > per_read else len(rows)
            some, starts = rows[starts[0] : end], starts[:per_read] - starts[0]
            table = self.table(some, column)
            summaries = np.maximum.reduceat(table, starts, axis=0)
            ends = np.append(starts[1:], len(some))
            for item, after, before in zip(active.tolist(), later, earlier):
                bounds = summaries[:, after].sum(axis=1)
                queue = np.argsort(-bounds, kind="stable")
                done, step = 0, 1
                while done < len(queue) and bounds[queue[done]] >= best.needed[item]:
                    blocks = queue[done : done + step]
                    blocks = blocks[bounds[blocks] >= best.needed[item]]
                    found = _gather(starts[blocks], ends[blocks] - starts[blocks])
                    found = found[~table[found[:, None], before].any(axis=1)]
                    best.add(item, table[found[:, None], after].sum(axis=1), self.ids[some[found]])
                    done, step = done + step, step * 4


def _search(postings: DataFrame, items: Items, scoring: Scoring, k: int, kind) -> DataFrame:
    shared = postings.sparkSession.sparkContext.broadcast((items, scoring))
    arrow = to_arrow_type(kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, scoring = shared.value
        best = Best(len(items.ids), k)
        waiting, postings, documents = [], 0, 0

        def finish() -> None:
            ids, lengths, sizes, terms, counts = (np.concatenate(column) for column in zip(*waiting))
            scores = scoring.scores(terms, counts, np.repeat(lengths, sizes))
            Shard(ids, sizes, terms, scores, len(items.vocabulary)).search(items, best)

        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                terms, counts = part.column(2), part.column(3)
                sizes = np.diff(terms.offsets.to_numpy())
                waiting.append((part.column(0).to_numpy(), part.column(1).to_numpy(), sizes, terms.flatten().to_numpy(), counts.flatten().to_numpy()))
                postings, documents = postings + int(sizes.sum()), documents + len(part)
                if postings >= SHARD_POSTINGS or documents >= SHARD_DOCUMENTS:
                    finish()
                    waiting, postings, documents = [], 0, 0
        if waiting:
            finish()
        item = np.repeat(np.arange(len(items.ids)), [len(ids) for ids in best.ids])
        if len(item):
            yield pa.RecordBatch.from_arrays(
                [pa.array(items.ids, arrow).take(pa.array(item)), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
                ["item_id", "doc_id", "score"],
            )

    found = postings.where("doc_id is not null and size(terms) > 0").mapInArrow(read, f"item_id {kind.simpleString()}, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for every item: ``(item_id, rank, doc_id, score)``.

    A term held by df of the N documents with terms weighs floor(1000 ln((2N + 2) / (2 df + 1))), times
    10**9 tf div (1000 tf + 8 m) in a document that holds it tf times; m grows from 10 with the document's
    share of all terms and is 100 at average length. Equal scores rank by doc_id; documents without any
    term of an item are not listed for it.
    """
    kind = items.schema["item_id"].dataType
    terms = stored(_item_terms(items), "item-terms")
    total = terms.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    parts = -(-total // ITEM_TERMS)
    found = []
    for part in range(parts):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").collect()
        if rows:
            block = Items.of(rows)
            postings = stored(_postings(docs, block.vocabulary), "postings")
            found.append(stored(_search(postings, block, _scoring(postings, len(block.vocabulary)), k, kind), "ranked-documents"))
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
