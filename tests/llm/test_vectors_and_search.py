"""Ranked search, exact vector search and vector codes against plain versions of their rules, with odd rows."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from tabrisk.llm import queries, ranked_search, vector_codes, vector_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return WORD.findall((text or "").translate(LOWER))


def ranking(docs, items, k):
    counts = [(i, collections.Counter(terms(text))) for i, text in docs]
    n = sum(1 for _, own in counts if own)
    length = sum(own.total() for _, own in counts)
    holders = collections.Counter(term for _, own in counts for term in own)
    wanted = collections.defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    for item, asked in wanted.items():
        found = []
        for i, own in counts:
            norm = 10 + 90 * own.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * norm)) for t in asked if t in own)
            if score > 0 and i is not None:
                found.append((-score, i))
        for place, (score, i) in enumerate(sorted(found)[:k]):
            if item is not None:
                yield item, place + 1, i, -score


@pytest.fixture
def corpus():
    """Made-up texts: frequent and rare words, a large group of copies, null, empty and very long texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcé9", k=4)) for _ in range(200)]
    docs = [(i, " ".join(words[int(200 * draw.random() ** 3)] for _ in range(draw.randint(1, 60)))) for i in range(600)]
    docs += [(600 + i, docs[7][1].upper()) for i in range(300)]
    docs += [(900, None), (901, ""), (902, " .\n"), (903, docs[3][1] * 500), (None, docs[3][1]), (5, docs[5][1])]
    items = [(str(i), " ".join(draw.choices(words, k=12))) for i in range(20)]
    items += [("copies", docs[7][1]), ("none", "zzzz"), ("null", None), (None, words[0]), ("3", words[7]), ("3", words[7])]
    return docs, items


def test_ranked_search_returns_the_best_documents(spark, corpus, monkeypatch):
    docs, items = corpus
    tables = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id string, text string")
    expected = sorted(ranking(docs, items, 10))
    assert sorted(map(tuple, ranked_search.top_documents(*tables).collect())) == expected
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", 60)  # several searches instead of one
    assert sorted(map(tuple, ranked_search.top_documents(*tables).collect())) == expected


def test_ranked_search_of_empty_tables(spark, corpus):
    docs, items = corpus
    none, no_items = spark.createDataFrame([], "doc_id long, text string, rank int"), spark.createDataFrame([], "item_id long, text string, score int")
    assert ranked_search.top_documents(none, spark.createDataFrame(items, "item_id string, text string")).count() == 0
    assert ranked_search.top_documents(spark.createDataFrame(docs, "doc_id long, text string"), no_items).count() == 0


def test_blocks_are_skipped_only_below_the_needed_score():
    """A shard with long posting lists, searched for items whose lists are nearly full."""
    random = np.random.default_rng(1)
    sizes = random.integers(1, 9, 3000)
    rows = [np.sort(random.choice(40, size, replace=False)) for size in sizes]
    own, scores = np.concatenate(rows), random.integers(1, 1000, sizes.sum())
    asked = [np.sort(random.choice(40, 6, replace=False)) for _ in range(10)]
    items = ranked_search.Items(list(range(10)), np.arange(0, 61, 6), np.concatenate(asked), np.arange(40, dtype=np.uint64))
    best = ranked_search.Best(10, 10)
    ranked_search.Shard(np.arange(3000), sizes, own, scores, 40).search(items, best)
    table = np.zeros((3000, 40), np.int64)
    table[np.repeat(np.arange(3000), sizes), own] = scores
    for item, mine in enumerate(asked):
        total = table[:, mine].sum(axis=1)
        order = np.lexsort((np.arange(3000), -total))[:10]
        assert best.ids[item].tolist() == order.tolist() and best.scores[item].tolist() == total[order].tolist()


VECTORS = "vec_id long, embedding array<float>, label int, part int, code string"


@pytest.fixture
def rows():
    """Made-up vectors of 16 numbers: copies, ties, a label that most rows share, and rows that take no part."""
    random = np.random.default_rng(2)
    found = [(i, (random.normal(size=16) / 4).astype(np.float32).tolist(), None if i % 7 == 0 else int(i % 3 == 0), None, "") for i in range(300)]
    found += [(300 + i, found[40][1], 1, None, "") for i in range(120)]
    bad = found[1][1][:15]
    return found + [(500, None, 1, None, ""), (520, [*bad, None], 1, None, ""), (540, [*bad, float("nan")], 1, None, ""), (560, [*bad, float("inf")], 1, None, "")]


def test_vector_search_equals_all_products(spark, rows, monkeypatch, tmp_path):
    spark.createDataFrame(rows, VECTORS).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    good = [(i, np.floor(64 * np.array(v, np.float64))) for i, v, *_ in rows if i < 500]
    expected = []
    for i, query in good:
        if i % 20 == 0:
            scores = sorted((-int(v @ query), j) for j, v in good if j != i)[:20]
            expected += [(i, place + 1, j, -score) for place, (score, j) in enumerate(scores)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, str(tmp_path)).collect())) == sorted(expected)
    for name, size in (("QUERY_NUMBERS", 100), ("VECTOR_NUMBERS", 300), ("FAN_IN", 3)):  # many parts, merged in a tree
        monkeypatch.setattr(vector_search, name, size)
    assert sorted(map(tuple, queries.nearest_embeddings(spark, str(tmp_path)).collect())) == sorted(expected)


def test_best_products_over_many_tiles(monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_TILE", 3)
    monkeypatch.setattr(vector_search, "VECTOR_TILE", 7)
    random = np.random.default_rng(4)
    ids, vectors = random.permutation(100), random.integers(-2, 3, (100, 2)).astype(float)
    row, hit, score = vector_search.best_products(ids[:10], vectors[:10], ids, vectors, 5)
    for i in range(10):
        products = sorted((-(vectors[j] @ vectors[i]), ids[j]) for j in range(100) if j != i)[:5]
        assert list(zip(-score[row == i], hit[row == i])) == products


def test_vector_codes_equal_the_plain_rounds(spark, rows, tmp_path):
    spark.createDataFrame(rows, VECTORS).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    good = [row for row in rows if row[0] < 500]
    parts = np.floor(4096 * np.array([row[1] for row in good], np.float64)).astype(np.int64).reshape(len(good), 8, 2)
    books = np.swapaxes(parts[:16], 0, 1).copy()

    def distances():
        return ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)

    for _ in range(6):
        nearest = distances().argmin(axis=2)
        for part in range(8):
            for entry in np.unique(nearest[:, part]):
                books[part, entry] = [int(x) for x in np.floor_divide(parts[nearest[:, part] == entry, part].sum(axis=0), (nearest[:, part] == entry).sum())]
    nearest, errors = distances().argmin(axis=2), distances().min(axis=2).sum(axis=1)
    by_label = collections.Counter()
    for row, error in zip(good, errors):
        by_label[row[2]] += int(error)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    expected = [(row[0], bytes(code.tolist()).hex(), int(error), by_label[row[2]], digest) for row, code, error in zip(good, nearest, errors)]
    assert sorted(map(tuple, queries.embedding_codes(spark, str(tmp_path)).collect())) == sorted(expected)


def test_vector_operators_on_small_tables(spark, rows):
    none = vector_codes.whole_numbers(spark.createDataFrame([], VECTORS))
    assert vector_codes.encode(none, vector_codes.fit_codebooks(none)).count() == 0
    few = vector_codes.whole_numbers(spark.createDataFrame([*rows[:3], (9, [1.0] * 4, 1, None, "")], VECTORS))
    books = vector_codes.fit_codebooks(few)
    assert books.shape == (8, 3, 2)
    assert {row.vec_id for row in vector_codes.encode(few, books).collect()} == {0, 1, 2}
    lone = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, vector array<double>")
    assert vector_search.top_products(lone.withColumnRenamed("vec_id", "query_id"), lone).count() == 0
