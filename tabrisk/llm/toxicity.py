"""Toxicity scores by a small convolutional text classifier in NumPy.

A word's vector is the sum of hashed embeddings of the whole word and of its leading bytes, so unseen
forms of a known stem still score. Filters one, two and three words wide slide over the text, the
strongest response of each filter is kept, and a logistic layer turns these into a score. Training uses
Adam on the positions that won the pooling. The first embedding dimension starts at the log-odds of its
bucket, which lets rare insults count from the first step. The network learns from every labelled document.
Beyond ``REPLICA`` of them the table is dealt out: each part trains a copy of the network for one epoch, and every
weight moves by the mean change of the copies that moved it. Platt scaling and one threshold per language
come from labelled documents that were set aside; a language with few toxic ones there uses the overall
threshold. The score sees the text alone.

Empty and null texts score the same low constant. Rows are scored one by one, repeated ones too; other
columns are ignored. Labels that are null, or whose document is missing, are skipped, and a repeated label
counts once. Without labels of both classes every score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.words import ALPHANUMERIC, hash_words, text_blocks

BUCKETS, SIZE = 1 << 16, 8
PREFIXES = (4, 6)
WIDTHS, FILTERS = (1, 2, 3), 8
#: Labelled documents that one copy of the network learns from.
REPLICA = 12_000
#: Labels that every executor may hold.
SHARED_LABELS = 2_000_000
#: Slices in which changes of weights are added up, and the part of one that they are rounded to, which makes their sums exact.
SLICES, GRAIN = 16, 2.0**-22
EPOCHS, BATCH, RATE = 4, 64, 0.01
LEAST_TOXIC = 30


class Classifier(NamedTuple):
    """Weights of the network; ``scale`` and ``shift`` calibrate its margin, ``thresholds`` are by language ("" for any)."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    scale: float
    shift: float
    thresholds: dict[str, float]

    def scores(self, bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
        pooled, _ = respond(self, bounds, words)
        return 1 / (1 + np.exp(-np.clip(self.scale * (pooled @ self.output + self.output_bias) + self.shift, -30, 30)))


class BucketTexts:
    """Bucket arrays of many texts, kept as two bytes for each hashed part and widened when one is read."""

    def __init__(self, column: pa.Array, rows: np.ndarray) -> None:
        self._column, self._rows = column, rows

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, i: int) -> np.ndarray:
        parts = 1 + len(PREFIXES)
        narrow = np.frombuffer(self._column[int(self._rows[i])].as_buffer(), np.uint16).reshape(-1, parts)
        return narrow + np.arange(0, parts * BUCKETS, BUCKETS, dtype=np.int32)


def word_buckets(block) -> tuple[np.ndarray, np.ndarray]:
    """Word bounds of each text and the embedding rows of every word, one column per hashed part."""
    bounds, hashes = hash_words(block, ALPHANUMERIC, PREFIXES)
    return bounds, np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) + i * BUCKETS for i, h in enumerate(hashes)], 1)


def respond(model: Classifier, bounds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pooled filter responses of each text and all responses by position."""
    vectors = model.embeddings[words[:, 0]]
    for part in words.T[1:]:
        vectors += model.embeddings[part]
    every = np.empty((len(words), len(WIDTHS) * FILTERS), np.float32)
    place = 0
    last = np.repeat(bounds[1:], np.diff(bounds))
    for k, width in enumerate(WIDTHS):
        out = every[:, k * FILTERS : (k + 1) * FILTERS]
        out[:] = vectors @ model.filters[place]
        for step in range(1, width):
            ahead = vectors[step:] @ model.filters[place + step]
            ahead[np.arange(step, len(words)) >= last[: len(words) - step]] = 0
            out[: len(words) - step] += ahead
        place += width
    every += model.filter_bias
    pooled = np.zeros((len(bounds) - 1, every.shape[1]), np.float32)
    filled = np.flatnonzero(np.diff(bounds) > 0)
    if len(filled):
        pooled[filled] = np.maximum(np.maximum.reduceat(every, bounds[:-1][filled], axis=0), 0)
    return pooled, every


def _bucket_counts(texts: Sequence[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How many texts of either label hold each hashed part."""
    counts = np.zeros((2, BUCKETS * (1 + len(PREFIXES))))
    for words, label in zip(map(texts.__getitem__, range(len(texts))), toxic):
        counts[int(label), np.unique(words)] += 1
    return counts


def _untrained(counts: np.ndarray, clean: float, toxic: float, rate: float, random: np.random.Generator) -> dict[str, np.ndarray]:
    """Weights to begin with, from the bucket counts and the numbers of clean and toxic texts."""
    embeddings = random.normal(0, 0.1, (counts.shape[1], SIZE)).astype(np.float32)
    share = (counts + 0.5) / (np.array([[clean], [toxic]]) + 1)
    embeddings[:, 0] = np.log(share[1] / share[0]) / 3
    filters = random.normal(0, 0.2, (sum(WIDTHS), SIZE, FILTERS)).astype(np.float32)
    filters[:, 0] = np.abs(filters[:, 0]) + 0.3
    return {"embeddings": embeddings, "filters": filters, "filter_bias": np.full(len(WIDTHS) * FILTERS, -0.5, np.float32),
            "output": np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), "output_bias": np.array([np.log(rate / (1 - rate))], np.float32)}


def _train(model: dict[str, np.ndarray], texts: Sequence[np.ndarray], toxic: np.ndarray, random: np.random.Generator, epochs: int) -> None:
    """Adam on the texts in random order; changes the weights in place."""
    moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in model.items()}
    steps = 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            steps += 1
            for name, (rows, slope) in _slopes(model, [texts[i] for i in batch], toxic[batch]).items():
                first, second = moments[name]
                first[rows] = 0.9 * first[rows] + 0.1 * slope
                second[rows] = 0.999 * second[rows] + 0.001 * slope**2
                model[name][rows] -= RATE * first[rows] / (1 - 0.9**steps) / (np.sqrt(second[rows] / (1 - 0.999**steps)) + 1e-7)


def _classifier(model: dict[str, np.ndarray]) -> Classifier:
    return Classifier(**model | {"output_bias": float(model["output_bias"][0])}, scale=1.0, shift=0.0, thresholds={})


def fit_network(texts: Sequence[np.ndarray], toxic: np.ndarray, seed: int = 11) -> Classifier:
    """Train on the bucket arrays of whole texts and their 0/1 labels (both present)."""
    random = np.random.default_rng(seed)
    model = _untrained(_bucket_counts(texts, toxic), (1 - toxic).sum(), toxic.sum(), toxic.mean(), random)
    _train(model, texts, toxic, random, EPOCHS)
    return _classifier(model)


def _slopes(weights: dict[str, np.ndarray], texts: list[np.ndarray], toxic: np.ndarray) -> dict[str, tuple]:
    """Gradients of the log loss of one batch: for each weight array the rows touched and their slopes."""
    model = Classifier(**weights, scale=1, shift=0, thresholds={})
    bounds, words = np.concatenate([[0], np.cumsum([len(x) for x in texts])]), np.concatenate(texts)
    pooled, every = respond(model, bounds, words)
    margin = pooled @ model.output + model.output_bias
    error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / len(texts)
    back = (error[:, None] * model.output * (pooled > 0)).astype(np.float32)
    filters, embedding_rows, embedding_slopes = np.zeros_like(model.filters), [], []
    winners = np.stack([every[a:b].argmax(0) + a if b > a else np.zeros(every.shape[1], int) for a, b in zip(bounds[:-1], bounds[1:])])
    place = 0
    for k, width in enumerate(WIDTHS):
        columns = slice(k * FILTERS, (k + 1) * FILTERS)
        for step in range(width):
            at = winners[:, columns] + step
            slope = np.where(at < bounds[1:, None], back[:, columns], 0)
            rows = words[np.minimum(at, len(words) - 1)]
            vectors = model.embeddings[rows].sum(2)
            filters[place] += np.einsum("df,dfs->sf", slope, vectors)
            moved = slope[:, :, None] * model.filters[place].T
            embedding_rows.append(rows.reshape(-1, rows.shape[2]))
            embedding_slopes.append(moved.reshape(-1, SIZE))
            place += 1
    used, where = np.unique(np.concatenate(embedding_rows), return_inverse=True)
    slopes = np.zeros((len(used), SIZE), np.float32)
    for part in where.reshape(-1, words.shape[1]).T:
        np.add.at(slopes, part, np.concatenate(embedding_slopes))
    every_row = slice(None)
    return {"embeddings": (used, slopes), "filters": (every_row, filters), "filter_bias": (every_row, back.sum(0)),
            "output": (every_row, (error[:, None] * pooled).sum(0)), "output_bias": (every_row, error.sum(keepdims=True))}


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on all labelled documents; a quarter of them only calibrates.

    ``labels`` holds doc_id and toxic (0 or 1).
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    if chosen.count() <= SHARED_LABELS:
        chosen = F.broadcast(chosen)
    known = docs.select("doc_id", "lang", text).join(chosen, "doc_id").select("doc_id", "lang", "toxic", "text")

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                bounds, words = word_buckets(block)
                rows = [words[a:b].astype(np.uint16).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                part = batch.slice(block.first, len(rows))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(rows, pa.binary())], ["doc_id", "lang", "toxic", "words"])

    known = known.mapInArrow(buckets, "doc_id long, lang string, toxic int, words binary").persist(StorageLevel.MEMORY_AND_DISK)
    size = known.count()
    model = _fit_parts(known, -(-size // REPLICA)) if size > REPLICA else _fit_whole(known.toArrow())
    known.unpersist()
    return model


def _fit_whole(rows: pa.Table) -> Classifier:
    rows = rows.combine_chunks()
    order = pc.sort_indices(rows, [("doc_id", "ascending"), ("words", "ascending")]).to_numpy()
    toxic = rows["toxic"].to_numpy()[order].astype(np.float32)
    if not 0 < toxic.sum() < len(toxic):
        return constant(float(toxic.mean()) if len(toxic) else 0.0)
    words = rows["words"].combine_chunks()
    aside = np.arange(len(toxic)) % 4 == 3
    if not 0 < toxic[~aside].sum() < (~aside).sum():
        aside[:] = False
    model = fit_network(BucketTexts(words, order[~aside]), toxic[~aside])
    held = np.flatnonzero(aside) if aside.any() else np.arange(len(toxic))
    margin = _margins(model, BucketTexts(words, order[held]))
    return calibrate(model, margin, toxic[held], [rows["lang"][int(i)].as_py() for i in order[held]], np.ones_like(toxic[held]))


def _fit_parts(known: DataFrame, parts: int, seed: int = 11) -> Classifier:
    """Copies of one network learn from the parts of the table."""
    spark = known.sparkSession
    place = F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(4))
    sizes = {(row.aside, row.toxic): row["count"] for row in known.groupBy((place == 3).alias("aside"), "toxic").count().collect()}
    clean, toxic = (sizes.get((False, label), 0) for label in (0, 1))
    apart = clean > 0 and toxic > 0 and any(aside for aside, _ in sizes)
    if not apart:
        clean, toxic = (sum(n for (_, own), n in sizes.items() if own == label) for label in (0, 1))
    if not clean or not toxic:
        return constant(float(toxic > 0))
    learned = (known.where(place != 3) if apart else known).repartition(parts, "doc_id").sortWithinPartitions("doc_id", "words").select("toxic", "words").persist(StorageLevel.MEMORY_AND_DISK)
    random = np.random.default_rng(seed)
    counts, _ = _summed(learned, lambda texts, toxic, _: _bucket_counts(texts, toxic))
    model = _untrained(counts.reshape(2, -1), clean, toxic, toxic / (clean + toxic), random)
    for epoch in range(EPOCHS):
        shared = spark.sparkContext.broadcast(model)

        def changes(texts: BucketTexts, toxic: np.ndarray, part: int) -> np.ndarray:
            own = {name: values.copy() for name, values in shared.value.items()}
            _train(own, texts, toxic, np.random.default_rng([seed, epoch, part]), 1)
            return np.concatenate([(own[name] - values).ravel() for name, values in shared.value.items()]) / GRAIN

        change, copies = _summed(learned, changes)
        shared.destroy()
        moves = np.split(change * GRAIN / np.maximum(copies, 1), np.cumsum([values.size for values in model.values()])[:-1])
        model = {name: (values + move.reshape(values.shape)).astype(np.float32) for (name, values), move in zip(model.items(), moves)}
    learned.unpersist()
    fitted = _classifier(model)
    shared = spark.sparkContext.broadcast(fitted)

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _margins(shared.value, BucketTexts(batch.column(2), np.arange(len(batch)))).astype(float)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.round(2))], ["lang", "toxic", "margin"])

    held = (known.where(place == 3) if apart else known).select("lang", "toxic", "words").mapInArrow(margins, "lang string, toxic int, margin double")
    # Margins to two places: a few thousand for each language, however many documents there are.
    rows = held.groupBy("lang", "toxic", "margin").count().orderBy("lang", "toxic", "margin").collect()
    shared.destroy()
    margin, labels, weight = (np.array([row[name] for row in rows], float) for name in ("margin", "toxic", "count"))
    return calibrate(fitted, margin, labels, [row.lang for row in rows], weight)


def _summed(rows: DataFrame, measure: Callable[[BucketTexts, np.ndarray, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of an array of whole numbers over the partitions of ``rows(toxic, words)``, and how many were not 0 at each place.

    Slices of the array are added up by different tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if len(batch)]
        if found:
            table = pa.Table.from_batches(found).combine_chunks()
            words = table["words"].combine_chunks()
            array = measure(BucketTexts(words, np.arange(len(table))), table["toxic"].to_numpy().astype(np.float32), TaskContext.get().partitionId())
            slices = [part.tobytes() for part in np.array_split(np.rint(array).astype(np.int32).ravel(), SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(slices, pa.binary())], ["slice", "numbers"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for place, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers = np.frombuffer(raw.as_buffer(), np.int32)
                total, filled = sums.get(place, (0, 0))
                sums[place] = total + numbers.astype(np.int64), filled + (numbers != 0).astype(np.int32)
        for place, (total, filled) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([total.tobytes()], pa.binary()), pa.array([filled.tobytes()], pa.binary())], ["slice", "total", "filled"])

    parts = rows.mapInArrow(run, "slice int, numbers binary").repartition(SLICES, "slice")
    found = sorted(parts.mapInArrow(add, "slice int, total binary, filled binary").collect(), key=lambda row: row.slice)
    return np.concatenate([np.frombuffer(row.total, np.int64) for row in found]), np.concatenate([np.frombuffer(row.filled, np.int32) for row in found])


def constant(share: float) -> Classifier:
    """A model that gives every text the same score."""
    width = len(WIDTHS) * FILTERS
    margin = float(np.log(max(share, 1e-9) / max(1 - share, 1e-9)))
    return Classifier(np.zeros((BUCKETS * (1 + len(PREFIXES)), SIZE), np.float32), np.zeros((sum(WIDTHS), SIZE, FILTERS), np.float32),
                      np.zeros(width, np.float32), np.zeros(width, np.float32), 0.0, 0.0, margin, {"": 0.5})


def _margins(model: Classifier, texts: Sequence[np.ndarray]) -> np.ndarray:
    every = map(texts.__getitem__, range(len(texts)))
    pooled = np.concatenate([respond(model, np.array([0, len(x)]), x)[0] for x in every])
    return pooled @ model.output + model.output_bias


def calibrate(model: Classifier, margin: np.ndarray, toxic: np.ndarray, languages: list[str | None], count: np.ndarray) -> Classifier:
    """Platt scaling of the margins, then the threshold of best F1 for each language and overall.

    ``count`` says how many documents share a margin, label and language."""
    positive = (count * toxic).sum()
    negative = count.sum() - positive
    target = np.where(toxic > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    scale, shift = 1.0, 0.0
    for _ in range(50):
        score = 1 / (1 + np.exp(-np.clip(scale * margin + shift, -30, 30)))
        weight, error = count * (score * (1 - score) + 1e-6), count * (score - target)
        slope = np.array([(error * margin).sum() + 0.1 * (scale - 1), error.sum()])
        bend = np.array([[(weight * margin**2).sum() + 0.1, (weight * margin).sum()], [(weight * margin).sum(), weight.sum()]])
        move = np.clip(np.linalg.solve(bend, slope), -1, 1)
        scale, shift = scale - move[0], shift - move[1]
        if np.abs(move).max() < 1e-9:
            break
    model = model._replace(scale=float(scale), shift=float(shift))
    score = 1 / (1 + np.exp(-np.clip(scale * margin + shift, -30, 30)))
    languages = np.array([x or "" for x in languages])
    thresholds = {"": _threshold(score, toxic, count)}
    for language in sorted(set(languages) - {""}):
        own = languages == language
        if (count * toxic)[own].sum() >= LEAST_TOXIC:
            thresholds[str(language)] = _threshold(score[own], toxic[own], count[own])
    return model._replace(thresholds=thresholds)


def _threshold(score: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> float:
    order = np.argsort(-score, kind="stable")
    hits, ranked = np.cumsum((count * toxic)[order], dtype=float), score[order]
    f1 = 2 * hits / (np.cumsum(count[order], dtype=float) + hits[-1])
    f1[:-1][ranked[:-1] == ranked[1:]] = 0
    best = int(f1.argmax())
    return float((ranked[best] + (ranked[best + 1] if best + 1 < len(ranked) else 0)) / 2)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``(doc_id, score, toxic)`` of every row; toxic compares the score with its language's threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                found = model.scores(*word_buckets(block)).astype(float)
                part = batch.slice(block.first, len(found))
                limits = np.array([model.thresholds.get(x or "", model.thresholds[""]) for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found), pa.array(found >= limits)], ["doc_id", "score", "toxic"])

    rows = docs.select("doc_id", "lang", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, toxic boolean")


def drop_toxic(docs: DataFrame, model: Classifier) -> DataFrame:
    """The documents that the model does not call toxic, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place, language = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(place).fill_null("")
            for block in text_blocks(texts):
                found = model.scores(*word_buckets(block))
                part = batch.slice(block.first, len(found))
                limits = [model.thresholds.get(x or "", model.thresholds[""]) for x in part.column(language).to_pylist()]
                yield part.filter(pa.array(found < np.array(limits)))

    return docs.mapInArrow(run, docs.schema)
