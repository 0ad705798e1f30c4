"""Removal of long passages that occur more than once, in any document or twice in one.

A byte goes when it lies in a string of ``width`` bytes that also starts somewhere else in the corpus.
Texts are too many for one suffix array, so anchors first bring possible repeats together: in every
window of ``width`` bytes the place with the smallest hash of its next ``GRAM`` bytes is the anchor, and
equal windows have equal anchors. The windows of one anchor form a stretch of text. Stretches that occur
twice as a whole are repeats, and stretches whose anchor occurs nowhere else are not. Only the others are
read: those of an anchor are gathered in one shard, and neighbours in the shard's suffix array that share
``width`` bytes are repeats. An anchor with more than ``MOST_STRETCHES`` of these is not gathered; its
windows are counted by hash over all tasks instead.

Null texts count as empty. Rows that repeat an id and text are repeats of each other; rows that share
only the id are separate documents. Rows without an id are left whole and not compared. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.store import stored
from tabrisk.llm.suffix_sort import suffix_array
from tabrisk.llm.words import Block, RunningHash, text_blocks

GRAM = 32
SHARD_BYTES = 3 << 20
MOST_STRETCHES = 4_000
#: Anchor candidates are compared by the high bits of their hash, then by place.
PLACES = np.uint64((1 << 24) - 1)
KEY = ["doc_id", "text_key"]


def anchor_stretches(block: Block, width: int) -> tuple[np.ndarray, ...]:
    """For every anchor of a block: text number, hash of its gram, hash of its whole stretch, first and last window start."""
    size = len(block.data)
    if size < width:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = RunningHash(block.data)
    starts = np.arange(size - GRAM + 1)
    grams = hashes.of(starts, starts + GRAM)
    least, span, count = (grams & ~PLACES) | (starts.astype(np.uint64) & PLACES), 1, width - GRAM + 1
    while span * 2 <= count:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < count:
        least = np.minimum(least[: span - count], least[count - span :])
    windows = starts[: size - width + 1]
    whole = np.repeat(block.bounds[1:], np.diff(block.bounds))[windows] >= windows + width
    anchors = windows + ((least - windows.astype(np.uint64)) & PLACES).astype(np.int64)
    begins = whole.copy()
    begins[1:] &= (anchors[1:] != anchors[:-1]) | ~whole[:-1]
    ends = whole.copy()
    ends[:-1] &= (anchors[1:] != anchors[:-1]) | ~whole[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    texts = np.searchsorted(block.bounds, first, side="right") - 1
    content = hashes.of(first, last + width, anchors[first] - first)
    base = block.bounds[texts]
    return texts, grams[anchors[first]].view(np.int64), content.view(np.int64), first - base, last - base


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))


def _anchors(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                texts, *rest = anchor_stretches(block, width)
                rows = pa.array(texts + block.first)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, rest)], ["doc_id", "text_key", "anchor", "content", "first", "last"])

    schema = "doc_id long, text_key long, anchor long, content long, first long, last long"
    return _keyed(docs).where("doc_id is not null").mapInArrow(run, schema)


def repeated_starts(stretches: list[bytes], width: int) -> list[np.ndarray]:
    """Per stretch the starts of windows that occur again among all these stretches, by their suffix array."""
    bounds = np.concatenate([[0], np.cumsum([len(x) + 1 for x in stretches])])
    joined = np.frombuffer(b"\0".join(stretches) + b"\0", np.uint8)
    text = joined.astype(np.int16) + 1
    text[bounds[1:] - 1] = 0
    order = suffix_array(text, width)
    ends = np.repeat(bounds[1:] - 1, np.diff(bounds))
    order = order[order + width <= ends[order]]
    hashes = RunningHash(joined).of(order, order + width)
    same = hashes[1:] == hashes[:-1]
    repeated = np.sort(order[np.append(same, False) | np.append(False, same)])
    cuts = np.searchsorted(repeated, bounds)
    return [repeated[a:b] - start for a, b, start in zip(cuts, cuts[1:], bounds)]


def _runs(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Stretches of bytes covered by windows at these sorted starts."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > width) + 1
    return list(zip(starts[np.append(0, breaks)].tolist(), (starts[np.append(breaks - 1, len(starts) - 1)] + width).tolist()))


def _spans_by_suffixes(stretches: DataFrame, width: int) -> DataFrame:
    """Repeats among stretches ``(anchor, doc_id, text_key, first, bytes)`` that lie together by anchor."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        found = [(doc, key, first + a, first + b) for (_, doc, key, first, _), starts in zip(rows, repeated_starts([row[4] for row in rows], width)) for a, b in _runs(starts, width)]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(4)], [*KEY, "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                if size > SHARD_BYTES and row[0] != shard[-1][0]:
                    yield spans(shard)
                    shard, size = [], 0
                shard.append(row)
                size += len(row[4])
        if shard:
            yield spans(shard)

    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id long, text_key long, start long, stop long")


def _spans_by_counts(stretches: DataFrame, width: int) -> DataFrame:
    """The same for anchors with very many stretches, window by window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, doc, key, first, text in zip(*[column.to_pylist() for column in batch.columns]):
                starts = np.arange(len(text) - width + 1)
                windows = RunningHash(np.frombuffer(text, np.uint8)).of(starts, starts + width)
                same = [pa.array(np.full(len(starts), x)) for x in (anchor, doc, key)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(starts + first), pa.array(windows.view(np.int64))], ["anchor", *KEY, "start", "window"])

    windows = stored(stretches.mapInArrow(run, "anchor long, doc_id long, text_key long, start long, window long"), "passage-windows")
    repeated = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1")
    return windows.join(repeated, ["anchor", "window"]).select(*KEY, "start", (F.col("start") + width).alias("stop"))


def repeated_spans(docs: DataFrame, width: int = 400) -> DataFrame:
    """``(doc_id, text_key, start, stop)``: byte ranges, possibly overlapping, that hold every repeated window."""
    anchors = stored(_anchors(docs, width), "anchors")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1")
    found = stored(anchors.join(shared.select("anchor", (F.col("low") < F.col("high")).alias("differs")), "anchor"), "shared-anchors")
    place = F.struct(*KEY, "first")
    copies = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("lead"))
    found = stored(found.join(copies, ["anchor", "content"]).withColumn("leads", place == F.col("lead")).drop("lead"), "anchor-copies")
    whole = found.where("copies > 1").select(*KEY, F.col("first").alias("start"), (F.col("last") + width).alias("stop"))
    unclear = found.where("differs and (copies = 1 or leads)")
    crowded = unclear.groupBy("anchor").agg(F.count("*").alias("n")).select("anchor", (F.col("n") > MOST_STRETCHES).alias("crowded"))
    wanted = unclear.join(crowded, "anchor").groupBy(*KEY).agg(F.collect_set(F.struct("anchor", "first", "last", "crowded")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc, key, text, places = (column[i].as_py() for column in batch.columns)
                rows = [(p["anchor"], doc, key, p["first"], text[p["first"] : p["last"] + width], p["crowded"]) for p in places]
                yield pa.RecordBatch.from_pylist([dict(zip(cut_schema.names, row)) for row in rows], cut_schema)

    cut_schema = pa.schema([*[(name, pa.int64()) for name in ("anchor", *KEY, "first")], ("bytes", pa.binary()), ("crowded", pa.bool_())])
    texts = _keyed(docs).join(wanted, KEY).select(*KEY, "text", "wanted")
    stretches = stored(texts.mapInArrow(cut, "anchor long, doc_id long, text_key long, first long, bytes binary, crowded boolean"), "stretches")
    spans = whole.union(_spans_by_suffixes(stretches.where("not crowded").drop("crowded"), width))
    return spans.union(_spans_by_counts(stretches.where("crowded").drop("crowded"), width))


def remove_repeats(docs: DataFrame, width: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` of every row; kept holds the bytes that stay."""
    spans = repeated_spans(docs, width).groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                out = []
                for text, spans in zip(rows.column(1), rows.column(2)):
                    text = np.frombuffer(text.as_py(), np.uint8)
                    edges = np.zeros(len(text) + 1, np.int64)
                    for span in spans.as_py() or ():
                        edges[span["start"]] += 1
                        edges[span["stop"]] -= 1
                    gone = np.cumsum(edges[:-1]) > 0
                    out.append((len(text), int(gone.sum()), int(np.diff(gone, prepend=False).sum() + 1) // 2 if len(text) else 0, text[~gone].tobytes()))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = _keyed(docs).join(spans, KEY, "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
