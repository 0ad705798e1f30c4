"""Near-duplicate documents: one-permutation MinHash, banded buckets, and exact links within families of similar texts.

Every document becomes the set of its word shingles. One hash per shingle serves all signature
positions: its high part picks a bin, the smallest hash of a bin is the bin's value, and an empty bin
copies a full one picked by a fixed random sequence (optimal densification). Documents that agree in a
whole band of bins share a bucket, and documents joined by shared buckets form a family.

Within a family each set is kept as its differences from what most of the family has in common. Two sets
differ in as many shingles as their differences do, so documents with few differences are linked without
being compared, and two with many are linked only if they share a good part of them. Pairs are therefore
looked up by their rarest differences: copies that were changed in different places never meet, and the
work follows the number of documents, not its square. Every pair found that way is confirmed in full.

Empty and null texts have no shingles and are linked with nothing. Rows without an id are never
linked. Rows that repeat an id count as one document that holds the shingles of its first set by hash.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.components import connected_components
from tabrisk.llm.store import stored
from tabrisk.llm.words import mixed, shingle_sets, text_blocks

#: Positions of a signature, and how often a pair at the wanted similarity may share no band.
BINS = 168
MISSED = 1e-4
#: Parts that a family is dealt into, and documents that tell what it has in common: one of each part.
PARTS = 32


def bins_per_band(percent: int) -> int:
    """The widest bands, hence the fewest candidates, that miss a pair at ``percent`` rarely enough."""
    fits = [width for width in range(1, BINS + 1) if (1 - (percent / 100) ** width) ** (BINS // width) <= MISSED]
    return max(fits, default=1)


@lru_cache(maxsize=1)
def _donors() -> np.ndarray:
    """For each bin the order in which it tries the others when it is empty."""
    random = np.random.default_rng(7)
    return np.stack([random.permutation(BINS) for _ in range(BINS)])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin, empty bins filled from others; ``shingles`` is sorted and not empty."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    full, first = np.unique(bins, return_index=True)
    values = np.zeros(BINS, np.uint64)
    values[full] = shingles[first]
    if len(full) < BINS:
        taken = np.zeros(BINS, bool)
        taken[full] = True
        donors = _donors()
        empty = np.flatnonzero(~taken)
        values[empty] = values[donors[empty, np.argmax(taken[donors[empty]], axis=1)]]
    return values


def _bucket_keys(values: np.ndarray, per_band: int) -> np.ndarray:
    bands = BINS // per_band
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in values[: bands * per_band].reshape(bands, per_band).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _arrays(rows: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.view(np.int64)))


def _read(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def _sums(sets: list[np.ndarray]) -> np.ndarray:
    """Two numbers that identify each set."""
    return np.array([[s.sum(), mixed(s).sum()] for s in sets], np.uint64).view(np.int64)


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, low, high, buckets)``; low and high identify the whole set."""
    per_band = bins_per_band(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = shingle_sets(block, width)
                sums = _sums(sets)
                buckets = [_bucket_keys(signature(s), per_band) if len(s) else np.zeros(0, np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(sums[:, 0]), pa.array(sums[:, 1]), _arrays(buckets)],
                    ["doc_id", "n_shingles", "low", "high", "buckets"],
                )

    return _read(docs).mapInArrow(sign, "doc_id long, n_shingles long, low long, high long, buckets array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, low, high, shingles)``, the full sets."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = shingle_sets(block, width)
                sums = _sums(sets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(sets)), pa.array(sums[:, 0]), pa.array(sums[:, 1]), _arrays(sets)],
                    ["doc_id", "low", "high", "shingles"],
                )

    return _read(docs).mapInArrow(collect, "doc_id long, low long, high long, shingles array<long>")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``(doc_id, n_shingles, component_id, kept)``.

    Documents are linked when their sets of ``width``-word shingles overlap by ``percent`` of their union
    or more; component_id is the smallest doc_id reachable over links, and that document is kept.
    """
    signed = stored(_signatures(docs, width, percent), "signatures")
    one = F.min(F.struct("low", "high", "n_shingles"))
    ids = signed.groupBy("doc_id").agg(one.alias("set")).select("doc_id", "set.*")
    same = signed.where("n_shingles > 0").groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("lead"))
    unique = signed.join(same.select(F.col("lead").alias("doc_id"), "low", "high"), ["doc_id", "low", "high"], "left_semi")
    labels = _linked(docs, unique, width, percent)
    leads = same.join(labels.withColumnRenamed("node", "lead"), "lead", "left")
    leads = leads.select("low", "high", "n_shingles", F.coalesce("component", "lead").alias("component_id"))
    found = ids.join(leads, ["low", "high", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _linked(docs: DataFrame, unique: DataFrame, width: int, percent: int) -> DataFrame:
    """Components ``(node, component)`` over the documents that stand for the distinct sets."""
    rows = unique.select("doc_id", F.explode("buckets").alias("bucket"))
    centres = rows.groupBy("bucket").agg(F.min("doc_id").alias("b"), F.count("*").alias("members")).where("members > 1")
    pairs = stored(rows.join(centres, "bucket").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct(), "bucket-pairs")
    families = stored(connected_components(pairs).toDF("doc_id", "family"), "families")
    members = _members(docs, families, width, percent)
    # The document closest to what its family has in common is linked with all that are close enough together with it.
    hubs = members.groupBy("family").agg(F.min(F.struct("distance", "doc_id")).alias("hub"))
    near = members.select("family", "doc_id", "distance").join(hubs, "family").where("doc_id <> hub.doc_id and distance + hub.distance <= 0")
    links = near.select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).union(_confirmed(pairs, members, percent))
    labels = connected_components(links)
    found = stored(_confirmed(_candidates(members, labels, percent), members, percent), "links")
    if found.isEmpty():
        return labels
    return connected_components(labels.toDF("a", "b").union(found))


def _members(docs: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """``(family, doc_id, n_shingles, differences, distance)`` of each document in a family.

    ``differences`` are the shingles that only the document or only most of its family has. Two documents are linked if
    their distances add up to no more than 2 * (100 + percent) for each difference they share.
    """
    sets = _sets(docs.join(families, "doc_id", "left_semi"), width)
    sets = sets.groupBy("doc_id").agg(F.min_by("shingles", F.struct("low", "high")).alias("shingles"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    sets = stored(sets.join(families, "doc_id").withColumn("part", part), "shingle-sets")
    asked = sets.groupBy("family", "part").agg(F.min("doc_id").alias("doc_id"))
    sizes = asked.groupBy("family").agg(F.count("*").alias("asked"))
    held = sets.join(asked.select("doc_id"), "doc_id", "left_semi").select("family", F.explode("shingles").alias("shingle"))
    common = held.groupBy("family", "shingle").agg(F.count("*").alias("holders")).join(sizes, "family").where("2 * holders > asked")
    common = common.groupBy("family").agg(F.collect_list("shingle").alias("common"))
    # A large family meets its common shingles in several parts.
    common = asked.select("family", "part").join(common, "family", "left")
    both = sets.join(common, ["family", "part"]).withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
    differences = F.concat(F.array_except("shingles", "common"), F.array_except("common", "shingles"))
    both = both.select("family", "doc_id", F.size("shingles").cast("long").alias("n_shingles"), differences.alias("differences"))
    return stored(both.withColumn("distance", (100 + percent) * F.size("differences") - (100 - percent) * F.col("n_shingles")), "differences")


def _candidates(members: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components of a family that may share enough differences to be linked.

    With the differences of all documents in one order, the first one that a pair shares leaves room for the others
    behind it; where either document has too little room, the pair can't be linked.
    """
    known = members.join(labels.toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = known.groupBy("family").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    known = known.join(split.select("family"), "family", "left_semi")
    single = known.select("family", "doc_id", "component", "n_shingles", "distance", F.explode("differences").alias("shingle"))
    counts = single.groupBy("family", "shingle").agg(F.count("*").alias("holders"), (F.min("component") < F.max("component")).alias("mixed"))
    ranked = single.join(counts, ["family", "shingle"]).groupBy("family", "doc_id", "component", "n_shingles", "distance").agg(
        F.array_sort(F.collect_list(F.struct("holders", "shingle", "mixed"))).alias("ranked"))
    placed = ranked.select("*", F.posexplode("ranked").alias("place", "own")).where("own.mixed")
    placed = placed.withColumn("room", 2 * (100 + percent) * (F.size("ranked") - F.col("place")).cast("long"))
    # The least distance of a document that could be linked with this one, times percent: it is not much longer.
    spare = (100 - percent) * 100 * F.col("n_shingles")
    least = F.greatest(percent * F.col("distance") - 2 * spare, -spare)
    placed = placed.where(percent * F.col("distance") + least <= percent * F.col("room"))
    placed = stored(placed.select("family", "own.shingle", "doc_id", "component", "distance", "room"), "rare-differences")
    left, right = placed.alias("l"), placed.alias("r")
    met = (F.col("l.family") == F.col("r.family")) & (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.component") < F.col("r.component"))
    met &= F.col("l.distance") + F.col("r.distance") <= F.least("l.room", "r.room")
    return left.join(right, met).select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct()


def _confirmed(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs of documents of one family whose sets overlap enough."""
    sides = members.select("doc_id", "differences", "distance")
    both = pairs.join(sides.toDF("a", "left", "distance_a"), "a").join(sides.toDF("b", "right", "distance_b"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(F.col("distance_a") + F.col("distance_b") <= 2 * (100 + percent) * shared).select("a", "b")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are near copies of a kept one; rows without an id or words stay."""
    gone = near_duplicate_groups(docs, width, percent).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
