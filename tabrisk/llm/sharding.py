"""Shards that all hold the corpus mixture, by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash. A row's fractional rank is its place there divided
by the size of the source, so sorting all rows by it interleaves the sources in proportion, and equal cuts
of that order hold the same mixture. Places are counted in ranges of the hash and of the fractional rank:
a source with a third of all rows spreads over all ranges, and each task orders about ``RANGE_ROWS`` rows.

A null source is a source of its own, and a null text has no bytes. Repeated rows are placed one by one,
so every row has its slot. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.llm.store import stored

RANGE_ROWS = 5_000


def _placed(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Add the 0-based ``place`` within each group ``by`` for rows dealt out by their column ``range``."""
    counts = rows.groupBy(*by, "range").agg(F.count("*").alias("held"))
    before = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(name).alias(f"{name}_") for name in by], F.col("range").alias("range_"), F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy(*by, "range").orderBy(*order)) - 1
    same = F.col("range") == F.col("range_")
    for name in by:
        same &= F.col(name).eqNullSafe(F.col(f"{name}_"))
    ranked = rows.withColumn("own", own).join(starts, same)
    return ranked.withColumn("place", F.col("start") + F.col("own")).drop("own", "start", "range", "range_", *[f"{name}_" for name in by])


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """``(doc_id, source, size, text_crc32, shard, slot)``: shard sizes differ by one row at most.

    size is the text's UTF-8 bytes plus one; slot counts each shard's rows from 0 in mixture order.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    narrow = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = stored(narrow.withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")), "shard-rows")
    total = rows.count()
    ranges = total // RANGE_ROWS + 1
    order = ["shuffled", "doc_id", "text_crc32", "size"]
    rows = _placed(rows.withColumn("range", F.floor((F.col("shuffled") / 2.0**64 + 0.5) * ranges)), ["source"], order)
    sources = rows.groupBy(F.col("source").alias("source_")).agg(F.count("*").alias("rows"))
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("source_"))).withColumn("fraction", (F.col("place") + 0.5) / F.col("rows"))
    rows = rows.select("doc_id", "source", "size", "text_crc32", "shuffled", "fraction", F.lit(0).alias("all"), F.floor(F.col("fraction") * ranges).alias("range"))
    rows = _placed(stored(rows, "shard-fractions"), ["all"], ["fraction", "source", *order])
    shard = F.expr(f"int(place * {shards} div {max(total, 1)})")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard).select("doc_id", "source", "size", "text_crc32", "shard", (F.col("place") - first).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 17) -> None:
    """Write every row to the folder of its shard, ``path/shard=N``, with all columns and in the order of the slots.

    The folders are named ``shard_=N`` if the documents have a column ``shard`` themselves. Rows that repeat id,
    source and text take the slots of that text one by one.
    """
    name = "shard"
    while name in [column.lower() for column in docs.columns]:
        name += "_"
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    same = ["doc_id", "source", "text_crc32", "size"]
    rows = docs.select("doc_id", "source", F.crc32(text).alias("text_crc32"), (F.octet_length(text) + 1).cast("long").alias("size"), F.struct(docs.columns).alias("row"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy(*same).orderBy(F.xxhash64("row"))))
    slots = assign_shards(docs, shards, seed).withColumn("copy", F.row_number().over(Window.partitionBy(*same).orderBy("shard", "slot")))
    slots = slots.select(F.struct(*same, "copy").alias("place"), "shard", "slot")
    placed = rows.join(slots, F.struct(*same, "copy").eqNullSafe(F.col("place")))
    dealt = placed.repartition("shard", F.floor(F.col("slot") / RANGE_ROWS)).sortWithinPartitions("shard", "slot")
    dealt.select("row.*", F.col("shard").alias(name)).write.partitionBy(name).parquet(path)
