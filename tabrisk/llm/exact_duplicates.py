"""Exact duplicates by a stateful stream whose keyed state lives on disk and never expires.

Texts are compared without ASCII white space. A feed of narrow rows (digest, id, length, locator) is
appended to a folder and read as a stream; the state keeps for every digest the best copy met so far and
the number of copies. Spark's RocksDB store holds the state on local disk and saves it beside the stream's
checkpoint, so later feeds go on from it and a lost executor costs nothing. The best copy has the most
code points in its original text, then the smallest id, and its locator is the file that holds it. A hit
is believed only after its full bytes equal those of the best copy, which is read from that file if it came with an
earlier feed; texts that differ despite equal digests are grouped by the text itself.

A null text counts as empty. Rows that repeat an id count as further copies if their texts agree, and the
id is answered once, by its longest text. Rows without an id are copies like others but are answered only
if no other copy has an id. Other columns are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.store import stored
from tabrisk.session import fresh_path
from tabrisk.sources.csv_lines import path_exists

WHITE_SPACE = r"[\x20\x09-\x0D]+"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def plain(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def feed(docs: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Append the documents' digests, ids, lengths and locators to the folder that the stream reads."""
    rows = docs.select(
        digest(plain(F.col("text"))).alias("digest"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.coalesce("text", F.lit(""))).alias("length"),
        F.input_file_name().alias("locator"),
    )
    rows.write.mode("append").parquet(folder)


def update_state(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Run the stream over what is new in ``folder`` and return the state: one row per digest.

    ``state`` keeps the checkpoint and the updates of each batch; a stopped run goes on from there.
    """
    rows = spark.readStream.schema("digest string, doc_id long, length int, locator string").parquet(folder)
    best = F.struct((-F.col("length")).alias("shortness"), F.col("doc_id").isNull().alias("nameless"), "doc_id", "locator")
    groups = rows.groupBy("digest").agg(F.min(best).alias("best"), F.count("*").alias("copies"))

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/updates/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    try:
        for name, value in STATE_CONF.items():
            spark.conf.set(name, value)
        stream = groups.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True)
        stream.foreachBatch(keep).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    updates = spark.read.schema("digest string, best struct<shortness int, nameless boolean, doc_id long, locator string>, copies long, batch int")
    newest = updates.parquet(f"{state}/updates").groupBy("digest").agg(F.max_by(F.struct("best", "copies"), "batch").alias("newest"))
    return newest.select("digest", F.col("newest.best.doc_id").alias("keep_id"), F.col("newest.best.locator").alias("locator"), F.col("newest.copies").alias("copies"))


def exact_duplicate_groups(docs: DataFrame, folder: str | None = None, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``(doc_id, keep_id, group_size, kept, digest, locator)``.

    ``folder`` holds the feed and the state; a new one is made if it is not given. A folder used before
    adds these documents to the ones already known there, and all of them are answered. Their texts are read again
    from the Parquet files they came from; documents that came from no file are stored in the folder.
    """
    spark, earlier = docs.sparkSession, None
    if folder:
        docs, earlier = _in_files(docs, folder), _earlier_texts(spark, f"{folder}/feed", digest)
    folder = folder or fresh_path(spark, "exact-duplicates")
    feed(docs, f"{folder}/feed", digest)
    groups = stored(update_state(spark, f"{folder}/feed", f"{folder}/state"), "digest-groups")
    seen = spark.read.parquet(f"{folder}/feed").where("doc_id is not null")
    longest = seen.groupBy("doc_id").agg(F.max(F.struct("length", "digest")).alias("own")).select("doc_id", F.col("own.digest").alias("digest"))
    members = stored(longest.join(groups, "digest"), "digest-members")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _by_bytes(texts.union(earlier) if earlier else texts, members, digest)


def _in_files(docs: DataFrame, folder: str) -> DataFrame:
    """The documents as files hold them, so that their locators lead back to the texts."""
    if docs.where(F.input_file_name() == "").isEmpty():
        return docs
    path = f"{folder}/texts/{uuid.uuid4().hex}"
    docs.select("doc_id", "text").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _earlier_texts(spark: SparkSession, feeds: str, digest: Callable[[Column], Column]) -> DataFrame | None:
    """``(doc_id, text)`` of all documents of earlier feeds."""
    if not path_exists(spark, feeds):
        return None
    rows = stored(spark.read.parquet(feeds).where("doc_id is not null").select("doc_id", "digest", "locator"), "earlier-feeds")
    # The names of files, not of documents.
    files = [row.locator for row in rows.select("locator").distinct().collect()]
    if not files:
        return None
    held = spark.read.parquet(*files).select(F.col("doc_id").cast("long").alias("doc_id"), digest(plain(F.col("text"))).alias("digest"), "text")
    return rows.join(held.dropDuplicates(["doc_id", "digest"]), ["doc_id", "digest"]).select("doc_id", "text")


def _by_bytes(docs: DataFrame, members: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Check every hit against the full bytes of the copy to keep, and regroup texts that differ."""
    hits = members.where("copies > 1").select("doc_id", "keep_id", "digest")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", digest(plain(text)).alias("digest"), text.alias("text")).join(hits, ["doc_id", "digest"])
    texts = stored(texts.select("doc_id", "keep_id", "digest", F.length("text").alias("length"), plain(F.col("text")).alias("text")), "digest-hits")
    kept = texts.where("doc_id = keep_id").groupBy("keep_id", "digest").agg(F.max("text").alias("best"))
    differ = stored(texts.join(kept, ["keep_id", "digest"]).where("text <> best").select("doc_id", "digest", "length", "text"), "digest-collisions")
    if differ.isEmpty():
        return members.select("doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest", "locator")
    best = F.min(F.struct((-F.col("length")).alias("shortness"), "doc_id")).alias("best")
    regrouped = differ.groupBy("digest", "text").agg(best, F.count("*").alias("size"))
    moved = differ.join(regrouped, ["digest", "text"]).select("doc_id", "digest", F.col("best.doc_id").alias("own_keep"), F.col("size").alias("own_size")).distinct()
    left = differ.groupBy("digest").agg(F.count("*").alias("moved"))
    every = members.join(moved, ["doc_id", "digest"], "left").join(left, "digest", "left")
    keep = F.coalesce("own_keep", "keep_id")
    size = F.coalesce("own_size", F.col("copies") - F.coalesce("moved", F.lit(0)))
    return every.select("doc_id", keep.alias("keep_id"), size.alias("group_size"), (F.col("doc_id") == keep).alias("kept"), "digest", "locator")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every group of equal texts, with all columns; rows without an id stay.

    Every row is judged by its own text: an id with several texts keeps those that are no copies, and of
    rows that repeat id and text the longest stays.
    """
    spark = docs.sparkSession
    folder = fresh_path(spark, "exact-duplicates")
    feed(docs, f"{folder}/feed")
    groups = stored(update_state(spark, f"{folder}/feed", f"{folder}/state"), "digest-groups")
    seen = spark.read.parquet(f"{folder}/feed").where("doc_id is not null").groupBy("doc_id", "digest").agg(F.count("*").alias("times"))
    found = _by_bytes(docs, stored(seen.select("doc_id", "digest").join(groups, "digest"), "digest-members"), sha256)
    rows = docs.select(F.struct(docs.columns).alias("row"), "doc_id", sha256(plain(F.col("text"))).alias("digest"))
    gone = found.where("not kept").select("doc_id", "digest")
    repeated = stored(seen.where("times > 1").select("doc_id", "digest").join(gone, ["doc_id", "digest"], "left_anti"), "repeated-rows")
    if repeated.isEmpty():
        return rows.join(gone, ["doc_id", "digest"], "left_anti").select("row.*")
    once = rows.join(gone.union(repeated), ["doc_id", "digest"], "left_anti").select("row")
    longest = F.max_by("row", F.struct(F.length("row.text"), "row.text"))
    again = rows.join(repeated, ["doc_id", "digest"], "left_semi").groupBy("doc_id", "digest").agg(longest.alias("row"))
    return once.union(again.select("row")).select("row.*")
