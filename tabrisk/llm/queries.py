"""Corpus jobs: each applies one operator to a whole table of a data folder and returns a compact result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm import (byte_bpe, decontamination, exact_duplicates, licenses, near_duplicates, ranked_search, repeated_passages, sharding,
                         token_counts, toxicity, vector_codes, vector_search, web_archive)
from tabrisk.llm.store import stored
from tabrisk.session import fresh_path
from tabrisk.sources.tables import read_table

TOKEN_LIMIT = 2048


def vocabulary(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and return the merged index of the archives, one row per page."""
    path = fresh_path(spark, "archives")
    web_archive.write_archives(read_table(spark, data_dir, "pages"), path)
    index = web_archive.capture_histories(web_archive.read_captures(spark, path))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text; from a twentieth of its words it counts as contaminated."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), ids, "contaminated")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=85)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur more than once."""
    left = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents and whether they exceed a context of 2,048 tokens."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts that each hold the mixture of sources."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"))
    none = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", none, "source")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that never saw the labels of a quarter of them."""
    docs, held_out = read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' byte-level BPE ids and of the texts decoded from them."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    return byte_bpe.token_digests(byte_bpe.decode(byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states, with the licence sentences they were recognised by."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and the one to keep of each."""
    groups = exact_duplicates.exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def benchmark_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.top_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with the error of each and of all embeddings that share its label.

    A label may hold a third of all rows, so its sum is joined to them in sixteen shares.
    """
    numbers = stored(vector_codes.whole_numbers(read_table(spark, data_dir, "embeddings"), keep=["label"]), "whole-vectors")
    books = vector_codes.fit_codebooks(numbers)
    codes = stored(vector_codes.encode(numbers, books, keep=["label"]).withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(16))), "vector-codes")
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("in", F.explode(F.sequence(F.lit(0), F.lit(15))))
    joined = codes.join(sums, F.col("label").eqNullSafe(F.col("of")) & (F.col("share") == F.col("in")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding the twenty others with the largest inner products of whole numbers."""
    table = read_table(spark, data_dir, "embeddings").where(vector_search.is_finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    vectors = table.select("vec_id", whole.alias("vector"))
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return vector_search.top_products(queries, vectors, k=20).withColumn("score", F.col("score").cast("long"))
