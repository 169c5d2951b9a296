"""Each operator with its production settings over whole stored tables, as a function of
``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adtally.llm import (decontamination, divergence, language_id, lexical_search, mixing, neighbours, ngram_join, quality,
                         sharding, token_counts, toxicity, web_archive)
from adtally.session import work_dir
from adtally.sources.tables import read_table


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors found nearest to every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of 5-word shingles and its group of near copies."""
    return ngram_join.near_copies(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes, and to which shards and places they go."""
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return mixing.mix_sources(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", taken.alias("taken"), "draws")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, with near equal bytes in all 24."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "words")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and of which items."""
    return decontamination.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")) \
        .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of each document in bytes and tokens, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) \
        .withColumn("over_limit", F.col("n_tokens") > 512)


def _id_hash() -> Column:
    """A fixed number for each document id, by which some labelled rows are held out of learning."""
    return F.crc32(F.col("doc_id").cast("string"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from four fifths of the labelled ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _id_hash() % 5 == 0
    model = toxicity.fit_toxic_words(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from three quarters of the
    labelled ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _id_hash() % 4 == 2
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _id_hash() % 5 == 0
    return language_id.identify_languages(docs, language_id.fit_languages(docs, ~held_out)) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an archive of all web pages says of each, read back from its files."""
    folder = f"{work_dir(spark, 'web-archive')}/pages"
    web_archive.write_archive(read_table(spark, data_dir, "pages"), folder)
    return web_archive.read_archive(spark, folder, payloads=False) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, with their scores."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each apart."""
    return divergence.compare_sources(read_table(spark, data_dir, "documents"))
