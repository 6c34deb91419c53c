"""Runnable corpus jobs: each takes a session and the folder of the tables and covers the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm import (alignment, exact_copies, html_text, layouts, mixing, neighbours, packing, quality, simhash,
                          training_order, url_filters, warc)
from tillroll.session import checkpoint_root, fresh_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_TOKEN = 1
SOURCE_WEIGHTS = [1, 2, 3]
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    documents = _table(spark, folder, "documents")
    mixed = mixing.mix(documents, mixing.weights_in_turn(documents, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into sequences of binary lengths."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file(), END_TOKEN)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality.quality_verdicts(documents).select(
        "doc_id", *quality.STATISTICS, "base_failed", "kept", F.round("distance2", 6).alias("distance2"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    rules = spark.createDataFrame(URL_RULES, "rule string, action string")
    judged = url_filters.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0).select("query_id", "rank", "vec_id", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to seekable WARC bundles and reads the archives back."""
    pages = _table(spark, folder, "pages")
    index = warc.write_bundles(pages, fresh_folder(spark, "warc"))
    return warc.read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    trees = html_text.fit(layouts.annotated_pages(spark, html_text.TRAINING_PAGES))
    return html_text.main_texts(pages, trees).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def ordered_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token shards in shuffled order and returns where each piece of a document lies."""
    documents = _table(spark, folder, "documents")
    _, pieces = training_order.write_shards(documents, fresh_folder(spark, "shards"), tokenizer_file(), END_TOKEN)
    return pieces


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer share the text of every document."""
    documents = _table(spark, folder, "documents")
    aligned = alignment.align(documents, tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
    return aligned.select("doc_id", *alignment.FIGURES, "n_best", "count_sum", "groups_sha256")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document when texts that differ in white space only are kept once."""
    groups = exact_copies.copy_groups(_table(spark, folder, "documents"))
    return groups.select(F.col("key").alias("doc_id"), F.col("keep").alias("keep_id"), "group_size", "kept",
                         F.col("digest").alias("text_sha256"))
