"""Ready-to-run queries: each applies one text operator to its whole table.

``data_dir`` holds the Parquet tables ``documents``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.llm import byte_pairs, huffman, jaccard_join, language_id, license_scan, line_quality, mixing, packing, vector_search, warc


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return line_quality.judge(docs).drop("row_key", "removed_lines")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw.words)
    return mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "draws")


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives, as read back from them."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    records = warc.read_archives(warc.write_archives(pages), payloads=False)
    return records.where("kind != 'gap'").select(
        "page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), "refers_to", "path", "offset"
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces in which documents are packed into windows of 4096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written to Huffman-coded token files, as read back from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    files = huffman.write_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return huffman.read_documents(files).drop("ids")


def shingle_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links between texts whose five-word shingles overlap by 80 % or more."""
    return jaccard_join.similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = language_id.identify(language_id.document_evidence(docs), language_id.train(docs))
    return found.drop("row_key").withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address suffix and host."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    found = language_id.identify(language_id.page_evidence(pages), language_id.train(docs))
    return found.drop("row_key").withColumnRenamed("id", "page_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    return vector_search.search(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs of documents that hold a licence notice, with the licence's family."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return license_scan.scan(docs, license_scan.train(docs))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes that they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
