"""Corpus jobs over a folder of Parquet tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import (
    inner_products,
    licenses,
    mixing,
    near_vectors,
    packing,
    quality,
    repeats,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from emporia.llm.vectors import finite
from emporia.session import new_work_root


def byte_bpe() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed a context of 1,024 tokens."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), byte_bpe())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed for training; one row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), byte_bpe(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to grammar-compressed token files and list what the files hold."""
    path = new_work_root(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, byte_bpe(), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, folder, "documents"), shingle=3, bits=2)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those in passages of 35 words that occur elsewhere, and a digest of the rest."""
    kept = repeats.remove_repeats(table(spark, folder, "documents"), window=35, tidy=True)
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.when(finite("embedding"), whole).alias("vector"))
    best = inner_products.top_inner_products(vectors.where("id % 50 = 0"), vectors, k=5)
    return best.withColumnRenamed("id", "vec_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.9 or more."""
    return near_vectors.near_vector_groups(table(spark, folder, "embeddings"), least=0.9)


def held_out(column: str = "doc_id"):
    """True for the fifth of all ids whose labels no model may see."""
    return F.crc32(F.col(column).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    scores = quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic words of every document, learned from labels outside the held-out fifth."""
    tagged = toxicity.tag_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))
    return tagged.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that English makes two fifths of all words and German, French and Spanish one each."""
    docs = table(spark, folder, "documents")
    known = mixing.labelled_sample(docs, table(spark, folder, "labels"), domain="lang")
    return mixing.mixing_rates(docs, known, {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, domain="lang")


LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document: places of three well-known phrases, and all labels that the rules find."""
    found = licenses.scan_licenses(table(spark, folder, "documents"), phrases=LICENSE_PHRASES)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").cast("bigint").alias("first_word"), F.array_max("phrases.start").cast("bigint").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"), joined(F.concat("phrases.label", "licenses.label")).alias("labels"),
        F.greatest(F.coalesce(F.array_max("licenses.trust"), F.lit(0.0)), F.when(F.size("phrases") > 0, 1.0).otherwise(0.0)).alias("score"))
