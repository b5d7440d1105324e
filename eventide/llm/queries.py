"""Corpus operations over a folder of tables; each function takes (spark, data folder).

The folder holds ``documents``, ``embeddings`` and ``benchmark`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (byte_pairs, decontamination, language, minhash_dedup, piece_lattice, repeated_text,
                          secret_scan, sharding, token_files, vector_dedup)
from eventide.session import output_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical embeddings."""
    return vector_dedup.near_vectors(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are near copies of each other."""
    return minhash_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the long strings that occur elsewhere too."""
    return repeated_text.document_repeats(_table(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files and report what the files hold."""
    path = f"{output_root(spark, 'token_files')}/ids"
    token_files.write_token_files(_table(spark, data_dir, "documents"), path)
    return token_files.read_token_files(spark, path)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and hard-to-guess values in documents."""
    return secret_scan.document_secrets(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 shards of equal row counts that keep equal texts together."""
    return sharding.document_shards(_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, also with other names or numbers."""
    return decontamination.contaminated_documents(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with its spans in mixed texts."""
    return language.document_languages(_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best segmentation of every document and its runners-up, checked by decoding.

    Returns ``doc_id, n_pieces, ids, score, alternatives, round_trip``.
    """
    encoded = piece_lattice.encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                          piece_lattice.load_vocabulary(), verify=True)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "score", "alternatives", "round_trip")


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_pairs.round_trips(_table(spark, data_dir, "documents"), byte_pairs.load_ranks())
