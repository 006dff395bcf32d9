"""Jobs over a folder of corpus tables: each takes a session and the folder
and returns one row per document, page, piece or vector.

Tokenizer files are looked for in the folder that the environment variable
TOKENIZER_DIR names on every machine; the key of the pseudonyms is the session
setting ``spark.gridlens.pseudonym.key``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (conversations, language_id, mixing, packing, piece_bpe, pseudonyms, quality, ranking, simhash, substrings, suffixes,
                          vectors, warc)
from gridlens.llm.storage import bound_batches, new_work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind the pseudonyms: who knows it can reverse them. Without the setting
    a random one is drawn for this session, so pseudonyms then differ from session to session."""
    setting = "spark.gridlens.pseudonym.key"
    if not spark.conf.get(setting, None):
        spark.conf.set(setting, secrets.token_hex(32))
    return spark.conf.get(setting)


def near_duplicate_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by 64-bit fingerprints."""
    return simhash.near_duplicates(_documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into sequences of power-of-two length, with a
    checksum of each piece's ids."""
    pieces = packing.pack(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.identify(_documents(spark, folder))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of their decoding."""
    coded = _documents(spark, folder).select(
        "doc_id", piece_bpe.encode_pieces(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("c"))
    return coded.select("doc_id", F.size("c.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("c.ids", " "), 256).alias("ids_sha256"),
                        F.sha2("c.decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    judged = quality.judge(_documents(spark, folder))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms."""
    replaced = _documents(spark, folder).select(
        "doc_id", pseudonyms.pseudonymise(F.col("text"), pseudonym_key(spark)).alias("p"))
    return replaced.select("doc_id", "p.text", "p.n_values")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 35-word passages that occur elsewhere too."""
    cut = substrings.remove_repeats(_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back from them."""
    bound_batches(spark)
    path = new_work_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    records = warc.read_archives(spark, path)
    response = F.col("record_type") == "response"
    return records.select(
        "page_id", F.when(response, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.9 or more."""
    return vectors.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings that earlier ones have."""
    cut = suffixes.remove_repeats(_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.taken(mixing.mix(_documents(spark, folder))).select("doc_id", "size", "source_size", "target", "taken")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark text."""
    return ranking.best_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The faults of every conversation, its cheapest repair and a digest of the result."""
    bound_batches(turns.sparkSession)
    return conversations.audited_and_repaired(turns)
