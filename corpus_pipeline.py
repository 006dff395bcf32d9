"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns those it
keeps itself, with the columns of the input table; the last one returns the
packed sequences. The result of every stage is written as Parquet to the folder
that all executors share, and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import jobs, language_id, packing, pseudonyms, simhash, substrings
from gridlens.llm.storage import bound_batches, written


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    bound_batches(spark)
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    bound_batches(spark)
    return simhash.keep_representatives(docs, shingle_words=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere too."""
    bound_batches(spark)
    return substrings.without_repeats(docs, window=35)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal values by pseudonyms of the same format."""
    bound_batches(spark)
    replaced = pseudonyms.pseudonymise(F.col("text"), jobs.pseudonym_key(spark))["text"]
    return docs.withColumn("text", replaced)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack the documents into sequences of power-of-two length."""
    bound_batches(spark)
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
