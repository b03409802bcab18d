"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with their own columns; the last returns their encodings.  ``run`` writes every
stage's result under the session's checkpoint folder and reads it again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelhouse.llm import bpe, credentials, decontamination, importance, near_duplicates
from channelhouse.llm.token_counts import read_vocabulary
from channelhouse.session import work_dir


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that read like low-quality or toxic text."""
    return importance.keep_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return decontamination.remove_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep all documents, without the secrets in their texts."""
    return credentials.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left: doc_id, token_ids."""
    vocabulary = read_vocabulary(name=bpe.TOKENIZER_FILE)
    return bpe.encode_texts(docs.select("doc_id", "text"), vocabulary).drop("text")


STAGES = [
    ("select_quality", select_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("redact_credentials", redact_credentials),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
