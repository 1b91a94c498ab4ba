"""From raw documents to token ids: a corpus is filtered, freed of copies and of benchmark
passages, and encoded.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the other tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwatch.llm import bpe, decontaminate, exactdedup, simhash, toxicity
from feedwatch.llm.queries import table, toxicity_model
from feedwatch.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score as toxic go."""
    return toxicity.without_toxic(docs, toxicity_model(spark, root))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts one document stays."""
    return exactdedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group with close fingerprints one document stays."""
    return simhash.without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    return decontaminate.without_benchmark(docs, table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder. What each stage keeps is written to
    the shared checkpoint folder and read again by the next."""
    docs, folder = table(spark, root, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
