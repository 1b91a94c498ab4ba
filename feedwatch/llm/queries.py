"""The text operators applied to a folder of tables.

Each function takes the session and the folder and reads its tables whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.llm import bpe, clusters, decontaminate, exactdedup, language, pages, simhash, tokencount, topk, toxicity
from feedwatch.session import new_run_folder


def fold(id_column: str, folds: int) -> Column:
    """The part of the data, from 0 to ``folds - 1``, that a document belongs to."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    samples = language.language_samples(documents.filter(~held_out))
    return language.predict_languages(documents, samples, extra={"held_out": held_out})


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with a cache that begins empty."""
    return tokencount.token_counts(table(spark, root, "documents"), new_run_folder(spark, "token-counts"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts."""
    return exactdedup.exact_duplicates(table(spark, root, "documents"))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontaminate.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return bpe.encode_documents(table(spark, root, "documents"), digests=True)


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with close fingerprints."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_pages(table(spark, root, "pages"))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Model:
    """A model learned from four fifths of the labelled documents."""
    return toxicity.train(table(spark, root, "documents"), table(spark, root, "labels").filter(fold("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is."""
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return toxicity.toxicity_scores(table(spark, root, "documents"), toxicity_model(spark, root), extra={"held_out": held_out})


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors most like every fiftieth one."""
    return topk.highest_scores(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of all vectors."""
    return clusters.cluster_vectors(table(spark, root, "embeddings"))
