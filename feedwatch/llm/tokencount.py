"""Token counts through a digest cache.

Counts are stored under the digest of a text and the digest of the tokenizer's file. A
run joins its texts with the stored counts, encodes each distinct text that has none
once, and appends those counts to the cache for later runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.batches import text_slices
from feedwatch.llm.bpe import REMEMBERED_PIECES, SPLIT_PATTERN, default_tokenizer
from feedwatch.session import path_exists

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


def text_counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts as the tokenizer's library does:
    ``sentencepiece`` for ``.model`` files, ``tokenizers`` for the others.

    A byte-level BPE tokenizer encodes each piece of its split pattern on its own, so
    the library encodes each distinct piece once and a text's count is a sum."""
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(content.decode())
    library.no_truncation()
    library.no_padding()
    whole = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    if library.normalizer or type(library.pre_tokenizer).__name__ != "ByteLevel" or library.pre_tokenizer.add_prefix_space:
        return lambda texts: list(map(whole, texts))

    class Counts(dict):
        def __missing__(self, piece: str) -> int:
            self[piece] = count = whole(piece)
            return count

    split, counts = regex.compile(SPLIT_PATTERN).findall, Counts()
    added = [token.content for token in library.get_added_tokens_decoder().values()]

    def count(texts: list[str]) -> list[int]:
        if len(counts) > REMEMBERED_PIECES:
            counts.clear()
        return [whole(text) if any(token in text for token in added) else sum(map(counts.__getitem__, split(text))) for text in texts]

    return count


_COUNTERS: dict[str, Callable[[list[str]], list[int]]] = {}


def token_counts(docs: DataFrame, cache: str, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Count the tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``cache`` is a folder on shared storage, made by the first run; ``tokenizer`` the path
    of a tokenizer file. One row is returned per row of ``docs``: a null text counts as
    the empty one, repeated texts are encoded once, null ids stay null. Other columns are
    not read. Two runs that append the same text at the same time leave two equal rows
    in the cache, which count as one.
    """
    spark, path = docs.sparkSession, tokenizer or default_tokenizer()
    with open(path, "rb") as file:
        content = file.read()
    version, shared = hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if version not in _COUNTERS:
            _COUNTERS[version] = text_counter(path, shared.value)
        for part in text_slices(batches, "text"):
            counts = pa.array(_COUNTERS[version](part.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("content"), counts], names=["content", "n_tokens"])

    text = F.coalesce(docs[text_column], F.lit(""))
    content_digest = F.unhex(F.sha2(text, 256))
    texts = docs.select(content_digest.alias("content"), text.alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    if path_exists(spark, cache):
        texts = texts.join(_stored(spark, cache, version), "content", "left_anti")
    counted = texts.select("content", "text").mapInArrow(encode, "content binary, n_tokens long")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), content_digest.alias("content"))
    # The counts are dealt anew after they were made distinct: a join of two plain shuffles
    # can be split where one text has very many copies.
    return rows.join(_stored(spark, cache, version).hint("rebalance"), "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _stored(spark, cache: str, version: str) -> DataFrame:
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
    return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
