"""Vectors of whole numbers, and questions that every task answers from its own vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.batches import checkpointed
from feedwatch.session import new_run_folder

# Longer vectors (in whole-number units) take no part: up to this length all inner
# products and squared distances are exact in 64 bits, and in a double.
LONGEST = 2.0**26

# Components of the queries that are sent to the tasks at a time, and of the vectors that a
# task compares with them at a time.
BLOCK_VALUES = 2**21
PIECE_VALUES = 2**20


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, others: dict | None = None, scale: int = 256) -> DataFrame:
    """``id`` (long) and ``x`` (whole numbers ``floor(scale * component)``) of the rows with
    an id and a vector of finite numbers no longer than ``LONGEST``, with the columns
    ``others`` (name to expression). An empty vector counts as zeros."""
    vector = vectors[vector_column].cast("array<double>")
    # The sum is null or not a number if any component is, and then no row passes.
    square = F.aggregate(vector, F.lit(0.0), lambda total, c: total + c * c * scale * scale)
    rows = vectors.filter(vectors[id_column].isNotNull() & (square < LONGEST**2))
    whole = F.transform(vector, lambda c: F.floor(c * scale).cast("int"))
    return rows.select(vectors[id_column].cast("long").alias("id"), whole.alias("x"), *[c.alias(name) for name, c in (others or {}).items()])


def matrix_of(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers: shorter ones end in zeros, longer ones
    are cut."""
    lengths = np.asarray(pc.list_value_length(column), dtype=np.int64)
    values = np.asarray(column.flatten(), dtype=np.int64)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[rows[places < width], places[places < width]] = values[places < width]
    return matrix


def pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in pieces of bounded size, each with its vectors as a matrix."""
    rows = max(1, PIECE_VALUES // max(1, width))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            yield piece, matrix_of(piece.column("x"), width)


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first and ties by smaller id."""
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


class Queries(NamedTuple):
    """A block of query vectors; ``labels`` are zeros for queries without labels."""

    ids: np.ndarray
    values: np.ndarray
    labels: np.ndarray


def answer_in_blocks(queries: DataFrame, answer: Callable[[Queries], DataFrame]) -> DataFrame:
    """The answers to all ``queries`` (``id``, ``x`` and perhaps ``label``), a block at a time.

    ``answer`` gives the DataFrame of the answers to one block, which is small enough to be
    sent to every task. The vectors that are searched thus never move, and what is found
    for a block is stored in the shared folder before the next one begins. Of queries with
    the same id, the smallest is asked.
    """
    spark = queries.sparkSession
    label = F.col("label").cast("long") if "label" in queries.columns else F.lit(0).cast("long")
    asked = checkpointed(queries.groupBy("id").agg(F.min(F.struct("x", label.alias("label"))).alias("query")).select("id", "query.*"))
    rows, width = asked.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    blocks = max(1, ceil(rows * width / BLOCK_VALUES))
    folder = new_run_folder(spark, "vector-queries")
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        values = matrix_of(part["x"].combine_chunks(), width) if part.num_rows else np.zeros((0, width), np.int64)
        answer(Queries(part["id"].to_numpy(), values, part["label"].to_numpy())).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def sent(df: DataFrame, value: object) -> Broadcast:
    """``value`` sent once to every executor."""
    return df.sparkSession.sparkContext.broadcast(value)
