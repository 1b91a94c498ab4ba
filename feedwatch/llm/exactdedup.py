"""Exact duplicates by sorting texts.

Sampled splitters range-partition the normalised texts by their first characters (and by
a hash, where many begin alike), an external sort places equal texts next to each other,
and comparing each whole text with its neighbour gives the runs of equal ones. Everything
runs as DataFrame operations.

A text that more than one row in ``HOT_SHARE`` repeats is first dealt over ``PIECES``
runs, so that no task sorts all its copies; its runs are then merged by their digest.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm.batches import checkpointed

HOT_SHARE = 1024
PIECES = 64
HEAD = 32  # characters of a text that splitters hold, so that they stay small

# DuckDB SQL for the result of exact_duplicates over a table ``documents``.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY body ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(body) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY body)
"""


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case, null as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _runs(docs: DataFrame, id_column: str, text_column: str, keep_rows: bool) -> DataFrame:
    """Rows in runs of equal ``body`` and ``piece``, largest id first: ``place`` counts
    within the run and ``leader`` is the run's largest id."""
    body = normalised(docs[text_column])
    rows = docs.select(docs[id_column].cast("long").alias("id"), body.alias("body"), *([F.struct(*docs.columns).alias("row")] if keep_rows else []))
    digest = F.xxhash64("body")
    total = docs.count()
    # At most HOT_SHARE digests have more than this share of the rows.
    hot = [r["digest"] for r in rows.groupBy(digest.alias("digest")).count().filter(F.col("count") * HOT_SHARE > total).filter("count > 1").collect()] if total else []
    piece = F.when(digest.isin(hot), F.pmod(F.xxhash64("id"), F.lit(PIECES))).otherwise(0) if hot else F.lit(0).cast("long")
    order = ["head", "digest", "piece"]
    sorted_rows = rows.withColumns({"head": F.left("body", F.lit(HEAD)), "digest": digest, "piece": piece}).repartitionByRange(*order)
    run = Window.partitionBy(*order, "body").orderBy(F.desc_nulls_last("id"))
    return sorted_rows.withColumns({"place": F.row_number().over(run), "leader": F.first("id").over(run.rowsBetween(Window.unboundedPreceding, Window.currentRow))})


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``, one row per row of ``docs``.

    Texts are equal when they are the same after lower-casing A-Z; a null text equals the
    empty one. Of each group the row with the largest id is kept; of rows that repeat
    that id, one. A null id counts as the smallest. Other columns are not read.
    """
    marked = checkpointed(_runs(docs, id_column, text_column, keep_rows=False).select("id", "piece", "place", "leader", F.sha2("body", 256).alias("text_sha256")))
    # A hot text stays dealt over its pieces: only its runs, one row for each, meet.
    text, run = Window.partitionBy("text_sha256"), ["text_sha256", "piece"]
    runs = marked.groupBy(*run).agg(F.max("leader").alias("best"), F.count("*").alias("copies"))
    groups = runs.select(*run, F.max("best").over(text).alias("keep_id"), F.sum("copies").over(text).alias("group_size"))
    kept = (F.col("place") == 1) & F.col("leader").eqNullSafe(F.col("keep_id"))
    return marked.join(groups, run).select(F.col("id").alias("doc_id"), "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    firsts = _runs(docs, id_column, text_column, keep_rows=True).filter("place = 1")
    # What is left of a hot text is one row per piece: at most HOT_SHARE * PIECES rows.
    best = Window.partitionBy("digest").orderBy(F.desc_nulls_last("id"))
    return firsts.withColumn("digest", F.sha2("body", 256)).select("id", "digest", "row").withColumn("rank", F.row_number().over(best)).filter("rank = 1").select("row.*")
