"""Unexpected files that are probably expected ones under another name."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.jsonschema import parse_document, text_field
from feedwatch.operators.audit import BATCH, ENTRY, FEED, RECEIPT, unexpected_receipts

NAME, PAYLOAD = "batch_config_dtl_src_file_nm", "batch_txn_json_dtl"


def _folded(name: Column) -> Column:
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def renamed_files(receipts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each unexpected file with the file that its batch still lacks and whose name takes the
    fewest ``edits`` (characters inserted, deleted or replaced, A-Z equal to a-z) to reach.

    A file's name is the ``file_name`` of its payload; files without one, and those of
    batches that lack nothing, have no row. Of equally similar names the one with the
    smallest manifest key is taken. Names are only compared within a batch, so the work
    grows with unexpected files times the files that their own batch lacks.
    """
    named = unexpected_receipts(receipts, manifest, PAYLOAD).select(
        RECEIPT, BATCH, FEED, text_field(parse_document(F.col(PAYLOAD)), "file_name").alias("received_name")).filter("received_name IS NOT NULL")
    affected = named.select(BATCH, FEED).distinct()
    expected = manifest.filter(F.col(ENTRY).isNotNull() & F.col(NAME).isNotNull()).select(FEED, ENTRY, NAME)
    received = receipts.select(BATCH, FEED, ENTRY).join(affected, [BATCH, FEED], "left_semi")
    missing = affected.join(expected, FEED).join(received, [BATCH, FEED, ENTRY], "left_anti")
    edits = F.levenshtein(_folded(F.col("received_name")), _folded(F.col(NAME)))
    nearest = named.join(missing, [BATCH, FEED]).groupBy(RECEIPT, BATCH, FEED, "received_name").agg(F.min(F.struct(edits.alias("edits"), ENTRY, NAME)).alias("nearest"))
    return nearest.select(RECEIPT, BATCH, FEED, "received_name", f"nearest.{ENTRY}", F.col(f"nearest.{NAME}").alias("missing_name"), "nearest.edits")
