"""Missed deadlines, reported as soon as they pass.

The stream keeps one row per batch: its deadline and when it was completed. Its clock is the
latest commit time seen so far, so a deadline passes even if its feed sends nothing more.
Each micro-batch reports the deadlines that the clock has just passed, and those that late
changes turned into misses. Whatever late changes say, :func:`missed_deadlines` gives the
misses as they are known now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwatch import schemas
from feedwatch.operators import history as H
from feedwatch.session import path_exists
from feedwatch.sinks.outbox import write_partition
from feedwatch.streaming.derived import PART, read_derived_table, start_merged_table

STATE = ("batch_txn_sk long, change_sk long, change_op string, batch_config_sk long, deadline timestamp_ntz, "
         "completed_ts timestamp_ntz, seen_ts timestamp_ntz")
MISS_COLUMNS = ("batch_txn_sk", "batch_config_sk", "deadline", "completed_ts")


def key_range(key: str, width: int = 1 << 20) -> Column:
    """The part of a table that a serial key belongs to: new keys share the last ones."""
    return F.coalesce(F.floor(F.col(key) / width), F.lit(-1))


def _clock(spark: SparkSession, path: str, before: int | None = None):
    """The latest commit time of the micro-batches (before one of them), None at first."""
    if not path_exists(spark, f"{path}-clock"):
        return None
    rows = spark.read.schema("clock timestamp_ntz, batch long").parquet(f"{path}-clock")
    rows = rows if before is None else rows.filter(F.col("batch") < before)
    return rows.agg(F.max("clock")).first()[0]


def start_deadline_stream(spark: SparkSession, changes_path: str, table_path: str, checkpoint_location: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch the batch changes that arrive at ``changes_path``. Each miss is stored once in
    ``<table_path>-reports``, under the micro-batch that found it."""
    table_path = table_path.rstrip("/")

    def report(before: DataFrame, after: DataFrame, batch_id: int) -> None:
        earlier, seen = _clock(spark, table_path, batch_id), after.agg(F.max("seen_ts")).first()[0]
        clock = max(filter(None, (earlier, seen)), default=None)
        if clock is None:
            return
        missed = after.filter(H.missed_by(F.lit(clock)))
        if earlier is not None:
            known = before.filter(H.missed_by(F.lit(earlier))).select("batch_txn_sk")
            passed = read_derived_table(spark, table_path, f"{STATE}, {PART} long").filter((F.col("deadline") >= F.lit(earlier)) & H.missed_by(F.lit(clock)))
            others = passed.join(after.select("batch_txn_sk"), "batch_txn_sk", "left_anti")
            missed = missed.join(known, "batch_txn_sk", "left_anti").unionByName(others)
        write_partition(missed.select(*MISS_COLUMNS), f"{table_path}-reports", "batch", str(batch_id))
        write_partition(spark.range(1).select(F.lit(clock).alias("clock")), f"{table_path}-clock", "batch", str(batch_id))

    return start_merged_table(spark, changes_path, schemas.BATCH_TXN_LOG, H.deadline_facts, key_range("batch_txn_sk"), H.merged_deadlines,
                              table_path, checkpoint_location, trigger, max_files_per_trigger, on_merge=report)


def missed_deadlines(spark: SparkSession, table_path: str) -> DataFrame:
    """Every deadline missed so far, with the time its batch was completed after all."""
    table_path = table_path.rstrip("/")
    rows = read_derived_table(spark, table_path, f"{STATE}, {PART} long")
    return rows.filter(H.missed_by(F.lit(_clock(spark, table_path)).cast("timestamp_ntz"))).select(*MISS_COLUMNS)


def reported_deadlines(spark: SparkSession, table_path: str) -> DataFrame:
    """The misses in the order of their reports (``batch``), as they were known then."""
    schema = "batch_txn_sk long, batch_config_sk long, deadline timestamp_ntz, completed_ts timestamp_ntz, batch long"
    path = f"{table_path.rstrip('/')}-reports"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
