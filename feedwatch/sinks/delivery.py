"""Addressing alert messages and sending them to queues from the executors.

Sending happens inside ``mapInPandas``: each task builds one sender from a
caller-supplied factory and sends its partition's messages, returning a status per
message. The statuses are written to a table in the same single job, so no message
is sent twice by a second action; a retried task can resend, which makes delivery
at least once. The deduplication id lets a first-in-first-out queue drop such
repeats.
"""

from __future__ import annotations

import inspect
import json
import os
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.codes import DEFAULT_FIFO_QUEUES, DEFAULT_QUEUE
from feedwatch.functions.envelope import random_id, stable_id
from feedwatch.session import new_run_folder

SUCCESS = 200

# Columns that tell, where a message has them, which alert it is.
ABOUT_COLUMNS = ("alert_kind", "batch_config_sk", "event_sk", "message")

class Sender(Protocol):
    """Sends one message and answers with a status. A ``send`` that also takes
    ``attributes`` gets what is known of the message besides its body, by name."""

    def send(self, queue: str, body: str, group_id: str | None, dedup_id: str | None) -> int: ...


def route_messages(
    messages: DataFrame,
    queue: str = DEFAULT_QUEUE,
    fifo_queues=DEFAULT_FIFO_QUEUES,
    stable_ids: bool = False,
) -> DataFrame:
    """Address every message (a ``body`` column) to ``queue``. For a first-in-first-out
    queue, add a group id and a deduplication id: random UUIDs, or with
    ``stable_ids`` ids derived from the body, so a resent message keeps them."""
    fifo = queue in set(fifo_queues)

    def ident(salt: str) -> Column:
        if not fifo:
            return F.lit(None).cast("string")
        return stable_id(F.lit(salt), F.col("body")) if stable_ids else random_id()

    return messages.select(
        F.lit(queue).alias("queue"), "body", ident("group").alias("group_id"), ident("dedup").alias("dedup_id"),
        *[c for c in messages.columns if c not in ("queue", "body", "group_id", "dedup_id")],
    )


def _sending(factory: Callable[[], Sender], keep: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sender = None
        for pdf in batches:
            if sender is None:
                sender = factory()
                told = "attributes" in inspect.signature(sender.send).parameters
            known = pdf[list(keep)].to_dict("records") if told else [None] * len(pdf)
            statuses, errors = [], []
            for q, body, gid, did, attributes in zip(pdf["queue"], pdf["body"], pdf["group_id"], pdf["dedup_id"], known):
                try:
                    statuses.append(int(sender.send(q, body, gid, did, **({"attributes": attributes} if told else {}))))
                    errors.append(None)
                except Exception as exc:
                    statuses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf[["queue", *keep]].assign(status=statuses, error=errors)
            yield out.astype({"status": "Int32"})

    return run


def send_messages(routed: DataFrame, factory: Callable[[], Sender], keep: Sequence[str]) -> DataFrame:
    """Send every routed message: its ``queue``, ``status``, ``error`` and the columns
    ``keep``. A sender exception is a failed delivery, and every message is tried. Each
    evaluation of the result sends again, so write it once and read what was written."""
    # Ship this module's code with the task, so executors need not have the
    # package installed to run the send loop.
    register_pickle_by_value(sys.modules[__name__])
    kept = [f"{name} {routed.schema[name].dataType.simpleString()}" for name in keep]
    columns = dict.fromkeys(["queue", "body", "group_id", "dedup_id", *keep])
    return routed.select(*columns).mapInPandas(_sending(factory, keep), ", ".join(["queue string", *kept, "status int", "error string"]))


def publish_alerts(
    spark: SparkSession,
    routed: DataFrame,
    factory: Callable[[], Sender],
    results_path: str,
    id_col: str = "message_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Send every routed message and store one delivery row per message at
    ``results_path``, with the columns ``keep`` of ``routed``; returns the stored rows. A
    sender exception is recorded as a failed delivery, and every message is tried."""
    if id_col not in routed.columns:
        routed = routed.withColumn(id_col, F.coalesce(F.col("dedup_id"), stable_id(F.col("body"))))
    routed = routed.withColumnRenamed(id_col, "message_id")
    sent = send_messages(routed, factory, ["message_id", *keep]).select("queue", "message_id", "status", "error", *keep)
    sent.write.mode("overwrite").parquet(results_path)
    return spark.read.schema(sent.schema).parquet(results_path)


def failed_deliveries(results: DataFrame) -> DataFrame:
    """Deliveries whose status was anything other than success, NULL included."""
    return results.filter(~F.col("status").eqNullSafe(SUCCESS))


class DeliveryFailed(RuntimeError):
    """Some messages of a run could not be sent: ``failures`` has a row for each, with its
    status, the sender's error and the columns that tell which alert it was."""

    def __init__(self, message: str, failures: DataFrame):
        super().__init__(message)
        self.failures = failures


class TableSender:
    """The sender for queues that are tables: Spark has written the messages already, so
    each counts as delivered."""

    def send(self, queue: str, body: str, group_id: str | None, dedup_id: str | None) -> int:
        return SUCCESS


def as_table_queue(spark: SparkSession, routed: DataFrame) -> tuple[DataFrame, Callable[[], Sender]]:
    """The messages after they were written to a table in the shared checkpoint folder,
    which stands for the queue, and the sender that says so."""
    messages = new_run_folder(spark, "queue")
    routed.write.parquet(messages)
    return spark.read.schema(routed.schema).parquet(messages), TableSender


class SpoolSender:
    """A sender that appends each message as one JSON line to a file of its own under
    a folder, standing in for a queue in development and tests. Each task writes
    with plain file access, so on a cluster the folder must be a mount every
    executor shares."""

    def __init__(self, folder: str):
        if folder.startswith("file:"):
            folder = folder[len("file:"):]
        if "://" in folder:
            raise ValueError(f"the spool sender writes to a local folder, not {folder}")
        os.makedirs(folder, exist_ok=True)
        self._file = open(os.path.join(folder, f"part-{uuid.uuid4().hex}.jsonl"), "a", encoding="utf-8")

    def send(self, queue: str, body: str, group_id: str | None, dedup_id: str | None) -> int:
        line = {"queue": queue, "body": body, "group_id": group_id, "dedup_id": dedup_id}
        self._file.write(json.dumps(line, ensure_ascii=False) + "\n")
        self._file.flush()
        return SUCCESS


def spool_factory(folder: str) -> Callable[[], Sender]:
    return lambda: SpoolSender(folder)
