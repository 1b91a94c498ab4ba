"""Alerts that are sent until they arrive.

Every attempt to send a message is recorded under its run before the next one begins. What
is still to be sent follows from these records alone, so work that is stopped at any point
goes on where it stopped: delivered messages are not sent again and attempts count on. One
message that can't be delivered never keeps the others from being sent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwatch.codes import DEFAULT_FIFO_QUEUES, DEFAULT_QUEUE
from feedwatch.functions.envelope import stable_id
from feedwatch.session import path_exists
from feedwatch.sinks.delivery import ABOUT_COLUMNS, SUCCESS, Sender, as_table_queue, route_messages, send_messages
from feedwatch.sinks.outbox import RUN_PART

MAX_ATTEMPTS = 3

# Identical alerts of a run share their id; ``copy`` tells them apart.
MESSAGE = (RUN_PART, "alert_id", "copy")
ATTEMPT_SCHEMA = f"alert_id string, copy int, attempt int, status int, error string, {RUN_PART} string"


def message_states(spark: SparkSession, stored: DataFrame, attempts_path: str, runs: list[str] | None = None) -> DataFrame:
    """The ``stored`` outbox rows with ``copy``, ``attempts`` (how often each was sent), the
    last ``status`` and ``error``, and whether it was ``delivered``. Only the records of
    ``runs`` are read, if given; other rows then count as never sent."""
    copies = Window.partitionBy(RUN_PART, "alert_id").orderBy("body")
    attempts = spark.createDataFrame([], ATTEMPT_SCHEMA)
    if path_exists(spark, attempts_path):
        attempts = spark.read.schema(ATTEMPT_SCHEMA).parquet(attempts_path)
        attempts = attempts if runs is None else attempts.filter(F.col(RUN_PART).isin(runs))
    last = F.max(F.struct("attempt", "status", "error"))
    sent = attempts.groupBy(*MESSAGE).agg(last.alias("last"))
    return stored.withColumn("copy", F.row_number().over(copies)).join(sent, [*MESSAGE], "left").select(
        *stored.columns, "copy", F.coalesce("last.attempt", F.lit(0)).alias("attempts"), "last.status", "last.error",
        F.col("last.status").eqNullSafe(SUCCESS).alias("delivered"))


def send_until_delivered(
    spark: SparkSession,
    stored: DataFrame,
    sender_factory: Callable[[], Sender] | None,
    attempts_path: str,
    max_attempts: int = MAX_ATTEMPTS,
    runs: list[str] | None = None,
    queue: str = DEFAULT_QUEUE,
    fifo_queues=DEFAULT_FIFO_QUEUES,
) -> DataFrame:
    """Send the ``stored`` outbox rows, the failed ones again until each is delivered or was
    sent ``max_attempts`` times; returns :func:`message_states`. ``runs`` are the runs that
    the rows belong to, if not all.

    To try undelivered messages again later, call this with a greater ``max_attempts``. The
    sender also gets the attributes ``attempt``, ``alert_kind`` and ``batch_config_sk``, if
    it takes attributes. Without a sender, the queue is a table.
    """
    about = [name for name in ABOUT_COLUMNS if name in stored.columns]
    for _ in range(max_attempts):
        due = message_states(spark, stored, attempts_path, runs).filter(~F.col("delivered") & (F.col("attempts") < max_attempts))
        if due.isEmpty():
            break
        messages = due.select("body", *MESSAGE, (F.col("attempts") + 1).alias("attempt"), *about)
        routed = route_messages(messages, queue, fifo_queues, stable_ids=True)
        # A queue that drops repeats must still take each of several identical alerts.
        own = F.when(F.col("dedup_id").isNotNull(), stable_id(F.col("dedup_id"), F.col("copy")))
        routed, factory = routed.withColumn("dedup_id", own), sender_factory
        if factory is None:
            routed, factory = as_table_queue(spark, routed)
        sent = send_messages(routed, factory, [*MESSAGE, "attempt", *about])
        sent.select("alert_id", "copy", "attempt", "status", "error", RUN_PART).write.mode("append").partitionBy(RUN_PART).parquet(attempts_path)
    return message_states(spark, stored, attempts_path, runs)
