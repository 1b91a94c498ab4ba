"""One complete monitor run: snapshot, both checks, outbox, delivery, failures.

The order of the steps is what makes a run safe to repeat:

1. the control tables are staged once, so both checks read the same rows;
2. every alert is written to the outbox under the run before anything is sent,
   with a repeatable id, replacing an earlier copy of the same run;
3. messages are sent from the stored outbox rows, one sender per partition, and
   the delivery statuses are stored in the same job;
4. failed deliveries are read from the stored statuses, and the run fails if any
   exist. A run without alerts sends nothing.

Exception messages for the control system take the same path in
:func:`forward_exceptions`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.codes import DEFAULT_CODES, DEFAULT_FIFO_QUEUES, DEFAULT_GRACE_DAYS, DEFAULT_QUEUE, MonitorCodes
from feedwatch.functions.envelope import stable_id
from feedwatch.plans.alerts import run_alerts, with_alert_id
from feedwatch.plans.exceptions import exception_alerts
from feedwatch.session import as_of_literal, as_of_text, new_run_folder, temporary_run_folder
from feedwatch.sinks.delivery import (
    ABOUT_COLUMNS,
    DeliveryFailed,
    Sender,
    as_table_queue,
    failed_deliveries,
    publish_alerts,
    route_messages,
)
from feedwatch.sinks.outbox import read_outbox, write_outbox
from feedwatch.sources.tables import MonitorTables, stage_snapshot

OUTBOX_COLUMNS = ("run_ts", "alert_kind", "batch_config_sk", "message", "alert_id", "body")


def outbox_rows(tables: MonitorTables, as_of, grace_days: int = DEFAULT_GRACE_DAYS,
                codes: MonitorCodes = DEFAULT_CODES, random_ids: bool = False) -> DataFrame:
    """A run's alerts as outbox rows; the envelope's uuid is the alert's stable id, or
    with ``random_ids`` a random one for each alert."""
    alerts = run_alerts(tables, as_of, grace_days, codes, stable_ids=not random_ids)
    if random_ids:
        alerts = with_alert_id(alerts, as_of)
    return alerts.select(as_of_literal(as_of).alias("run_ts"), *OUTBOX_COLUMNS[1:])


def store_run(spark: SparkSession, tables: MonitorTables, outbox_path: str, as_of,
              grace_days: int = DEFAULT_GRACE_DAYS, codes: MonitorCodes = DEFAULT_CODES,
              random_ids: bool = False) -> DataFrame:
    """Write a run's alerts to the outbox (replacing that run) and return the stored rows."""
    rows = outbox_rows(tables, as_of, grace_days, codes, random_ids)
    write_outbox(rows, outbox_path, as_of_text(as_of))
    return read_outbox(spark, outbox_path, as_of_text(as_of), rows.schema).select(*OUTBOX_COLUMNS)


@dataclass
class RunResult:
    alerts: DataFrame
    deliveries: DataFrame | None
    failures: DataFrame | None
    alert_count: int
    failure_count: int


def run_monitor(
    spark: SparkSession,
    tables: MonitorTables,
    outbox_path: str,
    sender_factory: Callable[[], Sender] | None,
    as_of,
    grace_days: int = DEFAULT_GRACE_DAYS,
    codes: MonitorCodes = DEFAULT_CODES,
    queue: str = DEFAULT_QUEUE,
    fifo_queues=DEFAULT_FIFO_QUEUES,
    stage: bool = True,
    raise_on_failure: bool = True,
    run_rows_only: bool = False,
    random_ids: bool = False,
) -> RunResult:
    """Run both checks on one snapshot, store the alerts, send them and report failures.

    ``run_rows_only`` stages only the batch rows the checks read (see
    :func:`feedwatch.sources.tables.stage_snapshot`); use it for tables read from
    files. Raises :class:`DeliveryFailed` after trying every message if any send
    failed. The staged copy is removed once the alerts are stored.
    """
    with temporary_run_folder(spark, "snapshots") as folder:
        if stage:
            tables = stage_snapshot(spark, tables, open_receipts_only=True, open_status=codes.batch_open,
                                    run_rows_only=run_rows_only, folder=folder)
        stored = store_run(spark, tables, outbox_path, as_of, grace_days, codes, random_ids)
    count = stored.count()
    if count == 0:
        return RunResult(stored, None, None, 0, 0)
    results = deliver(spark, stored, sender_factory, new_run_folder(spark, "deliveries"), queue, fifo_queues)
    failures, failure_count = check_deliveries(results, count, raise_on_failure)
    return RunResult(stored, results, failures, count, failure_count)


def deliver(
    spark: SparkSession,
    stored: DataFrame,
    sender_factory: Callable[[], Sender] | None,
    results_path: str,
    queue: str = DEFAULT_QUEUE,
    fifo_queues=DEFAULT_FIFO_QUEUES,
) -> DataFrame:
    """Send stored outbox rows (``body`` and ``alert_id``) and store a delivery row per
    message at ``results_path``, with the columns that tell which alert it was; returns
    the stored deliveries. Without a sender, the queue is a table."""
    about = [name for name in ABOUT_COLUMNS if name in stored.columns]
    routed = route_messages(stored.select("body", F.col("alert_id").alias("message_id"), *about), queue,
                            fifo_queues, stable_ids=True)
    if sender_factory is None:
        routed, sender_factory = as_table_queue(spark, routed)
    return publish_alerts(spark, routed, sender_factory, results_path, keep=about)


def check_deliveries(deliveries: DataFrame, count: int, raise_on_failure: bool = True) -> tuple[DataFrame, int]:
    """The failed ones of ``count`` deliveries and their number; raises
    :class:`DeliveryFailed` with them if there are any."""
    failures = failed_deliveries(deliveries)
    failed = failures.count()
    if failed and raise_on_failure:
        raise DeliveryFailed(f"{failed} of {count} alert messages were not delivered", failures)
    return failures, failed


def store_and_send(spark: SparkSession, alerts: DataFrame, body: str, sender_factory: Callable[[], Sender] | None = None) -> DataFrame:
    """Store ``alerts``, send the message in their column ``body`` and return the stored
    rows. Raises :class:`DeliveryFailed` after trying every message if any send failed."""
    path = new_run_folder(spark, "outbox")
    alerts.write.parquet(path)
    stored = spark.read.schema(alerts.schema).parquet(path)
    messages = stored.withColumns({"body": F.col(body), "alert_id": stable_id(F.col(body))})
    deliveries = deliver(spark, messages, sender_factory, new_run_folder(spark, "deliveries"))
    check_deliveries(deliveries, deliveries.count())
    return stored


def forward_exceptions(
    spark: SparkSession,
    events: DataFrame,
    feeds: DataFrame,
    outbox_path: str,
    sender_factory: Callable[[], Sender] | None,
    as_of,
    queue: str = DEFAULT_QUEUE,
    raise_on_failure: bool = True,
) -> RunResult:
    """Store the control alerts of the exception messages under the run in an outbox beside
    the monitor's (``<outbox_path>-exceptions``), replacing an earlier copy of it, send them to the control queue, and report or
    raise on failed sends. An event's alert id is its event key, so a resent alert
    keeps its id."""
    alerts = exception_alerts(events, feeds, as_of).select(
        as_of_literal(as_of).alias("run_ts"),
        "event_sk",
        "batch_config_sk",
        F.col("event_sk").cast("string").alias("alert_id"),
        "body",
    )
    outbox_path = f"{outbox_path.rstrip('/')}-exceptions"  # apart from the run's monitor alerts
    write_outbox(alerts, outbox_path, as_of_text(as_of))
    stored = read_outbox(spark, outbox_path, as_of_text(as_of), alerts.schema).drop("run")
    count = stored.count()
    if count == 0:
        return RunResult(stored, None, None, 0, 0)
    results = deliver(spark, stored, sender_factory, new_run_folder(spark, "deliveries"), queue)
    failures, failure_count = check_deliveries(results, count, raise_on_failure)
    return RunResult(stored, results, failures, count, failure_count)
