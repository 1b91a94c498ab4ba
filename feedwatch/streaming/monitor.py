"""Continuous monitoring with Structured Streaming.

* :func:`start_monitor_stream` is driven by a stream of ticks, not by arrivals:
  lateness is the absence of data, so a feed that sends nothing must still be
  found. Each micro-batch re-reads the control tables and evaluates the monitor at
  all of its tick times in one plan; each tick's alerts replace that tick's outbox
  partition, so a replayed micro-batch adds nothing.
* :func:`start_exception_stream` forwards control-system exception messages as
  they arrive, each event once however late its copies arrive. The keys of the events
  seen are kept in a state store on disk.
* :func:`start_open_status_stream` keeps the set of expected files still missing
  while receipts stream in. It stores the distinct (batch, feed, manifest key) that have
  arrived; which batches are open is decided when the result is read.

Progress lives in each query's checkpoint location, so a stopped query resumes at
the first unprocessed input.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwatch import schemas
from feedwatch.codes import CONTROL_TARGET, DEFAULT_CODES, DEFAULT_GRACE_DAYS, MonitorCodes
from feedwatch.operators import completeness as C
from feedwatch.plans.exceptions import exception_envelope
from feedwatch.functions.envelope import envelope_json
from feedwatch.plans.alerts import alerts_at_times
from feedwatch.session import as_of_text, path_exists
from feedwatch.sinks.retries import MAX_ATTEMPTS, message_states, send_until_delivered
from feedwatch.sinks.outbox import RUN_PART, read_outbox, run_key, write_partition, write_runs
from feedwatch.sources.tables import MonitorTables

# Ticks evaluated in one plan; a plan lists its run times.
TICKS_AT_ONCE = 50
OUTBOX_SCHEMA = "run_ts timestamp_ntz, alert_kind string, batch_config_sk long, message string, alert_id string, body string"
UNDELIVERED_COLUMNS = ("run_ts", "alert_kind", "batch_config_sk", "message", "attempts", "status", "error", "alert_id", "body")
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

LOG = logging.getLogger(__name__)

TableLoader = Callable[[], MonitorTables]


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_monitor_stream(
    spark: SparkSession,
    ticks_path: str,
    load_tables: TableLoader,
    outbox_path: str,
    checkpoint_location: str,
    grace_days: int = DEFAULT_GRACE_DAYS,
    codes: MonitorCodes = DEFAULT_CODES,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    on_tick: Callable[[str, DataFrame], None] | None = None,
    sender_factory=None,
    deliveries_path: str | None = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> StreamingQuery:
    """Run the monitor at every distinct tick time arriving at ``ticks_path``.

    With ``deliveries_path``, each tick's stored alerts are sent, and failed ones again up to
    ``max_attempts`` times (see :func:`feedwatch.sinks.retries.send_until_delivered`). Every
    attempt is recorded there, so an alert that is recorded as delivered is never sent
    again, however often the stream stops. Alerts that could not be delivered don't stop it:
    their ticks are logged as failed, and :func:`undelivered_alerts` lists them. Without
    ``sender_factory`` the queue is a table.
    ``on_tick(tick, stored_rows)`` is called for each tick after its alerts are stored and
    sent. The ticks of a micro-batch are evaluated ``TICKS_AT_ONCE`` at a time, however
    many arrive together.
    """
    reader = spark.readStream.schema(schemas.MONITOR_TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ticks = reader.parquet(ticks_path).select("tick_ts").filter(F.col("tick_ts").isNotNull())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        times = sorted({r["tick_ts"] for r in batch.distinct().collect()})
        if not times:
            return
        for start in range(0, len(times), TICKS_AT_ONCE):
            each_group(times[start : start + TICKS_AT_ONCE])

    def each_group(times: list) -> None:
        tables = load_tables()
        rows = alerts_at_times(tables, times, grace_days, codes)
        write_runs(rows, outbox_path, [as_of_text(t) for t in times])
        if deliveries_path:
            keys = [run_key(as_of_text(t)) for t in times]
            stored = read_outbox(spark, outbox_path, None, rows.schema).filter(F.col(RUN_PART).isin(keys))
            sent = send_until_delivered(spark, stored, sender_factory, deliveries_path, max_attempts, keys)
            failed = sent.filter(~F.col("delivered")).select(*UNDELIVERED_COLUMNS)
            write_runs(failed, undelivered_path(deliveries_path), [as_of_text(t) for t in times])
            for tick, count in undelivered_alerts(spark, deliveries_path).filter(F.col("tick_ts").isin(times)).groupBy("tick_ts").count().collect():
                LOG.error("run at %s failed: %d alerts were not delivered", tick, count)
        if on_tick is not None:
            for t in times:
                on_tick(as_of_text(t), read_outbox(spark, outbox_path, as_of_text(t), rows.schema))

    writer = ticks.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    return _trigger(writer, trigger).start()


def monitor_stream_results(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Everything the tick stream stored: one row per alert per tick."""
    if not path_exists(spark, outbox_path):
        return spark.createDataFrame([], "tick_ts timestamp_ntz, alert_kind string, batch_config_sk long, message string")
    return spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path).select(
        F.col("run_ts").alias("tick_ts"), "alert_kind", "batch_config_sk", "message"
    )


def delivery_results(spark: SparkSession, outbox_path: str, deliveries_path: str) -> DataFrame:
    """Every alert of every tick with how often it was sent, the last answer and whether it
    was delivered."""
    stored = spark.createDataFrame([], f"{OUTBOX_SCHEMA}, {RUN_PART} string")
    if path_exists(spark, outbox_path):
        stored = read_outbox(spark, outbox_path, None, spark.createDataFrame([], OUTBOX_SCHEMA).schema)
    return message_states(spark, stored, deliveries_path).select(
        F.col("run_ts").alias("tick_ts"), "alert_kind", "batch_config_sk", "message", "attempts", "status", "delivered"
    )


def undelivered_path(deliveries_path: str) -> str:
    return f"{deliveries_path.rstrip('/')}-undelivered"


def undelivered_alerts(spark: SparkSession, deliveries_path: str) -> DataFrame:
    """The alerts of the tick stream that could not be delivered, with the last error."""
    schema = "run_ts timestamp_ntz, alert_kind string, batch_config_sk long, message string, attempts int, status int, error string, alert_id string, body string"
    path = undelivered_path(deliveries_path)
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.withColumnRenamed("run_ts", "tick_ts")


def start_exception_stream(
    spark: SparkSession,
    events_path: str,
    feeds: DataFrame,
    outbox_path: str,
    checkpoint_location: str,
    as_of,
    target: str = CONTROL_TARGET,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Forward each distinct control-system exception event once, as an envelope in
    the outbox under the micro-batch id (replaced on replay).

    Copies of an event are recognised however late they arrive, so the state grows by one
    key per event; it lives in RocksDB, on disk rather than in memory.
    """
    reader = spark.readStream.schema(schemas.EXCEPTION_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = (
        reader.parquet(events_path)
        .filter(F.col("target") == F.lit(target))
        .dropDuplicates(["event_sk"])
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        env = exception_envelope(batch, feeds, as_of, target)
        rows = env.select("event_sk", "batch_config_sk", envelope_json(F.col("env")).alias("body"))
        write_partition(rows, outbox_path, "batch", str(batch_id))

    writer = events.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)  # the query takes its settings when it starts
    try:
        return _trigger(writer, trigger).start()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def exception_stream_results(spark: SparkSession, outbox_path: str) -> DataFrame:
    schema = "event_sk long, batch_config_sk long, body string"
    if not path_exists(spark, outbox_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(outbox_path).drop("batch")


def start_open_status_stream(
    spark: SparkSession,
    receipts_path: str,
    tables: MonitorTables,
    received_path: str,
    checkpoint_location: str,
    codes: MonitorCodes = DEFAULT_CODES,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Record, as receipts stream in, which files of which batches have arrived.

    The distinct (batch, feed, manifest key) of a micro-batch are stored under its id
    (replaced on replay), whether the batch is open yet or not: batches open and close
    while the stream runs.
    """
    reader = spark.readStream.schema(schemas.BATCH_TXN_DTL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrived = reader.parquet(receipts_path).select(C.BATCH, C.FEED, C.ENTRY)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_partition(batch.distinct(), received_path, "batch", str(batch_id))

    writer = arrived.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    return _trigger(writer, trigger).start()


def open_status_results(spark: SparkSession, tables: MonitorTables, received_path: str,
                        codes: MonitorCodes = DEFAULT_CODES) -> DataFrame:
    """Expected files of open feeds that no streamed receipt has satisfied yet."""
    open_rows = C.open_batches(tables.batch_txn, codes)
    entries = C.open_manifest(tables.batch_config_dtl, open_rows).select(C.FEED, C.ENTRY, C.NAME)
    if not path_exists(spark, received_path):
        return entries
    schema = f"{C.BATCH} long, {C.FEED} long, {C.ENTRY} long"
    received = spark.read.schema(schema).parquet(received_path).join(open_rows.select(C.BATCH).distinct(), C.BATCH, "left_semi")
    return entries.join(received, [C.FEED, C.ENTRY], "left_anti")
