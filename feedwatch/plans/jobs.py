"""Ready-made jobs: each reads the tables under one root folder and returns one result.

Every job takes ``(spark, root)`` plus keyword parameters. Unless ``as_of`` is
given, a job is evaluated at the run time chosen by
:func:`feedwatch.session.resolve_as_of` (the ``feedwatch.asOf`` setting, else the
latest scheduled tick of ``monitor_ticks``, else now), so repeated runs over the
same tables give the same answer. ``grace_days`` defaults to 65.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.codes import DEFAULT_CODES, DEFAULT_FIFO_QUEUES, DEFAULT_GRACE_DAYS, DEFAULT_QUEUE
from feedwatch.functions import text as TX
from feedwatch.functions.envelope import envelope_json, random_id
from feedwatch.functions.jsonschema import RECEIPT_PAYLOAD_SCHEMA, RECEIPT_PAYLOAD_VALID_SQL, validate_frame
from feedwatch.operators import audit as A
from feedwatch.operators import completeness as C
from feedwatch.operators import history as H
from feedwatch.operators import lateness as L
from feedwatch.operators import moments as M
from feedwatch.operators import renamed as RN
from feedwatch.operators import rhythm as R
from feedwatch.operators import templates as T
from feedwatch.plans import alerts as AL
from feedwatch.plans import exceptions as EX
from feedwatch.plans import monitor as MON
from feedwatch.plans import ticks as TK
from feedwatch.session import latest_tick, new_run_folder, path_exists, resolve_as_of
from feedwatch.sinks import delivery as D
from feedwatch.sources.tables import (
    MonitorTables,
    TableFolder,
    load_tables,
    read_table,
    stage_snapshot,
    stream_path,
    table_path,
    table_row_counts,
    with_run_batches,
    TABLE_ROW_COUNTS_SQL,
)
from feedwatch import schemas
from feedwatch.streaming import deadlines as DL
from feedwatch.streaming import derived as DT
from feedwatch.streaming import monitor as S
from feedwatch.streaming import notices as N


def _tables(spark: SparkSession, root: str) -> TableFolder:
    return TableFolder(spark, root)


def _run_tables(spark: SparkSession, root: str) -> MonitorTables:
    return with_run_batches(spark, _tables(spark, root))


def _as_of(spark: SparkSession, root: str, as_of):
    if as_of is not None or spark.conf.get("feedwatch.asOf", None):
        return resolve_as_of(spark, None, as_of)
    path = table_path(root, "monitor_ticks")
    if path_exists(spark, path):
        latest = latest_tick(spark, path, lambda: read_table(spark, root, "monitor_ticks"))
        if latest is not None:
            return latest
    return resolve_as_of(spark, None, None)


def _open(t: MonitorTables) -> DataFrame:
    return C.open_batches(t.batch_txn, DEFAULT_CODES)


# Batch-level building blocks -------------------------------------------------


def open_batches(spark, root):
    """Batch rows with the open status, of any age."""
    t = _tables(spark, root)
    return _open(t).select("batch_txn_sk", "batch_config_sk", "batch_txn_wndw_end_dt")


def open_receipts(spark, root):
    """Receipts of open batches."""
    t = _tables(spark, root)
    return C.open_receipts(t.batch_txn_dtl, _open(t)).select(
        "batch_txn_dtl_sk", "batch_config_dtl_sk", "batch_txn_sk", "batch_config_sk"
    )


def open_manifest(spark, root):
    """Expected files of feeds with an open batch."""
    t = _tables(spark, root)
    return C.open_manifest(t.batch_config_dtl, _open(t)).select(
        "batch_config_dtl_sk", "batch_config_sk", "batch_config_dtl_src_file_nm"
    )


def _reconciled(t: MonitorTables) -> DataFrame:
    o = _open(t)
    return C.reconcile_manifest(C.open_manifest(t.batch_config_dtl, o), C.open_receipts(t.batch_txn_dtl, o))


def reconcile_manifest(spark, root):
    """Expected files of open feeds paired with every matching open receipt."""
    return _reconciled(_tables(spark, root)).select(
        "batch_config_sk", "batch_config_dtl_sk", "batch_config_dtl_src_file_nm", "batch_txn_dtl_sk", "batch_txn_sk"
    )


def file_received(spark, root):
    """Whether each reconciled expected file was received."""
    return C.file_received(_reconciled(_tables(spark, root))).select(
        "batch_config_sk", "batch_config_dtl_sk", "batch_txn_dtl_sk", "file_rcvd"
    )


def attach_batch(spark, root):
    """Reconciled files with the batch rows of their receipt."""
    t = _tables(spark, root)
    rows = C.attach_batch(_reconciled(t), t.batch_txn, _open(t))
    return rows.select(
        "batch_config_sk",
        "batch_config_dtl_sk",
        "batch_txn_dtl_sk",
        F.col("batch_txn_sk_joined").alias("batch_txn_sk"),
        "batch_txn_sts_sk",
        "batch_txn_data_extract_dt",
        "batch_txn_wndw_end_dt",
    )


def attach_feed(spark, root):
    """Reconciled files with their feed's name and targets."""
    t = _tables(spark, root)
    return C.attach_feed(_reconciled(t), t.batch_config).select(
        "batch_config_sk",
        "batch_config_dtl_sk",
        "batch_txn_dtl_sk",
        "batch_config_nm",
        "batch_config_trgt_app",
        "batch_config_trgt_obj_nm",
        "batch_config_trgt_scrpt",
    )


def open_batch_status(spark, root):
    """Arrival status of every expected file of every feed with an open batch."""
    t = _run_tables(spark, root)
    return C.open_batch_status(t.batch_config_dtl, t.batch_txn_dtl, t.batch_txn, t.batch_config)


def open_batch_status_per_batch(spark, root):
    """Each open batch reconciled alone against its feed's manifest."""
    t = _tables(spark, root)
    return C.open_batch_status_per_batch(t.batch_config_dtl, t.batch_txn_dtl, t.batch_txn)


def missing_files(spark, root):
    """Expected files of open feeds that no open receipt matches."""
    t = _tables(spark, root)
    return C.missing_files(t.batch_config_dtl, t.batch_txn_dtl, _open(t))


def missing_summary(spark, root):
    """Per open feed, the number and names of missing files."""
    t = _tables(spark, root)
    return C.missing_summary(t.batch_config_dtl, t.batch_txn_dtl, _open(t)).select(
        "batch_config_sk", "missing_count", "missing_files"
    )


def feed_header(spark, root):
    """Per open feed, the extract time of its newest matched batch and its targets."""
    t = _tables(spark, root)
    return C.feed_header(t.batch_config_dtl, t.batch_txn_dtl, t.batch_txn, t.batch_config, _open(t))


def group_by_feed(spark, root):
    """Arrival-status rows nested under their feed."""
    return C.group_by_feed(open_batch_status(spark, root))


# Delay check -------------------------------------------------------------------


def sla_deadline(spark, root):
    """Each batch row's deadline."""
    t = _tables(spark, root)
    return L.sla_deadline(t.batch_txn).select("batch_txn_sk", "batch_config_sk", "sla")


def overdue_batches(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS):
    """Batch rows whose deadline is more than the grace period before the run time."""
    t = _tables(spark, root)
    return L.overdue_batches(t.batch_txn, _as_of(spark, root, as_of), grace_days).select(
        "batch_txn_sk", "batch_config_sk", "sla"
    )


def rank_batches(spark, root):
    """Each batch row's rank within its feed, highest key first."""
    t = _tables(spark, root)
    return L.rank_batches(t.batch_txn).select("batch_txn_sk", "batch_config_sk", "batch_rank")


def latest_batch(spark, root):
    """Each feed's latest batch rows."""
    t = _tables(spark, root)
    return L.latest_batch(t.batch_txn).select(
        "batch_txn_sk", "batch_config_sk", "batch_txn_wndw_end_dt", "batch_txn_max_wait_hours",
        "batch_txn_data_extract_dt",
    )


def monitored_feeds(spark, root):
    """Active feeds with the delay check on."""
    t = _tables(spark, root)
    return L.monitored_feeds(t.batch_config).select(*L.FEED_COLUMNS)


def latest_monitored(spark, root):
    """Monitored feeds with their latest batch rows and deadlines."""
    t = _tables(spark, root)
    return L.latest_monitored(t.batch_config, t.batch_txn).select(
        "batch_config_sk", "batch_txn_sk", "batch_config_nm", "batch_txn_data_extract_dt", "sla"
    )


def delayed_batches(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS):
    """Monitored feeds whose latest batch is past its deadline by more than the grace."""
    t = _tables(spark, root)
    return L.delayed_batches(t.batch_config, t.batch_txn, _as_of(spark, root, as_of), grace_days)


# Text and envelopes ------------------------------------------------------------


def format_timestamp(spark, root):
    """Each batch's extract time as alert text."""
    t = _tables(spark, root)
    return t.batch_txn.select("batch_txn_sk", TX.format_timestamp("batch_txn_data_extract_dt").alias("extract_text"))


def event_time(spark, root):
    """Each tick time as envelope event-time text."""
    ticks = read_table(spark, root, "monitor_ticks")
    return ticks.select("tick_sk", TX.event_time_text("tick_ts").alias("event_time"))


def format_name_list(spark, root):
    """Each open feed's missing-file list as alert text."""
    return missing_summary(spark, root).select("batch_config_sk", TX.format_name_list("missing_files").alias("missing_list"))


def open_message(spark, root):
    """The open-batch sentence per open feed."""
    t = _tables(spark, root)
    return AL.open_alert_rows(t).select("batch_config_sk", "message")


def delay_message(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS):
    """The delayed-batch sentence per delayed latest row."""
    t = _tables(spark, root)
    return AL.delayed_alert_rows(t, _as_of(spark, root, as_of), grace_days).select("batch_config_sk", "message")


def open_batch_alerts(spark, root, as_of=None, sender_factory=None):
    """One alert per feed with an open batch, stored and sent."""
    t = _tables(spark, root)
    return MON.store_and_send(spark, AL.open_batch_alerts(t, _as_of(spark, root, as_of)), "alert_json", sender_factory)


def delayed_batch_alerts(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS, sender_factory=None):
    """One alert per delayed latest batch row, stored and sent."""
    t = _tables(spark, root)
    return MON.store_and_send(spark, AL.delayed_batch_alerts(t, _as_of(spark, root, as_of), grace_days), "alert_json",
                              sender_factory)


def union_alerts(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS):
    """Both kinds of alert in one bag."""
    t = _run_tables(spark, root)
    return AL.union_alerts(t, _as_of(spark, root, as_of), grace_days).select("alert_kind", "batch_config_sk", "message")


def alert_envelope(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS):
    """Every alert's sixteen envelope fields."""
    t = _run_tables(spark, root)
    return AL.alert_envelope(t, _as_of(spark, root, as_of), grace_days)


def envelope_json_bodies(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS):
    """Every alert's envelope as a JSON body."""
    t = _run_tables(spark, root)
    rows = AL.union_alerts(t, _as_of(spark, root, as_of), grace_days)
    body = envelope_json(AL.alert_envelope_column(_as_of(spark, root, as_of), random_id()))
    return rows.select("alert_kind", "batch_config_sk", body.alias("body"))


def event_id(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS):
    """A random identifier per alert."""
    return union_alerts(spark, root, as_of, grace_days).select("alert_kind", "batch_config_sk", random_id().alias("uuid"))


def stable_alert_ids(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS):
    """A repeatable identifier per alert."""
    t = _run_tables(spark, root)
    a = _as_of(spark, root, as_of)
    return AL.with_alert_id(AL.union_alerts(t, a, grace_days), a).select("alert_kind", "batch_config_sk", "alert_id")


def run_monitor(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS, outbox_path=None, sender_factory=None):
    """One complete run: every alert, found on one staged snapshot, stored and sent, as
    (kind, feed, sentence, body). Failed sends fail the run."""
    result = MON.run_monitor(spark, _tables(spark, root), outbox_path or new_run_folder(spark, "outbox"), sender_factory,
                             _as_of(spark, root, as_of), grace_days, run_rows_only=True, random_ids=True)
    return result.alerts.select("alert_kind", "batch_config_sk", "message", "body")


def load_monitor_tables(spark, root):
    """Rows read per control table, after staging one snapshot."""
    return table_row_counts(stage_snapshot(spark, _tables(spark, root)))


def alert_outbox(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS, outbox_path=None):
    """A run's alerts stored in an outbox, replacing any earlier copy of the run."""
    path = outbox_path or new_run_folder(spark, "outbox")
    return MON.store_run(spark, _tables(spark, root), path, _as_of(spark, root, as_of), grace_days)


def route_messages(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS, queue=DEFAULT_QUEUE,
                   fifo_queues=DEFAULT_FIFO_QUEUES):
    """Every alert addressed to its queue with FIFO identifiers where needed."""
    t = _tables(spark, root)
    alerts = AL.run_alerts(t, _as_of(spark, root, as_of), grace_days)
    return D.route_messages(alerts.select("body"), queue, fifo_queues)


def publish_alerts(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS, sender_factory=None):
    """Send a run's stored alerts and return one delivery row per message.

    Without a sender, the queue is a table of messages in the shared checkpoint folder.
    """
    stored = alert_outbox(spark, root, as_of, grace_days)
    return MON.deliver(spark, stored, sender_factory, new_run_folder(spark, "deliveries"))


def failed_deliveries(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS, sender_factory=None):
    """Deliveries of a run that did not succeed."""
    return D.failed_deliveries(publish_alerts(spark, root, as_of, grace_days, sender_factory))


def scan_query(spark, root, query=None):
    """Run a caller's SELECT over the control tables and return its rows.

    The tables are temporary views under their own names, in a session of their own, so
    the caller's views stay as they are; the default query lists open batches with their
    feed names.
    """
    spark = spark.newSession()
    for name, df in _tables(spark, root).items():
        df.createOrReplaceTempView(name)
    query = query or (
        "SELECT b.batch_txn_sk, b.batch_config_sk, c.batch_config_nm, b.batch_txn_wndw_end_dt "
        "FROM batch_txn b LEFT JOIN batch_config c ON b.batch_config_sk = c.batch_config_sk "
        f"WHERE b.batch_txn_sts_sk = {DEFAULT_CODES.batch_open}"
    )
    return spark.sql(query)


# Exceptions --------------------------------------------------------------------


def exception_envelope(spark, root, as_of=None):
    """Envelope fields for every exception message."""
    events = read_table(spark, root, "exception_events")
    feeds = read_table(spark, root, "batch_config")
    return EX.exception_envelope_columns(events, feeds, _as_of(spark, root, as_of))


def exception_alerts(spark, root, as_of=None, outbox_path=None, sender_factory=None):
    """One control alert per distinct control-system exception event, stored and sent."""
    events = read_table(spark, root, "exception_events")
    feeds = read_table(spark, root, "batch_config")
    result = MON.forward_exceptions(spark, events, feeds, outbox_path or new_run_folder(spark, "outbox"), sender_factory,
                                    _as_of(spark, root, as_of))
    return result.alerts.select("event_sk", "batch_config_sk", "body")


# Validation ----------------------------------------------------------------------


def validate_json(spark, root):
    """Whether each receipt's JSON payload satisfies the payload schema."""
    receipts = read_table(spark, root, "batch_txn_dtl").select("batch_txn_dtl_sk", "batch_txn_json_dtl")
    return validate_frame(receipts, "batch_txn_json_dtl", RECEIPT_PAYLOAD_SCHEMA).select("batch_txn_dtl_sk", "is_valid")


def validate_receipt_payloads(spark, root, path=None):
    """Receipts split into a validated table and a quarantine with the failed rule.

    One write deals every receipt to one of them: ``<path>/is_valid=true`` and
    ``<path>/is_valid=false``. The returned rows are read back from both.
    """
    path = path or new_run_folder(spark, "validation")
    checked = validate_frame(read_table(spark, root, "batch_txn_dtl"), "batch_txn_json_dtl", RECEIPT_PAYLOAD_SCHEMA)
    checked.write.mode("error").partitionBy("is_valid").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("batch_txn_dtl_sk", "is_valid", "error")


# Reports -----------------------------------------------------------------------


def duplicate_receipts(spark, root):
    """Expected files a batch received more than once."""
    return A.duplicate_receipts(read_table(spark, root, "batch_txn_dtl"))


def unexpected_receipts(spark, root):
    """Receipts of files no manifest entry expects."""
    return A.unexpected_receipts(read_table(spark, root, "batch_txn_dtl"), read_table(spark, root, "batch_config_dtl"))


def renamed_files(spark, root):
    """Each unexpected file with the missing file of its batch that has the most similar name."""
    return RN.renamed_files(read_table(spark, root, "batch_txn_dtl"), read_table(spark, root, "batch_config_dtl"))


def file_count_mismatch(spark, root):
    """Batches whose stored file counter disagrees with their receipts."""
    t = _tables(spark, root)
    return A.file_count_mismatch(t.batch_txn, t.batch_txn_dtl, t.batch_config_dtl)


def feeds_without_manifest(spark, root):
    """Configured feeds without expected files."""
    t = _tables(spark, root)
    return A.feeds_without_manifest(t.batch_config, t.batch_config_dtl, t.batch_txn)


def orphan_batches(spark, root):
    """Feeds with batches but no configuration row."""
    t = _tables(spark, root)
    return A.orphan_batches(t.batch_txn, t.batch_config)


def never_loaded_feeds(spark, root):
    """Monitored feeds that never had a batch."""
    t = _tables(spark, root)
    return A.never_loaded_feeds(t.batch_config, t.batch_txn)


def unknown_codes(spark, root):
    """Code values the lookup does not define."""
    t = _tables(spark, root)
    return A.unknown_codes(dict(t.items()), read_table(spark, root, "look_up_typ_val"))


def duplicate_manifest_entries(spark, root):
    """Files a manifest lists more than once."""
    return A.duplicate_manifest_entries(read_table(spark, root, "batch_config_dtl"))


def stale_open_batches(spark, root):
    """Open batches that are no longer their feed's newest."""
    return A.stale_open_batches(read_table(spark, root, "batch_txn"))


def batch_status_counts(spark, root):
    """Batch rows per status code with the code's name."""
    return A.batch_status_counts(read_table(spark, root, "batch_txn"), read_table(spark, root, "look_up_typ_val"))


def late_receipts(spark, root):
    """Per feed, receipts that arrived after their batch's deadline."""
    return A.late_receipts(read_table(spark, root, "batch_txn"), read_table(spark, root, "batch_txn_dtl"))


def wait_hours_percentiles(spark, root):
    """Per feed, median and 95th percentile of hours from window end to arrival."""
    return A.wait_hours_percentiles(read_table(spark, root, "batch_txn"), read_table(spark, root, "batch_txn_dtl"))


def delay_alert_recipients(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS):
    """E-mail recipients of each delayed feed."""
    return A.delay_alert_recipients(delayed_batches(spark, root, as_of, grace_days))


def feed_status_report(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS):
    """One health line per configured feed."""
    t = _run_tables(spark, root)
    summary = C.missing_summary(t.batch_config_dtl, t.batch_txn_dtl, _open(t))
    delayed = L.delayed_batches(t.batch_config, t.batch_txn, _as_of(spark, root, as_of), grace_days)
    return A.feed_status_report(t.batch_config, read_table(spark, root, "batch_txn"), summary, delayed)


def open_batch_alerts_past_window(spark, root, as_of=None):
    """Open-batch alert counts when only batches whose window has ended count as open."""
    t = _tables(spark, root)
    o = C.open_batches(t.batch_txn, DEFAULT_CODES, as_of=_as_of(spark, root, as_of))
    return C.missing_summary(t.batch_config_dtl, t.batch_txn_dtl, o).select("batch_config_sk", "missing_count")


def open_batch_age(spark, root, as_of=None):
    """Per open batch, hours since its window ended and the files it still lacks."""
    t = _tables(spark, root)
    return A.open_batch_age(t.batch_config_dtl, t.batch_txn_dtl, t.batch_txn, _as_of(spark, root, as_of))


def receipt_lateness_by_week(spark, root):
    """Per feed and week of arrival, receipts, late receipts and the late share."""
    return A.receipt_lateness_by_week(read_table(spark, root, "batch_txn"), read_table(spark, root, "batch_txn_dtl"))


def receipt_checksum_conflicts(spark, root):
    """Expected files a batch received more than once, with whether the copies'
    payload checksums differ."""
    return A.receipt_checksum_conflicts(read_table(spark, root, "batch_txn_dtl"))


def receipt_payload_checks(spark, root):
    """Every receipt's payload record count and size beside its file's typical
    values, with a flag for loads that look truncated."""
    return A.receipt_payload_checks(read_table(spark, root, "batch_txn_dtl"))


# History ---------------------------------------------------------------------------


def batch_window_gaps(spark, root):
    """Periods of each feed's data that no completed batch loaded."""
    return H.batch_window_gaps(read_table(spark, root, "batch_txn"))


def delay_incident_report(spark, root, as_of=None, grace_days=DEFAULT_GRACE_DAYS):
    """Delayed feeds with the exceptions reported about them since their last load."""
    t = _tables(spark, root)
    return H.delay_incident_report(t.batch_config, t.batch_txn, read_table(spark, root, "exception_events"),
                                   _as_of(spark, root, as_of), grace_days)


def grace_period_impact(spark, root, as_of=None):
    """Delay alerts that each possible grace period would have raised."""
    t = _tables(spark, root)
    return H.grace_period_impact(t.batch_config, t.batch_txn, _as_of(spark, root, as_of))


def sla_attainment(spark, root, as_of=None):
    """Per feed and month, batches completed in time, late or never."""
    return H.sla_attainment(read_table(spark, root, "batch_txn_log"), _as_of(spark, root, as_of))


def completion_curve(spark, root, as_of=None):
    """Per feed, the share of batches completed within so many hours, open ones included."""
    return H.completion_curve(read_table(spark, root, "batch_txn_log"), _as_of(spark, root, as_of))


def forecast_missed_deadlines(spark, root, cutoff="2026-05-01 00:00:00"):
    """How likely each batch opened since ``cutoff`` is to miss its deadline."""
    return H.forecast_missed_deadlines(read_table(spark, root, "batch_txn_log"), cutoff)


def silent_feeds(spark, root, as_of=None):
    """Monitored feeds that stopped getting batches, judged by their own rhythm."""
    return R.silent_feeds(read_table(spark, root, "batch_config"), read_table(spark, root, "batch_txn"), _as_of(spark, root, as_of))


def arrival_delay_shift(spark, root):
    """Per feed, the day from which its files arrived later (or sooner) than before."""
    return R.arrival_delay_shift(read_table(spark, root, "batch_txn"), read_table(spark, root, "batch_txn_dtl"))


def feeds_late_together(spark, root, as_of=None, min_days=3, min_share=0.5):
    """Pairs of feeds that miss their deadlines on the same days."""
    return R.feeds_late_together(read_table(spark, root, "batch_txn_log"), _as_of(spark, root, as_of), min_days, min_share)


def exception_templates(spark, root):
    """Exception messages that differ only in a name or in numbers, as one template each."""
    return T.exception_templates(read_table(spark, root, "exception_events"))


# Ticks -----------------------------------------------------------------------------


def alert_counts_by_tick(spark, root, grace_days=DEFAULT_GRACE_DAYS):
    """Open and delayed alert counts at each tick time."""
    return TK.alert_counts_by_tick(spark, _run_tables(spark, root), read_table(spark, root, "monitor_ticks"), grace_days)


def delay_alert_changes(spark, root, grace_days=DEFAULT_GRACE_DAYS):
    """Feeds that became delayed between consecutive ticks."""
    return TK.delay_alert_changes(spark, _run_tables(spark, root), read_table(spark, root, "monitor_ticks"), grace_days)


def delay_history(spark, root, grace_days=DEFAULT_GRACE_DAYS):
    """When each feed became delayed and when its delay ended, by the batches as they stood
    at each tick."""
    return M.delay_history(read_table(spark, root, "batch_config"), read_table(spark, root, "batch_txn_log"),
                           read_table(spark, root, "monitor_ticks"), grace_days)


# Streams -------------------------------------------------------------------------------


def monitor_stream(spark, root, grace_days=DEFAULT_GRACE_DAYS, outbox_path=None, checkpoint_location=None,
                   sender_factory=None, deliveries_path=None):
    """Run the tick-driven monitor stream over the tick table until it is caught up,
    then return everything it stored and sent."""
    folder = new_run_folder(spark, "monitor-stream")
    outbox_path = outbox_path or f"{folder}/outbox"
    q = S.start_monitor_stream(
        spark,
        stream_path(root, "monitor_ticks"),
        lambda: load_tables(spark, root),
        outbox_path,
        checkpoint_location or f"{folder}/checkpoint",
        grace_days,
        sender_factory=sender_factory,
        deliveries_path=deliveries_path or f"{folder}/deliveries",
    )
    q.awaitTermination()
    return S.monitor_stream_results(spark, outbox_path)


def deliver_alerts_stream(spark, root, grace_days=DEFAULT_GRACE_DAYS, sender_factory=None, max_attempts=3,
                          outbox_path=None, checkpoint_location=None, deliveries_path=None):
    """Run the tick-driven monitor stream until it is caught up and return what became of
    each alert: how often it was sent, the last answer and whether it was delivered."""
    folder = new_run_folder(spark, "deliver-alerts")
    outbox_path, deliveries_path = outbox_path or f"{folder}/outbox", deliveries_path or f"{folder}/deliveries"
    S.start_monitor_stream(
        spark, stream_path(root, "monitor_ticks"), lambda: load_tables(spark, root), outbox_path,
        checkpoint_location or f"{folder}/checkpoint", grace_days, sender_factory=sender_factory,
        deliveries_path=deliveries_path, max_attempts=max_attempts,
    ).awaitTermination()
    return S.delivery_results(spark, outbox_path, deliveries_path)


def notify_changes_stream(spark, root, grace_days=DEFAULT_GRACE_DAYS, sender_factory=None, table_path=None, checkpoint_location=None):
    """Stream the ticks until caught up, sending a notice whenever an alert begins, changes or
    ends, then return all notices."""
    folder = new_run_folder(spark, "notices")
    table_path = table_path or f"{folder}/notices"
    tables = lambda: {name: read_table(spark, root, name) for name in ("batch_config", "batch_config_dtl", "batch_txn_dtl", "batch_txn_log")}
    N.start_notice_stream(spark, stream_path(root, "monitor_ticks"), tables, table_path, checkpoint_location or f"{folder}/checkpoint",
                          grace_days, sender_factory=sender_factory).awaitTermination()
    return N.notices(spark, table_path).select("tick_ts", "alert_kind", "batch_config_sk", "change", "missing_count")


def exception_alerts_stream(spark, root, as_of=None, outbox_path=None, checkpoint_location=None):
    """Run the exception stream until caught up, then return the forwarded alerts."""
    folder = new_run_folder(spark, "exception-stream")
    outbox_path = outbox_path or f"{folder}/outbox"
    q = S.start_exception_stream(
        spark,
        stream_path(root, "exception_events"),
        read_table(spark, root, "batch_config"),
        outbox_path,
        checkpoint_location or f"{folder}/checkpoint",
        _as_of(spark, root, as_of),
    )
    q.awaitTermination()
    return S.exception_stream_results(spark, outbox_path)


def open_status_stream(spark, root, received_path=None, checkpoint_location=None):
    """Stream the receipts until caught up, then return the files still missing."""
    folder = new_run_folder(spark, "open-status-stream")
    received_path = received_path or f"{folder}/received"
    t = _tables(spark, root)
    q = S.start_open_status_stream(
        spark, stream_path(root, "batch_txn_dtl"), t, received_path, checkpoint_location or f"{folder}/checkpoint"
    )
    q.awaitTermination()
    return S.open_status_results(spark, t, received_path)


def sync_batch_table(spark, root, table_path=None, checkpoint_location=None):
    """Stream the batch changes until caught up, then return the current batch table.

    Batch keys are serial, so a table part is a range of keys and new changes touch few."""
    folder = new_run_folder(spark, "batch-table")
    table_path = table_path or f"{folder}/batches"
    DT.start_merged_table(spark, stream_path(root, "batch_txn_log"), schemas.BATCH_TXN_LOG, lambda changes: changes, DL.key_range("batch_txn_sk"),
                          H.latest_changes, table_path, checkpoint_location or f"{folder}/checkpoint").awaitTermination()
    schema = ("batch_txn_sk long, batch_config_sk long, batch_txn_sts_sk int, batch_txn_data_extract_dt timestamp_ntz, "
              "batch_txn_wndw_bgn_dt timestamp_ntz, batch_txn_wndw_end_dt timestamp_ntz, batch_txn_max_wait_hours int, "
              "change_sk long, change_op string")
    return DT.read_derived_table(spark, table_path, schema).filter(~F.col("change_op").eqNullSafe("D")).drop("change_op")


def deadline_timer_stream(spark, root, table_path=None, checkpoint_location=None):
    """Stream the batch changes until caught up, then return every missed deadline."""
    folder = new_run_folder(spark, "deadlines")
    table_path = table_path or f"{folder}/batches"
    DL.start_deadline_stream(spark, stream_path(root, "batch_txn_log"), table_path, checkpoint_location or f"{folder}/checkpoint").awaitTermination()
    return DL.missed_deadlines(spark, table_path)


def exception_incidents_stream(spark, root, gap_hours=24, table_path=None, checkpoint_location=None):
    """Stream the exception messages until caught up, then return the incidents they form."""
    folder = new_run_folder(spark, "incidents")
    table_path = table_path or f"{folder}/incidents"
    part = F.pmod(F.xxhash64("batch_config_sk"), F.lit(64))
    DT.start_derived_table(spark, stream_path(root, "exception_events"), schemas.EXCEPTION_EVENTS, part,
                           lambda events: H.exception_incidents(events, gap_hours), table_path,
                           checkpoint_location or f"{folder}/checkpoint").awaitTermination()
    schema = ("batch_config_sk long, first_event_ts timestamp_ntz, last_event_ts timestamp_ntz, events long, "
              "exception_types array<string>")
    return DT.read_derived_table(spark, table_path, schema)


# Reference SQL of each job whose result SQL can state, in the DuckDB dialect with
# the tables as views under their own names; fill it with feedwatch.sqltext.fill_sql.
REFERENCE_SQL = {
    "open_batches": C.OPEN_BATCHES_SQL,
    "open_receipts": C.OPEN_RECEIPTS_SQL,
    "open_manifest": C.OPEN_MANIFEST_SQL,
    "reconcile_manifest": C.RECONCILE_MANIFEST_SQL,
    "file_received": C.FILE_RECEIVED_SQL,
    "attach_batch": C.ATTACH_BATCH_SQL,
    "attach_feed": C.ATTACH_FEED_SQL,
    "open_batch_status": C.OPEN_BATCH_STATUS_SQL,
    "open_batch_status_per_batch": C.OPEN_BATCH_STATUS_PER_BATCH_SQL,
    "open_batch_alerts_past_window": C.OPEN_PAST_WINDOW_SQL,
    "missing_files": C.MISSING_FILES_SQL,
    "missing_summary": C.MISSING_SUMMARY_SQL,
    "feed_header": C.FEED_HEADER_SQL,
    "group_by_feed": C.GROUP_BY_FEED_SQL,
    "sla_deadline": L.SLA_DEADLINE_SQL,
    "overdue_batches": L.OVERDUE_BATCHES_SQL,
    "rank_batches": L.RANK_BATCHES_SQL,
    "latest_batch": L.LATEST_BATCH_SQL,
    "monitored_feeds": L.MONITORED_FEEDS_SQL,
    "latest_monitored": L.LATEST_MONITORED_SQL,
    "delayed_batches": L.DELAYED_BATCHES_SQL,
    "format_timestamp": AL.FORMAT_TIMESTAMP_SQL,
    "event_time": AL.EVENT_TIME_SQL,
    "format_name_list": AL.FORMAT_NAME_LIST_SQL,
    "open_message": AL.OPEN_MESSAGE_SQL,
    "delay_message": AL.DELAY_MESSAGE_SQL,
    "union_alerts": AL.UNION_ALERTS_SQL,
    "load_monitor_tables": TABLE_ROW_COUNTS_SQL,
    "validate_json": RECEIPT_PAYLOAD_VALID_SQL,
    "duplicate_receipts": A.DUPLICATE_RECEIPTS_SQL,
    "unexpected_receipts": A.UNEXPECTED_RECEIPTS_SQL,
    "file_count_mismatch": A.FILE_COUNT_MISMATCH_SQL,
    "feeds_without_manifest": A.FEEDS_WITHOUT_MANIFEST_SQL,
    "orphan_batches": A.ORPHAN_BATCHES_SQL,
    "never_loaded_feeds": A.NEVER_LOADED_FEEDS_SQL,
    "unknown_codes": A.UNKNOWN_CODES_SQL,
    "duplicate_manifest_entries": A.DUPLICATE_MANIFEST_ENTRIES_SQL,
    "stale_open_batches": A.STALE_OPEN_BATCHES_SQL,
    "batch_status_counts": A.BATCH_STATUS_COUNTS_SQL,
    "late_receipts": A.LATE_RECEIPTS_SQL,
    "delay_alert_recipients": A.DELAY_ALERT_RECIPIENTS_SQL,
    "feed_status_report": A.FEED_STATUS_REPORT_SQL,
    "open_batch_age": A.OPEN_BATCH_AGE_SQL,
    "receipt_lateness_by_week": A.RECEIPT_LATENESS_BY_WEEK_SQL,
    "alert_counts_by_tick": TK.ALERT_COUNTS_BY_TICK_SQL,
    "delay_alert_changes": TK.DELAY_ALERT_CHANGES_SQL,
    "batch_window_gaps": H.BATCH_WINDOW_GAPS_SQL,
    "delay_incident_report": H.DELAY_INCIDENT_REPORT_SQL,
    "grace_period_impact": H.GRACE_PERIOD_IMPACT_SQL,
    "sla_attainment": H.SLA_ATTAINMENT_SQL,
    "deadline_timer_stream": H.MISSED_DEADLINES_SQL,
    "completion_curve": H.COMPLETION_CURVE_SQL,
    "silent_feeds": R.SILENT_FEEDS_SQL,
    "arrival_delay_shift": R.ARRIVAL_DELAY_SHIFT_SQL,
    "feeds_late_together": R.FEEDS_LATE_TOGETHER_SQL,
    "delay_history": M.DELAY_HISTORY_SQL,
    "notify_changes_stream": M.ALERT_CHANGES_SQL,
    "sync_batch_table": H.CURRENT_BATCHES_SQL,
    "exception_incidents_stream": H.EXCEPTION_INCIDENTS_SQL,
}
