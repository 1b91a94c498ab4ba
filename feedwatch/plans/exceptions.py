"""Exception messages from other services turned into control alerts.

An exception message is forwarded only when it targets the control system; the
target is compared exactly, so 'ctrl' or 'CTRL ' do not qualify. The envelope
takes its name and entity (the target object) from the message's feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.codes import CONTROL_TARGET
from feedwatch.functions.envelope import envelope, envelope_json, random_id
from feedwatch.functions.text import NONE_TEXT, event_time_text
from feedwatch.operators.joins import left_join
from feedwatch.session import as_of_literal

FILLED = (
    "uuid",
    "eventMinor",
    "entity",
    "exceptionType",
    "eventMessage",
    "exceptionName",
    "extractStartTimeStamp",
    "eventTimeStamp",
)


def with_feed(events: DataFrame, feeds: DataFrame) -> DataFrame:
    """Events with their feed's name and target object; NULL for a NULL or unknown
    feed key."""
    f = feeds.select("batch_config_sk", "batch_config_nm", "batch_config_trgt_obj_nm")
    return left_join(events, f, "batch_config_sk", spread_by="event_sk")


def exception_envelope(events: DataFrame, feeds: DataFrame, as_of, target: str = CONTROL_TARGET) -> DataFrame:
    """One envelope per event row, repeats included. For the control target the
    event's fields are filled in (NULL values stay NULL); for any other target every
    filled field keeps the text 'None'."""
    rows = with_feed(events, feeds)
    hit = F.col("target") == F.lit(target)
    filled = {
        "uuid": random_id(),
        "eventMinor": F.col("batch_config_nm"),
        "entity": F.col("batch_config_trgt_obj_nm"),
        "exceptionType": F.col("exception_type"),
        "eventMessage": F.col("event_message"),
        "exceptionName": F.col("event_message"),
        "extractStartTimeStamp": F.col("extracttimestamp"),
        "eventTimeStamp": event_time_text(as_of_literal(as_of)),
    }
    values = {
        name: F.when(F.coalesce(hit, F.lit(False)), value).otherwise(F.lit(NONE_TEXT))
        for name, value in filled.items()
    }
    return rows.select("event_sk", "batch_config_sk", envelope(**values).alias("env"))


def exception_envelope_columns(events: DataFrame, feeds: DataFrame, as_of, target: str = CONTROL_TARGET) -> DataFrame:
    env = exception_envelope(events, feeds, as_of, target)
    return env.select("event_sk", *[F.col(f"env.{f}").alias(f) for f in FILLED])


def control_events(events: DataFrame, target: str = CONTROL_TARGET) -> DataFrame:
    """Distinct events aimed at the control system; repeated rows are copies."""
    return events.filter(F.col("target") == F.lit(target)).dropDuplicates(["event_sk"])


def exception_alerts(events: DataFrame, feeds: DataFrame, as_of, target: str = CONTROL_TARGET) -> DataFrame:
    """One control alert per distinct event aimed at the control system."""
    env = exception_envelope(control_events(events, target), feeds, as_of, target)
    return env.select("event_sk", "batch_config_sk", envelope_json(F.col("env")).alias("body"))
