"""The outbox: a Parquet table of alert messages, partitioned by run.

Writing a run replaces that run's folder, also when it has no rows any more, so reruns
and replayed stream batches never duplicate messages or leave old ones, and other runs'
rows stay as they are. The write is one job that commits atomically; a lost executor
only retries tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch.session import path_exists

RUN_PART = "run"


def run_key(value) -> str:
    """Partition value for a run: its time or id as text, safe in a folder name."""
    return str(value).replace(" ", "T").replace(":", "-")


def write_partition(df: DataFrame, path: str, part_col: str, part_value: str, fmt: str = "parquet") -> None:
    """Replace one partition of the table at ``path`` with ``df``, which may be empty."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{part_col}={part_value}")


def run_key_column(run_ts) -> "F.Column":
    """:func:`run_key` of a column of run times."""
    return F.translate(run_ts.cast("timestamp_ntz").cast("string"), " :", "T-")


def write_runs(alerts: DataFrame, path: str, runs: list, run_col: str = "run_ts") -> None:
    """Store the alerts of several ``runs`` at once, each under its run's partition,
    replacing earlier copies of those runs only. A run stored earlier is cleared first,
    since it may have no alerts now."""
    spark = alerts.sparkSession
    for run in runs:
        if path_exists(spark, f"{path.rstrip('/')}/{RUN_PART}={run_key(run)}"):
            write_partition(spark.createDataFrame([], alerts.schema), path, RUN_PART, run_key(run))
    (
        alerts.withColumn(RUN_PART, run_key_column(F.col(run_col)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN_PART)
        .parquet(path)
    )


def write_outbox(alerts: DataFrame, path: str, run) -> None:
    """Store a run's alerts in the outbox, replacing any earlier copy of that run."""
    write_partition(alerts, path, RUN_PART, run_key(run))


def read_outbox(spark: SparkSession, path: str, run=None, schema: T.StructType | None = None) -> DataFrame:
    """The stored outbox rows, of one run or of all. With the rows' ``schema`` an
    outbox that holds no rows yet reads as empty."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(RUN_PART, T.StringType())]))
    df = reader.parquet(path)
    if run is not None:
        df = df.filter(F.col(RUN_PART) == run_key(run))
    return df
