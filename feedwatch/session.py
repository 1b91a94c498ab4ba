"""Session helpers: run time, staging folder and recommended settings.

A run is evaluated at one ``as_of`` time, a wall-clock ``TIMESTAMP_NTZ`` literal, so
both checks and every alert of the run agree on "now".
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that suit the monitor's plans: adaptive execution re-plans joins by
# their measured size (broadcasting only sides under the threshold) and splits
# skewed join partitions, such as those of one very busy feed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set :data:`RECOMMENDED_CONF` on the session where the application's
    configuration (``spark-submit --conf``, the builder) leaves a key unset."""
    given = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not given.contains(key):
            spark.conf.set(key, value)
    return spark


AS_OF_CONF = "feedwatch.asOf"


def as_of_text(as_of: datetime | str) -> str:
    """The one text of a run time, ``YYYY-MM-DD HH:MM:SS[.f]`` without trailing zeros, as
    Spark prints timestamps: equal times give the same run and the same alert ids."""
    time = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of).strip())
    if time.tzinfo is not None:
        time = time.astimezone(timezone.utc).replace(tzinfo=None)
    text = time.isoformat(sep=" ")
    return text.rstrip("0") if "." in text else text


def as_of_literal(as_of) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for the run time, folded into the plan as a constant.
    A column (one run time per row) is passed through."""
    if isinstance(as_of, Column):
        return as_of
    return F.expr(f"TIMESTAMP_NTZ '{as_of_text(as_of)}'")


def as_of_text_column(as_of) -> Column:
    """The run time as text, for a literal run time or a column of them."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz").cast("string")
    return F.lit(as_of_text(as_of))


def now_utc() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def resolve_as_of(spark: SparkSession, ticks=None, as_of: datetime | str | None = None) -> str:
    """Pick the run time: an explicit value, else the ``feedwatch.asOf`` setting, else
    the latest scheduled tick of ``ticks`` (a DataFrame with ``tick_ts``), else now.

    Evaluating at the latest tick makes a rerun over the same tables reproduce the
    same alerts. Only one scalar reaches the driver.
    """
    if as_of is not None:
        return as_of_text(as_of)
    conf = spark.conf.get(AS_OF_CONF, None)
    if conf:
        return as_of_text(conf)
    if ticks is not None:
        latest = ticks.agg(F.max("tick_ts").alias("t")).first()["t"]
        if latest is not None:
            return as_of_text(latest)
    return as_of_text(now_utc())


# Per tick-table path: the fingerprint of its files and the latest tick they hold.
_LATEST_TICKS: dict[str, tuple[tuple, str | None]] = {}


def files_fingerprint(spark: SparkSession, path: str) -> tuple:
    """(file, size, modification time) of every file under ``path``: it changes
    whenever a file is added, replaced or removed."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        st = files.next()
        found.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(found))


def latest_tick(spark: SparkSession, path: str, read) -> str | None:
    """The latest tick time of the tick table at ``path`` (``read()`` gives its
    DataFrame), computed once per version of its files."""
    fingerprint = files_fingerprint(spark, path)
    cached = _LATEST_TICKS.get(path)
    if cached is None or cached[0] != fingerprint:
        latest = read().agg(F.max("tick_ts").alias("t")).first()["t"]
        cached = (fingerprint, as_of_text(latest) if latest is not None else None)
        _LATEST_TICKS[path] = cached
    return cached[1]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged data: the session's ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh folder of its own; on a cluster
    the setting must name shared storage, so its absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before staging data")
        root = tempfile.mkdtemp(prefix="feedwatch-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that neither its
    lineage nor an executor's loss makes later steps compute it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the checkpoint root for one run's staged data."""
    return f"{checkpoint_root(spark)}/feedwatch/{kind}/{uuid.uuid4().hex}"


@contextmanager
def temporary_run_folder(spark: SparkSession, kind: str) -> Iterator[str]:
    """A fresh folder as :func:`new_run_folder` names it, removed again at the end."""
    folder = new_run_folder(spark, kind)
    try:
        yield folder
    finally:
        remove_folder(spark, folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller itself has made in this run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
