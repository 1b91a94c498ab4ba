"""Reading the control tables with their declared schemas, and staging a run's snapshot.

Tables are Parquet folders named after the table under one root path. Each read is
checked against the declaration in :mod:`feedwatch.schemas` before any row is read,
so a file with other columns or types fails the job rather than being coerced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch import schemas
from feedwatch.operators.lateness import latest_keys
from feedwatch.session import new_run_folder


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declaration."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A path a streaming file source can watch for the table, whether it is stored
    as one file or as a folder of files: a glob matching the table's name."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` has exactly the declared columns
    and types; nullability is not compared."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for col, dtype in want.items():
        if col not in have:
            problems.append(f"missing column {col} {dtype.simpleString()}")
        elif have[col] != dtype:
            problems.append(
                f"column {col} is {have[col].simpleString()}, declared {dtype.simpleString()}"
            )
    problems += [f"undeclared column {col}" for col in have if col not in want]
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Read one table under ``root`` and check it against its declared schema.

    Only the Parquet footers are read here; the scan itself stays lazy, so later
    filters and projections still reach it.
    """
    declared = declared or schemas.TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


@dataclass(frozen=True)
class MonitorTables:
    """The four control tables of one monitor run."""

    batch_config: DataFrame
    batch_config_dtl: DataFrame
    batch_txn: DataFrame
    batch_txn_dtl: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def load_tables(spark: SparkSession, root: str) -> MonitorTables:
    """Read the four control tables under ``root`` with declared schemas. The four
    footer reads and checks run side by side."""
    with ThreadPoolExecutor(max_workers=len(schemas.CONTROL_TABLES)) as pool:
        return MonitorTables(*pool.map(lambda name: read_table(spark, root, name), schemas.CONTROL_TABLES))


class TableFolder:
    """The tables under one folder, each read and checked on first use, so a job
    touches only the tables it needs. Offers the attributes of
    :class:`MonitorTables`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]

    @property
    def batch_config(self) -> DataFrame:
        return self.table("batch_config")

    @property
    def batch_config_dtl(self) -> DataFrame:
        return self.table("batch_config_dtl")

    @property
    def batch_txn(self) -> DataFrame:
        return self.table("batch_txn")

    @property
    def batch_txn_dtl(self) -> DataFrame:
        return self.table("batch_txn_dtl")

    def items(self):
        return [(name, self.table(name)) for name in schemas.CONTROL_TABLES]


def stage_snapshot(
    spark: SparkSession,
    tables: MonitorTables,
    prune: bool = True,
    open_receipts_only: bool = False,
    open_status: int = 100011,
    run_rows_only: bool = False,
    folder: str | None = None,
) -> MonitorTables:
    """Write the tables once to ``folder``, by default a fresh one under ``spark.checkpoint.dir``, and read
    them back, so every check of a run sees the same rows even when the source keeps
    changing (a live database read through JDBC, a folder that receives files).

    With ``prune`` only the columns the checks use are written, which leaves out the
    receipts' JSON payload, by far their widest column. With ``open_receipts_only``
    only receipts of batches that are open in the staged batch table are written:
    the delay check reads no receipts and the open check only those, so a run
    copies a small slice of the largest table instead of all of it. The staged copy
    also cuts the lineage to the source.

    With ``run_rows_only`` (which implies ``open_receipts_only``) the batch table is
    cut to the rows a monitor run reads: open rows, every row carrying an open batch
    key, and each feed's latest-key rows, repeats kept, and the open receipts are
    written alongside. This reads the batch source several times; a Parquet folder
    gives the same files to every read (its listing is taken once), a live database
    may not, so keep the full copy there.
    """
    folder = folder or new_run_folder(spark, "snapshots")

    def stage(name: str, df: DataFrame) -> DataFrame:
        if prune:
            df = df.select(*schemas.MONITOR_COLUMNS[name])
        path = f"{folder}/{name}"
        df.write.mode("error").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def open_receipts(batches: DataFrame) -> DataFrame:
        open_keys = batches.filter(F.col("batch_txn_sts_sk") == open_status).select("batch_txn_sk")
        return tables.batch_txn_dtl.join(open_keys, "batch_txn_sk", "left_semi")

    sources = dict(tables.items())
    if run_rows_only:
        # A file source gives every read the same files, so the open receipts can be
        # cut by the source's open batches and written alongside the other tables.
        sources["batch_txn"] = run_batch_rows(tables.batch_txn, open_status)
        sources["batch_txn_dtl"] = open_receipts(tables.batch_txn)
    first = [(n, df) for n, df in sources.items() if run_rows_only or not (open_receipts_only and n == "batch_txn_dtl")]
    # The writes are independent jobs; submitting them together lets the scheduler
    # run their tasks side by side.
    with ThreadPoolExecutor(max_workers=len(first)) as pool:
        staged = dict(zip([n for n, _ in first], pool.map(lambda item: stage(*item), first)))
    if open_receipts_only and not run_rows_only:
        staged["batch_txn_dtl"] = stage("batch_txn_dtl", open_receipts(staged["batch_txn"]))
    return MonitorTables(**staged)


def with_run_batches(spark: SparkSession, tables: MonitorTables, open_status: int = 100011) -> MonitorTables:
    """The tables with the batches cut to the rows that both checks read, written once to
    the shared checkpoint folder. The checks look at open batches and latest batches in
    several places; so they read a small copy there, not the whole table each time."""
    path = f"{new_run_folder(spark, 'run-batches')}/batches"
    batches = run_batch_rows(tables.batch_txn, open_status)
    batches.write.parquet(path)
    return MonitorTables(tables.batch_config, tables.batch_config_dtl, spark.read.schema(batches.schema).parquet(path), tables.batch_txn_dtl)


def run_batch_rows(batches: DataFrame, open_status: int = 100011) -> DataFrame:
    """The batch rows both checks read: rows with the open status, every row whose key
    is the key of an open row (the open check takes extract times from them), and
    each feed's rows with its latest key, NULL-safe (the delay check). Repeated rows
    are kept as they are.

    Both lookups have one row per key (distinct open keys, one latest key per feed),
    so the left joins never multiply a batch row, and the batch side, which adaptive
    execution may split when one feed is skewed, is the preserved side.
    """
    feed, key = "batch_config_sk", "batch_txn_sk"
    open_keys = (
        batches.filter((F.col("batch_txn_sts_sk") == open_status) & F.col(key).isNotNull())
        .select(key)
        .distinct()
        .withColumn("_open_key", F.lit(True))
    )
    latest = latest_keys(batches).select(F.col(feed).alias("_latest_feed"), F.col("latest_key").alias("_latest_key"))
    b = batches.join(open_keys, key, "left").join(
        latest, (F.col(feed) == F.col("_latest_feed")) & F.col(key).eqNullSafe(F.col("_latest_key")), "left"
    )
    keep = (F.col("batch_txn_sts_sk") == open_status) | F.col("_open_key").isNotNull() | F.col("_latest_feed").isNotNull()
    return b.filter(keep).select(*batches.columns)


def table_row_counts(tables: MonitorTables) -> DataFrame:
    """One row per table with the number of rows read, repeats and NULL keys included.

    The counts of all tables are computed in one job as a union of global
    aggregates, each a partial count per partition.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out



# Reference SQL for the row counts of the control tables, in the DuckDB dialect.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in schemas.CONTROL_TABLES
)
