"""Reading the control tables straight from the monitor database through JDBC.

The caller passes the connection options (URL, user, password, driver); secrets
are never looked up here. Large tables are read in parallel by splitting a numeric
key range across ``num_partitions`` connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwatch import schemas
from feedwatch.sources.tables import MonitorTables, check_schema

# Key column used to split each table's read across connections.
PARTITION_KEYS = {
    "batch_config": "batch_config_sk",
    "batch_config_dtl": "batch_config_sk",
    "batch_txn": "batch_txn_sk",
    "batch_txn_dtl": "batch_txn_dtl_sk",
}


def scan_table(
    spark: SparkSession,
    options: dict[str, str],
    name: str,
    schema_name: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read one control table, optionally split on its key between ``bounds``.

    Values outside the bounds are still read: they only set the split points.
    """
    table = f"{schema_name}.{name}" if schema_name else name
    reader = spark.read.format("jdbc").option("preferTimestampNTZ", "true").options(**options).option("dbtable", table)
    if bounds is not None and num_partitions > 1:
        reader = (
            reader.option("partitionColumn", PARTITION_KEYS[name])
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    declared = schemas.TABLES[name]
    names = {f.name.lower(): f.name for f in df.schema.fields}
    df = df.select(*[df[names.get(f.name.lower(), f.name)].alias(f.name) for f in declared.fields
                     if f.name.lower() in names])
    check_schema(name, df.schema, declared)
    return df


def scan_tables(
    spark: SparkSession,
    options: dict[str, str],
    schema_name: str | None = None,
    bounds: dict[str, tuple[int, int]] | None = None,
    num_partitions: int = 1,
) -> MonitorTables:
    """Read the four control tables of one database schema."""
    bounds = bounds or {}
    return MonitorTables(
        *[
            scan_table(spark, options, name, schema_name, bounds.get(name), num_partitions)
            for name in schemas.CONTROL_TABLES
        ]
    )


def scan_query(
    spark: SparkSession,
    options: dict[str, str],
    query: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Run a caller's SELECT (or WITH ... SELECT) in the database and return its rows
    under the result's column names; a query without rows gives an empty result.

    A partitioned read wraps the query as a derived table, since the JDBC source
    allows a split only on ``dbtable``.
    """
    reader = spark.read.format("jdbc").option("preferTimestampNTZ", "true").options(**options)
    text = query.strip().rstrip(";")
    if partition_column and bounds is not None and num_partitions > 1:
        reader = (
            reader.option("dbtable", f"({text}) feedwatch_query")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    else:
        reader = reader.option("query", text)
    return reader.load()
