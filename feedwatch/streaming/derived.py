"""Tables kept up to date from a stream of rows that may arrive late, repeated or in any
order.

:func:`start_merged_table` suits tables whose rows can be merged with new ones, such as the
latest state of each key: a micro-batch reads and writes only the parts of the table that
its rows belong to, and no earlier input.

:func:`start_derived_table` suits the rest. Every micro-batch is stored as it came, and the
parts of the table that its rows belong to are computed anew from all their stored rows.

Either way late rows change what they touch and replayed ones change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedwatch.session import path_exists, remove_folder

PART = "part"


def start_derived_table(spark: SparkSession, source_path: str, schema: T.StructType, part: Column,
                        derive: Callable[[DataFrame], DataFrame], table_path: str, checkpoint_location: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the table ``derive(rows)`` of the rows that arrive at ``source_path``.

    ``part`` gives a row's part (a long): rows that ``derive`` reads together must share it, and a part
    that has rows must keep at least one in the result. The rows are kept in
    ``<table_path>-rows``. Read the table with :func:`read_derived_table`.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stored = f"{table_path.rstrip('/')}-rows"
    stored_schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField(PART, T.LongType())])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{stored}/batch={batch_id}"
        batch.withColumn(PART, part.cast("long")).write.mode("overwrite").partitionBy(PART).parquet(path)
        touched = spark.read.schema(stored_schema).parquet(path).select(PART).distinct()
        for parts in _groups([r[0] for r in touched.collect()]):
            rows = spark.read.schema(stored_schema).parquet(stored).filter(F.col(PART).isin(parts)).select(*schema.names)
            derive(rows).withColumn(PART, part.cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(table_path)

    writer = reader.parquet(source_path).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_merged_table(spark: SparkSession, source_path: str, schema: T.StructType, prepare: Callable[[DataFrame], DataFrame],
                       part: Column, merge: Callable[[DataFrame], DataFrame], table_path: str, checkpoint_location: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       on_merge: Callable[[DataFrame, DataFrame, int], None] | None = None) -> StreamingQuery:
    """Keep the table ``merge(prepare(rows))`` of all rows that arrive at ``source_path``.

    ``merge`` gives rows with the columns it got, and merging its result again, with rows it
    has seen or with new ones, must give the same as merging all at once. ``part`` gives
    the part (a long) of a merged row, which never changes for rows that are merged. Read
    the table with :func:`read_derived_table`. ``on_merge(before, after, batch_id)`` is
    called with the touched parts' rows before they are replaced; after a stop it may be called
    again with the same ones.

    The merged parts are written beside the table first. If a stop interrupts their
    replacement, the next start finds them complete and replaces the parts again.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        staged, own = f"{table_path.rstrip('/')}-staged/batch={batch_id}", False
        new = merge(prepare(batch)).withColumn(PART, part.cast("long"))
        if not path_exists(spark, f"{staged}/_SUCCESS"):
            own = True
            new = new.persist()
            touched = [r[0] for r in new.select(PART).distinct().collect()]
            before = new.limit(0)
            if path_exists(spark, table_path):
                before = spark.read.schema(new.schema).parquet(table_path).filter(F.col(PART).isin(touched))
            after = merge(before.unionByName(new).drop(PART)).persist()
            if on_merge is not None:
                on_merge(before.drop(PART), after, batch_id)
            after.withColumn(PART, part.cast("long")).write.mode("overwrite").partitionBy(PART).parquet(staged)
            after.unpersist()
            new.unpersist()
        merged = spark.read.schema(new.schema).parquet(staged)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(table_path)
        if own:
            remove_folder(spark, staged)

    writer = reader.parquet(source_path).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _groups(parts: list[int], size: int = 1000) -> list[list[int]]:
    """The parts in groups that one plan can list."""
    return [sorted(parts)[i : i + size] for i in range(0, len(parts), size)]


def read_derived_table(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The table as it stands; empty before any row has arrived."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path).drop(PART)
