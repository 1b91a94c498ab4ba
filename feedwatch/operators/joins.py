"""Joins on keys that may be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(rows: DataFrame, other: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``rows`` left-joined with ``other`` on ``key``. Rows with a NULL key match nothing;
    they are dealt over all partitions by ``spread_by`` instead of meeting in one."""
    spread = F.when(F.col(key).isNull(), F.xxhash64(spread_by)).otherwise(F.lit(0))
    return rows.withColumn("_spread", spread).join(other.withColumn("_spread", F.lit(0).cast("long")), [key, "_spread"], "left").drop("_spread")
