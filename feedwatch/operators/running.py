"""Running totals over a global time order, computed without one task holding it all.

A total "over everything earlier" is a window over the whole table in time order,
which Spark would run in a single task. Here the time line is cut into calendar
days: each day's rows are summed in time order inside the day, in parallel, and
each day adds the totals of all earlier days. Only one row per day with any event
is ordered globally, so that step is bounded by the time range the data spans,
not by how many rows it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIME = "t"


def sum_before(points: DataFrame, probes: DataFrame, weights: Sequence[str], inclusive: bool = False) -> DataFrame:
    """``probes`` with, for each column in ``weights``, the sum of that column over the
    ``points`` whose time ``t`` is strictly before the probe's ``t`` (at or before it
    with ``inclusive``); 0 when no point is. Probes with a NULL time get NULL sums,
    and points with a NULL time count for no probe.

    Points are first summed per distinct time (map-side), so many points at one
    time become one row, and each distinct probe time is evaluated once.
    """
    point_kind, probe_kind = (0, 1) if inclusive else (1, 0)
    summed = (
        points.filter(F.col(TIME).isNotNull())
        .groupBy(TIME)
        .agg(*[F.sum(w).cast("bigint").alias(w) for w in weights])
        .withColumn("_kind", F.lit(point_kind))
    )
    times = (
        probes.select(TIME)
        .filter(F.col(TIME).isNotNull())
        .distinct()
        .select(TIME, F.lit(probe_kind).alias("_kind"), *[F.lit(0).cast("bigint").alias(w) for w in weights])
    )
    events = summed.unionByName(times).withColumn("_day", F.unix_date(F.to_date(F.col(TIME))))

    days = events.groupBy("_day").agg(*[F.sum(w).alias(w) for w in weights])
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        "_day", *[F.coalesce(F.sum(w).over(earlier_days), F.lit(0)).alias(f"_before_{w}") for w in weights]
    )

    within_day = Window.partitionBy("_day").orderBy(TIME, "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_probes = (
        events.select(TIME, "_kind", "_day", *[F.sum(w).over(within_day).alias(w) for w in weights])
        .filter(F.col("_kind") == probe_kind)
        .join(offsets, "_day")
        .select(TIME, *[(F.col(w) + F.col(f"_before_{w}")).cast("bigint").alias(w) for w in weights])
    )
    return probes.join(at_probes, TIME, "left")


def extremes_before(rows: DataFrame, group: str, order, block, columns: dict[str, str], smallest: bool = False) -> DataFrame:
    """``rows`` with new ``columns`` (name: source column): the largest value, or with
    ``smallest`` the smallest, that the source has in rows of the same ``group`` with a
    smaller ``order``; NULL where there is none.

    ``order`` is distinct within a group, and ``block`` a value that never falls as
    ``order`` grows. A group's blocks are summed up first, so no task orders more than a
    block, or one row for each block.
    """
    extreme, combine = (F.min, F.least) if smallest else (F.max, F.greatest)
    before = (Window.unboundedPreceding, -1)
    # Group and block as one value: NULLs match, and ordering and join share one shuffle.
    place = F.struct(F.col(group).alias("group"), block.alias("block"))
    cut = rows.withColumns({"_order": F.col(order) if isinstance(order, str) else order, "_place": place})
    blocks = cut.groupBy(F.col("_place").alias("_of")).agg(*[extreme(source).alias(f"_all_{name}") for name, source in columns.items()])
    over_blocks = Window.partitionBy("_of.group").orderBy("_of.block").rowsBetween(*before)
    blocks = blocks.select("_of", *[extreme(f"_all_{name}").over(over_blocks).alias(f"_far_{name}") for name in columns])
    in_block = Window.partitionBy("_place").orderBy("_order").rowsBetween(*before)
    near = cut.withColumns({f"_near_{name}": extreme(source).over(in_block) for name, source in columns.items()})
    joined = near.join(blocks, F.col("_place") == F.col("_of"))
    return joined.select(*rows.columns, *[combine(f"_near_{name}", f"_far_{name}").alias(name) for name in columns])


def medians(rows: DataFrame, group: Sequence[str], value: str, block: int) -> DataFrame:
    """``group`` and the exact ``median`` of the whole numbers in ``value`` (the mean of the
    middle two if their number is even). NULL values don't count.

    Equal values are counted first, then blocks of ``block`` neighbouring values. Only the
    blocks that hold the middle are looked into, so no task orders a whole group.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(
        F.struct(*group).alias("_of"), F.floor(F.col(value) / block).alias("_block"), F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy("_of")
    blocks = counts.groupBy("_of", "_block").agg(F.sum("_n").alias("_rows")).withColumns(
        {"_end": F.sum("_rows").over(whole.orderBy("_block")), "_all": F.sum("_rows").over(whole)})
    # The ranks of the middle two values; the same rank twice if the number is odd.
    blocks = blocks.withColumns({"_low": F.expr("(_all + 1) div 2"), "_high": F.expr("_all div 2 + 1")})
    middle = blocks.filter("_end >= _low AND _end - _rows < _high").select("_of", "_block", "_low", "_high", (F.col("_end") - F.col("_rows")).alias("_before"))
    in_block = Window.partitionBy("_of", "_block").orderBy("_value")
    placed = counts.join(middle, ["_of", "_block"]).withColumn("_end", F.col("_before") + F.sum("_n").over(in_block))
    at = lambda rank: F.max(F.when((F.col("_end") >= F.col(rank)) & (F.col("_end") - F.col("_n") < F.col(rank)), F.col("_value")))
    return placed.groupBy("_of").agg(((at("_low") + at("_high")) / 2).alias("median")).select("_of.*", "median")
