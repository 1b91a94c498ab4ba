"""Each job against its reference SQL run by DuckDB over the same Parquet tables."""

import pytest

from compare import bag, diff, duck_rows
from conftest import data_dir
from feedwatch.plans import jobs
from feedwatch.sqltext import fill_sql

AS_OF = "2026-07-01 00:00:00"
TABLES = ("batch_config", "batch_config_dtl", "batch_txn", "batch_txn_dtl", "look_up_typ_val", "monitor_ticks",
          "exception_events", "batch_txn_log")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    spark.conf.set("feedwatch.asOf", AS_OF)
    try:
        df = getattr(jobs, name)(spark, root)
        got = df.collect()
    finally:
        spark.conf.unset("feedwatch.asOf")
    cols, want = duck_rows(root, fill_sql(jobs.REFERENCE_SQL[name], as_of=AS_OF), TABLES)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    a, b = bag(got), bag(want)
    assert a == b, diff(a, b)
