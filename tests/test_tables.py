"""How tables are read."""

from __future__ import annotations

from jobscope.sources.tables import spread_rows


def test_only_a_scan_with_too_few_tasks_is_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread_rows(spark.range(10, numPartitions=1)).rdd.getNumPartitions() == cores
    wide = spark.range(10, numPartitions=cores + 1)
    assert spread_rows(wide) is wide
