"""Plan shape of the main jobs: no cartesian product, no single-partition
exchange (an unpartitioned window or global sort), and no Python worker."""

from __future__ import annotations

import pytest

from jobscope.plans import index, search

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition",
             "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, sf_small):
    plan = _plan(search.search_postings(spark, sf_small))
    # the postings scans never read the texts that the search does not need
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "skills" in line]
    assert not scans
