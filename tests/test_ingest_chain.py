"""Crawl application on letter-sized masters and batches, worked out by hand."""

from __future__ import annotations

import pytest

from jobscope.operators import ingest as ig
from jobscope.schema import POSTINGS


def _master(spark, ids):
    rows = [("ds", i + 1, x, "c", "j", None, "", None, None, None, None, None, f"u/{x}/{i}")
            for i, x in enumerate(ids)]
    return spark.createDataFrame(rows, POSTINGS)


def _crawl(spark, crawls):
    """crawls: list of (crawl_id, ids); postings in listing order."""
    rows = []
    for cid, ids in crawls:
        for i, x in enumerate(ids):
            rows.append((cid, "ds", i + 1, i + 1, x, "c", "j", None, "", None, None, None, None, None,
                         f"new/{cid}/{x}/{i}"))
    schema = ("crawl_id long, dataset string, seq long, idx long, id string, company_name string, "
              "job_name string, company_info string, job_description string, qualification string, "
              "skills string, job_location string, salary_from int, salary_to int, url string")
    return spark.createDataFrame(rows, schema)


def _order(spark, modes):
    rows = [(cid, "ds", mode == "online", step + 1) for step, (cid, mode) in enumerate(modes)]
    return spark.createDataFrame(rows, "crawl_id long, dataset string, online boolean, step long")


def _apply(spark, master, batch, mode, **kw):
    res = ig.apply_crawls(_master(spark, master), _crawl(spark, [(1, batch)]), _order(spark, [(1, mode)]), **kw)
    return [r.id for r in res.master.orderBy("row_no").collect()]


@pytest.mark.parametrize("master,batch,mode,kw,expected", [
    ([], ["a", "b"], "online", {}, ["a", "b"]),
    (["c", "d"], ["a", "b", "c", "e"], "online", {}, ["a", "b", "c", "d"]),
    (["c", "d"], ["a", "b", "c", "e"], "offline", {}, ["c", "d", "a", "b"]),
    (["c", "d"], ["c", "a"], "online", {}, ["c", "d"]),
    (["c", "d"], ["a", "d", "b"], "online", {"lookback": 1}, ["a", "d", "b", "c", "d"]),
    (["c", "d"], ["a", "a"], "online", {}, ["a", "a", "c", "d"]),
    (["c", "d"], ["a", "b"], "online", {"max_rows": 3}, ["a", "b", "c"]),
    (["c", "d"], ["a", "b"], "offline", {"max_rows": 3}, ["c", "d", "a"]),
])
def test_single_crawl(spark, master, batch, mode, kw, expected):
    assert _apply(spark, master, batch, mode, **kw) == expected


def test_chain_cuts_against_current_master(spark):
    # the second crawl must stop at "x", which only the first crawl brought in
    res = ig.apply_crawls(_master(spark, ["m1", "m2"]),
                          _crawl(spark, [(1, ["x", "y"]), (2, ["z", "x", "w"])]),
                          _order(spark, [(1, "online"), (2, "online")]), max_rows=4)
    assert [r.id for r in res.master.orderBy("row_no").collect()] == ["z", "x", "y", "m1"]
    kept = {r.crawl_id: r.n_kept for r in res.kept.collect()}
    assert kept == {1: 2, 2: 1}
    dropped = [(r.crawl_id, r.merged_row_no, r.id, r.is_new) for r in res.dropped.orderBy("merged_row_no").collect()]
    assert dropped == [(2, 5, "m2", False)]


def test_uncrawled_dataset_kept_whole(spark):
    res = ig.apply_crawls(_master(spark, ["a", "b", "c"]), _crawl(spark, []).limit(0),
                          _order(spark, []).limit(0) if False else _order(spark, [(9, "online")]).limit(0),
                          max_rows=2)
    assert [r.id for r in res.master.orderBy("row_no").collect()] == ["a", "b", "c"]
