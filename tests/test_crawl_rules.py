"""Page budgets and late manifests on small crawls made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from jobscope.operators import ingest as ig
from jobscope.schema import CRAWL_RUNS, LISTING_PAGES

START = datetime(2024, 5, 1)


def _crawl(crawl_id, dataset="ds", budget=100, finished=0, arrived=0):
    return (crawl_id, dataset, "online", budget, START, START + timedelta(seconds=finished), START + timedelta(seconds=arrived))


def test_budget_keeps_whole_pages(spark):
    """A budget is tested after each page of 30 links, which counts as 31 from the second page on."""
    kept = {30: 1, 31: 2, 61: 2, 62: 3, 100: 4}
    links = "".join(f'<h2 class="mttl"><a href="/details/{n}/1/">A</a></h2>' for n in range(30))
    pages = [(budget, "ds", page, START, links) for budget in kept for page in range(1, 6)]
    runs = spark.createDataFrame([_crawl(budget, budget=budget) for budget in kept], CRAWL_RUNS)
    rows = ig.limit_pages(runs, spark.createDataFrame(pages, LISTING_PAGES)).collect()
    assert sorted(tuple(r) for r in rows) == [(b, p, 30 * (p - 1)) for b, n in kept.items() for p in range(1, n + 1)]


def test_late_manifests_count_the_crawls_that_overtook_them(spark):
    runs = spark.createDataFrame([
        _crawl(1, finished=10, arrived=500),   # overtaken by 2, 3 and 4
        _crawl(2, finished=20, arrived=30),
        _crawl(3, finished=40, arrived=90),
        _crawl(4, finished=35, arrived=95),    # overtaken by 3
        _crawl(5, finished=50, arrived=500),   # arrives together with 1, so overtakes nothing
        _crawl(6, "other", finished=5, arrived=900),
    ], CRAWL_RUNS)
    assert sorted(tuple(r) for r in ig.late_crawl_manifests(runs).collect()) == [(1, "ds", 3, 490), (4, "ds", 1, 60)]
