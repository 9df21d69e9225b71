"""Crawl application against a plain-Python replay of the legacy merge loop.

Many small datasets with random masters and crawls (ids drawn from a small
alphabet so that seen-id cuts happen often) are applied in one Spark job and
compared row by row with the list-based replay.
"""

from __future__ import annotations

import random

from jobscope.operators import ingest as ig
from jobscope.schema import POSTINGS

LOOKBACK = 4
MAX_ROWS = 18


def replay(master, crawls, lookback, max_rows):
    """master: [(id, url)], crawls: [(online, [(id, url)])] -> final [(id, url)]."""
    rows = list(master)
    dropped = []
    for online, batch in crawls:
        head = {i for i, _ in rows[:lookback] if i is not None}
        kept = []
        for row in batch:
            if row[0] in head:
                break
            kept.append(row)
        rows = kept + rows if online else rows + kept
        if max_rows is not None:
            dropped.extend(rows[max_rows:])
            rows = rows[:max_rows]
    return rows, dropped


def _cases(seed: int, n: int):
    rnd = random.Random(seed)
    alphabet = [f"id{k}" for k in range(10)]
    cases = {}
    crawl_id = 0
    for d in range(n):
        ds = f"ds{d}"
        master = [(rnd.choice(alphabet), f"m/{ds}/{i}") for i in range(rnd.randint(0, 25))]
        crawls = []
        for _ in range(rnd.randint(0, 4)):
            crawl_id += 1
            batch = [(rnd.choice(alphabet), f"c/{crawl_id}/{i}") for i in range(rnd.randint(0, 14))]
            crawls.append((crawl_id, rnd.random() < 0.7, batch))
        cases[ds] = (master, crawls)
    return cases


def test_apply_crawls_matches_replay(spark):
    cases = _cases(7, 24)
    master_rows, post_rows, order_rows = [], [], []
    for ds, (master, crawls) in cases.items():
        for i, (pid, url) in enumerate(master):
            master_rows.append((ds, 10 * i + 3, pid, "c", "j", None, "", None, None, None, None, None, url))
        for step, (cid, online, batch) in enumerate(crawls):
            order_rows.append((cid, ds, online, step + 1))
            for i, (pid, url) in enumerate(batch):
                post_rows.append((cid, ds, i + 1, i + 1, pid, "c", "j", None, "", None, None, None, None, None, url))
    schema = ("crawl_id long, dataset string, seq long, idx long, id string, company_name string, "
              "job_name string, company_info string, job_description string, qualification string, "
              "skills string, job_location string, salary_from int, salary_to int, url string")
    res = ig.apply_crawls(
        spark.createDataFrame(master_rows, POSTINGS),
        spark.createDataFrame(post_rows, schema),
        spark.createDataFrame(order_rows, "crawl_id long, dataset string, online boolean, step long"),
        lookback=LOOKBACK, max_rows=MAX_ROWS)
    got: dict[str, list] = {}
    for r in res.master.orderBy("dataset", "row_no").collect():
        got.setdefault(r.dataset, []).append((r.id, r.url))
    got_dropped: dict[str, list] = {}
    for r in res.dropped.orderBy("crawl_id", "merged_row_no").collect():
        got_dropped.setdefault(r.dataset, []).append((r.id, r.url))
    for ds, (master, crawls) in cases.items():
        if not crawls:
            expected, dropped = list(master), []
        else:
            expected, dropped = replay(master, [(o, b) for _, o, b in crawls], LOOKBACK, MAX_ROWS)
        assert got.get(ds, []) == expected, ds
        assert got_dropped.get(ds, []) == dropped, ds
