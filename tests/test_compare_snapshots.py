"""Changed ranks between two stored indexes against two searches of one index each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from jobscope.plans.search import compare_snapshots, search_latest_snapshot


def best_ranks(results):
    found = {}
    for r in results.select("query_id", "url", "rank", "snapshot_id").collect():
        found[r.query_id, r.url] = min((r["rank"], r.snapshot_id), found.get((r.query_id, r.url), (99, 0)))
    return found


def test_equals_two_searches(spark, sf_small, tmp_path):
    snapshots = spark.read.parquet(f"{sf_small}/index_snapshots.parquet")
    order = Window.partitionBy("dataset").orderBy(F.desc("published_at"), F.desc("snapshot_id"))
    older = snapshots.where("published_at is not null").withColumn("n", F.row_number().over(order)).where("n > 1").drop("n")
    for table in Path(sf_small).iterdir():
        if table.name != "index_snapshots.parquet":
            os.symlink(table, tmp_path / table.name)
    older.write.parquet(f"{tmp_path}/index_snapshots.parquet")
    new, old = best_ranks(search_latest_snapshot(spark, sf_small)), best_ranks(search_latest_snapshot(spark, str(tmp_path)))
    both = {r.dataset for r in older.collect()}
    corpus = {r.query_id: r.dataset for r in spark.read.parquet(f"{sf_small}/job_queries.parquet").collect()}
    none = (None, None)
    expected = {(*key, old.get(key, none)[0], new.get(key, none)[0]) for key in old.keys() | new.keys()
                if corpus[key[0]] in both and old.get(key, none)[0] != new.get(key, none)[0]}
    got = compare_snapshots(spark, sf_small).collect()
    assert {(r.query_id, r.url, r.old_rank, r.new_rank) for r in got} == expected and len(got) == len(expected) > 0
