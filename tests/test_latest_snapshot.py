"""Search against stored snapshots: only the newest published one counts, with its own weights."""

from __future__ import annotations

from datetime import datetime

from jobscope.plans.search import search_latest_snapshot


def test_newest_published_snapshot_answers(spark, tmp_path):
    # Made-up snapshots of one corpus: 1 is older, 2 the newest published, 3 broke off.
    day = lambda n: datetime(2026, 1, n)
    tables = {
        "index_snapshots": ([(1, "007", day(1), day(2)), (2, "007", day(1), day(3)), (3, "007", day(4), None)],
                            "snapshot_id bigint, dataset string, started_at timestamp, published_at timestamp"),
        "snapshot_postings": ([(s, p, f"{p}", "c", "j", f, 900, "u") for s in (1, 2, 3) for p, f in ((10, 500), (20, 300), (30, None))],
                              "snapshot_id bigint, pos bigint, id string, company_name string, job_name string, salary_from int, "
                              "salary_to int, url string"),
        "snapshot_vocabulary": ([(s, "qualification", t, 1, i) for s in (1, 2, 3) for t, i in (("sql", 3.0), ("java", 4.0))],
                                "snapshot_id bigint, field string, term string, df bigint, idf double"),
        "snapshot_weights": ([(1, "qualification", "sql", 30, 1.0), (2, "qualification", "sql", 10, 0.6), (2, "qualification", "java", 10, 0.8),
                              (2, "qualification", "sql", 20, 1.0), (3, "qualification", "sql", 30, 1.0)],
                             "snapshot_id bigint, field string, term string, pos bigint, weight double"),
        "job_queries": ([(1, "007", None, "sql java", None, 0, day(5)), (2, "007", None, "unknown", None, 0, day(5)),
                         (3, "7", None, "sql", None, 0, day(5)), (4, "007", None, "sql", None, 400, day(5))],
                        "query_id bigint, dataset string, job_description string, qualification string, company_info string, "
                        "min_salary int, submitted_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = sorted((r.query_id, r["rank"], r.snapshot_id, r.pos, round(r.score, 9)) for r in search_latest_snapshot(spark, str(tmp_path)).collect())
    # Query 1 weighs sql 3/5 and java 4/5; the posting without salary never passes the floor.
    assert got == [(1, 1, 2, 10, 1.0), (1, 2, 2, 20, 0.6), (4, 2, 2, 10, 0.6)]
