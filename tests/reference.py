"""Helpers to compare a Spark job with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from jobscope.plans import index, ingest, search

TABLES = ("postings", "job_queries", "documents", "benchmark", "crawl_runs", "listing_pages",
          "detail_pages", "keywords", "user_dictionary", "pages")


# Query name -> reference SQL, over every plan module.
REFERENCE_SQL = {**ingest.REFERENCE_SQL, **index.REFERENCE_SQL,
                 **search.REFERENCE_SQL}


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)
