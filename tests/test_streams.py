"""Streaming jobs equal their batch versions when the input arrives in several files.

The stored tables are split into three files, written one after another, so a
stream that takes one file per trigger runs three micro-batches.  A later
fetch of a page must replace an earlier one even when it lands in a later
batch, and running a finished stream again must change nothing.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobscope.operators import extract as ex
from jobscope.session import new_work_dir
from jobscope.sources.tables import BATCH_BYTES, read_table
from jobscope.streaming import extract_stream as es


def _write_in_parts(df, path: str, order: str, parts: int = 3) -> None:
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def split_dir(spark, sf_mid, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    _write_in_parts(read_table(spark, sf_mid, "detail_pages"), os.path.join(out, "detail_pages.parquet"),
                    "fetched_at")
    _write_in_parts(read_table(spark, sf_mid, "job_queries"), os.path.join(out, "job_queries.parquet"),
                    "query_id")
    read_table(spark, sf_mid, "postings").coalesce(1).write.parquet(os.path.join(out, "postings.parquet"))
    return out


def _rows(df, digits: int = 9):
    return sorted((tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=repr)


def test_extract_stream_equals_batch(spark, split_dir):
    work = new_work_dir(spark, "test-extract-stream")
    fetches = es.run_extract_stream(spark, split_dir, work)
    assert spark.read.parquet(fetches).select("batch_id").distinct().count() == 3
    streamed, _ = es.current_postings(spark, fetches)
    batch, _ = ex.extract_postings(read_table(spark, split_dir, "detail_pages"))
    cols = batch.columns
    assert _rows(streamed.select(*cols)) == _rows(batch)

    # a finished stream started again finds nothing new
    es.run_extract_stream(spark, split_dir, work)
    again, _ = es.current_postings(spark, fetches)
    assert _rows(again.select(*cols)) == _rows(batch)


def test_waiting_files_are_extracted_together(spark, split_dir):
    fetches = es.run_extract_stream(spark, split_dir, new_work_dir(spark, "test-extract-backlog"), batch_bytes=BATCH_BYTES)
    assert spark.read.parquet(fetches).select("batch_id").distinct().count() == 1
    streamed, _ = es.current_postings(spark, fetches)
    batch, _ = ex.extract_postings(read_table(spark, split_dir, "detail_pages"))
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)
