"""Extract postings from detail pages as they are fetched.

Detail pages are read as a file stream.  Each micro-batch is parsed (a
narrow projection) and reduced to its latest fetch per ``(url, crawl_id)``,
then written under ``fetches/batch_id=<id>``; overwriting a batch's own
folder keeps a replayed batch from adding rows twice.  The current postings
are the latest fetch per key over all batches -- an upsert by
``(url, crawl_id)`` in which a later fetch replaces an earlier one, however
late it arrives -- split into postings and quarantine.  Each batch writes
only its own rows, so a micro-batch costs what its input costs, not what the
whole table costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import extract as ex
from jobscope.plans.extraction import POSTING_OUTPUT
from jobscope.session import new_work_dir
from jobscope.sources.tables import BATCH_BYTES, stream_table


def run_extract_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       batch_bytes: int | None = None) -> str:
    """Consume every stored detail page fetch; returns the folder of parsed fetches.

    A micro-batch takes one file, or files up to `batch_bytes` in all.  Re-running with the same `work_dir` resumes from its checkpoint.
    """
    work_dir = work_dir or new_work_dir(spark, "extract-stream")
    fetches = f"{work_dir}/fetches"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = ex.latest_parsed_fetches(batch)
        (latest.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(fetches))

    query = (stream_table(spark, tables_dir, "detail_pages", batch_bytes=batch_bytes)
             .writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return fetches


def current_postings(spark: SparkSession, fetches: str) -> tuple[DataFrame, DataFrame]:
    """Postings and quarantine of the latest fetch per ``(url, crawl_id)`` over all batches."""
    parsed = spark.read.parquet(fetches).drop("batch_id", "reasons")
    latest = ex.latest_by(parsed, ["url", "crawl_id"]).withColumn("reasons", ex.failure_reasons())
    return ex.split_postings(latest)


def extract_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored detail pages through extraction and return the current postings."""
    work_dir = new_work_dir(spark, "extract-stream")
    fetches = run_extract_stream(spark, tables_dir, work_dir, batch_bytes=BATCH_BYTES)
    postings, quarantine = current_postings(spark, fetches)
    quarantine.write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    return postings.select(*POSTING_OUTPUT)
