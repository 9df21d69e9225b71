"""Fixed schemas and names shared by every job.

Tables are always read with these schemas, never with inferred types, so a
job sees the same columns whether a table came from Parquet, CSV or a stream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The three posting fields that are tokenised, indexed and searched, in the
# order used wherever fields are listed (reasons, products, reports).
INDEXED_FIELDS = ("job_description", "qualification", "company_info")

# Columns of a posting as produced by extraction, in table order.
POSTING_COLUMNS = (
    "id", "company_name", "job_name", "company_info", "job_description",
    "qualification", "skills", "job_location", "salary_from", "salary_to", "url",
)

# The master table: one corpus per `dataset`, ordered by `pos`.
POSTINGS = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("company_info", T.StringType()),
    T.StructField("job_description", T.StringType()),
    T.StructField("qualification", T.StringType()),
    T.StructField("skills", T.StringType()),
    T.StructField("job_location", T.StringType()),
    T.StructField("salary_from", T.IntegerType()),
    T.StructField("salary_to", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

KEYWORDS = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("searchable", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

USER_DICTIONARY = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

CRAWL_RUNS = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("budget", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

DETAIL_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

JOB_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("job_description", T.StringType()),
    T.StructField("qualification", T.StringType()),
    T.StructField("company_info", T.StringType()),
    T.StructField("min_salary", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

BENCHMARK = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

INDEX_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("published_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "index_snapshots": INDEX_SNAPSHOTS,
    "postings": POSTINGS,
    "keywords": KEYWORDS,
    "user_dictionary": USER_DICTIONARY,
    "crawl_runs": CRAWL_RUNS,
    "listing_pages": LISTING_PAGES,
    "detail_pages": DETAIL_PAGES,
    "job_queries": JOB_QUERIES,
    "documents": DOCUMENTS,
    "benchmark": BENCHMARK,
    "pages": PAGES,
}
