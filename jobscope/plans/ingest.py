"""Ingest jobs over a folder of stored tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the
ones that maintain the master table also write their outputs under the
session's checkpoint folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import extract as ex
from jobscope.operators import ingest as ig
from jobscope.plans.extraction import FETCH_REASONS_CTES, LINKS_CTES
from jobscope.session import materialize, new_work_dir
from jobscope.sources import store
from jobscope.sources.tables import empty_table, read_table

DEFAULT_KEYWORD = "システム開発"


@dataclass(frozen=True)
class CrawlInputs:
    crawl_runs: DataFrame
    listing_pages: DataFrame
    detail_pages: DataFrame
    master: DataFrame


def load_inputs(spark: SparkSession, tables_dir: str, with_master: bool = True) -> CrawlInputs:
    """The stored crawls and the master, which is empty if none is stored or `with_master` is false."""
    return CrawlInputs(
        crawl_runs=read_table(spark, tables_dir, "crawl_runs"),
        listing_pages=read_table(spark, tables_dir, "listing_pages"),
        detail_pages=read_table(spark, tables_dir, "detail_pages"),
        master=read_table(spark, tables_dir, "postings", missing="empty") if with_master else empty_table(spark, "postings"),
    )


def postings_of_crawls(inp: CrawlInputs) -> DataFrame:
    """Postings of every crawl in `inp`, in the order of its kept links."""
    links = ig.kept_links(inp.crawl_runs, inp.listing_pages)
    resolved = ig.resolve_links(links, inp.detail_pages)
    postings, _ = ex.extract_postings(inp.detail_pages)
    return ig.crawl_postings(resolved, postings, inp.crawl_runs)


# -- per-step views ---------------------------------------------------------

def limit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = load_inputs(spark, tables_dir)
    return ig.limit_pages(inp.crawl_runs, inp.listing_pages)


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = load_inputs(spark, tables_dir)
    links = ig.kept_links(inp.crawl_runs, inp.listing_pages)
    return ig.resolve_links(links, inp.detail_pages).select("crawl_id", "seq", "url", "fetched_at")


def missing_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = load_inputs(spark, tables_dir)
    links = ig.kept_links(inp.crawl_runs, inp.listing_pages)
    return ig.missing_detail_pages(links, inp.detail_pages)


def take_until_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = load_inputs(spark, tables_dir)
    kept = ig.take_until_seen(postings_of_crawls(inp), inp.master)
    return kept.select("crawl_id", "seq", "url", "id")


def merge_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = load_inputs(spark, tables_dir)
    kept = ig.take_until_seen(postings_of_crawls(inp), inp.master)
    return ig.merge_postings(kept, inp.crawl_runs, inp.master)


def cap_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    master = read_table(spark, tables_dir, "postings")
    return ig.cap_postings(master.select("dataset", "pos", "id"))


def duplicate_posting_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.duplicate_posting_ids(read_table(spark, tables_dir, "postings"))


def late_crawl_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.late_crawl_manifests(read_table(spark, tables_dir, "crawl_runs"))


def latest_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.latest_detail_pages(read_table(spark, tables_dir, "detail_pages"))


def select_dataset(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Master rows of one keyword's corpus; the keyword must match exactly."""
    master = read_table(spark, tables_dir, "postings")
    return master.where(F.col("dataset") == F.lit(keyword)).select("dataset", "pos", "id", "url")


def crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: pages kept, links, fetched pages, postings, quarantined, kept after the cut."""
    inp = load_inputs(spark, tables_dir)
    links_all = ex.extract_links(inp.listing_pages)
    pages = ig.limit_pages(inp.crawl_runs, inp.listing_pages, links_all)
    links = links_all.join(pages.select("crawl_id", "page_no"), ["crawl_id", "page_no"], "left_semi")
    resolved = ig.resolve_links(links, inp.detail_pages)
    postings, _ = ex.extract_postings(inp.detail_pages)
    cposts = ig.crawl_postings(resolved, postings, inp.crawl_runs)
    kept = ig.take_until_seen(cposts, inp.master)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("crawl_id").agg(F.count(F.lit(1)).alias(name))

    out = inp.crawl_runs.select("crawl_id", "dataset")
    for df, name in ((pages, "pages_kept"), (links, "links"), (resolved, "fetched"),
                     (cposts, "postings"), (kept, "kept")):
        out = out.join(count(df, name), "crawl_id", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select("crawl_id", "dataset", z("pages_kept").alias("pages_kept"), z("links").alias("links"),
                      z("fetched").alias("fetched"), z("postings").alias("postings"),
                      (z("fetched") - z("postings")).alias("quarantined"), z("kept").alias("kept"))


# -- whole ingest -------------------------------------------------------------

@dataclass(frozen=True)
class IngestOutputs:
    """Paths written by :func:`run_ingest`."""

    root: str
    master: str
    quarantine: str
    missing_links: str
    crawl_kept: str
    cap_dropped: str


def run_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, *,
               order_by: str = "finished_at", max_rows: int | None = ig.MAX_ROWS,
               lookback: int = ig.LOOKBACK, with_master: bool = True) -> IngestOutputs:
    """Apply every stored crawl to the master and write the results.

    Writes ``master`` (partitioned by dataset), ``quarantine`` (pages that
    gave no posting, with reasons), ``missing_links`` (kept links with no
    fetched page), ``crawl_kept`` (postings kept per crawl) and
    ``cap_dropped`` (rows the cap removed).  Links and crawl postings are written
    once and read back, so each page is parsed a single time.  Without a stored
    master, or `with_master`, every dataset starts empty.
    """
    out_dir = out_dir or new_work_dir(spark, "ingest")
    inp = load_inputs(spark, tables_dir, with_master)
    links = materialize(ex.extract_links(inp.listing_pages), "links")
    links = ig.kept_links(inp.crawl_runs, inp.listing_pages.select("crawl_id", "page_no"), links)
    resolved = ig.resolve_links(links, inp.detail_pages)
    parsed = ex.latest_parsed_fetches(inp.detail_pages)
    parsed_path = f"{out_dir}/parsed_fetches"
    parsed.write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    postings, quarantine = ex.split_postings(parsed)
    cposts_path = f"{out_dir}/crawl_postings"
    ig.crawl_postings(resolved, postings, inp.crawl_runs).write.mode("overwrite").parquet(cposts_path)
    cposts = spark.read.parquet(cposts_path)

    result = ig.apply_crawls(inp.master, cposts, ig.crawl_steps(inp.crawl_runs, order_by),
                             lookback=lookback, max_rows=max_rows)
    paths = IngestOutputs(
        root=out_dir, master=f"{out_dir}/master", quarantine=f"{out_dir}/quarantine",
        missing_links=f"{out_dir}/missing_links", crawl_kept=f"{out_dir}/crawl_kept",
        cap_dropped=f"{out_dir}/cap_dropped")
    store.partitioned_writer(result.master, "dataset").parquet(paths.master)
    quarantine.write.mode("overwrite").parquet(paths.quarantine)
    ig.missing_detail_pages(links, inp.detail_pages).write.mode("overwrite").parquet(paths.missing_links)
    result.kept.write.mode("overwrite").parquet(paths.crawl_kept)
    result.dropped.write.mode("overwrite").parquet(paths.cap_dropped)
    return paths


MASTER_COLUMNS = ("dataset", "row_no", "pos", "id", "company_name", "job_name", "company_info",
                  "job_description", "qualification", "skills", "job_location", "salary_from",
                  "salary_to", "url")


def read_master(spark: SparkSession, path: str) -> DataFrame:
    return store.read_partitioned(spark, path, "dataset").select(*MASTER_COLUMNS)


def ingest_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master after all crawls, applied in order of finish time, capped at 10,000 rows."""
    return read_master(spark, run_ingest(spark, tables_dir).master)


def ingest_without_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master of every crawled dataset from the stored crawls alone, for a first ingest."""
    return read_master(spark, run_ingest(spark, tables_dir, with_master=False).master)


def ingest_uncapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: rows of the uncapped master after all crawls, and the url of row 1."""
    master = read_master(spark, run_ingest(spark, tables_dir, max_rows=None).master)
    return (master.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min_by("url", "row_no").alias("first_url")))


def cap_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the 10,000-row cap removed while ingesting all crawls."""
    return spark.read.parquet(run_ingest(spark, tables_dir).cap_dropped)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), over the stored tables registered as views under
# their own names.  Each constant states independently what one job above
# returns, naively (every posting ranked for every query); the tests
# compare the jobs with it, and the jobs never run it.
# --------------------------------------------------------------------------

CAP_POSTINGS_SQL = """SELECT dataset, pos, id FROM (
  SELECT dataset, pos, id, row_number() OVER (PARTITION BY dataset ORDER BY pos) AS rn FROM postings)
WHERE rn <= 10000"""


DUPLICATE_POSTING_IDS_SQL = """SELECT dataset, id, count(*) AS n_rows, min(pos) AS first_pos, max(pos) AS last_pos
FROM postings WHERE id IS NOT NULL GROUP BY dataset, id HAVING count(*) >= 2"""


SELECT_DATASET_SQL = "SELECT dataset, pos, id, url FROM postings WHERE dataset = 'システム開発'"


LATE_CRAWL_MANIFESTS_SQL = """SELECT c.crawl_id, c.dataset, count(*) AS n_overtaken,
       CAST(floor((epoch_us(any_value(c.arrived_at)) - epoch_us(any_value(c.finished_at))) / 1e6) AS BIGINT)
         AS lag_seconds
FROM crawl_runs c JOIN crawl_runs d
  ON d.dataset = c.dataset AND d.finished_at > c.finished_at AND d.arrived_at < c.arrived_at
GROUP BY c.crawl_id, c.dataset"""


LATEST_DETAIL_PAGES_SQL = """SELECT url, crawl_id, fetched_at, status FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, crawl_id DESC, status DESC) AS rn
  FROM detail_pages)
WHERE rn = 1"""


KEPT_PAGES_CTES = f"""{LINKS_CTES},
pages AS (SELECT DISTINCT crawl_id, page_no FROM listing_pages),
per_page AS (
  SELECT p.crawl_id, p.page_no, count(l.url) AS n
  FROM pages p LEFT JOIN links l USING (crawl_id, page_no) GROUP BY p.crawl_id, p.page_no
),
numbered AS (
  SELECT crawl_id, page_no,
         row_number() OVER (PARTITION BY crawl_id ORDER BY page_no) AS p,
         coalesce(sum(n) OVER (PARTITION BY crawl_id ORDER BY page_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS links_before
  FROM per_page
),
kept_pages AS (
  SELECT n.crawl_id, n.page_no, n.links_before
  FROM numbered n JOIN crawl_runs c USING (crawl_id)
  WHERE n.p = 1 OR n.links_before + (n.p - 2) < c.budget
),
kept_links AS (SELECT l.* FROM links l JOIN kept_pages k USING (crawl_id, page_no))"""


LIMIT_PAGES_SQL = f"""WITH {KEPT_PAGES_CTES}
SELECT crawl_id, CAST(page_no AS INTEGER) AS page_no, CAST(links_before AS BIGINT) AS links_before
FROM kept_pages"""


RESOLVE_LINKS_SQL = f"""WITH {KEPT_PAGES_CTES},
latest_fetch AS (SELECT url, crawl_id, max(fetched_at) AS fetched_at FROM detail_pages GROUP BY url, crawl_id)
SELECT l.crawl_id, row_number() OVER (PARTITION BY l.crawl_id ORDER BY l.page_no, l.link_pos) AS seq,
       l.url, f.fetched_at
FROM kept_links l JOIN latest_fetch f USING (url, crawl_id)"""


MISSING_DETAIL_PAGES_SQL = f"""WITH {KEPT_PAGES_CTES}
SELECT DISTINCT l.crawl_id, l.url FROM kept_links l
WHERE NOT EXISTS (SELECT 1 FROM detail_pages d WHERE d.url = l.url AND d.crawl_id = l.crawl_id)"""


# Each crawl's postings in listing order, cut at the first id among the first
# 50 rows of its dataset's postings.
CRAWL_KEPT_CTES = f"""{KEPT_PAGES_CTES},
{FETCH_REASONS_CTES},
latest_time AS (SELECT url, crawl_id, max(fetched_at) AS fetched_at FROM detail_pages GROUP BY url, crawl_id),
resolved AS (
  SELECT l.crawl_id, row_number() OVER (PARTITION BY l.crawl_id ORDER BY l.page_no, l.link_pos) AS seq, l.url
  FROM kept_links l JOIN latest_time f USING (url, crawl_id)
),
crawl_posts AS (
  SELECT r.crawl_id, c.dataset, r.seq, r.url, f.id, f.company_name, f.salary_from
  FROM resolved r JOIN fetch_reasons f USING (url, crawl_id) JOIN crawl_runs c USING (crawl_id)
  WHERE len(list_filter(f.reasons, lambda x: x <> 'salary')) = 0
),
head AS (
  SELECT dataset, id FROM (
    SELECT dataset, id, row_number() OVER (PARTITION BY dataset ORDER BY pos) AS rn FROM postings)
  WHERE rn <= 50 AND id IS NOT NULL
),
cut AS (
  SELECT p.crawl_id, min(p.seq) AS cut_seq
  FROM crawl_posts p JOIN head h ON h.dataset = p.dataset AND h.id = p.id GROUP BY p.crawl_id
),
crawl_kept AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.crawl_id ORDER BY p.seq) AS idx
  FROM crawl_posts p LEFT JOIN cut c USING (crawl_id)
  WHERE c.cut_seq IS NULL OR p.seq < c.cut_seq
)"""

TAKE_UNTIL_SEEN_SQL = f"""WITH {CRAWL_KEPT_CTES}
SELECT crawl_id, seq, url, id FROM crawl_kept"""

MERGE_POSTINGS_SQL = f"""WITH {CRAWL_KEPT_CTES},
info AS (
  SELECT c.crawl_id, c.dataset, c.mode = 'online' AS online,
         (SELECT count(*) FROM crawl_kept k WHERE k.crawl_id = c.crawl_id) AS n_new,
         (SELECT count(*) FROM postings p WHERE p.dataset = c.dataset) AS m0
  FROM crawl_runs c
),
ranked_master AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY pos) AS r FROM postings)
SELECT i.crawl_id, CAST(CASE WHEN i.online THEN i.n_new + m.r ELSE m.r END AS BIGINT) AS row_no,
       m.id, m.url, m.company_name, m.salary_from
FROM info i JOIN ranked_master m ON m.dataset = i.dataset
UNION ALL
SELECT k.crawl_id, CAST(CASE WHEN i.online THEN k.idx ELSE i.m0 + k.idx END AS BIGINT) AS row_no,
       k.id, k.url, k.company_name, k.salary_from
FROM crawl_kept k JOIN info i USING (crawl_id)"""

CRAWL_SUMMARY_SQL = f"""WITH {CRAWL_KEPT_CTES}
SELECT c.crawl_id, c.dataset,
       (SELECT count(*) FROM kept_pages k WHERE k.crawl_id = c.crawl_id) AS pages_kept,
       (SELECT count(*) FROM kept_links l WHERE l.crawl_id = c.crawl_id) AS links,
       (SELECT count(*) FROM resolved r WHERE r.crawl_id = c.crawl_id) AS fetched,
       (SELECT count(*) FROM crawl_posts p WHERE p.crawl_id = c.crawl_id) AS postings,
       (SELECT count(*) FROM resolved r WHERE r.crawl_id = c.crawl_id)
         - (SELECT count(*) FROM crawl_posts p WHERE p.crawl_id = c.crawl_id) AS quarantined,
       (SELECT count(*) FROM crawl_kept k WHERE k.crawl_id = c.crawl_id) AS kept
FROM crawl_runs c"""

# Query name -> reference SQL, for the jobs of this module that have one.
REFERENCE_SQL = {
    "cap_postings": CAP_POSTINGS_SQL,
    "duplicate_posting_ids": DUPLICATE_POSTING_IDS_SQL,
    "select_dataset": SELECT_DATASET_SQL,
    "late_crawl_manifests": LATE_CRAWL_MANIFESTS_SQL,
    "latest_detail_pages": LATEST_DETAIL_PAGES_SQL,
    "limit_pages": LIMIT_PAGES_SQL,
    "resolve_links": RESOLVE_LINKS_SQL,
    "missing_detail_pages": MISSING_DETAIL_PAGES_SQL,
    "take_until_seen": TAKE_UNTIL_SEEN_SQL,
    "merge_postings": MERGE_POSTINGS_SQL,
    "crawl_summary": CRAWL_SUMMARY_SQL,
}
