"""Incremental ingest: stored crawls merged into the master table.

A crawl keeps whole listing pages until its posting budget is spent, pairs
each link with the page fetched for it, turns pages into postings, stops at
the first posting whose id the master already holds near its top, and merges
the rest -- before the master (online mode) or after it (offline mode) --
keeping the first ``max_rows`` rows.

Crawls of one dataset depend on each other: each one is cut against the
master as the previous crawls left it.  That chain is inherently sequential,
but it only needs a few numbers per crawl (how many postings it has, the ids
of its first ``lookback`` postings, and where candidate head ids first occur
in it).  :func:`apply_crawls` computes those numbers with distributed joins,
runs the chain over them per dataset (one small ``applyInPandas`` group per
dataset, holding crawl metadata, never posting rows), and then places every
posting row with joins.  No group ever holds the rows of a dataset.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.operators import extract as ex
from jobscope.operators.ordering import first_rows, ordinal
from jobscope.schema import POSTING_COLUMNS
from jobscope.session import checkpoint_root

LOOKBACK = 50
MAX_ROWS = 10_000

# --------------------------------------------------------------------------
# Pages and links
# --------------------------------------------------------------------------

def limit_pages(crawl_runs: DataFrame, listing_pages: DataFrame,
                links: DataFrame | None = None) -> DataFrame:
    """``(crawl_id, page_no, links_before)``: listing pages each crawl keeps.

    Pages of a crawl are numbered ``p = 1, 2, ...`` by ``page_no``; with
    ``n(p)`` links on the pages before, page ``p`` is kept when ``p = 1`` or
    ``n(p) + (p - 2) < budget`` (the legacy crawler tested the budget only
    after whole pages and counted one extra per page).  A crawl without a
    manifest row keeps nothing.
    """
    if links is None:
        links = ex.extract_links(listing_pages)
    per_page = links.groupBy("crawl_id", "page_no").agg(F.count(F.lit(1)).alias("n_links"))
    pages = (listing_pages.select("crawl_id", "page_no").distinct()
             .join(per_page, ["crawl_id", "page_no"], "left")
             .join(crawl_runs.select("crawl_id", "budget"), "crawl_id"))
    w = Window.partitionBy("crawl_id").orderBy("page_no")
    before = F.coalesce(F.sum(F.coalesce("n_links", F.lit(0)))
                        .over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    p = F.row_number().over(w)
    numbered = pages.select("crawl_id", "page_no", "budget", p.alias("p"), before.cast("bigint").alias("links_before"))
    keep = (F.col("p") == 1) | (F.col("links_before") + (F.col("p") - 2) < F.col("budget"))
    return numbered.where(keep).select("crawl_id", "page_no", "links_before")


def kept_links(crawl_runs: DataFrame, listing_pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Links (``extract_links`` rows) on the pages each crawl keeps; `links` may hold those of all pages."""
    links = ex.extract_links(listing_pages) if links is None else links
    pages = limit_pages(crawl_runs, listing_pages, links)
    return links.join(pages.select("crawl_id", "page_no"), ["crawl_id", "page_no"], "left_semi")


def latest_fetch_times(detail_pages: DataFrame) -> DataFrame:
    """``(url, crawl_id, fetched_at)`` of the latest fetch per URL and crawl."""
    return detail_pages.groupBy("url", "crawl_id").agg(F.max("fetched_at").alias("fetched_at"))


def resolve_links(links: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """``(crawl_id, seq, url, fetched_at, page_no, link_pos)``: links paired with pages.

    Each kept link is paired with the latest fetch of the same URL in the
    same crawl; a link without one gives no row.  ``seq`` numbers the pairs
    of a crawl by page and link position.  A crawl holds at most its budget
    plus one listing page of links, so numbering within a crawl is a window
    over a bounded group.
    """
    paired = links.join(latest_fetch_times(detail_pages), ["url", "crawl_id"])
    w = Window.partitionBy("crawl_id").orderBy("page_no", "link_pos")
    return paired.select("crawl_id", F.row_number().over(w).cast("bigint").alias("seq"),
                         "url", "fetched_at", "page_no", "link_pos")


def missing_detail_pages(links: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Distinct ``(crawl_id, url)`` of kept links that no stored fetch answers."""
    fetched = detail_pages.select("url", "crawl_id")
    return (links.select("crawl_id", "url").distinct()
            .join(fetched, ["url", "crawl_id"], "left_anti")
            .select("crawl_id", "url"))


def crawl_postings(resolved: DataFrame, postings: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Postings of each crawl in listing order.

    ``resolved`` comes from :func:`resolve_links`, ``postings`` from
    :func:`jobscope.operators.extract.extract_postings`.  Adds ``dataset``
    (the crawl's keyword), ``seq`` and ``idx``, the 1-based place among the
    crawl's postings.
    """
    fields = [c for c in ex.POSTING_FIELDS]
    joined = (resolved.select("crawl_id", "seq", "url")
              .join(postings.select("url", "crawl_id", *fields, "salary_error"), ["url", "crawl_id"])
              .join(crawl_runs.select("crawl_id", "dataset"), "crawl_id"))
    w = Window.partitionBy("crawl_id").orderBy("seq")
    return joined.withColumn("idx", F.row_number().over(w).cast("bigint"))


# --------------------------------------------------------------------------
# Seen-id cut, merge and cap against the master as given
# --------------------------------------------------------------------------

def master_head(master: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """``(dataset, rank, id)``: ids of the first `lookback` master rows by ``pos``."""
    return (first_rows(master.select("dataset", "pos", "id"), ["dataset"], "pos", lookback)
            .select("dataset", "rank", "id"))


def take_until_seen(cposts: DataFrame, master: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Postings of each crawl strictly before the first one whose id is in the master head.

    Each crawl is cut against `master` as given.  Later unseen postings are
    dropped too, and repeats inside the crawl are kept.
    """
    head = master_head(master, lookback).where(F.col("id").isNotNull()).select("dataset", "id").distinct()
    cut = (cposts.select("crawl_id", "dataset", "id", "idx")
           .join(head, ["dataset", "id"], "left_semi")
           .groupBy("crawl_id").agg(F.min("idx").alias("cut")))
    return (cposts.join(cut, "crawl_id", "left")
            .where(F.col("cut").isNull() | (F.col("idx") < F.col("cut")))
            .drop("cut"))


def merge_postings(kept: DataFrame, crawl_runs: DataFrame, master: DataFrame) -> DataFrame:
    """Each crawl merged alone into its dataset's master, without a cap.

    Online: the crawl's kept postings in listing order, then the master in
    ``pos`` order.  Offline: the master, then the new rows.  ``row_no`` is the
    1-based place in that merged table.
    """
    crawls = crawl_runs.select("crawl_id", "dataset", "mode")
    n_new = kept.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_new"))
    m_counts = master.groupBy("dataset").agg(F.count(F.lit(1)).alias("m0"))
    info = (crawls.join(n_new, "crawl_id", "left").join(m_counts, "dataset", "left")
            .select("crawl_id", "dataset", (F.col("mode") == "online").alias("online"),
                    F.coalesce("n_new", F.lit(0)).alias("n_new"), F.coalesce("m0", F.lit(0)).alias("m0")))
    cols = ["id", "url", "company_name", "salary_from"]
    ranked_master = ordinal(master.select("dataset", "pos", *cols), ["dataset"], "pos", "r")
    old = (info.join(ranked_master, "dataset")
           .select("crawl_id", F.when(F.col("online"), F.col("n_new") + F.col("r")).otherwise(F.col("r"))
                   .alias("row_no"), *cols))
    new = (kept.join(info.drop("dataset"), "crawl_id")
           .select("crawl_id", F.when(F.col("online"), F.col("idx")).otherwise(F.col("m0") + F.col("idx"))
                   .alias("row_no"), *cols))
    return old.unionByName(new).select("crawl_id", F.col("row_no").cast("bigint").alias("row_no"), *cols)


def cap_postings(master: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """The `max_rows` rows of lowest ``pos`` per dataset (``WindowGroupLimit`` top-k)."""
    return first_rows(master, ["dataset"], "pos", max_rows).drop("rank")


def duplicate_posting_ids(master: DataFrame) -> DataFrame:
    """``(dataset, id, n_rows, first_pos, last_pos)`` for ids held by two or more rows."""
    return (master.where(F.col("id").isNotNull())
            .groupBy("dataset", "id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))
            .where(F.col("n_rows") >= 2))


def late_crawl_manifests(crawl_runs: DataFrame) -> DataFrame:
    """Crawls overtaken by a crawl of the same dataset that finished later but arrived earlier.

    A self-join on the dataset with an inequality condition; manifests are one
    row per crawl, so each dataset's group is its list of crawls.
    """
    c = crawl_runs.select("crawl_id", "dataset", "finished_at", "arrived_at")
    d = crawl_runs.select(F.col("dataset").alias("d_dataset"), F.col("finished_at").alias("d_finished"),
                          F.col("arrived_at").alias("d_arrived"))
    overtaken = (c.join(d, (c["dataset"] == d["d_dataset"]) & (d["d_finished"] > c["finished_at"])
                        & (d["d_arrived"] < c["arrived_at"]))
                 .groupBy("crawl_id", "dataset", "finished_at", "arrived_at")
                 .agg(F.count(F.lit(1)).alias("n_overtaken")))
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros("finished_at")) / F.lit(1_000_000))
    return overtaken.select("crawl_id", "dataset", "n_overtaken", lag.cast("bigint").alias("lag_seconds"))


# --------------------------------------------------------------------------
# Sequential application of many crawls
# --------------------------------------------------------------------------

_FOLD_INPUT = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("online", T.BooleanType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("head_ids", T.ArrayType(T.StringType())),
    T.StructField("hit_ids", T.ArrayType(T.StringType())),
    T.StructField("hit_idx", T.ArrayType(T.LongType())),
])

_FOLD_OUTPUT = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("kind", T.StringType()),       # segment | kept | dropped
    T.StructField("crawl_id", T.LongType()),     # kept/dropped: the crawl applied
    T.StructField("is_master", T.BooleanType()),  # segment/dropped: rows come from the starting master
    T.StructField("source", T.LongType()),       # segment/dropped: crawl whose postings the rows are
    T.StructField("start", T.LongType()),        # segment: first row_no; dropped: first merged row_no
    T.StructField("src_from", T.LongType()),     # first row of the source covered (1-based)
    T.StructField("length", T.LongType()),       # rows covered
])


def _as_list(values) -> list:
    """A list from an Arrow-converted array cell (None for a null cell)."""
    if values is None or (isinstance(values, float) and values != values):
        return []
    return list(values)


def _fold_factory(lookback: int, max_rows: int | None):
    """Build the per-dataset chain: crawls applied in ``step`` order to one master."""

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        dataset = pdf["dataset"].iloc[0]
        master = pdf[pdf["kind"] == "master"]
        crawls = pdf[pdf["kind"] == "crawl"].sort_values("step")
        m0 = int(master["n_rows"].iloc[0]) if len(master) else 0
        heads = {None: _as_list(master["head_ids"].iloc[0]) if len(master) else []}
        segments: list[list] = [[None, m0]] if m0 > 0 else []
        out = []
        for row in crawls.itertuples(index=False):
            cid = int(row.crawl_id)
            heads[cid] = _as_list(row.head_ids)
            # ids of the first `lookback` rows of the current master
            head, need = set(), lookback
            for src, length in segments:
                if need <= 0:
                    break
                take = heads[src][:min(length, need)]
                head.update(i for i in take if i is not None)
                need -= min(length, need)
            hits = dict(zip(_as_list(row.hit_ids), _as_list(row.hit_idx)))
            firsts = [hits[h] for h in head if h in hits]
            kept = int(min(firsts) - 1) if firsts else int(row.n_rows)
            out.append((dataset, "kept", cid, None, None, None, None, kept))
            if kept > 0:
                if bool(row.online):
                    segments.insert(0, [cid, kept])
                else:
                    segments.append([cid, kept])
            if max_rows is not None:
                total, start = 0, 1
                capped = []
                for src, length in segments:
                    keep = max(0, min(length, max_rows - total))
                    if keep < length:
                        out.append((dataset, "dropped", cid, src is None, src, start + keep, keep + 1,
                                    length - keep))
                    if keep > 0:
                        capped.append([src, keep])
                    total += keep
                    start += length
                segments = capped
        start = 1
        for src, length in segments:
            out.append((dataset, "segment", None, src is None, src, start, 1, length))
            start += length
        frame = pd.DataFrame(out, columns=[f.name for f in _FOLD_OUTPUT.fields])
        return frame.astype({"crawl_id": "Int64", "source": "Int64", "start": "Int64",
                             "src_from": "Int64", "length": "Int64", "is_master": "boolean"})

    return fold


@dataclass(frozen=True)
class IngestResult:
    """Outcome of applying crawls: the new master and what each crawl did."""

    master: DataFrame     # dataset, row_no, pos, crawl_id, id, ... url
    moved: DataFrame      # dataset, old_pos, new_pos of every carried-over master row
    kept: DataFrame       # crawl_id, dataset, n_kept
    dropped: DataFrame    # crawl_id, merged_row_no, dataset, id, url, is_new
    plan: DataFrame       # raw fold output (segments, kept counts, dropped ranges)


def apply_crawls(master: DataFrame, cposts: DataFrame, crawl_order: DataFrame, *,
                 lookback: int = LOOKBACK, max_rows: int | None = MAX_ROWS) -> IngestResult:
    """Apply crawls one at a time, per dataset, to `master`.

    * `master`: rows with ``dataset``, ``pos`` (order key) and the posting columns.
    * `cposts`: :func:`crawl_postings` rows (``crawl_id, dataset, idx, ...``).
    * `crawl_order`: ``(crawl_id, dataset, online, step)``; crawls of a
      dataset are applied by ascending ``step``.

    Each crawl is cut against the master left by the crawls before it, merged
    (online first, offline last) and capped at `max_rows` (``None``: no cap).
    Datasets without crawls are carried over whole.  In the returned master
    ``pos`` equals ``row_no``, and ``crawl_id`` names the crawl that added the
    row, null for the rows of `master`.
    """
    checkpoint_root(master.sparkSession)
    posting_cols = [c for c in POSTING_COLUMNS]
    ranked_master = ordinal(master.select("dataset", "pos", *posting_cols), ["dataset"], "pos", "r")
    cposts = cposts.join(crawl_order.select("crawl_id"), "crawl_id", "left_semi")
    m_head = (first_rows(master.select("dataset", "pos", "id"), ["dataset"], "pos", lookback)
              .groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("rank", "id"))).alias("h")))
    m_info = (master.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"))
              .join(m_head, "dataset", "left")
              .select("dataset", F.lit("master").alias("kind"), F.lit(None).cast("bigint").alias("crawl_id"),
                      F.lit(None).cast("bigint").alias("step"), F.lit(None).cast("boolean").alias("online"),
                      "n_rows", F.transform("h", lambda s: s["id"]).alias("head_ids"),
                      F.lit(None).cast("array<string>").alias("hit_ids"),
                      F.lit(None).cast("array<bigint>").alias("hit_idx")))
    c_head_rows = cposts.where(F.col("idx") <= lookback).select("crawl_id", "dataset", "idx", "id")
    c_head = (c_head_rows.groupBy("crawl_id")
              .agg(F.sort_array(F.collect_list(F.struct("idx", "id"))).alias("h")))
    candidates = (m_info.select("dataset", F.explode("head_ids").alias("id"))
                  .unionByName(c_head_rows.select("dataset", "id"))
                  .where(F.col("id").isNotNull()).distinct())
    hits = (cposts.select("crawl_id", "dataset", "id", "idx")
            .join(candidates, ["dataset", "id"], "left_semi")
            .groupBy("crawl_id", "id").agg(F.min("idx").alias("idx"))
            .groupBy("crawl_id").agg(F.collect_list(F.struct("id", "idx")).alias("hits")))
    n_post = cposts.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("n_rows"))
    c_info = (crawl_order.select("crawl_id", "dataset", "online", "step")
              .join(n_post, "crawl_id", "left").join(c_head, "crawl_id", "left").join(hits, "crawl_id", "left")
              .select("dataset", F.lit("crawl").alias("kind"), "crawl_id", F.col("step").cast("bigint"),
                      "online", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                      F.transform("h", lambda s: s["id"]).alias("head_ids"),
                      F.transform("hits", lambda s: s["id"]).alias("hit_ids"),
                      F.transform("hits", lambda s: s["idx"]).alias("hit_idx")))
    events = m_info.unionByName(c_info)
    plan = events.groupBy("dataset").applyInPandas(_fold_factory(lookback, max_rows), _FOLD_OUTPUT)
    plan = plan.checkpoint()

    segments = plan.where(F.col("kind") == "segment")
    carried = (ranked_master
               .join(segments.where("is_master").select("dataset", "start", "length"), "dataset")
               .where(F.col("r") <= F.col("length"))
               .withColumn("row_no", F.col("start") + F.col("r") - 1))
    from_master = carried.select("dataset", "row_no", F.lit(None).cast("bigint").alias("crawl_id"), *posting_cols)
    moved = carried.select("dataset", F.col("pos").alias("old_pos"), F.col("row_no").cast("bigint").alias("new_pos"))
    from_crawls = (cposts
                   .join(segments.where(~F.col("is_master"))
                         .select(F.col("source").alias("crawl_id"), "start", "length"), "crawl_id")
                   .where(F.col("idx") <= F.col("length"))
                   .select("dataset", (F.col("start") + F.col("idx") - 1).alias("row_no"), "crawl_id", *posting_cols))
    new_master = (from_master.unionByName(from_crawls)
                  .select("dataset", F.col("row_no").cast("bigint").alias("row_no"),
                          F.col("row_no").cast("bigint").alias("pos"), "crawl_id", *posting_cols))
    kept = (plan.where(F.col("kind") == "kept")
            .select("crawl_id", "dataset", F.col("length").alias("n_kept")))
    dropped = _dropped_rows(plan.where(F.col("kind") == "dropped"), ranked_master, cposts)
    return IngestResult(master=new_master, moved=moved, kept=kept, dropped=dropped, plan=plan)


# Row ranges are matched to rows through fixed-width bins of source rows, so
# the range join is an equi-join plus a filter.
_BIN = 4096


def _dropped_rows(ranges: DataFrame, ranked_master: DataFrame, cposts: DataFrame) -> DataFrame:
    """Rows removed by the cap, with the crawl that removed them."""
    last = F.col("src_from") + F.col("length") - 1
    binned = ranges.select(
        "crawl_id", "dataset", "is_master", "source", "start", "src_from", "length",
        F.explode(F.sequence(F.floor((F.col("src_from") - 1) / _BIN), F.floor((last - 1) / _BIN))).alias("bin"))

    def in_range(k: str) -> Column:
        return (F.col(k) >= F.col("src_from")) & (F.col(k) <= F.col("src_from") + F.col("length") - 1)

    old = (ranked_master.withColumn("bin", F.floor((F.col("r") - 1) / _BIN))
           .join(binned.where("is_master").drop("is_master", "source"), ["dataset", "bin"])
           .where(in_range("r"))
           .select("crawl_id", (F.col("start") + F.col("r") - F.col("src_from")).alias("merged_row_no"),
                   "dataset", "id", "url", F.lit(False).alias("is_new")))
    new = (cposts.select(F.col("crawl_id").alias("source"), "idx", "id", "url")
           .withColumn("bin", F.floor((F.col("idx") - 1) / _BIN))
           .join(binned.where(~F.col("is_master")).drop("is_master"), ["source", "bin"])
           .where(in_range("idx"))
           .select("crawl_id", (F.col("start") + F.col("idx") - F.col("src_from")).alias("merged_row_no"),
                   "dataset", "id", "url", F.lit(True).alias("is_new")))
    return old.unionByName(new).withColumn("merged_row_no", F.col("merged_row_no").cast("bigint"))


def crawl_steps(crawl_runs: DataFrame, order_by: str = "finished_at") -> DataFrame:
    """``(crawl_id, dataset, online, step)``: crawls in application order per dataset.

    ``step`` ranks the crawls of a dataset by `order_by`, then ``crawl_id``.
    Manifests hold one row per crawl, so a dataset's group is its crawl list.
    """
    w = Window.partitionBy("dataset").orderBy(order_by, "crawl_id")
    return crawl_runs.select("crawl_id", "dataset", (F.col("mode") == "online").alias("online"),
                             F.row_number().over(w).cast("bigint").alias("step"))
