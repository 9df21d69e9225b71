"""Extraction jobs over stored listing and detail pages.

Every step is a narrow projection over the page tables except "keep the
latest fetch", which is one aggregation.  Pages are parsed first and
de-duplicated afterwards, so only the extracted values -- not the raw HTML --
cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions import html as H
from jobscope.functions.salary import salary_range

SITE_ROOT = "https://jobs.example.jp"

# Bold section titles of the summary block: job summary, expected position,
# job details, company features.  The first three make up job_description
# in this order; the last is company_info.
SECTION_TITLES = ("職務概要", "想定されるポジション", "職務詳細", "会社の特徴")
DESCRIPTION_TITLES = SECTION_TITLES[:3]
COMPANY_TITLE = SECTION_TITLES[3]

# A bold heading that splits the summary block: <b>, a word (letters,
# numbers, "_", possibly empty), </b>.
SECTION_HEADING = r"<b>[\p{L}\p{N}_]*</b>"

# Definition-list labels: qualification, required skills, work location,
# expected salary.
DEFINITION_LABELS = (
    ("qualification", "応募資格"),
    ("skills", "求めるスキル"),
    ("job_location", "勤務地"),
    ("salary_text", "想定給与"),
)

SUMMARY_CLASS = "jobSummaryInTop is-dettop"
DEFINITIONS_CLASS = "recruitcov2"

# Why a fetched page yields no posting (or a posting without salary), in the
# order they are reported.
REASONS = ("status", "company_name", "job_name", "summary", "definitions", "id", "salary")

POSTING_FIELDS = ("id", "company_name", "job_name", "company_info", "job_description",
                  "qualification", "skills", "job_location", "salary_from", "salary_to")


def latest_listing_pages(listing_pages: DataFrame) -> DataFrame:
    """One row per ``(crawl_id, page_no)``: the fetch with the latest ``fetched_at``."""
    latest = (listing_pages
              .groupBy("crawl_id", "page_no")
              .agg(F.max(F.struct("fetched_at", "dataset", "html")).alias("p")))
    return latest.select("crawl_id", "p.dataset", "page_no", "p.fetched_at", "p.html")


def heading_links(html, site_root: str = SITE_ROOT):
    """Absolute links of the ``h2.mttl`` headings of a listing page, in page order.

    Each heading contributes the ``href`` of its first ``a`` element; a
    heading whose first anchor has no ``href`` is skipped.
    """
    heading = (r"""(?is)<h2\b[^>]*\bclass\s*=\s*(["'])(?:[^"']*\s)?mttl(?:\s[^"']*)?\1[^>]*>(.*?)</h2\s*>""")
    inners = F.regexp_extract_all(html, F.lit(heading), 2)
    anchor_attrs = F.transform(inners, lambda h: F.regexp_extract(h, r"(?is)<a\b([^>]*)>", 1))
    href_pattern = r"""(?is)\bhref\s*=\s*(?:"([^"]*)"|'([^']*)')"""
    hrefs = F.transform(anchor_attrs, lambda a: F.when(
        a.rlike(href_pattern),
        F.concat(F.regexp_extract(a, href_pattern, 1), F.regexp_extract(a, href_pattern, 2))))
    return F.transform(F.filter(hrefs, lambda h: h.isNotNull()), lambda h: F.concat(F.lit(site_root), h))


def extract_links(listing_pages: DataFrame, site_root: str = SITE_ROOT) -> DataFrame:
    """``(crawl_id, dataset, page_no, link_pos, url)`` for every posting link.

    Uses the latest fetch of each listing page; ``link_pos`` counts kept links
    from 1 within the page.  A URL on several pages gives one row each.
    """
    pages = latest_listing_pages(listing_pages)
    return pages.select("crawl_id", "dataset", "page_no",
                        F.posexplode(heading_links(F.col("html"), site_root)).alias("p", "url")
                        ).select("crawl_id", "dataset", "page_no",
                                 (F.col("p") + 1).cast("int").alias("link_pos"), "url")


def parse_detail_pages(detail_pages: DataFrame, *carried: str) -> DataFrame:
    """Every field of every fetch, in one narrow projection; columns named in `carried` come along.

    Output: ``url, crawl_id, fetched_at, status, company_name, job_name,
    has_summary, company_info, job_description, has_definitions,
    qualification, skills, job_location, salary_text, salary_from,
    salary_to, salary_error, id``.
    """
    html = F.col("html")
    summary = H.div_block(html, SUMMARY_CLASS, exact=True)
    definitions = H.div_block(html, DEFINITIONS_CLASS, exact=False)
    staged = detail_pages.select(
        "url", "crawl_id", "fetched_at", "status", *carried,
        H.element_text(html, "p", "cmpname").alias("company_name"),
        H.element_text(html, "h1", "mttl").alias("job_name"),
        H.titled_sections(summary, SECTION_TITLES, SECTION_HEADING).alias("sections"),
        definitions.alias("definitions"),
        H.posting_id(F.col("url")).alias("id"),
    )
    by_title = {t: _section_body(F.col("sections"), t) for t in SECTION_TITLES}
    description = F.concat_ws("", *[by_title[t] for t in DESCRIPTION_TITLES])
    block = F.col("definitions")
    values = {name: H.definition_value(block, label) for name, label in DEFINITION_LABELS}
    salary = salary_range(values["salary_text"])
    return staged.select(
        "url", "crawl_id", "fetched_at", "status", *carried, "company_name", "job_name",
        F.col("sections").isNotNull().alias("has_summary"),
        F.when(F.col("sections").isNotNull(), by_title[COMPANY_TITLE]).alias("company_info"),
        F.when(F.col("sections").isNotNull(), description).alias("job_description"),
        block.isNotNull().alias("has_definitions"),
        *[values[name].alias(name) for name, _ in DEFINITION_LABELS],
        salary["salary_from"].alias("salary_from"),
        salary["salary_to"].alias("salary_to"),
        salary["error"].alias("salary_error"),
        "id",
    )


def _section_body(sections, title: str):
    """Body of the section named `title`, or null."""
    return F.get(F.filter(sections, lambda s: s["title"] == F.lit(title)), 0)["body"]


def extract_headers(detail_pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, company_name, job_name)`` per stored fetch."""
    html = F.col("html")
    return detail_pages.select("url", "fetched_at",
                               H.element_text(html, "p", "cmpname").alias("company_name"),
                               H.element_text(html, "h1", "mttl").alias("job_name"))


def extract_sections(detail_pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, title, body)``: one row per page and section title found."""
    summary = H.div_block(F.col("html"), SUMMARY_CLASS, exact=True)
    return (detail_pages.select("url", "fetched_at",
                                F.explode(H.titled_sections(summary, SECTION_TITLES, SECTION_HEADING))
                                .alias("s"))
            .select("url", "fetched_at", "s.title", "s.body"))


def assemble_description(detail_pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, company_info, job_description)`` for pages with a summary block."""
    return (parse_detail_pages(detail_pages).where("has_summary")
            .select("url", "fetched_at", "company_info", "job_description"))


def extract_definitions(detail_pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, qualification, skills, job_location, salary_text)`` per page with the block."""
    return (parse_detail_pages(detail_pages).where("has_definitions")
            .select("url", "fetched_at", *[name for name, _ in DEFINITION_LABELS]))


def definition_values(detail_pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, label, value)``: every ``dt``/``dd`` pair, ``dd`` cleaned."""
    block = H.div_block(F.col("html"), DEFINITIONS_CLASS, exact=False)
    pair = r"(?s)<dt\b[^>]*>(.*?)</dt\s*>\s*<dd\b[^>]*>(.*?)</dd\s*>"
    labels = F.regexp_extract_all(block, F.lit(pair), 1)
    values = F.regexp_extract_all(block, F.lit(pair), 2)
    return (detail_pages.select("url", "fetched_at", F.arrays_zip(labels.alias("label"),
                                                                  values.alias("value")).alias("pairs"))
            .select("url", "fetched_at", F.inline("pairs"))
            .select("url", "fetched_at", "label", H.clean_markup(F.col("value")).alias("value")))


def parse_salaries(detail_pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, salary_from, salary_to, error)`` per page with a definition list."""
    return (parse_detail_pages(detail_pages).where("has_definitions")
            .select("url", "fetched_at", "salary_from", "salary_to", F.col("salary_error").alias("error")))


def derive_posting_ids(detail_pages: DataFrame) -> DataFrame:
    """``(url, id)`` for every distinct detail page URL."""
    return detail_pages.select("url").distinct().select("url", H.posting_id(F.col("url")).alias("id"))


def latest_by(df: DataFrame, keys: list[str], order: str = "fetched_at") -> DataFrame:
    """The row with the greatest `order` per key (ties broken by the other columns)."""
    rest = [c for c in df.columns if c not in keys and c != order]
    return (df.groupBy(*keys)
            .agg(F.max(F.struct(order, *rest)).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order, *rest]]))


def latest_detail_pages(detail_pages: DataFrame) -> DataFrame:
    """``(url, crawl_id, fetched_at, status)``: the newest stored fetch of each URL."""
    return (latest_by(detail_pages.select("url", "crawl_id", "fetched_at", "status"), ["url"])
            .select("url", "crawl_id", "fetched_at", "status"))


def failure_reasons():
    """``array<string>`` of the reasons a parsed fetch fails, in :data:`REASONS` order."""
    checks = {
        "status": F.col("status") != 200,
        "company_name": F.col("company_name").isNull(),
        "job_name": F.col("job_name").isNull(),
        "summary": ~F.col("has_summary"),
        "definitions": ~F.col("has_definitions"),
        "id": F.col("id").isNull(),
        "salary": F.col("salary_error"),
    }
    arr = F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS])
    return F.filter(arr, lambda r: r.isNotNull())


def latest_parsed_fetches(detail_pages: DataFrame) -> DataFrame:
    """Parsed fields of the latest fetch per ``(url, crawl_id)``, with ``reasons``."""
    parsed = parse_detail_pages(detail_pages)
    return latest_by(parsed, ["url", "crawl_id"]).withColumn("reasons", failure_reasons())


def split_postings(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed fetches (with ``reasons``) into postings and quarantine rows."""
    blocking = F.filter("reasons", lambda r: r != "salary")
    postings = (parsed.where(F.size(blocking) == 0)
                .select("url", "crawl_id", "fetched_at", *POSTING_FIELDS, "salary_error"))
    quarantine = (parsed.where(F.size(blocking) > 0)
                  .select("url", "crawl_id", "fetched_at", F.array_join(blocking, ",").alias("reason")))
    return postings, quarantine


def extract_postings(detail_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings and quarantine from the latest fetch of each ``(url, crawl_id)``.

    A page yields no posting when its status is not 200, or it lacks the
    company name, the title, the summary block or the definition list, or its
    URL has no id; such pages go to quarantine with their reasons.  An
    unparsable salary keeps the posting with null salaries and
    ``salary_error = true``.
    """
    return split_postings(latest_parsed_fetches(detail_pages))


def posting_history(detail_pages: DataFrame) -> DataFrame:
    """One row per version of every posting's page, over all its fetches in order of time.

    A version ends where any posting column differs from the next fetch; white
    space doesn't count.  Fetches that yield no posting are left out.  Of several
    at the same time, the one with the highest crawl id counts, then the one whose
    page is last in code point order; only such pages are shuffled as a whole.
    Columns: ``url, version, first_fetched_at, last_fetched_at, changed`` and the
    posting's columns as last fetched.
    """
    key = ["url", "fetched_at", "crawl_id"]
    twins = detail_pages.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*key, F.lit(True).alias("_twin"))
    pages = detail_pages.join(twins, key, "left").withColumn("_page", F.when(F.col("_twin"), F.col("html")))
    parsed = parse_detail_pages(pages, "_page").withColumn("reasons", failure_reasons())
    valid = parsed.where(F.size(F.filter("reasons", lambda r: r != "salary")) == 0)
    fetches = latest_by(valid.select("url", "fetched_at", "crawl_id", "_page", *POSTING_FIELDS), ["url", "fetched_at"], "crawl_id")

    before = Window.partitionBy("url").orderBy("fetched_at")
    texts = {f.name for f in valid.schema if f.dataType.simpleString() == "string"}
    plain = {c: F.regexp_replace(c, r"(?U)\s+", "") if c in texts else F.col(c) for c in POSTING_FIELDS if c != "id"}
    compared = fetches.withColumn("_now", F.struct(*[v.alias(c) for c, v in plain.items()]))
    compared = compared.withColumn("_before", F.lag("_now").over(before))
    differing = F.array(*[F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in plain])
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(differing))
    first = F.col("_before").isNull() | (F.size("changed") > 0)
    versions = compared.withColumn("changed", changed).withColumn("version", F.sum(first.cast("int")).over(before).cast("int"))
    return (versions.groupBy("url", "version")
            .agg(F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
                 F.min_by("changed", "fetched_at").alias("changed"), F.max_by(F.struct(*POSTING_FIELDS), "fetched_at").alias("_last"))
            .select("url", "version", "first_fetched_at", "last_fetched_at", "changed", "_last.*"))


def extraction_errors(detail_pages: DataFrame) -> DataFrame:
    """``(url, crawl_id, reasons)`` for latest fetches with at least one reason."""
    return (latest_parsed_fetches(detail_pages).where(F.size("reasons") > 0)
            .select("url", "crawl_id", "reasons"))


def page_ids_and_titles(pages: DataFrame) -> DataFrame:
    """``(page_id, id, title)`` for generic web pages: URL id and first ``h1`` text."""
    return pages.select("page_id", H.posting_id(F.col("url")).alias("id"),
                        H.element_text(F.col("html"), "h1").alias("title"))
