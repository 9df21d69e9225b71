"""Extraction on hand-built listing and detail pages, including malformed ones.

Every page below is made up for the test; the layout follows the job site's
selectors (``h2.mttl`` links, ``p.cmpname``, ``h1.mttl``, a
``div.jobSummaryInTop.is-dettop`` block and a ``div.recruitcov2`` list).
"""

from __future__ import annotations

import datetime as dt

import pytest

from jobscope.functions import html as H
from jobscope.functions.salary import salary_range
from jobscope.operators import extract as ex

ROOT = "https://jobs.example.jp"
T0 = dt.datetime(2026, 3, 1, 9, 0, 0)
T1 = dt.datetime(2026, 3, 2, 9, 0, 0)

LISTING = (
    '<h2 class="mttl"><a href="/details/1234/56/">A</a></h2>\n'
    '<h2 class="mttl"><a>no href</a></h2>\n'
    '<h2 class="other"><a href="/ad/1/2/">ad</a></h2>\n'
    '<h2 class="mttl wide"><a href="/details/hikoukai/789/">B</a></h2>\n'
)

GOOD_PAGE = (
    '<p class="cmpname">例示株式会社</p>\n'
    '<h1 class="mttl">AIエンジニア</h1>\n'
    '<div class="jobSummaryInTop is-dettop"><b>職務詳細</b>モデルの<br/>構築<b>職務概要</b>機械学習'
    '<b>会社の特徴</b>R&amp;D中心</div>\n'
    '<div class="recruitcov2"><dl>\n'
    '<dt>応募資格</dt>\n<dd> 統計　数学 </dd>\n'
    '<dt>勤務地</dt>\n<dd>東京都</dd>\n'
    '<dt>想定給与</dt>\n<dd>500万円～800万円</dd>\n'
    '</dl></div>\n'
)

# Odd page: a title word inside a body, a nested div in the summary, no white
# space between dt and dd, full-width salary digits with a trailing note.
ODD_PAGE = (
    '<p class="cmpname">  例示商事 </p>\n'
    '<h1 class="mttl">開発者</h1>\n'
    '<div class="jobSummaryInTop is-dettop"><b>職務詳細</b>職務概要は下記<b>職務概要</b>'
    '<div class="inner">開発</div>運用<b>会社の特徴</b>少数精鋭</div>\n'
    '<div class="recruitcov2"><dl><dt>求めるスキル</dt><dd>Python</dd>'
    '<dt>想定給与</dt><dd>５００万円～８００万円（賞与込）</dd></dl></div>\n'
)

# Salary that does not parse (U+301C instead of U+FF5E): posting kept, salary null.
BAD_SALARY_PAGE = GOOD_PAGE.replace("500万円～800万円", "500万円〜800万円")

NO_COMPANY_PAGE = GOOD_PAGE.replace("例示株式会社", "")


@pytest.fixture(scope="module")
def detail_pages(spark):
    rows = [
        (f"{ROOT}/details/1234/56/", 1, T0, 200, GOOD_PAGE),
        (f"{ROOT}/details/hikoukai/789/", 1, T0, 200, ODD_PAGE),
        (f"{ROOT}/area-23/12/34", 1, T0, 200, BAD_SALARY_PAGE),
        (f"{ROOT}/details/special/", 1, T0, 200, GOOD_PAGE),      # no id in the URL
        (f"{ROOT}/details/9/9/", 1, T0, 404, "<html>not found</html>"),
        (f"{ROOT}/details/8/8/", 1, T0, 200, NO_COMPANY_PAGE),
        # fetched twice by one crawl: the later fetch wins
        (f"{ROOT}/details/7/7/", 2, T0, 200, NO_COMPANY_PAGE),
        (f"{ROOT}/details/7/7/", 2, T1, 200, GOOD_PAGE),
    ]
    return spark.createDataFrame(rows, "url string, crawl_id bigint, fetched_at timestamp, status int, html string")


def test_links_in_page_order(spark):
    pages = spark.createDataFrame(
        [(1, "kw", 1, T0, LISTING), (1, "kw", 1, T1, LISTING.replace("1234/56", "1/1"))],
        "crawl_id bigint, dataset string, page_no int, fetched_at timestamp, html string")
    got = [tuple(r) for r in ex.extract_links(pages).orderBy("link_pos").collect()]
    assert got == [(1, "kw", 1, 1, f"{ROOT}/details/1/1/"),
                   (1, "kw", 1, 2, f"{ROOT}/details/hikoukai/789/")]


def test_good_page(detail_pages):
    postings, _ = ex.extract_postings(detail_pages)
    row = postings.where(f"url = '{ROOT}/details/1234/56/'").collect()[0]
    assert (row.id, row.company_name, row.job_name) == ("1234-56", "例示株式会社", "AIエンジニア")
    assert row.job_description == "機械学習モデルの構築"        # title order, not page order
    assert row.company_info == "R&amp;D中心"                   # section bodies keep entities
    assert (row.qualification, row.skills, row.job_location) == ("統計数学", None, "東京都")
    assert (row.salary_from, row.salary_to) == (500, 800)


def test_odd_page(detail_pages):
    postings, _ = ex.extract_postings(detail_pages)
    row = postings.where(f"url = '{ROOT}/details/hikoukai/789/'").collect()[0]
    assert row.id == "hikoukai-789"
    # the piece after 職務詳細 is its value even though it holds the word 職務概要
    # (a value piece is never tested for titles); the nested div closes inside
    # the block, and the description joins 職務概要 then 職務詳細
    assert row.job_description == "開発運用職務概要は下記"
    assert row.company_info == "少数精鋭"
    assert row.skills == "Python"
    assert (row.salary_from, row.salary_to) == (500, 800)


def test_quarantine_and_salary_errors(spark, detail_pages):
    postings, quarantine = ex.extract_postings(detail_pages)
    kept = {r.url: r for r in postings.collect()}
    assert set(kept) == {f"{ROOT}/details/1234/56/", f"{ROOT}/details/hikoukai/789/",
                         f"{ROOT}/area-23/12/34", f"{ROOT}/details/7/7/"}
    assert kept[f"{ROOT}/area-23/12/34"].id == "23-12"
    assert (kept[f"{ROOT}/area-23/12/34"].salary_from, kept[f"{ROOT}/area-23/12/34"].salary_to) == (None, None)
    reasons = {r.url: set(r.reasons) for r in ex.extraction_errors(detail_pages).collect()}
    assert "id" in reasons[f"{ROOT}/details/special/"]
    assert "status" in reasons[f"{ROOT}/details/9/9/"]
    assert "company_name" in reasons[f"{ROOT}/details/8/8/"]
    assert "salary" in reasons[f"{ROOT}/area-23/12/34"]
    assert f"{ROOT}/details/7/7/" not in reasons
    assert quarantine.count() == 3


@pytest.mark.parametrize("text, expected", [
    ("500万円～800万円", (500, 800, False)),
    ("５００万円～８００万円（賞与込）", (500, 800, False)),
    ("900万円～600万円", (900, 600, False)),           # reversed range kept as written
    ("年収500万円～800万円", (None, None, True)),
    ("800万円～1,200万円", (None, None, True)),
    ("応相談", (None, None, True)),
    ("500万円〜800万円", (None, None, True)),
    (None, (None, None, False)),
])
def test_salary_range(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(salary_range(df.t).alias("s")).collect()[0].s
    assert (r.salary_from, r.salary_to, r.error) == expected


@pytest.mark.parametrize("path, expected", [
    ("/details/12/34/", "12-34"),
    ("/details/hikoukai/789/", "hikoukai-789"),
    ("/area-23/12/34", "23-12"),
    ("/details/special/", None),
    ("/about/", None),
])
def test_posting_id(spark, path, expected):
    df = spark.createDataFrame([(ROOT + path,)], "u string")
    assert df.select(H.posting_id(df.u).alias("id")).collect()[0].id == expected
