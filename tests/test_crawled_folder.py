"""First ingest, ordered refresh, alerts, page history and dictionary candidates over a small folder of made-up crawls."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobscope.functions import text as tx
from jobscope.operators import extract as ex
from jobscope.operators.ingest import apply_crawls, crawl_steps
from jobscope.operators.search import search as search_all
from jobscope.plans import index, ingest, search
from jobscope.schema import CRAWL_RUNS, DETAIL_PAGES, JOB_QUERIES, LISTING_PAGES, POSTINGS
from tests.reference import normalize

DAY = dt.datetime(2026, 3, 1)


def listing(*jobs):
    return "".join(f'<h2 class="mttl"><a href="/details/1/{j}/">job</a></h2>' for j in jobs)


def detail(job, text="Python 開発", salary="500万円～800万円", before="", inside=""):
    return (f'<title>{before}</title><p class="cmpname">会社{job}</p><h1 class="mttl">職種{job}</h1>{before}'
            f'<div class="jobSummaryInTop is-dettop"><div>{inside}<b>会社の特徴</b>info</div><b>職務詳細</b>{text}{inside}</div>'
            f'<div class="recruitcov2"><dl><dt>応募資格</dt><dd>経験{inside}</dd><dt>想定給与</dt><dd>{salary}</dd></dl></div><p>after</p>')


def at(days):
    return DAY + dt.timedelta(days=days)


# crawl, keyword, mode, end, arrival (in days), jobs by page place; crawl 2 arrives after crawl 3, and crawl 4 too late to count.
CRAWLS = [(1, "a", "online", 1, 1, (11, 12)), (2, "a", "online", 2, 5, (13, 11)), (3, "a", "offline", 3, 3, (14, 15)),
          (4, "a", "online", 4, 50, (16,)), (5, "b", "online", 2, 2, (21, 21))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("crawled")

    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    store("crawl_runs", [(c, d, m, 100, at(end), at(end), at(came)) for c, d, m, end, came, _ in CRAWLS], CRAWL_RUNS)
    store("listing_pages", [(c, d, 1, at(end), listing(*jobs)) for c, d, _, end, _, jobs in CRAWLS], LISTING_PAGES)
    store("detail_pages", [(f"https://jobs.example.jp/details/1/{j}/", c, at(end), 200, detail(j)) for c, _, _, end, _, jobs in CRAWLS
                           for j in sorted(set(jobs))], DETAIL_PAGES)
    return str(root)


@pytest.fixture(scope="module")
def full_folder(spark, folder, tmp_path_factory):
    """The same crawls with a master, queries and a dictionary."""
    root = tmp_path_factory.mktemp("mastered")
    for table in Path(folder).iterdir():
        os.symlink(table, root / table.name)
    row = lambda d, pos, job, text: (d, pos, f"1-{job}", "会社", "職種", None, text, None, None, None, 400, 500, f"https://jobs.example.jp/details/1/{job}/")
    spark.createDataFrame([row("a", 5, 12, "AIエンジニア 開発"), row("a", 9, 90, "AIエンジニアAI Python"), row("c", 1, 91, "自社AI")], POSTINGS) \
        .write.parquet(f"{root}/postings.parquet")
    spark.createDataFrame([(1, "a", "Python", None, None, 0, DAY), (2, "a", "開発", "", None, 450, DAY), (3, "c", "自社AI", None, None, 0, DAY),
                           (4, "b", "開発 Python", None, None, 900, DAY), (5, "a", "AIエンジニア", None, "AIエンジニア", 0, DAY)], JOB_QUERIES) \
        .write.parquet(f"{root}/job_queries.parquet")
    spark.createDataFrame([("　自社AI ", DAY), ("自社AI", DAY)], "word string, added_at timestamp").write.parquet(f"{root}/user_dictionary.parquet")
    return str(root)


def ids(master):
    rows = sorted((r.dataset, r.row_no, r.id) for r in master.collect())
    return {d: [i for x, _, i in rows if x == d] for d in {r[0] for r in rows}}


def test_first_ingest_needs_no_master(spark, folder):
    assert not Path(folder, "postings.parquet").exists()
    # Crawl 2 stops at 11, which crawl 1 had brought; repeats within a crawl stay.
    expected = {"a": ["1-16", "1-13", "1-11", "1-12", "1-14", "1-15"], "b": ["1-21", "1-21"]}
    assert ids(ingest.ingest_without_master(spark, folder)) == expected
    assert ids(ingest.ingest_crawl(spark, folder)) == expected


def test_alerts_are_the_added_rows_of_a_full_search(spark, full_folder):
    master = ingest.ingest_crawl(spark, full_folder)
    found = search_all(spark.read.parquet(f"{full_folder}/job_queries.parquet"), master.drop("pos").withColumnRenamed("row_no", "pos"))
    carried = {("https://jobs.example.jp/details/1/12/", 400), ("https://jobs.example.jp/details/1/90/", 400), ("https://jobs.example.jp/details/1/91/", 400)}
    expected = [(r.query_id, r["rank"], r.pos, r.score, r.url) for r in found.collect() if (r.url, r.salary_from) not in carried]
    got = search.new_posting_alerts(spark, full_folder).collect()
    assert normalize([(r.query_id, r["rank"], r.row_no, r.score, r.url) for r in got]) == normalize(expected)
    assert {r.query_id for r in got} == {2} and {(r.url[-3:-1], r.crawl_id) for r in got} <= {(str(j), c) for c, *_, jobs in CRAWLS for j in jobs}


def test_dictionary_candidates(spark, full_folder):
    got = {tuple(r) for r in index.dictionary_candidates(spark, full_folder).collect()}
    assert got == {("AIエンジニア", 2, 1), ("エンジニアAI", 1, 0)}
    texts = spark.createDataFrame([("",), (None,), ("C++とAI🚀開発AI開発",)], "t string")
    assert [r[0] for r in texts.select(tx.compounds(F.col("t"))).collect()] == [[], [], ["開発AI", "AI開発"]]


def test_characters_beyond_the_basic_plane_move_no_block(spark):
    pages = [("https://jobs.example.jp/details/1/1/", n, at(0), 200, detail(1, before=b, inside=i))
             for n, (b, i) in enumerate([("", ""), ("🚀", ""), ("🚀🚀🚀🚀🚀🚀", ""), ("🚀", "😀"), ("", "😀😀")])]
    parsed = ex.parse_detail_pages(spark.createDataFrame(pages, DETAIL_PAGES)).collect()
    for r in parsed:
        assert (r.company_info, r.qualification.strip("😀"), r.salary_from, r.salary_to) == ("info", "経験", 500, 800)
        assert r.job_description.strip("😀") == "Python 開発"
