"""Small hand-made tables used by several tests (invented rows)."""

from __future__ import annotations

from jobscope.schema import JOB_QUERIES, POSTINGS

# Tokens are separated by spaces, so the built-in analyser returns them as
# written; one-character and symbol tokens exercise the index term rules.
F1_ROWS = [
    # pos, id, job_description, qualification, company_info, salary_from
    (0, "100-1", "機械 学習 モデル 構築 Python", "統計 数学 知識", "AI 開発", 600),
    (1, "100-2", "機械 学習 学習 研究", "統計 検定 未経験", "研究 開発", 400),
    (2, "200-1", "Web 開発 Python 人", "Java 経験", "受託 開発", 500),
    (3, "hikoukai-7", "モデル 構築 運用", "数学 経験", None, None),
    (4, "300-1", "人 R", None, "受託", 700),
]


def f1_postings(spark, dataset: str = "ds"):
    rows = [(dataset, pos, pid, "会社", "職種", ci, jd, q, None, None, sal,
             None if sal is None else sal + 200, f"https://jobs.example.jp/details/{pos}/1/")
            for pos, pid, jd, q, ci, sal in F1_ROWS]
    return spark.createDataFrame(rows, POSTINGS)


def queries(spark, rows, dataset: str = "ds"):
    """rows: (query_id, job_description, qualification, company_info, min_salary)."""
    full = [(qid, dataset, jd, q, ci, sal, None) for qid, jd, q, ci, sal in rows]
    return spark.createDataFrame(full, JOB_QUERIES)
