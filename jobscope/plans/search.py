"""Search jobs: stored queries answered against the master table's index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.operators import index as ix
from jobscope.operators import search as sr
from jobscope.plans.index import (DICTIONARY_CTES, DICTIONARY_TOKEN_SQL, INDEX_CTES, TERM_RE, TOKEN_RE,
                                   fields_union_sql, user_dictionary)
from jobscope.plans.ingest import run_ingest
from jobscope.schema import INDEXED_FIELDS
from jobscope.session import materialize, shuffles_dropped
from jobscope.sources import store
from jobscope.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "job_queries"), read_table(spark, tables_dir, "postings")


def search_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    return sr.search(queries, postings)


def export_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    return sr.export_results(sr.search(queries, postings))


def search_salary_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    return sr.search(queries, postings, salary_filter="before").select("query_id", "rank", "pos", "score")


def search_index_analyzer(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    return sr.search(queries, postings, analyzer="index").select("query_id", "rank", "pos", "score")


def search_frobenius(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    return sr.search(queries, postings, norm="frobenius").select("query_id", "rank", "pos", "score")


def search_nonzero(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    return sr.search(queries, postings, include_zero=False).select("query_id", "rank", "pos", "score")


def search_with_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    words = user_dictionary(spark, tables_dir)
    return sr.search(queries, postings, dictionary=words).select("query_id", "rank", "pos", "score")


def top_k_postings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    return sr.top_k(queries, postings, k=k)


def filter_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    ranked = sr.top_k(queries, postings, k=10)
    floors = queries.select("query_id", "dataset", "min_salary")
    salaries = postings.select("dataset", "pos", "salary_from")
    return (ranked.join(floors, "query_id").join(salaries, ["dataset", "pos"])
            .where(F.col("salary_from") >= F.col("min_salary"))
            .select("query_id", "rank", "pos", "score", "salary_from"))


def query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries = read_table(spark, tables_dir, "job_queries")
    return sr.query_terms(sr.query_tokens(queries))


def query_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    vocab = ix.fit_index(postings).vocab
    return (sr.query_vector(sr.query_tokens(queries), vocab)
            .select("query_id", "field", "term", "tf", "weight", "qweight"))


def field_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    index = ix.fit_for_search(postings)
    qvec = sr.query_vector(sr.query_tokens(queries), index.vocab)
    return sr.field_cosine(qvec, index.searched).select("query_id", "field", "pos", "cosine")


def combine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    index = ix.fit_for_search(postings)
    tokens = sr.query_tokens(queries)
    qvec = sr.query_vector(tokens, index.vocab)
    valid = sr.query_validity(queries, tokens, qvec, postings).where(F.col("reason").isNull())
    return sr.combine_scores(valid, qvec, index.searched).select("query_id", "pos", "score")


def invalid_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    queries, postings = _inputs(spark, tables_dir)
    vocab = ix.fit_index(postings).vocab
    tokens = sr.query_tokens(queries)
    qvec = sr.query_vector(tokens, vocab)
    return (sr.query_validity(queries, tokens, qvec, postings)
            .where(F.col("reason").isNotNull()).select("query_id", "reason", "field"))


def query_term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of query tokens each dataset's vocabulary knows, per field and analyser."""
    queries, postings = _inputs(spark, tables_dir)
    return sr.term_coverage(queries, ix.fit_index(postings).vocab)


def compare_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results whose rank differs between the newest and the second newest published index of their dataset.

    Every query is answered from both indexes in one job.  Results are matched by
    url, each at its best rank.  Datasets with a single published index are left out.
    """
    table = lambda name: read_table(spark, tables_dir, name)
    latest = Window.partitionBy("dataset").orderBy(F.desc("published_at"), F.desc("snapshot_id"))
    pairs = (table("index_snapshots").where("published_at is not null").withColumn("n", F.row_number().over(latest)).where("n <= 2")
             .groupBy("dataset").agg(F.max(F.when(F.col("n") == 2, F.col("snapshot_id"))).alias("old_snapshot_id"),
                                     F.max(F.when(F.col("n") == 1, F.col("snapshot_id"))).alias("new_snapshot_id"))
             .where("old_snapshot_id is not null"))
    # Each snapshot is a corpus of its own, and each query is put to both corpora of its dataset.
    corpora = pairs.select(F.explode(F.array("old_snapshot_id", "new_snapshot_id")).alias("snapshot_id"))
    corpus = F.col("snapshot_id").cast("string").alias("dataset")
    of_corpora = lambda name: table(name).join(corpora, "snapshot_id")
    index = ix.TfidfIndex(vocab=of_corpora("snapshot_vocabulary").select(corpus, "field", "term", "df", "idf"),
                          weights=of_corpora("snapshot_weights").select(corpus, "field", "term", "pos", "weight"), stats=None)
    postings = of_corpora("snapshot_postings").drop("dataset").select(corpus, "*")
    asked = table("job_queries").join(pairs, "dataset")
    put = asked.withColumn("snapshot_id", F.explode(F.array("old_snapshot_id", "new_snapshot_id"))) \
        .select(F.struct("query_id", "snapshot_id", "old_snapshot_id", "new_snapshot_id").alias("query_id"), corpus,
                *INDEXED_FIELDS, "min_salary")
    found = sr.search(put, postings, index)
    side = lambda name: F.min(F.when(F.col("query_id.snapshot_id") == F.col(f"query_id.{name}_snapshot_id"), F.col("rank")))
    ranks = found.groupBy("query_id.query_id", "url", "query_id.old_snapshot_id", "query_id.new_snapshot_id") \
        .agg(side("old").alias("old_rank"), side("new").alias("new_rank"))
    return (ranks.where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
            .select("query_id", "url", "old_snapshot_id", "new_snapshot_id", "old_rank", "new_rank"))


def new_posting_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After all stored crawls are ingested, the results of every stored query that a crawl has added.

    A master row keeps the crawl that added it through merges and caps.  Only
    datasets with added rows are indexed and searched.
    """
    with shuffles_dropped(spark):
        ingested = run_ingest(spark, tables_dir)
    master = store.read_partitioned(spark, ingested.master, "dataset")
    added = materialize(master.where("crawl_id is not null").select("dataset", "pos", "crawl_id"), "added-postings")
    changed = materialize(added.select("dataset").distinct(), "changed-datasets")
    queries = read_table(spark, tables_dir, "job_queries").join(changed, "dataset", "left_semi")
    found = sr.search(queries, master.join(changed, "dataset", "left_semi"))
    return (found.join(queries.select("query_id", "dataset"), "query_id").join(added, ["dataset", "pos"])
            .select("query_id", "rank", "crawl_id", F.col("pos").alias("row_no"), "score", "company_name", "job_name",
                    "salary_from", "salary_to", "url"))


def search_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the stored queries from the newest published index of each dataset; nothing is fitted.

    Stored idf and weights are used as they are.  A snapshot without
    ``published_at`` was never published and isn't searched.
    """
    table = lambda name: read_table(spark, tables_dir, name)
    newest = (table("index_snapshots").where("published_at is not null").groupBy("dataset")
              .agg(F.max(F.struct("published_at", "snapshot_id")).alias("s")).select("dataset", F.col("s.snapshot_id").alias("snapshot_id")))
    of_newest = lambda name: table(name).join(F.broadcast(newest), "snapshot_id")  # one row per dataset
    postings = of_newest("snapshot_postings")
    index = ix.TfidfIndex(vocab=of_newest("snapshot_vocabulary").select("dataset", "field", "term", "df", "idf"),
                          weights=of_newest("snapshot_weights").select("dataset", "field", "term", "pos", "weight"), stats=None)
    queries = table("job_queries")
    found = sr.search(queries, postings, index)
    return (found.join(queries.select("query_id", "dataset"), "query_id").join(newest, "dataset")
            .select("query_id", "rank", "snapshot_id", "pos", "score", "company_name", "job_name", "salary_from", "salary_to", "url"))


def search_approximate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten per query among the postings that match every supplied field; returned scores are exact."""
    queries, postings = _inputs(spark, tables_dir)
    return sr.matching_top_k(queries, postings)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), over the stored tables registered as views under
# their own names.  Each constant states independently what one job above
# returns, naively (every posting ranked for every query); the tests
# compare the jobs with it, and the jobs never run it.
# --------------------------------------------------------------------------

SEARCH_CTES = f"""{INDEX_CTES},
q_fields AS (
  {fields_union_sql("job_queries", "query_id, dataset", True)}
),
q_tokens AS (
  SELECT query_id, dataset, field, regexp_extract_all(text, '{TOKEN_RE}') AS tokens FROM q_fields
),
q_tf AS (
  SELECT query_id, dataset, field, term, count(*) / any_value(n_tokens) AS tf
  FROM (SELECT query_id, dataset, field, len(tokens) AS n_tokens, unnest(tokens) AS term FROM q_tokens)
  GROUP BY query_id, dataset, field, term
),
q_vec AS (
  SELECT q.query_id, q.dataset, q.field, q.term, q.tf, q.tf * v.idf AS weight
  FROM q_tf q JOIN vocab v USING (dataset, field, term)
),
q_unit AS (
  SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY query_id, field)) AS qweight FROM q_vec
),
supplied AS (SELECT query_id, count(*) AS n_supplied FROM q_fields GROUP BY query_id),
known AS (SELECT query_id, count(DISTINCT field) AS n_known FROM q_unit GROUP BY query_id),
valid AS (
  SELECT jq.query_id, jq.dataset, jq.min_salary, s.n_supplied
  FROM job_queries jq JOIN supplied s USING (query_id) JOIN known k USING (query_id)
  WHERE k.n_known = s.n_supplied AND jq.dataset IN (SELECT dataset FROM n_docs)
),
cos AS (
  SELECT q.query_id, q.field, w.pos, sum(q.qweight * w.weight) AS cosine
  FROM q_unit q JOIN weights w USING (dataset, field, term)
  GROUP BY q.query_id, q.field, w.pos
),
score AS (
  SELECT c.query_id, c.pos, product(c.cosine) AS score
  FROM cos c JOIN valid v USING (query_id)
  GROUP BY c.query_id, c.pos
  HAVING count(*) = any_value(v.n_supplied)
),
all_scores AS (
  SELECT v.query_id, v.min_salary, p.pos, p.salary_from, coalesce(s.score, 0.0) AS score
  FROM valid v JOIN postings p ON p.dataset = v.dataset
  LEFT JOIN score s ON s.query_id = v.query_id AND s.pos = p.pos
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, pos DESC) AS rank
  FROM all_scores
)"""


QUERY_VECTOR_SQL = f"WITH {SEARCH_CTES}\nSELECT query_id, field, term, tf, weight, qweight FROM q_unit"


FIELD_COSINE_SQL = f"WITH {SEARCH_CTES}\nSELECT query_id, field, pos, cosine FROM cos"


COMBINE_SCORES_SQL = f"WITH {SEARCH_CTES}\nSELECT query_id, pos, score FROM score"


TOP_K_POSTINGS_SQL = f"""WITH {SEARCH_CTES}
SELECT query_id, CAST(rank AS INTEGER) AS rank, pos, score FROM ranked WHERE rank <= 10"""


FILTER_SALARY_SQL = f"""WITH {SEARCH_CTES}
SELECT query_id, CAST(rank AS INTEGER) AS rank, pos, score, salary_from FROM ranked
WHERE rank <= 10 AND salary_from >= min_salary"""


SEARCH_POSTINGS_SQL = f"""WITH {SEARCH_CTES}
SELECT r.query_id, CAST(r.rank AS INTEGER) AS rank, r.pos, r.score, p.company_name, p.job_name,
       p.salary_from, p.salary_to, p.url
FROM ranked r JOIN valid v USING (query_id) JOIN postings p ON p.dataset = v.dataset AND p.pos = r.pos
WHERE r.rank <= 10 AND p.salary_from >= r.min_salary"""


SEARCH_NONZERO_SQL = f"""WITH {SEARCH_CTES}
SELECT query_id, CAST(rank AS INTEGER) AS rank, pos, score FROM ranked
WHERE rank <= 10 AND score <> 0 AND salary_from >= min_salary"""


SEARCH_SALARY_BEFORE_SQL = f"""WITH {SEARCH_CTES},
eligible AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, pos DESC) AS rank2
  FROM all_scores WHERE salary_from >= min_salary
)
SELECT query_id, CAST(rank2 AS INTEGER) AS rank, pos, score FROM eligible WHERE rank2 <= 10"""


# The same search with query tokens lower-cased and re-split like the index.
_VERBATIM_Q_TOKENS = f"regexp_extract_all(text, '{TOKEN_RE}') AS tokens FROM q_fields"


_INDEX_Q_TOKENS = (f"regexp_extract_all(lower(coalesce(array_to_string(regexp_extract_all(text, '{TOKEN_RE}'), ' '),"
                   f" '')), '{TERM_RE}') AS tokens FROM q_fields")


SEARCH_INDEX_ANALYZER_SQL = f"""WITH {SEARCH_CTES.replace(_VERBATIM_Q_TOKENS, _INDEX_Q_TOKENS)}
SELECT r.query_id, CAST(r.rank AS INTEGER) AS rank, r.pos, r.score
FROM ranked r JOIN valid v USING (query_id) JOIN postings p ON p.dataset = v.dataset AND p.pos = r.pos
WHERE r.rank <= 10 AND p.salary_from >= r.min_salary"""


INVALID_QUERIES_SQL = f"""WITH {SEARCH_CTES},
per_field AS (
  SELECT f.query_id, f.field,
         (SELECT count(*) FROM q_unit u WHERE u.query_id = f.query_id AND u.field = f.field) AS n_known,
         CASE f.field WHEN 'job_description' THEN 1 WHEN 'qualification' THEN 2 ELSE 3 END AS ord
  FROM q_fields f
),
first_missing AS (
  SELECT query_id, arg_min(field, ord) AS field FROM per_field WHERE n_known = 0 GROUP BY query_id
)
SELECT jq.query_id,
       CASE WHEN jq.dataset NOT IN (SELECT dataset FROM n_docs) THEN 'no_dataset'
            WHEN s.query_id IS NULL THEN 'no_field'
            ELSE 'no_known_term' END AS reason,
       CASE WHEN jq.dataset IN (SELECT dataset FROM n_docs) AND s.query_id IS NOT NULL THEN m.field END AS field
FROM job_queries jq
LEFT JOIN supplied s USING (query_id)
LEFT JOIN first_missing m USING (query_id)
WHERE jq.dataset NOT IN (SELECT dataset FROM n_docs) OR s.query_id IS NULL OR m.query_id IS NOT NULL"""


QUERY_TERMS_SQL = f"""WITH q_fields AS (
  {fields_union_sql("job_queries", "query_id, dataset", True)}
),
q_tokens AS (
  SELECT query_id, field, regexp_extract_all(text, '{TOKEN_RE}') AS tokens FROM q_fields
)
SELECT query_id, field, CAST(i AS INTEGER) AS position, tokens[i] AS token, CAST(len(tokens) AS INTEGER) AS n_tokens
FROM q_tokens, range(1, len(tokens) + 1) AS t(i)
UNION ALL
SELECT query_id, field, 0, NULL, 0 FROM q_tokens WHERE len(tokens) = 0"""


SEARCH_FROBENIUS_SQL = f"""WITH {SEARCH_CTES},
nonempty AS (SELECT dataset, field, count(*) AS n_nonempty FROM doc_terms WHERE len(terms) > 0 GROUP BY ALL),
factor AS (
  SELECT f.query_id, product(1.0 / sqrt(n.n_nonempty)) AS factor
  FROM q_fields f JOIN nonempty n USING (dataset, field) GROUP BY f.query_id
)
SELECT r.query_id, CAST(r.rank AS INTEGER) AS rank, r.pos, r.score * x.factor AS score
FROM ranked r JOIN factor x USING (query_id) JOIN valid v USING (query_id)
JOIN postings p ON p.dataset = v.dataset AND p.pos = r.pos
WHERE r.rank <= 10 AND p.salary_from >= r.min_salary"""


EXPORT_RESULTS_SQL = f"""WITH {SEARCH_CTES}
SELECT r.query_id, CAST(r.rank AS INTEGER) AS rank, p.company_name, p.job_name,
       CASE WHEN p.salary_from IS NOT NULL AND p.salary_to IS NOT NULL
            THEN CAST(p.salary_from AS VARCHAR) || '~' || CAST(p.salary_to AS VARCHAR) END AS salary,
       p.url
FROM ranked r JOIN valid v USING (query_id) JOIN postings p ON p.dataset = v.dataset AND p.pos = r.pos
WHERE r.rank <= 10 AND p.salary_from >= r.min_salary"""


SEARCH_WITH_DICTIONARY_SQL = f"""WITH {DICTIONARY_CTES},
{SEARCH_CTES.replace(f"'{TOKEN_RE}'", DICTIONARY_TOKEN_SQL)}
SELECT r.query_id, CAST(r.rank AS INTEGER) AS rank, r.pos, r.score
FROM ranked r JOIN valid v USING (query_id) JOIN postings p ON p.dataset = v.dataset AND p.pos = r.pos
WHERE r.rank <= 10 AND p.salary_from >= r.min_salary"""

QUERY_TERM_COVERAGE_SQL = f"""WITH {INDEX_CTES},
q_fields AS (
  {fields_union_sql("job_queries", "query_id, dataset", True)}
),
q_tokens AS (
  SELECT dataset, field, regexp_extract_all(text, '{TOKEN_RE}') AS verbatim_tokens,
         regexp_extract_all(lower(array_to_string(regexp_extract_all(text, '{TOKEN_RE}'), ' ')), '{TERM_RE}')
           AS index_tokens
  FROM q_fields
),
q_all AS (
  SELECT dataset, field, 'verbatim' AS analyzer, unnest(verbatim_tokens) AS term FROM q_tokens
  UNION ALL
  SELECT dataset, field, 'index' AS analyzer, unnest(index_tokens) AS term FROM q_tokens
)
SELECT q.dataset, q.field, q.analyzer, count(*) AS n_tokens, count(v.term) AS n_known,
       count(v.term) / count(*) AS known_share
FROM q_all q LEFT JOIN vocab v ON v.dataset = q.dataset AND v.field = q.field AND v.term = q.term
GROUP BY q.dataset, q.field, q.analyzer"""

# Query name -> reference SQL, for the jobs of this module that have one.
REFERENCE_SQL = {
    "query_term_coverage": QUERY_TERM_COVERAGE_SQL,
    "query_terms": QUERY_TERMS_SQL,
    "query_vector": QUERY_VECTOR_SQL,
    "field_cosine": FIELD_COSINE_SQL,
    "combine_scores": COMBINE_SCORES_SQL,
    "top_k_postings": TOP_K_POSTINGS_SQL,
    "filter_salary": FILTER_SALARY_SQL,
    "search_postings": SEARCH_POSTINGS_SQL,
    "search_nonzero": SEARCH_NONZERO_SQL,
    "search_salary_before": SEARCH_SALARY_BEFORE_SQL,
    "search_index_analyzer": SEARCH_INDEX_ANALYZER_SQL,
    "invalid_queries": INVALID_QUERIES_SQL,
    "search_frobenius": SEARCH_FROBENIUS_SQL,
    "export_results": EXPORT_RESULTS_SQL,
    "search_with_dictionary": SEARCH_WITH_DICTIONARY_SQL,
}
