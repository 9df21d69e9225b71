"""Text and index jobs over the master table: ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions import text as tx
from jobscope.operators import index as ix
from jobscope.operators import lexicon as lx
from jobscope.schema import INDEXED_FIELDS
from jobscope.session import new_work_dir
from jobscope.sources import csv_master, store
from jobscope.sources.tables import read_table, spread_rows

WIDTH_FIELDS = ("job_description", "qualification", "company_info", "skills")


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postings")


def user_dictionary(spark: SparkSession, tables_dir: str) -> list[str]:
    """Dictionary words, stripped, de-duplicated, longest first.

    The list is kept by hand and becomes part of the tokeniser, so it is read as a
    whole; Spark refuses one that exceeds ``spark.driver.maxResultSize``.
    """
    words = (read_table(spark, tables_dir, "user_dictionary")
             .select(F.regexp_replace("word", r"(?U)^\s+|\s+$", "").alias("word"))
             .where(F.col("word") != "").distinct())
    return tx.normalize_dictionary(r.word for r in words.collect())


def normalize_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = postings(spark, tables_dir)
    return p.select("dataset", "pos", *[tx.normalize_width(F.col(c)).alias(c) for c in WIDTH_FIELDS])


def _token_rows(tokens: DataFrame) -> DataFrame:
    """One row for each token.

    For a plain ``posexplode``, Spark filters empty arrays out first, which tokenises
    every text a second time.
    """
    return (tokens.select("dataset", "pos", "field", F.posexplode_outer("tokens").alias("p", "token")).where("p is not null")
            .select("dataset", "pos", "field", (F.col("p") + 1).cast("int").alias("position"), "token"))


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _token_rows(ix.field_tokens(postings(spark, tables_dir)))


def tokenize_with_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    words = user_dictionary(spark, tables_dir)
    return _token_rows(ix.field_tokens(postings(spark, tables_dir), dictionary=words))


def dictionary_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound words that the analyser splits, with the postings and queries that use them.

    A compound is two successive tokens written together.  Words already in the
    user dictionary are left out.  Each row counts a word once, so only distinct
    words leave it, and they are summed before they are shuffled.
    """
    def words(table: str) -> DataFrame:
        found = F.array_distinct(F.concat(*[tx.compounds(F.col(f)) for f in INDEXED_FIELDS]))
        return (read_table(spark, tables_dir, table).select(F.explode(found).alias("word"))
                .select("word", F.lit(int(table == "postings")).alias("posting")))

    known = read_table(spark, tables_dir, "user_dictionary").select(F.regexp_replace("word", r"(?U)^\s+|\s+$", "").alias("word"))
    return (words("postings").union(words("job_queries")).groupBy("word")
            .agg(F.sum("posting").alias("n_postings"), F.sum(1 - F.col("posting")).alias("n_queries"))
            .where("n_postings > 0").join(known, "word", "left_anti"))


def filter_nouns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nouns of every posting field, found with a lexicon of the user dictionary and some common verbs."""
    p = postings(spark, tables_dir)
    lexicon = lx.default_lexicon(user_dictionary(spark, tables_dir))
    nouns = lx.analyse(ix.posting_fields(p), lexicon)
    return (nouns.select("dataset", "pos", "field", F.posexplode("tokens").alias("p", "t"))
            .select("dataset", "pos", "field", (F.col("p") + 1).cast("int").alias("position"),
                    F.col("t.surface").alias("token"), F.col("t.features").alias("features")))


def index_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = ix.posting_terms(postings(spark, tables_dir))
    return (terms.select("dataset", "pos", "field", F.posexplode_outer("terms").alias("p", "term")).where("p is not null")
            .select("dataset", "pos", "field", (F.col("p") + 1).cast("int").alias("position"), "term"))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.term_counts(ix.posting_terms(postings(spark, tables_dir)))


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.fit_index(postings(spark, tables_dir)).vocab


def inverse_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.idf_table(ix.fit_index(postings(spark, tables_dir)).vocab)


def index_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.fit_index(postings(spark, tables_dir)).stats


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.top_terms(ix.fit_index(postings(spark, tables_dir)).vocab, 20)


def vocabulary_size_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ix.vocabulary_size_estimate(postings(spark, tables_dir))


def run_build_index(spark: SparkSession, master: DataFrame, out_dir: str | None = None,
                    counts: DataFrame | None = None) -> str:
    """Fit the index on `master` and store it with the master snapshot; returns the folder.

    The snapshot is written first and the index is fitted on the written copy,
    so the stored weights always describe the stored rows.  The term counts
    are stored too: they are the costly part of a fit, and a later refresh
    carries them over for the rows it keeps.  `counts`, keyed by the
    snapshot's ``pos``, replaces tokenising the snapshot.
    """
    out_dir = out_dir or new_work_dir(spark, "index")
    store.partitioned_writer(master, "dataset").parquet(f"{out_dir}/postings")
    snapshot = store.read_snapshot_postings(spark, out_dir)
    if counts is None:
        counts = ix.term_counts(ix.posting_terms(spread_rows(snapshot)))
    store.write_counts(counts, out_dir)
    index = ix.fit_index(snapshot, counts=store.read_counts(spark, out_dir))
    store.write_index(index, out_dir)
    return out_dir


def build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the index of the master table; returns the stored weights."""
    root = run_build_index(spark, postings(spark, tables_dir))
    return store.read_index(spark, root).weights.select("dataset", "field", "term", "pos", "weight")


def tokenize_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the noun tokens of every posting and read the token table back."""
    p = postings(spark, tables_dir)
    tokens = p.select("dataset", "pos", "id",
                      *[tx.tokenize(F.col(f)).alias(f) for f in INDEXED_FIELDS])
    path = f"{new_work_dir(spark, 'tokens')}/tokens"
    store.write_tokens(tokens, path)
    return store.read_tokens(spark, path).select("dataset", "pos", "id", *INDEXED_FIELDS)


def master_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the master as legacy CSV files and import them back."""
    path = f"{new_work_dir(spark, 'csv')}/master"
    csv_master.write_master_csv(postings(spark, tables_dir), path)
    back = csv_master.read_master_csv(spark, path)
    return back.select("dataset", "row_no", *[c for c in back.columns if c not in ("dataset", "row_no")])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), over the stored tables registered as views under
# their own names.  Each constant states independently what one job above
# returns, naively (every posting ranked for every query); the tests
# compare the jobs with it, and the jobs never run it.
# --------------------------------------------------------------------------

# Built-in analyser and index term rule, in RE2 syntax.
TOKEN_RE = r"\p{Han}+|[\p{Katakana}ー]+|[\p{Latin}\p{Nd}_]+"


TERM_RE = r"[\p{L}\p{N}_]{2,}"


SQL_FIELDS = ("job_description", "qualification", "company_info")


def fields_union_sql(table: str, keys: str, where_supplied: bool) -> str:
    parts = []
    for f in SQL_FIELDS:
        cond = f" WHERE {f} IS NOT NULL AND {f} <> ''" if where_supplied else ""
        parts.append(f"SELECT {keys}, '{f}' AS field, {f} AS text FROM {table}{cond}")
    return "\n  UNION ALL ".join(parts)


INDEX_CTES = f"""
fields AS (
  {fields_union_sql("postings", "dataset, pos", False)}
),
doc_terms AS (
  SELECT dataset, pos, field,
         regexp_extract_all(lower(coalesce(array_to_string(regexp_extract_all(text, '{TOKEN_RE}'), ' '), '')),
                            '{TERM_RE}') AS terms
  FROM fields
),
n_docs AS (SELECT dataset, count(*) AS n FROM postings GROUP BY dataset),
tc AS (
  SELECT dataset, field, pos, term, count(*) AS n
  FROM (SELECT dataset, field, pos, unnest(terms) AS term FROM doc_terms)
  GROUP BY dataset, field, pos, term
),
vocab AS (
  SELECT t.dataset, t.field, t.term, count(*) AS df,
         ln((1.0 + any_value(n.n)) / (1.0 + count(*))) + 1 AS idf
  FROM tc t JOIN n_docs n USING (dataset)
  GROUP BY t.dataset, t.field, t.term
),
raw AS (
  SELECT tc.dataset, tc.field, tc.term, tc.pos, tc.n * v.idf AS raw
  FROM tc JOIN vocab v USING (dataset, field, term)
),
weights AS (
  SELECT dataset, field, term, pos,
         raw / sqrt(sum(raw * raw) OVER (PARTITION BY dataset, field, pos)) AS weight
  FROM raw
)"""


VOCABULARY_SQL = f"WITH {INDEX_CTES}\nSELECT dataset, field, term, df, idf FROM vocab"


TFIDF_WEIGHTS_SQL = f"WITH {INDEX_CTES}\nSELECT dataset, field, term, pos, weight FROM weights"


TERM_COUNTS_SQL = f"WITH {INDEX_CTES}\nSELECT dataset, field, pos, term, n FROM tc"


INDEX_STATS_SQL = f"""WITH {INDEX_CTES}
SELECT n.dataset, f.field, n.n AS n_docs,
       (SELECT count(*) FROM doc_terms d WHERE d.dataset = n.dataset AND d.field = f.field
          AND len(d.terms) > 0) AS n_nonempty,
       (SELECT count(*) FROM vocab v WHERE v.dataset = n.dataset AND v.field = f.field) AS n_terms
FROM n_docs n CROSS JOIN (SELECT unnest(['job_description', 'qualification', 'company_info']) AS field) f"""


TOP_TERMS_SQL = f"""WITH {INDEX_CTES}
SELECT dataset, field, rank, term, df FROM (
  SELECT dataset, field, term, df,
         row_number() OVER (PARTITION BY dataset, field ORDER BY df DESC, term ASC) AS rank
  FROM vocab) WHERE rank <= 20"""


INVERSE_DOC_FREQ_SQL = f"""WITH {INDEX_CTES}
SELECT dataset, field, df, count(*) AS n_terms, any_value(idf) AS idf FROM vocab GROUP BY dataset, field, df"""


TOKENIZE_CORPUS_SQL = f"""WITH fields AS (
  {fields_union_sql("postings", "dataset, pos", False)}
),
toks AS (SELECT dataset, pos, field, regexp_extract_all(text, '{TOKEN_RE}') AS tokens FROM fields)
SELECT dataset, pos, field, CAST(i AS INTEGER) AS position, tokens[i] AS token
FROM toks, range(1, len(tokens) + 1) AS t(i)"""


# Full-width ASCII forms U+FF01..U+FF5E and the ASCII characters 0xFEE0 lower.
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))


_ASCII = "".join(chr(c) for c in range(0x21, 0x7F)).replace("'", "''")


NORMALIZE_WIDTH_SQL = "SELECT dataset, pos, " + ", ".join(
    f"translate({c}, '{_FULL_WIDTH}', '{_ASCII}') AS {c}"
    for c in ("job_description", "qualification", "company_info", "skills")) + " FROM postings"


INDEX_TERMS_SQL = f"""WITH {INDEX_CTES}
SELECT dataset, pos, field, CAST(i AS INTEGER) AS position, terms[i] AS term
FROM doc_terms, range(1, len(terms) + 1) AS t(i)"""


MASTER_CSV_ROUNDTRIP_SQL = """SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY pos) AS row_no, pos,
       nullif(id, '') AS id, nullif(company_name, '') AS company_name, nullif(job_name, '') AS job_name,
       nullif(company_info, '') AS company_info, nullif(job_description, '') AS job_description,
       nullif(qualification, '') AS qualification, nullif(skills, '') AS skills,
       nullif(job_location, '') AS job_location, salary_from, salary_to, nullif(url, '') AS url
FROM postings"""


TOKENIZE_POSTINGS_SQL = f"""SELECT dataset, pos, id,
       regexp_extract_all(job_description, '{TOKEN_RE}') AS job_description,
       regexp_extract_all(qualification, '{TOKEN_RE}') AS qualification,
       regexp_extract_all(company_info, '{TOKEN_RE}') AS company_info
FROM postings"""


# The dictionary tokeniser as one pattern: stripped, distinct words, longest
# first and regex-escaped, tried before the built-in runs at each point.
DICTIONARY_CTES = f"""
dict_words AS (
  SELECT DISTINCT regexp_replace(word, '^[\\s\\x{{3000}}\\x{{00A0}}]+|[\\s\\x{{3000}}\\x{{00A0}}]+$', '', 'g') AS w
  FROM user_dictionary WHERE word IS NOT NULL
),
dict_pattern AS (
  SELECT coalesce(string_agg(regexp_replace(w, '([.^$|()\\[\\]{{}}*+?\\\\])', '\\\\\\1', 'g'), '|'
                             ORDER BY length(w) DESC, w) || '|', '') || '{TOKEN_RE}' AS p
  FROM dict_words WHERE w <> ''
)"""


DICTIONARY_TOKEN_SQL = "(SELECT p FROM dict_pattern)"


TOKENIZE_WITH_DICTIONARY_SQL = f"""WITH {DICTIONARY_CTES},
fields AS (
  {fields_union_sql("postings", "dataset, pos", False)}
),
toks AS (SELECT dataset, pos, field, regexp_extract_all(text, {DICTIONARY_TOKEN_SQL}) AS tokens FROM fields)
SELECT dataset, pos, field, CAST(i AS INTEGER) AS position, tokens[i] AS token
FROM toks, range(1, len(tokens) + 1) AS t(i)"""

# Query name -> reference SQL, for the jobs of this module that have one.
REFERENCE_SQL = {
    "vocabulary": VOCABULARY_SQL,
    "build_index": TFIDF_WEIGHTS_SQL,
    "term_counts": TERM_COUNTS_SQL,
    "index_stats": INDEX_STATS_SQL,
    "top_terms": TOP_TERMS_SQL,
    "inverse_doc_freq": INVERSE_DOC_FREQ_SQL,
    "tokenize_corpus": TOKENIZE_CORPUS_SQL,
    "normalize_width": NORMALIZE_WIDTH_SQL,
    "index_terms": INDEX_TERMS_SQL,
    "master_csv_roundtrip": MASTER_CSV_ROUNDTRIP_SQL,
    "tokenize_postings": TOKENIZE_POSTINGS_SQL,
    "tokenize_with_dictionary": TOKENIZE_WITH_DICTIONARY_SQL,
}
