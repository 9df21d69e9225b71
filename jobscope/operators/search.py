"""Multi-field TF-IDF search: a whole table of queries answered in one job.

For each query, every supplied field (not null, not '') is tokenised, turned
into a unit-length TF-IDF vector against the field's vocabulary, and matched
with the stored posting weights of the same terms.  A
posting's score is the product of its per-field cosines; a field without any
shared term makes the product zero.  The ten best postings of the query's
dataset are kept (zero scores fill the list), then the salary floor applies.

Plan shape: blocks of postings meet bands of queries (:mod:`.matches`), so only
the `k` best postings per query and block are shuffled, never a row for each
query and posting; a window whose limit Spark applies before the shuffle
(``WindowGroupLimit``) then merges them with the zero scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions import text as tx
from jobscope.operators.index import AskedWeights, TfidfIndex, fit_for_search
from jobscope.operators.matches import all_matches, best_matches
from jobscope.schema import INDEXED_FIELDS
from jobscope.session import materialize

# Scores are rounded to this many places before ranking, so that sums taken
# in a different order cannot reorder near-equal postings.
SCORE_DIGITS = 12

ANALYZERS = ("verbatim", "index")


def query_fields(queries: DataFrame, fields: Sequence[str] = INDEXED_FIELDS) -> DataFrame:
    """``(query_id, dataset, field, text)`` for every supplied query field."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])
    return (queries.select("query_id", "dataset", F.inline(pairs))
            .where(tx.is_supplied(F.col("text"))))


def query_tokens(queries: DataFrame, analyzer: str = "verbatim", dictionary: Iterable[str] = (),
                 fields: Sequence[str] = INDEXED_FIELDS) -> DataFrame:
    """``(query_id, dataset, field, tokens)`` per supplied field.

    ``verbatim`` keeps the analyser's nouns as they are (case, width and
    one-character tokens kept); ``index`` lower-cases and re-splits them like
    the index does, so Latin words such as "Python" can match.
    """
    if analyzer not in ANALYZERS:
        raise ValueError(f"analyzer must be one of {ANALYZERS}")
    dictionary = tuple(dictionary)
    tokens = tx.tokenize(F.col("text"), dictionary)
    if analyzer == "index":
        tokens = tx.index_terms(tokens)
    return query_fields(queries, fields).select("query_id", "dataset", "field", tokens.alias("tokens"))


def query_terms(tokens: DataFrame) -> DataFrame:
    """``(query_id, field, position, token, n_tokens)``; a tokenless field gives one null row."""
    return tokens.select(
        "query_id", "field", F.size("tokens").cast("int").alias("n_tokens"),
        F.posexplode_outer("tokens").alias("p", "token"),
    ).select("query_id", "field",
             F.when(F.col("token").isNull(), F.lit(0)).otherwise(F.col("p") + 1).cast("int").alias("position"),
             "token", "n_tokens")


def _bucket(table: DataFrame | AskedWeights) -> list[str]:
    """The column of term buckets, which only stored indexes have."""
    return [] if isinstance(table, AskedWeights) else [c for c in table.columns if c == "bucket"]


def query_vector(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(query_id, dataset, field, term, tf, weight, qweight)`` over known terms.

    ``tf`` divides by all tokens of the field, unknown ones included; the
    vector is scaled to unit length after unknown terms are dropped.  Terms of a
    stored vocabulary keep their ``bucket``.
    """
    bucket = _bucket(vocab)
    tf = (tokens.select("query_id", "dataset", "field", F.size("tokens").alias("n_tokens"),
                        F.explode("tokens").alias("term"))
          .groupBy("query_id", "dataset", "field", "term")
          .agg((F.count(F.lit(1)) / F.first("n_tokens")).alias("tf")))
    known = tf.join(vocab.select("dataset", "field", "term", "idf", *bucket), ["dataset", "field", "term"])
    weighted = known.select("query_id", "dataset", "field", "term", "tf",
                            (F.col("tf") * F.col("idf")).alias("weight"), *bucket)
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("query_id", "field")))
    return weighted.withColumn("qweight", F.col("weight") / norm)


def query_validity(queries: DataFrame, tokens: DataFrame, qvec: DataFrame, postings: DataFrame,
                   fields: Sequence[str] = INDEXED_FIELDS) -> DataFrame:
    """``(query_id, dataset, min_salary, n_supplied, reason, field)`` for every query.

    ``reason`` is null for a query that can be answered; otherwise
    ``no_dataset``, ``no_field`` or ``no_known_term`` (``field`` then names
    the first supplied field without a vocabulary term).
    """
    datasets = postings.select("dataset").distinct().withColumn("has_dataset", F.lit(True))
    supplied = tokens.groupBy("query_id").agg(
        F.collect_set("field").alias("supplied"))
    known = qvec.select("query_id", "field").distinct().groupBy("query_id").agg(
        F.collect_set("field").alias("known"))
    q = (queries.select("query_id", "dataset", "min_salary")
         .join(datasets, "dataset", "left")
         .join(supplied, "query_id", "left")
         .join(known, "query_id", "left"))
    sup = F.coalesce(F.col("supplied"), F.array().cast("array<string>"))
    kno = F.coalesce(F.col("known"), F.array().cast("array<string>"))
    missing = F.filter(F.array(*[F.lit(f) for f in fields]),
                       lambda f: F.array_contains(sup, f) & ~F.array_contains(kno, f))
    reason = (F.when(F.col("has_dataset").isNull(), F.lit("no_dataset"))
              .when(F.size(sup) == 0, F.lit("no_field"))
              .when(F.size(missing) > 0, F.lit("no_known_term")))
    return q.select("query_id", "dataset", "min_salary", F.size(sup).alias("n_supplied"),
                    reason.alias("reason"),
                    F.when(reason == "no_known_term", F.get(missing, 0)).alias("field"))


def field_cosine(qvec: DataFrame, weights: DataFrame | AskedWeights, fields: Sequence[str] = INDEXED_FIELDS) -> DataFrame:
    """``(query_id, dataset, field, pos, cosine)`` for postings sharing a term.

    Each field of a query is matched as a query of its own.
    """
    bucket = _bucket(qvec) if _bucket(weights) else []
    asked = materialize(qvec.select(F.struct("query_id", "field").alias("query_id"), "dataset", F.lit(0).alias("min_salary"),
                                    "field", "term", "qweight", *bucket), "query-terms")
    return (all_matches(asked, weights, fields)
            .select("query_id.query_id", "dataset", "query_id.field", "pos", F.col("score").alias("cosine")))


def combine_scores(valid: DataFrame, qvec: DataFrame, weights: DataFrame | AskedWeights,
                   fields: Sequence[str] = INDEXED_FIELDS) -> DataFrame:
    """``(query_id, dataset, pos, score)`` for postings matching every supplied field."""
    bucket = _bucket(qvec) if _bucket(weights) else []
    known = qvec.groupBy("query_id").agg(F.count_distinct("field").alias("n_supplied"))
    whole = valid.select("query_id", "n_supplied").join(known, ["query_id", "n_supplied"])
    asked = materialize(qvec.join(whole, "query_id").select("query_id", "dataset", F.lit(0).alias("min_salary"),
                                                            "field", "term", "qweight", *bucket), "query-terms")
    return all_matches(asked, weights, fields).select("query_id", "dataset", "pos", "score")


def newest_postings(postings: DataFrame, k: int, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """The `k` highest-``pos`` postings per group: the zero-score fill of a ranking."""
    w = Window.partitionBy(*by).orderBy(F.desc("pos"))
    return (postings.select(*by, "pos").withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= k).drop("rn"))


def _zero_fill(valid: DataFrame, postings: DataFrame, k: int, salary_before: bool) -> DataFrame:
    """Zero-score candidates per valid query: ``(query_id, dataset, pos)``.

    Ranking every posting of a dataset equals ranking the positive scores
    together with the `k` newest postings at score zero, so no query is ever
    paired with the whole dataset.  With the salary floor applied first, the
    newest `k` postings of each exact salary are enough to find the newest
    `k` above any floor, which bounds the fill by distinct salaries.
    """
    if not salary_before:
        fill = newest_postings(postings, k)
        return valid.select("query_id", "dataset").join(fill, "dataset")
    per_salary = newest_postings(postings.where(F.col("salary_from").isNotNull()), k,
                                 by=("dataset", "salary_from"))
    floors = valid.select("dataset", "min_salary").distinct()
    cand = (floors.join(per_salary, "dataset")
            .where(F.col("salary_from") >= F.col("min_salary")))
    w = Window.partitionBy("dataset", "min_salary").orderBy(F.desc("pos"))
    cand = cand.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    return (valid.select("query_id", "dataset", "min_salary")
            .join(cand.select("dataset", "min_salary", "pos"), ["dataset", "min_salary"])
            .select("query_id", "dataset", "pos"))


def rank_postings(valid: DataFrame, qvec: DataFrame, weights: DataFrame | AskedWeights, postings: DataFrame,
                  k: int = 10, salary_before: bool = False,
                  fields: Sequence[str] = INDEXED_FIELDS, digits: int = SCORE_DIGITS) -> DataFrame:
    """``(query_id, dataset, rank, pos, score, min_salary)``: the top `k` per valid query.

    Ranks by score rounded to `digits` places descending, then ``pos``
    descending, over every posting of the query's dataset (zero scores
    included).
    """
    valid = valid.where(F.col("reason").isNull()).select("query_id", "dataset", "min_salary")
    bucket = _bucket(qvec) if _bucket(weights) else []
    asked = materialize(qvec.select("query_id", "field", "term", "qweight", *bucket).join(valid, "query_id"), "query-terms")
    salaries = postings.select("dataset", "pos", "salary_from") if salary_before else None
    matches = best_matches(asked, weights, k, fields, digits, salaries)
    zeros = (_zero_fill(valid, postings, k, salary_before).join(valid, ["query_id", "dataset"])
             .select("query_id", "dataset", "min_salary", "pos", F.lit(0.0).alias("score")))
    scored = (matches.unionByName(zeros).groupBy("query_id", "dataset", "min_salary", "pos")
              .agg(F.max("score").alias("score")))
    w = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", digits)), F.desc("pos"))
    return (scored.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("query_id", "dataset", F.col("rank").cast("int").alias("rank"), "pos", "score",
                    "min_salary"))


def frobenius_factor(valid: DataFrame, tokens: DataFrame, stats: DataFrame) -> DataFrame:
    """``(query_id, factor)``: product of ``1 / sqrt(n_nonempty)`` over supplied fields."""
    per_field = (tokens.select("query_id", "dataset", "field")
                 .join(stats.select("dataset", "field", "n_nonempty"), ["dataset", "field"])
                 .groupBy("query_id")
                 .agg(F.product(F.lit(1.0) / F.sqrt(F.col("n_nonempty").cast("double"))).alias("factor")))
    return valid.select("query_id").join(per_field, "query_id")


def top_k(queries: DataFrame, postings: DataFrame, index: TfidfIndex | None = None, *, k: int = 10,
          analyzer: str = "verbatim", dictionary: Iterable[str] = (),
          fields: Sequence[str] = INDEXED_FIELDS) -> DataFrame:
    """``(query_id, rank, pos, score)``: the top `k` per valid query, before any salary filter."""
    dictionary = tuple(dictionary)
    if index is None:
        index = fit_for_search(postings, fields, dictionary)
    tokens = query_tokens(queries, analyzer, dictionary, fields)
    qvec = query_vector(tokens, index.vocab)
    valid = query_validity(queries, tokens, qvec, postings, fields)
    return (rank_postings(valid, qvec, index.searched, postings, k, fields=fields)
            .select("query_id", "rank", "pos", "score"))


def attach_postings(ranked: DataFrame, postings: DataFrame) -> DataFrame:
    """Fetch the reported posting columns for ranked ``(dataset, pos)`` hits."""
    cols = postings.select("dataset", "pos", "company_name", "job_name", "salary_from", "salary_to", "url")
    return ranked.join(cols, ["dataset", "pos"])


def search(queries: DataFrame, postings: DataFrame, index: TfidfIndex | None = None, *,
           k: int = 10, salary_filter: str = "after", analyzer: str = "verbatim",
           dictionary: Iterable[str] = (), norm: str = "cosine", include_zero: bool = True,
           fields: Sequence[str] = INDEXED_FIELDS) -> DataFrame:
    """Answer every row of `queries` against the postings of its dataset.

    Returns ``(query_id, rank, pos, score, company_name, job_name,
    salary_from, salary_to, url)``.

    * ``salary_filter="after"`` drops hits below ``min_salary`` after the
      top `k` is cut (ranks keep their gaps); ``"before"`` ranks only
      postings that pass the floor, so `k` slots can fill.  A null salary
      never passes.
    * ``analyzer``: see :func:`query_tokens`.
    * ``norm="frobenius"`` reports each field cosine divided by the square
      root of the field's non-empty postings; ranking is unchanged.
    * ``include_zero=False`` drops zero-score rows before the salary filter.
    """
    if salary_filter not in ("after", "before"):
        raise ValueError("salary_filter must be 'after' or 'before'")
    if norm not in ("cosine", "frobenius"):
        raise ValueError("norm must be 'cosine' or 'frobenius'")
    dictionary = tuple(dictionary)
    if index is None:
        index = fit_for_search(postings, fields, dictionary)
    tokens = query_tokens(queries, analyzer, dictionary, fields)
    qvec = query_vector(tokens, index.vocab)
    valid = query_validity(queries, tokens, qvec, postings, fields)
    ranked = rank_postings(valid, qvec, index.searched, postings, k,
                           salary_before=(salary_filter == "before"), fields=fields)
    if not include_zero:
        ranked = ranked.where(F.col("score") != 0.0)
    if norm == "frobenius":
        factor = frobenius_factor(valid.where(F.col("reason").isNull()), tokens, index.stats)
        ranked = (ranked.join(factor, "query_id")
                  .withColumn("score", F.col("score") * F.col("factor")).drop("factor"))
    hits = attach_postings(ranked, postings)
    if salary_filter == "after":
        hits = hits.where(F.col("salary_from") >= F.col("min_salary"))
    return hits.select("query_id", "rank", "pos", "score", "company_name", "job_name",
                       "salary_from", "salary_to", "url")


def export_results(results: DataFrame) -> DataFrame:
    """Report rows: company, title, ``from~to`` salary text and URL in rank order."""
    salary = F.when(F.col("salary_from").isNotNull() & F.col("salary_to").isNotNull(),
                    F.concat_ws("~", F.col("salary_from").cast("string"), F.col("salary_to").cast("string")))
    return (results.select("query_id", "rank", "company_name", "job_name", salary.alias("salary"), "url")
            .orderBy("query_id", "rank"))


def term_coverage(queries: DataFrame, vocab: DataFrame, dictionary: Iterable[str] = (),
                  fields: Sequence[str] = INDEXED_FIELDS) -> DataFrame:
    """``(dataset, field, analyzer, n_tokens, n_known, known_share)`` over all query tokens.

    For each analyser, every token of every supplied query field is looked up
    in its dataset's vocabulary for that field.  A low share under
    ``verbatim`` against a high one under ``index`` means users type Latin
    terms in a case or width the index does not keep.  One aggregation per
    (dataset, field, analyser), combined map-side; the vocabulary join is on
    the full term key, so no group holds a dataset's tokens.
    """
    per_analyzer = []
    for analyzer in ANALYZERS:
        tokens = query_tokens(queries, analyzer, dictionary, fields)
        per_analyzer.append(tokens.select("dataset", "field", F.lit(analyzer).alias("analyzer"),
                                          F.explode("tokens").alias("term")))
    toks = per_analyzer[0].unionByName(per_analyzer[1])
    known = vocab.select("dataset", "field", "term", F.lit(1).alias("_known"))
    return (toks.join(known, ["dataset", "field", "term"], "left")
            .groupBy("dataset", "field", "analyzer")
            .agg(F.count(F.lit(1)).alias("n_tokens"), F.count("_known").alias("n_known"))
            .select("dataset", "field", "analyzer", "n_tokens", "n_known",
                    (F.col("n_known") / F.col("n_tokens")).alias("known_share")))


def matching_top_k(queries: DataFrame, postings: DataFrame, index: TfidfIndex | None = None, *,
                   k: int = 10, fields: Sequence[str] = INDEXED_FIELDS) -> DataFrame:
    """``(query_id, rank, pos, score)``: the top `k` among the postings that match every supplied field.

    The scores and order of :func:`top_k` without its zero scores: a query with
    fewer than `k` matches gives fewer rows, and no posting is looked up to fill
    the ranking.
    """
    if index is None:
        index = fit_for_search(postings, fields)
    tokens = query_tokens(queries, "verbatim", (), fields)
    qvec = materialize(query_vector(tokens, index.vocab), "query-terms")
    valid = query_validity(queries, tokens, qvec, postings, fields).where(F.col("reason").isNull())
    asked = materialize(qvec.join(valid.select("query_id", "min_salary"), "query_id"), "valid-query-terms")
    w = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", SCORE_DIGITS)), F.desc("pos"))
    return (best_matches(asked, index.searched, k, fields, SCORE_DIGITS)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "pos", "score"))
