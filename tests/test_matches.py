"""Searches return the best matches without forming a row for every query and posting."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from jobscope.operators.matches import all_matches, best_matches
from jobscope.operators.search import field_cosine

FIELDS = ("a", "b")


@pytest.fixture(scope="module")
def rows():
    """Invented weights and queries over a few very common terms, in two corpora."""
    rng = random.Random(7)
    weights = [(d, f, t, p, rng.choice((0.25, 0.5, 1.0))) for d in "xy" for f in FIELDS for p in range(120) for t in "klmn"
               if rng.random() < 0.6]
    asked = [(q, "xy"[q % 2], q % 5, f, t, rng.choice((0.5, 1.0))) for q in range(60) for f in FIELDS[:1 + q % 2]
             for t in rng.sample("klmnz", 1 + q % 3)]
    return weights, asked


@pytest.mark.parametrize("with_salaries", [False, True])
def test_blocks_and_bands_give_the_exact_best_matches(spark, rows, with_salaries):
    weights, asked = rows
    found = best_matches(
        spark.createDataFrame(asked, "query_id bigint, dataset string, min_salary int, field string, term string, qweight double"),
        spark.createDataFrame(weights, "dataset string, field string, term string, pos bigint, weight double"), 3, FIELDS, 12,
        spark.createDataFrame([(d, p, p % 7) for d in "xy" for p in range(0, 120, 2)], "dataset string, pos bigint, salary_from int")
        if with_salaries else None, block=150, band=7).collect()
    got = defaultdict(list)
    for r in found:
        got[r.query_id].append((round(r.score, 12), r.pos))
    by_query = defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
    floors = {q: (d, s) for q, d, s, *_ in asked}
    for q, d, _, f, t, qw in asked:
        by_query[q][f]
        for wd, wf, wt, p, w in weights:
            if (wd, wf, wt) == (d, f, t) and not (with_salaries and (p % 2 or p % 7 < floors[q][1])):
                by_query[q][f][p] += qw * w
    for q, fields in by_query.items():
        common = set.intersection(*[set(c) for c in fields.values()])
        best = sorted(((round(math.prod(c[p] for c in fields.values()), 12), p) for p in common), reverse=True)[:3]
        assert sorted(got[q], reverse=True)[:3] == best
    # Three rows for each query and block, where a join on terms gives one for nearly every posting.
    assert max(len(r) for r in got.values()) <= 3 * 4


def test_all_matches_are_found_without_a_join_on_terms(spark, rows):
    weights, asked = rows
    found = all_matches(
        spark.createDataFrame(asked, "query_id bigint, dataset string, min_salary int, field string, term string, qweight double"),
        spark.createDataFrame(weights, "dataset string, field string, term string, pos bigint, weight double"), FIELDS,
        block=150, band=7, rows=50)
    held = defaultdict(dict)
    for d, f, t, p, w in weights:
        held[d, f, t][p] = w
    cosines = defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
    for q, d, _, f, t, qw in asked:
        cosines[q][f]
        for p, w in held[d, f, t].items():
            cosines[q][f][p] += qw * w
    expected = {(q, p): math.prod(c[p] for c in fields.values())
                for q, fields in cosines.items() for p in set.intersection(*[set(c) for c in fields.values()])}
    got = [((r.query_id, r.pos), r.score) for r in found.collect()]
    assert len(got) == len(expected) and dict(got) == pytest.approx(expected)


def test_field_cosines_shuffle_no_row_for_each_match(spark, rows):
    """The aggregation of joined rows would shuffle one for every query, field and posting."""
    weights, asked = rows
    found = field_cosine(
        spark.createDataFrame(asked, "query_id bigint, dataset string, min_salary int, field string, term string, qweight double"),
        spark.createDataFrame(weights, "dataset string, field string, term string, pos bigint, weight double"), FIELDS)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan.split("Aggregate")[0]
