"""Duplicates and source mixing against plain loops over small tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from jobscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from jobscope.llm.mixing import mix_sources, repeat_documents
from jobscope.llm.ngram_join import similar_texts

# Made-up texts: copies, near copies, odd letters, nulls; columns named like those the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, size string, component string, _digest int, n int"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", 1, 2) for r in rows], SCHEMA).repartition(5)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def documents(seed=1, n=240):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = rng.choices(vocabulary, k=60)  # a passage in many documents
    base = rng.choices(vocabulary, k=150)  # many near copies of one text
    rows = [(0, None, "a"), (1, "", None), (2, "É Zz", "b"), (3, "é zz", "b"), (4, "É ZZ", None), (5, " \t\n", "a"),
            (6, "one two", "b"), (7, "ONE  two", "a"), (8, "w " * 30_000, "long")]
    for i in range(len(rows), n):
        kind = rng.random()
        if kind < 0.3:
            words = list(base)
            for _ in range(rng.randrange(6)):
                words[rng.randrange(150)] = rng.choice(vocabulary)
        elif kind < 0.5:
            words = rng.choices(vocabulary, k=rng.randrange(80)) + shared
        else:
            words = rng.choices(vocabulary, k=rng.randrange(1, 60))
        rows.append((i, " ".join(words), rng.choice(["a", "a", "a", "b", "c", None])))
        if rng.random() < 0.1 and i + 1 < n:
            rows[-1] = (i, rows[-2][1], rows[-1][2])
    return rows


@pytest.mark.parametrize("fan_in", [2, 64])
def test_exact_duplicates(spark, fan_in):
    rows = documents()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[lowered(text)].append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(table(spark, rows), fan_in=fan_in).collect()}
    assert got == expected


def test_repeated_rows_leave_one(spark):
    rows = [(1, "same", "a"), (1, "same", "a"), (2, "other", "a"), (2, "other", "a")]
    assert sorted(r.kept for r in exact_duplicates(table(spark, rows)).collect()) == [False, False, True, True]
    docs = table(spark, rows)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2]


def test_every_text_stays_where_ids_repeat_or_are_missing(spark):
    rows = [(5, "b", "s"), (5, "a", "s"), (7, "B", "s"), (None, "b", "s"), (None, "c", "s"), (None, "c", "s"), (8, "d", "s"), (9, "d", "s")]
    for order in (rows, rows[::-1]):
        left = drop_exact_duplicates(table(spark, order).coalesce(1))
        assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "c"), (5, "a"), (7, "B"), (9, "d")]


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_texts(spark, words, percent):
    rows = documents(seed=words, n=400)
    sets = {}
    for i, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(w)} if 0 < len(w) < words else set(zip(*(w[k:] for k in range(words))))
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(table(spark, rows), words, percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    assert len({c for _, c in got.values()}) < len(rows) - 20


def test_mix(spark):
    rows = documents()
    docs = table(spark, rows)
    got = mix_sources(docs).collect()
    size = {i: len((t or "").split()) for i, t, _ in rows}
    of = {i: s for i, _, s in rows}
    total, whole = Counter(), sum(size.values())
    for i, n in size.items():
        total[of[i]] += n
    weights = {s: k % 3 + 1 for k, s in enumerate([*sorted(s for s in total if s), None])}
    capped, target = set(), {}
    while True:  # clamp and share again until nothing is above its limit
        free = whole - sum(3 * total[s] for s in capped)
        target = {s: 3 * total[s] if s in capped else free * w / sum(v for t, v in weights.items() if t not in capped)
                  for s, w in weights.items()}
        above = {s for s in target if target[s] > 3 * total[s]}
        if not above:
            break
        capped |= above
    taken = Counter()
    for r in got:
        assert (r["size"], r.source_size) == (size[r.doc_id], total[of[r.doc_id]])
        assert r.target == pytest.approx(target[of[r.doc_id]])
        assert r.taken <= 3 * r["size"] and (not r["size"] or r.taken % r["size"] == 0)
        taken[of[r.doc_id]] += r.taken
    for s in taken:
        left = target[s] - taken[s]
        once_more = {r.doc_id for r in got if of[r.doc_id] == s and r["size"] and r.taken > target[s] // total[s] * r["size"]}
        assert -1e-6 <= left < min((n for i, n in size.items() if n and of[i] == s and i not in once_more), default=1)
    assert sorted(got) == sorted(mix_sources(docs.repartition(3)).collect())
    repeated = Counter(r.doc_id for r in repeat_documents(docs).collect())
    assert all(repeated[r.doc_id] == r.taken // r["size"] for r in got if r["size"])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert [f(docs).count() for f in (exact_duplicates, drop_exact_duplicates, similar_texts, mix_sources, repeat_documents)] == [0] * 5
