"""The lexicon analyser against every way to cut a text."""

from __future__ import annotations

import random
import re

from jobscope.functions import text as tx
from jobscope.operators.lexicon import NOUN, SYMBOL, Analyser, Entry, analyse, default_lexicon

RUN = re.compile(r"[a-c]+|[x-z]+")


def all_ways(text, runs, entries):
    """Every cut of `text` as (cost, piece lengths, pieces)."""
    if not text:
        return [(0, (), ())]
    pieces = [(e.cost, e.word, e.features) for e in entries if text.startswith(e.word)]
    if runs[0]:
        pieces += [(10 * n, text[:n], NOUN) for n in range(1, runs[0] + 1)]
    else:
        pieces.append((10, text[0], SYMBOL))
    return [(cost + rest, (-len(word), *lengths), ((word, features), *more)) for cost, word, features in pieces
            for rest, lengths, more in all_ways(text[len(word):], runs[len(word):], entries)]


def test_cheapest_cut():
    rng = random.Random(6)
    for _ in range(400):
        text = "".join(rng.choices("abcxy. ", k=rng.randrange(9)))
        words = {"".join(rng.choices("abx.", k=rng.randrange(1, 4))) for _ in range(4)}
        entries = [Entry(w, "動詞", rng.choice([5, 10, 20, 25])) for w in sorted(words)]
        left = [next((m.end() - i for m in RUN.finditer(text) if m.start() <= i < m.end()), 0) for i in range(len(text))]
        best = min(all_ways(text, left, entries), key=lambda way: way[:2])
        got = Analyser(entries).pieces(text, RUN.findall(text))
        assert [s for s, _ in got] == [s for s, _ in best[2]]


def test_verbs_are_dropped_and_an_empty_lexicon_changes_nothing(spark):
    texts = ["お客様と開発を行いAIを用い", "名詞🚀C++", "", None, "自社開発に携わった"]
    fields = spark.createDataFrame([("d", i, "f", t) for i, t in enumerate(texts)], "dataset string, pos bigint, field string, text string")
    found = {r.pos: r.tokens and [t.surface for t in r.tokens] for r in analyse(fields, default_lexicon(["C++", "自社", " "])).collect()}
    assert found == {0: ["お", "客様", "開発", "AI"], 1: ["名詞", "C++"], 2: [], 3: None, 4: ["自社", "開発"]}
    plain = {r.pos: r.tokens and [t.surface for t in r.tokens] for r in analyse(fields, []).collect()}
    assert plain == {r.pos: r.t for r in fields.select("pos", tx.tokenize(fields["text"]).alias("t")).collect()}
