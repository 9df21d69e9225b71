"""Texts are tokenised once, and only words of the lexicon are weighed against each other."""

from __future__ import annotations

from jobscope.operators import lexicon as lx
from jobscope.plans import index


def test_tokenised_once(spark, sf_small):
    plan = index.tokenize_with_dictionary(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_runs_without_lexicon_words_stay_whole(monkeypatch):
    cut, seen = lx.Analyser._cut, []
    monkeypatch.setattr(lx.Analyser, "_cut", staticmethod(lambda text, *rest: seen.append(text) or cut(text, *rest)))
    analyser = lx.Analyser([lx.Entry("行い", "動詞", 5)])
    pieces = analyser.pieces("設計、運用を行います", ["設計", "運用", "行"])
    assert pieces == [("設計", lx.NOUN), ("、", lx.SYMBOL), ("運用", lx.NOUN), ("を", lx.SYMBOL), ("行い", "動詞"),
                      ("ま", lx.SYMBOL), ("す", lx.SYMBOL)]
    assert seen == ["行い"]
