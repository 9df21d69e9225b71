"""Part-of-speech analysis with a lexicon: the cheapest way to cut a text into known and unknown words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions import text as tx

NOUN = "名詞"
SYMBOL = "記号"
WORD_COST = 5  # a word of the default lexicon
CHARACTER_COST = 10  # each character outside the lexicon

# Verb forms that are common in postings, and the honorific prefix, with their parts of speech.
COMMON_WORDS = {"行い": "動詞", "用い": "動詞", "任せ": "動詞", "携わっ": "動詞", "取り組ん": "動詞", "お": "接頭詞,名詞接続"}


class Entry(NamedTuple):
    word: str
    features: str
    cost: int


def default_lexicon(dictionary: Sequence[str]) -> list[Entry]:
    """The user's words as nouns, and :data:`COMMON_WORDS` where the user hasn't named them."""
    features = COMMON_WORDS | dict.fromkeys(tx.normalize_dictionary(dictionary), NOUN)
    return [Entry(word, kind, WORD_COST) for word, kind in features.items()]


class Analyser:
    """Cuts texts along their least total cost; each worker builds the word automaton once."""

    def __init__(self, lexicon: Sequence[Entry]):
        self.lexicon = list(lexicon)

    def __reduce__(self):
        return Analyser, (self.lexicon,)

    @cached_property
    def _automaton(self):
        automaton = ahocorasick.Automaton()
        for entry in self.lexicon:
            automaton.add_word(entry.word, entry)
        automaton.make_automaton()
        return automaton

    def pieces(self, text: str, runs: Sequence[str]) -> list[tuple[str, str]]:
        """``(surface, features)`` of the whole text; `runs` are its built-in tokens in order.

        Runs and words that overlap are cut together.  A run that no word touches
        stays whole, and so do the characters outside of both, so most of a text
        needs no search for the least cost.
        """
        words = [(last - len(entry.word) + 1, last + 1, entry) for last, entry in self._automaton.iter(text)] if self.lexicon else []
        words.sort(key=itemgetter(0))
        out: list[tuple[str, str]] = []
        done = at = 0  # what is cut, and where the next run is looked for
        n_runs, n_words, run, word = len(runs), len(words), 0, 0
        start = text.index(runs[0]) if runs else len(text)
        while run < n_runs or word < n_words:
            first = min(start, words[word][0]) if word < n_words else start
            out += [(c, SYMBOL) for c in text[done:first]]
            if word == n_words or words[word][0] >= start + len(runs[run] if run < n_runs else ""):
                if run < n_runs:
                    out.append((runs[run], NOUN))
                    done = at = start + len(runs[run])
                    run += 1
                    start = text.index(runs[run], at) if run < n_runs else len(text)
                    continue
            end, ends, known = first, [], {}
            while True:
                if run < n_runs and (start < end or start == first):
                    at = start + len(runs[run])
                    ends.append((start - first, at - first))
                    end = max(end, at)
                    run += 1
                    start = text.index(runs[run], at) if run < n_runs else len(text)
                elif word < n_words and (words[word][0] < end or words[word][0] == first):
                    known.setdefault(words[word][0] - first, []).append(words[word][2])
                    end = max(end, words[word][1])
                    word += 1
                else:
                    break
            out += self._cut(text[first:end], ends, known)
            done = end
        return out + [(c, SYMBOL) for c in text[done:]]

    @staticmethod
    def _cut(text: str, runs: Sequence[tuple[int, int]], known: dict[int, list[Entry]]) -> list[tuple[str, str]]:
        """The cut of least cost; `runs` are bounds, and `known` has the words by where they start.

        Costs are summed from the end, so each place knows its best rest.  A
        stretch outside the lexicon may end anywhere in its run, and the best end
        so far serves every place before it.  Among equal costs the longer piece wins.
        """
        run_end = [0] * len(text)
        for start, end in runs:
            run_end[start:end] = [end] * (end - start)
        rest, choice = [0] * (len(text) + 1), [(0, "")] * len(text)
        best_end = end_cost = 0
        for i in range(len(text) - 1, -1, -1):
            if run_end[i]:
                cost = CHARACTER_COST * (i + 1) + rest[i + 1]
                if i + 1 == run_end[i] or cost < end_cost:
                    best_end, end_cost = i + 1, cost
                best = (end_cost - CHARACTER_COST * i, -best_end, NOUN)
            else:
                best = (CHARACTER_COST + rest[i + 1], -(i + 1), SYMBOL)
            for entry in known.get(i, ()):
                end = i + len(entry.word)
                if (cost := entry.cost + rest[end]) < best[0] or cost == best[0] and end >= -best[1]:
                    best = (cost, -end, entry.features)
            rest[i], choice[i] = best[0], (-best[1], best[2])
        out, at = [], 0
        while at < len(text):
            end, features = choice[at]
            out.append((text[at:end], features))
            at = end
        return out


def analyse(fields: DataFrame, lexicon: Sequence[Entry], keep: str | None = NOUN) -> DataFrame:
    """``(dataset, pos, field, tokens)``: the words of every text with their parts of speech.

    `fields` has ``dataset, pos, field, text``; ``tokens`` are structs of
    ``surface`` and ``features``.  With `keep`, only words whose surface or features
    contain it stay.  Null texts stay null.  Words outside the lexicon are cut by
    the built-in analyser, so that an empty lexicon gives its tokens.
    """
    shared = fields.sparkSession.sparkContext.broadcast(Analyser([e for e in lexicon if e.word]))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ends, surfaces, features = [0], [], []
            for text, runs in zip(part.column(3).to_pylist(), part.column(4).to_pylist()):
                for surface, kind in shared.value.pieces(text, runs) if text is not None else ():
                    if keep is None or keep in kind or keep in surface:
                        surfaces.append(surface)
                        features.append(kind)
                ends.append(len(surfaces))
            words = pa.StructArray.from_arrays([pa.array(surfaces, pa.string()), pa.array(features, pa.string())], ["surface", "features"])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words, mask=part.column(3).is_null())
            yield pa.RecordBatch.from_arrays([*part.columns[:3], tokens], ["dataset", "pos", "field", "tokens"])

    runs = fields.select("dataset", "pos", "field", "text", tx.tokenize(F.col("text")).alias("runs"))
    return runs.mapInArrow(cut, "dataset string, pos bigint, field string, tokens array<struct<surface: string, features: string>>")
