"""Find stretches of words that repeat with a fixed period, and cut them back to one period.

A run is a stretch whose words equal those one period further on, for at least
:data:`PERIODS` periods.  The runs are found on a grammar of the text rather than
on the text: Re-Pair replaces frequent pairs of symbols by new ones until no pair
repeats, and the symbols left are paired off to a single one.  Every run crosses
the seam between the two halves of the smallest symbol that covers it, so each
symbol is searched once, at its seam, and what is found there holds at every
place where the symbol stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import map_columns

SHORTEST = 6  # words in a run, at least
PERIODS = 4  # periods in a run, at least

_FAR = 1 << 60


@dataclass
class Grammar:
    """A sequence as rules over pairs of symbols.

    One entry for every place where a rule derives a part of the sequence: the
    part's start, the seam between the rule's two symbols, and the part's end.
    """

    rule: np.ndarray
    start: np.ndarray
    seam: np.ndarray
    end: np.ndarray


def repair(sequence: np.ndarray) -> Grammar:
    """Re-Pair in rounds: a pair is replaced wherever it is more frequent than the pairs it overlaps.

    Equal pairs get the same rule in every round.  Once no pair of symbols occurs
    twice, neighbours are paired off, so that one symbol derives the sequence.
    """
    n = len(sequence)
    symbols, starts, width = sequence, np.arange(n + 1), 2 * n + int(sequence.max(initial=0)) + 2
    rules: dict[int, int] = {}
    places = []
    while len(symbols) > 1:
        pairs, kind, counts = np.unique(symbols[:-1] * width + symbols[1:], return_inverse=True, return_counts=True)
        often, place = counts[kind], np.arange(len(kind))
        if often.max() > 1:
            rank = often * len(pairs) + kind
            new = np.concatenate(([True], rank[1:] != rank[:-1]))  # equal pairs stand side by side where a symbol repeats
            chosen = (often > 1) & ((place - np.maximum.accumulate(np.where(new, place, 0))) % 2 == 0)
            chosen[1:] &= rank[1:] >= rank[:-1]
            chosen[:-1] &= rank[:-1] >= rank[1:]
            at = np.flatnonzero(chosen)
        else:
            at = place[::2]
        used, which = np.unique(kind[at], return_inverse=True)
        names = np.array([rules.setdefault(pair, width - 1 - len(rules)) for pair in pairs[used].tolist()], np.int64)[which]
        places.append((names, starts[at], starts[at + 1], starts[at + 2]))
        symbols = symbols.copy()
        symbols[at] = names
        symbols, starts = np.delete(symbols, at + 1), np.delete(starts, at + 1)
    return Grammar(*[np.concatenate(c) for c in zip(*places)])


def _reach(words: np.ndarray, period: int, anchor: int, low: int, high: int) -> tuple[int, int]:
    """The longest stretch around `anchor`, from `low` to `high`, whose words repeat after `period`."""
    right, step = anchor, 32
    while right < high - period:
        stop = min(right + step, high - period)
        differs = words[right:stop] != words[right + period:stop + period]
        if differs.any():
            right += int(differs.argmax())
            break
        right, step = stop, step * 4
    left, step = anchor, 32
    while left > low:
        stop = max(left - step, low)
        differs = (words[stop:left] != words[stop + period:left + period])[::-1]
        if differs.any():
            left -= int(differs.argmax())
            break
        left, step = stop, step * 4
    return left, right + period


class _Seams:
    """Searches a sequence for runs that cross a seam."""

    def __init__(self, words: np.ndarray, shortest: int, periods: int):
        self.words, self.shortest, self.periods = words, shortest, periods
        kind = np.unique(words[:-1] * (int(words.max()) + 1) + words[1:], return_inverse=True)[1]
        self.kind, self.order = kind, np.argsort(kind, kind="stable")
        ordered = kind[self.order]
        self.first = np.searchsorted(ordered, np.arange(int(kind.max()) + 2))
        self.near = {}
        for steps in (1, 2):
            same = ordered[steps:] == ordered[:-steps]
            before, after = np.full(len(kind), -_FAR), np.full(len(kind), _FAR)
            before[self.order[steps:]] = np.where(same, self.order[:-steps], -_FAR)
            after[self.order[:-steps]] = np.where(same, self.order[steps:], _FAR)
            self.near[-steps], self.near[steps] = before, after

    def promising(self, start: np.ndarray, seam: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the pair of words at a seam stands three times within its symbol, as it does in every run."""
        pair, last, near = seam - 1, end - 2, self.near
        return (end - start >= self.shortest) & (
            (near[-2][pair] >= start) | (near[2][pair] <= last) | ((near[-1][pair] >= start) & (near[1][pair] <= last)))

    def runs(self, start: int, seam: int, end: int) -> list[tuple[int, int, int]]:
        """``(start, end, period)`` of the runs between `start` and `end` that cross `seam`.

        A period shows as equal distances between the places of the pair at the
        seam.  Two runs of different periods overlap by less than both periods
        together, which rules out most of the other distances once one is tried.
        """
        pair, kind = seam - 1, self.kind[seam - 1]
        places = self.order[self.first[kind]:self.first[kind + 1]]
        places = places[np.searchsorted(places, start):np.searchsorted(places, end - 1)]
        longest = (end - start) // self.periods
        left = {d for d in (pair - places[places < pair]).tolist() if d <= 2 * longest}
        right = {d for d in (places[places > pair] - pair).tolist() if d <= 2 * longest}
        twice_left, twice_right = {d for d in left if 2 * d in left}, {d for d in right if 2 * d in right}
        found, waiting = [], sorted(d for d in twice_left | twice_right | (left & right) if d <= longest)
        while waiting:
            period = waiting.pop(0)
            for anchor in [pair - period] * (period in left) + [pair] * (period in right):
                low, high = _reach(self.words, period, anchor, start, end)
                if high - low >= max(self.shortest, self.periods * period) and low < seam < high \
                        and not any(a <= low and high <= b for a, b, _ in found):
                    found.append((low, high, period))
                if high - low > 2 * period:
                    waiting = [d for d in waiting if d > high - low - period or d > seam + 1 - low - period and d in twice_left
                               or d > high - pair - period and d in twice_right]
        return found


def _stretches(ids: np.ndarray, shortest: int, periods: int) -> list[tuple[int, int]]:
    """Parts of a text outside which no run lies: every pair of words in them is frequent enough for a run."""
    alive = np.arange(len(ids) - 1)
    pairs = ids[:-1] * (int(ids.max(initial=0)) + 1) + ids[1:]
    while len(alive) >= shortest - 1:
        _, kind, counts = np.unique(pairs[alive], return_inverse=True, return_counts=True)
        kept = alive[counts[kind] >= periods - 1]
        if not len(kept):
            break
        breaks = np.flatnonzero(np.diff(kept) > 1) + 1
        bounds = np.concatenate(([0], breaks, [len(kept)]))
        long = np.diff(bounds) >= shortest - 1
        kept = kept[np.repeat(long, np.diff(bounds))]
        if len(kept) == len(alive):
            return [(int(kept[a]), int(kept[b - 1]) + 2) for a, b in zip(bounds, bounds[1:])]
        alive = kept
    return []


def _outermost(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> list[tuple[int, int, int]]:
    """The intervals that no other one of their period covers."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (int(end.max()) + 1) + end  # rises from one period to the next, so that one pass serves all
    kept = np.concatenate(([True], reach[1:] > np.maximum.accumulate(reach)[:-1]))
    return list(zip(start[kept].tolist(), end[kept].tolist(), period[kept].tolist()))


def find_runs(ids: np.ndarray, shortest: int = SHORTEST, periods: int = PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, by start and then period.

    A run has `shortest` words and `periods` periods at least (four or more), its
    period is its smallest one, and no neighbouring word would extend it.
    """
    parts = _stretches(ids, shortest, periods)
    if not parts:
        return []
    # The parts stand in one sequence; a number of its own after each keeps runs apart.
    top = int(ids.max()) + 1
    sequence = np.concatenate([np.append(ids[a:b], top + i) for i, (a, b) in enumerate(parts)])
    shift = np.repeat([a for a, _ in parts], [b - a + 1 for a, b in parts])
    shift -= np.repeat(np.cumsum([0] + [b - a + 1 for a, b in parts[:-1]]), [b - a + 1 for a, b in parts])
    grammar, seams = repair(sequence), _Seams(sequence, shortest, periods)

    starts, ends, found = [], [], []
    order = np.argsort(grammar.rule, kind="stable")
    rules, first = np.unique(grammar.rule[order], return_index=True)
    last = np.append(first[1:], len(order))
    one = order[first]
    for r in np.flatnonzero(seams.promising(grammar.start[one], grammar.seam[one], grammar.end[one])).tolist():
        place = one[r]
        base = int(grammar.start[place])
        for low, high, period in seams.runs(base, int(grammar.seam[place]), int(grammar.end[place])):
            everywhere = grammar.start[order[first[r]:last[r]]]
            starts.append(everywhere + (low - base)), ends.append(everywhere + (high - base)), found.append(period)
    if not found:
        return []
    period = np.repeat(found, [len(s) for s in starts])
    runs = _outermost(np.concatenate(starts), np.concatenate(ends), period)
    return sorted((low + int(shift[low]), high - low, period) for low, high, period in runs)


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    known = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """`words` without those that a run repeats after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST,
                  periods: int = PERIODS) -> DataFrame:
    """Periodic runs of every document, and its text with each run cut back to one period.

    Returns one row per row of `docs`: `id_col`, ``runs`` (``start``, ``length``
    and ``period`` in words, by start and then period) and ``collapsed``, the words
    left, joined by one space.  Words are split at ASCII white space and compared
    exactly.  Null, empty and blank texts have no runs and collapse to the empty
    text.  Repeated rows are handled one by one, other columns are ignored, and an
    empty table gives an empty result.
    """

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        all_runs, texts = [], []
        for text in part.column(1):
            words = (text.as_py() or "").encode().split()
            runs = find_runs(word_numbers(words), shortest, periods) if len(words) >= shortest else []
            all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            texts.append(b" ".join(collapse(words, runs)).decode())
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(all_runs, pa.list_(run)), pa.array(texts, pa.string())],
                                          ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_columns(rows, cut, f"id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string") \
        .withColumnRenamed("id", id_col)
