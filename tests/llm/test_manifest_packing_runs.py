"""Manifest proofs, sequence packing and periodic runs against plain loops over small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobscope.llm.manifest import prove_rows
from jobscope.llm.packing import StreamEncoder, choose_cuts, pack_documents
from jobscope.llm.periodic_runs import collapse_runs, find_runs

# Made-up texts, some of them damaged on their way; columns named like those the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, arrived string, tree string, id string, siblings int"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(3)


def runs_by_comparison(words, shortest, periods):
    """Every run, found by comparing the words with themselves at every distance."""
    found = []
    for period in range(1, len(words) // periods + 1):
        place = 0
        while place < len(words) - period:
            end = place
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - place + period
            if end > place and length >= max(shortest, periods * period) and \
                    not any(s <= place and end + period <= s + n for s, n, _ in found):
                found.append((place, length, period))
            place = end + 1
    return sorted(found)


@pytest.mark.parametrize("shortest, periods", [(6, 4), (4, 4), (20, 5)])
def test_runs_equal_comparison_at_every_distance(shortest, periods):
    rng, total = random.Random(5), 0
    for _ in range(700):
        words = []
        while len(words) < rng.randrange(90):
            words += [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 9))] * rng.choice([1, 1, 2, 4, 7])
        expected = runs_by_comparison(words, shortest, periods)
        assert find_runs(np.array(words, np.int64), shortest, periods) == expected
        total += len(expected)
    assert total > 300


def test_collapse_of_odd_and_long_texts(spark):
    rows = [(1, None, "a", None), (2, "", "a", None), (3, " \t\n", "a", None), (4, "no no no no no no!", None, None),
            (5, "go no no no no no no on", None, None), (5, "go no no no no no no on", None, None),
            (6, "a b\tc " * 100_000 + "é", "b", None), (7, "x y x y", "b", None)]
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(table(spark, rows)).collect()]
    assert sorted(got) == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [], "no no no no no no!"),
                           (5, [(1, 6, 1)], "go no on"), (5, [(1, 6, 1)], "go no on"), (6, [(0, 300_000, 3)], "a b c é"),
                           (7, [], "x y x y")]
    assert collapse_runs(table(spark, rows).where("doc_id < 0")).count() == 0


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree_levels(nodes, fan_out):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + fan_out]) for i in range(0, len(levels[-1]), fan_out)])
    return levels


def branch(levels, place, fan_out):
    """For each level upward, the digests before and after a node's own among those under its parent."""
    out = []
    for level in levels[:-1]:
        first = place - place % fan_out
        out.append(("".join(level[first:place]), "".join(level[place + 1:first + fan_out])))
        place //= fan_out
    return out


@pytest.mark.parametrize("fan_out", [2, 16])
def test_proofs_equal_a_tree_built_in_a_loop(spark, fan_out):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "", "É", f"text {i}"]), rng.choice(["a"] * 8 + ["b", "é", None]), None) for i in range(300)]
    rows += [(7, "again", "a", None), (7, "again", "a", None), (300, "alone", "c", None), (301, "long " * 200_000, "b", None)]
    rows = [(i, t, s, t if i % 9 else "changed") for i, t, s, _ in rows]
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, text, source, arrived in rows:
        groups[source].append((i, sha(written(i), written(text)), sha(written(i), written(arrived))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_levels([leaf for _, leaf, _ in sorted(groups[s])], fan_out) for s in order}
    top = tree_levels([trees[s][-1][0] for s in order], fan_out)
    expected = []
    for number, source in enumerate(order):
        for place, (i, leaf, arrived) in enumerate(sorted(groups[source])):
            siblings = branch(trees[source], place, fan_out) + branch(top, number, fan_out)
            for before, after in siblings:
                arrived = sha(before, arrived, after)
            expected.append((i, leaf, trees[source][-1][0], top[-1][0], siblings, arrived, i % 9 > 0))

    docs = table(spark, rows).withColumnRenamed("arrived", "digest")
    got = prove_rows(docs, ["doc_id", "text"], received={"text": "digest"}, fan_out=fan_out).collect()
    assert sorted((*r[:4], [tuple(s) for s in r.siblings], *r[5:]) for r in got) == sorted(expected)
    assert prove_rows(docs.where("doc_id < 0"), ["doc_id", "text"]).count() == 0


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


def test_cheapest_cuts_equal_all_ways_to_cut():
    rng = random.Random(2)
    for _ in range(200):
        places = np.cumsum([0] + [rng.randrange(1, 9) for _ in range(rng.randrange(1, 10))])
        costs = np.array([rng.randrange(9) for _ in places])

        def cost(cuts):
            lengths = np.diff(places[cuts])
            return sum(0 if n & (n - 1) == 0 else 16 - n for n in lengths.tolist()) + int(costs[cuts[1:]].sum()) + 64 * len(lengths)

        inner = range(1, len(places) - 1)
        ways = [[0, *(i for i in inner if chosen >> i & 1), len(places) - 1] for chosen in range(0, 1 << (len(places) - 1), 2)]
        assert cost(choose_cuts(places, costs, 16)) == min(cost(w) for w in ways if np.diff(places[w]).max() <= 16)


@pytest.mark.parametrize("length, buffer", [(64, 1_000), (2048, 1 << 20)])
def test_pieces_hold_every_token_once(spark, definition, length, buffer):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["word", "Zürich.", "<|endoftext|>", "語", "x!\n", "3.14"], k=rng.randrange(200))), "a", None)
            for i in range(150)]
    rows += [(150, None, "a", None), (151, "", None, None), (152, " " * 300_000, "b", None), (153, "x" * 30_000, "b", None),
             (154, "no end " * 20_000, "b", None)]
    tokenizer = Tokenizer.from_str(definition)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(table(spark, rows), StreamEncoder(definition), length=length, buffer=buffer).collect():
        assert len(r.tokens) == 4 * r.length > 0
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens, bytes(r.tokens)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, _, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        found = sorted(pieces[i])
        assert b"".join(p[3] for p in found) == ids.tobytes() and {p[2] for p in found} == {len(ids)}
        assert [p[0] for p in found] == [0, *np.cumsum([p[1] for p in found])[:-1]]
    sizes = []
    for parts in sequences.values():
        parts.sort()
        sizes.append(sum(n for _, n in parts))
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
    assert max(sizes) <= length
    padding = sum(length - n for n in sizes if n & (n - 1))
    assert padding < 0.05 * sum(sizes)
    assert pack_documents(table(spark, rows).where("doc_id < 0"), StreamEncoder(definition)).count() == 0
