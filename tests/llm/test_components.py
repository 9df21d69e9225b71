"""Connected components against a plain search through the same links."""

import random

import pytest

from jobscope.llm.components import connected_components


def reachable(links):
    found = {}
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    for start in sorted(near):
        stack = [start]
        while stack:
            at = stack.pop()
            if at not in found:
                found[at] = start
                stack += near[at]
    return found


RANDOM = random.Random(5)
CHAIN = list(range(40))
RANDOM.shuffle(CHAIN)


@pytest.mark.parametrize("links", [
    [],
    [(7, 7), (None, 3)],
    [(5, 1), (1, 9), (5, 1), (3, 1), (20, 30)],  # stars, with a repeated link
    [(9, 1), (9, 2)],  # two smaller ids meet at a larger one
    list(zip(CHAIN, CHAIN[1:])),
    [(RANDOM.randrange(120), RANDOM.randrange(120)) for _ in range(90)],
], ids=["none", "self and null", "stars", "fork", "chain", "random"])
def test_components(spark, links):
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(got) == len({r.id for r in got})
    assert {r.id: r.component for r in got} == reachable(links)
