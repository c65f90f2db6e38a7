"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from haulwise.llm.components import connected_components
from haulwise.llm.workspace import Workspace


def expected(links: list[tuple[int, int]]) -> dict[int, int]:
    group: dict[int, set[int]] = {}
    for a, b in links:
        both = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(both, both))
    return {node: min(own) for node, own in group.items() if node != min(own)}


@pytest.mark.parametrize("links", [
    [(1, 5), (2, 5)],
    [(5, 1), (5, 3), (6, 2), (6, 3), (3, 5), (7, 7)],
    [(k, k + 1) for k in range(20)],
    [(0, k) for k in range(1, 40)] + [(99, k) for k in range(30, 50)],
    random.Random(3).sample([(a, b) for a in range(60) for b in range(60)], 45),
    [],
], ids=["two smaller neighbours", "repeated and own links", "path", "two stars", "random", "none"])
def test_components_equal_the_union_of_linked_sets(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "components"))
    rows = [(r.node, r.component) for r in found.collect()]
    assert len(rows) == len(dict(rows))
    assert dict(rows) == expected(links)
