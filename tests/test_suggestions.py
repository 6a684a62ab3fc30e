"""Suggested accounts, however readers and accounts are cut into blocks, against a plain count."""

import random
from collections import Counter

import pytest

from lodestar.operators import suggestions


@pytest.mark.parametrize("edges_per_tile, pairs_at_once", [(8_000_000, 4_000_000), (40, 7), (3, 1)])
def test_suggestions_equal_a_plain_count(spark, monkeypatch, edges_per_tile, pairs_at_once):
    """Ids are far apart or negative, one account follows nearly all, and some accounts are no members."""
    monkeypatch.setattr(suggestions, "PAIRS_AT_ONCE", pairs_at_once)
    draw, name = random.Random(5), lambda i: (i - 4) * 10_000_000_000
    edges = {(name(a), name(b)) for a in range(25) for b in range(25) if a != b and (a == 3 or draw.random() < 0.15)}
    members = [name(i) for i in range(25) if i % 6]
    expected = {}
    for u in members:
        mine = {b for a, b in edges if a == u}
        common = Counter(v for w, v in edges if w in mine and v in members and v != u and v not in mine)
        best = sorted(common.items(), key=lambda found: (-found[1], found[0]))[:4]
        expected |= {(u, n + 1): found for n, found in enumerate(best)}
    found = suggestions.most_shared_follows(spark.createDataFrame(list(edges), "src long, dst long"),
                                            spark.createDataFrame([(m,) for m in members], "member_id long"), 4, edges_per_tile)
    assert {(r["u"], r["position"]): (r["v"], r["common"]) for r in found.collect()} == expected and expected
