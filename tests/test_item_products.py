"""Item similarity by blocks of items and slices of users, against every pair computed by itself."""

import math
import re
from itertools import combinations

import pytest

from lodestar.operators import recommend
from lodestar.operators.recommend import item_similarity


def plain_similarity(rows):
    """Similarity of all items that share a user, from their whole rating vectors."""
    users, items = {u for u, _, _ in rows}, sorted({i for _, i, _ in rows})
    rated = {(u, i): r for u, i, r in rows}
    return {(a, b): 1 / (1 + math.sqrt(sum((rated.get((u, a), 0) - rated.get((u, b), 0)) ** 2 for u in users)))
            for a, b in combinations(items, 2) if any((u, a) in rated and (u, b) in rated for u in users)}


@pytest.mark.parametrize("chunk, users_per_slice", [(1024, 1_000_000), (7, 3), (1, 2)])
def test_similarity_equals_plain_vectors(spark, monkeypatch, chunk, users_per_slice):
    """One user rated everything, ratings may be 0, and ids are far apart or negative."""
    monkeypatch.setattr(recommend, "USERS_PER_SLICE", users_per_slice)
    item = lambda i: (i - 5) * 10_000_000_000
    rows = [(u, item(i), (u * 7 + i * i) % 6) for u in range(12) for i in range(30) if u == 3 or (u * i + u) % 5 == 1]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating long")
    expected = plain_similarity(rows)
    found = {(r["item_a"], r["item_b"]): r["similarity"] for r in item_similarity(ratings, chunk).collect()}
    assert found == pytest.approx(expected)
    some = {item(4), item(22)}
    wanted = spark.createDataFrame([(i,) for i in some], "item_id long")
    found = {(r["item_a"], r["item_b"]): r["similarity"] for r in item_similarity(ratings, chunk, wanted).collect()}
    assert found == pytest.approx({pair: s for pair, s in expected.items() if some & set(pair)})


@pytest.mark.parametrize("chunk, users_per_slice", [(1024, 1_000_000), (7, 3)])
def test_only_the_pairs_asked_for_are_returned(spark, monkeypatch, chunk, users_per_slice):
    """Pairs may repeat, have no common user, or name an item that nobody rated; user ids may be 0 or need all 64 bits."""
    monkeypatch.setattr(recommend, "USERS_PER_SLICE", users_per_slice)
    name = lambda u: u and (1 << 62) + u
    rows = [(name(u), i, (u * 7 + i * i) % 6) for u in range(9) for i in range(20) if (u * i + u) % 5 == 1 or i == u]
    asked = [(i, j) for i in range(20) for j in range(i + 1, 22) if (i + j) % 3 == 0]
    ratings, pairs = spark.createDataFrame(rows, "user_id long, item_id long, rating long"), spark.createDataFrame(asked * 2, "item_a long, item_b long")
    found = [((r["item_a"], r["item_b"]), r["similarity"]) for r in item_similarity(ratings, chunk, pairs=pairs).collect()]
    expected = {pair: s for pair, s in plain_similarity(rows).items() if pair in asked}
    assert dict(found) == pytest.approx(expected) and len(found) == len(expected) > 0


def test_no_ratings_give_no_pairs(spark):
    assert item_similarity(spark.createDataFrame([], "user_id long, item_id long, rating long")).count() == 0


@pytest.mark.parametrize("cells, users_per_slice", [(16_000_000, 1_000_000), (60, 3), (1, 2)])
def test_recommendations_equal_plain_scores(spark, monkeypatch, cells, users_per_slice):
    """However candidates and users are cut, and no row per pair of user and candidate is shuffled."""
    monkeypatch.setattr(recommend, "USERS_PER_SLICE", users_per_slice)
    rows = [(u, i * 10_000_000_000, (u * 7 + i * i) % 5 + 1) for u in range(12) for i in range(20) if (u * i + u) % 5 == 1 or u == i]
    near = {pair: s for (a, b), s in plain_similarity(rows).items() for pair in ((a, b), (b, a))}
    expected = {}
    for user in range(12):
        mine = {i: r for u, i, r in rows if u == user}
        scores = []
        for i in {i for _, i, _ in rows} - set(mine):
            known = [(near[i, j], r) for j, r in mine.items() if (i, j) in near]
            if known:
                scores.append((-round(sum(s * r for s, r in known) / sum(s for s, _ in known), 9), i))
        expected |= {(user, n + 1): (i, pytest.approx(-score)) for n, (score, i) in enumerate(sorted(scores)[:3])}
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating long")
    found = recommend.recommend(ratings, item_similarity(ratings), 3, cells)
    assert {(r["user_id"], r["rank"]): (r["item_id"], r["score"]) for r in found.collect()} == expected


def test_each_block_of_candidates_is_sorted_by_a_task_of_its_own(spark):
    """And sums of whole tiles go on to the scores without a shuffle of their own."""
    rows = [(u, i, (u * i) % 5 + 1) for u in range(12) for i in range(20) if (u * i + u) % 5 == 1 or u == i]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating long")
    similarity = item_similarity(ratings)
    plan = recommend.recommend(ratings, similarity, 3, cells=60)._jdf.queryExecution().executedPlan().toString()
    items = len({i for _, i, _ in rows})
    blocks = -(-items // (60 // items))
    assert re.search(rf"shufflepartitionidpassthrough\(.*\), {blocks}\)", plan)
    assert similarity._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_ratings_without_a_user_get_no_recommendations(spark):
    """And leave those of the others as they are; a user may also have rated all there is, or a single item."""
    rows = [(u, i, (u * i) % 5 + 1) for u in range(6) for i in range(9) if (u + i) % 3 or u == 2] + [(7, 4, 5)]
    named, all_rows = (spark.createDataFrame(r, "user_id long, item_id long, rating long") for r in (rows, rows + [(None, 0, 5), (None, 3, 4)]))
    similarity = item_similarity(named)
    expected, found = (sorted(map(tuple, recommend.recommend(r, similarity, 3).collect())) for r in (named, all_rows))
    assert found == expected and {u for u, *_ in found} == {0, 1, 3, 4, 5, 7}


def test_products_are_added_up_without_sorting_them():
    import time

    import numpy as np

    from lodestar.operators.recommend import _Tile
    cells, products = np.random.default_rng(1).integers(0, 1 << 20, 2_000_000), np.ones(2_000_000, dtype=np.int64)
    tile, times = _Tile(1024), []
    for work in (lambda: tile.add(cells, products), lambda: np.argsort(cells, kind="stable")):
        begin = time.perf_counter()
        work()
        times.append(time.perf_counter() - begin)
    found, sums = tile.take()
    assert sums.sum() == 2_000_000 and list(found) == sorted(set(cells.tolist()))
    assert times[0] < times[1]
