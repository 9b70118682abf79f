"""Products bought together and recommendations, by their definitions over small purchases."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from eventide.plans import recommendations as rec


@pytest.fixture(scope="module")
def baskets() -> dict[int, set[str]]:
    rng = random.Random(8)
    names = [f"p{i}" for i in range(30)] + ["é", "e"]
    found = {user: set(rng.sample(names, rng.choice([1, 2, 4, 9]))) for user in range(25)}
    # One customer has nearly everything.
    return found | {99: set(names[1:])}


@pytest.fixture(scope="module")
def bought(spark, baskets):
    return spark.createDataFrame([(u, p) for u, products in baskets.items() for p in products], "user_id bigint, product string")


@pytest.mark.parametrize("block", [1, 7, 500])
def test_pairs_do_not_depend_on_blocks(bought, baskets, block):
    want: dict[tuple[str, str], int] = {}
    for products in baskets.values():
        for pair in combinations(sorted(products), 2):
            want[pair] = want.get(pair, 0) + 1
    got = rec.bought_together(bought, block).collect()
    assert len(got) == len(want) and {(r.product_a, r.product_b): r.customers for r in got} == want


def test_scores_count_shared_purchases(bought, baskets):
    want = set()
    for user, mine in baskets.items():
        scores: dict[str, int] = {}
        for other, theirs in baskets.items():
            for product in theirs - mine if other != user else ():
                scores[product] = scores.get(product, 0) + len(mine & theirs)
        best = sorted((-s, p) for p, s in scores.items() if s)[:4]
        want |= {(user, rank, p, -s) for rank, (s, p) in enumerate(best, 1)}
    assert {tuple(r) for r in rec.recommendations(bought, top=4).collect()} == want


def test_orders_that_do_not_count(spark):
    schema = "user_id bigint, product string, amount int, note string"
    web = spark.createDataFrame([(1, " Tea ", 1, ""), (1, "tea", 2, ""), (1, "rum", 0, ""), (2, "  ", 5, ""), (2, None, 5, ""), (3, "pen", None, "")], schema)
    got = rec.purchases(web, web.limit(0)).collect()
    assert [tuple(r) for r in got] == [(1, "tea")]
    assert rec.affinity(rec.purchases(web, web)).count() == 0
