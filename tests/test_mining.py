"""Tests for pair counts, itemsets and set joins, using inputs that exercise rare code paths."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starforge.mining import elements, jobs, sql
from starforge.operators.cooccurrence import count_pairs
from starforge.operators.equal_sets import expand_representative_pairs, group_equal_sets
from starforge.operators.itemsets import frequent_itemsets
from starforge.session import scoped_settings
from tests.support import assert_matches_sql, assert_rows, frame, write_tables


def random_baskets(
    num_baskets: int, num_items: int, max_size: int, seed: int
) -> list[list[str]]:
    rng = random.Random(seed)
    weights = [1 / (item + 1) for item in range(num_items)]
    names = [f"p{item}" for item in range(num_items)]
    sizes = [rng.randint(1, max_size) for _ in range(num_baskets)]
    return [sorted(set(rng.choices(names, weights, k=size))) for size in sizes]


def build_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return frame(spark, "basket long, item string", rows)


@pytest.mark.parametrize(
    ("max_stripe_items", "stripes_per_salt"),
    [(1000, 1000), (1000, 8), (6, 1000), (6, 8)],
)
def test_pair_counts_are_exact_with_large_baskets_and_skewed_items(
    spark, max_stripe_items, stripes_per_salt
):
    baskets = random_baskets(90, 40, 12, seed=1) + random_baskets(5, 60, 400, seed=2)
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, support[a], support[b]) for (a, b), n in pair_counts.items() if n >= 4
    ]

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        pairs = count_pairs(
            build_basket_items_df(spark, baskets), 4, max_stripe_items, stripes_per_salt
        )
        assert_rows(pairs, expected)


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = random_baskets(60, 12, 9, seed=3) + [list("uvwxyz")] * 5
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in combinations(basket, size)
    )
    itemsets = frequent_itemsets(
        build_basket_items_df(spark, [basket * 2 for basket in baskets]), 5
    ).collect()
    assert sorted((tuple(items), n) for items, n in itemsets) == sorted(
        (subset, n) for subset, n in counts.items() if n >= 5
    )


def test_representative_pairs_expand_to_duplicate_sets_in_blocks(spark):
    set_items = [(set_id, "a") for set_id in range(7)] + [(7, "b"), (8, "b")]
    groups = group_equal_sets(
        frame(spark, "set_id long, item string", set_items), ["item"]
    )
    pairs = frame(spark, "x long, y long", [(0, 0), (7, 0)])
    expected = [(x, y) for x in range(9) for y in range(7) if x != y]
    assert_rows(expand_representative_pairs(pairs, groups, "x", "y", block=2), expected)


@pytest.fixture(scope="module")
def lookalikes(tmp_path_factory):
    """Write groups of near-duplicate inventories drawn from a small set of elements."""
    rng = random.Random(4)
    vocabulary = [(f"p{part}", color) for part in range(12) for color in range(3)]
    lines = []
    for group in range(14):
        base_quantities = {
            element: rng.randint(1, 2) for element in rng.sample(vocabulary, 4 + group)
        }
        for member in range(12):
            inventory_id = group * 100 + member
            base_items = list(base_quantities.items())[rng.choice([0, 0, 1, 2]) :]
            extra_elements = rng.sample(vocabulary, rng.choice([0, 0, 1, 3]))
            lines += [(inventory_id, *element, n, None) for element, n in base_items]
            lines += [
                (inventory_id, *element, 1, rng.random() < 0.5)
                for element in extra_elements
            ]
    lines += [(9999, *element, 3, True) for element in vocabulary]
    lines += [(None, "p1", 1, 1), (0, None, 1, 1), (1, "p1", None, 1), (2, "p9", 9, 0)]
    return write_tables(tmp_path_factory.mktemp("lookalikes"), inventory_parts=lines)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.identical_inventories, sql.IDENTICAL_INVENTORIES_SQL),
        (jobs.similar_inventories, sql.SIMILAR_INVENTORIES_SQL),
        (jobs.buildable_inventories, sql.BUILDABLE_INVENTORIES_SQL),
    ],
    ids=["identical", "similar", "buildable"],
)
@pytest.mark.parametrize("rare_holders", [0, 50])
def test_set_joins_find_all_pairs_among_near_duplicates(
    spark, lookalikes, monkeypatch, job, statement, rare_holders
):
    monkeypatch.setattr(elements, "RARE_HOLDERS", rare_holders)
    result = job(spark, lookalikes)
    assert result.count() > 50
    assert_matches_sql(result, statement, lookalikes)
