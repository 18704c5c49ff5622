"""Tests that models beat their baselines on held-out rows, leak no labels and are deterministic."""

import hashlib
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.learning import jobs, palettes
from starforge.learning.evidence import classify, regress, validate, with_split
from starforge.learning.suggestions import suggest_parts, validate_suggestions
from starforge.session import scoped_settings
from tests.support import assert_rows, frame, collect_row_counts, run_sql, sql_rows

_SETS_WITH_LINES = """FROM brick_sets
    WHERE set_num IN (SELECT set_num FROM inventories JOIN inventory_parts ON id = inventory_id)
    GROUP BY set_num"""

LABEL_QUERIES = {
    jobs.predict_part_category: (
        "SELECT part_num, min(part_cat_id) FROM brick_parts WHERE part_num NOTNULL GROUP BY ALL"
    ),
    jobs.predict_set_theme: f"SELECT set_num, min(theme_id) {_SETS_WITH_LINES}",
    jobs.estimate_set_year: f"SELECT set_num, min(year) FILTER (year > 0) {_SETS_WITH_LINES}",
}

ALTERNATE_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def expected_split(key: str, label: int | None) -> str:
    if label is None:
        return "unlabeled"
    return "test" if md5(key)[0] in "012" else "train"


def split_train_test(rows) -> tuple[list, list]:
    train_labels = [row.label for row in rows if row.split == "train"]
    return train_labels, [row for row in rows if row.split == "test"]


@pytest.mark.parametrize("job", LABEL_QUERIES)
@pytest.mark.parametrize("tables", ["untidy", "empty"])
def test_every_example_has_split_and_valid_prediction(spark, data_folders, job, tables):
    rows = job(spark, data_folders[tables]).collect()
    labels = sql_rows(LABEL_QUERIES[job], data_folders[tables])
    assert Counter(row[:3] for row in rows) == Counter(
        (*row, expected_split(*row)) for row in labels
    )
    train_labels, _ = split_train_test(rows)
    if job is jobs.estimate_set_year:
        assert all(
            min(train_labels) <= row.predicted <= max(train_labels) for row in rows
        )
    else:
        assert {row.predicted for row in rows} <= set(train_labels)


@pytest.mark.parametrize("job", [jobs.predict_part_category, jobs.predict_set_theme])
def test_classifiers_beat_majority_baseline_and_are_deterministic(
    spark, data_folders, job
):
    rows = job(spark, data_folders["supplied"]).collect()
    train_labels, test_rows = split_train_test(rows)
    ((majority_label, _),) = Counter(train_labels).most_common(1)
    baseline = mean(row.label == majority_label for row in test_rows)
    assert mean(row.label == row.predicted for row in test_rows) >= baseline + 0.35
    with scoped_settings(spark, ALTERNATE_PARTITION_SETTINGS):
        assert_rows(job(spark, data_folders["supplied"]), rows)


def test_year_estimates_beat_median_baseline(spark, data_folders):
    train_labels, test_rows = split_train_test(
        jobs.estimate_set_year(spark, data_folders["supplied"]).collect()
    )
    baseline = mean(abs(row.label - median(train_labels)) for row in test_rows)
    assert mean(abs(row.label - row.predicted) for row in test_rows) <= 0.78 * baseline


@pytest.mark.parametrize("model", [classify, regress])
def test_held_out_labels_do_not_affect_predictions(spark, model):
    examples = frame(
        spark, "key string, label long", [(str(n), n % 3) for n in range(60)]
    )
    features = frame(
        spark, "key string, feature long", [(str(n), n % 6) for n in range(50)]
    )
    relabeled = with_split(examples).withColumn(
        "label", F.expr("if(split = 'test', 99, label)")
    )
    predictions = [
        model(df, features).select("key", "predicted") for df in (examples, relabeled)
    ]
    assert collect_row_counts(predictions[0]) == collect_row_counts(predictions[1])

    untrained_predictions = model(
        with_split(examples).where("split = 'test'"), features
    )
    assert_rows(untrained_predictions.select("predicted").distinct(), [[None]])


@pytest.mark.parametrize("model", [classify, regress])
def test_validate_does_not_train_on_validation_or_test_labels(spark, model):
    keys = [str(n) for n in range(60)]
    labels = [(key, 99 if md5(key)[0] in "012345" else 7) for key in keys] + [
        ("nameless", None)
    ]
    examples = frame(spark, "key string, label long", labels)
    features = frame(spark, "key string, feature long", labels[:-1])
    expected = [(key, 99, 7) for key in keys if md5(key)[0] in "345"]
    assert sorted(map(tuple, validate(model, examples, features).collect())) == sorted(
        expected
    )


def test_suggestion_validation_excludes_held_out_parts(spark):
    parts = sorted("abcdef", key=lambda part: md5(f"1:{part}"))
    rows = [(1, part) for part in parts] + [(2, parts[1])]
    suggestions = validate_suggestions(
        frame(spark, "inventory_id long, part_num string", rows)
    )
    assert_rows(suggestions, [(1, 1, parts[1], parts[1])])


def check_palette_distances(
    clusters, data_dir: str
) -> tuple[np.ndarray, np.ndarray, float]:
    """Verify the piece count and centroid distance of each inventory.

    Return the squared distances to the assigned and nearest centroids, and the total sum of
    squares around the global mean.
    """
    pieces_sql = """SELECT inventory_id, color_id, sum(quantity)::BIGINT AS pieces FROM inventory_parts
        WHERE inventory_id NOTNULL AND color_id NOTNULL AND quantity > 0 GROUP BY ALL"""
    piece_counts = run_sql(pieces_sql, data_dir).to_pandas()
    matrix = piece_counts.pivot(
        index="inventory_id", columns="color_id", values="pieces"
    ).fillna(0)
    result = clusters.toArrow().sort_by("inventory_id").to_pandas()
    assert list(result.inventory_id) == list(matrix.index)
    assert list(result.pieces) == list(matrix.sum(axis=1))
    assert set(result.cluster) <= set(range(12))

    color_shares = matrix.div(matrix.sum(axis=1), axis=0).to_numpy()
    cluster_ids, assignments = np.unique(result.cluster, return_inverse=True)
    centroids = [
        color_shares[result.cluster == cluster_id].mean(axis=0)
        for cluster_id in cluster_ids
    ]
    distances = np.array(
        [((color_shares - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_distances = distances[assignments, np.arange(len(assignments))]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-8)
    return (
        assigned_distances,
        distances.min(axis=0),
        ((color_shares - color_shares.mean(axis=0)) ** 2).sum(),
    )


@pytest.mark.parametrize("tables", ["supplied", "untidy"])
def test_palette_clustering_converges_reduces_variance_and_is_deterministic(
    spark, data_folders, tables
):
    clusters = jobs.cluster_palettes(spark, data_folders[tables])
    assigned_distances, nearest_distances, baseline_sse = check_palette_distances(
        clusters, data_folders[tables]
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.97
    assert assigned_distances.sum() <= 0.9 * baseline_sse
    with scoped_settings(spark, ALTERNATE_PARTITION_SETTINGS):
        rerun_clusters = jobs.cluster_palettes(spark, data_folders[tables])
        assert collect_row_counts(
            rerun_clusters.drop("distance")
        ) == collect_row_counts(clusters.drop("distance"))


def test_palette_clustering_converges_with_high_color_cardinality(spark):
    # The colors that distinguish the clusters are rarer than the 70,000 shared by two inventories.
    lines = [
        (inventory_id, "p", color, 1)
        for inventory_id in (-1, -2)
        for color in range(70_000)
    ]
    lines += [
        (n, "p", -1 - color, 1) for n in range(10) for color in (2 * n, 2 * n + 1)
    ]
    clusters = palettes.cluster_palettes(
        frame(spark, "inventory_parts", lines)
    ).collect()
    assert len(clusters) == 12
    assert np.mean([row.distance == 0 for row in clusters]) >= 0.95


@pytest.mark.parametrize("inventories", [0, 1, 3])
def test_fewer_palettes_than_clusters(spark, inventories):
    lines = frame(
        spark, "inventory_parts", [(n, "p", n % 2, 5) for n in range(inventories)]
    )
    clusters = palettes.cluster_palettes(lines).drop("cluster")
    assert_rows(clusters, [(n, 5, 0.0) for n in range(inventories)])


def test_suggestions_are_complete_and_beat_popularity_baseline(spark, data_dir):
    parts_sql = """SELECT inventory_id, list(DISTINCT part_num) FROM inventory_parts
        WHERE inventory_id NOTNULL AND part_num NOTNULL GROUP BY ALL"""
    baskets = {
        inventory_id: set(basket)
        for inventory_id, basket in sql_rows(parts_sql, data_dir)
    }
    held_out = {
        inventory_id: min((md5(f"{inventory_id}:{part}"), part) for part in basket)[1]
        for inventory_id, basket in baskets.items()
        if len(basket) >= 5
    }
    for inventory_id, part in held_out.items():
        baskets[inventory_id].remove(part)
    part_support = Counter(part for basket in baskets.values() for part in basket)
    parts_by_popularity = sorted(
        part_support, key=lambda part: (-part_support[part], part)
    )

    suggestions = defaultdict(dict)
    for row in jobs.suggest_missing_parts(spark, data_dir).collect():
        assert row.held_out == held_out[row.inventory_id]
        suggestions[row.inventory_id][row.part_num] = row.rank
    hits = baseline_hits = 0
    for inventory_id, part in held_out.items():
        candidates = [
            candidate
            for candidate in parts_by_popularity
            if candidate not in baskets[inventory_id]
        ]
        assert sorted(suggestions[inventory_id].values()) == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert set(suggestions[inventory_id]) <= set(candidates)
        hits += part in suggestions[inventory_id]
        baseline_hits += part in candidates[:10]
    assert len(held_out) < 1000 or hits >= 1.5 * baseline_hits


def test_suggests_remaining_parts_for_nearly_complete_basket(spark):
    rows = [(1, f"p{n}") for n in range(2500)] + [(2, "x"), (2, "y"), (3, "y")]
    suggestions = suggest_parts(
        frame(spark, "inventory_id long, part_num string", rows)
    )
    assert_rows(suggestions.where("inventory_id = 1"), [(1, 1, "y"), (1, 2, "x")])
