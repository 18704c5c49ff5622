"""Test near-duplicate groups against a brute-force pairwise comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from starforge.llm import near_duplicates
from starforge.llm.minhash import parity
from starforge.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    build_star_edges,
)
from starforge.storage.scratch import Workspace
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, frame

MEMBERS_SCHEMA = "node long, centrality long, bucket long"


def get_shingles(text):
    words = split_lowercase_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(shingle_sets):
    groups = [{index} for index in range(len(shingle_sets))]
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 4 * overlap >= 3 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    return groups


def expected_rows(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    ids = [
        {rows[member][0] for member in group} - {None}
        for group in brute_force_groups(shingle_sets)
    ]
    return [
        (row[0], len(s), min(i, default=None))
        for row, s, i in zip(rows, shingle_sets, ids)
    ]


def test_groups_transitive_chains_dense_clusters_and_borderline_pairs(spark):
    rng = random.Random(1)
    words = generate_text(1, 400).split()
    passage = generate_text(2, 60)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{passage} {generate_text(100 + n, rng.randint(8, 40))}" for n in range(120)
    ]
    for _ in range(120):
        edited = generate_text(3, 150).split()
        for position in rng.sample(range(150), rng.randint(1, 6)):
            edited[position] = rng.choice(["x", "y"])
        texts.append(" ".join(edited))
    texts += [
        generate_text(4, 104),
        generate_text(4, 79),
        generate_text(5, 104),
        generate_text(5, 78),
        "A b",
        "a\nB ",
        "É",
        "é",
    ]
    texts += [
        generate_text(6, 40_000),
        generate_text(6, 39_000),
        generate_text(903, 70),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    groups = group_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert_rows(
        groups.select("doc_id", "n_shingles", "component_id"), expected_rows(rows)
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_finds_all_components_when_bucket_hub_has_no_matches(spark, monkeypatch, seed):
    monkeypatch.setattr(near_duplicates, "_HOLDERS_PER_SALT", 7)
    rng = random.Random(seed)
    shingle_sets = [{-1}] + [
        {*rng.sample(range(16), rng.randint(6, 11)), *range(100 * n, 100 * n + n % 3)}
        for n in range(1, 90)
    ]
    members = frame(
        spark, MEMBERS_SCHEMA, [(node, -node, 0) for node in range(len(shingle_sets))]
    )
    rows = [
        (node, list(s), parity(np.array(list(s))).tolist())
        for node, s in enumerate(shingle_sets)
    ]
    shingles_df = frame(
        spark, "node long, shingles array<long>, parity array<long>", rows
    )
    with Workspace(spark) as workspace:
        component_by_node = dict(
            near_duplicates._find_bucket_components(
                members, shingles_df, 75, workspace
            ).collect()
        )
    labels = [component_by_node.get(node, node) for node in range(len(shingle_sets))]
    groups = [
        {n for n, other in enumerate(labels) if other == label} for label in labels
    ]
    assert groups == brute_force_groups(shingle_sets) and component_by_node


def test_star_edges_connect_each_non_hub_member_to_hub(spark):
    members = frame(spark, MEMBERS_SCHEMA, [(node, node, 7) for node in range(400)])
    assert_rows(
        build_star_edges(members).select("node", "other"),
        [(n, 399) for n in range(399)],
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 80)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, None),
        (6, ""),
        (7, "x"),
    ]
    assert_rows(drop_near_duplicates(documents(spark, rows)), [rows[1], *rows[4:]])


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
