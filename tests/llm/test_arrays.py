"""Test the executor-side array routines against pure Python reference implementations."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm.arrays import rebatch_by_size, hash_words
from starforge.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from starforge.llm.minhash import OnePermutationHasher, build_shingle_sets
from tests.llm.corpus import split_lowercase_words

thorough_settings = settings(max_examples=300)


@thorough_settings
@given(st.lists(st.text("aAbZé😀 \t\n\x00\x0e", max_size=40), min_size=1, max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    word_lists = [split_lowercase_words(text) for text in texts]
    assert np.diff(offsets).tolist() == [len(words) for words in word_lists]
    all_words = [word for words in word_lists for word in words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_shingles_are_independent_of_adjacent_texts():
    texts = ["a b", "", "a b c d e a b c d e", "A  b", "b a"]
    shingle_sets = [
        shingles.tolist() for shingles in build_shingle_sets(pa.array(texts), 5)
    ]
    assert [len(shingles) for shingles in shingle_sets] == [1, 0, 5, 1, 1]
    assert shingle_sets[0] == shingle_sets[3] != shingle_sets[4]


@thorough_settings
@given(
    st.lists(st.lists(st.integers(0, 300), max_size=8), max_size=5), st.integers(1, 900)
)
def test_rebatching_preserves_rows_and_bounds_batch_size(batches, target_bytes):
    record_batches = [
        pa.record_batch({"n_bytes": pa.array(rows, pa.int64())}) for rows in batches
    ]
    rebatched = [
        batch["n_bytes"].to_pylist()
        for batch in rebatch_by_size(record_batches, target_bytes)
    ]
    assert sum(rebatched, []) == sum(batches, [])
    assert all(rows and sum(rows[:-1]) < target_bytes for rows in rebatched)


def assert_sorted_like_brute_force(symbols):
    text = [*symbols, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array(np.array(text))
    assert suffix_array.tolist() == expected
    permuted_lcp = compute_permuted_lcp(
        np.array(text), suffix_array, np.full(len(text), len(symbols))
    )
    pairs = zip(expected, expected[1:])
    assert permuted_lcp[suffix_array].tolist() == [0] + [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairs
    ]


@thorough_settings
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_matches_brute_force_for_short_texts(symbols):
    assert_sorted_like_brute_force(symbols)


@pytest.mark.parametrize(
    "symbols",
    [
        random.Random(1).choices([1, 2, 5], k=2500),
        [1] * 900,
        [2, 1] * 600,
        [1 + position.bit_count() % 2 for position in range(2048)],
    ],
    ids=["random", "one symbol", "periodic", "deeply recursive"],
)
def test_suffix_array_matches_brute_force_for_large_buckets(symbols):
    assert_sorted_like_brute_force(symbols)


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_minhash_estimates_jaccard_similarity_at_any_sparsity(size):
    hasher = OnePermutationHasher(128)
    rng = np.random.default_rng(1)
    bin_matches = []
    for _ in range(300):
        union = rng.integers(0, 2**64, size, np.uint64)
        full_set = np.sort(union)
        subset = np.sort(union[: size * 3 // 4])
        assert np.isin(hasher.signature(subset), subset).all()
        bin_matches.append(hasher.signature(full_set) == hasher.signature(subset))
    assert np.mean(bin_matches) == pytest.approx(0.75, abs=0.015)
    assert all(bins.reshape(32, 4).all(axis=1).any() for bins in bin_matches)
