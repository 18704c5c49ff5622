"""Build one shard's suffix array by induced sorting (SA-IS), and its permuted LCP array.

A suffix is S-type if it sorts before the next suffix, and L-type otherwise. An S-type suffix
preceded by an L-type one is leftmost S-type (LMS). Once the LMS suffixes are sorted, two linear
scans induce the order of all the others.
"""

import numpy as np

from starforge.llm.arrays import lengths_to_offsets, expand_ranges
from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)

_EMPTY_SLOT = -1
# Below this average bucket size, vectorized operations are slower than a plain loop.
_LARGE_BUCKET_SIZE = 128


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of non-negative symbols that end in a unique zero sentinel."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        return np.argsort(text)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms = np.flatnonzero(is_lms)

    # Inducing from any seed order sorts the LMS substrings. Their names form a reduced text of at
    # most half the length, whose suffixes sort in the same order as the LMS suffixes.
    partial_sa = _induced_sort(
        text, is_s_type, bucket_sizes, lms[np.argsort(text[lms], kind="stable")]
    )
    reduced_text = _name_lms_substrings(text, lms, partial_sa[is_lms[partial_sa]])
    return _induced_sort(
        text, is_s_type, bucket_sizes, lms[build_suffix_array(reduced_text)]
    )


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    Comparisons stop at the separator at ``ends[position]``. If both suffixes are preceded by the
    same symbol, the LCP is the previous position's minus one, so few need a direct comparison.
    """
    positions = np.arange(len(text))
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    is_reducible = (text[positions - 1] == text[predecessors - 1]) & (
        np.roll(ends, 1) == ends
    )

    match_ends = positions.copy()
    active = np.flatnonzero(~is_reducible)
    left, right = active, predecessors[active]
    while len(active):
        is_match = (left < ends[active]) & (text[left] == text[right])
        active = active[is_match]
        left = left[is_match] + 1
        right = right[is_match] + 1
        match_ends[active] = left
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes its last position's type."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _name_lms_substrings(
    text: np.ndarray, lms: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the sorted LMS substrings and return them in text order."""
    by_position = np.empty(len(text), np.int64)
    by_position[lms] = np.diff(lms, append=lms[-1]) + 1
    lengths = by_position[sorted_lms]
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    left, right = (
        expand_ranges(sorted_lms[pairs + side], lengths[pairs]) for side in (0, 1)
    )
    mismatches = lengths_to_offsets(text[left] != text[right])[
        lengths_to_offsets(lengths[pairs])
    ]

    is_new = np.ones(len(sorted_lms) - 1, bool)
    is_new[pairs] = np.diff(mismatches) > 0
    by_position[sorted_lms] = lengths_to_offsets(is_new)
    return by_position[lms]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, bucket_sizes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place sorted seeds at their bucket tails, then induce the L-type and S-type suffixes."""
    suffix_array = np.zeros(len(text), np.int64)
    seed_offsets = np.cumsum(
        bucket_sizes - np.bincount(text[seeds], minlength=len(bucket_sizes))
    )
    suffix_array[seed_offsets[text[seeds]] + np.arange(len(seeds))] = seeds

    symbols = text[:-1].astype(np.int16 if len(bucket_sizes) < 2**15 else np.int64)
    l_targets = np.insert(
        np.where(is_s_type[:-1], _EMPTY_SLOT, symbols), 0, _EMPTY_SLOT
    )
    suffix_array = _scan(suffix_array, l_targets, bucket_sizes)
    # The S-type scan runs right to left, so reuse the forward scan on reversed inputs.
    s_targets = np.insert(
        np.where(is_s_type[:-1], len(bucket_sizes) - 1 - symbols, _EMPTY_SLOT),
        0,
        _EMPTY_SLOT,
    )
    return _scan(suffix_array[::-1].copy(), s_targets, bucket_sizes[::-1])[::-1]


def _scan(
    suffix_array: np.ndarray, targets: np.ndarray, bucket_sizes: np.ndarray
) -> np.ndarray:
    """Scan ``suffix_array``, appending each entry's preceding text position to its target bucket.

    Empty slots hold position 0, which has no preceding position.
    """
    heads = lengths_to_offsets(bucket_sizes)[:-1]
    if len(suffix_array) >= _LARGE_BUCKET_SIZE * len(bucket_sizes):
        return _scan_in_batches(suffix_array, targets, heads)
    slots = suffix_array.tolist()
    buckets = memoryview(targets)
    next_free = heads.tolist()
    for position in slots:
        bucket = buckets[position]
        if bucket >= 0:
            slots[next_free[bucket]] = position - 1
            next_free[bucket] += 1
    return np.array(slots)


def _scan_in_batches(
    suffix_array: np.ndarray, targets: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Run a vectorized scan, batching all entries up to the next slot still to be filled."""
    limits = heads + np.bincount(targets[targets >= 0], minlength=len(heads))
    n_scanned = 0
    while len(unfilled := np.flatnonzero(heads < limits)):
        positions = suffix_array[n_scanned : heads[unfilled[0]]]
        n_scanned += len(positions)
        positions = positions[targets[positions] >= 0]
        buckets = targets[positions]
        insert_counts = np.bincount(buckets, minlength=len(heads))
        suffix_array[expand_ranges(heads, insert_counts)] = (
            positions[np.argsort(buckets, kind="stable")] - 1
        )
        heads += insert_counts
    return suffix_array
