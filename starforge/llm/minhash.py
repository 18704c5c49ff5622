"""Shingle sets and MinHash sketches, using one-permutation hashing with optimal densification."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import rebatch_by_size, mix64, lengths_to_offsets, hash_words
from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)

PARITY_WORDS = 16

_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters: ``words`` words per shingle, and ``bands`` bands of ``rows`` bins.

    With the defaults, the probability that two sets share no band is 1 in 190,000 at a Jaccard
    similarity of 0.75, and 1 in 20 million at 0.8.
    """

    words: int = 5
    bands: int = 32
    rows: int = 4


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``shingle_size`` words yields a single shingle.
    """
    hashes, offsets = hash_words(texts)
    # Zero-pad each text so that shingles do not cross into the next one.
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    shingles = padded[: len(padded) - shingle_size + 1]
    for step in range(1, shingle_size):
        shingles = mix64(shingles) + padded[step : step + len(shingles)]
    shingles = mix64(shingles)

    n_words = np.diff(offsets)
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(n_words))
    ends = starts + np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    return [_sorted_unique(shingles[start:end]) for start, end in zip(starts, ends)]


class OnePermutationHasher:
    """Splits the hash range into bins and takes a set's minimum hash in each.

    Each bin has a random probe order over the other bins, shared by all sets. An empty bin copies
    the first non-empty bin in that order, so the collision probability equals the Jaccard
    similarity even for tiny sets.
    """

    def __init__(self, n_bins: int):
        self._edges = np.array(
            [(index << 64) // n_bins for index in range(n_bins)], np.uint64
        )
        random_keys = mix64(
            mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
        ).reshape(n_bins, n_bins)
        self._turn = random_keys.argsort(axis=1).astype(np.uint16)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one value per bin from sorted shingle hashes, or zeros for an empty set."""
        if not len(shingles):
            return np.zeros(len(self._edges), np.uint64)
        min_indices = np.searchsorted(shingles, self._edges)
        is_empty = min_indices == np.append(min_indices[1:], len(shingles))
        non_empty = np.flatnonzero(~is_empty)
        min_indices[is_empty] = min_indices[
            non_empty[self._turn[is_empty][:, non_empty].argmin(axis=1)]
        ]
        return shingles[min_indices]


def with_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a 128-bit set ``fingerprint`` and LSH ``buckets``."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = OnePermutationHasher(config.bands * config.rows)
        for other_columns, shingle_sets in _iter_shingle_batches(batches, config.words):
            signatures = np.stack(
                [hasher.signature(shingles) for shingles in shingle_sets]
            )
            buckets = np.arange(config.bands, dtype=np.uint64)
            for row in range(config.rows):
                buckets = mix64(buckets) + signatures[:, row :: config.rows]
            yield pa.record_batch(
                other_columns
                | {
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": _to_list_array(list(buckets)),
                }
            )

    return _map_texts(
        texts,
        sketch_batches,
        "n_shingles long, fingerprint binary, buckets array<long>",
    )


def with_shingles(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Replace ``text`` with its full set of ``shingles`` and their :func:`parity` bitmap."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for other_columns, shingle_sets in _iter_shingle_batches(batches, config.words):
            parities = _to_list_array([parity(shingles) for shingles in shingle_sets])
            yield pa.record_batch(
                other_columns
                | {"shingles": _to_list_array(shingle_sets), "parity": parities}
            )

    return _map_texts(
        texts, shingle_batches, "shingles array<long>, parity array<long>"
    )


def parity(shingles: np.ndarray) -> np.ndarray:
    """Return a bitmap in which each shingle toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    n_bits = 64 * PARITY_WORDS
    flip_counts = np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits)
    return np.packbits(flip_counts % 2).view(np.int64)


def _map_texts(
    texts: DataFrame, map_batches: Callable, added_columns_ddl: str
) -> DataFrame:
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, {added_columns_ddl}"
    return texts.withColumn("n_bytes", F.octet_length("text")).mapInArrow(
        map_batches, schema
    )


def _iter_shingle_batches(
    batches: Iterable[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[dict[str, pa.Array], list[np.ndarray]]]:
    for block in rebatch_by_size(batches, _BLOCK_BYTES):
        passthrough = block.drop_columns(["text", "n_bytes"])
        yield dict(
            zip(passthrough.column_names, passthrough.columns)
        ), build_shingle_sets(block["text"], shingle_size)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))
