"""Compute corpus-wide counts of the n-grams ending at each token, without an in-memory model.

One row per token and n-gram would shuffle many times the corpus size, so documents are batched
into blocks. Each block pre-aggregates its n-grams, so a frequent one is sent only once, and sends
them as packed arrays to the shards that own their hashes. Each shard sums the partial counts and
returns the totals to each block in request order, so responses do not need to include keys.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import (
    rebatch_by_size,
    mix64,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
    hash_words,
)
from starforge.operators.frames import union_all
from starforge.session import pickle_module_by_value
from starforge.storage.scratch import Workspace

pickle_module_by_value(__name__)

# Document roles. The first two are counted separately; the third is not counted.
ESTIMATING, TUNING, UNSEEN = range(3)

BLOCK_BYTES = 4 << 20

_NGRAMS_PER_SHARD = 1_000_000
# Process shards in a few waves to limit how much request data is on disk at once.
_WAVES, _SHARDS_FOR_A_WAVE = 4, 64
_END_OF_TEXT = np.uint64(0xE0F)
_ESCAPE = 255


@dataclass(frozen=True)
class Totals:
    """Token and document counts for the two counted roles, and their combined vocabulary size."""

    tokens: tuple[int, int]
    documents: tuple[int, int]
    vocabulary: int


@dataclass(frozen=True)
class NgramBlock:
    """A block of documents with their token ``offsets`` and ``counts[role, n - 1, token]``."""

    doc_ids: pa.Array
    roles: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray


def count_ngrams(
    docs: DataFrame, order: int, workspace: Workspace, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, Totals]:
    """Count n-grams in (``doc_id``, ``role``, ``text``) rows. Decode with :func:`read_blocks`."""
    encoded = docs.withColumn("n_bytes", F.octet_length("text")).mapInArrow(
        lambda batches: map(_encode_block, rebatch_by_size(batches, block_bytes)),
        "doc_ids array<long>, roles array<int>, lengths array<long>, words binary, tokens binary",
    )
    blocks = workspace.hold(
        encoded.withColumn("block", F.monotonically_increasing_id())
    )
    documents = blocks.select(F.inline(F.arrays_zip("roles", "lengths")))
    n_tokens, tokens_by_role, docs_by_role = documents.agg(
        F.sum("lengths"), _sum_by_role(F.col("lengths")), _sum_by_role(F.lit(1))
    ).first()

    n_shards = math.ceil((n_tokens or 1) * order / _NGRAMS_PER_SHARD)
    n_waves = min(_WAVES, math.ceil(n_shards / _SHARDS_FOR_A_WAVE))
    n_shards = max(n_shards, docs.sparkSession.sparkContext.defaultParallelism)
    wave_bounds = [n_shards * wave // n_waves for wave in range(n_waves + 1)]
    responses = union_all(
        workspace.hold(_fetch_shard_counts(blocks, order, range(start, stop), n_shards))
        for start, stop in zip(wave_bounds, wave_bounds[1:])
    )
    (vocab_size,) = responses.agg(F.zeroifnull(F.sum("n_words"))).first()

    sorted_responses = F.sort_array(
        F.collect_list(F.struct("shard", "small", "large"))
    ).alias("replies")
    blocks_with_counts = blocks.join(
        responses.groupBy("block").agg(sorted_responses), "block"
    )
    return blocks_with_counts, Totals(
        tuple(tokens_by_role), tuple(docs_by_role), vocab_size
    )


def read_blocks(batches: Iterable[pa.RecordBatch], order: int) -> Iterator[NgramBlock]:
    """Decode the output of :func:`count_ngrams` within a task, one row at a time."""
    for row in _rows(batches):
        offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
        _, key_indices = np.unique(
            _ngram_keys(row, offsets, order), return_inverse=True
        )
        responses = row["replies"].values
        totals = _unpack_counts(responses.field("small"), responses.field("large"))
        counts = totals.T[:, key_indices.reshape(order, -1)]
        yield NgramBlock(
            row["doc_ids"].values, row["roles"].values.to_numpy(), offsets, counts
        )


def _sum_by_role(value: Column) -> Column:
    return F.array(
        *[
            F.zeroifnull(F.sum(F.when(F.col("roles") == r, value)))
            for r in (ESTIMATING, TUNING)
        ]
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for index in range(len(batch)):
            yield {name: batch[name][index] for name in batch.column_names}


def _encode_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a block's tokens, split into byte planes for better compression."""
    hashes, offsets = hash_words(block["text"])
    encoded = pa.array(np.insert(hashes, offsets[1:], _END_OF_TEXT)).dictionary_encode()
    byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
    columns = {
        "doc_ids": block["doc_id"],
        "roles": block["role"],
        "lengths": np.diff(offsets) + 1,
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(block)], values)
            for name, values in columns.items()
        }
        | {
            "words": [encoded.dictionary.to_numpy().tobytes()],
            "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
        }
    )


def _ngram_keys(
    row: dict[str, pa.Scalar], offsets: np.ndarray, order: int
) -> np.ndarray:
    """Hash the n-grams ending at each token. Only unigram keys are odd."""
    byte_planes = pa.decompress(row["tokens"].as_buffer(), 4 * offsets[-1], "zstd")
    tokens = (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view(np.int32)
        .ravel()
    )
    word_hashes = np.frombuffer(row["words"].as_buffer(), np.uint64)[tokens]
    keys = [word_hashes | np.uint64(1)]
    for context_length in range(1, order):
        contexts = np.roll(keys[-1], 1)
        contexts[offsets[:-1]] = context_length
        keys.append(mix64(mix64(contexts) + word_hashes) & ~np.uint64(1))
    return np.concatenate(keys)


def _fetch_shard_counts(
    blocks: DataFrame, order: int, shards: range, n_shards: int
) -> DataFrame:
    """Fetch n-gram totals from the given shards. Each shard owns an equal-width key range."""

    def get_shard_ids(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(2)).view(np.int64) // (2**62 // n_shards + 1)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            lengths = row["lengths"].values.to_numpy()
            keys = _ngram_keys(row, lengths_to_offsets(lengths), order)
            roles = np.tile(np.repeat(row["roles"].values.to_numpy(), lengths), order)
            shard_ids = get_shard_ids(keys)
            selected = np.flatnonzero(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )
            keys, key_indices = np.unique(keys[selected], return_inverse=True)
            counts = np.bincount(
                3 * key_indices + roles[selected], minlength=3 * len(keys)
            ).reshape(-1, 3)

            target_shards, starts = np.unique(get_shard_ids(keys), return_index=True)
            offsets = np.append(starts, len(keys))
            yield pa.record_batch(
                {
                    "block": np.full(len(target_shards), row["block"].as_py()),
                    "shard": target_shards,
                    "keys": pack_bytes(keys, offsets),
                    **_pack_counts(counts[:, :UNSEEN], offsets),
                }
            )

    requests = blocks.mapInArrow(
        build_requests,
        "block long, shard long, keys binary, small binary, large binary",
    )
    return requests.groupBy("shard").applyInArrow(
        _aggregate_shard_requests,
        "block long, shard long, small binary, large binary, n_words long",
    )


def _aggregate_shard_requests(requests: pa.Table) -> pa.Table:
    """Return totals for one shard's requests, with its vocabulary size in the first response."""
    data, byte_offsets = unpack_bytes(requests["keys"].combine_chunks())
    encoded = pa.array(data.view(np.uint64)).dictionary_encode()
    key_indices = encoded.indices.to_numpy()
    counts = _unpack_counts(
        requests["small"].combine_chunks(), requests["large"].combine_chunks()
    )
    totals = np.stack(
        [np.bincount(key_indices, weights) for weights in counts.T], 1
    ).astype(np.int64)

    n_words = np.zeros(len(requests), np.int64)
    n_words[0] = np.count_nonzero(
        totals[encoded.dictionary.to_numpy() % 2 == 1].sum(axis=1)
    )
    responses = _pack_counts(totals.take(key_indices, axis=0), byte_offsets // 8)
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            **responses,
            "n_words": n_words,
        }
    )


def _pack_counts(count_pairs: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack counts into one byte each. The few that overflow are escaped and stored in ``large``."""
    values = count_pairs.ravel()
    escaped = np.flatnonzero(values >= _ESCAPE)
    return {
        "small": pack_bytes(np.minimum(values, _ESCAPE).astype(np.uint8), 2 * offsets),
        "large": pack_bytes(values[escaped], np.searchsorted(escaped, 2 * offsets)),
    }


def _unpack_counts(small: pa.Array, large: pa.Array) -> np.ndarray:
    values = unpack_bytes(small)[0].astype(np.int64)
    values[values == _ESCAPE] = unpack_bytes(large)[0].view(np.int64)
    return values.reshape(-1, 2)
