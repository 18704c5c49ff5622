"""Pack tokenized documents into training sequences of several context lengths.

Spark splits documents at the maximum context length, routes each piece to the smallest tier that
fits it, and hash-partitions the pieces into pools, which also mixes the sources. Within each pool,
tiers are packed longest first, gaps in long windows are filled from the shorter tiers, and the
windows are grouped into steps that roughly balance the load across devices.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import rebatch_by_size, unpack_bytes
from starforge.llm.expressions import bind
from starforge.llm.tier_packer import Piece, assign_steps, pack_tiers
from starforge.llm.tokenizing import TOKEN_TYPE, tokenize
from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)

POOL_TEXT_BYTES = 2 << 20

_ID_BYTES = TOKEN_TYPE.itemsize
# Only a row duplicated across very many tasks can skew a pool. Such pools are packed in chunks.
_LARGEST_POOL_BYTES = 32 << 20
_PIECES_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    tier long, step_id long, device long, ids binary
"""


@dataclass(frozen=True)
class PackingConfig:
    """Context lengths to train on and how each step is distributed across devices.

    In each step, each of the ``devices`` gets windows of one tier whose total size equals the
    longest tier. With ``close_gaps``, pieces are split further until at most one window per pool
    has padding; otherwise, only documents that exceed the longest tier are split.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    devices: int = 8
    close_gaps: bool = True


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    config: PackingConfig = PackingConfig(),
    pool_text_bytes: int = POOL_TEXT_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece.

    A piece is ``length`` tokens beginning at ``start`` in a document of ``doc_tokens`` tokens,
    stored in ``ids`` as little-endian uint32. It is placed at ``offset`` in ``sequence_id``, which
    has a capacity of ``tier`` tokens and is trained in ``step_id`` on ``device``. Sequence and step
    ids are unique but not consecutive. They are independent of the partitioning unless the input
    has fully duplicated rows.

    Every row is packed, including those with null or duplicate ids. Null or empty text becomes the
    single token ``eos_token_id``. Other columns are ignored, and empty input yields no pieces.
    """
    (text_bytes,) = docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()
    n_pools = math.ceil((text_bytes or 1) / pool_text_bytes)
    pieces = route_pieces(tokenize(docs, tokenizer_path, eos_token_id), config.tiers)
    pool = F.pmod(F.xxhash64("doc_id", "copy", "start", "ids"), n_pools)
    pooled = pieces.withColumn("pool", pool).drop("copy")

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(key[0].as_py(), n_pools)
        step_ids = count(key[0].as_py(), n_pools)
        for block in rebatch_by_size(batches, _LARGEST_POOL_BYTES):
            yield _pack_block(block, config, sequence_ids, step_ids)

    return pooled.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def route_pieces(tokenized: DataFrame, tiers: tuple[int, ...]) -> DataFrame:
    """Split ``ids`` at the longest tier and assign each piece the smallest ``tier`` that fits."""
    max_length = max(tiers)

    def count_tokens(ids: Column) -> Column:
        return (F.length(ids) / _ID_BYTES).cast("int")

    def split_into_pieces(ids: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), count_tokens(ids) - 1, F.lit(max_length)),
            lambda start: F.struct(
                start.alias("start"),
                count_tokens(ids).alias("doc_tokens"),
                F.substring(ids, start * _ID_BYTES + 1, max_length * _ID_BYTES).alias(
                    "ids"
                ),
            ),
        )

    pieces = tokenized.select(
        "doc_id", "copy", F.inline(bind(F.col("ids"), split_into_pieces))
    )
    tier = F.coalesce(
        *[F.when(count_tokens(F.col("ids")) <= size, size) for size in sorted(tiers)]
    )
    return pieces.withColumns({"tier": tier, "n_bytes": F.length("ids")})


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence, with unpadded ``ids`` and piece ``lengths``."""
    sequences = pieces.groupBy("sequence_id", "tier", "step_id", "device").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        )
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    return sequences.withColumns({"lengths": F.col("pieces.length"), "ids": ids}).drop(
        "pieces"
    )


def _pack_block(
    block: pa.RecordBatch,
    config: PackingConfig,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> pa.RecordBatch:
    block = block.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids")])
    data, byte_offsets = unpack_bytes(block["ids"])
    pieces_by_tier = {tier: [] for tier in config.tiers}
    lengths = (np.diff(byte_offsets) // _ID_BYTES).tolist()
    for row, tier in enumerate(block["tier"].to_pylist()):
        pieces_by_tier[tier].append(Piece(lengths[row], row))

    placements = []
    for tier, windows in pack_tiers(pieces_by_tier, config.close_gaps).items():
        steps = assign_steps(windows, config.devices, max(config.tiers) // tier)
        for step, step_id in zip(steps, step_ids):
            for (window, device), sequence_id in zip(step, sequence_ids):
                offset = 0
                for piece in window.pieces:
                    placements.append(
                        (*piece, sequence_id, offset, tier, step_id, device)
                    )
                    offset += piece.length

    length, row, skip, sequence_id, offset, tier, step_id, device = np.array(
        placements, np.int64
    ).T
    byte_starts = byte_offsets[row] + skip * _ID_BYTES
    ids = [
        data[start : start + n].tobytes()
        for start, n in zip(byte_starts, length * _ID_BYTES)
    ]
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(row),
            "start": block["start"].to_numpy()[row] + skip,
            "length": length,
            "doc_tokens": block["doc_tokens"].take(row).cast(pa.int64()),
            "sequence_id": sequence_id,
            "offset": offset,
            "tier": tier,
            "step_id": step_id,
            "device": device,
            "ids": pa.array(ids, pa.binary()),
        }
    )
