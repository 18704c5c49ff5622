"""Shuffle rows as zstd-compressed Arrow IPC payloads.

Spark's default shuffle codec only compresses repeated sequences and cannot be changed in a running
session. Small, rarely repeating byte values, such as packed deltas, compress far better with zstd.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import pickle_module_by_value
from starforge.storage.tasks import shuffle_partitions

pickle_module_by_value(__name__)

# Bytes a task buffers before serializing its rows into one payload per hash bucket.
GATHERED_BYTES = 32 * 1024**2

_ADDRESS = "__address"


def repartition_compressed(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, trading CPU time for a smaller shuffle."""
    # Use more buckets than partitions to balance partition sizes.
    bucket_id = F.pmod(
        F.xxhash64(*keys), F.lit(2 * shuffle_partitions(df.sparkSession))
    )
    compressed_df = df.withColumn(_ADDRESS, bucket_id).mapInArrow(
        _serialize_batches, "address long, parcel binary"
    )
    return compressed_df.repartition("address").mapInArrow(
        _deserialize_batches, df.schema
    )


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _buffer_batches(batches):
        table = table.sort_by(_ADDRESS)
        bucket_ids, offsets, counts = np.unique(
            table[_ADDRESS].to_numpy(), return_index=True, return_counts=True
        )
        rows = table.drop_columns(_ADDRESS)
        payloads = [
            _to_compressed_ipc(rows.slice(offset, count))
            for offset, count in zip(offsets, counts)
        ]
        yield pa.record_batch(
            {"address": bucket_ids, "parcel": pa.array(payloads, pa.binary())}
        )


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pa.ipc.open_stream(payload.as_py(), options=options)


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= GATHERED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_compressed_ipc(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()
