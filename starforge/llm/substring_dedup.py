"""Remove every substring of a given length that occurs more than once anywhere in the corpus.

A suffix array finds all repeats within a shard, so sharding is content-defined: all copies of a
window have the same anchor, and all segments with the same anchor go to the same shard. Hashes are
shuffled first, and bytes are fetched only where needed. A segment whose anchor occurs only once
cannot contain a repeat, and identical segments are full duplicates, so only one representative
goes into the suffix array.

A skewed anchor whose distinct segments exceed the shard size, such as at the edges of a passage
shared by millions of documents, is split again with longer anchors. The last pass uses the whole
window as the anchor, so the algorithm terminates with an exact result regardless of skew.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.anchoring import split_segments
from starforge.llm.arrays import rebatch_by_size, unpack_bytes
from starforge.llm.documents import DOCUMENT, select_key_and_text, join_documents
from starforge.llm.expressions import bind, index_array
from starforge.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from starforge.operators.frames import union_all
from starforge.operators.joins import split_join
from starforge.session import pickle_module_by_value
from starforge.storage.scratch import Workspace, materialize

pickle_module_by_value(__name__)

WINDOW_BYTES = 200
SHARD_BYTES = 512 << 10

_PIECE_BYTES = 1 << 20
_HASHED_AT_ONCE = 64 << 10
_END_OF_SHARD, _SEPARATOR, _FIRST_BYTE = range(3)
_PLACE = "doc_id long, text_hash long, origin int"
_SEGMENTS = f"{_PLACE}, anchor long, digest long, start int, size int, recurs boolean"
_SPANS = "doc_id long, text_hash long, start int, end int"


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the maximal byte ranges (``start``, ``end``) covered by repeated windows.

    A window is repeated if the same ``window`` bytes of UTF-8 also start at any other position, in
    the same document or another, overlapping or not. All occurrences count, including the first.
    """
    chunks = _pieces(docs, window)
    span_dfs = []
    with Workspace(docs.sparkSession) as workspace:
        for anchor_bytes in sorted(
            {max(window * 8 // 25, 1), max(window * 21 // 25, 1), window}
        ):
            segments = _find_shared_segments(chunks, window, anchor_bytes, workspace)
            distinct_segments = workspace.hold(_deduplicate_segments(segments))
            duplicates = distinct_segments.filter(F.col("copies") > 1)
            span_dfs.append(
                _segments_to_spans(
                    split_join(segments, duplicates, ["anchor", "digest"], "semi")
                )
            )

            is_skewed = (F.col("anchor_total") > shard_bytes) & F.lit(
                anchor_bytes < window
            )
            candidates, n_skewed = workspace.hold_measured(
                _with_bytes(_find_partial_match_candidates(distinct_segments), chunks),
                F.count_if(is_skewed),
            )
            span_dfs.append(
                workspace.hold(
                    _find_repeats_by_shard(
                        candidates.filter(~is_skewed), window, shard_bytes
                    )
                )
            )
            if not n_skewed:
                break
            chunks = (
                candidates.filter(is_skewed)
                .select(*DOCUMENT, "origin", "data")
                .distinct()
            )
            chunks = workspace.hold(chunks)
            workspace.release(candidates)
        return materialize(_merge_spans(union_all(span_dfs)))


def dedup_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A span may end in the middle of a character, so ``kept`` is binary. Null text is treated as
    empty. Duplicate rows match each other like any two documents. Other columns are ignored.
    """
    spans_by_doc = (
        find_repeated_spans(docs, window, shard_bytes)
        .groupBy(*DOCUMENT)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    data = F.col("text").cast("binary")
    spans = F.col("spans")
    return join_documents(select_key_and_text(docs), spans_by_doc, how="left").select(
        "doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        F.coalesce(spans, F.array()).alias("spans"),
        F.when(spans.isNull(), data)
        .otherwise(_remove_spans(data, spans))
        .alias("kept"),
    )


def find_repeated_ranges(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Use a suffix array to find the segment, start and end of each run of repeated windows."""
    delimited = np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    text = np.append(delimited, np.int16(_END_OF_SHARD))
    segment_starts = offsets + np.arange(len(offsets))
    ends = np.append(
        np.repeat(segment_starts[1:] - 1, np.diff(segment_starts)), len(delimited)
    )

    suffix_array = build_suffix_array(text)
    match_ranks = np.flatnonzero(
        compute_permuted_lcp(text, suffix_array, ends)[suffix_array] >= window
    )
    repeat_mask = np.zeros(len(text), np.int8)
    repeat_mask[suffix_array[match_ranks]] = repeat_mask[
        suffix_array[match_ranks - 1]
    ] = 1
    starts, stops = np.flatnonzero(np.diff(repeat_mask, prepend=0)).reshape(-1, 2).T
    segments = np.searchsorted(segment_starts, starts, side="right") - 1
    return (
        segments,
        starts - segment_starts[segments],
        stops - segment_starts[segments] + window - 1,
    )


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    """Split long texts into overlapping chunks so that each window lies in exactly one chunk."""

    def split_into_chunks(data: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.length(data) - window, F.lit(_PIECE_BYTES)),
            lambda offset: F.struct(
                offset.alias("origin"),
                F.substring(data, offset + 1, _PIECE_BYTES + window - 1).alias("data"),
            ),
        )

    eligible_docs = select_key_and_text(docs).filter(F.octet_length("text") >= window)
    return eligible_docs.select(
        *DOCUMENT, F.inline(bind(F.col("text").cast("binary"), split_into_chunks))
    )


def _find_shared_segments(
    chunks: DataFrame, window: int, anchor_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return the segments whose anchor occurs at more than one position."""

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _HASHED_AT_ONCE):
            yield split_segments(batch, window, anchor_bytes)

    segments = workspace.hold(
        chunks.withColumn("n_bytes", F.length("data")).mapInArrow(
            segment_batches, _SEGMENTS
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("recurs").cast("int") + 1).alias("n")
    )
    shared_segments = workspace.hold(
        split_join(segments, anchor_counts.filter(F.col("n") > 1), "anchor", "semi")
    )
    workspace.release(segments)
    return shared_segments


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its count and the location of one occurrence."""
    return segments.groupBy("anchor", "digest", "size", "recurs").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*DOCUMENT, "origin", "start")).alias("place"),
    )


def _find_partial_match_candidates(distinct_segments: DataFrame) -> DataFrame:
    """Return the distinct segments of anchors where some segment may be partially repeated."""
    may_overlap = (F.count("*") > 1) | F.bool_or("recurs")
    anchors = distinct_segments.groupBy("anchor").agg(
        (may_overlap & (F.min("copies") == 1)).alias("is_open"),
        F.sum("size").alias("anchor_total"),
    )
    return split_join(distinct_segments, anchors.filter("is_open"), "anchor")


def _with_bytes(segments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Fetch each segment's bytes and return the segment as a chunk of its document."""
    segments_by_chunk = (
        segments.select("place.*", "size", "anchor", "anchor_total")
        .groupBy(*DOCUMENT, "origin")
        .agg(
            F.collect_list(F.struct("start", "size", "anchor", "anchor_total")).alias(
                "wanted"
            )
        )
    )

    def extract_segments(data: Column) -> Column:
        return F.transform(
            F.sort_array("wanted"),
            lambda segment: F.struct(
                (F.col("origin") + segment["start"]).alias("origin"),
                F.substring(data, segment["start"] + 1, segment["size"]).alias("data"),
                segment["anchor"].alias("anchor"),
                segment["anchor_total"].alias("anchor_total"),
            ),
        )

    joined = join_documents(chunks, segments_by_chunk, "origin")
    return joined.select(*DOCUMENT, F.inline(bind(F.col("data"), extract_segments)))


def _find_repeats_by_shard(
    filled: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Group segments into shards by anchor and find the repeated spans in each shard."""

    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_size(batches, shard_bytes):
            doc_id, text_hash, origin, data = shard["segments"].flatten().flatten()
            rows, starts, ends = find_repeated_ranges(*unpack_bytes(data), window)
            bounds = [
                (origin.to_numpy()[rows] + bound).astype(np.int32)
                for bound in (starts, ends)
            ]
            columns = [doc_id.take(rows), text_hash.take(rows), *bounds]
            yield pa.record_batch(columns, [*DOCUMENT, "start", "end"])

    anchors = filled.groupBy("anchor").agg(
        F.collect_set(F.struct(*DOCUMENT, "origin", F.col("data"))).alias("segments")
    )
    n_bytes = F.aggregate(
        "segments.data", F.lit(0), lambda acc, data: acc + F.length(data)
    )
    return anchors.select("segments", n_bytes.alias("n_bytes")).mapInArrow(
        find_repeats, _SPANS
    )


def _segments_to_spans(segments: DataFrame) -> DataFrame:
    start = F.col("origin") + F.col("start")
    return segments.select(
        *DOCUMENT, start.alias("start"), (start + F.col("size")).alias("end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy(*DOCUMENT).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn("after_gap", F.col("start") > prev_max_end)
    runs = flagged.withColumn("run", F.count_if("after_gap").over(window_spec)).groupBy(
        *DOCUMENT, "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans.

    Casting to string and back neither validates nor modifies the bytes.
    """

    def concat_gaps(content: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = F.zeroifnull(F.get(spans, index - 1)["end"])
            end = F.coalesce(F.get(spans, index)["start"], F.length(content))
            return F.substring(content, start + 1, end - start).cast("string")

        return F.array_join(
            F.transform(index_array(F.size(spans) + 1), extract_gap), ""
        ).cast("binary")

    return bind(data, concat_gaps)
