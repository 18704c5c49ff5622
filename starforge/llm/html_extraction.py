"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Each page is reduced to an outline of its tags, with a length and hash per text block, and only
outlines are shuffled. A host's outlines are hash-partitioned into merge groups ("lanes") of bounded
size. Each group is aligned into one wrapper, and the results are tree-reduced until one remains.
No pages are sampled out, and the work stays balanced even if one host has a third of all pages.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import rebatch_by_size
from starforge.llm.html_pages import Node, parse_page
from starforge.llm.main_text import Extractor
from starforge.llm.url_filters import extract_host
from starforge.llm.wrappers import Term, serialize_wrapper, load
from starforge.operators.frames import union_all
from starforge.operators.joins import split_join
from starforge.session import pickle_module_by_value
from starforge.storage.scratch import Workspace, materialize

pickle_module_by_value(__name__)

MERGE_GROUP_SIZE = 128
# Wrappers keep only their most frequent terms. Uncovered page sections are classified separately.
MAX_TERMS = 2_000

_BLOCK_BYTES = 2 << 20
_WRAPPER_CACHE_SIZE = 256


def infer_wrappers(pages: DataFrame, lane_size: int = MERGE_GROUP_SIZE) -> DataFrame:
    """Return each ``host`` with its serialized ``wrapper``, readable by :func:`wrappers.load`.

    Duplicate pages count once. Pages without a host share no template and get no wrapper.
    """
    if lane_size < 2:
        raise ValueError("A lane must take at least two pages")
    pages_with_host = (
        _prepare_pages(pages)
        .filter(F.col("host") != "")
        .select("host", "html", "n_bytes")
    )
    outlines = pages_with_host.mapInArrow(
        _build_outlines, "host string, wrapper string"
    ).distinct()
    with Workspace(pages.sparkSession) as workspace:
        page_counts = workspace.hold(
            pages_with_host.groupBy("host").agg(F.count("*").alias("n_lanes"))
        )
        pending = split_join(outlines, page_counts, "host").withColumn(
            "lane", F.xxhash64("wrapper")
        )
        finished, max_groups = [], 2
        while max_groups > 1:
            pending = pending.withColumn(
                "n_lanes", F.ceil(F.col("n_lanes") / lane_size)
            )
            merge_groups = pending.withColumn(
                "lane", F.pmod("lane", "n_lanes")
            ).groupBy("host", "lane")
            merged, max_groups = workspace.hold_measured(
                merge_groups.applyInArrow(
                    _merge_wrappers,
                    "host string, lane long, n_lanes long, wrapper string",
                ),
                F.zeroifnull(F.max("n_lanes")),
            )
            finished.append(merged.filter(F.col("n_lanes") == 1))
            pending = merged.filter(F.col("n_lanes") > 1)
        return materialize(
            union_all(finished).select("host", "wrapper").hint("rebalance")
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one block per line) for every row.

    If ``wrappers`` from an earlier crawl are not given, they are inferred from ``pages``. A page
    whose host has no wrapper uses one built from that page alone. Null, empty and textless HTML
    yield an empty string. Null ids and URLs are passed through, duplicate rows are preserved, and
    other columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    joined = split_join(_prepare_pages(pages), wrappers, "host", "left")
    sized_pages = joined.withColumn(
        "n_bytes", F.col("n_bytes") + F.zeroifnull(F.length("wrapper"))
    )
    return sized_pages.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    html_bytes = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        extract_host(F.col("url")).alias("host"),
        html_bytes.alias("html"),
        F.length(html_bytes).alias("n_bytes"),
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Node]:
    return (
        parse_page(source.decode(errors="replace"))
        for source in batch["html"].to_pylist()
    )


def _build_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, _BLOCK_BYTES):
        outlines = [
            serialize_wrapper(Term.of(page), MAX_TERMS) for page in _parse_pages(batch)
        ]
        yield pa.record_batch({"host": batch["host"], "wrapper": outlines})


def _merge_wrappers(lane: pa.Table) -> pa.Table:
    """Merge one group's wrappers in sorted order so that task retries are deterministic."""
    wrappers = map(load, sorted(lane["wrapper"].to_pylist()))
    merged = next(wrappers)
    for wrapper in wrappers:
        merged.absorb(wrapper)
    group_metadata = lane.select(["host", "lane", "n_lanes"]).slice(0, 1)
    return group_metadata.append_column(
        "wrapper", [[serialize_wrapper(merged, MAX_TERMS)]]
    )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    extractor_cache: dict[str, Extractor] = {}

    def extract_text(page: Node, wrapper: str | None) -> str:
        if wrapper is None:
            return Extractor(Term.of(page)).extract(page)
        if wrapper not in extractor_cache:
            if len(extractor_cache) >= _WRAPPER_CACHE_SIZE:
                extractor_cache.clear()
            extractor_cache[wrapper] = Extractor(load(wrapper))
        return extractor_cache[wrapper].extract(page)

    for batch in rebatch_by_size(batches, _BLOCK_BYTES):
        texts = list(
            map(extract_text, _parse_pages(batch), batch["wrapper"].to_pylist())
        )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
