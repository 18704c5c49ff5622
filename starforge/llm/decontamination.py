"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Both sides are normalized to templates, and windows of template tokens are joined by hash. Windows
that match at the same relative offset form one alignment, whose slots must be bound consistently:
a value that repeats in the item must map to the same replacement throughout.

The full corpus scan emits only hashes. Slot values are fetched afterwards, for matching windows
only. Those windows form a document's excerpt. Excerpts are deduplicated before alignment, which
avoids a many-to-many join explosion when many items and documents share a passage.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import (
    DOCUMENT,
    broadcast_if_small,
    select_key_and_text,
    join_documents,
    text_or_empty,
    with_findings,
)
from starforge.llm.expressions import bind, with_non_inlined_columns
from starforge.llm.templates import (
    NAME,
    PLACEHOLDERS,
    normalize_case,
    template_of,
    hash_tokens,
    extract_tokens,
    window_at,
    hash_window,
)
from starforge.operators.joins import split_join
from starforge.storage.scratch import Workspace, materialize, materialize_with_metric

_ITEM = ("item_id", "item_hash", "item_tokens")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    The document must match ``enough_tokens`` of the item, or ``enough_share`` of a short item, in
    windows of ``window`` tokens. An item shorter than that is a single window. Items with fewer
    than ``shortest_item`` tokens are indistinguishable from ordinary prose and are ignored. Windows
    with changed slots count if at least ``consistency`` of the alignment's slot values map to
    exactly one replacement.
    """

    window: int = 8
    shortest_item: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.6
    consistency: float = 0.75


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    ``matched_tokens`` and ``coverage`` measure how much of the item matched, and ``verbatim`` is
    true if no matched value was changed. Matching ignores case, punctuation and whitespace. Null
    and empty texts match nothing, null ids are passed through, duplicate rows on either side
    count once, and other columns are ignored.
    """
    with Workspace(docs.sparkSession) as workspace:
        doc_excerpts, leaks = _match_excerpts(docs, benchmark, config, workspace)
        return materialize(split_join(doc_excerpts, leaks, "excerpt").drop("excerpt"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the best-matching item for every row."""
    findings = _summarize_leaks(docs, benchmark, config)
    return join_documents(select_key_and_text(docs), findings, how="left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull("best.matched_tokens").alias("matched_tokens"),
        F.zeroifnull("best.coverage").alias("coverage"),
        F.coalesce(~F.col("best.verbatim"), F.lit(False)).alias("reparameterized"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, preserving the input columns."""
    findings = _summarize_leaks(docs, benchmark, config)
    return (
        with_findings(docs, findings).filter(F.col("n_items").isNull()).select("row.*")
    )


def _summarize_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``n_items`` and the ``best`` match per contaminated document, computed per excerpt."""
    match_details = F.struct("item_id", "matched_tokens", "coverage", "verbatim")
    sort_key = F.struct("matched_tokens", "coverage", "verbatim", "item_id")
    with Workspace(docs.sparkSession) as workspace:
        doc_excerpts, leaks = _match_excerpts(docs, benchmark, config, workspace)
        summaries = leaks.groupBy("excerpt").agg(
            F.count("*").alias("n_items"),
            F.max_by(match_details, sort_key).alias("best"),
        )
        findings = split_join(doc_excerpts, summaries, "excerpt").drop("excerpt")
        return broadcast_if_small(*materialize_with_metric(findings, F.count("*")))


def _match_excerpts(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from document to ``excerpt``, and the items matched by each excerpt."""
    item_windows = workspace.hold(_index_item_windows(benchmark, config))
    excerpts = workspace.hold(
        _extract_excerpts(select_key_and_text(docs), item_windows, workspace)
    )
    hits = excerpts.dropDuplicates(["excerpt"]).select("excerpt", F.inline("hits"))
    hits = hits.withColumn("required_values", _required_values(F.col("values")))
    pairs = split_join(hits, item_windows.drop("generic"), ["shape", "required_values"])
    return excerpts.select(*DOCUMENT, "excerpt").distinct(), _score_alignments(
        _alignments(pairs), config
    )


def _index_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Index every window of every benchmark item, with its slots and their values."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    # Names are undetectable in all-uppercase or all-lowercase copies, so also index items without them.
    case_variants = bind(
        extract_tokens(F.col("text")),
        lambda tokens: F.array(tokens, normalize_case(tokens)),
    )
    items = items.select(
        "item_id",
        F.xxhash64("text").alias("item_hash"),
        F.explode(case_variants).alias("tokens"),
    )
    items = with_non_inlined_columns(
        items.filter(F.size("tokens") >= config.shortest_item),
        template=template_of(F.col("tokens")),
        item_tokens=F.size("tokens"),
        width=F.least(F.size("tokens"), F.lit(config.window)),
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            start.alias("item_start"),
            window_at(F.col("template"), start, F.col("width")).alias("slots"),
            normalize_case(window_at(F.col("tokens"), start, F.col("width"))).alias(
                "item_values"
            ),
        )

    starts = F.sequence(F.lit(0), F.col("item_tokens") - F.col("width"))
    windows = items.select(
        *_ITEM, F.inline(F.transform(starts, build_window))
    ).distinct()
    n_slots = F.size(F.filter("slots", lambda slot: slot.isin(*PLACEHOLDERS)))
    template_hash = F.xxhash64(hash_tokens(F.col("slots")))
    windows = windows.withColumns(
        {"shape": template_hash, "generic": 2 * n_slots > F.size("slots")}
    )
    return windows.withColumn("required_values", _required_values(F.col("item_values")))


def _required_values(values: Column) -> Column:
    """Build a join key that forces an exact value match for windows of mostly placeholders.

    Such windows would otherwise match any table of numbers.
    """
    return F.when(F.col("generic"), F.xxhash64(values)).otherwise(0)


def _extract_excerpts(
    docs: DataFrame, item_windows: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each document's ``hits``: windows that match an item's template, with their tokens.

    Offsets are relative to the first hit, so the hash of the hits (``excerpt``) does not depend on
    their position in the document.
    """
    template_hashes, n_template_hashes = workspace.hold_counted(
        item_windows.select(
            "shape", "generic", F.size("slots").alias("width")
        ).distinct()
    )
    widths = sorted(
        row.width for row in template_hashes.select("width").distinct().collect()
    ) or [1]
    hit = F.struct("start", "width", "shape", "generic")
    candidates, n_hits = workspace.hold_measured(
        split_join(
            _hash_document_windows(docs, widths),
            broadcast_if_small(template_hashes, n_template_hashes),
            "shape",
        )
        .groupBy(*DOCUMENT)
        .agg(
            F.sort_array(F.collect_set(hit)).alias("hits"),
            F.min("start").alias("first"),
        ),
        F.zeroifnull(F.sum(F.size("hits"))),
    )

    def enrich_hits(tokens: Column) -> Column:
        def enrich_hit(window: Column) -> Column:
            start = window["start"]
            values = normalize_case(window_at(tokens, start, window["width"]))
            return window.withField("values", values).withField(
                "start", start - F.col("first")
            )

        return F.transform("hits", enrich_hit)

    candidate_docs = join_documents(docs, broadcast_if_small(candidates, n_hits))
    enriched = with_non_inlined_columns(
        candidate_docs, filled=bind(extract_tokens(F.col("text")), enrich_hits)
    )
    hits = F.col("filled")
    return enriched.select(
        *DOCUMENT, hits.alias("hits"), F.xxhash64(hits).alias("excerpt")
    )


def _hash_document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return the ``start`` and template hash (``shape``) of every document window of each width.

    Windows are hashed after the explode so that Spark's generated code reads the array in place.
    A higher-order function would be interpreted and would box every number.
    """
    hashed = with_non_inlined_columns(
        docs, hashes=hash_tokens(bind(extract_tokens(F.col("text")), template_of))
    )
    exploded = hashed.select(
        *DOCUMENT, "hashes", F.posexplode("hashes").alias("start", "token")
    )
    template_hashes = F.array(
        *[hash_window(F.col("hashes"), F.col("start"), width) for width in widths]
    )
    return exploded.select(
        *DOCUMENT, "start", F.explode(template_hashes).alias("shape")
    )


def _alignments(pairs: DataFrame) -> DataFrame:
    """Group matches by excerpt, item and offset. The item's window count bounds the group size."""
    positions = F.sequence("item_start", F.col("item_start") + F.col("width") - 1)
    bindings = F.filter(
        F.arrays_zip("slots", "item_values", "values"),
        lambda binding: binding["slots"].isin(*PLACEHOLDERS),
    )
    offset = (F.col("start") - F.col("item_start")).alias("place")
    return pairs.groupBy("excerpt", *_ITEM, offset).agg(
        _collect_array_union(positions).alias("matched"),
        _collect_array_union(
            F.when(F.col("values") == F.col("item_values"), positions)
        ).alias("unchanged"),
        _collect_array_union(bindings).alias("bindings"),
    )


def _binding_consistency(bindings: Column) -> Column:
    """Return the fraction of slot values with a single replacement. Names must map one-to-one."""

    def is_consistent(binding: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            same_source = other["item_values"] == binding["item_values"]
            same_target = other["values"] == binding["values"]
            is_name_collision = (binding["slots"] == NAME) & same_target & ~same_source
            return (same_source & ~same_target) | is_name_collision

        return ~F.exists(bindings, conflicts_with)

    n_values = F.size(F.array_distinct(bindings["item_values"]))
    return F.coalesce(
        F.try_divide(F.size(F.filter(bindings, is_consistent)), n_values), F.lit(1.0)
    )


def _score_alignments(alignments: DataFrame, config: MatchConfig) -> DataFrame:
    is_consistent = _binding_consistency(F.col("bindings")) >= config.consistency
    valid_positions = F.when(is_consistent, F.col("matched")).otherwise(
        F.col("unchanged")
    )
    totals = alignments.groupBy("excerpt", *_ITEM).agg(
        F.size(_collect_array_union(valid_positions))
        .cast("long")
        .alias("matched_tokens"),
        F.size(_collect_array_union(F.col("unchanged"))).alias("unchanged_tokens"),
    )
    n_matched = F.col("matched_tokens")
    return totals.select(
        "excerpt",
        "item_id",
        n_matched,
        (n_matched / F.col("item_tokens")).alias("coverage"),
        (n_matched == F.col("unchanged_tokens")).alias("verbatim"),
    ).filter(
        (n_matched >= config.enough_tokens) | (F.col("coverage") >= config.enough_share)
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
