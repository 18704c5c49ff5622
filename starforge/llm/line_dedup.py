"""Deduplicate repeated runs of lines, across and within documents.

Lines are mapped to ids, and a suffix array is built over each document's id sequence. An LCP
interval in which adjacent suffixes share enough lines holds every occurrence of one repeated run.
The first occurrence is kept and the rest are removed. A unique line cannot be part of a repeat,
so unique lines act as segment separators and are excluded from the sort.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starforge.llm.documents import DOCUMENT, select_key_and_text, with_findings
from starforge.llm.expressions import (
    bind,
    with_non_inlined_columns,
    non_blank_lines,
    has_word,
    index_array,
)
from starforge.llm.prefix_doubling import SUFFIX_ORDER, rank_pairs, build_suffix_array
from starforge.operators.joins import split_join
from starforge.storage.scratch import Workspace, materialize

MIN_LINES = 2
MIN_CHARS = 20


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the document key, first ``line`` and ``n_lines`` of each non-nested duplicate run.

    A run needs at least ``min_lines`` lines, or one line of at least ``min_chars`` characters, so a
    lone "Yes." or closing brace is ignored. ``source_doc_id`` and ``source_line`` locate the first
    occurrence, ordered by document id (nulls first), then text hash, then line number.

    Lines are compared exactly. Lines without a word are skipped and not numbered.
    """
    with Workspace(docs.sparkSession) as workspace:
        suffixes = build_suffix_array(
            _find_repeated_lines(docs, min_chars, workspace), workspace
        )
        duplicates = _find_later_occurrences(
            workspace.hold(_assign_lcp_intervals(suffixes, min_lines)), min_lines
        )
        window = _document_window(F.desc("n_lines"), "source_doc_id", "source_line")
        max_prev_end = F.max(_run_end()).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        runs = duplicates.withColumn("new_from", F.greatest("line", max_prev_end))
        return materialize(runs.filter(F.col("new_from") < _run_end()))


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return each input ``row`` and its ``text`` without the runs from :func:`find_repeated_runs`.

    ``n_runs`` and ``n_removed`` count the removed runs and lines. Blank lines are always kept, and
    null and empty texts are returned unchanged. Rows with the same id and text are treated as one
    document, not as duplicates of each other, and get the same result.
    """
    line_numbers = F.sequence("new_from", _run_end() - 1)
    removals = (
        find_repeated_runs(docs, min_lines, min_chars)
        .groupBy(*DOCUMENT)
        .agg(
            F.count("*").alias("n_runs"),
            F.flatten(F.collect_list(line_numbers)).alias("removed"),
        )
    )
    text = F.col("row.text")
    removed = F.col("removed")
    return with_non_inlined_columns(
        with_findings(docs, removals),
        text=F.when(removed.isNull(), text).otherwise(_remove_lines(text, removed)),
    ).select(
        "row",
        "text",
        F.zeroifnull("n_runs").alias("n_runs"),
        F.zeroifnull(F.array_size(removed)).cast("long").alias("n_removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Apply :func:`dedup_lines`, keeping the input columns and recomputing ``n_chars`` if present.

    A document that loses all its words is dropped.
    """
    is_unchanged = F.col("n_removed") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    deduped = dedup_lines(docs, min_lines, min_chars).filter(
        is_unchanged | has_word(F.col("text"))
    )
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    return deduped.select(row.alias("row")).select("row.*")


def _document_window(*tie_breakers: Column | str) -> WindowSpec:
    return Window.partitionBy(*DOCUMENT).orderBy("line", *tie_breakers)


def _run_end() -> Column:
    return F.col("line") + F.col("n_lines")


def _find_repeated_lines(
    docs: DataFrame, min_chars: int, workspace: Workspace
) -> DataFrame:
    """Return one suffix per occurrence of a repeated line, comparing lines by a 96-bit hash."""
    line_structs = F.transform(
        non_blank_lines(F.col("text")),
        lambda line, index: F.struct(
            index.alias("line"),
            F.xxhash64(line).alias("first"),
            F.hash(line).alias("second"),
            (F.length(line) >= min_chars).alias("is_long"),
        ),
    )
    lines = workspace.hold(
        select_key_and_text(docs).select(*DOCUMENT, F.inline(line_structs))
    )
    ranked, _ = rank_pairs(lines, workspace, min_count=2)
    repeated = ranked.select(
        *DOCUMENT, "line", "is_long", F.col("rank").alias("symbol")
    ).distinct()
    segment_id = F.col("line") - F.row_number().over(_document_window())
    segments = repeated.withColumn("stretch", segment_id)
    segment_end = F.max("line").over(Window.partitionBy(*DOCUMENT, "stretch")) + 1
    return segments.withColumn("end", segment_end).drop("stretch")


def _assign_lcp_intervals(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Group suffixes that share at least ``min_lines`` lines into LCP intervals, numbered from 1.

    Suffixes that start with the same long line also form an interval, numbered 0. ``shared`` is
    the LCP with the previous member, or null for the first member.
    """
    lcp = F.col("lcp")
    numbered = SUFFIX_ORDER.annotate(
        suffixes, totals={"number": (lcp < min_lines).cast("int")}
    )

    def build_membership(interval: Column, min_lcp: int) -> Column:
        return F.struct(
            interval.alias("interval"), F.when(lcp >= min_lcp, lcp).alias("shared")
        )

    by_run = build_membership(F.col("number"), min_lines)
    by_line = build_membership(F.lit(0).cast("long"), 1)
    memberships = F.when(F.col("is_long"), F.array(by_run, by_line)).otherwise(
        F.array(by_run)
    )
    return numbered.select(*DOCUMENT, "line", "symbol", F.inline(memberships))


def _find_later_occurrences(members: DataFrame, min_lines: int) -> DataFrame:
    """Return all but the earliest member of each interval, with the longest run they all share."""
    position = F.struct(*DOCUMENT, "line")
    intervals = members.groupBy("symbol", "interval").agg(
        F.min(position).alias("source"), F.min("shared").alias("depth")
    )
    occurrences = split_join(
        members, intervals.filter(F.col("depth").isNotNull()), ["symbol", "interval"]
    )
    return occurrences.filter(position != F.col("source")).select(
        *DOCUMENT,
        "line",
        F.when(F.col("depth") >= min_lines, F.col("depth"))
        .otherwise(1)
        .alias("n_lines"),
        F.col("source.doc_id").alias("source_doc_id"),
        F.col("source.line").alias("source_line"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines. ``line_numbers`` indexes only the lines that contain a word."""

    def join_remaining(lines: Column) -> Column:
        all_indices = index_array(F.size(lines))
        removed_indices = bind(
            F.filter(all_indices, lambda index: has_word(lines[index])),
            lambda non_blank: F.transform(
                line_numbers, lambda number: non_blank[number]
            ),
        )
        return F.array_join(
            F.transform(
                F.array_except(all_indices, removed_indices), lambda i: lines[i]
            ),
            "\n",
        )

    return bind(F.split(text, "\n"), join_remaining)
