"""Test the distributed suffix array and line deduplication against brute-force references."""

import os
import random

import pytest

from starforge.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    find_repeated_runs,
)
from starforge.llm.prefix_doubling import build_suffix_array
from starforge.storage.scratch import Workspace
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_supplied_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, frame

pytestmark = pytest.mark.usefixtures("without_python")


def reference_dedup(rows, min_lines=2, min_chars=20):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ]
        duplicate_indices = set()
        for start, index in enumerate(nonblank_indices):
            for size in (
                {min_lines, 1} if len(lines[index]) >= min_chars else {min_lines}
            ):
                run = tuple(lines[i] for i in nonblank_indices[start : start + size])
                if len(run) == size:
                    duplicate_indices.update(
                        nonblank_indices[start : start + size] if run in seen else ()
                    )
                    seen.add(run)
        deduped_lines = [
            line for index, line in enumerate(lines) if index not in duplicate_indices
        ]
        results.append((doc_id, "\n".join(deduped_lines), len(duplicate_indices)))
    return results


def test_suffix_array_and_lcp_match_brute_force(spark):
    rng = random.Random(1)
    sequences = [rng.choices([1, 2], k=rng.randint(1, 14)) for _ in range(25)]
    sequences += [[1] * 21, [1] * 16, [1, 2] * 9, [3, *sequences[0], 3], sequences[0]]
    rows = [
        (d, 0, i, len(s), s[i]) for d, s in enumerate(sequences) for i in range(len(s))
    ]
    suffixes = frame(
        spark, "doc_id long, text_hash long, line int, end int, symbol long", rows
    )
    with Workspace(spark) as workspace:
        suffix_array = build_suffix_array(suffixes, workspace).orderBy(
            "ranks", "doc_id", "line"
        )
        actual = [
            tuple(row) for row in suffix_array.select("doc_id", "line", "lcp").collect()
        ]

    expected = sorted(
        (sequences[doc_id][line:], doc_id, line) for doc_id, _, line, _, _ in rows
    )
    assert actual == [
        (doc_id, line, len(os.path.commonprefix([suffix, previous[0]])))
        for (suffix, doc_id, line), previous in zip(expected, [([],), *expected])
    ]


@pytest.mark.parametrize("min_lines", [2, 3])
def test_dedup_matches_sequential_reference(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "d", "e", "f", "", " ", "a line that is long enough alone"]
    rows = [
        (-n, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for n in range(1, 60)
    ]
    rows += read_supplied_rows("documents", "doc_id", "text")[:400]
    docs = with_clashing_columns(documents(spark, rows + edge_case_rows()))
    expected = reference_dedup(rows, min_lines) + [
        (*row, 0) for row in edge_case_rows()
    ]
    assert_rows(
        dedup_lines(docs, min_lines).select("row.doc_id", "text", "n_removed"), expected
    )


def test_repeated_run_is_reported_once_at_maximal_length(spark):
    rows = [
        (1, "x\na\nb\nc\nd\ne\ny"),
        (2, "z\nz2\na\nb\n\nc\nd\ne\nw\na"),
        (3, "c\nd"),
    ]
    rows.append((4, "\n".join(f"line {number}" for number in range(30_000))))
    runs = find_repeated_runs(documents(spark, rows))
    actual = runs.select("doc_id", "line", "n_lines", "source_doc_id", "source_line")
    assert_rows(actual, [(2, 2, 5, 1, 1), (3, 0, 2, 1, 3)])


def test_drops_emptied_documents_and_recomputes_lengths(spark):
    rows = [
        (None, "a\nb", 99),
        (2, "a\n\nb", 4),
        (3, "a\nb\né", 5),
        (4, "", 0),
        (5, None, None),
    ]
    cleaned = drop_repeated_lines(
        frame(spark, "doc_id long, text string, n_chars long", rows)
    )
    assert_rows(cleaned, [rows[0], (3, "é", 1), *rows[3:]])


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
