"""Test that copied and re-parameterized questions are flagged and near misses are not.

All questions are synthetic.
"""

import re

import pytest
from pyspark.sql import functions as F

from starforge.llm import decontamination
from starforge.llm import documents as document_tools
from starforge.llm.decontamination import find_leaks, flag_contaminated
from starforge.llm.templates import NAME, NUMBER, UNIT, template_of, extract_tokens
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, frame

pytestmark = pytest.mark.usefixtures("without_python")

QUESTION_TEMPLATE = (
    "{} carries {} kg of flour to {}, and then {} hands {} kg of sugar back to {}. "
    "How much more does {} carry than {} now?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", 12, "Tobin", "Tobin", 7, "Mara", "Mara", "Tobin"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Sum 1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (None, "which große river splits the capital"),
    (4, "too short"),
    (5, None),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return frame(spark, "item_id long, text string", items)


def test_flags_only_true_leaks_with_and_without_broadcast(spark, monkeypatch):
    reparameterized = QUESTION_TEMPLATE.format(
        "Ines", "1,250.5", "Ode", "Ode", "nine", "Ines", "Ines", "Ode"
    )
    clean = (False, None, False)
    cases = [
        (
            f"{generate_text(1, 20_000)} {ORIGINAL_QUESTION} {generate_text(2, 30)}",
            (True, 1, False),
        ),
        (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), (True, 1, False)),
        (ORIGINAL_QUESTION.lower(), (True, 1, False)),
        (" ".join(ORIGINAL_QUESTION.split()[:14]), (True, 1, False)),
        (reparameterized.replace("kg", "pounds"), (True, 1, True)),
        ("So, WHICH GROSSE RIVER SPLITS THE CAPITAL?", (True, None, False)),
        (BENCHMARK_ITEMS[2][1], (True, 2, False)),
        (QUESTION_TEMPLATE.format("Ab", 1, "Cd", "Ef", 2, "Gh", "Ij", "Kl"), clean),
        (QUESTION_TEMPLATE.format("Ab", 1, "Ab", "Ab", 2, "Ab", "Ab", "Ab"), clean),
        (" ".join(ORIGINAL_QUESTION.split()[:9]), clean),
        ("Sum " + " ".join(map(str, range(50, 90))), clean),
        ("too short", clean),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)] + edge_case_rows()
    expected = [(doc_id, *result) for doc_id, (_, result) in enumerate(cases)]
    expected += [(doc_id, *clean) for doc_id, _ in edge_case_rows()]
    rows = rows + [(None, ORIGINAL_QUESTION)] * 2
    expected = expected + [(None, True, 1, False)] * 2

    for broadcast_rows in (document_tools.BROADCAST_ROWS, 0):
        monkeypatch.setattr(document_tools, "BROADCAST_ROWS", broadcast_rows)
        flags = flag_contaminated(
            with_clashing_columns(documents(spark, rows)), benchmark(spark)
        )
        assert_rows(
            flags.select("doc_id", "contaminated", "item_id", "reparameterized"),
            expected,
        )


def test_reports_every_leaked_item_per_document(spark):
    both_items = f"{ORIGINAL_QUESTION} {generate_text(1, 9)} {BENCHMARK_ITEMS[2][1]}"
    rows = [
        (1, both_items),
        (1, both_items),
        (2, f"{generate_text(2, 9)} {both_items}"),
        (3, ORIGINAL_QUESTION),
        (4, generate_text(4, 40)),
    ]
    leaks = find_leaks(documents(spark, rows), benchmark(spark))
    assert_rows(
        leaks.select("doc_id", "item_id"), [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]
    )


def test_passage_shared_across_items_and_documents_is_aligned_once(spark, monkeypatch):
    passage = generate_text(0, 20)
    n_windows = 13
    n_items = 200
    n_docs = 1_000
    items = [
        (item_id, f"{passage} {generate_text(1 + item_id, 20)}")
        for item_id in range(n_items)
    ]
    rows = [
        (doc_id, f"{generate_text(500 + doc_id, doc_id % 50)} {passage}")
        for doc_id in range(n_docs)
    ]
    original_align = decontamination._alignments
    pair_counts = []

    def count_and_align(pairs):
        pair_counts.append(pairs.count())
        return original_align(pairs)

    monkeypatch.setattr(decontamination, "_alignments", count_and_align)
    flags = flag_contaminated(documents(spark, rows), benchmark(spark, items))
    expected = [(doc_id, n_items, 20) for doc_id in range(n_docs)]
    assert_rows(flags.select("doc_id", "n_items", "matched_tokens"), expected)
    assert pair_counts == [n_items * n_windows]


def test_numbers_names_and_units_become_placeholders(spark):
    text = (
        "When Zoë and Émile ran 0.5 km, 9 MILES or Ten hours: a zebra, NASA, über 漢字"
    )
    expected = [
        "WHEN",
        NAME,
        "AND",
        NAME,
        "RAN",
        NUMBER,
        UNIT,
        NUMBER,
        UNIT,
        "OR",
        NUMBER,
        UNIT,
    ]
    expected += ["A", "ZEBRA", "NASA", "ÜBER", "漢字"]
    templates = documents(spark, [(1, text)]).select(
        template_of(extract_tokens(F.col("text")))
    )
    assert templates.first()[0] == expected


def test_finds_items_at_text_boundaries_regardless_of_length(spark):
    short_item = BENCHMARK_ITEMS[3][1]
    filler = f"{generate_text(1, 1_000)} " * 500
    rows = [
        (1, filler + ORIGINAL_QUESTION),
        (2, f"{generate_text(2, 9)} {short_item}"),
        (3, f"{short_item} {generate_text(3, 9)}"),
        (4, f"{generate_text(4, 9)} {short_item.rpartition(' ')[0]}"),
    ]
    leaks = find_leaks(documents(spark, rows), benchmark(spark))
    expected = [(1, 1, 1.0), (2, None, 1.0), (3, None, 1.0)]
    assert_rows(leaks.select("doc_id", "item_id", "coverage"), expected)


def test_empty_corpus_or_benchmark(spark):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).isEmpty()
    flags = flag_contaminated(
        documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
    )
    assert_rows(flags.select("contaminated"), [(False,)])
