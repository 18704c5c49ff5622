"""Test quality metrics against pure Python, rejection reasons, rule order and short-circuiting."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge.llm import quality_rules
from starforge.llm.quality_rules import (
    TOO_SHORT,
    Rule,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_supplied_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, frame

pytestmark = pytest.mark.usefixtures("without_python")

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts(spark):
    rows = [
        *read_supplied_rows("documents", "doc_id", "text")[:200],
        *edge_case_rows(),
        (1, "a a a a"),
        (2, "a b c\na b c\n\n\na b c \nA b c <#>"),
        (3, generate_text(3, 30_000) + " " + generate_text(3, 20_000)),
    ]
    metrics_df = evaluate_quality(
        with_clashing_columns(documents(spark, rows)), report=COUNT_COLUMNS
    )
    assert_rows(
        metrics_df.select("doc_id", *COUNT_COLUMNS),
        [(i, *reference_counts(text)) for i, text in rows],
    )


def test_low_quality_text_is_rejected_by_expected_rule(spark):
    words = generate_text(1, 80).split()
    lines = [generate_text(seed, 10) for seed in range(8)]
    text_by_rule = {
        None: " ".join(words),
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:10] * 8),
        "symbols": "# ".join(words),
        "word_length": " ".join(word * 3 for word in words),
        "few_letters": " ".join(f"{word} {1000 + n}" for n, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "\nmore\nless\n".join(lines) + "\nmore",
        "bullets": "\n".join(f"- {line}" for line in lines),
        "teasers": "...\n".join(lines),
    }
    docs = frame(spark, "kind string, text string", text_by_rule.items())
    assert_rows(
        evaluate_quality(docs).select("kind", "rejected_by"),
        zip(text_by_rule, text_by_rule),
    )


def test_filter_matches_quality_labels(spark):
    texts = dict(read_supplied_rows("documents", "doc_id", "text"))
    labels = dict(read_supplied_rows("labels", "doc_id", "quality"))
    expected_ids = [
        i
        for i, quality in labels.items()
        if quality and len(split_words(texts[i])) >= 50
    ]
    filtered_df = drop_low_quality(documents(spark, [(i, texts[i]) for i in labels]))
    assert_rows(filtered_df.select("doc_id"), zip(expected_ids))


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark, monkeypatch):
    def make_rule(name, threshold):
        return Rule(name, lambda metrics: metrics["text"].cast("int") < threshold)

    rules = [
        make_rule("slow", 60),
        make_rule("covered", 30),
        make_rule("cheap", 40),
        make_rule("idle", 0),
    ]
    timings = iter([1.0, 11.0, 2.0, 2.0, 1.5])
    monkeypatch.setattr(quality_rules, "_seconds", lambda *_: next(timings))
    cascade = plan_cascade(documents(spark, [(n, str(n)) for n in range(100)]), rules)
    assert [(step.rule.name, step.seconds, step.selectivity) for step in cascade] == [
        ("cheap", 1.0, 0.4),
        ("slow", 10.0, 20 / 60),
        ("idle", 0.5, 0.0),
        ("covered", 1.0, 0.0),
    ]


def test_cascade_short_circuits_on_rejection(spark, monkeypatch):
    raising_rule = Rule(
        "trap",
        lambda m: F.when(m["n_words"] < 50, F.raise_error("no")).otherwise(False),
    )
    cascade = [
        quality_rules.RuleEstimate(rule, 0, 0) for rule in (TOO_SHORT, raising_rule)
    ]
    monkeypatch.setattr(quality_rules, "plan_cascade", lambda *_: cascade)
    docs = documents(spark, [(1, "short"), (2, generate_text(2, 60))])
    assert_rows(
        drop_low_quality(docs, [raising_rule, TOO_SHORT]).select("doc_id"), [(2,)]
    )


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
