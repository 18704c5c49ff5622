"""Filter low-quality documents with a rule cascade that short-circuits on the first rejection.

Rules are profiled on a sample for their runtime and the documents they reject, then ordered by
rejections per second, so one cheap check removes most low-quality documents. The order affects
the cost and which rule a rejection is attributed to, but never which documents are kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import text_or_empty
from starforge.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bind,
    with_non_inlined_columns,
    non_blank_lines,
    index_array,
    find_matches,
)
from starforge.storage.scratch import Workspace

SAMPLE_ROWS = 2_000
PHRASE_WORDS = 3

# Timing differences between two Spark jobs below this threshold are noise.
_SHORTEST_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A named predicate on the :func:`measure_text` metrics that is true for low-quality text."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among rows that pass earlier rules."""

    rule: Rule
    seconds: float
    selectivity: float


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = Rule("repetitive", lambda m: 2 * m["n_repeat_words"] > m["n_words"])

RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(3 * m["n_words"], 10 * m["n_words"]),
    ),
    Rule("few_letters", lambda m: 5 * m["n_letter_words"] < 4 * m["n_words"]),
    Rule("shouting", lambda m: m["n_capitals"] > 2 * m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("bullets", lambda m: 10 * m["n_bullet_lines"] > 9 * m["n_lines"]),
    Rule("teasers", lambda m: 2 * m["n_ellipsis_lines"] > m["n_lines"]),
)


def measure_text(text: Column) -> dict[str, Column]:
    """Return the metrics available to rules. Spark evaluates each only when a rule needs it."""
    lines = non_blank_lines(text)

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")

    counts = {
        "n_words": F.size(find_matches(text, WORD_PATTERN)),
        "word_chars": F.length(F.regexp_replace(text, WHITESPACE_PATTERN, "")),
        "n_symbols": F.size(find_matches(text, "[#*$%&|<>]")),
        "n_capitals": F.size(find_matches(text, r"\p{Lu}")),
        "n_letter_words": F.size(find_matches(text, rf"(?=\p{{L}}){WORD_PATTERN}")),
        "n_lines": F.size(lines),
        "n_dup_lines": bind(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        "n_repeat_words": bind(
            bind(find_matches(text, WORD_PATTERN), _hash_ngrams),
            _count_repeated_ngram_words,
        ),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``n_words``, the metrics in ``report``, ``rejected_by`` and ``kept`` to every row.

    Reported metrics are computed once for all rows and reused by the rules. A sample of about
    ``sample_rows`` rows determines the rule order; every row is then evaluated on its full text.

    Null text is treated as empty, and a rule that returns null does not reject the row. Rows are
    evaluated independently, so ids may be null or duplicated. The added columns overwrite input
    columns of the same name.
    """
    report = ["n_words", *report]
    with Workspace(docs.sparkSession) as workspace:
        fraction = min(1.0, sample_rows / max(docs.count(), 1))
        sample = workspace.hold(
            _with_metrics(docs.select("text").sample(fraction, seed=0), report)
        )
        cascade = plan_cascade(sample, rules, report)
    metrics = _resolve_metrics(report)
    rejections = [
        F.when(step.rule.rejects(metrics), step.rule.name) for step in cascade
    ]
    first_rejection = F.coalesce(*rejections, F.lit(None).cast("string"))
    evaluated = with_non_inlined_columns(
        _with_metrics(docs, report), rejected_by=first_rejection
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with exactly their original columns."""
    nested = docs.select(F.struct("*").alias("row"), "text")
    return evaluate_quality(nested, rules).filter("kept").select("row.*")


def plan_cascade(
    sample: DataFrame, rules: Sequence[Rule], precomputed: Sequence[str] = ()
) -> list[RuleEstimate]:
    """Order rules by rejections per second on ``sample``, which has the ``precomputed`` metrics.

    Rules overlap, so each is scored only on the rows that pass all earlier rules.
    """
    metrics = _resolve_metrics(precomputed)
    predicates = [rule.rejects(metrics) for rule in rules]
    outcomes = sample.groupBy(F.array(*predicates).alias("rejected")).count().collect()
    baseline = _seconds(sample, F.octet_length("text") < 0)
    seconds = [
        max(_seconds(sample, predicate) - baseline, _SHORTEST_SECONDS)
        for predicate in predicates
    ]

    cascade, remaining = [], list(range(len(rules)))
    while remaining:
        n_rows = max(sum(count for _, count in outcomes), 1)
        rejection_rates = {
            i: sum(n for rejected, n in outcomes if rejected[i]) / n_rows
            for i in remaining
        }
        best = max(
            remaining, key=lambda i: (rejection_rates[i] / seconds[i], -seconds[i])
        )
        cascade.append(RuleEstimate(rules[best], seconds[best], rejection_rates[best]))
        remaining.remove(best)
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best]]
    return cascade


def _seconds(sample: DataFrame, predicate: Column) -> float:
    evaluated = sample.select(predicate.alias("rejected"))
    start_time = time.perf_counter()
    evaluated.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start_time


def _with_metrics(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    metrics = measure_text(text_or_empty())
    return with_non_inlined_columns(docs, **{name: metrics[name] for name in names})


def _resolve_metrics(precomputed: Sequence[str]) -> dict[str, Column]:
    """Return ``text`` and all metrics, reading the ``precomputed`` ones from their columns."""
    text = text_or_empty()
    return (
        {"text": text}
        | measure_text(text)
        | {name: F.col(name) for name in precomputed}
    )


def _hash_ngrams(words: Column) -> Column:
    """Hash every n-gram of ``PHRASE_WORDS`` consecutive words."""
    return F.transform(
        index_array(F.size(words) - PHRASE_WORDS + 1),
        lambda start: F.xxhash64(
            *[words[start + offset] for offset in range(PHRASE_WORDS)]
        ),
    )


def _count_repeated_ngram_words(phrases: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        word_positions = F.transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda ngram: F.array(
                *[ngram["start"] + offset for offset in range(PHRASE_WORDS)]
            ),
        )
        return F.size(F.array_distinct(F.flatten(word_positions)))

    indexed = F.transform(
        phrases, lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(phrases)) == F.size(phrases)
    return F.when(all_distinct, 0).otherwise(
        bind(F.sort_array(indexed), count_covered_words)
    )
