"""Detect credentials in text using known patterns and entropy.

A candidate is a long run of characters from one character class. Character counts and Shannon
entropy are updated incrementally over a sliding window. Detection uses the maximum window entropy,
so neither a key's length nor low-entropy padding can hide it. An allow list suppresses harmless
high-entropy strings. No shuffle is required.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import text_or_empty
from starforge.llm.expressions import (
    bind,
    with_non_inlined_columns,
    index_array,
    find_matches_with_offsets,
    prefix_scan,
)


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. ``group`` must end the ``pattern`` match and meet ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` if any ``window`` has entropy >= ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("random_hex", hexdigits, window=24, min_bits=3.1),
    CharacterClass("random_upper", ascii_uppercase + digits, window=20, min_bits=3.5),
    CharacterClass(
        "random_mixed", ascii_letters + digits + "+/_-", window=20, min_bits=3.75
    ),
)

ALLOW_LIST = (
    # Plain words and plain numbers.
    "^[^0-9]*$",
    "^[^A-Za-z]*$",
    # Slugs and paths: words and numbers between separators, or one word and a number.
    "^(?:(?:[A-Z]?[a-z]++[0-9]*+|[A-Z]++[0-9]*+|[0-9]*+)(?:[/_+-]|$))++$",
    # UUIDs and subresource integrity hashes.
    "^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "^sha(?:256|384|512)-",
    # Placeholders and sequential characters.
    "(?i:example|placeholder|sample|dummy|xxxxxx)",
    "(?i:abcdefgh|01234567)",
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) spans in code points, with end exclusive.

    Spans are sorted by start, then by detector order. Matches of ``patterns`` are always reported.
    A high-entropy run is skipped if it matches a regex in ``allow_list`` or is contained in
    another span. A pattern's span covers only the capture group holding the secret; with
    ``whole_matches`` it also covers the prefix, such as ``password=``.

    Null or empty text yields no spans. Each row is scanned independently and in full, so ids may
    be null or duplicated. An existing ``secrets`` column is overwritten.
    """
    text = text_or_empty()
    matches = [
        _find_pattern_matches(text, pattern, whole_matches) for pattern in patterns
    ]
    matches += [
        _find_high_entropy_runs(text, character_class, allow_list)
        for character_class in classes
    ]
    kinds = F.lit([detector.kind for detector in (*patterns, *classes)])

    spans = F.concat(
        *[_as_spans(secrets, rank) for rank, secrets in enumerate(matches)]
    )
    outermost = bind(
        F.sort_array(spans),
        lambda sorted_spans: _drop_nested_spans(sorted_spans, len(patterns)),
    )
    by_start = F.sort_array(
        F.transform(outermost, lambda s: _select_fields(s, "start", "rank", "end"))
    )
    secrets = F.transform(
        by_start,
        lambda s: _select_fields(
            s.withField("kind", kinds[s["rank"]]), "kind", "start", "end"
        ),
    )
    return with_non_inlined_columns(docs, secrets=secrets)


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace the spans from :func:`scan_secrets` with ``mask``, merging overlapping spans."""

    def apply_masks(running_max_end: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            previous_end = F.zeroifnull(F.get(running_max_end, i - 1))
            prefix = F.substr(text, previous_end + 1, span["start"] - previous_end)
            return F.when(span["start"] >= previous_end, F.concat(prefix, F.lit(mask)))

        suffix = F.substr(text, F.zeroifnull(F.array_max(running_max_end)) + 1)
        return F.concat(F.array_join(F.transform(secrets, mask_span), ""), suffix)

    return bind(prefix_scan(secrets["end"], F.greatest), apply_masks)


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum window entropy in bits per character, or null if ``run`` is too short.

    If ``mass`` is the sum of c log2 c over the window's character counts, the entropy is
    log2(window) - mass / window, so each step only has to update the terms of two characters.
    """
    terms = F.lit([count * math.log2(max(count, 1)) for count in range(window + 1)])

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def update_state(
        state: Column, symbol: Column, delta: int, is_full: Column
    ) -> Column:
        old_count = F.element_at(state["counts"], symbol)
        counts = F.concat(
            F.slice(state["counts"], 1, symbol - 1),
            F.array(old_count + delta),
            F.slice(state["counts"], symbol + 1, len(alphabet)),
        )
        mass = state["mass"] - terms[old_count] + terms[old_count + delta]
        return make_state(counts, mass, F.least(state["least"], F.when(is_full, mass)))

    def find_min_mass(symbols: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            after_eviction = F.when(
                i >= window, update_state(state, symbols[i - window], -1, F.lit(False))
            )
            return bind(
                after_eviction.otherwise(state),
                lambda s: update_state(s, symbols[i], 1, i + 1 >= window),
            )

        initial_state = make_state(
            F.lit([0] * len(alphabet)), F.lit(0.0), F.lit(None).cast("double")
        )
        return F.aggregate(index_array(F.size(symbols)), initial_state, advance_window)[
            "least"
        ]

    symbols = F.transform(
        F.split(run, ""), lambda character: F.instr(F.lit(alphabet), character)
    )
    return math.log2(window) - bind(symbols, find_min_mass) / window


def _find_pattern_matches(
    text: Column, detector: SecretPattern, whole_matches: bool
) -> Column:
    def extract_secret(match: Column) -> Column:
        return F.regexp_extract(match["text"], detector.pattern, detector.group)

    matches = find_matches_with_offsets(text, detector.pattern)
    matches = F.filter(
        matches, lambda match: F.length(extract_secret(match)) >= detector.min_length
    )
    return (
        matches
        if whole_matches
        else F.transform(matches, lambda m: m.withField("text", extract_secret(m)))
    )


def _find_high_entropy_runs(
    text: Column, detector: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(run: Column) -> Column:
        is_allowed = run["text"].rlike(
            "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"
        )
        entropy = max_window_entropy(run["text"], detector.alphabet, detector.window)
        return F.when(is_allowed, False).otherwise(entropy >= detector.min_bits)

    pattern = f"[{re.escape(detector.alphabet)}]{{{detector.window},}}"
    return F.filter(find_matches_with_offsets(text, pattern), is_secret)


def _as_spans(secrets: Column, rank: int) -> Column:
    """Convert matches to span structs that sort before any spans they contain."""
    return F.transform(
        secrets,
        lambda secret: F.struct(
            (secret["end"] - F.length(secret["text"])).alias("start"),
            (-secret["end"]).alias("longest_first"),
            F.lit(rank).alias("rank"),
            secret["end"].alias("end"),
        ),
    )


def _drop_nested_spans(sorted_spans: Column, n_patterns: int) -> Column:
    def filter_spans(running_max_end: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda s, i: (s["rank"] < n_patterns)
            | (s["end"] > F.zeroifnull(F.get(running_max_end, i - 1))),
        )

    return bind(prefix_scan(sorted_spans["end"], F.greatest), filter_spans)


def _select_fields(span: Column, *names: str) -> Column:
    return F.struct(*[span[name].alias(name) for name in names])
