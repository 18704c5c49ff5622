"""Test secret spans against Python's regex engine and entropy against the Shannon formula.

All keys and passwords in this file are fake test data.
"""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F
from starforge.llm.secret_scan import max_window_entropy, redact, scan_secrets
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FAKE_SECRET = "q7Zx2LmV9tRb4KwY8nPd3HsG6cJf"


def reference_scan(text):
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
    return *counts, sha256(serialized.encode()).hexdigest(), serialized


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 6 * math.log2(n / 6) for n in Counter(window).values())

    rng = random.Random(1)
    texts = ["".join(rng.choices("abcde"[: n % 5 + 1], k=n)) for n in range(5, 60)]
    docs = documents(spark, enumerate(texts))
    entropy_df = docs.select("text", max_window_entropy(F.col("text"), "abcde", 6))
    for text, max_entropy in entropy_df.collect():
        expected = max(
            (entropy(text[i : i + 6]) for i in range(len(text) - 5)), default=None
        )
        assert max_entropy == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_strings_unless_allowlisted_or_already_matched(spark):
    cases = {
        f"é {FAKE_SECRET}.": [("random_mixed", 2, 30)],
        f"{'a' * 300}{FAKE_SECRET}{'z' * 300}": [
            ("hex", 0, 300),
            ("random_mixed", 0, 628),
        ],
        "9F3B7A1C5E8D2046BD71AC93E5F0": [("random_hex", 0, 28)],
        f"token={FAKE_SECRET}": [("assign", 6, 34)],
        f"EXAMPLE{FAKE_SECRET}": [],
        "3f2b8c1e-9a47-4d65-b0e3-7c5a1d9f8e26": [],
        "com/2024/Quick-brown-fox-jumps-v2": [],
        "Zwergbuchhaltungspflicht": [],
    }
    results = scan_secrets(documents(spark, enumerate(cases))).collect()
    assert {row.text: [tuple(span) for span in row.secrets] for row in results} == cases


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(ascii_letters + digits + "+/", k=40)) for _ in range(300)
    ]
    docs = documents(
        spark, [(n, f"{generate_text(n, 5)} {key} end") for n, key in enumerate(keys)]
    )
    assert scan_secrets(docs).filter(F.size("secrets") == 1).count() >= 297


def test_redaction_masks_overlapping_spans_once(spark):
    rows = [(1, f"é token={'0f' * 12} and {FAKE_SECRET}!"), (2, "nothing"), (3, None)]
    masked = scan_secrets(documents(spark, rows)).select(
        redact(F.col("text"), F.col("secrets"))
    )
    assert_rows(masked, [("é token=[SECRET] and [SECRET]!",), ("nothing",), (None,)])


def test_empty_input(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
