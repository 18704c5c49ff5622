"""Test substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress

import pytest
from pyspark.sql import functions as F

from starforge.llm import substring_dedup
from starforge.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def reference_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                keep_mask[start : start + window] = bytes(window)
        yield doc_id, len(text), (b"\1" + keep_mask).count(b"\1\0"), bytes(
            compress(text, keep_mask)
        )


def assert_matches_reference(spark, rows, window, **settings):
    deduped = dedup_substrings(
        with_clashing_columns(documents(spark, rows)), window, **settings
    )
    actual = deduped.select("doc_id", "n_bytes", F.size("spans"), "kept")
    assert_rows(actual, reference_dedup(rows, window))


def test_window_boundaries_overlaps_and_edge_cases(spark):
    text_a, text_b, text_c = (generate_text(seed, 99)[:200] for seed in (1, 2, 3))
    texts = [f"1{text_a}2", f"3{text_a}4", f"1{text_b[:199]}2", f"3{text_b[:199]}4"]
    texts += [text_c[:90], text_c[90:], text_c]
    texts += [
        "q" * 200,
        "r" * 201,
        "st" * 100 + "s",
        "uv" * 101,
        f"é{text_a}é",
        f"©{text_a}è",
    ]
    texts.append(
        generate_text(4, 200_000) + generate_text(4, 200_000)[1_048_400:1_048_800]
    )
    assert_matches_reference(spark, [*enumerate(texts), *edge_case_rows()], 200)


@pytest.mark.parametrize("window", [12, 40])
def test_skewed_anchors_are_resharded_without_data_loss(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "_PIECE_BYTES", 70)
    rng = random.Random(window)

    def random_text():
        return "".join(rng.choices("abé", k=rng.randint(0, 40)))

    rows = [
        (n, random_text() + generate_text(1, 9)[: window - 3] + random_text())
        for n in range(150)
    ]
    assert_matches_reference(spark, rows + edge_case_rows(), window, shard_bytes=300)


def test_empty_input(spark):
    assert dedup_substrings(documents(spark, [])).isEmpty()
