"""Test that packing preserves token ids and produces full, load-balanced sequences."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.packing import assemble_sequences, pack_documents
from starforge.llm.tier_packer import Piece, PackedSequence, assign_steps, pack_tiers
from starforge.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_supplied_rows,
    with_clashing_columns,
)
from tests.support import collect_row_counts

BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "the",
    "é",
    "'s",
    "7",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module", params=[BYTE_LEVEL, "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer)


@settings(max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected


def route_to_tiers(lengths, tiers):
    pieces_by_tier = {tier: [] for tier in tiers}
    for row, length in enumerate(lengths):
        pieces_by_tier[min(tier for tier in tiers if tier >= length)].append(
            Piece(length, row)
        )
    return pieces_by_tier


@settings(max_examples=400)
@given(st.lists(st.integers(1, 32), max_size=40), st.booleans())
def test_every_token_is_packed_exactly_once(lengths, close_gaps):
    sequences = sum(
        pack_tiers(route_to_tiers(lengths, (8, 16, 32)), close_gaps).values(), []
    )
    pieces = [piece for sequence in sequences for piece in sequence.pieces]
    token_positions = sorted(
        (p.row, p.skip + n) for p in pieces for n in range(p.length)
    )
    assert token_positions == [
        (row, n) for row, length in enumerate(lengths) for n in range(length)
    ]
    assert all(0 <= sequence.room < sequence.tier for sequence in sequences)
    assert all(piece.length for piece in pieces)
    if close_gaps:
        assert sum(sequence.room > 0 for sequence in sequences) <= 1
    else:
        assert len(pieces) == len(lengths)


def test_gaps_in_long_sequences_are_filled_from_shorter_tiers():
    packed = pack_tiers(
        route_to_tiers([11, 10, 6, 4, 3, 1, 1], (4, 8, 16)), close_gaps=False
    )
    lengths = {
        t: sorted([p.length for p in seq.pieces] for seq in seqs)
        for t, seqs in packed.items()
    }
    assert lengths == {16: [[10, 6], [11, 4, 1]], 8: [], 4: [[3, 1]]}


def test_each_step_balances_load_across_devices():
    sequences = [PackedSequence(64) for _ in range(64)]
    for index, sequence in enumerate(sequences):
        sequence.add(Piece(index * 37 % 64 + 1, index))
    for step in assign_steps(sequences, devices=4, per_device=2):
        loads = Counter()
        for sequence, device in step:
            loads[device] += sequence.attention_cost()
        assert len(loads) == 4 and max(loads.values()) - min(loads.values()) <= 24


def test_pieces_round_trip(spark):
    rows = read_supplied_rows("documents", "doc_id", "text")[:300]
    rows += [*edge_case_rows(), (999, generate_text(1, 30_000))]
    docs = with_clashing_columns(documents(spark, rows))
    path = get_tokenizer_path(BYTE_LEVEL)
    packed = pack_documents(docs, path, 0, pool_text_bytes=300_000)

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    sequences = defaultdict(bytes)
    tiers_by_step = defaultdict(set)
    for piece in packed.orderBy("offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length and 4 * piece.offset == len(
            sequences[piece.sequence_id]
        )
        actual.update(
            (piece.doc_id, piece.doc_tokens, *t) for t in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id] += piece.ids
        tiers_by_step[piece.step_id].add(piece.tier)
    assert actual == expected
    assert all(len(tiers) == 1 for tiers in tiers_by_step.values())

    assembled = assemble_sequences(packed).collect()
    assert {row.sequence_id: row.ids for row in assembled} == sequences
    assert all(sum(row.lengths) <= row.tier for row in assembled)
    assert sum(sum(row.lengths) < row.tier for row in assembled) <= 4


def test_packing_is_independent_of_partitioning(spark):
    docs = documents(spark, read_supplied_rows("documents", "doc_id", "text")[:300])
    original, repartitioned = (
        collect_row_counts(
            pack_documents(
                df, get_tokenizer_path(BYTE_LEVEL), 0, pool_text_bytes=300_000
            )
        )
        for df in (docs, docs.repartition(3))
    )
    assert original == repartitioned


def test_duplicate_rows_are_distributed_across_pools(spark):
    # Synthetic text with deliberately invalid UTF-8.
    text = F.lit(b"a \xff b\xff c").cast("string")
    docs = spark.range(0, 400, 1, 1).select(
        F.lit(7).alias("doc_id"), text.alias("text")
    )
    pieces = pack_documents(
        docs, get_tokenizer_path(BYTE_LEVEL), 0, pool_text_bytes=900
    )
    pools = (
        pieces.filter("start = 0").groupBy(F.col("sequence_id") % 4).count().collect()
    )
    assert len(pools) == 4 and all(70 < size < 130 for _, size in pools)


def test_empty_input(spark):
    assert pack_documents(
        documents(spark, []), get_tokenizer_path(BYTE_LEVEL), 0
    ).isEmpty()
