"""Tests that sequence packing preserves token IDs and produces full, load-balanced sequences."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitscore.llm import tokens
from pitscore.llm.packing import (
    PackingPlan,
    balance_steps,
    pack_into_tiers,
    pack_documents,
)
from pitscore.llm.queries import default_tokenizer_path, packed_pieces, read_table
from pitscore.llm.tokens import BatchEncoder
from tests.llm.support import make_documents_df, generate_prose

EDGE_CASE_STRINGS = [
    "a",
    "It's",
    "ΟΣ",
    "İ",
    "́",
    "<|endoftext|>",
    "~",
    "7",
    *".,!' \n\x0b\x1c\x85\xa0\0",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return BatchEncoder(tokenizer.to_str())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encoder.by_word
    encoded = encoder.encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_KNOWN_WORDS", 100)
    encoder = BatchEncoder(tokenizer.to_str())
    for text in (generate_prose(random.Random(seed), 400) for seed in range(3)):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            tokenizer, text
        )


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    byte_bpe_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoder = BatchEncoder(byte_bpe_tokenizer.to_str())
    text = "two  words.\n"
    assert not encoder.by_word
    assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
        byte_bpe_tokenizer, text
    )


def test_fills_long_sequences_with_shorter_parts_and_splits_only_when_none_fits():
    sequences = pack_into_tiers([13, 10, 7, 5, 4, 3], (4, 8, 16))
    lengths = {
        tier: [[segment.length for segment in segments] for segments in sequences[tier]]
        for tier in sequences
    }
    assert lengths == {16: [[13, 3], [10, 5, 1]], 8: [[7, 1]], 4: [[2]]}


def test_balances_tokens_and_cost_across_replicas_in_each_step():
    rng, plan = random.Random(0), PackingPlan()
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(6000)]
    sequences = pack_into_tiers(lengths, plan.tiers)
    imbalance_ratios = []
    split_parts = {
        segment.part
        for tier in sequences.values()
        for segments in tier
        for segment in segments
        if segment.skip
    }
    assert len(split_parts) < 0.05 * len(lengths)
    for _, step in itertools.groupby(
        balance_steps(sequences, plan), key=lambda assignment: assignment[2]
    ):
        loads, tiers = np.zeros((plan.replicas, 2)), set()
        for segments, tier, _, replica in step:
            loads[replica] += tier, sum(segment.length**2 for segment in segments)
            tiers.add(tier)
        assert len(tiers) == 1
        token_counts, costs = loads.T
        imbalance_ratios.append(
            costs.max() / costs.mean() if (token_counts == 2048).all() else None
        )
    assert imbalance_ratios.count(None) <= len(plan.tiers)
    assert np.mean([ratio for ratio in imbalance_ratios if ratio]) < 1.02


def test_packs_edge_case_rows_losslessly_regardless_of_input_order(spark, tokenizer):
    rng = random.Random(0)
    texts = [
        None,
        "",
        generate_prose(rng, 30_000),
        *(generate_prose(rng, rng.randrange(900)) for _ in range(200)),
    ]
    docs_df = make_documents_df(spark, [*texts, (None, "no id"), *[(999, "again")] * 3])
    docs_df, plan = docs_df.selectExpr("*", "0 AS start", "0 AS group"), PackingPlan(
        group_pieces=150
    )
    packed_pdf, repartitioned_pdf = (
        pack_documents(df, default_tokenizer_path(), 1, plan)
        .sort("sequence_id", "offset")
        .toPandas()
        for df in (docs_df.coalesce(1), docs_df.repartition(3, "text"))
    )
    assert packed_pdf.equals(repartitioned_pdf)
    for doc_id, text in enumerate(texts):
        doc_pieces = packed_pdf[packed_pdf.doc_id == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(doc_pieces.ids), "<u4").tolist() == [
            *reference_token_ids(tokenizer, text),
            1,
        ]
        assert list(doc_pieces.start) == list(
            doc_pieces.length.cumsum() - doc_pieces.length
        )
        assert set(doc_pieces.doc_tokens) == {doc_pieces.length.sum()}
    assert packed_pdf[packed_pdf.doc_id == 999].length.sum() == 6
    assert packed_pdf[packed_pdf.doc_id.isna()].length.sum() == 3

    sequences = packed_pdf.groupby("sequence_id")
    assert (packed_pdf.offset == sequences.length.cumsum() - packed_pdf.length).all()
    padding = sequences.tier.first() - sequences.length.sum()
    assert (
        padding.min() == 0
        and (padding > 0).sum() <= (packed_pdf.sequence_id // 2**32).nunique() < 9
    )
    assert pack_documents(docs_df.limit(0), default_tokenizer_path(), 1).collect() == []


def test_sample_document_checksums_match_reference_token_ids(
    spark, tiny_exports, tokenizer
):
    docs = read_table(spark, tiny_exports, "documents").collect()
    ids_by_doc = {
        doc.doc_id: np.array([*reference_token_ids(tokenizer, doc.text), 1], "<u4")
        for doc in docs
    }
    pieces = packed_pieces(spark, tiny_exports).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
