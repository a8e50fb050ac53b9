"""Tests that decontamination detects injected benchmark items without false positives."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitscore.llm.decontamination import lcs_length, find_leaks
from pitscore.llm.latent import Passages, Vocabulary, fit_term_vectors, compute_idf
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_prose,
    make_df,
    words,
)

ITEM_SCHEMA = "item_id long, text string, answer string"


def to_dense_term_counts(passages: Passages, n_terms: int) -> np.ndarray:
    rows = passages.terms(np.arange(len(passages.doc)))
    return np.stack([np.bincount(row[row > 0], minlength=n_terms) for row in rows])


@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 4), max_size=30)
)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for j, b in enumerate(second):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j]))
    assert lcs_length(first, second) == row[-1]


def test_sparse_matrix_products_match_dense():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 30, size, dtype=np.uint16) for size in (0, 5, 33, 20_000)]
    passages = Passages(np.arange(4), docs)
    term_counts = to_dense_term_counts(passages, 40)
    term_vectors = rng.random((40, 3), dtype=np.float32)
    term_vectors[0] = 0
    passage_vectors = passages.times(term_vectors)
    assert passage_vectors == pytest.approx(term_counts @ term_vectors, rel=1e-4)
    transposed_product = passages.transposed_times(passage_vectors, 40)
    assert transposed_product == pytest.approx(
        term_counts.T @ passage_vectors, rel=1e-4
    )


def test_randomised_svd_recovers_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    vocabulary = Vocabulary(np.arange(36, dtype=np.uint64))
    topics = np.arange(1, 37, dtype=np.uint16).reshape(6, 6)
    docs = [rng.choice(topics[n % 6], 64) for n in range(120)]
    encoded_df = make_df(
        spark, enumerate(map(bytes, docs)), "doc_id long, terms binary"
    )
    idf, energy = compute_idf(encoded_df, vocabulary)
    basis = (
        fit_term_vectors(encoded_df, vocabulary, idf, energy, topics, rank=6)[1:]
        / idf[1:, None]
    )
    exact_basis = np.linalg.svd(
        (to_dense_term_counts(Passages(np.arange(120), docs), 37) * idf)[:, 1:]
    )[2][:6]
    assert np.linalg.svd(exact_basis @ basis, compute_uv=False).min() > 0.99


@pytest.mark.parametrize("block_sections", [4000, 110])
def test_detects_copies_and_paraphrases_among_clean_documents(spark, block_sections):
    rng = random.Random(1)
    items = [words(rng, rng.choice([10, 15, 25, 40, 60, 90])) for _ in range(150)]

    def wrap_in_prose(passage):
        prefix, suffix = (generate_prose(rng, rng.randrange(200)) for _ in range(2))
        return " ".join([prefix, *passage, suffix])

    copies = [wrap_in_prose(f"{word.upper()}," for word in item) for item in items]
    paraphrases = [
        wrap_in_prose(apply_random_edits(rng, item, len(item) // 5)) for item in items
    ]
    clean_texts = [wrap_in_prose(item[:3]) for item in items] + [
        generate_prose(rng, 400) for _ in range(300)
    ]
    benchmark_df = make_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA).drop(
        "answer"
    )
    docs_df = make_documents_df(spark, copies + paraphrases + clean_texts)
    leaks = find_leaks(docs_df, benchmark_df, block_sections=block_sections).collect()
    assert all(row.doc_id < 300 and row.doc_id % 150 == row.item_id for row in leaks)
    assert [row.overlap for row in leaks if row.doc_id < 150] == [1] * 150
    assert sum(row.doc_id >= 150 for row in leaks) >= 0.97 * 150


def test_loose_paraphrase_is_flagged_only_with_matching_answer(spark):
    rng = random.Random(2)
    question = [f"term{n}" for n in range(20)]
    paraphrase = " ".join(
        "other" if n % 5 in (1, 3) else word for n, word in enumerate(question)
    )
    reversed_question = " ".join(reversed(question))
    texts = [
        f"{paraphrase}? Blue whale.",
        f"{paraphrase}? Red fox.",
        f"{reversed_question}? Blue whale.",
    ]
    docs_df = make_documents_df(
        spark, [*texts, "Blue whale", *(generate_prose(rng, 100) for _ in range(20))]
    )
    benchmark_df = make_df(spark, [(7, " ".join(question), "blue whale")], ITEM_SCHEMA)
    (leak,) = find_leaks(docs_df, benchmark_df).collect()
    assert leak[:4] == (0, 7, 0.6, True)


def test_excerpt_requires_thirteen_consecutive_words(spark):
    rng = random.Random(4)
    item = [f"term{n}" for n in range(60)]
    texts = [
        " ".join([generate_prose(rng, 70), *item[20 : 20 + n], generate_prose(rng, 70)])
        for n in (12, 13, 30)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        make_df(spark, [(7, " ".join(item))], ITEM_SCHEMA),
    )
    assert sorted(leaks_df.select("doc_id", "overlap").collect()) == [
        (1, 13 / 60),
        (2, 0.5),
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    item = generate_prose(rng, 30)
    long_text = f"{generate_prose(rng, 200_000)} {item}"
    doc_rows = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, long_text)]
    docs_df = make_documents_df(spark, doc_rows).selectExpr(
        "*", "0 AS item_id", "0 AS terms"
    )
    item_rows = [(5, item), (5, item), (None, item), (6, None), (7, ""), (8, "of the")]
    benchmark_df = make_df(spark, item_rows, ITEM_SCHEMA)
    leaks = (
        find_leaks(docs_df, benchmark_df)
        .select("doc_id", "item_id", "start_word")
        .collect()
    )
    assert sorted(leaks) == [(1, 5, 0), (4, 5, 200_000)]
    assert find_leaks(docs_df.limit(0), benchmark_df).collect() == []
    assert find_leaks(docs_df, benchmark_df.limit(0)).collect() == []
