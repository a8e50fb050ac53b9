"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from pitscore.llm.frames import (
    with_small_arrow_batches,
    select_texts_with_id,
    checkpoint_and_free_shuffles,
)
from pitscore.llm.latent import (
    STRIDE,
    Passages,
    Vocabulary,
    embed,
    fit_term_vectors,
    compute_idf,
    normalize_rows,
)
from pitscore.llm.words import split_batches_by_bytes, split_normalized_words
from pitscore.runtime import materialize_with_metrics, create_small_df

_MATCH_SCHEMA = (
    "doc_id long, item_id long, overlap double, answer_found boolean, cosine double,"
    " start_word long"
)
_SECTION_SCHEMA = "item_id long, words array<long>, answer array<long>"
_SECTION_WORDS = 64
_QUERY_WORDS = 24
_CLOSING_WORDS = 3
_COSINE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a document span as a leaked benchmark item.

    A passage is a candidate if its latent cosine similarity is at least ``min_cosine`` and it
    covers at least ``min_weight`` of the query's squared TF-IDF weight. Overlap is the length of
    the longest common subsequence (LCS) of words within a window 1.5 times the item's length,
    divided by the item's length. It must reach ``min_overlap``, or ``min_overlap_with_answer`` if
    the item's answer appears in or just after the window. An excerpt also matches if it contains
    ``min_run`` consecutive words of the item. Items shorter than ``min_words`` words are ignored,
    because their matches are indistinguishable from chance.
    """

    min_cosine: float = 0.45
    min_weight: float = 0.25
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.55
    min_run: int = 13
    min_words: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    rank: int = 128,
    block_sections: int = 4000,
) -> DataFrame:
    """Return the best match for each pair of a document and a benchmark item it contains.

    Returns ``doc_id``, ``item_id``, ``overlap``, ``answer_found``, ``cosine`` and ``start_word``.
    Matching ignores case and punctuation. ``benchmark`` has ``item_id``, ``text`` and optionally
    ``answer``; a missing answer defaults to the item's last three words. Items longer than 64
    words are split into sections, and a match on any section counts.

    The benchmark is processed in blocks of about ``block_sections`` sections, which bounds the
    data collected to the driver or sent to tasks. For each block, every corpus passage is weighted
    over the block's vocabulary, embedded in ``rank`` dimensions (see ``latent``) and searched. No
    text is shuffled.

    Documents and items with a null id, null text or no words never match. Rows with the same id
    are treated as one, and ties are resolved in favor of the last match. Long texts are searched
    in full. Other columns are ignored, and the result is empty if either input is empty.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.filter("item_id IS NOT NULL").select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    sections, metrics = materialize_with_metrics(
        items.mapInArrow(
            partial(_split_into_sections, rule.min_words), _SECTION_SCHEMA
        ).distinct(),
        rows=count("*"),
    )
    num_blocks = -(-metrics["rows"] // block_sections)
    texts = with_small_arrow_batches(select_texts_with_id(docs))
    match_dfs = [create_small_df(docs.sparkSession, [], _MATCH_SCHEMA)]
    for block_id in range(num_blocks):
        block = sections.filter(
            pmod(xxhash64("item_id", "words"), lit(num_blocks)) == block_id
        )
        if rows := sorted(map(tuple, block.collect())):
            match_dfs.append(_search_block(texts, rows, rule, rank))
    best_match = F.max(struct("overlap", "answer_found", "cosine", "start_word")).alias(
        "best"
    )
    matches = reduce(DataFrame.unionByName, match_dfs)
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def lcs_length(first: list[int], second: list[int]) -> int:
    """Return the longest common subsequence length (bit-parallel, one integer per DP row)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(first):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for term in second:
        if matched := row & position_masks.get(term, 0):
            row = (row + matched | row - matched) & full_mask
    return len(first) - row.bit_count()


def _split_into_sections(
    min_words: int, items: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def hash_words(texts: pa.Array) -> list[np.ndarray]:
        words = split_normalized_words(texts)
        return np.split(words.hashes().view(np.int64), words.bounds[1:-1])

    for batch in split_batches_by_bytes(items):
        columns = (
            batch["item_id"].to_pylist(),
            hash_words(batch["text"]),
            hash_words(batch["answer"]),
        )
        rows = [
            dict(
                item_id=item_id,
                words=section,
                answer=answer if len(answer) else section[-_CLOSING_WORDS:],
            )
            for item_id, words, answer in zip(*columns)
            if len(words) >= max(min_words, 1)
            for section in np.array_split(words, -(-len(words) // _SECTION_WORDS))
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


@dataclass(frozen=True)
class _Section:
    item_id: int
    terms: np.ndarray
    answer: np.ndarray

    def queries(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start offset and distinct terms of overlapping windows covering the section."""
        max_start = max(len(self.terms) - _QUERY_WORDS, 0)
        for start in (
            np.linspace(0, max_start, 1 + -(-max_start // _QUERY_WORDS))
            .astype(int)
            .tolist()
        ):
            distinct_terms = np.unique(self.terms[start : start + _QUERY_WORDS])
            yield start, np.pad(distinct_terms, (0, _QUERY_WORDS - len(distinct_terms)))

    def match(self, doc: np.ndarray, approx_start: int, rule: LeakRule) -> dict | None:
        """Return the best alignment near word ``approx_start``, or None if it is not a leak."""
        section_terms = self.terms.tolist()
        num_terms = len(self.terms)
        window_size = num_terms + num_terms // 2
        region_start = max(approx_start - STRIDE - num_terms // 2, 0)
        region = doc[
            region_start : max(approx_start + 2 * STRIDE + window_size, 0)
        ].tolist()

        def window_lcs(lo: int, hi: int) -> int:
            return lcs_length(section_terms, region[lo:hi])

        region_lcs = window_lcs(0, len(region))
        has_ngram_match = not _ngram_set(section_terms, rule.min_run).isdisjoint(
            _ngram_set(region, rule.min_run)
        )
        min_threshold = min(rule.min_overlap, rule.min_overlap_with_answer)
        if not has_ngram_match and region_lcs < max(min_threshold * num_terms, 1):
            return None

        term_set = set(section_terms)
        hits = np.flatnonzero([term in term_set for term in region])
        hits_per_window = np.searchsorted(hits, hits + window_size) - np.arange(
            len(hits)
        )
        best_lcs, start = 0, 0
        for upper_bound, pos in sorted(
            zip(hits_per_window.tolist(), hits.tolist()), reverse=True
        ):
            if best_lcs >= min(upper_bound, region_lcs):
                break
            best_lcs, start = max(
                (best_lcs, start), (window_lcs(pos, pos + window_size), pos)
            )

        first_worse_idx = bisect_left(
            hits, True, key=lambda pos: window_lcs(pos, start + window_size) < best_lcs
        )
        start = region_start + int(hits[first_worse_idx - 1])
        answer_found = _contains_phrase(
            doc[start : start + window_size + STRIDE + len(self.answer)], self.answer
        )
        threshold = rule.min_overlap_with_answer if answer_found else rule.min_overlap
        if not has_ngram_match and best_lcs / num_terms < threshold:
            return None
        return {
            "overlap": best_lcs / num_terms,
            "answer_found": answer_found,
            "start_word": start,
        }


def _ngram_set(terms: list[int], n: int) -> set[tuple[int, ...]]:
    return set(zip(*(terms[shift:] for shift in range(n))))


def _contains_phrase(terms: np.ndarray, phrase: np.ndarray) -> bool:
    starts = np.flatnonzero(terms == phrase[0])
    return any(
        np.array_equal(terms[start : start + len(phrase)], phrase) for start in starts
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Latent semantic index of one benchmark block.

    ``origins`` holds the section and start offset of each query.
    """

    rule: LeakRule
    origins: list[tuple[_Section, int]]
    query_terms: np.ndarray
    query_weights: np.ndarray
    query_vectors: np.ndarray
    term_vectors: np.ndarray

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        vectors = normalize_rows(passages.times(self.term_vectors))
        batch_size = max(_COSINE_BATCH_SIZE // len(self.origins), 1)
        for start in range(0, len(vectors), batch_size):
            cosines = (
                vectors[start : start + batch_size] @ self.query_vectors.T
            ).ravel()
            similar_idx = np.flatnonzero(cosines >= self.rule.min_cosine)
            passage_idx, query_idx = start + similar_idx // len(
                self.origins
            ), similar_idx % len(self.origins)
            has_term = (
                self.query_terms[query_idx, :, None]
                == passages.terms(passage_idx)[:, None]
            ).any(axis=2)
            meets_min_weight = (has_term * self.query_weights[query_idx]).sum(
                axis=1
            ) >= self.rule.min_weight
            yield from zip(
                *(
                    values[meets_min_weight].tolist()
                    for values in (passage_idx, query_idx, cosines[similar_idx])
                )
            )

    def matches(self, passages: Passages) -> Iterator[dict]:
        for passage_idx, query_idx, cosine in self.candidates(passages):
            (section, offset), doc_idx = (
                self.origins[query_idx],
                passages.doc[passage_idx],
            )
            approx_start = int(passages.word[passage_idx]) - offset
            if match := section.match(passages.docs[doc_idx], approx_start, self.rule):
                pair = {"doc_id": passages.doc_ids[doc_idx], "item_id": section.item_id}
                yield pair | match | {"cosine": round(cosine, 3)}


def _search_block(
    texts: DataFrame, block: list[tuple], rule: LeakRule, rank: int
) -> DataFrame:
    """Return all matches in the corpus for one block of benchmark sections."""
    word_hashes = [
        np.array(hashes, np.int64).view(np.uint64)
        for row in block
        for hashes in row[1:]
    ]
    vocabulary = Vocabulary(np.unique(np.concatenate(word_hashes)))
    terms = np.split(
        vocabulary.terms(np.concatenate(word_hashes)),
        np.cumsum([*map(len, word_hashes)]),
    )
    sections = map(_Section, (row[0] for row in block), terms[0::2], terms[1::2])
    queries = [
        ((section, offset), row)
        for section in sections
        for offset, row in section.queries()
    ]
    query_terms = np.stack([row for _, row in queries])

    encoded_df = checkpoint_and_free_shuffles(vocabulary.encode(texts))
    idf, energy = compute_idf(encoded_df, vocabulary)
    term_vectors = fit_term_vectors(
        encoded_df, vocabulary, idf, energy, query_terms, rank
    )
    index = _BenchmarkIndex(
        rule=rule,
        origins=[origin for origin, _ in queries],
        query_terms=query_terms,
        query_weights=normalize_rows(idf[query_terms]) ** 2,
        query_vectors=embed(term_vectors, query_terms),
        term_vectors=term_vectors,
    )
    columns = StructType.fromDDL(_MATCH_SCHEMA).names

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages in vocabulary.passages(batches):
            if rows := list(index.matches(passages)):
                yield pa.RecordBatch.from_pylist(rows).select(columns)

    return checkpoint_and_free_shuffles(encoded_df.mapInArrow(search, _MATCH_SCHEMA))
