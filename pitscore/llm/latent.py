"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

Each document is split into strides of 16 words, and a passage is two adjacent strides. A term's
frequency in a passage is the number of strides containing it, so repeated words do not inflate
it. The passage matrix A is never materialized: a single pass computes A^T A Q for a random Q,
which yields its right singular vectors (Nyström approximation; Tropp et al., NeurIPS 2017).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitscore.llm.words import (
    sizes_to_offsets,
    split_batches_by_bytes,
    sizes_to_run_ids,
    split_normalized_words,
    concat_ranges,
)
from pitscore.runtime import get_shuffle_partitions

STRIDE = 16
_OVERSAMPLING = 8
_CACHE_BLOCK_ROWS = 256
_MERGE_CHUNK_SIZE = 8192


@dataclass(frozen=True)
class Vocabulary:
    """Maps word hashes to 1-based term ids. Unknown words map to term 0, which has zero weight."""

    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes) + 1

    @property
    def dtype(self) -> type:
        return np.uint16 if len(self) <= 2**16 else np.uint32

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        indices = pc.index_in(pa.array(hashes), pa.array(self.hashes)).fill_null(-1)
        return (indices.to_numpy() + 1).astype(self.dtype)

    def encode(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a binary ``terms`` column with a term id per word of ``text``."""

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                words = split_normalized_words(batch["text"])
                terms_per_doc = np.split(self.terms(words.hashes()), words.bounds[1:-1])
                packed = pa.array(
                    [terms.tobytes() for terms in terms_per_doc], pa.binary()
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "terms": packed})

        return texts.mapInArrow(encode_batches, "doc_id long, terms binary")

    def passages(
        self, encoded_batches: Iterable[pa.RecordBatch]
    ) -> Iterator["Passages"]:
        for batch in split_batches_by_bytes(encoded_batches, "terms"):
            docs = [
                np.frombuffer(terms, self.dtype) for terms in batch["terms"].to_pylist()
            ]
            yield Passages(batch["doc_id"].to_numpy(), docs)


class Passages:
    """A sparse term-frequency matrix of the passages in a batch of documents."""

    def __init__(self, doc_ids: np.ndarray, docs: list[np.ndarray]):
        self.doc_ids, self.docs = doc_ids, docs
        lengths = np.array([len(doc) for doc in docs])
        stride_counts = np.maximum(-(-lengths // STRIDE), 2)
        self.strides = _to_padded_rows(
            np.concatenate(docs), lengths, stride_counts, fill=0
        )
        self.strides.sort(axis=1)
        self.strides[:, 1:] *= self.strides[:, 1:] != self.strides[:, :-1]
        # Per passage: document index, word offset within the document, and first stride index.
        self.doc = sizes_to_run_ids(stride_counts - 1)
        self.word = STRIDE * concat_ranges(0, stride_counts - 1)
        self.first = concat_ranges(
            sizes_to_offsets(stride_counts)[:-1], stride_counts - 1
        )

    def terms(self, passage_indices: np.ndarray) -> np.ndarray:
        return np.hstack(
            [self.strides[self.first[passage_indices] + offset] for offset in (0, 1)]
        )

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix with one row per term."""
        stride_sums = _sum_rows(term_matrix, self.strides)
        return (stride_sums[:-1] + stride_sums[1:])[self.first]

    def transposed_times(self, passage_matrix: np.ndarray, n_terms: int) -> np.ndarray:
        """Multiply the transpose of this matrix by a dense matrix with one row per passage."""
        rows = np.zeros(
            (len(self.strides) + 1, passage_matrix.shape[1]), dtype=np.float32
        )
        rows[self.first] = passage_matrix
        rows[1:] += rows[:-1].copy()
        flat_terms = self.strides.ravel()
        counts = np.bincount(flat_terms, minlength=n_terms)
        source_rows = np.argsort(flat_terms, kind="stable")[counts[0] :] // STRIDE
        counts[0] = 0
        active_terms = np.flatnonzero(counts)
        counts = counts[active_terms]
        result = np.zeros((n_terms, rows.shape[1]), dtype=np.float32)
        # Tree-reduce each term's rows in groups of 16. The last row is all zeros, for padding.
        while len(active_terms):
            group_counts = -(-counts // STRIDE)
            indices = _to_padded_rows(source_rows, counts, group_counts, fill=-1)
            rows = _sum_rows(rows, np.vstack([indices, np.full(STRIDE, -1)]))
            offsets = sizes_to_offsets(group_counts)[:-1]
            done = group_counts == 1
            result[active_terms[done]] = rows[offsets[done]]
            active_terms = active_terms[~done]
            counts = group_counts[~done]
            source_rows = concat_ranges(offsets[~done], counts)
        return result


def compute_idf(
    encoded_df: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, float]:
    """Return each term's IDF over all strides, and the TF-IDF matrix's approximate squared norm."""

    def count_terms(passages: Passages) -> np.ndarray:
        counts = np.bincount(passages.strides.ravel(), minlength=len(vocabulary))
        counts[0] = len(passages.strides)
        return counts

    counts = _sum_over_corpus(
        encoded_df, vocabulary, count_terms, (len(vocabulary),), np.int64
    )
    weights = np.log1p((counts[0] + 1) / (counts + 1))
    weights[0] = 0
    return weights.astype(np.float32), 2 * float(counts @ weights**2)


def fit_term_vectors(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    idf: np.ndarray,
    corpus_sq_norm: float,
    queries: np.ndarray,
    rank: int,
) -> np.ndarray:
    """Return the top right singular vectors, with one IDF-weighted row per term.

    The decomposed matrix contains all corpus passages and the ``queries`` (rows of distinct terms),
    scaled so that both sets have equal weight. Otherwise the latent space would miss the rare words
    that distinguish queries.
    """
    shape = (len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary)))
    test_matrix = np.linalg.qr(np.random.default_rng(0).standard_normal(shape))[0]
    weighted = (idf[:, None] * test_matrix).astype(np.float32)

    def multiply_gram(passages: Passages) -> np.ndarray:
        return passages.transposed_times(passages.times(weighted), len(vocabulary))

    sketch = _sum_over_corpus(
        encoded_df, vocabulary, multiply_gram, shape, np.float32
    ) / max(corpus_sq_norm, 1)
    query_normalizers = len(queries) * (idf[queries] ** 2).sum(axis=1, keepdims=True)
    query_projections = _sum_rows(weighted, queries) / query_normalizers
    for terms in queries.T:
        np.add.at(sketch, terms, query_projections)
    sketch *= idf[:, None]

    eigvals, eigvecs = np.linalg.eigh(test_matrix.T @ sketch)
    stable = eigvals > 1e-6 * eigvals.max()
    basis = np.linalg.svd(
        sketch @ (eigvecs[:, stable] / np.sqrt(eigvals[stable])), False
    )[0]
    return (idf[:, None] * basis[:, :rank]).astype(np.float32)


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-12)[:, None]


def embed(term_vectors: np.ndarray, term_rows: np.ndarray) -> np.ndarray:
    """Return the L2-normalized embedding of each row of term ids."""
    return normalize_rows(_sum_rows(term_vectors, term_rows))


def _to_padded_rows(
    values: np.ndarray, sizes: np.ndarray, row_counts: np.ndarray, fill: int
) -> np.ndarray:
    """Reshape runs of values into rows of 16, padding each run to its given number of rows."""
    starts = STRIDE * sizes_to_offsets(row_counts)
    padded = np.full(starts[-1], fill, dtype=values.dtype)
    padded[concat_ranges(starts[:-1], sizes)] = values
    return padded.reshape(-1, STRIDE)


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``table[indices].sum(axis=1)`` in blocks that fit in the CPU cache."""
    sums = np.empty((len(indices), table.shape[1]), dtype=table.dtype)
    for start in range(0, len(indices), _CACHE_BLOCK_ROWS):
        columns = indices[start : start + _CACHE_BLOCK_ROWS].T.astype(
            np.intp, order="C"
        )
        total = table.take(columns[0], axis=0)
        for column in columns[1:]:
            total += table.take(column, axis=0)
        sums[start : start + _CACHE_BLOCK_ROWS] = total
    return sums


def _sum_over_corpus(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    map_fn: Callable[[Passages], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Sum a fixed-shape array over all passages, merging per-partition sums in chunks."""
    schema = "slab long, values binary"

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map_fn(passages) for passages in vocabulary.passages(batches))
        if isinstance(total, np.ndarray):
            starts = range(0, total.size, _MERGE_CHUNK_SIZE)
            chunks = [
                total.ravel()[start : start + _MERGE_CHUNK_SIZE].tobytes()
                for start in starts
            ]
            yield pa.record_batch({"slab": starts, "values": chunks})

    def merge_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (values for batch in batches for values in batch["values"].to_pylist())
        total = sum(np.frombuffer(values, dtype).astype(float) for values in chunks)
        yield pa.record_batch({"slab": [key[0].as_py()], "values": [total.tobytes()]})

    spark = encoded_df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    partial_sums_df = encoded_df.coalesce(num_partitions).mapInArrow(
        sum_partition, schema
    )
    result = np.zeros(shape)
    for start, values in (
        partial_sums_df.groupBy("slab").applyInArrow(merge_chunks, schema).collect()
    ):
        result.ravel()[start : start + _MERGE_CHUNK_SIZE] = np.frombuffer(values)
    return result
