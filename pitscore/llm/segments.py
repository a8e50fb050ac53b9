"""Shingle sets, and the signatures of their segments under a partition of the shingle universe.

Two sets with a Jaccard similarity of t or more differ in at most H = (1 - t) / (1 + t) times the
sum of their sizes. Give each segment an allowance of 0, 1 or 2, in all H + 1. By the pigeonhole
principle the sets differ by less than the allowance in some segment: there they are equal, or one
is the other less a shingle (Deng, Li, Wen and Feng, PVLDB 2015).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from pitscore.llm.words import (
    LOWER_CASE_TABLE,
    sizes_to_offsets,
    split_batches_by_bytes,
    splitmix64,
    ngram_hashes,
    sizes_to_run_ids,
    concat_ranges,
    sum_runs,
    sort_runs,
    split_words,
)

_BAND_GROWTH = Fraction(3, 2)
_INDEX_CHUNK_SHINGLES = 2**17


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, each sorted, one after the other."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = split_words(texts, LOWER_CASE_TABLE)
        shingles, counts = ngram_hashes(words.hashes(), words.counts, width)
        distinct = np.flatnonzero(sort_runs(shingles, sizes_to_offsets(counts)))
        return cls(
            shingles[distinct],
            np.diff(np.searchsorted(distinct, sizes_to_offsets(counts))),
        )

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "ShingleSets":
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy().view(np.uint64), sizes)

    def to_arrow(self) -> pa.ListArray:
        offsets = sizes_to_offsets(self.sizes).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.shingles.view(np.int64))

    def fingerprints(self) -> np.ndarray:
        """63 bits that tell one set from another; the lowest bit is 0."""
        return sum_runs(self.shingles, sizes_to_offsets(self.sizes)).view(np.int64) & ~1

    def checksums(self) -> np.ndarray:
        """64 more such bits."""
        return sum_runs(splitmix64(self.shingles), sizes_to_offsets(self.sizes)).view(
            np.int64
        )


@dataclass(frozen=True)
class _Segments:
    """Every segment of some sets: its set, its number there, its shingles and their signature."""

    owner: np.ndarray
    number: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    keys: np.ndarray


class SegmentPartitioner:
    """The size bands for one threshold, and the Arrow steps that cut sets into their segments.

    A pair of sets is looked for in the band of the smaller one. So a set is cut for its own band,
    and, if it could have a partner there, also as a *guest* of the band below.
    """

    def __init__(self, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError("The width must be positive, and the threshold in (0, 1]")
        self.width = width
        exact = Fraction(threshold).limit_denominator(10_000)
        self.shared = exact.numerator
        self.total = exact.denominator
        tops = [0]
        while tops[-1] < 2**31:
            tops.append(int(tops[-1] * max(_BAND_GROWTH, 1 / exact)) + 1)
        self._tops = np.array(tops)
        # Some segments to spare let a set pass over its crowded ones at no cost.
        self._segment_counts = self._allowance(self._tops, guest=False) * 9 // 8 + 1

    def similar(self, common, size, other_size):
        """The exact test of the threshold, on arrays or on columns."""
        return common * self.total >= (size + other_size - common) * self.shared

    def _band(self, sizes: np.ndarray, guest: bool) -> np.ndarray:
        return np.maximum(np.searchsorted(self._tops, sizes) - guest, 0)

    def _allowance(self, sizes: np.ndarray, guest: bool) -> np.ndarray:
        """H + 1 against a set's largest possible partner; 0 if it can have none in that band."""
        largest = sizes * self.total // self.shared
        partner = self._tops[self._band(sizes, guest)] if guest else largest
        distance = (
            (sizes + partner) * (self.total - self.shared) // (self.total + self.shared)
        )
        return (distance + 1) * (
            (partner > 0) & (partner * self.total >= sizes * self.shared)
        )

    def _cut(self, sets: ShingleSets, guest: bool) -> _Segments:
        present = self._allowance(sets.sizes, guest) > 0
        band = self._band(sets.sizes, guest)
        sizes = sets.sizes * present
        counts = self._segment_counts[band] * present
        shingles = sets.shingles[np.repeat(present, sets.sizes)]
        # Segments are ranges of the hash, so each is one stretch of a sorted set.
        within = (shingles >> 33).view(np.int64) * np.repeat(counts, sizes) >> 31
        slots = within + np.repeat(sizes_to_offsets(counts)[:-1], sizes)
        filled = np.bincount(slots, minlength=counts.sum())
        owner = sizes_to_run_ids(counts)
        number = concat_ranges(0, counts)
        place = splitmix64((band[owner] << 40 | number).view(np.uint64))
        keys = place + sum_runs(shingles, sizes_to_offsets(filled))
        return _Segments(owner, number, filled, shingles, keys)

    SUMMARY = (
        "doc_id long, fingerprint long, checksum long, n_shingles long, "
        "allowance long, guest_allowance long"
    )

    def summaries(self, texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(texts):
            sets = ShingleSets.of_texts(batch["text"], self.width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": sets.fingerprints(),
                    "checksum": sets.checksums(),
                    "n_shingles": sets.sizes,
                    "allowance": self._allowance(sets.sizes, guest=False),
                    "guest_allowance": self._allowance(sets.sizes, guest=True),
                }
            )

    SIGNATURE = "key long, holder long"

    def signatures(self, texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The key of each filled segment. Its holder is the fingerprint, plus 1 for a guest."""
        for batch in split_batches_by_bytes(texts):
            sets = ShingleSets.of_texts(batch["text"], self.width)
            fingerprints = sets.fingerprints()
            for guest in (False, True):
                cut = self._cut(sets, guest)
                filled = cut.sizes > 0
                holders = fingerprints[cut.owner[filled]] + guest
                yield pa.record_batch(
                    {"key": cut.keys[filled].view(np.int64), "holder": holders}
                )

    SET = "doc_id long, rank long, shingles array<long>"

    def sets(self, texts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles of those texts that have the ``fingerprint`` named in their row."""
        for batch in split_batches_by_bytes(texts):
            sets = ShingleSets.of_texts(batch["text"], self.width)
            rows = batch.select(["doc_id", "rank"]).append_column(
                "shingles", sets.to_arrow()
            )
            yield rows.filter(sets.fingerprints() == batch["fingerprint"].to_numpy())

    ENTRY = "key long, whole boolean, doc_id long, rank long, guest boolean, segment long, spare long"

    def entries(
        self, stored_sets: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """The key of each ``whole`` segment, and of each segment less one of its shingles.

        ``spare`` is how much of the allowance of 2 for each segment the set can leave unused.
        """
        for batch in stored_sets:
            step = max(
                1,
                len(batch) * _INDEX_CHUNK_SHINGLES // len(batch["shingles"].flatten()),
            )
            for start in range(0, len(batch), step):
                for guest in (False, True):
                    yield from self._entries(batch[start : start + step], guest)

    def _entries(self, batch: pa.RecordBatch, guest: bool) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets.from_arrow(batch["shingles"])
        cut = self._cut(sets, guest)
        most = 2 * self._segment_counts[self._band(sets.sizes, guest)]
        spare = most - self._allowance(sets.sizes, guest)
        each = np.arange(len(cut.keys))
        by_shingle = sizes_to_run_ids(cut.sizes)
        for whole, slots, deleted in (
            (True, each, 0),
            (False, by_shingle, cut.shingles),
        ):
            owner = cut.owner[slots]
            yield pa.record_batch(
                {
                    "key": (cut.keys[slots] - deleted).view(np.int64),
                    "whole": np.full(len(slots), whole),
                    "doc_id": batch["doc_id"].take(owner),
                    "rank": batch["rank"].take(owner),
                    "guest": np.full(len(slots), guest),
                    "segment": cut.number[slots],
                    "spare": spare[owner],
                }
            )
