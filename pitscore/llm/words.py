"""Vectorised word tokenisation and hashing for Arrow batches, with no per-word Python overhead."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = 0x20
_CHUNK_BYTES = 2**19
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)

# Byte translation tables for ``split_words``. Any byte mapped to a space is a word delimiter.
KEEP_CASE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE_TABLE = KEEP_CASE_TABLE.lower()
_ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run. Runs may be empty, and unsigned values wrap on overflow."""
    prefix_sums = np.zeros(len(values) + 1, dtype=values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def sort_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each run in place and return a mask of each value's first occurrence within its run."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, dtype=bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


def chunk_slices(values: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``chunk_bytes`` of a string or binary array, never splitting a value."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy() + 1)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // chunk_bytes)) + 1).tolist(),
        len(values),
    ]
    return [
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    ]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = _CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` to keep intermediate arrays small."""
    for batch in batches:
        for row_slice in chunk_slices(batch[column], chunk_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenised texts. Text i spans word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed over 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hash_sums = splitmix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tail_lengths = np.minimum(
            np.repeat(lengths[long_words], tail_counts) - tail_offsets, 8
        )
        tail_blocks = (
            blocks[np.repeat(self.starts[long_words], tail_counts) + tail_offsets]
            & _LOW_BYTE_MASKS[tail_lengths]
        )
        hash_sums[long_words] += sum_runs(
            splitmix64(splitmix64(tail_blocks) + tail_offsets.view(np.uint64)),
            sizes_to_offsets(tail_counts),
        )
        return splitmix64(hash_sums + lengths.view(np.uint64))


def split_words(texts: pa.Array, translation: bytes) -> WordBatch:
    """Apply a translation table to the UTF-8 bytes and split on spaces. Nulls yield no words."""
    data, offsets = _translate_to_buffer(texts, translation)
    return _split_buffer(data, offsets)


def split_normalized_words(texts: pa.Array) -> WordBatch:
    """Lowercase the texts and split on whitespace and ASCII or typographic punctuation."""
    data, offsets = _translate_to_buffer(pc.utf8_lower(texts), _ALPHANUMERIC_TABLE)
    # In UTF-8, Latin-1 symbols start with byte C2 and the General Punctuation block with E2 80.
    c2_positions = np.flatnonzero(data == 0xC2)
    e2_positions = np.flatnonzero(data == 0xE2)
    data[c2_positions[:, None] + np.arange(2)] = _SPACE
    data[e2_positions[data[e2_positions + 1] == 0x80][:, None] + np.arange(3)] = _SPACE
    return _split_buffer(data, offsets)


def ngram_hashes(
    hashes: np.ndarray, counts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text counts. A short, non-empty text yields one n-gram."""
    offsets = sizes_to_offsets(counts + ngram_size - 1)
    padded = np.zeros(offsets[-1] + ngram_size, dtype=np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = hashes
    rolling_hashes = np.zeros(offsets[-1], dtype=np.uint64)
    for shift in range(ngram_size):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    ngram_counts = np.maximum(counts - ngram_size + 1, counts > 0)
    return (
        splitmix64(rolling_hashes[concat_ranges(offsets[:-1], ngram_counts)]),
        ngram_counts,
    )


def _translate_to_buffer(
    texts: pa.Array, translation: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Translate texts into one buffer, each space-terminated, padded to allow reads past the end."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
    data = bytearray(terminated.buffers()[2][: offsets[-1]]) + b" " * 8
    return np.frombuffer(data.translate(translation), np.uint8), offsets


def _split_buffer(data: np.ndarray, offsets: np.ndarray) -> WordBatch:
    boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return WordBatch(data, starts, ends, np.searchsorted(starts, offsets))
