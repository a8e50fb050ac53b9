"""Batch tokenization with a per-word cache, to avoid re-encoding repeated words."""

from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pitscore.llm.words import (
    KEEP_CASE_TABLE,
    sizes_to_offsets,
    concat_ranges,
    split_words,
)

_KNOWN_WORDS = 500_000
_ENCODE_BATCH_WORDS = 500
_SEPARATOR = "~"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PERIOD_OR_COMMA = np.isin(np.arange(256), list(b".,"))
# Covers the cases where a word's tokenization could depend on its context.
_PROBE_TEXT = (
    " One,  two.\tIt's\r\n\nthe\x0b3rd\x0c(e.g.), café. ~ ΟΔΟΣ, ́x_y.z 中文 end. "
)


class BatchEncoder:
    """Encodes texts to token IDs using a ``tokenizers`` definition, without special tokens.

    Most words in a corpus are repeats. If a probe text shows that the tokenizer drops whitespace
    and splits off periods and commas, token IDs are stored per word in a bounded cache. Otherwise
    the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._encode(_SEPARATOR)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._known: dict[bytes, bytes] = {}
        self.by_word = len(self._separator) == 1 and np.array_equal(
            self._encode_by_word(pa.array([_PROBE_TEXT]))[0], self._encode(_PROBE_TEXT)
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text, treating nulls as empty strings."""
        if self.by_word:
            return self._encode_by_word(texts)
        return [self._encode(text or "") for text in texts.to_pylist()]

    def _encode(self, text: str) -> np.ndarray:
        encoding = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ]
        return np.array(encoding.ids, dtype=np.uint32)

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words, text_offsets = _pre_tokenize(texts)
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.array(list(map(self._known.get, distinct_words)), dtype=object)
        is_miss = np.equal(packed_ids, None)
        is_plain = pc.utf8_is_alpha(dict_array.dictionary.cast(pa.string())).to_numpy(
            False
        )
        is_plain &= self._ends_word.any()
        for mask, encode in (
            (is_miss & is_plain, self._plain_ids),
            (is_miss & ~is_plain, self._word_ids),
        ):
            word_batches = np.array_split(
                distinct_words[mask], mask.sum() // _ENCODE_BATCH_WORDS + 1
            )
            packed_ids[mask] = np.fromiter(
                chain.from_iterable(map(encode, word_batches)), object
            )
        # No eviction: frequent words appear early, so little is lost once the cache is full.
        self._known.update(
            islice(
                zip(distinct_words[is_miss], packed_ids[is_miss]),
                _KNOWN_WORDS - len(self._known),
            )
        )

        id_table = np.frombuffer(b"".join(packed_ids), np.uint32)
        word_idx = dict_array.indices.to_numpy()
        lengths = np.fromiter(map(len, packed_ids), np.int64) // id_table.itemsize
        ids = id_table[
            concat_ranges(sizes_to_offsets(lengths)[word_idx], lengths[word_idx])
        ]
        return np.split(ids, sizes_to_offsets(lengths[word_idx])[text_offsets[1:-1]])

    def _plain_ids(self, words: np.ndarray) -> Iterator[bytes]:
        """Like ``_word_ids``, but without separators if each word has one end-of-word token."""
        ids = self._encode(b" ".join(words).decode())
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._word_ids(words)
        id_bytes = ids.tobytes()
        return (
            id_bytes[start:end]
            for start, end in pairwise([0, *(ids.itemsize * ends).tolist()])
        )

    def _word_ids(self, words: np.ndarray) -> Iterator[bytes]:
        """Return each word's packed token IDs, in one call unless a word contains the separator ID."""
        ids = self._encode(f" {_SEPARATOR} ".encode().join([*words, b""]).decode())
        ends = (ids.itemsize * np.flatnonzero(ids == self._separator[0])).tolist()
        if len(ends) != len(words):
            return (self._encode(word.decode()).tobytes() for word in words)
        id_bytes = ids.tobytes()
        starts = [0, *(end + ids.itemsize for end in ends)]
        return (id_bytes[start:end] for start, end in zip(starts, ends))


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offsets into it.

    A trailing period or comma that follows a letter is split off as a separate word.
    """
    words = split_words(texts, KEEP_CASE_TABLE)
    has_trailing_punct = (
        _IS_PERIOD_OR_COMMA[words.data[words.ends - 1]]
        & _IS_LETTER[words.data[words.ends - 2]]
    )
    word_offsets = sizes_to_offsets(1 + has_trailing_punct)
    lengths = np.ones(word_offsets[-1], dtype=np.int32)
    lengths[word_offsets[:-1]] = words.ends - words.starts - has_trailing_punct
    buffers = sizes_to_offsets(lengths).astype(
        np.int32
    ), words.data.tobytes().translate(None, b" ")
    word_array = pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )
    return word_array, word_offsets[words.bounds]
