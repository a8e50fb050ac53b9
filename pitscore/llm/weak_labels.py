"""Heuristic labelling functions for text quality, and a label model that estimates their accuracy."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitscore.llm.words import (
    KEEP_CASE_TABLE,
    sizes_to_offsets,
    ngram_hashes,
    sizes_to_run_ids,
    sort_runs,
    split_words,
)

JUNK, ABSTAIN, CLEAN = 0, 1, 2

# A word's shape is a bitmask of the character classes it contains.
_LOWER, _UPPER, _FOREIGN, _DIGIT, _STOP, _BANG, _PUNCTUATION, _SYMBOL = (
    1 << n for n in range(8)
)
_WORD_SHAPES = np.arange(256)

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = """
    the of and to in a is that it for was on as with be by this are from at or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas sur avec
    el y los del se las por con no una su para es al lo
"""


def _character_class(byte: int) -> int:
    character = chr(byte)
    if byte > 127:
        return _FOREIGN
    if character.isalnum():
        return (
            _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
        )
    special_classes = {" ": 0, ".": _STOP, "?": _STOP, "!": _BANG}
    return special_classes.get(
        character, _PUNCTUATION if character in ",;:'\"()-" else _SYMBOL
    )


_CHARACTER_CLASSES = bytes(map(_character_class, range(256)))
_FUNCTION_WORD_HASHES = split_words(
    pa.array([_FUNCTION_WORDS]), KEEP_CASE_TABLE
).hashes()


class TextProfile:
    """Word hashes and shapes for a batch of texts, used by the labelling functions and scorer."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, KEEP_CASE_TABLE)
        char_classes = np.frombuffer(
            words.data.tobytes().translate(_CHARACTER_CLASSES), np.uint8
        )
        self.counts = words.counts
        self.bounds = words.bounds
        self.text = sizes_to_run_ids(words.counts)
        self.hashes = words.hashes()
        self.shapes = np.bitwise_or.reduceat(char_classes, words.starts)
        self.echoes = np.diff(self.hashes, prepend=np.uint64(0)) == 0
        self.echoes[self.bounds[:-1][self.counts > 0]] = False
        trigrams, sizes = ngram_hashes(self.hashes, self.counts, 3)
        distinct_counts = _count_flags_per_text(
            sort_runs(trigrams, sizes_to_offsets(sizes)), sizes_to_offsets(sizes)
        )
        self.repeated_phrases = (sizes - distinct_counts) / np.maximum(sizes, 1)

    def signals(self) -> "Signals":
        word_counts = np.maximum(self.counts, 1)
        shape_counts = np.bincount(
            self.text * 256 + self.shapes, minlength=256 * len(word_counts)
        )

        def word_fraction(shape_mask: np.ndarray) -> np.ndarray:
            return (
                shape_counts.reshape(-1, 256)[:, shape_mask].sum(axis=1) / word_counts
            )

        has_letters = _WORD_SHAPES & (_LOWER | _UPPER | _FOREIGN) > 0
        is_all_caps = _WORD_SHAPES & (_LOWER | _UPPER) == _UPPER
        is_plain = has_letters & ~is_all_caps & (_WORD_SHAPES & (_SYMBOL | _DIGIT) == 0)
        is_function_word = pc.is_in(
            pa.array(self.hashes), pa.array(_FUNCTION_WORD_HASHES)
        )
        return Signals(
            words=self.counts,
            symbolic=word_fraction(_WORD_SHAPES & _SYMBOL > 0),
            letterless=word_fraction(~has_letters),
            shouted=word_fraction(is_all_caps),
            exclaimed=word_fraction(_WORD_SHAPES & _BANG > 0),
            plain=word_fraction(is_plain),
            sentence_ends=word_fraction(
                is_plain & (_WORD_SHAPES & (_STOP | _BANG) > 0)
            ),
            functional=_count_flags_per_text(
                is_function_word.to_numpy(zero_copy_only=False), self.bounds
            )
            / word_counts,
            echoed=_count_flags_per_text(self.echoes, self.bounds) / word_counts,
            repeated=self.repeated_phrases,
        )


def _count_flags_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


@dataclass(frozen=True)
class Signals:
    """Per-text quality signals: the word count and the fraction of words in each category."""

    words: np.ndarray
    symbolic: np.ndarray
    letterless: np.ndarray
    shouted: np.ndarray
    exclaimed: np.ndarray
    plain: np.ndarray
    sentence_ends: np.ndarray
    functional: np.ndarray
    echoed: np.ndarray
    repeated: np.ndarray


def vote(
    junk: np.ndarray | bool = False, clean: np.ndarray | bool = False
) -> np.ndarray:
    return np.where(junk, JUNK, np.where(clean, CLEAN, ABSTAIN))


Labeller = Callable[[Signals], np.ndarray]

# Each type of junk triggers several labelling functions; the label model learns from their agreement.
LABELLERS: dict[str, Labeller] = {
    "symbols": lambda s: vote(junk=s.symbolic > 0.25),
    "few_letters": lambda s: vote(junk=s.letterless > 0.3),
    "shouting": lambda s: vote(junk=(s.shouted > 0.5) | (s.exclaimed > 0.4)),
    "echoes": lambda s: vote(junk=s.echoed > 0.3),
    "repetition": lambda s: vote(junk=s.repeated > 0.6),
    "plain_words": lambda s: vote(
        junk=s.plain - s.echoed < 0.6, clean=s.plain - s.echoed > 0.8
    ),
    "function_words": lambda s: vote(
        junk=(s.words >= 30) & (s.functional * (1 - s.repeated) < 0.04),
        clean=s.functional * (1 - s.repeated) > 0.15,
    ),
    "sentences": lambda s: vote(
        junk=(s.words >= 100) & (s.sentence_ends * (1 - s.repeated) < 0.005),
        clean=(s.sentence_ends > 0.01) & (s.repeated < 0.3) & (s.letterless < 0.2),
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model: votes are conditionally independent given the latent label.

    ``votes[label, labeller, vote]`` is the conditional probability of a vote; label 1 is clean.
    """

    clean_share: float
    votes: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> "LabelModel":
        """Fit the model to vote patterns and their counts using expectation-maximisation.

        Initialising from the majority vote also determines which latent label means clean.
        """
        one_hot_votes = (patterns[:, :, None] == np.arange(3)).astype(float)
        clean_prob = 0.5 + 0.4 * np.sign((patterns - ABSTAIN).sum(axis=1))
        for _ in range(max_iter):
            weights = counts * np.stack([1 - clean_prob, clean_prob])
            vote_counts = np.einsum("yp,plv->ylv", weights, one_hot_votes) + 0.5
            clean_prior = (weights[1].sum() + 1) / (counts.sum() + 2)
            model = cls(
                clean_prior, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            clean_prob, prev_prob = model.posterior(patterns), clean_prob
            if np.allclose(clean_prob, prev_prob, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is clean for each vote pattern."""
        log_ratios = np.log(self.votes[1] / self.votes[0])[
            np.arange(patterns.shape[1]), patterns
        ]
        log_odds = np.log(self.clean_share / (1 - self.clean_share)) + log_ratios.sum(
            axis=1
        )
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labelling function, excluding abstentions."""
        joint_junk = (1 - self.clean_share) * self.votes[0]
        joint_clean = self.clean_share * self.votes[1]
        correct = joint_junk[:, JUNK] + joint_clean[:, CLEAN]
        return correct / (correct + joint_junk[:, CLEAN] + joint_clean[:, JUNK])
