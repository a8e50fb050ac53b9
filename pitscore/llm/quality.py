"""A weakly supervised quality classifier: logistic regression on hashed text features."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64
from pyspark.sql.types import StructType

from pitscore.llm.frames import with_small_arrow_batches, checkpoint_and_free_shuffles
from pitscore.llm.weak_labels import LABELLERS, Labeller, LabelModel, TextProfile
from pitscore.llm.words import (
    sizes_to_offsets,
    chunk_slices,
    split_batches_by_bytes,
    splitmix64,
)

_SAMPLE_ROWS_PER_TASK = 4000
_REPETITION_LEVELS = 5
# Added to the word count when normalizing feature counts, to dampen very short texts.
_DAMPING_WORDS = 4


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over hashed word, word shape and repetition features.

    ``accuracies`` holds the estimated accuracy of each labeller used in training.
    """

    weights: np.ndarray
    intercept: float
    accuracies: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Mapping[str, Labeller] = LABELLERS,
        sample_docs: int = 20_000,
        buckets: int = 2**12,
    ) -> "QualityModel":
        """Train the model on the ``text`` column, without manual labels.

        The labellers vote on every document. Only the vote pattern counts (at most
        ``3 ** len(labellers)`` rows) are collected to the driver for expectation-maximisation. The
        classifier is fitted to the posterior labels of at most ``sample_docs`` distinct texts,
        sampled by hash. Null and blank texts are ignored; if no others remain, all weights are 0.
        """
        texts = (
            with_small_arrow_batches(docs)
            .select("text")
            .filter(col("text").rlike(r"\S"))
        )
        votes_df = texts.mapInArrow(
            partial(_generate_vote_batches, labellers), "votes array<long>"
        )
        vote_counts = sorted(votes_df.groupBy("votes").count().collect())
        if not vote_counts:
            return cls(np.zeros(buckets), 0.0, {})
        patterns, counts = map(np.array, zip(*vote_counts))
        label_model = LabelModel.fit(patterns, counts)

        sample_df = _sample_texts(texts, sample_docs)
        schema = StructType().add("features", VectorUDT()).add("clean", "double")
        examples_df = sample_df.mapInArrow(
            partial(_build_training_examples, labellers, label_model, buckets), schema
        )
        # Encode soft labels by emitting each example once per class, weighted by its probability.
        training_df = checkpoint_and_free_shuffles(examples_df).selectExpr(
            "features", "stack(2, 1D, clean, 0D, 1 - clean) AS (label, weight)"
        )
        estimator = LogisticRegression(
            weightCol="weight", family="binomial", maxIter=40
        )
        model = estimator.setRegParam(0.002).setElasticNetParam(0.8).fit(training_df)
        accuracies = dict(zip(labellers, label_model.accuracies.tolist()))
        return cls(model.coefficients.toArray(), model.intercept, accuracies)

    def classify(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``quality_score``, the probability that ``text`` is clean, and a ``keep`` flag.

        Rows are scored independently from ``text`` alone, without a shuffle, so duplicate rows get
        the same score. Null and blank texts score 0, and long texts are not truncated. ``keep`` is
        true for scores of at least ``min_score``. Existing columns with these names are
        overwritten, and empty input gives empty output.
        """
        score_udf = arrow_udf(_make_scorer(self.weights, self.intercept), "double")
        scored_df = with_small_arrow_batches(docs).withColumn(
            "quality_score", score_udf("text")
        )
        return scored_df.withColumn("keep", col("quality_score") >= min_score)


def _make_scorer(
    weights: np.ndarray, intercept: float
) -> Callable[[pa.Array], pa.Array]:
    def predict_proba(profile: TextProfile) -> np.ndarray:
        logits = intercept + sum(
            scale * np.bincount(text_idx, weights[bucket_idx], len(scale))
            for text_idx, bucket_idx, scale in _extract_features(profile, len(weights))
        )
        return np.where(profile.counts > 0, 0.5 + 0.5 * np.tanh(logits / 2), 0.0)

    def quality_score(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            predict_proba(TextProfile(texts[chunk])) for chunk in chunk_slices(texts)
        ]
        return pa.array(np.concatenate([[], *chunk_scores]))

    return quality_score


def _sample_texts(texts: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` distinct texts, choosing those with the smallest hashes."""
    text_hash = xxhash64("text")
    sampled_hashes = (
        texts.select(text_hash.alias("ticket"))
        .distinct()
        .orderBy("ticket")
        .limit(sample_size)
    )
    max_hash, count = sampled_hashes.agg(F.max("ticket"), F.count("*")).first()
    return (
        texts.filter(text_hash <= max_hash)
        .distinct()
        .repartition(-(-count // _SAMPLE_ROWS_PER_TASK))
    )


def _extract_features(
    profile: TextProfile, buckets: int
) -> list[tuple[np.ndarray, ...]]:
    """Return a tuple of (text indices, bucket indices, scale) for each feature group.

    The indices have one element per feature occurrence, and the scale has one per text.
    """

    def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * buckets >> 32).view(np.int64)

    code_buckets = hash_to_bucket(splitmix64(np.arange(1, 1024, dtype=np.uint64)))
    scale = 1 / (profile.counts + _DAMPING_WORDS)
    repetition_level = (profile.repeated_phrases * _REPETITION_LEVELS).astype(int)
    return [
        (profile.text, hash_to_bucket(profile.hashes), scale),
        (profile.text, code_buckets[profile.shapes + 256 * profile.echoes], scale),
        (
            np.arange(len(scale)),
            code_buckets[512 + repetition_level],
            profile.repeated_phrases,
        ),
    ]


def _apply_labellers(
    labellers: Mapping[str, Labeller], profile: TextProfile
) -> np.ndarray:
    signals = profile.signals()
    return np.stack([labeller(signals) for labeller in labellers.values()], axis=1)


def _generate_vote_batches(
    labellers: Mapping[str, Labeller], texts: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(texts):
        yield pa.record_batch(
            {"votes": _apply_labellers(labellers, TextProfile(batch["text"])).tolist()}
        )


def _build_training_examples(
    labellers: Mapping[str, Labeller],
    label_model: LabelModel,
    buckets: int,
    texts: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's sparse feature vector and its posterior probability of being clean."""
    for batch in split_batches_by_bytes(texts):
        profile = TextProfile(batch["text"])
        num_rows = len(batch)
        feature_groups = _extract_features(profile, buckets)
        flat_indices = np.concatenate(
            [
                text_idx * buckets + bucket_idx
                for text_idx, bucket_idx, _ in feature_groups
            ]
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(
            inverse,
            np.concatenate([scale[text_idx] for text_idx, _, scale in feature_groups]),
        )
        offsets = sizes_to_offsets(
            np.bincount(unique_indices // buckets, minlength=num_rows)
        ).astype(np.int32)
        vector_fields = {
            "type": np.zeros(num_rows, dtype=np.int8),
            "size": np.full(num_rows, buckets, dtype=np.int32),
            "indices": pa.ListArray.from_arrays(
                offsets, (unique_indices % buckets).astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(offsets, values),
        }
        clean_prob = np.clip(
            label_model.posterior(_apply_labellers(labellers, profile)), 1e-4, 1 - 1e-4
        )
        features = pa.record_batch(vector_fields).to_struct_array()
        yield pa.record_batch({"features": features, "clean": clean_prob})
