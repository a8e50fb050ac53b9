"""The feature matrix with its holdout set and folds, partitioned for iterative training."""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, expr, lit, xxhash64

from pitscore.errors import SourceError
from pitscore.lending.cohort import USER_COL, label
from pitscore.lending.features import (
    FEATURES,
    build_cohort_features,
    load_model_cohort,
    get_model_features,
)
from pitscore.operators.sampling import assign_folds
from pitscore.operators.skew import LookupTable
from pitscore.runtime import materialize
from pitscore.sources.exports import Exports

FEATURES_COL = "features"
# Scheduling a task takes about as long as one training pass over this many users.
TASK_OVERHEAD_IN_USERS = 10_000
MAX_USERS_PER_PARTITION = 1_000_000
# Session config key that overrides the training partition count derived from the constants above.
FIT_PARTITIONS_SETTING = "spark.pitscore.fitPartitions"


@dataclass(frozen=True)
class Dataset:
    """One row per user with a ``label``, the ``features`` and a ``fold`` (null for holdout rows)."""

    rows: DataFrame
    features: tuple[str, ...] = FEATURES

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("fold IS NOT NULL")

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter("fold IS NULL")

    @cached_property
    def train_vectors(self) -> DataFrame:
        """Training ``label``, ``fold`` and feature vectors, materialised for reuse across fits."""
        vectors_df = with_feature_vector(self.train, self.features)
        return materialize(vectors_df.select(USER_COL, "label", "fold", FEATURES_COL))

    def fingerprint(self) -> str:
        """Return a hex checksum of the training users, labels, folds and feature values."""
        checksum = bit_xor(
            xxhash64(USER_COL, "label", "fold", vector_to_array(col(FEATURES_COL)))
        )
        return self.train_vectors.agg(F.hex(coalesce(checksum, lit(0)))).first()[0]


def assign_cohort_folds(cohort: LookupTable) -> DataFrame:
    """Return the ``label`` and ``fold`` of each user in the cohort."""
    return assign_folds(cohort.rows.select(USER_COL, label()), USER_COL)


def clip_infinite_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Clip features to the finite range. Extreme amounts can overflow, and estimators reject inf."""
    limit = f"{sys.float_info.max}D"
    double_cols = [
        name for name, dtype in df.dtypes if name in features and dtype == "double"
    ]
    return df.withColumns(
        {
            name: expr(f"greatest(least({name}, {limit}), -{limit})")
            for name in double_cols
        }
    )


def make_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL)


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature vector column that Spark ML estimators expect."""
    return make_assembler(features).transform(clip_infinite_features(df, features))


def repartition_deterministically(df: DataFrame, num_users: int) -> DataFrame:
    """Repartition and sort by user ID, then materialise, so that row order is deterministic.

    The estimator samples rows by position, so this makes training reproducible on any cluster.
    Training makes one short pass per level of every tree, and a pass is fastest when scheduling
    its tasks takes as long as running one.
    """
    optimal_partitions = math.sqrt(num_users / TASK_OVERHEAD_IN_USERS)
    default_partitions = math.ceil(
        max(2, optimal_partitions, num_users / MAX_USERS_PER_PARTITION)
    )
    num_partitions = int(
        df.sparkSession.conf.get(FIT_PARTITIONS_SETTING, str(default_partitions))
    )
    return materialize(
        df.repartition(num_partitions, USER_COL).sortWithinPartitions(USER_COL)
    )


def load_dataset(exports: Exports) -> Dataset:
    """Build the matrix of the 16 base features plus the layout's extra ones, and assign folds."""
    cohort = load_model_cohort(exports.checked())
    if not cohort.count:
        raise SourceError(
            f"No advance in {exports.layout.folder} has an outcome to learn from"
        )
    folds_df = assign_cohort_folds(cohort).drop("label").hint("merge")
    features_df = build_cohort_features(exports, cohort).join(folds_df, USER_COL)
    return Dataset(
        repartition_deterministically(features_df, cohort.count),
        get_model_features(exports),
    )
