"""The repayment classifier: gradient-boosted trees over named feature columns."""

import re
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitscore.model.dataset import make_assembler, with_feature_vector
from pitscore.operators.metrics import predicted_class
from pitscore.operators.sampling import SEED
from pitscore.runtime import get_checkpoint_dir, create_small_df
from pitscore.sources.journal import Journal

# Number of features listed in a feature importance report.
NUM_TOP_FEATURES = 20
# Defaults for the regularisation parameters left unset in ``TreeSettings``.
UNTUNED_PARAMS = {"min_child_samples": 20, "min_split_gain": 0.0, "max_bins": 32}


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters. The defaults give a small model that trains in seconds."""

    n_estimators: int = 10
    learning_rate: float = 0.2
    max_depth: int = 3
    # Fraction of rows sampled per tree, and of features sampled per node.
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_samples: int | None = None
    min_split_gain: float | None = None
    max_bins: int | None = None

    @classmethod
    def from_record(cls, record: Mapping[str, float | None]) -> "TreeSettings":
        """Parse stored hyperparameters, raising ``ValueError`` for any that are unsupported."""
        params = {name: value for name, value in record.items() if value is not None}
        unsupported = sorted(params.keys() - {field.name for field in fields(cls)})
        if unsupported:
            raise ValueError(
                f"Spark's boosted trees have no setting {', '.join(unsupported)}"
            )
        return cls(**params)

    def record(self) -> dict[str, float]:
        """Return the non-null hyperparameters as a dict."""
        return {
            name: value for name, value in asdict(self).items() if value is not None
        }

    def fit(self, vectors_df: DataFrame) -> GBTClassificationModel:
        """Train the boosted trees on a DataFrame with a feature vector and a ``label``."""
        # Ensure a checkpoint directory is set. The estimator checkpoints every ten trees, so
        # losing an executor recomputes at most ten.
        get_checkpoint_dir(vectors_df.sparkSession)
        params = UNTUNED_PARAMS | self.record()
        estimator = GBTClassifier(
            maxIter=self.n_estimators,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.colsample_bytree)),
            minInstancesPerNode=params["min_child_samples"],
            minInfoGain=params["min_split_gain"],
            maxBins=params["max_bins"],
            seed=SEED,
        )
        return estimator.fit(vectors_df)


DEFAULT_SETTINGS = TreeSettings()


def with_scores(trees: GBTClassificationModel, vectors_df: DataFrame) -> DataFrame:
    """Add ``score``, the probability of repayment, to a DataFrame with a feature vector."""
    return trees.transform(vectors_df).withColumn(
        "score", vector_to_array(col("probability"))[1]
    )


@dataclass(frozen=True)
class RepaymentModel:
    """A fitted tree ensemble together with its ordered input feature names."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        settings: TreeSettings = DEFAULT_SETTINGS,
    ) -> "RepaymentModel":
        """Fit on ``df``, using only the ``features`` and ``label`` columns."""
        trees = settings.fit(
            with_feature_vector(df.select("label", *features), features)
        )
        return cls(PipelineModel([make_assembler(features), trees]))

    @property
    def features(self) -> list[str]:
        return self.pipeline.stages[0].getInputCols()

    @property
    def trees(self) -> GBTClassificationModel:
        return self.pipeline.stages[1]

    def vectors(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column that the model expects."""
        return with_feature_vector(df, self.features)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of repayment, and the 0/1 ``prediction``."""
        scored_df = with_scores(self.trees, self.vectors(df)).select(
            *df.columns, "score"
        )
        return scored_df.withColumn("prediction", predicted_class())

    def split_counts(self) -> list[int]:
        """Return the number of splits on each feature."""
        splits = Counter(
            map(int, re.findall(r"If \(feature (\d+)", self.trees.toDebugString))
        )
        return [splits[index] for index in range(len(self.features))]

    def importances(
        self, spark: SparkSession, top_n: int = NUM_TOP_FEATURES
    ) -> DataFrame:
        """Return the top features by split count; ``gain_share`` is their fraction of total gain."""
        splits = self.split_counts()
        names = self.features
        gains = self.trees.featureImportances.toArray()
        ranked_indices = sorted(range(len(names)), key=lambda index: -splits[index])
        rows = (
            {
                "feature": names[index],
                "split_count": splits[index],
                "total_splits": sum(splits),
                "importance_rank": rank,
                "gain_share": gains[index],
            }
            for rank, index in enumerate(ranked_indices[:top_n], 1)
        )
        schema = "feature string, split_count bigint, total_splits bigint, importance_rank int"
        return create_small_df(spark, rows, f"{schema}, gain_share double")


class ModelStore:
    """Versioned model storage under ``<output>/model``. Earlier versions remain loadable."""

    def __init__(self, spark: SparkSession, output: str):
        self.folder = f"{output}/model"
        self._versions = Journal(spark, f"{self.folder}/_versions")

    def save(self, model: RepaymentModel) -> str:
        """Save a model with its feature order and return the new version ID."""
        version = uuid.uuid4().hex
        model.pipeline.save(f"{self.folder}/version={version}")
        self._versions.add({"version": version, "features": model.features})
        return version

    def latest(self) -> str | None:
        """Return the most recently saved version, or ``None`` if there is none."""
        record = self._versions.latest()
        return record["version"] if record else None

    def load(self, version: str) -> RepaymentModel:
        return RepaymentModel(PipelineModel.load(f"{self.folder}/version={version}"))
