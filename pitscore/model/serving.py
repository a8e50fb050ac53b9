"""Scoring of advances with a saved model, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame

from pitscore.lending.cohort import ADVANCE_COL, USER_COL
from pitscore.lending.features import (
    FEATURES,
    build_advance_features,
    extra_feature_columns,
)
from pitscore.model.dataset import load_dataset
from pitscore.model.search import Tuning
from pitscore.model.trees import DEFAULT_SETTINGS, ModelStore, RepaymentModel
from pitscore.sources.exports import Exports

# One feature per history source is output with the score, to show what data the model had.
DISPLAY_FEATURES = ("pre_app_count", "last_current_balance", "pre_txn_count")


def get_or_train_model(exports: Exports, output_dir: str) -> str:
    """Return the latest model version saved in the output directory.

    If there is none, first fit and save a model on the training set, using any hyperparameters
    and features stored in that directory.
    """
    model_store = ModelStore(exports.spark, output_dir)
    tuning = Tuning(exports.spark, output_dir)
    if version := model_store.latest():
        return version
    dataset = load_dataset(tuning.with_stored_features(exports))
    settings = tuning.stored_settings() or DEFAULT_SETTINGS
    return model_store.save(
        RepaymentModel.fit(dataset.train, dataset.features, settings)
    )


def extra_features(model: RepaymentModel) -> list[str]:
    """Return the model features that are columns of the advances rather than derived from history."""
    return [name for name in model.features if name not in FEATURES]


def model_input_columns(model: RepaymentModel, advances_df: DataFrame) -> list[Column]:
    """Return the columns that the model reads directly from the advances."""
    return extra_feature_columns(advances_df, extra_features(model))


def score_advances(
    model: RepaymentModel, events_df: DataFrame, advances_df: DataFrame
) -> DataFrame:
    """Score advances as of decision time. They must be distinct and have ``model_input_columns``."""
    scored_df = model.score(build_advance_features(events_df, advances_df))
    display_cols = *DISPLAY_FEATURES, *extra_features(model)
    return scored_df.select(ADVANCE_COL, USER_COL, *display_cols, "score", "prediction")
