"""Jobs that split the cohort, train the repayment model and run batch scoring."""

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from pitscore.lending.cohort import (
    ADVANCE_COL,
    USER_COL,
    get_underwritten_advances,
    deduplicate_labels,
    load_cohort,
)
from pitscore.lending.features import load_history_events
from pitscore.model.dataset import assign_cohort_folds, load_dataset
from pitscore.model.serving import (
    get_or_train_model,
    model_input_columns,
    score_advances,
)
from pitscore.model.trees import (
    DEFAULT_SETTINGS,
    ModelStore,
    RepaymentModel,
    TreeSettings,
)
from pitscore.model.validation import cross_validate
from pitscore.runtime import resolve_output_dir, create_small_df
from pitscore.sources.exports import Exports, Source
from pitscore.sources.tables import StoredTable


def training_folds(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each cohort user a cross-validation fold (0 to 4), or null for holdout users."""
    return assign_cohort_folds(load_cohort(Exports(spark, source)))


def stratified_holdout(spark: SparkSession, source: Source) -> DataFrame:
    """Split the cohort 80/20 into training and holdout sets, with exact sizes per label."""
    split_expr = "if(fold IS NULL, 'holdout', 'train') AS split"
    return training_folds(spark, source).selectExpr(USER_COL, "label", split_expr)


def holdout_scores(
    spark: SparkSession, source: Source, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit on the training set and predict a probability and class for each holdout user."""
    dataset = load_dataset(Exports(spark, source))
    model = RepaymentModel.fit(dataset.train, dataset.features, settings)
    return model.score(dataset.holdout).select(USER_COL, "label", "score", "prediction")


def feature_importance(
    spark: SparkSession,
    source: Source,
    settings: TreeSettings = DEFAULT_SETTINGS,
    with_gain: bool = False,
) -> DataFrame:
    """Fit on the training set and rank the top 20 features by split count.

    ``with_gain`` adds each feature's share of the total gain, which weights splits by their gain
    instead of counting them equally.
    """
    dataset = load_dataset(Exports(spark, source))
    importances_df = RepaymentModel.fit(
        dataset.train, dataset.features, settings
    ).importances(spark)
    return importances_df if with_gain else importances_df.drop("gain_share")


def cross_validation(
    spark: SparkSession, source: Source, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run five-fold cross-validation on the training set and report average precision."""
    fold_metrics = cross_validate(load_dataset(Exports(spark, source)), settings)
    total_users = sum(fold.cases for fold in fold_metrics)
    mean_score = fmean(fold.average_precision for fold in fold_metrics)
    rows = (
        {
            "fold": fold_index,
            "train_users": total_users - fold.cases,
            "test_users": fold.cases,
            "repaid_share": fold.positive_share,
            "fold_score": fold.average_precision,
            "mean_score": mean_score,
        }
        for fold_index, fold in enumerate(fold_metrics)
    )
    return create_small_df(
        spark,
        rows,
        "fold int, train_users bigint, test_users bigint, repaid_share double,"
        " fold_score double, mean_score double",
    )


def score_unlabelled_advances(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score all unlabelled advances and overwrite the ``advance_scores`` table.

    Loads the model from the output directory, training and saving one first if none exists.
    """
    exports = Exports(spark, source)
    output = resolve_output_dir(spark, output)
    model = ModelStore(spark, output).load(get_or_train_model(exports, output))
    advances_df = get_underwritten_advances(
        exports.advances, model_input_columns(model, exports.advances)
    )
    unlabelled_df = advances_df.join(
        deduplicate_labels(exports.labels), ADVANCE_COL, "left_anti"
    )
    table = StoredTable(spark, f"{output}/advance_scores")
    return table.replace(
        score_advances(model, load_history_events(exports), unlabelled_df)
    ).read()
