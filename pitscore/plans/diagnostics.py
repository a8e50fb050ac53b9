"""Model diagnostic jobs: feature importance, performance over time and boosting curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, when

from pitscore.functions.times import period_start
from pitscore.lending.cohort import (
    ADVANCE_COL,
    CUTOFF_COL,
    USER_COL,
    get_first_labelled_advances,
)
from pitscore.lending.features import (
    build_cohort_features,
    extra_feature_columns,
    get_features_excluding,
    get_model_features,
)
from pitscore.lending.histories import HISTORIES
from pitscore.lending.scores import MODEL_COL, get_valid_scores
from pitscore.model import inspection
from pitscore.model.dataset import repartition_deterministically, load_dataset
from pitscore.model.linear import fit_odds_ratios
from pitscore.model.trees import DEFAULT_SETTINGS, RepaymentModel, TreeSettings
from pitscore.model.validation import Experiment, run_experiments
from pitscore.operators.distributions import exact_percentiles
from pitscore.operators.metrics import compute_score_metrics
from pitscore.operators.skew import LookupTable
from pitscore.runtime import run_concurrently, create_small_df
from pitscore.sources.exports import Exports, Source


def boosting_curve(
    spark: SparkSession, source: Source, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report loss and average precision per boosting iteration of one fit, validated on fold 0."""
    dataset = load_dataset(Exports(spark, source))
    train = dataset.rows.filter("fold > 0")
    validation = dataset.rows.filter("fold = 0")
    model = RepaymentModel.fit(train, dataset.features, settings)
    scores, *losses = run_concurrently(
        spark,
        lambda: dict(inspection.staged_average_precision(model, validation).collect()),
        lambda: inspection.staged_loss(model, train),
        lambda: inspection.staged_loss(model, validation),
    )
    best_num_trees = min(scores, key=lambda num_trees: (-scores[num_trees], num_trees))
    rows = (
        {
            "trees": num_trees,
            "train_loss": train_loss,
            "validation_loss": validation_loss,
            "validation_score": scores[num_trees],
            "is_best": num_trees == best_num_trees,
        }
        for num_trees, (train_loss, validation_loss) in enumerate(zip(*losses), 1)
    )
    return create_small_df(
        spark,
        rows,
        "trees int, train_loss double, validation_loss double, validation_score double,"
        " is_best boolean",
    )


def permutation_importance(
    spark: SparkSession, source: Source, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the drop in holdout average precision when each feature's values are permuted."""
    dataset = load_dataset(Exports(spark, source))
    model = RepaymentModel.fit(dataset.train, dataset.features, settings)
    scores = dict(
        inspection.permuted_average_precision(
            model, dataset.holdout, USER_COL
        ).collect()
    )
    base_score = scores[None]
    rows = (
        {
            "feature": name,
            "base_score": base_score,
            "shuffled_score": scores[name],
            "score_drop": base_score - scores[name],
        }
        for name in dataset.features
    )
    schema = (
        "feature string, base_score double, shuffled_score double, score_drop double"
    )
    return create_small_df(spark, rows, schema)


def partial_dependence(
    spark: SparkSession,
    source: Source,
    settings: TreeSettings = DEFAULT_SETTINGS,
    percents: Sequence[int] = range(10, 100, 10),
) -> DataFrame:
    """Compute the mean score with each feature fixed at its percentiles (deciles by default)."""
    dataset = load_dataset(Exports(spark, source))
    model, grid, user_count = run_concurrently(
        spark,
        lambda: RepaymentModel.fit(dataset.train, dataset.features, settings),
        lambda: exact_percentiles(dataset.rows, dataset.features, percents).collect(),
        dataset.rows.count,
    )
    mean_scores = inspection.compute_partial_dependence(
        model, dataset.rows, [(row.feature, row.value) for row in grid]
    )
    rows = (
        {
            "feature": feature,
            "percentile": percentile,
            "feature_value": value,
            "users": user_count,
            "mean_score": mean_scores[feature, value],
            "base_score": mean_scores[None],
        }
        for feature, percentile, value in grid
    )
    return create_small_df(
        spark,
        rows,
        "feature string, percentile int, feature_value double, users bigint, mean_score double,"
        " base_score double",
    )


def score_explanations(
    spark: SparkSession,
    source: Source,
    settings: TreeSettings = DEFAULT_SETTINGS,
    reasons: int = 4,
) -> DataFrame:
    """Return the features that lowered each holdout user's score the most, as decline reasons."""
    dataset = load_dataset(Exports(spark, source))
    model = RepaymentModel.fit(dataset.train, dataset.features, settings)
    return inspection.get_decline_reasons(model, dataset.holdout, USER_COL, reasons)


def history_ablation(
    spark: SparkSession, source: Source, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refit the model without each history's features and report the drop in holdout score."""
    dataset = load_dataset(Exports(spark, source))
    variants = {"all": dataset.features}
    variants |= {
        f"no_{h.name}": get_features_excluding(h, dataset.features) for h in HISTORIES
    }
    experiments = [
        Experiment(dataset.train, dataset.holdout, f) for f in variants.values()
    ]
    results = dict(zip(variants, run_experiments(experiments, settings)))
    rows = (
        {
            "variant": variant,
            "feature_count": len(variants[variant]),
            "holdout_users": result.cases,
            "repaid_share": result.positive_share,
            "holdout_score": result.average_precision,
            "score_drop": results["all"].average_precision - result.average_precision,
        }
        for variant, result in results.items()
    )
    return create_small_df(
        spark,
        rows,
        "variant string, feature_count int, holdout_users bigint, repaid_share double,"
        " holdout_score double, score_drop double",
    )


def out_of_time_backtest(
    spark: SparkSession, source: Source, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each quarter, train on the labels known before it and evaluate on its new borrowers."""
    exports = Exports(spark, source).checked()
    extra_cols = extra_feature_columns(exports.advances, exports.layout.extra_features)
    cohort = LookupTable(
        get_first_labelled_advances(exports.advances, exports.dated_labels, extra_cols),
        USER_COL,
    )
    known_at = when(col("labelled_at").isNotNull(), greatest(CUTOFF_COL, "labelled_at"))
    features_with_quarters = build_cohort_features(exports, cohort).withColumns(
        {
            "quarter": period_start(col(CUTOFF_COL), "quarter"),
            "known_in": period_start(known_at, "quarter"),
        }
    )
    user_features = repartition_deterministically(features_with_quarters, cohort.count)

    # Safe to collect: both results have at most two rows per calendar quarter.
    quarters = sorted(
        row.quarter for row in user_features.select("quarter").distinct().collect()
    )
    label_counts = (
        user_features.dropna(subset="known_in")
        .groupBy("known_in", "label")
        .count()
        .collect()
    )
    train_sizes = {}
    for quarter in quarters:
        prior_label_counts = [row for row in label_counts if row.known_in < quarter]
        if {row.label for row in prior_label_counts} == {0, 1}:
            train_sizes[quarter] = sum(row["count"] for row in prior_label_counts)

    experiments = [
        Experiment(
            user_features.filter(col("known_in") < quarter),
            user_features.filter(col("quarter") == quarter),
            get_model_features(exports),
        )
        for quarter in train_sizes
    ]
    rows = (
        {
            "quarter_start": quarter,
            "train_users": train_sizes[quarter],
            "test_users": result.cases,
            "repaid_share": result.positive_share,
            "test_score": result.average_precision,
        }
        for quarter, result in zip(train_sizes, run_experiments(experiments, settings))
    )
    return create_small_df(
        spark,
        rows,
        "quarter_start date, train_users bigint, test_users bigint, repaid_share double,"
        " test_score double",
    )


def challenger_comparison(
    spark: SparkSession, source: Source, settings: TreeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare a newly trained model with each production model on holdout advances both scored.

    ``gain`` is the challenger's average precision minus the production model's.
    """
    exports = Exports(spark, source)
    dataset = load_dataset(exports)
    model = RepaymentModel.fit(dataset.train, dataset.features, settings)
    challenger_scores = model.score(dataset.holdout).selectExpr(
        ADVANCE_COL, "label", "score AS challenger"
    )
    production_scores = get_valid_scores(exports.scores).selectExpr(
        ADVANCE_COL, MODEL_COL, "score AS production"
    )
    paired_scores = production_scores.join(challenger_scores, ADVANCE_COL)
    cases = paired_scores.unpivot(
        [MODEL_COL, "label"], ["production", "challenger"], "side", "score"
    )
    return (
        compute_score_metrics(cases, [MODEL_COL, "side"])
        .groupBy(MODEL_COL, "cases", col("positive_share").alias("repaid_share"))
        .agg(
            expr(
                "max(average_precision) FILTER (WHERE side = 'production') AS production_score"
            ),
            expr(
                "max(average_precision) FILTER (WHERE side = 'challenger') AS challenger_score"
            ),
        )
        .withColumn("gain", expr("challenger_score - production_score"))
    )


def logistic_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a logistic regression on all cohort users and return each feature's repayment odds ratio."""
    exports = Exports(spark, source)
    return fit_odds_ratios(build_cohort_features(exports), get_model_features(exports))
