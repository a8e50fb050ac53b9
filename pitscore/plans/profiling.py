"""Jobs that profile the features before model training."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pitscore.functions.times import period_start
from pitscore.lending.cohort import CUTOFF_COL
from pitscore.lending.features import (
    FEATURES,
    build_cohort_features,
    build_labelled_aggregates,
    with_raw_features,
)
from pitscore.operators import distributions
from pitscore.runtime import materialize
from pitscore.sources.exports import Exports, Source

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
BASELINE_END = date(2024, 1, 1)


def approx_feature_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate feature percentiles to expose outliers from near-zero denominators."""
    return distributions.approx_percentiles(
        build_cohort_features(Exports(spark, source)), FEATURES, percents
    )


def feature_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each feature by repayment label, counting true and imputed zeros separately."""
    raw_features_df = with_raw_features(
        build_labelled_aggregates(Exports(spark, source))
    )
    return distributions.profile_features(raw_features_df, FEATURES)


def feature_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise label and feature correlations to find predictive or redundant features."""
    matrix_df = build_cohort_features(Exports(spark, source))
    return distributions.compute_correlations(matrix_df, ["label", *FEATURES])


def feature_decile_repayment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the repayment rate per exact decile to show how risk varies with each feature."""
    deciles_df = distributions.compute_decile_stats(
        build_cohort_features(Exports(spark, source)), FEATURES
    )
    return deciles_df.withColumnRenamed("positive_share", "repaid_share")


def single_feature_precision(spark: SparkSession, source: Source) -> DataFrame:
    """Compute univariate baselines: the average precision of ranking users by each feature."""
    precision_df = distributions.univariate_average_precision(
        build_cohort_features(Exports(spark, source)), FEATURES
    )
    return precision_df.selectExpr(
        "feature", "direction", "average_precision", "positive_share AS repaid_share"
    )


def feature_drift(
    spark: SparkSession, source: Source, baseline_end: date = BASELINE_END
) -> DataFrame:
    """Compute each feature's quarterly PSI against users underwritten before ``baseline_end``."""
    cutoff = col(CUTOFF_COL)
    quarter = when(cutoff.cast("date") >= baseline_end, period_start(cutoff, "quarter"))
    matrix_df = build_cohort_features(Exports(spark, source))
    features_df = materialize(
        matrix_df.select(quarter.alias("quarter_start"), *FEATURES)
    )
    unpivoted_df = distributions.unpivot_features(
        features_df, FEATURES, ["quarter_start"]
    )
    drift_df = distributions.compute_psi(unpivoted_df, "feature", "quarter_start")
    return drift_df.withColumnRenamed("rows", "users")
