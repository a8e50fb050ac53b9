"""L2-regularised logistic regression, as an interpretable baseline for the tree model."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr

from pitscore.model.dataset import clip_infinite_features
from pitscore.operators.distributions import unpivot_features
from pitscore.runtime import materialize, create_small_df

# L2 strength: the objective is the mean log loss plus this times the sum of squared weights.
REG_PARAM = 0.005
_TERMS_SCHEMA = "term string, centre double, spread double, odds_ratio double"


def fit_odds_ratios(
    df: DataFrame, features: Sequence[str], reg_param: float = REG_PARAM
) -> DataFrame:
    """Return each feature's odds ratio per standard deviation; empty unless both classes occur.

    Features get a signed log transform because some ratio features reach into the millions.
    """
    spark = df.sparkSession
    signed_logs = (f"sign({name}) * log1p(abs({name})) AS {name}" for name in features)
    transformed_df = materialize(
        clip_infinite_features(df, features).selectExpr("label", *signed_logs)
    )
    values_df = unpivot_features(transformed_df, ["label", *features])
    moments_df = values_df.groupBy("feature").agg(
        avg("value").alias("centre"),
        expr("if(min(value) < max(value), stddev_pop(value), 0) AS spread"),
    )
    stats = {row.feature: row for row in moments_df.collect()}
    if not stats or not stats["label"].spread:
        return create_small_df(spark, [], _TERMS_SCHEMA)

    standardised_cols = (
        (col(name) - stats[name].centre) / (stats[name].spread or math.inf)
        for name in features
    )
    # Spark scales the L2 penalty by 1/2, so double it to compensate.
    estimator = LogisticRegression(
        regParam=2 * reg_param, standardization=False, tol=1e-9, maxIter=500
    )
    model = estimator.fit(
        transformed_df.select(
            "label", array_to_vector(array(*standardised_cols)).alias("features")
        )
    )
    terms = [
        {"term": name, **stats[name].asDict(), "odds_ratio": math.exp(weight)}
        for name, weight in zip(features, model.coefficients.toArray())
    ]
    intercept = {"term": "intercept", "odds_ratio": math.exp(model.intercept)}
    return create_small_df(spark, [*terms, intercept], _TERMS_SCHEMA)
