"""End-to-end model lifecycle job for validating feature changes before deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitscore.lending.cohort import ADVANCE_COL, USER_COL
from pitscore.model.proposals import RandomSearch
from pitscore.model.serving import extra_features
from pitscore.model.trees import ModelStore
from pitscore.plans import features, repayment
from pitscore.runtime import resolve_output_dir
from pitscore.sources.exports import Exports, Source
from pitscore.streaming import decisions


def model_lifecycle(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    strategy: RandomSearch = repayment.DEFAULT_SEARCH_STRATEGY,
) -> DataFrame:
    """Write the feature matrix, tune, retrain from stored settings and stream-score all advances.

    Only the first two steps receive the layout's extra features. To show that they still propagate
    to streaming scoring, the result includes their values for each advance and the saved model's
    ``feature_count``.
    """
    output = resolve_output_dir(spark, output)
    features.feature_matrix(spark, source, output)
    repayment.repayment_model_run(spark, source, output, strategy)

    base_layout = Exports(spark, source).with_layout(extra_features=()).layout
    repayment.repayment_model_rerun(spark, base_layout, output)
    scores_df = decisions.stream_advance_scoring(spark, base_layout, output)

    model_store = ModelStore(spark, output)
    model = model_store.load(model_store.latest())
    feature_count = lit(model.trees.numFeatures).alias("feature_count")
    return scores_df.select(
        ADVANCE_COL,
        USER_COL,
        *extra_features(model),
        feature_count,
        "score",
        "prediction"
    )
