"""Model inspection: staged metrics, feature effects and per-user explanations."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pandas_udf,
    posexplode,
    posexplode_outer,
)

from pitscore.model.trees import RepaymentModel
from pitscore.operators.metrics import compute_score_metrics
from pitscore.operators.sampling import with_permuted_columns
from pitscore.operators.skew import LookupTable
from pitscore.runtime import resolve_output_dir


def build_leaf_table(spark: SparkSession, model: RepaymentModel) -> LookupTable:
    """Build a lookup table of each leaf's ``log_odds`` and per-feature contributions (``effects``).

    Each split on the decision path changes the tree's mean output, and that change is attributed
    to the split feature. The trees are read from the Parquet files of the saved Spark model.
    """
    model_dir = resolve_output_dir(spark)
    model.trees.save(model_dir)
    nodes_df = spark.read.parquet(f"{model_dir}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.featureIndex",
    )
    # Spark's weighted tree outputs sum to half the log-odds.
    weights = [2 * weight for weight in model.trees.treeWeights]
    feature_count = len(model.features)

    def extract_leaves(tree_nodes: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(tree_nodes["tree"].iloc[0])
        node_outputs = dict(
            zip(tree_nodes["id"], weights[tree_id] * tree_nodes["prediction"])
        )
        effects = {0: [0.0] * feature_count}
        leaf_rows = []
        # Node IDs are in pre-order, so parents come first and leaves appear in leaf index order.
        for node in tree_nodes.sort_values("id").itertuples():
            path_effects = effects.pop(node.id)
            if node.leftChild < 0:
                leaf_rows.append(
                    (
                        tree_id << 32 | len(leaf_rows),
                        node_outputs[node.id],
                        path_effects,
                    )
                )
                continue
            for child in (node.leftChild, node.rightChild):
                effects[child] = path_effects.copy()
                effects[child][node.featureIndex] += (
                    node_outputs[child] - node_outputs[node.id]
                )
        return pd.DataFrame(leaf_rows, columns=["leaf", "log_odds", "effects"])

    schema = "leaf bigint, log_odds double, effects array<double>"
    return LookupTable(
        nodes_df.groupBy("tree").applyInPandas(extract_leaves, schema), "leaf"
    )


def _predict_leaves(model: RepaymentModel, df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and ``leaves``, the predicted leaf index in each tree."""
    trees = model.trees
    predictions_df = trees.transform(model.vectors(df), {trees.leafCol: "leaves"})
    leaf_indices = vector_to_array(col("leaves")).cast("array<int>")
    return predictions_df.select(*keep_cols, leaf_indices.alias("leaves"))


def _explode_visited_leaves(
    model: RepaymentModel, df: DataFrame, key: str
) -> DataFrame:
    """Return one row per key and ``tree``, joined to the leaf table on the predicted leaf."""
    exploded_df = _predict_leaves(model, df, key).select(
        key, posexplode("leaves").alias("tree", "n")
    )
    leaf_id = expr("shiftleft(bigint(tree), 32) | bigint(n)")
    return build_leaf_table(df.sparkSession, model).attach(
        exploded_df.withColumn("leaf", leaf_id).drop("n")
    )


def staged_average_precision(model: RepaymentModel, df: DataFrame) -> DataFrame:
    """Compute ``average_precision`` on ``df`` with the model truncated to each number of ``trees``.

    Leaf values are summed within each row, so the first shuffle only moves counts by score.
    """
    leaf_table = (
        build_leaf_table(df.sparkSession, model)
        .rows.select("leaf", "log_odds")
        .toArrow()
    )
    tree_ids, leaf_indices = np.divmod(leaf_table["leaf"].to_numpy(), 2**32)
    log_odds = np.zeros((tree_ids.max() + 1, leaf_indices.max() + 1))
    log_odds[tree_ids, leaf_indices] = leaf_table["log_odds"].to_numpy()

    @pandas_udf("array<double>")
    def running_log_odds(predicted_leaves: pd.Series) -> pd.Series:
        tree_outputs = log_odds[np.arange(len(log_odds)), np.stack(predicted_leaves)]
        return pd.Series(list(tree_outputs.cumsum(axis=1)))

    staged_df = _predict_leaves(model, df, "label").select(
        "label", posexplode(running_log_odds("leaves")).alias("tree", "score")
    )
    return compute_score_metrics(staged_df, ["tree"]).selectExpr(
        "tree + 1 AS trees", "average_precision"
    )


def staged_loss(model: RepaymentModel, df: DataFrame) -> list[float]:
    """Compute the mean log loss on ``df`` after each boosting iteration, in a single pass."""
    vectors_df = model.vectors(df).select("label", "features")
    # Spark's logistic loss is twice the natural-log loss.
    return [loss / 2 for loss in model.trees.evaluateEachIteration(vectors_df)]


def compute_feature_contributions(
    model: RepaymentModel, df: DataFrame, key: str
) -> DataFrame:
    """Return ``effects`` per key: each feature's log-odds contribution, in model feature order.

    The contributions sum to the log-odds of the score minus a bias term shared by all rows.
    """
    sum_exprs = ", ".join(
        f"sum(effects[{index}])" for index in range(len(model.features))
    )
    return (
        _explode_visited_leaves(model, df, key)
        .groupBy(key)
        .agg(expr(f"array({sum_exprs}) AS effects"))
    )


def get_decline_reasons(
    model: RepaymentModel, df: DataFrame, key: str, max_reasons: int
) -> DataFrame:
    """Return each row's score and up to ``max_reasons`` features that lowered it, strongest first.

    A row with no negative contributions appears once, with a null reason.
    """
    effects_df = compute_feature_contributions(model, df, key)
    candidates = ", ".join(
        f"struct(effects[{index}] AS effect, '{name}' AS feature, double({name}) AS value)"
        for index, name in enumerate(model.features)
    )
    top_reasons = f"slice(sort_array(filter(array({candidates}), c -> c.effect < 0)), 1, {max_reasons})"
    scored_df = model.score(df).join(effects_df, key)
    reasons_df = scored_df.select(
        key, "score", posexplode_outer(expr(top_reasons)).alias("n", "reason")
    )
    return reasons_df.selectExpr(
        key,
        "score",
        "coalesce(n, 0) + 1 AS reason_rank",
        "reason.feature",
        "reason.value AS feature_value",
        "reason.effect AS log_odds_effect",
    )


def permuted_average_precision(
    model: RepaymentModel, df: DataFrame, key: str
) -> DataFrame:
    """Compute ``average_precision`` with each ``feature`` permuted, plus a baseline (null feature).

    All features share one row permutation, so every variant is scored in a single pass.
    """
    features = model.features
    variants_df = with_permuted_columns(
        df.select(key, "label", *features), key, features
    ).withColumn("feature", explode(lit([None, *features])))
    permuted_df = variants_df.selectExpr(
        "feature",
        "label",
        *(
            f"if(feature = '{name}', donor.{name}, {name}) AS {name}"
            for name in features
        ),
    )
    return compute_score_metrics(model.score(permuted_df), ["feature"]).select(
        "feature", "average_precision"
    )


def compute_partial_dependence(
    model: RepaymentModel, df: DataFrame, overrides: Sequence[tuple[str, float]]
) -> dict[tuple[str, float] | None, float]:
    """Return the mean score with each ``(feature, value)`` override applied to all rows.

    The ``None`` key holds the baseline. All variants are scored in a single pass, skipping features
    that no tree uses. Scores are summed as decimals so that equal scores give equal means.
    """
    used_features = [
        name for name, splits in zip(model.features, model.split_counts()) if splits
    ]
    variants = [
        None,
        *sorted({override for override in overrides if override[0] in used_features}),
    ]
    variants_df = df.withColumn("variant", explode(lit(list(range(len(variants))))))

    def apply_override(name: str) -> Column:
        values = [
            override[1] if override and override[0] == name else None
            for override in variants
        ]
        return coalesce(lit(values).cast("array<double>")[col("variant")], name)

    scored_df = model.score(
        variants_df.withColumns({name: apply_override(name) for name in used_features})
    )
    mean = avg(col("score").cast("decimal(22, 20)")).cast("double")
    means = {
        variants[n]: score
        for n, score in scored_df.groupBy("variant").agg(mean).collect()
    }
    return dict.fromkeys(overrides, means[None]) | means
