"""Join logged production scores to outcomes for model evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    greatest,
    inline,
    least,
    max_by,
    min_by,
    struct,
)

from pitscore.lending.cohort import ADVANCE_COL, label
from pitscore.operators.metrics import average_precision_agg
from pitscore.operators.running import with_rank
from pitscore.operators.top import ranking_order, top_count_sql
from pitscore.runtime import materialize
from pitscore.sources.exports import Exports

MODEL_COL = "model_name"
_VALID_SCORE_CONDITION = "score BETWEEN 0 AND 1"


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Return one valid score per advance and model. Failed calls log a value outside [0, 1]."""
    return scores.filter(_VALID_SCORE_CONDITION).dropDuplicates(
        [ADVANCE_COL, MODEL_COL]
    )


def join_scores_with_outcomes(
    scores: DataFrame,
    outcomes: DataFrame,
    extra_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join the distinct valid scores and their ``extra_cols`` to each advance's outcome.

    Deduplication starts map-side and shares a single shuffle on advance ID with the join.
    The number of distinct scores per advance is bounded by the number of models.
    """
    score_set = collect_set(struct(MODEL_COL, "score", *extra_cols)).alias("logged")
    scores_by_advance = (
        scores.filter(_VALID_SCORE_CONDITION).groupBy(ADVANCE_COL).agg(score_set)
    )
    joined_df = scores_by_advance.join(
        outcomes.dropDuplicates([ADVANCE_COL]), ADVANCE_COL, how
    )
    return joined_df.select(*outcomes.columns, inline("logged"))


def load_labelled_scores(exports: Exports, *extra_cols: str) -> DataFrame:
    """Load the valid scores for advances with a known outcome, adding the ``label`` column."""
    exports.checked("scores", "labels")
    joined_df = join_scores_with_outcomes(exports.scores, exports.labels, extra_cols)
    return joined_df.select(MODEL_COL, ADVANCE_COL, *extra_cols, "score", label())


def compare_models_pairwise(
    scores_df: DataFrame, approval_rate: float = 0.5
) -> DataFrame:
    """Compare each pair of models on the advances that both scored.

    Each score is ranked once per other model that scored the same advance, so the self-join
    fan-out is bounded by the number of models, regardless of the number of advances.
    """
    scores_df = materialize(scores_df.select(MODEL_COL, ADVANCE_COL, "score", "label"))
    other_models_df = scores_df.select(ADVANCE_COL, col(MODEL_COL).alias("rival"))
    paired_df = scores_df.join(other_models_df, ADVANCE_COL).filter(
        f"{MODEL_COL} != rival"
    )
    ranked_df = with_rank(
        paired_df, [MODEL_COL, "rival"], ranking_order(ADVANCE_COL), ["label"]
    ).withColumns(
        {
            "model_a": least(MODEL_COL, "rival"),
            "model_b": greatest(MODEL_COL, "rival"),
            "side": expr(f"if({MODEL_COL} < rival, 1, -1)"),
            "approved": expr(f"rank <= {top_count_sql(approval_rate)}"),
        }
    )
    pair_cols = ["model_a", "model_b"]

    pr_curves_df = ranked_df.groupBy(*pair_cols, "side", "score").agg(
        F.sum("label").alias("positives"),
        F.max("label_so_far").alias("positives_so_far"),
        F.max("rank").alias("cases_so_far"),
    )
    model_ap_df = pr_curves_df.groupBy(*pair_cols, "side").agg(
        average_precision_agg().alias("area")
    )
    pair_ap_df = model_ap_df.groupBy(*pair_cols).agg(
        max_by("area", "side").alias("ap_a"), min_by("area", "side").alias("ap_b")
    )

    # The sum is 1 if only model A approves, -1 if only model B approves, and 0 if they agree.
    approvals_df = ranked_df.groupBy(*pair_cols, ADVANCE_COL, "label").agg(
        expr("sum(if(approved, side, 0)) AS alone")
    )
    swap_counts_df = approvals_df.groupBy(*pair_cols).agg(
        count("*").alias("shared_cases"),
        expr("count_if(alone = 1) AS swapped"),
        expr("count_if(alone = 1 AND label = 1) AS repaid_only_a"),
        expr("count_if(alone = -1 AND label = 1) AS repaid_only_b"),
    )
    return swap_counts_df.join(pair_ap_df, pair_cols).select(
        *pair_cols,
        "shared_cases",
        "ap_a",
        "ap_b",
        "swapped",
        "repaid_only_a",
        "repaid_only_b",
    )
