"""End-to-end repayment pipeline: feature engineering, tuning, training and holdout evaluation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitscore.errors import SourceError
from pitscore.lending.cohort import USER_COL
from pitscore.model.dataset import Dataset, load_dataset
from pitscore.model.proposals import AdaptiveSearch, RandomSearch
from pitscore.model.search import Tuning, best_trial
from pitscore.model.trees import ModelStore, RepaymentModel, TreeSettings
from pitscore.operators.metrics import (
    compute_classification_report,
    compute_score_metrics,
)
from pitscore.operators.rows import union_by_name
from pitscore.operators.top import top_precision
from pitscore.runtime import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    create_small_df,
)
from pitscore.sources.exports import Exports, Source
from pitscore.sources.tables import StoredTable

DEFAULT_SEARCH_STRATEGY = AdaptiveSearch()


def repayment_model_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    strategy: RandomSearch = DEFAULT_SEARCH_STRATEGY,
    retune: bool = False,
) -> DataFrame:
    """Build features, tune hyperparameters if none are stored, train, and evaluate on the holdout.

    Writes ``tuning``, ``model`` and ``report`` to the output directory and returns the report,
    which has one ``figure`` per ``section`` and ``item``. Stored hyperparameters are reused even if
    the data has changed, unless ``retune`` forces a new search. The extra features stored with them
    apply until the layout specifies different ones. The default search runs 150 trials.
    """
    output = resolve_output_dir(spark, output)
    tuning = Tuning(spark, output)
    exports = tuning.with_stored_features(Exports(spark, source))
    dataset = load_dataset(exports)

    settings = None if retune else tuning.stored_settings()
    search_summary = {"trials": 0}
    if settings is None:
        trials = tuning.search(dataset, strategy)
        best = best_trial(trials)
        settings = best.settings
        search_summary = {"trials": len(trials), "best_score": best.mean_score}
    elif tuple(exports.layout.extra_features) != tuning.stored_extra_features():
        tuning.store_settings(settings, dataset.features)

    model = RepaymentModel.fit(dataset.train, dataset.features, settings)
    _, holdout_report_df = run_concurrently(
        spark,
        lambda: ModelStore(spark, output).save(model),
        lambda: build_holdout_report(model, dataset.holdout),
    )
    tuning_df = _create_metrics_df(
        spark, {"search": search_summary, "setting": settings.record()}
    )
    report_df = union_by_name(
        [_count_users_by_split(dataset), tuning_df, holdout_report_df]
    ).hint("rebalance")
    return StoredTable(spark, f"{output}/report").replace(report_df).read()


def repayment_model_rerun(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: TreeSettings | None = None,
) -> DataFrame:
    """Rerun the pipeline with the stored hyperparameters and features, skipping the search.

    If ``settings`` is given, it is stored first. Raises ``SourceError`` if no settings are given
    or stored.
    """
    output = resolve_output_dir(spark, output)
    tuning = Tuning(spark, output)
    if settings is not None:
        tuning.store_settings(settings, tuning.stored_extra_features())
    if tuning.stored_settings() is None:
        raise SourceError(
            f"No settings are stored in {tuning.folder}: run a search first"
        )
    return repayment_model_run(spark, source, output)


def build_holdout_report(model: RepaymentModel, holdout_df: DataFrame) -> DataFrame:
    """Build the ``quality``, ``class``, ``precision_at_k`` and ``importance`` report sections."""
    spark = holdout_df.sparkSession
    scored_df = materialize(model.score(holdout_df).select(USER_COL, "label", "score"))
    scored_df = scored_df.withColumn("users", lit("holdout"))
    class_report_df = compute_classification_report(scored_df, ["users"])
    class_metrics_df = class_report_df.selectExpr(
        "class_name",
        "stack(4, 'precision', class_precision, 'recall', class_recall, 'f1', f1,"
        " 'support', double(support)) AS (measure, figure)",
    )
    score_metrics_df, precision_at_k_df = run_concurrently(
        spark,
        lambda: compute_score_metrics(scored_df, ["users"]),
        lambda: top_precision(scored_df, ["users"], USER_COL),
    )
    return union_by_name(
        [
            _to_report_section(
                "quality", score_metrics_df, "'average_precision'", "average_precision"
            ),
            _to_report_section(
                "quality",
                class_report_df.filter("class_name = 'macro'"),
                "'accuracy'",
                "accuracy",
            ),
            _to_report_section(
                "class", class_metrics_df, "measure || '_' || class_name", "figure"
            ),
            _to_report_section(
                "precision_at_k", precision_at_k_df, "k_percent", "top_precision"
            ),
            _to_report_section(
                "importance", model.importances(spark), "feature", "split_count"
            ),
        ]
    )


def _to_report_section(name: str, rows: DataFrame, item: str, figure: str) -> DataFrame:
    return rows.selectExpr(
        f"'{name}' AS section", f"string({item}) AS item", f"double({figure}) AS figure"
    )


def _count_users_by_split(dataset: Dataset) -> DataFrame:
    counts_df = dataset.rows.selectExpr(
        "count(*) AS cohort",
        "count(fold) AS train",
        "count_if(fold IS NULL) AS holdout",
    )
    return _to_report_section(
        "users",
        counts_df.unpivot([], counts_df.columns, "split", "users"),
        "split",
        "users",
    )


def _create_metrics_df(
    spark: SparkSession, sections: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    rows = (
        {"section": section, "item": item, "figure": float(value)}
        for section, metrics in sections.items()
        for item, value in metrics.items()
    )
    return create_small_df(spark, rows, "section string, item string, figure double")
