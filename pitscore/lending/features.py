"""Compute the 16 model features as of cohort cutoffs, each advance, or calendar dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import NumericType

from pitscore.errors import SourceError
from pitscore.functions.money import finite_or_null, smoothed_ratio
from pitscore.lending.cohort import (
    ADVANCE_COL,
    CUTOFF_COL,
    USER_COL,
    label,
    load_cohort,
)
from pitscore.lending.histories import (
    BALANCES,
    EVENT_TIME_COL,
    HISTORIES,
    TRANSACTIONS,
    EventHistory,
)
from pitscore.operators.point_in_time import (
    aggregate_before_dates,
    aggregate_before_cutoffs,
)
from pitscore.operators.rows import fail_where, union_by_name
from pitscore.operators.skew import LookupTable
from pitscore.sources.exports import Exports
from pitscore.sources.tables import KeyedTable

# Maps each ratio feature to (source history, numerator, denominator).
RATIO_FEATURES = {
    "balance_ratio": (BALANCES, "last_available_balance", "last_current_balance"),
    "pre_txn_inflow_ratio_sum": (
        TRANSACTIONS,
        "pre_txn_inflow_sum",
        "pre_txn_inflow_sum + pre_txn_outflow_sum",
    ),
    "pre_txn_avg_txns_per_day": (
        TRANSACTIONS,
        "pre_txn_count",
        "pre_txn_user_history_days",
    ),
    "pre_txn_avg_net_flow_per_day": (
        TRANSACTIONS,
        "pre_txn_net_sum",
        "pre_txn_user_history_days",
    ),
}
FEATURES = (
    *(name for history in HISTORIES for name in history.feature_names),
    *RATIO_FEATURES,
)
ALL_AGGREGATES = {
    name: agg_fn for history in HISTORIES for name, agg_fn in history.totals.items()
}
MATRIX_COLUMNS = (USER_COL, ADVANCE_COL, "label", *FEATURES)


def get_model_features(exports: Exports) -> tuple[str, ...]:
    """Return the 16 base feature names followed by the layout's extra features."""
    return (*FEATURES, *exports.layout.extra_features)


def get_features_excluding(
    history: EventHistory, features: Sequence[str] = FEATURES
) -> tuple[str, ...]:
    """Return the feature names not derived from ``history``, directly or through a ratio."""
    ratio_names = [
        name for name, (source, _, _) in RATIO_FEATURES.items() if source is history
    ]
    return tuple(
        name for name in features if name not in (*history.feature_names, *ratio_names)
    )


def with_raw_features(agg_df: DataFrame, cutoff_col: str = CUTOFF_COL) -> DataFrame:
    """Add all feature columns to the history aggregates, leaving missing values as null."""
    for history in HISTORIES:
        agg_df = history.with_features(agg_df, cutoff_col)
    return agg_df.withColumns(
        {
            name: smoothed_ratio(col(numerator), expr(denominator))
            for name, (_, numerator, denominator) in RATIO_FEATURES.items()
        }
    )


def with_features(agg_df: DataFrame, cutoff_col: str = CUTOFF_COL) -> DataFrame:
    """Add model-ready features. Nulls are filled last so no ratio divides by an imputed zero."""
    return with_raw_features(agg_df, cutoff_col).fillna(0, subset=FEATURES)


def aggregate_cohort_histories(
    exports: Exports, cohort: LookupTable, histories: Sequence[EventHistory]
) -> DataFrame:
    """Left join the cohort to each history's pre-cutoff aggregates.

    Each history is aggregated to one row per user before being joined to the others. If the cohort
    is too large to broadcast, skewed user keys are detected only when a history's files change.
    """
    joined_df = cohort.rows
    for history in histories:
        version = None if cohort.fits_broadcast else exports.version(history.name)
        agg_df = history.prior_totals(history.rows(exports), cohort, version).drop(
            CUTOFF_COL
        )
        joined_df = joined_df.join(agg_df.hint("merge"), USER_COL, "left")
    return joined_df


def load_model_cohort(exports: Exports) -> LookupTable:
    """Load the cohort with the layout's extra feature columns."""
    return load_cohort(
        exports, extra_feature_columns(exports.advances, exports.layout.extra_features)
    )


def extra_feature_columns(
    advances: DataFrame, col_names: Sequence[str]
) -> list[Column]:
    """Return the given numeric advance columns as features, with 0 for null, NaN and infinity."""
    numeric_cols = {
        c.name for c in advances.schema if isinstance(c.dataType, NumericType)
    }
    if missing_cols := [name for name in col_names if name not in numeric_cols]:
        raise SourceError(
            f"The advances lack the numeric columns {', '.join(missing_cols)}"
        )
    return [
        coalesce(finite_or_null(col(name)), lit(0)).alias(name) for name in col_names
    ]


def build_labelled_aggregates(
    exports: Exports, cohort: LookupTable | None = None
) -> DataFrame:
    """Return one row per cohort user with ``label`` and the aggregates of all three histories."""
    exports.checked()
    cohort = cohort or load_model_cohort(exports)
    if exports.layout.feature_table:
        agg_df = _load_stored_aggregates(cohort, exports)
    else:
        agg_df = aggregate_cohort_histories(exports, cohort, HISTORIES)
    return agg_df.withColumn("label", label())


def _load_stored_aggregates(cohort: LookupTable, exports: Exports) -> DataFrame:
    """Read aggregates from the feature table, failing on stale history inputs, users or cutoffs."""
    layout = exports.layout
    table = KeyedTable(exports.spark, layout.feature_table, USER_COL)
    changed_inputs = table.differing_inputs(exports.history_manifests())
    if stale_inputs := sorted(changed_inputs - {layout.advances, layout.labels}):
        raise SourceError(
            f"{table.path} is not up to date with {', '.join(stale_inputs)}: refresh it"
        )
    stored_df = table.read().select(
        USER_COL, col(CUTOFF_COL).alias("_built_for"), *ALL_AGGREGATES
    )
    is_stale = ~col(CUTOFF_COL).eqNullSafe(col("_built_for"))
    message = f"The cohort has changed since {table.path} was built: refresh it"
    return fail_where(
        cohort.rows.join(stored_df, USER_COL, "left"), is_stale, message
    ).drop("_built_for")


def build_cohort_features(
    exports: Exports, cohort: LookupTable | None = None
) -> DataFrame:
    """Return one row per cohort user with the cohort columns, ``label`` and the features."""
    return with_features(build_labelled_aggregates(exports, cohort)).drop(
        *ALL_AGGREGATES
    )


def load_history_events(exports: Exports) -> DataFrame:
    """Union all three histories into rows of user ID, event time and aggregation inputs."""
    return union_by_name(history.events(exports) for history in HISTORIES)


def build_advance_features(events: DataFrame, advances: DataFrame) -> DataFrame:
    """Compute point-in-time features for each distinct advance as of its underwriting time."""
    agg_df = aggregate_before_cutoffs(
        advances,
        events,
        ALL_AGGREGATES,
        key=USER_COL,
        probe_id=ADVANCE_COL,
        cutoff=CUTOFF_COL,
        time=EVENT_TIME_COL,
    )
    return with_features(agg_df).select(*advances.columns, *FEATURES)


def build_features_as_of_dates(exports: Exports, dates: Sequence[date]) -> DataFrame:
    """Compute features at the start of each date (``as_of``) for every user with prior events."""
    histories = [(history.events(exports), history.totals) for history in HISTORIES]
    agg_df = aggregate_before_dates(
        histories, dates, key=USER_COL, time=EVENT_TIME_COL, cutoff="as_of"
    )
    return with_features(agg_df, "as_of").select("as_of", USER_COL, *FEATURES)
