"""Cohort selection. Each user's first labelled advance determines their label and cutoff time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error

from pitscore.operators.rows import first_per_key
from pitscore.operators.skew import LookupTable
from pitscore.sources.exports import Exports

USER_COL = "user_id"
ADVANCE_COL = "advance_id"
CUTOFF_COL = "underwritten_at"
REPAID_COL = "repaid_full_30d"


def deduplicate_advances(
    advances: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Return one row per ``advance_id`` with the given columns, using map-side deduplication."""
    return advances.select(
        col("request_id").alias(ADVANCE_COL), *columns
    ).dropDuplicates([ADVANCE_COL])


def get_underwritten_advances(
    advances: DataFrame, extra_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the distinct advances with a non-null user ID and underwriting time."""
    return deduplicate_advances(
        advances.dropna(subset=[USER_COL, CUTOFF_COL]),
        [USER_COL, CUTOFF_COL, *extra_cols],
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by advance, hinting a sort-merge join to reuse the partitioning."""
    return labels.dropDuplicates([ADVANCE_COL]).hint("merge")


def get_earliest_per_user(labelled_df: DataFrame) -> DataFrame:
    """Return each user's earliest advance, breaking ties by the lowest advance ID."""
    return first_per_key(labelled_df, USER_COL, [CUTOFF_COL, ADVANCE_COL])


def get_first_labelled_advances(
    advances: DataFrame, labels: DataFrame, extra_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each user's first labelled advance, with ``extra_cols`` and the ``labels`` columns.

    Unlabelled advances are skipped, so this may not be the user's first advance overall.
    """
    labelled_df = get_underwritten_advances(advances, extra_cols).join(
        deduplicate_labels(labels), ADVANCE_COL
    )
    return get_earliest_per_user(labelled_df)


def load_cohort(
    exports: Exports, extra_cols: Sequence[Column | str] = ()
) -> LookupTable:
    """Compute the cohort once and return it as a lookup table for joins with event histories."""
    exports.checked("advances", "labels")
    return LookupTable(
        get_first_labelled_advances(exports.advances, exports.labels, extra_cols),
        USER_COL,
    )


def label() -> Column:
    """Return 1 if repaid, else 0. A null outcome fails the query to avoid training on a guess."""
    missing_label_error = raise_error(
        concat(lit("Missing label for advance "), col(ADVANCE_COL))
    )
    return coalesce(col(REPAID_COL).cast("int"), missing_label_error).alias("label")
