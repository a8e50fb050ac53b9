"""Tests that holdouts, folds and permutations are exactly sized, randomized and reproducible."""

import numpy as np
import pytest

from pitscore.operators.sampling import (
    assign_folds,
    allocate_holdout_quotas,
    with_permuted_columns,
)
from pitscore.plans.advances_sql import FIRST_ADVANCE_COHORT_SQL
from pitscore.plans.training import stratified_holdout, training_folds
from tests.support import run_sql, session_settings


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ([0, 0], [0, 0]),
        ([0, 1], [0, 1]),
        ([1, 1], [1, 0]),
        ([25, 75], [5, 15]),
        ([3, 8], [1, 2]),
        ([2, 9], [1, 2]),
        ([1, 10], [0, 3]),
        ([10**12 + 1, 3 * 10**12], [2 * 10**11, 6 * 10**11 + 1]),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(sizes, quotas):
    assert allocate_holdout_quotas(sizes) == quotas


def users(spark, count):
    return spark.range(count).selectExpr("id", "int(id % 4 > 0) AS label")


@pytest.mark.parametrize("count", [0, 1, 7, 10_003])
def test_holdout_and_fold_sizes_are_exact(spark, count):
    rows = assign_folds(users(spark, count), "id").toPandas()
    assert sorted(rows.id) == list(range(count))
    class_sizes = [int((rows.label == label).sum()) for label in (0, 1)]
    holdout_sizes = [
        int((rows.fold.isna() & (rows.label == label)).sum()) for label in (0, 1)
    ]
    assert holdout_sizes == allocate_holdout_quotas(class_sizes)
    fold_size, extra = divmod(count - sum(holdout_sizes), 5)
    assert [(rows.fold == k).sum() for k in range(5)] == [
        fold_size + (k < extra) for k in range(5)
    ]


def test_fold_assignment_depends_only_on_seed(spark):
    def collect_folds(df, **options):
        return assign_folds(df, "id", **options).orderBy("id").toPandas().fillna(-1)

    baseline = collect_folds(users(spark, 5000))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_folds(users(spark, 5000).repartition(11)).equals(baseline)
    assert (
        collect_folds(users(spark, 5000), seed=1).fold != baseline.fold
    ).mean() > 0.7
    assert abs(np.corrcoef(baseline.id, baseline.fold < 0)[0, 1]) < 0.05
    repaid_per_fold = baseline[baseline.fold >= 0].groupby("fold").label.sum()
    assert repaid_per_fold.max() - repaid_per_fold.min() > 1


def test_split_and_folds_cover_cohort_and_are_consistent(
    spark, cluster_like, hostile_exports
):
    cohort = run_sql(hostile_exports, FIRST_ADVANCE_COHORT_SQL).to_pylist()
    split = sorted(stratified_holdout(spark, hostile_exports).collect())
    folds = sorted(training_folds(spark, hostile_exports).collect())
    labels = sorted((row["user_id"], row["repaid_full_30d"]) for row in cohort)
    assert [row[:2] for row in split] == labels
    assert [row.split == "holdout" for row in split] == [
        row.fold is None for row in folds
    ]


def test_permutation_uses_each_row_exactly_once(spark):
    rows = with_permuted_columns(users(spark, 2000), "id", ["id"]).selectExpr(
        "id", "donor.id AS donor"
    )
    rows = rows.toPandas()
    assert sorted(rows.id) == sorted(rows.donor) == list(range(2000))
    assert abs(np.corrcoef(rows.id, rows.donor)[0, 1]) < 0.1
