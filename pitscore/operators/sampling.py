"""Deterministic, exact-size splits, folds and permutations based on the keys and a seed.

Rows are ordered by a seeded hash of their key. The hash is uniform regardless of the key
distribution, so its range can be split into even slices without scanning the data. Only the
per-slice counts are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from pitscore.operators.running import cumulative_window
from pitscore.runtime import get_shuffle_partitions, create_small_df

SEED = 42
HOLDOUT_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5


def allocate_holdout_quotas(
    class_sizes: Sequence[int], holdout_fraction: Fraction = HOLDOUT_FRACTION
) -> list[int]:
    """Allocate ``ceil(holdout_fraction * n)`` rows across classes by the largest remainder method.

    Ties go to the lower class label.
    """
    total = sum(class_sizes)
    holdout_size = math.ceil(total * holdout_fraction)
    exact_quotas = [Fraction(holdout_size * size, total or 1) for size in class_sizes]
    quotas = [math.floor(quota) for quota in exact_quotas]
    labels_by_remainder = sorted(
        range(len(exact_quotas)), key=lambda label: quotas[label] - exact_quotas[label]
    )
    for label in labels_by_remainder[: holdout_size - sum(quotas)]:
        quotas[label] += 1
    return quotas


def assign_folds(
    rows: DataFrame,
    key: str,
    holdout_fraction: Fraction = HOLDOUT_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold``: null for a holdout stratified by the 0/1 ``label``, else 0 to ``num_folds - 1``.

    The first rows of each label in hash order fill its holdout quota. The rest are assigned to
    folds round-robin, regardless of label. ``rows`` is read twice and must be unique by ``key``.
    """
    flags = {f"_seen_{label}": col("label") == label for label in (0, 1)}
    with_counts, class_sizes = _with_shuffled_running_counts(
        rows, key, f"folds-{seed}", flags
    )
    quotas = allocate_holdout_quotas(list(class_sizes.values()), holdout_fraction)
    train_negatives, train_positives = (
        f"greatest({name} - {quota}, 0)" for name, quota in zip(flags, quotas)
    )
    is_train = f"if(label = 1, {train_positives}, {train_negatives}) > 0"
    fold = expr(
        f"if({is_train}, int(({train_negatives} + {train_positives} - 1) % {num_folds}), NULL)"
    )
    return with_counts.withColumn("fold", fold).drop(*flags)


def with_permuted_columns(
    rows: DataFrame, key: str, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a ``donor`` struct of ``columns`` permuted across rows, using each source row once."""

    def with_shuffled_index(df: DataFrame, salt_prefix: str) -> DataFrame:
        return _with_shuffled_running_counts(
            df, key, f"{salt_prefix}-{seed}", {"_place": lit(True)}
        )[0]

    donors = with_shuffled_index(
        rows.select(key, struct(*columns).alias("donor")), "donors"
    ).drop(key)
    return with_shuffled_index(rows, "receivers").join(donors, "_place").drop("_place")


def _with_shuffled_running_counts(
    rows: DataFrame, key: str, salt: str, flags: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add a running count of each flag in salted hash order, and also return the total counts."""
    spark = rows.sparkSession
    slice_bits = (4 * get_shuffle_partitions(spark)).bit_length()
    hashed = rows.withColumn("_hash", xxhash64(lit(salt), key)).withColumn(
        "_slice", shiftright("_hash", 64 - slice_bits)
    )
    slice_counts = hashed.groupBy("_slice").agg(
        *(count_if(f).alias(n) for n, f in flags.items())
    )

    totals = dict.fromkeys(flags, 0)
    offsets = []
    for row in sorted(slice_counts.collect()):
        offsets.append({"_slice": row["_slice"], **totals})
        totals = {name: total + row[name] for name, total in totals.items()}
    schema = ", ".join(f"{name} bigint" for name in ("_slice", *flags))

    slice_window = cumulative_window(["_slice"], ["_hash", key])
    running_counts = {
        name: col(name) + count_if(flag).over(slice_window)
        for name, flag in flags.items()
    }
    with_offsets = hashed.join(
        broadcast(create_small_df(spark, offsets, schema)), "_slice"
    )
    return with_offsets.withColumns(running_counts).drop("_hash", "_slice"), totals
