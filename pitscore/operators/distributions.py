"""Distribution, correlation and drift statistics for the numeric columns of a labelled table.

Columns are first unpivoted to ``feature`` and ``value`` rows, so that a single query plan handles
any number of features.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    inline,
    isnan,
    least,
    lit,
    ln,
    percentile_approx,
    sign,
    stddev_samp,
    when,
    zip_with,
)

from pitscore.operators.metrics import (
    STEP_AGGREGATES,
    average_precision_agg,
    mean_over_positives,
    count_by_score,
)
from pitscore.operators.running import with_running_totals
from pitscore.operators.skew import LookupTable

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
DRIFT_BINS = 10
# Additive smoothing for drift bin counts, so that an empty bin has a finite logarithm.
DRIFT_SMOOTHING = 0.5


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the features to long format: ``keep_cols``, ``feature`` and ``value``."""
    numeric_df = df.selectExpr(
        *keep_cols, *(f"double({name}) AS {name}" for name in features)
    )
    return numeric_df.unpivot(list(keep_cols), list(features), "feature", "value")


def approx_percentiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` of each feature's percentiles (``pct``) in one pass, without sorting."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("value", quantiles, PERCENTILE_ACCURACY).alias(
        "estimate"
    )
    estimates_df = unpivot_features(df, features).groupBy("feature").agg(estimates)
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "estimate")
    return estimates_df.select("feature", inline(pairs))


def profile_features(unimputed_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count nulls and true zeros, and summarise the zero-imputed values, per feature and label."""
    values_df = unpivot_features(unimputed_df, features, ["label"])
    imputed = coalesce("value", lit(0.0))
    return values_df.groupBy("feature", "label").agg(
        count("*").alias("users"),
        expr("count_if(value IS NULL) AS zero_filled"),
        expr("count_if(value = 0) AS true_zeros"),
        F.min(imputed).alias("lowest"),
        F.max(imputed).alias("highest"),
        avg(imputed).alias("mean"),
        stddev_samp(imputed).alias("spread"),
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair; null if either column is constant."""
    numeric_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    pairs = list(combinations(columns, 2))
    moments_df = numeric_df.selectExpr(
        f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)}) AS covariances",
        "map({}) AS spreads".format(
            ", ".join(
                f"'{c}', if(min({c}) < max({c}), stddev_pop({c}), NULL)"
                for c in columns
            )
        ),
    )
    names_a, names_b = (lit(list(names)) for names in zip(*pairs))
    zipped = arrays_zip(
        names_a.alias("column_a"), names_b.alias("column_b"), "covariances"
    )
    correlation = expr("try_divide(covariances, spreads[column_a] * spreads[column_b])")
    clipped = when(
        ~isnan(correlation), sign(correlation) * least(F.abs(correlation), lit(1.0))
    )
    pairs_df = moments_df.select("spreads", inline(zipped))
    return pairs_df.select("column_a", "column_b", clipped.alias("correlation"))


def _cumulative_value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's distinct values as ``score``, with ascending cumulative counts."""
    values_df = unpivot_features(df, features, ["label"]).withColumnRenamed(
        "value", "score"
    )
    return with_running_totals(
        count_by_score(values_df, ["feature"]), ["feature"], ["score"], STEP_AGGREGATES
    )


def exact_percentiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return each feature's ``value`` at ascending rank ``ceil(percentile * row_count / 100)``."""
    counts_df = _cumulative_value_counts(df, features).withColumn(
        "percentile", explode(lit(list(percentiles)))
    )
    target_rank = "(percentile * cases_overall + 99) div 100"
    matched_df = counts_df.filter(
        f"{target_rank} BETWEEN cases_so_far - cases + 1 AND cases_so_far"
    )
    return matched_df.selectExpr("feature", "percentile", "score AS value")


def compute_decile_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the size, range and positive rate of exact deciles. Ties stay in the same decile."""
    decile = expr("int(1 + 10 * (cases_so_far - cases) div cases_overall) AS decile")
    return (
        _cumulative_value_counts(df, features)
        .groupBy("feature", decile)
        .agg(
            F.sum("cases").alias("users"),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
            expr("sum(positives) / sum(cases) AS positive_share"),
        )
    )


def univariate_average_precision(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute average precision per feature, ranking ``high`` or ``low`` first, with one sort."""
    descending_precision = expr(
        "(positives_overall - positives_so_far + positives)"
        " / (cases_overall - cases_so_far + cases)"
    )
    metrics_df = (
        _cumulative_value_counts(df, features)
        .groupBy("feature")
        .agg(
            mean_over_positives(descending_precision).alias("high"),
            average_precision_agg().alias("low"),
            expr("sum(positives) / sum(cases) AS positive_share"),
        )
    )
    return metrics_df.unpivot(
        ["feature", "positive_share"], ["high", "low"], "direction", "average_precision"
    )


def compute_psi(df: DataFrame, group_col: str, period_col: str) -> DataFrame:
    """Compute the population stability index of ``value`` and the row count per group and period.

    A group's baseline is its rows with a null ``period_col``, whose exact deciles define the bin
    edges. Groups without a baseline are dropped. ``df`` is scanned twice.
    """
    baseline_df = (
        df.filter(col(period_col).isNull()).groupBy(group_col, "value").count()
    )
    cumulative_df = with_running_totals(
        baseline_df, [group_col], ["value"], {"count": F.sum}
    )
    edge_names = [f"edge_{j}" for j in range(1, DRIFT_BINS)]
    edge_exprs = (
        f"min(value) FILTER (WHERE {DRIFT_BINS} * count_so_far >= {j} * count_overall) AS {name}"
        for j, name in enumerate(edge_names, 1)
    )
    bin_edges = LookupTable(
        cumulative_df.groupBy(group_col).agg(*map(expr, edge_exprs)), group_col
    )

    bin_index = expr(" + ".join(f"int({edge} < value)" for edge in edge_names))
    binned_df = bin_edges.attach(df).withColumn("bin", bin_index)
    proportion_exprs = ", ".join(
        f"(count_if(bin = {b}) + {DRIFT_SMOOTHING}D) / (count(*) + {DRIFT_BINS * DRIFT_SMOOTHING}D)"
        for b in range(DRIFT_BINS)
    )
    histograms_df = binned_df.groupBy(group_col, period_col).agg(
        count("*").alias("rows"), expr(f"array({proportion_exprs})").alias("shares")
    )
    baseline_first_window = Window.partitionBy(group_col).orderBy(
        asc_nulls_first(period_col)
    )
    comparison_df = histograms_df.withColumn(
        "expected", first("shares").over(baseline_first_window)
    )
    terms = zip_with("shares", "expected", lambda q, p: (q - p) * ln(q / p))
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return comparison_df.filter(col(period_col).isNotNull()).select(
        group_col, period_col, "rows", psi.alias("stability_index")
    )
