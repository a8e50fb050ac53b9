"""Point-in-time joins and aggregations that use only events strictly before a cutoff.

There is one operator for each cutoff pattern: one per key, any number per key, or the same dates
for every key. None of them builds a cross product of a key's events and cutoffs, or sorts a skewed
key in a single task. Events with a null key or timestamp are ignored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    cume_dist,
    expr,
    lead,
    lit,
    rand,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pitscore.operators.rows import (
    Aggregates,
    combine_partials,
    fail_where,
    merge_aggregates,
    named,
    union_by_name,
)
from pitscore.operators.running import cumulative_window, aggregate_over_window
from pitscore.operators.skew import LookupTable, find_skewed_keys_in_sample, thin_sample
from pitscore.runtime import materialize, materialize_with_metrics

_SAMPLES_PER_SLICE = 50


def join_prior_events(
    events: DataFrame,
    cutoffs: LookupTable,
    time: str,
    cutoff: str,
    version: str | None = None,
) -> DataFrame:
    """Join events to their key's single cutoff row and keep those strictly before the cutoff."""
    valid_events = events.filter(col(time).isNotNull())
    return cutoffs.attach(valid_events, version=version).filter(col(time) < col(cutoff))


def assert_before_cutoff(
    df: DataFrame, time: Column, cutoff: Column, history_name: str
) -> DataFrame:
    """Fail the query, reporting ``history_name``, if any row's time is at or after its cutoff."""
    error_message = f"Leakage in {history_name}: a row is dated at or after its cutoff"
    return fail_where(df, time >= cutoff, error_message)


def aggregate_before_cutoffs(
    probes: DataFrame,
    events: DataFrame,
    aggregates: Aggregates,
    *,
    key: str,
    probe_id: str,
    cutoff: str,
    time: str,
) -> DataFrame:
    """Add to each probe the aggregates of its key's events before its cutoff, or null if none exist.

    A probe is a row that requests the aggregates for one key at one cutoff. Probes and events are
    unioned into one timeline per key, and each probe takes the running aggregates at its position.
    A skewed key's timeline is range-partitioned into slices, with bounds from a small sample of
    keys and times. Apart from that sampling, the events are read and shuffled once. Aggregating
    the maximum of a struct whose first field is the time makes this an as-of join.
    """
    probe_lookup = LookupTable(probes, key)
    valid_events = probe_lookup.narrow(events.dropna(subset=[key, time]))
    event_rows = valid_events.select(
        key, col(time).alias(cutoff), lit(True).alias("_event"), *aggregates
    )
    timeline = union_by_name(
        [probe_lookup.rows.withColumn("_event", lit(False)), event_rows]
    )

    def aggregate_at_probes(df: DataFrame, *slice_cols: str) -> DataFrame:
        # Probes sort before events with the same timestamp. Each null-key probe gets its own
        # window partition.
        null_key_salt = when(col(key).isNull(), col(probe_id))
        order_by = [*(["_closing"] if slice_cols else []), cutoff, "_event"]
        running_cols = aggregate_over_window(
            cumulative_window([key, null_key_salt, *slice_cols], order_by), aggregates
        )
        return df.withColumns(running_cols).filter("NOT _event")

    sample = materialize(thin_sample(timeline, key, cutoff, "_event"))
    skewed_keys = find_skewed_keys_in_sample(sample, key)
    if skewed_keys is None:
        return aggregate_at_probes(timeline).select(*probes.columns, *aggregates)

    # The bounds and per-slice totals have a few rows per shuffle partition, so can be broadcast.
    bounds, metrics = materialize_with_metrics(
        _compute_slice_bounds(sample.join(broadcast(skewed_keys), key), key, cutoff),
        most=F.max(size("_bounds")),
    )
    # The hash distributes rows with the same timestamp, and is deterministic across task retries.
    row_hash = xxhash64(spark_partition_id(), *timeline.columns)
    sliced = timeline.join(broadcast(bounds), key, "left").withColumn("_slice", lit(0))
    sliced = sliced.withColumn(
        "_place", struct(cutoff, "_event", row_hash.alias("_spread"))
    )
    for step in (2**power for power in reversed(range(metrics["most"].bit_length()))):
        exceeds_bound = f"_place > get(_bounds, _slice + {step - 1})"
        sliced = sliced.withColumn(
            "_slice", expr(f"_slice + if({exceeds_bound}, {step}, 0)")
        )

    # A sentinel probe at the end of each slice captures its totals, which offset later slices.
    sentinels = bounds.selectExpr(
        key,
        "explode(sequence(0, size(_bounds))) AS _slice",
        "true AS _closing",
        "false AS _event",
    )
    partials = materialize(
        aggregate_at_probes(
            union_by_name([sliced.drop("_bounds", "_place"), sentinels]), "_slice"
        )
    )
    preceding_slices = cumulative_window([key], ["_slice"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partials.filter("_closing").select(
        key,
        "_slice",
        *named(aggregate_over_window(preceding_slices, aggregates, "_before")),
    )
    merged_cols = {
        n: combine_partials(agg_fn, col(n), col(f"{n}_before"))
        for n, agg_fn in aggregates.items()
    }
    with_offsets = partials.filter("_closing IS NULL").join(
        broadcast(offsets), [key, "_slice"], "left"
    )
    return with_offsets.select(*probes.columns, *named(merged_cols))


def _compute_slice_bounds(sample: DataFrame, key: str, cutoff: str) -> DataFrame:
    """Compute the range bounds that split each key's sampled rows into ``_pieces`` equal slices."""
    sample_counts = sample.groupBy(key).agg(count("*").alias("_sampled"))
    subsample = sample.join(broadcast(sample_counts), key).filter(
        f"rand(1) * _sampled < {_SAMPLES_PER_SLICE} * _pieces"
    )
    tiebreaker = xxhash64(rand(2)).alias("_spread")
    with_sort_key = subsample.withColumn("_place", struct(cutoff, "_event", tiebreaker))
    slice_id = ceil(
        cume_dist().over(Window.partitionBy(key).orderBy("_place")) * col("_pieces")
    )
    upper_bounds = merge_aggregates(
        with_sort_key.withColumn("_piece", slice_id), [key, "_piece"], {"_place": F.max}
    )
    return upper_bounds.groupBy(key).agg(
        sort_array(collect_list("_place")).alias("_bounds")
    )


def aggregate_before_dates(
    histories: Sequence[tuple[DataFrame, Aggregates]],
    dates: Sequence[date],
    *,
    key: str,
    time: str,
    cutoff: str,
) -> DataFrame:
    """Aggregate each key's events before the start of each date.

    A key's output begins at the first date after its first event. Each event is read once and
    pre-aggregated into the period between two consecutive dates, so the cumulative window sees at
    most one row per key, date and history.
    """
    date_literals = [f"DATE '{day}'" for day in sorted(set(dates))]
    period_index = expr(
        " + ".join(f"int(date({time}) >= {day})" for day in date_literals)
    )
    in_range = (
        f"{key} IS NOT NULL AND {time} < CAST({date_literals[-1]} AS TIMESTAMP_NTZ)"
    )
    period_totals = union_by_name(
        merge_aggregates(
            events.filter(in_range).withColumn("_period", period_index),
            [key, "_period"],
            aggregates,
        )
        for events, aggregates in histories
    )
    period_window = Window.partitionBy(key).orderBy("_period")
    window_cols = {"_until": lead("_period", 1, len(date_literals)).over(period_window)}
    for _, aggregates in histories:
        window_cols |= aggregate_over_window(
            cumulative_window([key], ["_period"]), aggregates
        )
    cutoff_dates = expr(
        f"explode(slice(array({', '.join(date_literals)}), _period + 1, _until - _period))"
    )
    return (
        period_totals.withColumns(window_cols)
        .withColumn(cutoff, cutoff_dates)
        .drop("_period", "_until")
    )
