"""Tests that skew-aware operators preserve results and split skewed keys across partitions."""

import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from pitscore.operators import skew
from pitscore.operators.point_in_time import aggregate_before_cutoffs
from pitscore.operators.running import with_rank, with_running_totals
from pitscore.operators.skew import (
    BROADCAST_SETTING,
    SKEWED_KEY_SETTING,
    LookupTable,
    find_skewed_keys,
)
from pitscore.plans.features import application_features
from tests import made_up
from tests.support import assert_same_rows, session_settings

NUM_ROWS = 30_000


@pytest.fixture
def wide_cluster(spark, cluster_like):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "32", SKEWED_KEY_SETTING: "500"}
    ):
        yield


@pytest.fixture
def samples(monkeypatch) -> list[str]:
    """Record the key column of each sample taken for skew detection."""
    sampled_keys = []
    original_sample = skew.thin_sample

    def spy_sample(facts_df, key):
        sampled_keys.append(key)
        return original_sample(facts_df, key)

    monkeypatch.setattr(skew, "thin_sample", spy_sample)
    return sampled_keys


def largest_task_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def skewed_facts(spark):
    """Build a fact table where a third of the rows are identical and a third have a null key."""
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key",
        "if(id % 3 = 0, 0, id) AS fact",
    )


def test_detects_skewed_keys(spark, wide_cluster):
    assert [
        row.key for row in find_skewed_keys(skewed_facts(spark), "key").collect()
    ] == [7]
    assert find_skewed_keys(skewed_facts(spark).filter("key != 7"), "key") is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_splits_skewed_key(spark, wide_cluster, how):
    facts_df = skewed_facts(spark)
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    lookup = LookupTable(lookup_df, "key")
    assert (lookup.count, lookup.fits_broadcast) == (900, False)
    joined_df = lookup.attach(facts_df, how)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize("kind", ["long", "string"])
def test_cached_skewed_keys_are_still_split(spark, wide_cluster, samples, kind):
    facts_df = skewed_facts(spark).withColumn("key", col("key").cast(kind))
    lookup_df = spark.range(900).select(col("id").cast(kind).alias("key"), "id")
    # Use a unique version: the checkpoint directory may hold keys cached by earlier test runs.
    version = uuid.uuid4().hex
    LookupTable(lookup_df, "key").attach(facts_df, version=version)
    joined_df = LookupTable(lookup_df, "key").attach(facts_df, version=version)
    assert samples == ["key"]
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key"))
    assert largest_task_share(joined_df) < 0.2


def test_history_is_resampled_only_when_new_files_arrive(
    spark, cluster_like, samples, tmp_path
):
    source = made_up.write_exports(tmp_path, **made_up.generate_adversarial_rows())
    assert_same_rows(
        application_features(spark, source), application_features(spark, source)
    )
    assert len(samples) == 1
    made_up.write_exports(tmp_path, part=1, **made_up.generate_learnable_rows())
    application_features(spark, source)
    assert len(samples) == 2


def test_lookup_is_broadcast_only_within_threshold(spark):
    def make_lookup(text_length):
        return LookupTable(
            spark.range(100).withColumn("text", lit("x" * text_length)), "id"
        )

    with session_settings(spark, {BROADCAST_SETTING: "10000"}):
        assert make_lookup(10).fits_broadcast
        assert not make_lookup(1000).fits_broadcast


def test_running_totals_match_window_functions(spark, wide_cluster):
    df = spark.range(NUM_ROWS).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'big' WHEN id % 7 > 0 THEN string(id % 50) END AS grp",
        "id",
        "if(id % 5 = 0, NULL, hash(id) % 100L) AS n",
        "hash(id, 1) AS peak",
    )
    actual_df = with_running_totals(
        df, ["grp"], [desc("id")], {"n": F.sum, "peak": F.max}
    )
    group_window = Window.partitionBy("grp")
    running_window = group_window.orderBy(desc("id"))
    expected_df = df.withColumns(
        {
            "n_so_far": F.sum("n").over(running_window),
            "peak_so_far": F.max("peak").over(running_window),
            "n_overall": F.sum("n").over(group_window),
            "peak_overall": F.max("peak").over(group_window),
        }
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
    assert largest_task_share(actual_df) < 0.2


def test_ranking_stays_distributed_when_all_scores_tie(spark, wide_cluster):
    df = spark.range(NUM_ROWS).selectExpr("'only' AS grp", "0.5D AS score", "id")
    ranked_df = with_rank(df, ["grp"], [desc("score"), "id"])
    assert (
        ranked_df.filter(f"rank = id + 1 AND rows_overall = {NUM_ROWS}").count()
        == NUM_ROWS
    )
    assert largest_task_share(ranked_df.filter("rank > 0")) < 0.2


def test_selects_requested_ranks_from_first_middle_and_last_partitions(
    spark, wide_cluster
):
    df = spark.range(NUM_ROWS).selectExpr("id % 2 AS grp", "id")
    ranked_df = with_rank(
        df, ["grp"], ["id"], only=["1", "rows_overall div 2", "rows_overall"]
    )
    assert sorted((row.rank, row.id) for row in ranked_df.collect()) == [
        (rank, 2 * (rank - 1) + grp)
        for rank in (1, NUM_ROWS // 4, NUM_ROWS // 2)
        for grp in (0, 1)
    ]


def test_point_in_time_aggregation_handles_skew_on_both_sides(spark, wide_cluster):
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 11 > 0 THEN id % 40 END AS key"
    time_expr = (
        "CASE WHEN id % 3 = 0 THEN 500 WHEN id % 13 > 0 THEN pmod(hash(id), 1000) END"
    )
    probes_df = spark.range(1500).selectExpr("id", key_expr, f"{time_expr} AS cutoff")
    events_df = spark.range(3000).selectExpr(
        key_expr, f"{time_expr} AS time", "id AS n"
    )
    actual_df = aggregate_before_cutoffs(
        probes_df,
        events_df,
        {"n": F.sum},
        key="key",
        probe_id="id",
        cutoff="cutoff",
        time="time",
    )
    prior_df = probes_df.join(events_df, "key").filter("time < cutoff")
    expected_df = probes_df.join(
        prior_df.groupBy("id").agg(F.sum("n").alias("n")), "id", "left"
    )
    assert_same_rows(actual_df, expected_df)
    assert largest_task_share(actual_df.filter("n IS NOT NULL")) < 0.25
