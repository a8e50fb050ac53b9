"""Jobs that load the raw exports and report on their data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from pitscore.lending.cohort import CUTOFF_COL, USER_COL
from pitscore.lending.histories import APPLICATIONS, BALANCES, TRANSACTIONS
from pitscore.operators.rows import union_by_name
from pitscore.runtime import create_small_df
from pitscore.sources.exports import Exports, Source


def load_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each export and report row and distinct user counts, skipping missing shards."""
    exports = Exports(spark, source).checked()
    layout = exports.layout
    user_tables = {
        layout.advances: exports.advances,
        layout.applications: exports.applications,
        layout.balances: exports.balances,
        **exports.shards,
    }
    # Each report row covers a group of tables; a single shuffle by user aggregates all groups.
    table_ids = {name: table_id for table_id, name in enumerate(user_tables)}
    table_groups = {name: [table_id] for name, table_id in table_ids.items()}
    table_groups["all_transactions"] = [table_ids[name] for name in exports.shards]

    tagged_df = union_by_name(
        df.select(USER_COL, lit(table_ids[name]).alias("table"))
        for name, df in user_tables.items()
    )
    per_user_df = tagged_df.groupBy(USER_COL).agg(
        *(
            count_if(col("table").isin(group_table_ids)).alias(f"rows_{i}")
            for i, group_table_ids in enumerate(table_groups.values())
        )
    )
    summary_structs = (
        struct(
            lit(name).alias("source_name"),
            expr(f"coalesce(sum(rows_{i}), 0) AS row_count"),
            expr(f"count_if(rows_{i} > 0 AND {USER_COL} IS NOT NULL) AS users"),
        )
        for i, name in enumerate(table_groups)
    )
    counts_df = per_user_df.agg(array(*summary_structs).alias("lines")).select(
        inline("lines")
    )
    label_count_df = exports.labels.agg(
        lit(layout.labels).alias("source_name"), count("*").alias("row_count")
    )
    skipped_df = create_small_df(
        spark,
        (
            {"source_name": name, "status": "skipped", "row_count": 0}
            for name in layout.shards
            if name not in exports.shards
        ),
        "source_name string, status string, row_count bigint, users bigint",
    )
    return union_by_name(
        [
            skipped_df,
            union_by_name([counts_df, label_count_df]).withColumn(
                "status", lit("loaded")
            ),
        ]
    )


def transaction_shard_union(spark: SparkSession, source: Source) -> DataFrame:
    """Union all transaction shards by column name, keeping every row unchanged."""
    return Exports(spark, source).transactions


def source_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicates, null users and timestamps, time range and max rows per user by table."""
    exports = Exports(spark, source)
    layout = exports.layout
    tables = [
        (layout.advances, exports.advances, CUTOFF_COL),
        (layout.applications, exports.applications, APPLICATIONS.time),
        (layout.balances, exports.balances, BALANCES.time),
        *((name, df, TRANSACTIONS.time) for name, df in exports.shards.items()),
    ]
    return union_by_name(_compute_quality_metrics(*table) for table in tables)


def _compute_quality_metrics(name: str, rows: DataFrame, time: str) -> DataFrame:
    distinct_df = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    per_user_df = distinct_df.groupBy(USER_COL).agg(
        F.sum("_copies").alias("all_rows"),
        count("*").alias("distinct_rows"),
        expr(f"sum(if({time} IS NULL, _copies, 0)) AS undated_rows"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
    )
    return per_user_df.agg(
        lit(name).alias("source_name"),
        expr("coalesce(sum(all_rows), 0) AS row_count"),
        expr("coalesce(sum(all_rows - distinct_rows), 0) AS repeated_rows"),
        expr(
            f"coalesce(sum(all_rows) FILTER (WHERE {USER_COL} IS NULL), 0) AS null_user_rows"
        ),
        expr("coalesce(sum(undated_rows), 0) AS null_time_rows"),
        expr(
            f"coalesce(max(if({USER_COL} IS NULL, 0, all_rows)), 0) AS largest_user_rows"
        ),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
