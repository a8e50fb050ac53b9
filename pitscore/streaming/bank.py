"""Streaming jobs over the bank feed: transactions and balance snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when
from pyspark.sql.types import StructType

from pitscore.functions.money import finite_or_null, inflow, money_sum, outflow
from pitscore.functions.times import format_year_month
from pitscore.lending.cohort import (
    CUTOFF_COL,
    USER_COL,
    get_first_labelled_advances,
    load_cohort,
)
from pitscore.lending.histories import (
    APPLICATIONS,
    BALANCES,
    TRANSACTIONS,
    select_cash_flow_rows,
)
from pitscore.lending.stored import update_cash_flow
from pitscore.operators.rows import last_per_key, union_by_name
from pitscore.runtime import resolve_output_dir
from pitscore.sources.exports import Exports, ExportStreams, Source
from pitscore.sources.journal import Journal
from pitscore.sources.tables import ClusteredTable, KeyedTable, StoredTable
from pitscore.streaming.running import run_available_now, stream_to_table

QUARANTINE = "quarantine"


class IngestedTransactions:
    """The valid and quarantine tables that ``stream_shard_ingest`` writes to ``<output>/ingest``.

    They are separate partitions that share one commit log, so a single pass writes both exactly once.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.path = f"{output}/ingest"
        self._schemas = Journal(spark, f"{self.path}/_schema")

    def good(self) -> DataFrame:
        """Return the valid rows, including the ``month`` partition column."""
        return self._read("transactions").drop("reason")

    def quarantined(self) -> DataFrame:
        """Return the rows that are unusable for features, with the rejection ``reason``."""
        return self._read(QUARANTINE).drop("month")

    def take_in(self, stream: DataFrame) -> None:
        is_missing_date = col("txn_date").isNull()
        reason = when(col(USER_COL).isNull(), "no_user").when(
            is_missing_date, "no_date"
        )
        routed_df = stream.withColumns(
            {
                "reason": reason,
                "table": when(reason.isNull(), "transactions").otherwise(QUARANTINE),
                "month": format_year_month(when(reason.isNull(), col("txn_date"))),
            }
        )
        if self._schemas.latest() != routed_df.schema.jsonValue():
            self._schemas.add(routed_df.schema.jsonValue())
        writer = routed_df.writeStream.format("parquet").partitionBy("table", "month")
        run_available_now(writer.option("path", self.path), f"{self.path}/_progress")

    def _read(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._schemas.latest()))
        return reader.parquet(self.path).filter(col("table") == table).drop("table")


def stream_shard_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new transactions to a month-partitioned table or a quarantine table, and summarize both.

    Each row is written exactly once. Use ``IngestedTransactions`` to read the two tables.
    """
    ingested = IngestedTransactions(spark, resolve_output_dir(spark, output))
    ingested.take_in(
        ExportStreams(spark, source, files_per_batch).transactions.drop("shard")
    )
    valid_df = ingested.good().withColumnRenamed("month", "destination")
    return (
        union_by_name(
            [
                valid_df,
                ingested.quarantined().withColumn("destination", lit(QUARANTINE)),
            ]
        )
        .groupBy("destination")
        .agg(
            count("*").alias("row_count"),
            count_distinct(USER_COL).alias("users"),
            money_sum(finite_or_null(col("amount"))).alias("net_sum"),
        )
    )


def stream_daily_cash_flow(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert daily row counts, inflows and outflows into ``daily_cash_flow``, including late data."""
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output)}/daily_cash_flow", "txn_day"
    )
    cash_flow_df = select_cash_flow_rows(
        ExportStreams(spark, source, files_per_batch).transactions
    )
    amount = col("amount")
    daily_totals_df = (
        cash_flow_df.filter("txn_date IS NOT NULL")
        .groupBy(col("txn_date").cast("date").alias("txn_day"))
        .agg(
            count("*").alias("txn_rows"),
            count_if(amount.isNull()).alias("missing_amounts"),
            money_sum(inflow(amount)).alias("inflow_sum"),
            money_sum(outflow(amount)).alias("outflow_sum"),
        )
    )
    stream_to_table(daily_totals_df, table, table.upsert)
    return table.read()


def stream_transaction_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update ``cash_flow_features`` for a fixed cohort from the transaction stream.

    Cutoffs are persisted on the first run, as aggregates with different cutoffs cannot be merged.
    Each micro-batch reads only the cutoff and aggregate buckets that contain its users.
    """
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output)}/cash_flow_features", USER_COL
    )
    cutoffs_table = ClusteredTable(spark, f"{table.path}/cutoffs", USER_COL)
    if not cutoffs_table.exists():
        exports = Exports(spark, source)
        cutoffs_table.replace(
            get_first_labelled_advances(exports.advances, exports.labels).select(
                USER_COL, CUTOFF_COL
            )
        )
    stream_to_table(
        ExportStreams(spark, source, files_per_batch).transactions,
        table,
        lambda batch_df, input_batch: update_cash_flow(
            table, batch_df, cutoffs_table, input_batch
        ),
    )
    return table.read().select(USER_COL, *TRANSACTIONS.feature_names)


def stream_latest_balance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each user's latest snapshot into ``latest_balance``, regardless of arrival order."""
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output)}/latest_balance", USER_COL
    )
    snapshots_df = BALANCES.clean(
        ExportStreams(spark, source, files_per_batch).balances
    )
    valid_df = snapshots_df.dropna(subset=[USER_COL, BALANCES.time])
    stream_to_table(
        last_per_key(valid_df, USER_COL, [BALANCES.time, "snapshot_id"]),
        table,
        table.upsert,
    )
    return table.read()


def stream_history_timing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return row counts and the pre-cutoff time range in UTC for each cohort user and export.

    Use this to check that a feed's timestamp format and time zone were parsed correctly. Shards are
    streamed into ``transaction_times`` so that each file is parsed only once.
    """
    table = StoredTable(spark, f"{resolve_output_dir(spark, output)}/transaction_times")
    transactions_df = ExportStreams(spark, source, files_per_batch).transactions
    txn_times_df = transactions_df.selectExpr(
        USER_COL, "shard AS source_name", "txn_date AS at"
    )
    stream_to_table(txn_times_df, table, table.append)

    exports = Exports(spark, source)
    other_times_dfs = (
        history.rows(exports).select(
            USER_COL,
            lit(getattr(exports.layout, history.name)).alias("source_name"),
            col(history.time).alias("at"),
        )
        for history in (APPLICATIONS, BALANCES)
    )
    pre_cutoff_time = when(col("at") < col(CUTOFF_COL), col("at"))
    cohort_events_df = load_cohort(exports).attach(
        union_by_name([table.read(), *other_times_dfs])
    )
    return cohort_events_df.groupBy(USER_COL, "source_name", CUTOFF_COL).agg(
        count("*").alias("row_count"),
        count(pre_cutoff_time).alias("prior_rows"),
        F.min(pre_cutoff_time).alias("first_prior_at"),
        F.max(pre_cutoff_time).alias("last_prior_at"),
    )
