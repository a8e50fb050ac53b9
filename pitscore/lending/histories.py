"""The three event histories used to compute features.

Each history defines aggregates that can be merged in any order and the features derived from them
at a cutoff. Training, backfills, incremental refreshes and streaming all share these definitions,
which keeps their features consistent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from pitscore.functions.money import (
    round_to_cents,
    split_dollars_and_cents,
    finite_or_null,
    inflow,
    outflow,
)
from pitscore.functions.times import age_days
from pitscore.lending.cohort import CUTOFF_COL, USER_COL
from pitscore.operators.point_in_time import join_prior_events, assert_before_cutoff
from pitscore.operators.rows import Aggregates, merge_aggregates, named
from pitscore.operators.skew import LookupTable
from pitscore.sources.exports import Exports

EVENT_TIME_COL = "event_time"


def select_cash_flow_rows(
    transactions: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Select user, date, amount and ``extra_cols``, setting NaN and infinite amounts to null."""
    return transactions.select(
        USER_COL, "txn_date", finite_or_null(col("amount")).alias("amount"), *extra_cols
    )


class EventHistory(ABC):
    """Base class for a source of timestamped user events."""

    # Must match the table's attribute name on ``Exports``.
    name: str
    # Name of the event timestamp column.
    time: str
    totals: Aggregates
    # Aggregate column or nested field that holds the latest event timestamp.
    newest: str
    feature_names: tuple[str, ...]

    @abstractmethod
    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Select the user, timestamp and required columns, replacing NaN and infinity with null."""

    @abstractmethod
    def contribution(self) -> dict[str, Column]:
        """Return the per-row input expression for each aggregate."""

    @abstractmethod
    def feature_values(self, cutoff: Column) -> list[Column]:
        """Return feature expressions in ``feature_names`` order, null if aggregates are missing."""

    def rows(self, exports: Exports) -> DataFrame:
        """Load and clean all exported rows for this history."""
        return self.clean(getattr(exports, self.name))

    def events(self, exports: Exports) -> DataFrame:
        """Return the user ID, ``event_time`` and aggregation inputs for every row."""
        event_time = col(self.time).alias(EVENT_TIME_COL)
        return self.rows(exports).select(
            USER_COL, event_time, *named(self.contribution())
        )

    def prior(
        self, df: DataFrame, cohort: LookupTable, version: str | None = None
    ) -> DataFrame:
        """Return cohort users' rows timestamped strictly before their cutoff."""
        return join_prior_events(df, cohort, self.time, CUTOFF_COL, version)

    def prior_totals(
        self, df: DataFrame, cohort: LookupTable, version: str | None = None
    ) -> DataFrame:
        """Return the cutoff and aggregates for each cohort user with pre-cutoff rows."""
        partials_df = self.prior(df, cohort, version).select(
            USER_COL, CUTOFF_COL, *named(self.contribution())
        )
        return merge_aggregates(
            partials_df, [USER_COL], {CUTOFF_COL: F.max, **self.totals}
        )

    def with_features(
        self, agg_df: DataFrame, cutoff_col: str = CUTOFF_COL
    ) -> DataFrame:
        """Add feature columns, failing if the aggregates include a row at or after the cutoff."""
        cutoff_ts = col(cutoff_col).cast("timestamp_ntz")
        validated_df = assert_before_cutoff(
            agg_df, col(self.newest), cutoff_ts, self.name
        )
        return validated_df.withColumns(
            dict(zip(self.feature_names, self.feature_values(cutoff_ts)))
        )


class ApplicationHistory(EventHistory):
    """Advance applications, approved or not: their count and the days since the first and last."""

    name = "applications"
    time = "created_at"
    totals = {"app_rows": F.sum, "first_app_at": F.min, "last_app_at": F.max}
    newest = "last_app_at"
    feature_names = (
        "pre_app_count",
        "days_since_first_pre_app",
        "days_since_last_pre_app",
    )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(USER_COL, self.time)

    def contribution(self) -> dict[str, Column]:
        event_time = col(self.time)
        return {
            "app_rows": lit(1).cast("bigint"),
            "first_app_at": event_time,
            "last_app_at": event_time,
        }

    def feature_values(self, cutoff: Column) -> list[Column]:
        return [
            col("app_rows"),
            age_days(col("first_app_at"), cutoff),
            age_days(col("last_app_at"), cutoff),
        ]


class BalanceHistory(EventHistory):
    """Balance snapshots. All values come from the latest snapshot, even if some are null."""

    name = "balances"
    time = "updated_at"
    totals = {"snapshot": F.max}
    newest = "snapshot.updated_at"
    feature_names = (
        "last_available_balance",
        "last_current_balance",
        "days_since_last_balance",
    )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        balance_cols = (
            finite_or_null(col(c)).alias(c)
            for c in ("available_balance", "current_balance")
        )
        return raw_df.select(USER_COL, "snapshot_id", self.time, *balance_cols)

    def contribution(self) -> dict[str, Column]:
        fields = (self.time, "snapshot_id", "available_balance", "current_balance")
        return {"snapshot": struct(*fields)}

    def feature_values(self, cutoff: Column) -> list[Column]:
        return [
            col("snapshot.available_balance"),
            col("snapshot.current_balance"),
            age_days(col("snapshot.updated_at"), cutoff),
        ]


class TransactionHistory(EventHistory):
    """Bank transactions from all shards. Redelivered rows are not deduplicated."""

    name = "transactions"
    time = "txn_date"
    totals = {
        "txn_ids": F.sum,
        "inflow_dollars": F.sum,
        "inflow_change": F.sum,
        "outflow_dollars": F.sum,
        "outflow_change": F.sum,
        "first_txn_at": F.min,
        "last_txn_at": F.max,
    }
    newest = "last_txn_at"
    feature_names = (
        "pre_txn_count",
        "pre_txn_net_sum",
        "pre_txn_inflow_sum",
        "pre_txn_outflow_sum",
        "pre_txn_user_history_days",
        "pre_txn_days_since_last",
    )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        # Only the presence of an ID matters, and a boolean is much cheaper to shuffle than the ID.
        return select_cash_flow_rows(raw_df, col("id").isNotNull().alias("has_id"))

    def contribution(self) -> dict[str, Column]:
        amount = col("amount")
        event_time = col(self.time)
        return {
            "txn_ids": col("has_id").cast("bigint"),
            **dict(
                zip(
                    ("inflow_dollars", "inflow_change"),
                    split_dollars_and_cents(inflow(amount)),
                )
            ),
            **dict(
                zip(
                    ("outflow_dollars", "outflow_change"),
                    split_dollars_and_cents(outflow(amount)),
                )
            ),
            "first_txn_at": event_time,
            "last_txn_at": event_time,
        }

    def feature_values(self, cutoff: Column) -> list[Column]:
        return [
            col("txn_ids"),
            round_to_cents(
                expr(
                    "(outflow_dollars - inflow_dollars) + (outflow_change - inflow_change)"
                )
            ),
            round_to_cents(expr("inflow_dollars + inflow_change")),
            round_to_cents(expr("outflow_dollars + outflow_change")),
            age_days(col("first_txn_at"), cutoff),
            age_days(col("last_txn_at"), cutoff),
        ]


APPLICATIONS = ApplicationHistory()
BALANCES = BalanceHistory()
TRANSACTIONS = TransactionHistory()
HISTORIES = (APPLICATIONS, BALANCES, TRANSACTIONS)
