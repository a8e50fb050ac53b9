"""Incrementally maintained lending tables: cohort, ledger and features.

Every update is idempotent and atomic, and writes only the rows that
changed.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from pitscore.lending.cohort import (
    ADVANCE_COL,
    CUTOFF_COL,
    REPAID_COL,
    USER_COL,
    get_earliest_per_user,
)
from pitscore.lending.features import build_labelled_aggregates, with_features
from pitscore.lending.histories import TRANSACTIONS, select_cash_flow_rows
from pitscore.operators.rows import combine_partials, last_per_key
from pitscore.operators.skew import LookupTable
from pitscore.sources.exports import Exports
from pitscore.sources.files import Manifest
from pitscore.sources.tables import (
    ClusteredTable,
    InputBatch,
    KeyedTable,
    StoredTable,
    batches_from_manifests,
)

LEDGER_COLUMNS = ("id", USER_COL, "txn_date", "amount", "received_at", "shard")
# Sort order for deduplicating transaction versions: the highest is kept, and nulls sort lowest.
LEDGER_DEDUP_ORDER = ("received_at", "shard", "amount", "txn_date", USER_COL)


def upsert_cohort(
    cohort: KeyedTable, labelled_df: DataFrame, batch: InputBatch
) -> None:
    """Upsert newly labelled advances: insert new users and update those with an earlier advance.

    ``revisions`` counts the batches that changed a user's row.
    """
    if cohort.has_applied(batch):
        return
    columns = [USER_COL, ADVANCE_COL, CUTOFF_COL, REPAID_COL]
    candidates_df = get_earliest_per_user(labelled_df.select(*columns)).withColumn(
        "revisions", lit(1)
    )
    is_earlier = (
        f"({CUTOFF_COL}, {ADVANCE_COL}) < (stored.{CUTOFF_COL}, stored.{ADVANCE_COL})"
    )
    changed_df = cohort.with_stored(candidates_df).filter(
        f"stored IS NULL OR {is_earlier}"
    )
    revisions_expr = "revisions + coalesce(stored.revisions, 0) AS revisions"
    cohort.upsert(changed_df.selectExpr(*columns, revisions_expr), batch)


def to_ledger_rows(shard_df: DataFrame, shard_number: int) -> DataFrame:
    """Convert a transaction shard to the ledger schema."""
    cash_flow_df = select_cash_flow_rows(
        shard_df, "id", "received_at", lit(shard_number).alias("shard")
    )
    return cash_flow_df.select(*LEDGER_COLUMNS)


def upsert_ledger(ledger: KeyedTable, updates_df: DataFrame, batch: InputBatch) -> None:
    """Upsert the latest version of each transaction into the ledger, skipping null IDs."""
    if ledger.has_applied(batch):
        return
    latest_df = last_per_key(
        updates_df.filter("id IS NOT NULL"), "id", LEDGER_DEDUP_ORDER
    )
    is_newer = struct(*LEDGER_DEDUP_ORDER) > struct(
        *(f"stored.{c}" for c in LEDGER_DEDUP_ORDER)
    )
    changed_df = ledger.with_stored(latest_df).filter(col("stored").isNull() | is_newer)
    ledger.upsert(changed_df.drop("stored"), batch)


def iter_pending_shards(
    table: StoredTable, exports: Exports
) -> Iterator[tuple[DataFrame, InputBatch]]:
    """Yield the new rows and input batch for each shard with files not yet applied to the table."""
    for batch in batches_from_manifests(exports.manifests(*exports.present_shards)):
        if not table.has_applied(batch):
            yield exports.shard_without(
                batch.name, table.applied_files(batch.name)
            ), batch


def _merge_transaction_aggregates(
    table: KeyedTable, transactions: DataFrame, cutoffs: ClusteredTable
) -> DataFrame:
    """Return merged aggregates and the ``stored`` row for users with new pre-cutoff rows."""
    cohort = LookupTable(
        cutoffs.read_for(transactions).select(USER_COL, CUTOFF_COL), USER_COL
    )
    new_agg_df = TRANSACTIONS.prior_totals(TRANSACTIONS.clean(transactions), cohort)
    return table.with_stored(new_agg_df).withColumns(
        {
            name: combine_partials(agg_fn, col(name), col(f"stored.{name}"))
            for name, agg_fn in TRANSACTIONS.totals.items()
        }
    )


def update_cash_flow(
    table: KeyedTable,
    transactions: DataFrame,
    cutoffs: ClusteredTable,
    batch: InputBatch,
) -> None:
    """Merge new transactions into the cohort's stored transaction aggregates and features."""
    if not table.has_applied(batch):
        agg_df = _merge_transaction_aggregates(table, transactions, cutoffs).drop(
            "stored"
        )
        table.upsert(TRANSACTIONS.with_features(agg_df), batch)


def get_feature_table_manifests(exports: Exports) -> dict[str, Manifest]:
    """Return the file manifest of each export that the feature table depends on."""
    layout = exports.layout
    return (
        exports.manifests(layout.advances, layout.labels) | exports.history_manifests()
    )


def build_feature_table(table: KeyedTable, exports: Exports) -> None:
    """Write the feature matrix together with its underlying aggregates.

    Incremental updates need the aggregates because features are rounded, and a zero may mean that
    the user has no history.
    """
    manifests = get_feature_table_manifests(exports)
    features_df = with_features(build_labelled_aggregates(exports)).withColumn(
        "refreshed", lit(False)
    )
    table.replace(features_df, *batches_from_manifests(manifests))


def refresh_feature_table(
    table: KeyedTable, shard_df: DataFrame, batch: InputBatch
) -> None:
    """Incrementally update stored features with new transactions, without rereading history."""
    if table.has_applied(batch):
        return
    stored_df = table.read()
    agg_df = _merge_transaction_aggregates(table, shard_df, cutoffs=table)
    updates_df = agg_df.select(
        *(c if c in agg_df.columns else f"stored.{c}" for c in stored_df.columns)
    )
    table.upsert(with_features(updates_df).withColumn("refreshed", lit(True)), batch)
