"""Incremental table maintenance jobs. A rerun on the same output processes only pending work."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pitscore.lending import stored
from pitscore.lending.cohort import (
    ADVANCE_COL,
    USER_COL,
    get_underwritten_advances,
    deduplicate_labels,
)
from pitscore.lending.features import MATRIX_COLUMNS, build_features_as_of_dates
from pitscore.runtime import resolve_output_dir
from pitscore.sources.exports import Exports, Source
from pitscore.sources.tables import (
    InputBatch,
    KeyedTable,
    PartitionedTable,
    StoredTable,
)

# Month-end cutoffs for 2024, each expressed as the first day of the following month.
MONTHLY_CUTOFF_DATES = (
    *(date(2024, month, 1) for month in range(2, 13)),
    date(2025, 1, 1),
)
# Cutoff dates for incremental label loads. A final batch loads the remaining labels.
INCREMENTAL_LOAD_DATES = (date(2024, 1, 1), date(2024, 7, 1))


def monthly_feature_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    dates: Sequence[date] = MONTHLY_CUTOFF_DATES,
    redo: bool = False,
    dates_per_pass: int = 12,
) -> DataFrame:
    """Backfill ``dated_features`` with every user's features as of the start of each date.

    The table is partitioned by date. Completed partitions are skipped unless ``redo`` is set, which
    overwrites the given dates. Each pass scans the history tables once and commits its partitions,
    so smaller passes lose less work on failure but read more data overall.
    """
    table = PartitionedTable(
        spark, f"{resolve_output_dir(spark, output)}/dated_features", "as_of"
    )
    exports = Exports(spark, source)
    pending_dates = [
        as_of for as_of in sorted(set(dates)) if redo or not table.is_complete(as_of)
    ]
    for start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[start : start + dates_per_pass]
        table.replace_partitions(
            build_features_as_of_dates(exports, batch_dates), batch_dates
        )
    return table.read()


def feature_table_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Build ``feature_table`` from the first shard, then merge any unprocessed shard files.

    ``refreshed`` flags the users updated by merged files. The table is fully rebuilt if a merged
    file was modified or deleted, if any non-shard export changed, or if ``rebuild`` is set.
    """
    exports = Exports(spark, source)
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output)}/feature_table", USER_COL
    )
    manifests = stored.get_feature_table_manifests(exports)
    table.start_over_unless_within(manifests)
    if changed_exports := table.differing_inputs(manifests) - set(
        exports.present_shards
    ):
        table.start_over(f"there are new files of {', '.join(sorted(changed_exports))}")
    if rebuild or not table.exists():
        initial_shards = tuple(exports.present_shards[:1])
        stored.build_feature_table(
            table, exports.with_layout(shards=initial_shards, feature_table=None)
        )
    for shard_df, batch in stored.iter_pending_shards(table, exports):
        stored.refresh_feature_table(table, shard_df, batch)
    return table.read().select(*MATRIX_COLUMNS, "refreshed")


def cohort_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delivery_days: Sequence[date] = INCREMENTAL_LOAD_DATES,
) -> DataFrame:
    """Upsert labels into the ``cohort`` table one batch at a time.

    A late-arriving label for an earlier advance replaces the user's row. A batch is skipped only if
    it was already applied from exactly the current source files. If one of those files was modified
    or deleted, a label may have been retracted, so the cohort is fully rebuilt.
    """
    exports = Exports(spark, source)
    table = KeyedTable(spark, f"{resolve_output_dir(spark, output)}/cohort", USER_COL)
    manifests = exports.manifests(exports.layout.advances, exports.layout.labels)
    source_files = {
        name + file: fingerprint
        for name in manifests
        for file, fingerprint in manifests[name].items()
    }
    cutoffs = {
        f"outcomes before {cutoff}": cutoff for cutoff in sorted(delivery_days)
    } | {"the rest": None}
    table.start_over_unless_within(dict.fromkeys(cutoffs, source_files))
    advances_df = get_underwritten_advances(exports.advances)
    pending_labels_df = exports.dated_labels
    for batch_name, cutoff in cutoffs.items():
        in_batch = (
            (col("labelled_at") < cutoff).eqNullSafe(True) if cutoff else lit(True)
        )
        labelled_df = advances_df.join(
            deduplicate_labels(pending_labels_df.filter(in_batch)), ADVANCE_COL
        )
        stored.upsert_cohort(table, labelled_df, InputBatch(batch_name, source_files))
        pending_labels_df = pending_labels_df.filter(~in_batch)
    return table.read()


def merge_transaction_shards(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the shards in order into ``ledger``, keeping the last received record for each id.

    Rows with a null id go to ``ledger_quarantine``. Later runs merge only new files, and fully
    rebuild both tables if a previously merged file was modified or deleted.
    """
    exports = Exports(spark, source)
    output = resolve_output_dir(spark, output)
    ledger = KeyedTable(spark, f"{output}/ledger", "id")
    quarantine = StoredTable(spark, f"{output}/ledger_quarantine")

    def iter_pending_batches(
        table: StoredTable,
    ) -> Iterator[tuple[DataFrame, InputBatch]]:
        table.start_over_unless_within(exports.manifests(*exports.present_shards))
        for shard_df, batch in stored.iter_pending_shards(table, exports):
            yield stored.to_ledger_rows(
                shard_df, exports.layout.shards.index(batch.name) + 1
            ), batch

    for batch_df, batch in iter_pending_batches(quarantine):
        quarantine.append(batch_df.filter("id IS NULL"), batch)
    for batch_df, batch in iter_pending_batches(ledger):
        stored.upsert_ledger(ledger, batch_df, batch)
    return ledger.read()
