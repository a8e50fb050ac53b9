"""Streaming jobs over advances and their outcomes."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pitscore.functions.times import format_year_month
from pitscore.lending.cohort import ADVANCE_COL, CUTOFF_COL, REPAID_COL, USER_COL, label
from pitscore.lending.features import ALL_AGGREGATES, load_history_events
from pitscore.lending.histories import EVENT_TIME_COL
from pitscore.lending.scores import MODEL_COL, get_valid_scores
from pitscore.lending.stored import upsert_cohort
from pitscore.model.serving import (
    get_or_train_model,
    model_input_columns,
    score_advances,
)
from pitscore.model.trees import ModelStore
from pitscore.operators.metrics import predicted_class
from pitscore.operators.rows import merge_aggregates, union_by_name
from pitscore.operators.skew import LookupTable
from pitscore.runtime import materialize, resolve_output_dir
from pitscore.sources.exports import Exports, ExportStreams, Source
from pitscore.sources.files import Manifest
from pitscore.sources.journal import Journal
from pitscore.sources.tables import (
    ClusteredTable,
    InputBatch,
    KeyedTable,
    StoredTable,
    batches_from_manifests,
)
from pitscore.streaming.running import stream_to_table, deduplicate_stream

# Maps each count column of the outcome monitor to its (predicted class, label) pair.
CONFUSION_MATRIX_CELLS = {
    "approved_repaid": (1, 1),
    "approved_unpaid": (1, 0),
    "declined_repaid": (0, 1),
    "declined_unpaid": (0, 0),
}


def _select_decisions(advances: DataFrame, *extra_cols: Column) -> DataFrame:
    return advances.select(
        col("request_id").alias(ADVANCE_COL), USER_COL, CUTOFF_COL, *extra_cols
    ).dropna()


def _refresh_lookup_table(
    lookup_table: ClusteredTable,
    manifests: Mapping[str, Manifest],
    rows: Callable[[], DataFrame],
) -> None:
    """Overwrite the lookup table with ``rows()`` unless it was built from the same input manifests."""
    if lookup_table.differing_inputs(manifests):
        lookup_table.replace(rows(), *batches_from_manifests(manifests))


def stream_first_advance_cohort(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update ``live_cohort`` from advances and outcomes arriving in any order.

    Both streams are aggregated into one state row per advance, so either side can be arbitrarily
    late, and duplicates neither grow the state nor fan out as they would in a join.
    """
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, output)}/live_cohort", USER_COL
    )
    streams = ExportStreams(spark, source, files_per_batch)
    combined_df = union_by_name([_select_decisions(streams.advances), streams.labels])
    matched_df = merge_aggregates(
        combined_df,
        [ADVANCE_COL],
        dict.fromkeys([USER_COL, CUTOFF_COL, REPAID_COL], F.max),
    ).dropna()
    stream_to_table(
        matched_df,
        table,
        lambda batch_df, input_batch: upsert_cohort(table, batch_df, input_batch),
    )
    return table.read().drop("revisions")


def stream_outcome_monitor(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a confusion matrix per model and outcome month in ``outcome_counts``.

    Valid scores are persisted once, bucketed by advance, so a micro-batch reads only its buckets.
    """
    table = StoredTable(spark, f"{resolve_output_dir(spark, output)}/outcome_counts")
    exports = Exports(spark, source)
    scores_table = ClusteredTable(spark, f"{table.path}/scores", ADVANCE_COL)
    _refresh_lookup_table(
        scores_table,
        exports.manifests(exports.layout.scores),
        lambda: get_valid_scores(exports.scores).select(
            ADVANCE_COL, MODEL_COL, "score"
        ),
    )

    def update_outcome_counts(batch_df: DataFrame, input_batch: InputBatch) -> None:
        outcomes = LookupTable(batch_df, ADVANCE_COL)
        indicators_df = outcomes.attach(scores_table.read_for(outcomes.rows)).select(
            MODEL_COL,
            format_year_month(col("labelled_at")).alias("outcome_month"),
            *(
                ((predicted_class() == predicted) & (label() == actual))
                .cast("bigint")
                .alias(name)
                for name, (predicted, actual) in CONFUSION_MATRIX_CELLS.items()
            ),
        )
        counts_df = (
            union_by_name([indicators_df, table.read()])
            if table.exists()
            else indicators_df
        )
        aggregations = dict.fromkeys(CONFUSION_MATRIX_CELLS, F.sum)
        table.replace(
            merge_aggregates(counts_df, [MODEL_COL, "outcome_month"], aggregations),
            input_batch,
        )

    labels_df = ExportStreams(spark, source, files_per_batch).dated_labels
    stream_to_table(deduplicate_stream(labels_df), table, update_outcome_counts)
    return table.read()


def stream_advance_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each incoming advance and append it to ``live_scores`` exactly once.

    The first run uses the model saved in the output directory, training one if none exists.
    Later runs stay pinned to that version, even if a newer one has been saved.

    History is persisted once, aggregated per user and timestamp and bucketed by user, so a
    micro-batch reads only its users' buckets. It is rebuilt at startup if its input files changed.
    """
    exports = Exports(spark, source)
    output = resolve_output_dir(spark, output)
    table = StoredTable(spark, f"{output}/live_scores")
    model_journal = Journal(spark, f"{table.path}/_model")
    if model_journal.latest() is None:
        model_journal.add({"version": get_or_train_model(exports, output)})
    model = ModelStore(spark, output).load(model_journal.latest()["version"])

    def aggregate_history() -> DataFrame:
        events_df = load_history_events(exports).dropna(
            subset=[USER_COL, EVENT_TIME_COL]
        )
        return merge_aggregates(events_df, [USER_COL, EVENT_TIME_COL], ALL_AGGREGATES)

    def score_batch(batch_df: DataFrame, input_batch: InputBatch) -> None:
        new_advances_df = materialize(batch_df)
        table.append(
            score_advances(
                model, history_table.read_for(new_advances_df), new_advances_df
            ),
            input_batch,
        )

    history_table = ClusteredTable(spark, f"{table.path}/history", USER_COL)
    _refresh_lookup_table(history_table, exports.history_manifests(), aggregate_history)
    advances = ExportStreams(spark, source, files_per_batch).advances
    stream_to_table(
        deduplicate_stream(
            _select_decisions(advances, *model_input_columns(model, advances))
        ),
        table,
        score_batch,
    )
    return table.read()
