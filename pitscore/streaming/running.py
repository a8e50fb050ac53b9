"""Helpers for running checkpointed file streams with the ``availableNow`` trigger.

No stream has a watermark, because rows can arrive months late and none may be dropped. State
therefore grows with the number of keys; on a cluster, use the RocksDB state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from pitscore.runtime import create_small_df
from pitscore.sources.tables import InputBatch, StoredTable


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all available files that are not yet recorded in ``checkpoint_dir``."""
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_to_table(
    stream_df: DataFrame,
    table: StoredTable,
    apply_batch: Callable[[DataFrame, InputBatch], None],
) -> None:
    """Pass each micro-batch of new or updated rows to ``apply_batch``, which updates ``table``.

    Writes are idempotent: the table commits the batch ID along with the change, so a batch that
    Spark replays after a restart is not applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_batch = InputBatch("stream", batch_id)
        if table.has_applied(input_batch):
            # The streaming state is only committed if the whole batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(batch_df, input_batch)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    run_available_now(writer, f"{table.path}/_progress")
    if not table.exists():
        apply_batch(
            create_small_df(table.spark, [], stream_df.schema.toDDL()),
            InputBatch("before any file"),
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        expr("min(_batch_time) = max(_batch_time) AS _new")
    )
    return flagged_df.filter("_new").drop("_new")
