"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
)

from pitscore.runtime import materialize

_NUM_SALTS = 64
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MiB and return ``df`` unchanged.

    Each task holds several off-heap copies of a batch, which is costly at Spark's 64 MiB default.
    A limit already configured on the session is left as is.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        conf.set(_ARROW_BATCH_BYTES_SETTING, 2**22)
    return df


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    return docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and have Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A DataFrame captures this setting when it is created.
        df_with_cleanup = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return materialize(df_with_cleanup)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_source_col: str,
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``.

    Unlike a window function, this never moves a whole group into one task. Aggregates are
    partially computed before the shuffle, then joined back on the keys plus a salt derived from
    ``salt_source_col``.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_source_col), lit(_NUM_SALTS)))
    aggregated_df = salted_df.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    replicated_df = (
        aggregated_df.filter(having)
        .withColumn("_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1))))
        .filter("getbit(_salts, _salt) = 1")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt", "_salts")
