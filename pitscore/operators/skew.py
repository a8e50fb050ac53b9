"""Skew-aware joins between a lookup table with one row per key and a fact table."""

import hashlib
import json
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from pitscore.runtime import (
    materialize_with_metrics,
    get_checkpoint_dir,
    get_shuffle_partitions,
    create_small_df,
)
from pitscore.sources import files

# Session config for the largest lookup table to broadcast. It can exceed Spark's own threshold,
# which has to allow for inaccurate size estimates.
BROADCAST_SETTING = "spark.pitscore.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Session config for the row count at or below which a key is never worth splitting.
SKEWED_KEY_SETTING = "spark.pitscore.heavyKeyRows"
DEFAULT_SKEWED_KEY_ROWS = 100_000
# Expected number of sampled rows for a key exactly at that threshold; determines the sample rate.
_EXPECTED_SAMPLE_HITS = 100


def _get_sampling_params(spark: SparkSession) -> tuple[int, float]:
    skew_threshold = int(
        spark.conf.get(SKEWED_KEY_SETTING, str(DEFAULT_SKEWED_KEY_ROWS))
    )
    return skew_threshold, min(1.0, _EXPECTED_SAMPLE_HITS / skew_threshold)


def thin_sample(facts: DataFrame, key: str, *others: str) -> DataFrame:
    """Sample just enough rows with a non-null key to estimate the row counts of skewed keys.

    The estimate only affects how rows are distributed across tasks; every row is still processed.
    """
    _, sample_rate = _get_sampling_params(facts.sparkSession)
    return facts.select(key, *others).dropna(subset=key).sample(sample_rate, seed=0)


def find_skewed_keys(facts: DataFrame, key: str) -> DataFrame | None:
    """Return the skewed keys with the number of splits (``_pieces``) for each, or None if no skew.

    A key is skewed if it alone would fill half an average shuffle partition. There are therefore
    at most two per partition, regardless of the fact table's size, so the result can be broadcast.
    """
    return find_skewed_keys_in_sample(thin_sample(facts, key), key)


def get_cached_skewed_keys(
    facts: DataFrame, key: str, version: str
) -> DataFrame | None:
    """Return the ``find_skewed_keys`` result, cached per ``version`` in the checkpoint directory.

    Sampling reads every row, so the cache saves later jobs a full scan.
    """
    spark = facts.sparkSession
    cache_key = repr(
        (version, key, _get_sampling_params(spark), get_shuffle_partitions(spark))
    ).encode()
    path = f"{get_checkpoint_dir(spark)}/pitscore-heavy-keys/{hashlib.sha256(cache_key).hexdigest()}.json"
    if not files.exists(spark, path):
        skewed_keys = find_skewed_keys(facts, key)
        rows = (
            []
            if skewed_keys is None
            else skewed_keys.withColumn(key, col(key).cast("string")).collect()
        )
        # If a concurrent job wrote the file first, its result is equally valid.
        with suppress(FileExistsError):
            files.write_text(spark, path, json.dumps([row.asDict() for row in rows]))
    if not (records := json.loads(files.read_text(spark, path))):
        return None
    cached_keys = create_small_df(spark, records, f"{key} string, _pieces int")
    return cached_keys.withColumn(key, col(key).cast(facts.schema[key].dataType))


def find_skewed_keys_in_sample(sampled_keys: DataFrame, key: str) -> DataFrame | None:
    """Find skewed keys as ``find_skewed_keys`` does, using an existing ``thin_sample`` result."""
    spark = sampled_keys.sparkSession
    skew_threshold, sample_rate = _get_sampling_params(spark)
    # The rollup adds a grand total row with a null key, which counts the whole sample.
    candidate_keys, metrics = materialize_with_metrics(
        sampled_keys.rollup(key)
        .count()
        .filter(col("count") > sample_rate * skew_threshold),
        total=expr("coalesce(max(count), 0)"),
        heaviest=expr(f"coalesce(max(if({key} IS NULL, 0, count)), 0)"),
    )
    rows_per_split = max(
        sample_rate * skew_threshold,
        metrics["total"] / (2 * get_shuffle_partitions(spark)),
    )
    if metrics["heaviest"] <= rows_per_split:
        return None
    num_splits = ceil(col("count") / rows_per_split).cast("int").alias("_pieces")
    return candidate_keys.select(key, num_splits).filter(
        f"{key} IS NOT NULL AND _pieces > 1"
    )


class LookupTable:
    """A keyed table that is materialized and sized once, then joined to any number of fact tables.

    It is broadcast if its measured size is within the threshold. Otherwise, or if broadcast joins
    are disabled for the session, it uses a shuffle join that salts skewed keys across tasks.
    """

    def __init__(self, df: DataFrame, key: str):
        row_bytes = expr(" + ".join(_row_size_exprs(df.schema)))
        self.rows, metrics = materialize_with_metrics(
            df, rows=count("*"), bytes=F.sum(row_bytes)
        )
        self.key = key
        self.count: int = metrics["rows"]
        self.fits_broadcast = (metrics["bytes"] or 0) <= _get_broadcast_threshold(
            df.sparkSession
        )

    def attach(
        self, facts: DataFrame, how: str = "inner", version: str | None = None
    ) -> DataFrame:
        """Add this table's columns to ``facts`` with an ``'inner'`` or ``'left'`` join.

        Pass a ``version`` that changes whenever ``facts`` does to cache its skewed keys across jobs.
        """
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), self.key, how)
        is_null_key = col(self.key).isNull()
        joined = self._shuffle_join(facts.filter(~is_null_key), how, version)
        if how == "inner":
            return joined
        return joined.unionByName(facts.filter(is_null_key), allowMissingColumns=True)

    def narrow(self, facts: DataFrame) -> DataFrame:
        """Semi-join ``facts`` to this table if it can be broadcast; otherwise return it unchanged."""
        if not self.fits_broadcast:
            return facts
        return facts.join(broadcast(self.rows.select(self.key)), self.key, "left_semi")

    def _shuffle_join(
        self, facts: DataFrame, how: str, version: str | None
    ) -> DataFrame:
        if version is None:
            skewed_keys = find_skewed_keys(facts, self.key)
        else:
            skewed_keys = get_cached_skewed_keys(facts, self.key, version)
        if skewed_keys is None:
            return facts.join(self.rows, self.key, how)
        num_splits = coalesce("_pieces", lit(1))
        # Including the partition ID in the hash also distributes exact duplicates. Unlike a random
        # salt, this one is deterministic across task retries.
        row_hash = xxhash64(spark_partition_id(), *facts.columns)

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_split_counts = df.join(broadcast(skewed_keys), self.key, "left")
            return with_split_counts.withColumn("_salt", salt).drop("_pieces")

        salted_facts = add_salt(facts, pmod(row_hash, num_splits).cast("int"))
        replicated_lookup = add_salt(
            self.rows, explode(sequence(lit(0), num_splits - 1))
        )
        return salted_facts.join(replicated_lookup, [self.key, "_salt"], how).drop(
            "_salt"
        )


def _row_size_exprs(schema: StructType, prefix: str = "") -> list[str]:
    """Return SQL terms that sum to a row's estimated size in bytes.

    A row takes 8 bytes for its null bitmap and 8 per field, plus its string and array data.
    """
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StringType):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            terms.append(f"8 * coalesce(array_size({name}), 0)")
        elif isinstance(field.dataType, StructType):
            terms += _row_size_exprs(field.dataType, f"{name}.")
    return terms


def _get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
