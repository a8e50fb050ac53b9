"""Versioned Parquet tables with atomic commits.

Each write goes to a new ``version=...`` directory and is then committed by a small log record that
lists the table's current directories. A job that fails midway leaves the previous version intact.
Nothing is ever deleted: vacuuming unreferenced versions is left to the table's owner.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from pitscore.operators.rows import last_per_key, union_by_name
from pitscore.operators.skew import LookupTable
from pitscore.runtime import materialize_with_metrics
from pitscore.sources import files
from pitscore.sources.files import Manifest
from pitscore.sources.journal import Journal, Record

log = logging.getLogger(__name__)

# Compact a table's newer directories once it has more than this many in total.
MAX_CHANGE_SETS = 8
# Session config for the approximate maximum rows per bucket in each directory of a bucketed table.
BUCKET_ROWS_CONF_KEY = "spark.pitscore.bucketRows"
DEFAULT_BUCKET_ROWS = 250_000
_MAX_BUCKETS = 2**16


class InputBatch(NamedTuple):
    """Identifies the input of a write so that replaying it is idempotent.

    Successive batches from the same input share a name. ``extent`` is either the streaming batch
    ID or the manifest of all files the table has ingested once the write is committed.
    """

    name: str
    extent: int | Manifest = 0


def batches_from_manifests(manifests: Mapping[str, Manifest]) -> list[InputBatch]:
    return [InputBatch(name, manifest) for name, manifest in manifests.items()]


class StoredTable:
    """A versioned table that supports overwrite and append."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Journal(spark, f"{path}/_versions")
        self._starting_over = False

    def exists(self) -> bool:
        return "schema" in self._current()

    def has_applied(self, batch: InputBatch) -> bool:
        applied_extent = self._current()["applied"].get(batch.name)
        if isinstance(applied_extent, int) and isinstance(batch.extent, int):
            return applied_extent >= batch.extent
        return applied_extent == batch.extent

    def applied_files(self, name: str) -> Manifest:
        """Return the manifest of files already ingested from the named input."""
        return self._current()["applied"].get(name, {})

    def differing_inputs(self, manifests: Mapping[str, Manifest]) -> set[str]:
        """Return the names of the inputs whose ingested files differ from ``manifests``."""
        applied = self._current()["applied"]
        return {
            name
            for name in {*applied, *manifests}
            if applied.get(name) != manifests.get(name)
        }

    def start_over_unless_within(self, manifests: Mapping[str, Manifest]) -> None:
        """Reset the table if any ingested file is missing from ``manifests`` or was modified."""
        for name, extent in self._current()["applied"].items():
            if (
                not isinstance(extent, dict)
                or not extent.items() <= manifests.get(name, {}).items()
            ):
                self.start_over(f"files of {name} have changed or gone")
                return

    def start_over(self, reason: str) -> None:
        """Reset the table for a rebuild. Other readers see the old data until the next commit."""
        if self.exists():
            log.warning("Rebuilding %s: %s", self.path, reason)
        self._starting_over = True

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return self._assemble(*self._contents())

    def replace(self, rows: DataFrame, *batches: InputBatch) -> "StoredTable":
        """Overwrite the table with ``rows`` and record ``batches`` as the only applied batches."""
        self._publish(rows.schema, [self._write(rows)], dict(batches))
        return self

    def append(self, rows: DataFrame, batch: InputBatch) -> None:
        """Append ``rows`` unless ``batch`` has already been applied."""
        if not self.has_applied(batch):
            snapshot = self._current()
            data_dirs = self._compact(
                rows.schema, [*snapshot["folders"], self._write(rows)]
            )
            self._publish(rows.schema, data_dirs, snapshot["applied"] | dict([batch]))

    def _compact(self, schema: StructType, data_dirs: list[str]) -> list[str]:
        """Compact from the first directory that is no larger than all later ones combined.

        A row is rewritten only when its directory at least doubles in size, which limits write
        amplification while keeping the number of directories low.
        """
        if len(data_dirs) > MAX_CHANGE_SETS:
            sizes = [
                files.size(self.spark, f"{self.path}/{data_dir}")
                for data_dir in data_dirs
            ]
            for i, size in enumerate(sizes):
                if size <= sum(sizes[i + 1 :]):
                    compacted_df = self._assemble(schema, data_dirs[i:]).hint(
                        "rebalance"
                    )
                    return [*data_dirs[:i], self._write(compacted_df)]
        return data_dirs

    def _current(self) -> Record:
        snapshot = None if self._starting_over else self._versions.latest()
        return snapshot or {"folders": [], "applied": {}}

    def _contents(self) -> tuple[StructType, list[str]]:
        snapshot = self._current()
        if "schema" not in snapshot:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return StructType.fromJson(snapshot["schema"]), snapshot["folders"]

    def _scan(self, schema: StructType, data_dirs: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{data_dir}" for data_dir in data_dirs))

    def _assemble(self, schema: StructType, data_dirs: Sequence[str]) -> DataFrame:
        return self._scan(schema, data_dirs)

    def _write(self, rows: DataFrame) -> str:
        data_dir = f"version={uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{data_dir}")
        return data_dir

    def _publish(
        self, schema: StructType, data_dirs: list[str], applied: Record
    ) -> None:
        self._versions.add(
            {"schema": schema.jsonValue(), "folders": data_dirs, "applied": applied}
        )
        self._starting_over = False


class ClusteredTable(StoredTable):
    """A table whose large directories are hash-bucketed by key, so small lookups read few files."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that may contain a key in ``keys_df``, pruning the rest."""
        schema, data_dirs = self._contents()
        bucket_counts = [int(data_dir.partition("-")[2] or 1) for data_dir in data_dirs]
        if max(bucket_counts) == 1:
            return self._assemble(schema, data_dirs)
        key = col(self.key).try_cast(schema[self.key].dataType)
        bucket_ids = [
            bucket
            for (bucket,) in keys_df.select(_bucket_id(key, max(bucket_counts)))
            .distinct()
            .collect()
        ]

        def prune_buckets(data_dir: str, num_buckets: int) -> list[str]:
            if num_buckets == 1:
                return [data_dir]
            target_buckets = {f"bucket={bucket % num_buckets}" for bucket in bucket_ids}
            dir_entries = files.list_dir(self.spark, f"{self.path}/{data_dir}")
            return [
                f"{data_dir}/{name}" for name in dir_entries if name in target_buckets
            ]

        return self._overlay(schema, list(map(prune_buckets, data_dirs, bucket_counts)))

    def _assemble(self, schema: StructType, data_dirs: Sequence[str]) -> DataFrame:
        return self._overlay(schema, [[data_dir] for data_dir in data_dirs])

    def _overlay(self, schema: StructType, path_groups: list[list[str]]) -> DataFrame:
        """Read the given paths, grouped by data directory from oldest to newest."""
        return self._scan(schema, sum(path_groups, []))

    def _write(self, rows: DataFrame) -> str:
        rows, metrics = materialize_with_metrics(rows, rows=count("*"))
        rows_per_bucket = int(
            self.spark.conf.get(BUCKET_ROWS_CONF_KEY, str(DEFAULT_BUCKET_ROWS))
        )
        num_buckets = min(
            2 ** (metrics["rows"] // rows_per_bucket).bit_length(), _MAX_BUCKETS
        )
        if num_buckets == 1:
            return super()._write(rows.coalesce(1))
        data_dir = f"version={uuid.uuid4().hex}-{num_buckets}"
        bucketed_df = rows.withColumn("bucket", _bucket_id(col(self.key), num_buckets))
        # Range partitioning writes few files per bucket and spreads a skewed key across tasks,
        # even when a streaming query has disabled AQE.
        repartitioned_df = bucketed_df.repartitionByRange(
            "bucket", xxhash64(*rows.columns)
        )
        repartitioned_df.write.partitionBy("bucket").parquet(f"{self.path}/{data_dir}")
        return data_dir


def _bucket_id(key: Column, num_buckets: int) -> Column:
    """Hash ``key`` to a bucket ID.

    Bucket counts are powers of two, so the ID for a smaller count is this ID modulo that count.
    """
    return pmod(xxhash64(key), lit(num_buckets))


class KeyedTable(ClusteredTable):
    """A merge-on-read table with one row per key. An upsert writes only the changed rows."""

    def with_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Attach the existing row for each incoming key as a ``stored`` struct, or null if none."""
        if not self.exists():
            return incoming_df.withColumn(
                "stored", lit(None).cast(incoming_df.schema.simpleString())
            )
        lookup = LookupTable(incoming_df, self.key)
        existing_df = lookup.narrow(self.read_for(lookup.rows))
        existing_struct_df = existing_df.select(self.key, struct("*").alias("stored"))
        return lookup.rows.join(existing_struct_df, self.key, "left")

    def upsert(self, rows: DataFrame, batch: InputBatch) -> None:
        """Insert or replace rows by key. Keys must be unique within ``rows``."""
        self.append(rows, batch)

    def _overlay(self, schema: StructType, path_groups: list[list[str]]) -> DataFrame:
        base_df, *change_dfs = (self._scan(schema, paths) for paths in path_groups)
        if not change_dfs:
            return base_df
        changes_df = change_dfs[0]
        if len(change_dfs) > 1:
            sequenced_df = union_by_name(
                df.withColumn("_turn", lit(i)) for i, df in enumerate(change_dfs)
            )
            changes_df = last_per_key(sequenced_df, self.key, ["_turn"]).drop("_turn")
        unchanged_df = base_df.join(
            self._scan(schema, sum(path_groups[1:], [])), self.key, "left_anti"
        )
        return unchanged_df.unionByName(changes_df).select(*schema.names)


class PartitionedTable(StoredTable):
    """A table partitioned by a date column that supports overwriting individual partitions."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        super().__init__(spark, path)
        self.column = partition_col

    def is_complete(self, value: object) -> bool:
        """Return whether the partition has been committed, even if it is empty."""
        return self.has_applied(InputBatch(f"{self.column}={value}"))

    def replace_partitions(self, rows: DataFrame, values: Sequence[object]) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, leaving all others unchanged."""
        version = uuid.uuid4().hex
        writer = rows.withColumn("version", lit(version)).write
        writer.partitionBy(self.column, "version").mode("append").parquet(self.path)
        partitions = [f"{self.column}={value}" for value in values]
        snapshot = self._current()
        retained_dirs = [
            d for d in snapshot["folders"] if d.split("/")[0] not in partitions
        ]
        new_dirs = [f"{partition}/version={version}" for partition in partitions]
        written_dirs = [
            d for d in new_dirs if files.exists(self.spark, f"{self.path}/{d}")
        ]
        self._publish(
            rows.schema,
            retained_dirs + written_dirs,
            snapshot["applied"] | dict.fromkeys(partitions, 0),
        )

    def _assemble(self, schema: StructType, data_dirs: Sequence[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        reader = reader.schema(StructType(list(schema)).add("version", "string"))
        return reader.parquet(*(f"{self.path}/{d}" for d in data_dirs)).select(
            *schema.names
        )
