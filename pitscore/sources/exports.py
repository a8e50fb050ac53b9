"""Lazy, schema-validated batch and streaming readers for the lender's Parquet exports."""

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DataType, StructField, StructType

from pitscore.errors import SourceError
from pitscore.operators.rows import union_by_name
from pitscore.runtime import parallel_map
from pitscore.sources import files, schemas
from pitscore.sources.files import Manifest
from pitscore.sources.schemas import TableSchema

log = logging.getLogger(__name__)

FEATURE_SOURCES = ("advances", "labels", "applications", "balances", "transactions")


@dataclass(frozen=True)
class Layout:
    """Export locations and read options. Each is a file or directory at ``folder/NAME.parquet``.

    ``feature_table`` is the path of a precomputed feature table. When set, jobs that use the
    cohort's features read them from it instead of rescanning the history tables.

    ``extra_features`` lists additional numeric columns of the advances to use as model features.
    Only listed columns reach the model, which prevents leakage from post-decision columns.

    ``time_formats`` maps an export name, or ``export.column`` for a single column, to the Spark
    datetime pattern of its non-ISO timestamp strings. ``elsewhere`` overrides the directory of
    exports located outside ``folder``.
    """

    folder: str
    advances: str = "advances"
    labels: str = "loan_labels"
    applications: str = "applications"
    balances: str = "balances"
    scores: str = "score_log"
    shards: tuple[str, ...] = (
        "bank_transactions",
        "bank_transactions_2",
        "bank_transactions_3",
        "bank_transactions_4",
    )
    feature_table: str | None = None
    extra_features: tuple[str, ...] = ()
    time_formats: Mapping[str, str] = field(default_factory=dict)
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    def folder_of(self, name: str) -> str:
        return self.elsewhere.get(name, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder_of(name)}/{name}.parquet"

    def formats_of(self, name: str, columns: Iterable[str]) -> dict[str, str]:
        """Return the datetime pattern for each of the export's columns that has one configured."""
        default_format = self.time_formats.get(name)
        formats = {
            column: self.time_formats.get(f"{name}.{column}", default_format)
            for column in columns
        }
        return {
            column: time_format
            for column, time_format in formats.items()
            if time_format
        }


# Input to every job: a directory that uses the default export names, or a custom Layout.
Source = str | Layout


class _BaseExportReader:
    """Export discovery and schema validation shared by the batch and streaming readers."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.layout = source if isinstance(source, Layout) else Layout(str(source))

    def _required_path(self, name: str) -> str:
        path = self.layout.path(name)
        if not files.exists(self.spark, path):
            raise SourceError(f"Required source {name} is missing: {path}")
        return path

    def _conform(self, df: DataFrame, name: str, schema: TableSchema) -> DataFrame:
        return schema.conform(df, name, self.layout.formats_of(name, schema.columns))

    @cached_property
    def present_shards(self) -> list[str]:
        """The configured shards that exist. Warns about missing ones and raises if none exist."""
        existing_shards = []
        for name in self.layout.shards:
            if files.exists(self.spark, self.layout.path(name)):
                existing_shards.append(name)
            else:
                log.warning("Skipping transaction shard %s, which does not exist", name)
        if not existing_shards:
            raise SourceError(f"No transaction shard exists in {self.layout.folder}")
        return existing_shards


class Exports(_BaseExportReader):
    """Batch reader for the exports. Validates each schema on first access without scanning rows."""

    def __init__(self, spark: SparkSession, source: Source):
        super().__init__(spark, source)
        self._listed: dict[str, Manifest] = {}

    def _read(
        self, name: str, schema: TableSchema, excluded_files: Collection[str] = ()
    ) -> DataFrame:
        path = self._required_path(name)
        file_paths = [
            path + file
            for file in self._listed.get(name, [""])
            if file not in excluded_files
        ]
        reader = (
            self.spark.read
            if file_paths == [path]
            else self.spark.read.option("basePath", path)
        )
        return self._conform(reader.parquet(*file_paths), name, schema)

    def manifests(self, *names: str) -> dict[str, Manifest]:
        """Return and pin the exports' manifests. Tables opened afterwards ignore newer files."""

        def get_manifest(name: str) -> Manifest:
            return self._listed.get(name) or files.build_manifest(
                self.spark, self._required_path(name)
            )

        manifests = dict(zip(names, parallel_map(self.spark, get_manifest, names)))
        self._listed |= manifests
        return manifests

    def history_manifests(self) -> dict[str, Manifest]:
        """Return the manifests of the history exports that features are computed from."""
        return self.manifests(
            self.layout.applications, self.layout.balances, *self.present_shards
        )

    def version(self, table: str) -> str:
        """Return a fingerprint of a ``FEATURE_SOURCES`` table that changes when its files do."""
        names = (
            self.present_shards
            if table == "transactions"
            else [getattr(self.layout, table)]
        )
        return repr(
            {
                self.layout.path(name): manifest
                for name, manifest in self.manifests(*names).items()
            }
        )

    def shard_without(self, name: str, excluded_files: Collection[str]) -> DataFrame:
        """Read a shard, skipping the given files from its manifest."""
        self.manifests(name)
        return self._read(name, schemas.TRANSACTIONS, excluded_files)

    def with_layout(self, **overrides: object) -> "Exports":
        """Return a copy with the given layout fields overridden and the same pinned manifests."""
        exports = Exports(self.spark, replace(self.layout, **overrides))
        exports._listed |= self._listed
        return exports

    def checked(self, *tables: str) -> "Exports":
        """Validate ``tables`` (default: all feature sources) up front so the job fails fast."""
        unloaded_tables = [
            table for table in tables or FEATURE_SOURCES if table not in vars(self)
        ]
        parallel_map(self.spark, lambda table: getattr(self, table), unloaded_tables)
        return self

    @cached_property
    def advances(self) -> DataFrame:
        return self._read(self.layout.advances, schemas.ADVANCES)

    @cached_property
    def labels(self) -> DataFrame:
        """Labels only. Other columns are recorded after the decision and would cause leakage."""
        return self._read(self.layout.labels, schemas.LABELS).select(
            *schemas.LABELS.columns
        )

    @cached_property
    def dated_labels(self) -> DataFrame:
        """Labels with the timestamp at which each became available."""
        schema = schemas.DATED_LABELS
        return self._read(self.layout.labels, schema).select(*schema.columns)

    @cached_property
    def applications(self) -> DataFrame:
        return self._read(self.layout.applications, schemas.APPLICATIONS)

    @cached_property
    def balances(self) -> DataFrame:
        return self._read(self.layout.balances, schemas.BALANCES)

    @cached_property
    def scores(self) -> DataFrame:
        return self._read(self.layout.scores, schemas.SCORES)

    @cached_property
    def shards(self) -> dict[str, DataFrame]:
        """The existing transaction shards keyed by name, in configured order."""
        names = self.present_shards
        shard_dfs = parallel_map(
            self.spark, lambda name: self._read(name, schemas.TRANSACTIONS), names
        )
        return dict(zip(names, shard_dfs))

    @cached_property
    def transactions(self) -> DataFrame:
        """All shards unioned by column name, with a ``shard`` column naming each row's source."""
        return union_by_name(
            shard_df.select(lit(name).alias("shard"), *schemas.TRANSACTIONS.columns)
            for name, shard_df in self.shards.items()
        )


class ExportStreams(_BaseExportReader):
    """Streaming reader that exposes the exports as file streams with the declared columns.

    Column types are inferred from the files present at startup and converted as in batch jobs.
    An export with no files yet falls back to the declared types.
    """

    def __init__(
        self, spark: SparkSession, source: Source, files_per_batch: int | None = None
    ):
        super().__init__(spark, source)
        self.options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )

    def _watch(
        self, name: str, schema: TableSchema, **expected_types: DataType
    ) -> DataFrame:
        types = (
            schema.declared(self.layout.formats_of(name, schema.columns))
            | expected_types
        )
        if files.exists(self.spark, self.layout.path(name)):
            types |= self._arrived_types(name, schema)
        reader = self.spark.readStream.schema(
            StructType([StructField(*t) for t in types.items()])
        )
        # Use a glob so the path can be a directory, a single file or not exist yet.
        pattern = f"{self.layout.folder_of(name)}/{{{name}}}.parquet"
        stream_df = reader.options(**self.options).parquet(pattern)
        for alias, column in schema.aliases.items():
            if types[alias] == types[column]:
                stream_df = stream_df.withColumn(column, coalesce(column, alias))
        return self._conform(stream_df, name, schema)

    def _watch_required(self, name: str, schema: TableSchema) -> DataFrame:
        self._required_path(name)
        return self._watch(name, schema)

    def _arrived_types(self, name: str, schema: TableSchema) -> dict[str, DataType]:
        """Infer column types from the existing files.

        Also validates their schema, because a stream silently reads missing columns as null.
        """
        try:
            existing_df = self.spark.read.parquet(self.layout.path(name))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            log.info("No file of %s has arrived yet", name)
            return {}
        self._conform(existing_df, name, schema)
        types = {column.name: column.dataType for column in existing_df.schema}
        for alias, column in schema.aliases.items():
            data_type = types.get(column) or types[alias]
            types = {alias: data_type, column: data_type} | types
        return types

    @property
    def advances(self) -> DataFrame:
        return self._watch_required(self.layout.advances, schemas.ADVANCES)

    @property
    def labels(self) -> DataFrame:
        schema = schemas.LABELS
        return self._watch_required(self.layout.labels, schema).select(*schema.columns)

    @property
    def dated_labels(self) -> DataFrame:
        schema = schemas.DATED_LABELS
        return self._watch_required(self.layout.labels, schema).select(*schema.columns)

    @property
    def balances(self) -> DataFrame:
        return self._watch_required(self.layout.balances, schemas.BALANCES)

    @property
    def transactions(self) -> DataFrame:
        """All configured shards with a ``shard`` column. Missing shards are read once they land."""
        schema = schemas.TRANSACTIONS
        inferred_types = self._arrived_types(self.present_shards[0], schema)
        key_types = {
            name: inferred_types[name]
            for name in inferred_types
            if schema.columns.get(name) is schemas.KEY
        }
        return union_by_name(
            self._watch(name, schema, **key_types).select(
                lit(name).alias("shard"), *schema.columns
            )
            for name in self.layout.shards
        )
