"""The columns that the jobs need from each export, and the stored types they accept."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from pitscore.errors import SourceError
from pitscore.functions.money import finite_or_null
from pitscore.functions.times import timestamp_from_micros, parse_utc_timestamp


@dataclass(frozen=True)
class ColumnType:
    """What a column holds: its declared type, others used as they are, and conversions."""

    description: str
    declared: DataType
    kept: tuple[type, ...] = ()
    converted: Mapping[type, Callable[[Column], Column]] = field(default_factory=dict)


def _parse_timestamp(text: Column, time_format: str | None) -> Column:
    problem = raise_error(concat(lit("Malformed time: "), text))
    return when(
        trim(text) != "",
        coalesce(parse_utc_timestamp(trim(text), time_format), problem),
    )


KEY = ColumnType(
    "a whole number or text",
    LongType(),
    kept=(StringType,),
    # pandas stores whole numbers as doubles as soon as one of them is missing.
    converted={
        IntegralType: lambda key: key.cast("bigint"),
        DoubleType: lambda key: finite_or_null(key).cast("bigint"),
    },
)
TIME = ColumnType(
    "a timestamp, a date or text",
    TimestampNTZType(),
    converted={
        DateType: lambda day: day.cast("timestamp_ntz"),
        TimestampType: lambda instant: timestamp_from_micros(unix_micros(instant)),
        LongType: lambda nanos: timestamp_from_micros(
            call_function("div", nanos, lit(1000))
        ),
    },
)
NUMBER = ColumnType(
    "a number",
    DoubleType(),
    converted={NumericType: lambda number: number.cast("double")},
)
FLAG = ColumnType(
    "a boolean or 0/1",
    BooleanType(),
    converted={NumericType: lambda flag: finite_or_null(flag) != 0},
)
TEXT = ColumnType(
    "text", StringType(), converted={AtomicType: lambda value: value.cast("string")}
)
RAW_AMOUNT = ColumnType("text or a number", StringType(), kept=(NumericType,))
RAW_TIME = ColumnType(
    "text or a timestamp",
    StringType(),
    kept=(TimestampNTZType,),
    converted=TIME.converted,
)


@dataclass(frozen=True)
class TableSchema:
    """Required and optional columns of an export, and other names that they may go by."""

    required: Mapping[str, ColumnType]
    optional: Mapping[str, ColumnType] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, ColumnType]:
        return {**self.required, **self.optional}

    def declared(self, times_as_text: Collection[str] = ()) -> dict[str, DataType]:
        """The type of each column, under all of its names."""
        types = {
            name: (
                StringType()
                if kind is TIME and name in times_as_text
                else kind.declared
            )
            for name, kind in self.columns.items()
        }
        return types | {alias: types[name] for alias, name in self.aliases.items()}

    def conform(
        self, frame: DataFrame, source: str, time_formats: Mapping[str, str]
    ) -> DataFrame:
        """Check and convert the known columns. Absent optional ones are null; others stay.

        ``time_formats`` has the format of each time column whose text is not ISO.
        """
        for alias, name in self.aliases.items():
            if alias in frame.columns and name not in frame.columns:
                frame = frame.withColumnRenamed(alias, name)
        stored = {column.name: column.dataType for column in frame.schema}
        if missing := [name for name in self.required if name not in stored]:
            raise SourceError(f"Source {source} lacks the columns {', '.join(missing)}")
        changes = {}
        for name, kind in self.columns.items():
            if name not in stored:
                changes[name] = lit(None).cast(kind.declared.simpleString())
            elif kind is TIME and isinstance(stored[name], StringType):
                changes[name] = _parse_timestamp(col(name), time_formats.get(name))
            elif stored[name] != kind.declared and not isinstance(
                stored[name], kind.kept
            ):
                changes[name] = _convert_column(source, name, stored[name], kind)
        return frame.withColumns(changes) if changes else frame


def _convert_column(
    source: str, name: str, stored: DataType, kind: ColumnType
) -> Column:
    for accepted, conversion in kind.converted.items():
        if isinstance(stored, accepted):
            return conversion(col(name))
    raise SourceError(
        f"Column {name} of source {source} must be {kind.description}, not {stored.simpleString()}"
    )


ADVANCES = TableSchema(
    {
        "request_id": KEY,
        "user_id": KEY,
        "amount": RAW_AMOUNT,
        "underwritten_at": TIME,
        "disbursed_at": RAW_TIME,
    }
)
LABELS = TableSchema({"advance_id": KEY, "repaid_full_30d": FLAG})
DATED_LABELS = TableSchema({**LABELS.required, "labelled_at": TIME})
APPLICATIONS = TableSchema({"user_id": KEY, "created_at": TIME})
BALANCES = TableSchema(
    {
        "user_id": KEY,
        "updated_at": TIME,
        "available_balance": NUMBER,
        "current_balance": NUMBER,
    },
    optional={"snapshot_id": KEY},
)
TRANSACTIONS = TableSchema(
    {"id": KEY, "user_id": KEY, "txn_date": TIME, "amount": NUMBER},
    optional={"received_at": TIME, "description": TEXT, "category": TEXT},
    aliases={"date": "txn_date"},
)
SCORES = TableSchema(
    {"advance_id": KEY, "model_name": TEXT, "scored_at": TIME, "score": NUMBER}
)
