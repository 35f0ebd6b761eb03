"""Readers for source tables in Parquet folders, a Spark catalog or a JDBC database."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from parcelspec.functions.arithmetic import AMOUNT
from parcelspec.session import run_concurrently
from parcelspec.sources.schemas import SCHEMAS

# Postal statement headers that still differ from the schema's column name after normalization.
HEADER_ALIASES = {"transaction_date_gmt": "transaction_date"}

_SPLIT_OPTIONS = ("partitionColumn", "lowerBound", "upperBound", "numPartitions")


class SchemaError(ValueError):
    """Raised when a source table is missing a required column."""


def normalize_column_name(header: str) -> str:
    """Convert a header to a column name, e.g. `Weight (lb)` or `Weight_(lb)` to `weight_lb`."""
    name = "_".join(re.findall("[a-z0-9]+", header.lower()))
    return HEADER_ALIASES.get(name, name)


def require_columns(table: str, columns: Iterable[str]) -> None:
    """Raise `SchemaError` for missing columns, which a file reader would silently fill with nulls."""
    present = {name.lower() for name in columns}
    missing = [name for name in SCHEMAS[table].names if name not in present]
    if missing:
        raise SchemaError(f"table {table} lacks the columns {', '.join(missing)}")


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select and cast the columns in the table's schema, widening all decimals to `AMOUNT`."""
    casts = []
    for column in SCHEMAS[table]:
        data_type = (
            AMOUNT if isinstance(column.dataType, DecimalType) else column.dataType
        )
        casts.append(
            f"CAST({column.name} AS {data_type.simpleString()}) AS {column.name}"
        )
    return df.selectExpr(*casts)


class Tables(ABC):
    """Source tables accessed by name. Each table is opened and validated on first access."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = conform_to_schema(table, self._open(table))
        return self._opened[table]

    def check(self, *tables: str) -> None:
        """Open the tables concurrently up front to fail fast on missing columns."""
        run_concurrently(
            self.spark, (partial(self.__getitem__, table) for table in tables)
        )

    @abstractmethod
    def _open(self, table: str) -> DataFrame:
        """Return the table with at least its required columns, or raise `SchemaError`."""


class ParquetTables(Tables):
    """Tables stored as `<folder>/<table>.parquet`, each a file or an optionally partitioned folder."""

    def __init__(self, spark: SparkSession, folder: str | PathLike) -> None:
        super().__init__(spark)
        self.folder = folder

    def _open(self, table: str) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        require_columns(table, self.spark.read.parquet(path).columns)
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)


@dataclass(frozen=True)
class ExternalTable:
    """Location and reader settings of a source table in an external system.

    Attributes:
        name: Table name in the external system.
        renames: Source-to-schema column mapping, for names that `normalize_column_name` cannot resolve.
        options: Reader options. A JDBC table requires either `partitionColumn`, or `numPartitions=1`
            to allow reading the whole table in a single task.
    """

    name: str
    renames: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)


class CatalogTables(Tables):
    """Tables or views in the session catalog. Tables not in `locations` are looked up by their own name."""

    def __init__(
        self, spark: SparkSession, locations: Mapping[str, ExternalTable] | None = None
    ) -> None:
        super().__init__(spark)
        self.locations = locations or {}

    def _open(self, table: str) -> DataFrame:
        location = self.locations.get(table, ExternalTable(table))
        df = self._load(location)
        column_names = [
            location.renames.get(name, normalize_column_name(name))
            for name in df.columns
        ]
        require_columns(table, column_names)
        return df.toDF(*column_names)

    def _load(self, location: ExternalTable) -> DataFrame:
        return self.spark.read.options(**location.options).table(location.name)


class JdbcTables(CatalogTables):
    """Tables read over JDBC. `connection` holds Spark's JDBC options, such as `url` and `user`.

    Reads are range-partitioned on the partition column, with one partition per core by default.
    Missing bounds are queried from the database.
    """

    def __init__(
        self,
        spark: SparkSession,
        connection: Mapping[str, str],
        locations: Mapping[str, ExternalTable] | None = None,
    ) -> None:
        super().__init__(spark, locations)
        self.connection = connection

    def _load(self, location: ExternalTable) -> DataFrame:
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.connection,
            **location.options,
        }
        partitioning = {
            name: options.pop(name) for name in _SPLIT_OPTIONS if name in options
        }
        column = partitioning.get("partitionColumn")
        if column is None and str(partitioning.get("numPartitions")) != "1":
            raise ValueError(
                f"give {location.name} a partitionColumn, or numPartitions=1 if it is small"
            )
        if column is not None:
            partitioning.setdefault(
                "numPartitions", str(self.spark.sparkContext.defaultParallelism)
            )
            if not {"lowerBound", "upperBound"} <= partitioning.keys():
                bounds_query = f"SELECT min({column}) AS low, max({column}) AS high FROM {location.name}"
                low, high = self._read(**options, query=bounds_query).first()
                # Skip partitioning for an empty or all-null column: placeholder bounds would have to match its type.
                partitioning = (
                    {}
                    if low is None
                    else {"lowerBound": str(low), "upperBound": str(high)}
                    | partitioning
                )
        return self._read(**options, **partitioning, dbtable=location.name)

    def _read(self, **options: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**options).load()


Source = str | PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Wrap a folder path in `ParquetTables`, or return an existing `Tables` instance unchanged."""
    return source if isinstance(source, Tables) else ParquetTables(spark, source)
