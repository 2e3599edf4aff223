"""Bind stored tables to declared schemas, by column name.

A table is read with the schema stored in its files (Parquet footers only, no
rows), every declared column is looked up by name and checked for a
compatible type, and only the declared columns are selected so that the scan
reads nothing else (the projection reaches the Parquet ``ReadSchema``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstat.schemas import ALL_TABLES
from parcelstat.session import table_path


class MissingTablesError(FileNotFoundError):
    """Raised once, naming every absent table, before any row is read."""

    def __init__(self, missing: list[str], locations: Mapping[str, str]):
        self.missing = list(missing)
        where = ", ".join(f"{name} ({locations[name]})" for name in self.missing)
        super().__init__(f"missing input tables: {where}")


class SchemaMismatchError(ValueError):
    """A declared column is absent from a table or has an incompatible type."""


# Widenings accepted when binding a stored column to a declared type.
_WIDENINGS = {
    (T.ByteType, T.ShortType), (T.ByteType, T.IntegerType), (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType), (T.ShortType, T.LongType),
    (T.IntegerType, T.LongType),
    (T.FloatType, T.DoubleType),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    return (type(stored), type(declared)) in _WIDENINGS


def bind_schema(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, checking their types.

    Columns of ``df`` that the schema does not declare are dropped.  A
    declared column that is missing or of an incompatible type raises
    :class:`SchemaMismatchError`; accepted widenings are cast.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems, columns = [], []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"column {field.name} is absent")
            continue
        have = stored[field.name]
        if not _compatible(have, field.dataType):
            problems.append(
                f"column {field.name} is {have.simpleString()}, expected {field.dataType.simpleString()}"
            )
            continue
        col = F.col(field.name)
        columns.append(col if have == field.dataType else col.cast(field.dataType).alias(field.name))
    if problems:
        raise SchemaMismatchError(f"{table}: " + "; ".join(problems))
    return df.select(*columns)


def _is_missing_path(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    try:
        return (condition() if condition else None) == "PATH_NOT_FOUND"
    except Exception:
        return "PATH_NOT_FOUND" in str(err)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, name: str = "table", fmt: str = "parquet"
) -> DataFrame:
    """Read one stored table and bind it to ``schema`` by column name."""
    try:
        raw = spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise MissingTablesError([name], {name: path}) from err
        raise
    return bind_schema(raw, schema, name)


def load_tables(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    schemas: Mapping[str, T.StructType] | None = None,
    register: bool = False,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Bind several tables of ``data_dir`` at once.

    Every table is resolved first; if any is absent, one
    :class:`MissingTablesError` names them all.  Only footers are read, so
    the failure comes before any row is touched.  With ``register`` each
    table also becomes a temporary view under its own name.
    """
    schemas = schemas or ALL_TABLES
    names = list(names)
    locations = {n: table_path(data_dir, n) for n in names}
    raw, missing = {}, []
    for name in names:
        try:
            raw[name] = spark.read.format(fmt).load(locations[name])
        except AnalysisException as err:
            if not _is_missing_path(err):
                raise
            missing.append(name)
    if missing:
        raise MissingTablesError(missing, locations)
    tables = {n: bind_schema(raw[n], schemas[n], n) for n in names}
    if register:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return tables


def stream_source_path(path: str) -> str:
    """A file-stream source watches folders; a single-file table is matched by glob.

    Wrapping the last character in a one-letter class (``x.parquet`` becomes
    ``x.parque[t]``) makes the path a glob that matches only itself, which the
    file source accepts for files and folders alike.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Open a stored table as a file stream with an explicit schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_source_path(path))
