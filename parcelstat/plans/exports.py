"""From CSV exports of the source tables to a data folder that every job can read.

An export is a folder of headed CSV files (or one file) per table, ``<table>.csv``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstat.plans import analysis
from parcelstat.plans.common import AsOf
from parcelstat.schemas import SOURCE_TABLES
from parcelstat.session import scratch_path
from parcelstat.sources.csv import column_types, read_csv_text
from parcelstat.sources.tables import MissingTablesError, SchemaMismatchError


def export_path(export_dir: str, name: str) -> str:
    return f"{export_dir.rstrip('/')}/{name}.csv"


def exported_tables(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """The six exports with all values as text; one error names all that are absent, before rows are read."""
    paths = {name: export_path(export_dir, name) for name in SOURCE_TABLES}
    missing = []
    for name, path in paths.items():
        try:
            spark.read.text(path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(name)
    if missing:
        raise MissingTablesError(missing, paths)
    return {name: read_csv_text(spark, path) for name, path in paths.items()}


def export_column_types(spark: SparkSession, export_dir: str) -> DataFrame:
    """Type and missing values of every column of the six exports, found from all values."""
    found = [
        column_types(text).select(F.lit(name).alias("table_name"), "position", "column_name", "inferred_type", "null_count", "row_count")
        for name, text in exported_tables(spark, export_dir).items()
    ]
    return reduce(DataFrame.unionAll, found)


def _fits(inferred: str, digits: int, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.StringType):
        return True
    if isinstance(wanted, T.TimestampNTZType):
        return inferred == "timestamp"
    if isinstance(wanted, T.DecimalType):
        return inferred in ("bigint", "double") and digits <= wanted.scale
    return inferred == "bigint"


def import_exports(spark: SparkSession, export_dir: str, data_dir: str) -> str:
    """Writes the six exports as typed tables into ``data_dir``, for any job to read.

    The types that the values have must suit what the jobs compute with; if not, one error per table names the columns.
    Money stays exact, and times are taken as written, in whatever zone the session is.
    """
    for name, text in exported_tables(spark, export_dir).items():
        types = {r["column_name"]: r for r in column_types(text).collect()}
        problems, columns = [], []
        for field in SOURCE_TABLES[name].fields:
            found = types.get(field.name)
            if found is None:
                problems.append(f"column {field.name} is absent")
            elif found["null_count"] < found["row_count"] and not _fits(found["inferred_type"], found["fraction_digits"], field.dataType):
                problems.append(f"column {field.name} holds {found['inferred_type']} values, expected {field.dataType.simpleString()}")
            else:
                columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        if problems:
            raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
        text.select(*columns).write.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return data_dir


def analysis_from_exports(spark: SparkSession, export_dir: str, as_of: AsOf = None, report_path: str | None = None) -> DataFrame:
    """The training table from CSV exports; the report of the delay test on the same data is written to ``report_path``
    (default: a fresh folder under the shared checkpoint folder)."""
    data_dir = import_exports(spark, export_dir, scratch_path(spark, "imported"))
    analysis.delay_impact_report(spark, data_dir, as_of).write.parquet(report_path or scratch_path(spark, "delay-report"))
    return analysis.training_table(spark, data_dir, as_of)
