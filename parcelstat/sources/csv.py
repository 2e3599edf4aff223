"""CSV export and import of tables, surviving quotes, line breaks, BOMs and padding.

Export: one UTF-8 file per partition, each starting with a byte-order mark
and a header row; fields with commas, quotes or line breaks are quoted with
inner quotes doubled; NULL is an empty unquoted field and the empty string
an empty quoted one; spaces are kept; timestamps use a fixed pattern.

Import: every column is read as text by header name (a BOM on the first
name is ignored), then the declared columns are selected by name and cast.
A declared column missing from the header is an error, extra columns are
ignored, and a value that does not parse as its declared type fails the
read instead of turning into NULL.  All files of a table must have the same
header; one with other names or another order fails the read.

Without a schema: :func:`read_csv_text` keeps every value as text and binds each
file by its own header, so files may order their columns differently;
:func:`column_types` then finds the types from all values.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstat.sources.tables import SchemaMismatchError

BOM = "﻿"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# On import, an empty unquoted field is first mapped to this marker and then
# to NULL, so that a quoted empty field can stay an empty string.
_NULL_MARK = "\u0001"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def write_csv_export(df: DataFrame, path: str, timestamp_format: str = TIMESTAMP_FORMAT, bom: bool = True,
                     mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV files under ``path``."""
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (
        out.write.mode(mode)
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )


def _reader(spark: SparkSession) -> DataFrameReader:
    """Reads fields as they are written: only an empty field without quotes is NULL."""
    return (
        spark.read.options(**_COMMON)
        .option("inferSchema", "false")
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
    )


def _parse(raw: Column, dtype: T.DataType, timestamp_format: str) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return F.try_to_timestamp(raw, F.lit(timestamp_format))
    return raw.try_cast(dtype)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   timestamp_format: str = TIMESTAMP_FORMAT, multi_line: bool = True) -> DataFrame:
    """Read headed CSV files and bind them to ``schema`` by column name.

    ``multi_line`` lets quoted fields span lines; each file is then read by
    one task, so exports should come as several files to read in parallel.
    """
    raw = (
        _reader(spark)
        .option("multiLine", "true" if multi_line else "false")
        .option("enforceSchema", "false")
        .csv(path)
    )
    renamed = raw.toDF(*[c[len(BOM):] if c.startswith(BOM) else c for c in raw.columns])
    missing = [f.name for f in schema.fields if f.name not in renamed.columns]
    if missing:
        raise SchemaMismatchError(f"{path}: columns absent from the header: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        src = F.col(field.name)
        parsed = _parse(src, field.dataType, timestamp_format)
        bad = src.isNotNull() & parsed.isNull()
        message = F.concat(
            F.lit(f"{path}: column {field.name} holds a value that is not {field.dataType.simpleString()}: "), src
        )
        if isinstance(field.dataType, T.TimestampNTZType):
            # Read as written: by way of an instant, hours that the session's zone skips would shift.
            parsed = F.to_timestamp_ntz(src, F.lit(timestamp_format))
        cols.append(F.when(bad, F.raise_error(message)).otherwise(parsed).cast(field.dataType).alias(field.name))
    return renamed.select(*cols)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All values of headed CSV files as text, in one pass over the files.

    Each file is bound by its own header. Files may order the columns differently; one without a column that another has
    fails the read. A file is read by one task from its start, as quoted fields may span lines, so its header is the first
    row that the task sees of it.
    """
    raw = _reader(spark).option("header", "false").option("multiLine", "true").csv(path)
    first = raw.first()
    if first is None:
        raise SchemaMismatchError(f"{path}: no header")
    names = [x.removeprefix(BOM) for x in first]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, order = None, []
        for batch in batches:
            start = 0
            for end in pc.run_end_encode(batch["__file"]).run_ends.to_pylist():
                if batch["__file"][start].as_py() != file:
                    file = batch["__file"][start].as_py()
                    header = [(x.as_py() or "").removeprefix(BOM) for x in (c[start] for c in batch.columns[:-1])]
                    if sorted(header) != sorted(names):
                        raise SchemaMismatchError(f"{file}: the header {header} has other columns than {names}")
                    order = [header.index(x) for x in names]
                    start += 1
                yield pa.RecordBatch.from_arrays([batch[k].slice(start, end - start) for k in order], names)
                start = end

    schema = T.StructType([T.StructField(x, T.StringType()) for x in names])
    return raw.select("*", F.col("_metadata.file_path").alias("__file")).mapInArrow(rows, schema)


# Whole and decimal numbers without needless leading zeros, which codes may have, and times.
_WHOLE = r"\A-?(0|[1-9][0-9]*)\z"
_DECIMAL = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def column_types(text: DataFrame) -> DataFrame:
    """The type of each column of ``text`` (all strings), from all of its values, in one aggregation.

    One row per column: position (from 1), column_name, inferred_type, null_count, row_count, and fraction_digits, the most
    digits behind a decimal point. The type is the first of bigint, double, timestamp and string that every value fits.
    Padded values and numbers with needless leading zeros are strings; so is a column without values.
    """
    found = []
    for i, name in enumerate(text.columns):
        raw = F.col(f"`{name}`")
        fits = {
            "bigint": raw.rlike(_WHOLE) & raw.try_cast("bigint").isNotNull(),
            "double": raw.rlike(_DECIMAL),
            "timestamp": raw.rlike(_TIME) & raw.try_cast("timestamp_ntz").isNotNull(),
        }
        kind = F.coalesce(*[F.when(F.min(F.when(raw.isNotNull(), test)), F.lit(x)) for x, test in fits.items()], F.lit("string"))
        digits = F.max(F.when(fits["double"], F.length(F.regexp_extract(raw, r"\.([0-9]+)\z", 1))))
        found.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), kind.alias("inferred_type"),
            (F.count(F.lit(1)) - F.count(raw)).alias("null_count"), F.count(F.lit(1)).alias("row_count"),
            F.coalesce(digits, F.lit(0)).alias("fraction_digits"),
        ))
    return text.agg(F.array(*found).alias("found")).select(F.inline("found"))
