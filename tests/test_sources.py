"""Table binding by name, missing-table errors, and the CSV round trip."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from parcelstat.plans.analysis import load_source_tables
from parcelstat.schemas import ORDER_REVIEWS, SOURCE_TABLES
from parcelstat.sources.csv import BOM, read_csv_table, write_csv_export
from parcelstat.sources.tables import MissingTablesError, SchemaMismatchError, bind_schema, load_tables


def test_load_source_tables_counts_every_row(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in load_source_tables(spark, sf001).collect()}
    assert set(counts) == set(SOURCE_TABLES)
    for name, n in counts.items():
        assert n == spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).count()
    assert spark.table("shop_orders").count() == counts["shop_orders"]


def test_missing_tables_are_named_together(spark, sf001, scratch):
    os.symlink(os.path.join(sf001, "shop_orders.parquet"), os.path.join(scratch, "shop_orders.parquet"))
    with pytest.raises(MissingTablesError) as err:
        load_tables(spark, scratch, SOURCE_TABLES)
    assert set(err.value.missing) == set(SOURCE_TABLES) - {"shop_orders"}


def test_bind_schema_checks_names_and_types(spark):
    df = spark.createDataFrame([("a", 1, "x")], "order_id string, review_score int, extra string")
    with pytest.raises(SchemaMismatchError):
        bind_schema(df, ORDER_REVIEWS, "order_reviews")
    wrong = spark.createDataFrame([("a", "1")], "order_id string, review_score string")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("review_score", T.IntegerType())])
    with pytest.raises(SchemaMismatchError):
        bind_schema(wrong, schema)
    ok = spark.createDataFrame([(1, "a", 2)], "review_score int, order_id string, extra int")
    assert bind_schema(ok, schema).columns == ["order_id", "review_score"]


T0 = dt.datetime(2023, 5, 1, 12, 30, 15, 123456)

# Made-up review texts for the test, chosen to stress CSV quoting.
NASTY = [
    ("r1", "o1", 5, None, "plain", T0, T0),
    ("r2", "o2", None, "", 'quote " inside, and comma', T0, None),
    ("r3", "o3", 1, "  padded  ", "line one\r\nline two\nline three", T0, T0),
    ("r4", "o4", 3, "émoji 😀", "  ", T0, T0),
    ("r4", "o4", 3, "émoji 😀", "  ", T0, T0),
    ("0123", "o5", 2, "ação", '"', T0, T0),
]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(NASTY, ORDER_REVIEWS).repartition(2)
    path = os.path.join(scratch, "reviews")
    write_csv_export(df, path)
    first = sorted(f for f in os.listdir(path) if f.endswith(".csv"))[0]
    with open(os.path.join(path, first), encoding="utf-8") as fh:
        assert fh.read(1) == BOM
    back = read_csv_table(spark, path, ORDER_REVIEWS)
    assert back.schema == ORDER_REVIEWS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(NASTY, key=str)


def test_csv_missing_column_and_bad_timestamp(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    header = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date\n"
    with open(os.path.join(path, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "r1,o1,5,,,2023-01-01 00:00:00.000000\n")
    with pytest.raises(SchemaMismatchError):
        read_csv_table(spark, path, ORDER_REVIEWS)
    path2 = os.path.join(scratch, "bad2")
    os.makedirs(path2)
    with open(os.path.join(path2, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(header.strip() + ",review_answer_timestamp,extra\n"
                 + "r1,o1,5,,,2023-13-45 00:00:00.000000,2023-01-01 00:00:00.000000,x\n")
    with pytest.raises(Exception, match="review_creation_date"):
        read_csv_table(spark, path2, ORDER_REVIEWS).collect()


def test_csv_times_are_read_as_written_in_any_zone(spark, scratch):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("at", T.TimestampNTZType())])
    # A time that clocks in New York skipped.
    rows = [("a", dt.datetime(2023, 3, 12, 2, 30)), ("b", None)]
    write_csv_export(spark.createDataFrame(rows, schema), scratch)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, read_csv_table(spark, scratch, schema).collect())) == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_csv_files_with_different_headers_are_refused(spark, scratch):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "a", "b")])
    for name, text in (("1.csv", "id,a,b\n1,x,y\n"), ("2.csv", "id,b,a\n2,y,x\n")):
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_table(spark, scratch, schema).collect()
