"""Reading the three raw inputs.

Raw inputs are all text, as the tills and auditors deliver them; typing is the
loaders' job (``tillwatch.operators.ingest``). Columns are always selected by
name, never by position, so a file with reordered columns reads the same.
Only the arrival time ``loaded_at`` is a timestamp.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHOP_COLUMNS = ("store_number", "shop_name", "region", "format")
TRANSACTION_COLUMNS = (
    "transaction_id",
    "store_number",
    "transaction_date",
    "transaction_time",
    "user_id",
    "category",
    "id_check_complete",
    "id_check_passed",
    "loaded_at",
)
TEST_PURCHASE_COLUMNS = (
    "test_purchase_id",
    "store_number",
    "test_purchase_date",
    "test_purchase_time",
    "user_id",
    "category",
    "test_purchase_pass",
    "loaded_at",
)

RAW_COLUMNS = {
    "shop_dimensions": SHOP_COLUMNS,
    "transactions": TRANSACTION_COLUMNS,
    "test_purchases": TEST_PURCHASE_COLUMNS,
}


def raw_schema(table: str) -> T.StructType:
    """Schema of a raw table: every column text except loaded_at."""
    return T.StructType(
        [
            T.StructField(c, T.TimestampType() if c == "loaded_at" else T.StringType(), True)
            for c in RAW_COLUMNS[table]
        ]
    )


def _project(df: DataFrame, table: str) -> DataFrame:
    cols = []
    present = set(df.columns)
    for c in RAW_COLUMNS[table]:
        if c not in present:
            if c == "loaded_at":
                # A CSV export without arrival times: the load time is unknown.
                cols.append(F.lit(None).cast("timestamp").alias(c))
                continue
            raise ValueError(f"raw {table} input lacks column {c!r}")
        kind = "timestamp" if c == "loaded_at" else "string"
        cols.append(F.col(c).cast(kind).alias(c))
    return df.select(*cols)


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_raw_table(spark: SparkSession, data_dir: str, table: str, check_columns: bool = False) -> DataFrame:
    """A raw table stored as Parquet in ``data_dir`` (``<table>.parquet``).

    Columns bind by name. By default the raw schema is given, so no file footer
    is read; a column missing from the files would then read as NULL. With
    ``check_columns`` the delivered schema is read and a missing column raises
    ValueError - the loads use this.
    """
    path = table_path(data_dir, table)
    if check_columns:
        return _project(spark.read.parquet(path), table)
    return spark.read.schema(raw_schema(table)).parquet(path)


def _read_csv(
    spark: SparkSession, path: str | list[str], schema: T.StructType | None = None, multiline: bool = True
) -> DataFrame:
    reader = spark.read.options(
        header=True,
        inferSchema=False,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
        multiLine=multiline,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return (reader.schema(schema) if schema else reader).csv(path)


def read_raw_csv(spark: SparkSession, path: str, table: str, multiline: bool = False) -> DataFrame:
    """A raw table delivered as a headered CSV file or folder.

    Every field is read as text (no schema inference, which would strip the
    leading zeros of shop codes), an empty field is NULL, doubled quotes inside
    a quoted field are one quote, and a malformed line fails the read, as does a
    file of a folder whose header differs from the others'. Set
    ``multiline`` when quoted fields may hold line breaks; each file is then
    read by one task instead of being split.
    """
    return _project(_read_csv(spark, path, multiline=multiline), table)


def _csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in the first line of a CSV file; none for an empty file."""
    return tuple(spark.read.options(header=True, escape='"', multiLine=True).csv(path).columns)


def read_csv_deliveries(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw table delivered as headered CSV files whose columns may come in different orders.

    ``path`` is a file, a folder or a pattern. Files with equal headers are read by one
    scan, whose columns bind by name, and the scans are joined into one table. Every
    field is text and survives unchanged, line breaks, quotes, outer spaces and leading
    zeros included; an empty field is NULL. Empty files hold no rows. A file that
    lacks a column raises ValueError, and a malformed line fails the read.

    The first line of each file is read beforehand. As quoted fields may hold line
    breaks, a file is read by one task, so large deliveries should come in many files.
    """
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:  # each waits for the first line of one file
        headers = pool.map(lambda f: _csv_header(spark, f), files)
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        groups.setdefault(header, []).append(file)
    groups.pop((), None)
    rows = spark.createDataFrame([], raw_schema(table))
    for header, own in groups.items():
        try:
            rows = rows.unionByName(_project(_read_csv(spark, own, T.StructType([T.StructField(c, T.StringType()) for c in header])), table))
        except ValueError as error:
            raise ValueError(f"{error}: {own[0]}") from error
    return rows


def read_raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The raw shop list, transactions and test purchases of ``data_dir``."""
    return (
        read_raw_table(spark, data_dir, "shop_dimensions"),
        read_raw_table(spark, data_dir, "transactions"),
        read_raw_table(spark, data_dir, "test_purchases"),
    )
