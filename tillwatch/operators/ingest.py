"""Typing of the raw inputs: shop codes padded, dates, times and booleans parsed.

The loaders are projections, so they fuse into the scan's code-generated stage
and add no shuffle. A malformed non-NULL date, time or boolean raises an error
when the value is evaluated; ``validate_typed`` forces that check for every
column before a table is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import (
    is_bool_text,
    is_date_text,
    is_time_text,
    local_datetime,
    malformed,
    pad_code,
    strict_bool,
    strict_date,
    strict_time,
)


def load_shop_dimensions(raw: DataFrame) -> DataFrame:
    """Typed shop list: the shop code padded to three characters."""
    return raw.select(
        pad_code("store_number").alias("store_number"),
        F.col("shop_name"),
        F.col("region"),
        F.col("format"),
    )


def load_transactions(raw: DataFrame) -> DataFrame:
    """Typed till sales; one row per raw row, repeats kept."""
    return raw.select(
        F.col("transaction_id"),
        pad_code("store_number").alias("store_number"),
        strict_date("transaction_date").alias("transaction_date"),
        strict_time("transaction_time").alias("transaction_time"),
        local_datetime("transaction_date", "transaction_time").alias("transaction_datetime"),
        F.col("user_id"),
        F.col("category"),
        strict_bool("id_check_complete").alias("id_check_complete"),
        strict_bool("id_check_passed").alias("id_check_passed"),
        F.col("loaded_at"),
    )


def load_test_purchases(raw: DataFrame) -> DataFrame:
    """Typed mystery-shopper visits; one row per raw row, repeats kept."""
    return raw.select(
        F.col("test_purchase_id"),
        pad_code("store_number").alias("store_number"),
        strict_date("test_purchase_date").alias("test_purchase_date"),
        strict_time("test_purchase_time").alias("test_purchase_time"),
        local_datetime("test_purchase_date", "test_purchase_time").alias("test_purchase_datetime"),
        F.col("user_id"),
        F.col("category"),
        strict_bool("test_purchase_pass").alias("test_purchase_pass"),
        F.col("loaded_at"),
    )


# Raw columns that must parse, by table: (column, kind).
PARSED_COLUMNS = {
    "shop_dimensions": (),
    "transactions": (
        ("transaction_date", "date"),
        ("transaction_time", "time"),
        ("id_check_complete", "boolean"),
        ("id_check_passed", "boolean"),
    ),
    "test_purchases": (
        ("test_purchase_date", "date"),
        ("test_purchase_time", "time"),
        ("test_purchase_pass", "boolean"),
    ),
}

_VALID = {"date": is_date_text, "time": is_time_text, "boolean": is_bool_text}


def malformed_value(table: str) -> F.Column:
    """True for a raw row holding a non-NULL value that does not parse."""
    cond = F.lit(False)
    for name, kind in PARSED_COLUMNS[table]:
        cond = cond | malformed(name, _VALID[kind](F.col(name)))
    return cond


def validate_typed(raw: DataFrame, table: str) -> None:
    """Raise ValueError if any raw value of ``table`` would not parse.

    Run before replacing a stored table, so that a bad input replaces nothing.
    Reads only the parsed columns, in one counting job; an example bad row is
    fetched only when there is one.
    """
    if not PARSED_COLUMNS[table]:
        return
    cond = malformed_value(table)
    bad = raw.agg(F.count_if(cond).alias("bad")).first()["bad"]
    if bad:
        example = raw.where(cond).limit(1).collect()[0].asDict()
        raise ValueError(f"raw {table} holds {bad} row(s) with a malformed value, e.g. {example}")
