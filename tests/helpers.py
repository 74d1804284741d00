"""Builders of small raw inputs for hand-computed test cases.

All shop codes, cashier ids and dates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import ingest
from tillwatch.sources.raw import RAW_COLUMNS, raw_schema

_ids = itertools.count(1)

TX_DEFAULTS = {
    "transaction_id": None,
    "store_number": "001",
    "transaction_date": "2024-06-01",
    "transaction_time": "12:00:00",
    "user_id": "U1",
    "category": "alcohol",
    "id_check_complete": "false",
    "id_check_passed": None,
    "loaded_at": dt.datetime(2024, 6, 2, 3, 0, 0),
}

TP_DEFAULTS = {
    "test_purchase_id": None,
    "store_number": "001",
    "test_purchase_date": "2024-06-01",
    "test_purchase_time": "12:00:00",
    "user_id": "U1",
    "category": "alcohol",
    "test_purchase_pass": "true",
    "loaded_at": dt.datetime(2024, 6, 5, 9, 0, 0),
}

SHOP_DEFAULTS = {"store_number": "001", "shop_name": "Shop", "region": "North", "format": "Local"}


def _rows(table: str, defaults: dict, rows: list[dict], id_col: str | None, prefix: str) -> list[tuple]:
    out = []
    for r in rows:
        full = {**defaults, **r}
        if id_col and id_col not in r:
            full[id_col] = f"{prefix}{next(_ids):09d}"
        out.append(tuple(full[c] for c in RAW_COLUMNS[table]))
    return out


def raw_tx(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_rows("transactions", TX_DEFAULTS, rows, "transaction_id", "T"), raw_schema("transactions"))


def raw_tp(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_rows("test_purchases", TP_DEFAULTS, rows, "test_purchase_id", "TP"), raw_schema("test_purchases"))


def raw_shops(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_rows("shop_dimensions", SHOP_DEFAULTS, rows, None, ""), raw_schema("shop_dimensions"))


def tx(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return ingest.load_transactions(raw_tx(spark, rows))


def tp(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return ingest.load_test_purchases(raw_tp(spark, rows))


def shops(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return ingest.load_shop_dimensions(raw_shops(spark, rows))


def cashier(user: str, checks: int, total: int, store: str = "001", category: str = "alcohol",
            passes: int | None = None, date: str = "2024-06-01", outcome: str | None = "false") -> list[dict]:
    """``total`` sales of one cashier, ``checks`` of them with a completed ID check.

    ``passes`` of the completed checks pass (all of them when None).
    """
    passes = checks if passes is None else passes
    rows = []
    for i in range(total):
        done = i < checks
        rows.append(
            {
                "store_number": store,
                "user_id": user,
                "category": category,
                "transaction_date": date,
                "id_check_complete": ("true" if done else outcome),
                "id_check_passed": ("true" if i < passes else "false") if done else None,
            }
        )
    return rows


def by_key(df: DataFrame, *keys: str) -> dict:
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}
