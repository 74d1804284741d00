"""Data-quality jobs: orphans, load audit, validation, duplicates and profiles.

Joins against the shop list use its distinct padded codes (bounded by the
three-character code space), which Spark broadcasts by measured size. Joins
against the cashiers of the sales feed use its distinct user_ids, which grow
with the data, so they are left to a shuffle join or AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import count_true, pad_code, utc_date
from tillwatch.operators.ingest import malformed_value
from tillwatch.sources.raw import RAW_COLUMNS


def shop_codes(shops: DataFrame) -> DataFrame:
    """Distinct non-NULL padded codes of the typed shop list."""
    return shops.where(F.col("store_number").isNotNull()).select("store_number").distinct()


def with_known_shop(df: DataFrame, shops: DataFrame, code: F.Column | None = None, name: str = "known_shop") -> DataFrame:
    """Adds a boolean: the (padded) code equals some padded shop code; false for NULL."""
    code = F.col("store_number") if code is None else code
    marks = shop_codes(shops).select(F.col("store_number").alias("_code"), F.lit(True).alias("_known"))
    joined = df.join(marks, code == F.col("_code"), "left")
    return joined.select(*df.columns, F.coalesce(F.col("_known"), F.lit(False)).alias(name))


def orphan_transactions(tx: DataFrame, shops: DataFrame) -> DataFrame:
    """Typed sales whose shop code matches no listed shop, NULL codes included."""
    return tx.join(shop_codes(shops), "store_number", "left_anti").select(*tx.columns)


def tests_at_unknown_shops(tests: DataFrame, shops: DataFrame) -> DataFrame:
    """Typed visits whose shop code matches no listed shop, NULL codes included."""
    return tests.join(shop_codes(shops), "store_number", "left_anti").select(*tests.columns)


def tests_by_unknown_cashiers(tests: DataFrame, tx: DataFrame) -> DataFrame:
    """Typed visits whose cashier is NULL or has no sale in any shop."""
    sellers = tx.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return tests.join(sellers, "user_id", "left_anti").select(*tests.columns)


def load_audit(shops: DataFrame, tx: DataFrame, tests: DataFrame) -> DataFrame:
    """Five labelled row counts of the typed tables, as printed after a load."""
    tx_counts = with_known_shop(tx.select("store_number", "id_check_complete"), shops).agg(
        F.count(F.lit(1)).alias("transactions"),
        count_true("id_check_complete").alias("checks"),
        count_true(~F.col("known_shop")).alias("orphans"),
    )
    shop_count = shops.agg(F.count(F.lit(1)).alias("shops"))
    test_count = tests.agg(F.count(F.lit(1)).alias("tests"))
    one_row = shop_count.crossJoin(tx_counts).crossJoin(test_count)
    labelled = [
        ("shop_dimensions", "shops"),
        ("transactions", "transactions"),
        ("  -> check rows", "checks"),
        ("  -> orphaned stores", "orphans"),
        ("test_purchases", "tests"),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("table_name"), F.col(c).cast("bigint").alias("row_count"))
            for label, c in labelled
        ]
    )
    return one_row.select(F.inline(rows))


def _reasons(rules: list[tuple[str, F.Column]]) -> F.Column:
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def validate_transactions(raw_tx: DataFrame, shops: DataFrame) -> DataFrame:
    """Raw sales breaking a validity rule, each with the sorted names of its broken rules."""
    known = with_known_shop(raw_tx, shops, pad_code("store_number"))
    c = F.col
    rules = [
        ("null_transaction_id", c("transaction_id").isNull()),
        ("null_store_number", c("store_number").isNull()),
        ("null_user_id", c("user_id").isNull()),
        ("null_transaction_date", c("transaction_date").isNull()),
        ("null_transaction_time", c("transaction_time").isNull()),
        ("null_category", c("category").isNull()),
        ("null_check_complete", c("id_check_complete").isNull()),
        ("unknown_store", c("store_number").isNotNull() & ~c("known_shop")),
        ("outcome_without_check", c("id_check_passed").isNotNull() & (F.lower(c("id_check_complete")) == "false")),
        ("check_without_outcome", (F.lower(c("id_check_complete")) == "true") & c("id_check_passed").isNull()),
        ("malformed_value", malformed_value("transactions")),
    ]
    out = known.select(*RAW_COLUMNS["transactions"], _reasons(rules).alias("reasons"))
    return out.where(F.size("reasons") > 0)


def validate_test_purchases(raw_tests: DataFrame, shops: DataFrame, tx: DataFrame) -> DataFrame:
    """Raw visits breaking a validity rule, each with the sorted names of its broken rules."""
    known = with_known_shop(raw_tests, shops, pad_code("store_number"))
    sellers = tx.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_seller"), F.lit(True).alias("_sells")
    ).distinct()
    known = known.join(sellers, F.col("user_id") == F.col("_seller"), "left")
    c = F.col
    rules = [
        ("null_test_purchase_id", c("test_purchase_id").isNull()),
        ("null_store_number", c("store_number").isNull()),
        ("null_user_id", c("user_id").isNull()),
        ("null_test_purchase_date", c("test_purchase_date").isNull()),
        ("null_test_purchase_time", c("test_purchase_time").isNull()),
        ("null_category", c("category").isNull()),
        ("null_outcome", c("test_purchase_pass").isNull()),
        ("unknown_store", c("store_number").isNotNull() & ~c("known_shop")),
        ("unknown_cashier", c("user_id").isNotNull() & c("_sells").isNull()),
        ("malformed_value", malformed_value("test_purchases")),
    ]
    out = known.select(*RAW_COLUMNS["test_purchases"], _reasons(rules).alias("reasons"))
    return out.where(F.size("reasons") > 0)


def duplicate_transaction_ids(raw_tx: DataFrame) -> DataFrame:
    """Ids delivered more than once, with rows, distinct versions and arrival span.

    Versions are counted in two steps - per (id, version) first - so an id with
    many copies never holds its rows in one aggregation buffer.
    """
    content = [c for c in RAW_COLUMNS["transactions"] if c != "loaded_at"]
    versions = (
        raw_tx.where(F.col("transaction_id").isNotNull())
        .groupBy(*content)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("loaded_at").alias("_first"),
            F.max("loaded_at").alias("_last"),
        )
    )
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
    )
    return per_id.where(F.col("rows") > 1)


def duplicate_shop_keys(shops: DataFrame) -> DataFrame:
    """Padded shop codes held by two or more shop rows, with their distinct names."""
    grouped = (
        shops.where(F.col("store_number").isNotNull())
        .groupBy("store_number")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("shop_rows"),
            F.array_sort(F.collect_set("shop_name")).alias("shop_names"),
        )
    )
    return grouped.where(F.col("shop_rows") >= 2)


def inconsistent_check_outcomes(tx: DataFrame) -> DataFrame:
    """Per shop code: outcomes without a check, checks without an outcome, missing flags."""
    done = F.col("id_check_complete")
    ok = F.col("id_check_passed")
    grouped = tx.groupBy("store_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        count_true((~done) & ok.isNotNull()).alias("outcome_without_check"),
        count_true(done & ok.isNull()).alias("check_without_outcome"),
        count_true(done.isNull()).alias("unknown_check"),
    )
    return grouped.where(
        (F.col("outcome_without_check") > 0) | (F.col("check_without_outcome") > 0) | (F.col("unknown_check") > 0)
    )


def arrival_lateness_profile(tx: DataFrame) -> DataFrame:
    """Rows by whole days between the sale date and the UTC arrival date, with shares."""
    late = (
        tx.where(F.col("transaction_date").isNotNull())
        .groupBy(F.datediff(utc_date("loaded_at"), F.col("transaction_date")).cast("bigint").alias("days_late"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # One row per observed lateness (a bounded set of day counts); the total is
    # spread with a window over those few rows.
    total = F.sum("rows").over(Window.partitionBy())
    return late.select("days_late", "rows", (F.col("rows") / total).alias("share"))


def _as_text(df: DataFrame, column: str) -> F.Column:
    """A column's values as text, instants as microseconds: zone text repeats an hour when clocks go back."""
    value = F.col(column)
    return (F.unix_micros(value) if df.schema[column].dataType.typeName() == "timestamp" else value).cast("string")


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw column: table rows, NULL rows and exact distinct non-NULL values.

    Each table is read once: its columns are unpivoted to (column, value) text
    pairs, counted per distinct pair (partial aggregation folds repeats), then
    summed per column. A task keeps a pair for every distinct value it meets, about
    one per row for ids, so the rows are first dealt out in tasks of moderate size,
    however large the parts are in which the table is read.
    """
    parts = []
    for table, df in tables.items():
        cols = RAW_COLUMNS[table]
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in cols]
        )
        per_value = df.hint("rebalance").select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        per_column = per_value.groupBy("column_name").agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("null_rows"),
            F.count("value").cast("bigint").alias("distinct_values"),
        )
        every = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")  # also of an empty table
        filled = every.join(per_column, "column_name", "left").na.fill(0)
        parts.append(filled.select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def canonical_category(c: F.Column) -> F.Column:
    """Category text trimmed, inner white space collapsed, lower-cased."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def category_spelling_variants(tx: DataFrame, tests: DataFrame) -> DataFrame:
    """Raw category spellings that share a canonical form with another spelling."""
    values = tx.select("category").unionByName(tests.select("category")).where(F.col("category").isNotNull())
    counted = values.groupBy(F.col("category").alias("raw_value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    keyed = counted.withColumn("canonical", canonical_category(F.col("raw_value")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return keyed.select("canonical", "raw_value", "rows", spellings.alias("_spellings")).where(
        F.col("_spellings") >= 2
    ).drop("_spellings")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Exact repeats removed: one row per distinct combination of all columns, NULLs equal."""
    return df.dropDuplicates()
