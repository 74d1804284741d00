"""Round trips through files and invariants that must hold on any input."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import sorted_rows, spark_rows
from tillwatch.operators import signals
from tillwatch.plans import jobs
from tillwatch.sources.raw import read_raw_csv, read_raw_table


def test_raw_csv_reads_like_the_parquet_input(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="rawcsv-")
    for table in ("shop_dimensions", "transactions", "test_purchases"):
        raw = read_raw_table(spark, odd_dir, table)
        path = os.path.join(folder, table)
        # Columns in a different order: the reader binds by header name.
        (
            raw.select(*reversed(raw.columns))
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .csv(path)
        )
        back = read_raw_csv(spark, path, table)
        assert back.columns == raw.columns
        assert sorted_rows(spark_rows(back)) == sorted_rows(spark_rows(raw))


def test_one_flag_row_per_shop_cashier_pair(spark, odd_dir):
    flags = jobs.training_flags(spark, odd_dir)
    stats = jobs.user_check_rate_stats(spark, odd_dir)
    assert flags.count() == stats.count()
    assert flags.select("store_number", "user_id").distinct().count() == flags.count()


def test_category_volumes_sum_to_cashier_volume(spark, odd_dir):
    cats = jobs.user_category_check_rate_stats(spark, odd_dir).groupBy("store_number", "user_id").agg(
        F.sum("category_transactions").alias("n"))
    stats = jobs.user_check_rate_stats(spark, odd_dir).where(
        F.col("store_number").isNotNull() & F.col("user_id").isNotNull())
    joined = stats.join(cats, ["store_number", "user_id"], "full")
    assert joined.where(~F.col("n").eqNullSafe(F.col("total_transactions"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    baseline = sorted_rows(spark_rows(jobs.training_flags(spark, odd_dir)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        spark.catalog.clearCache()
        single = sorted_rows(spark_rows(jobs.training_flags(spark, odd_dir)))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        spark.catalog.clearCache()
        many = sorted_rows(spark_rows(jobs.training_flags(spark, odd_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert single == baseline and many == baseline


def test_cutoffs_match_a_sorted_list(spark, odd_dir):
    stats = jobs.user_check_rate_stats(spark, odd_dir).collect()
    pop = sorted(r.check_complete_rate for r in stats if r.total_transactions >= 10 and r.check_complete_rate is not None)

    def cont(q):
        pos = q * (len(pop) - 1)
        lo, hi = int(pos // 1), int(-(-pos // 1))
        return pop[lo] + (pop[hi] - pop[lo]) * (pos - lo)

    b = signals.check_rate_bounds(jobs.user_check_rate_stats(spark, odd_dir)).first()
    assert b.low_cutoff == max(cont(0.05), 0.05)
    assert b.high_cutoff == min(cont(0.85), 0.5)


def test_schema_of_flags_is_stable(spark, sf001):
    schema = jobs.training_flags(spark, sf001).schema
    assert [(f.name, f.dataType) for f in schema.fields] == [
        ("store_number", T.StringType()), ("user_id", T.StringType()), ("total_transactions", T.LongType()),
        ("check_complete_rate", T.DoubleType()), ("check_rate_flag", T.StringType()),
        ("checks_completed", T.LongType()), ("check_pass_rate", T.DoubleType()), ("pass_rate_flag", T.StringType()),
        ("has_recent_test_purchase_fail", T.BooleanType()), ("failed_categories", T.StringType()),
        ("has_category_check_issue", T.BooleanType()), ("flagged_categories", T.StringType()),
    ]


def test_raw_csv_with_line_breaks_in_quoted_fields(spark):
    # Made-up shop rows; one name holds a line break inside quotes.
    folder = tempfile.mkdtemp(prefix="rawcsv-ml-")
    path = os.path.join(folder, "shops.csv")
    with open(path, "w") as out:
        out.write('store_number,shop_name,region,format\n7,"Harbour\nStreet",North,Local\n12,"Quay ""Side""",,Superstore\n')
    rows = sorted(tuple(r) for r in read_raw_csv(spark, path, "shop_dimensions", multiline=True).collect())
    assert rows == [("12", 'Quay "Side"', None, "Superstore"), ("7", "Harbour\nStreet", "North", "Local")]
