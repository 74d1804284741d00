"""Entry points: each job reads the raw inputs of a data folder and returns its result.

A data folder holds ``shop_dimensions.parquet``, ``transactions.parquet`` and
``test_purchases.parquet``, the raw all-text inputs. Every function here takes
``(spark, data_dir)`` and returns a DataFrame; jobs that store results (loads,
quarantine, extracts) write under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.operators import (
    approx,
    graph,
    history,
    ingest,
    models,
    quality,
    reports,
    sampling,
    shop_history,
    shops,
    signals,
    sweeps,
    trends,
)
from tillwatch.plans import pipeline
from tillwatch.sources import tables
from tillwatch.sources.raw import read_raw_table, table_path
from tillwatch.sources.sinks import work_folder
from tillwatch.sources.versions import current_table, replace_table


# ---------------------------------------------------------------- inputs


def raw_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw shop list of ``data_dir``, all text."""
    return read_raw_table(spark, data_dir, "shop_dimensions")


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw till sales of ``data_dir``, all text but the arrival time."""
    return read_raw_table(spark, data_dir, "transactions")


def raw_test_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw mystery-shopper visits of ``data_dir``, all text but the arrival time."""
    return read_raw_table(spark, data_dir, "test_purchases")


def typed_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shop list: the shop code padded to three characters."""
    return ingest.load_shop_dimensions(raw_shops(spark, data_dir))


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed till sales; one row per raw row, repeats kept."""
    return ingest.load_transactions(raw_transactions(spark, data_dir))


def typed_test_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed mystery-shopper visits; one row per raw row, repeats kept."""
    return ingest.load_test_purchases(raw_test_purchases(spark, data_dir))


def _facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return typed_transactions(spark, data_dir), typed_test_purchases(spark, data_dir)


# ---------------------------------------------------------------- signals


def user_check_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales volume and ID-check completion rate per shop and cashier."""
    return signals.user_check_rate_stats(typed_transactions(spark, data_dir))


def check_rate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estate-wide low and high cut-offs of the cashier check rate."""
    return signals.check_rate_bounds(signals.shared_stats(typed_transactions(spark, data_dir)))


def user_check_rate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal 1: label each cashier whose check rate is unusually low or high."""
    return signals.user_check_rate_flags(typed_transactions(spark, data_dir))


def user_pass_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed checks and their pass rate per shop and cashier with any check."""
    return signals.user_pass_rate_stats(typed_transactions(spark, data_dir))


def user_pass_rate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal 2: label cashiers whose logged pass rate is implausibly low or high."""
    return signals.user_pass_rate_flags(typed_transactions(spark, data_dir))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: today, the latest non-NULL sale date (NULL without sales)."""
    return signals.reference_date(typed_transactions(spark, data_dir))


def recent_test_purchase_fails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal 3: failed test purchases in the recent window up to today."""
    tx, tests = _facts(spark, data_dir)
    return signals.recent_test_purchase_fails(tests, tx)


def user_category_check_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check rate per shop, cashier and category beside the cashier's overall rate."""
    return signals.user_category_check_rate_stats(typed_transactions(spark, data_dir))


def user_category_check_rate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal 4: label categories far from the cashier's own baseline."""
    return signals.user_category_check_rate_flags(typed_transactions(spark, data_dir))


def category_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cashier listing the categories flagged low against their baseline."""
    flags = signals.user_category_check_rate_flags(typed_transactions(spark, data_dir))
    return signals.category_issues(flags)


def recent_fail_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cashier (NULL included) listing their recently failed categories."""
    tx, tests = _facts(spark, data_dir)
    return signals.recent_fail_categories(signals.recent_test_purchase_fails(tests, tx))


def training_flags(spark: SparkSession, data_dir: str, cfg: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Flagship: one row per shop and cashier with all four training signals."""
    tx, tests = _facts(spark, data_dir)
    return signals.training_flags(tx, tests, cfg)


def training_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows tripping each signal, and all rows (0s when empty)."""
    return signals.training_flag_counts(training_flags(spark, data_dir))


def training_flags_with_thresholds(
    spark: SparkSession, data_dir: str, cfg: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """The flagship under analyst-chosen thresholds (the defaults reproduce it)."""
    return training_flags(spark, data_dir, cfg)


def signal_threshold_sweep(spark: SparkSession, data_dir: str, **values: Sequence[float]) -> DataFrame:
    """Training flag counts for every combination of threshold values, to choose the cut-offs.

    ``values`` lists the values to try by threshold; without any, those of ``sweeps.DEFAULT_GRID``.
    """
    tx, tests = _facts(spark, data_dir)
    return sweeps.signal_threshold_sweep(tx, tests, values or sweeps.DEFAULT_GRID)


# ---------------------------------------------------------------- shops


def shop_overall_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test count and pass rate per shop row, with shop attributes."""
    return shops.shop_overall_performance(typed_test_purchases(spark, data_dir), typed_shops(spark, data_dir))


def test_purchases_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with ISO weekday, weekday name and time-of-day band."""
    return shops.test_purchases_processed(typed_test_purchases(spark, data_dir))


def pass_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estate-wide pass rate by category, by weekday and by time band."""
    return shops.pass_rate_breakdown(test_purchases_processed(spark, data_dir))


def shop_pass_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-shop pass rate by category, by weekday and by time band."""
    return shops.shop_pass_rate_breakdown(test_purchases_processed(spark, data_dir))


def weekday_time_band_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per weekday and time band together (the dashboard heat map)."""
    return shops.weekday_time_band_pass_rates(test_purchases_processed(spark, data_dir))


def region_format_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rates rolled up from region and format, to region, to the estate."""
    return shops.region_format_performance(typed_test_purchases(spark, data_dir), typed_shops(spark, data_dir))


def monthly_test_pass_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, passes, fails and pass rate per shop code and calendar month."""
    return shops.monthly_test_pass_trend(typed_test_purchases(spark, data_dir))


def shop_test_pass_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop scorecard with a Wilson score interval around each pass rate."""
    return shops.shop_test_pass_rate_intervals(shop_overall_performance(spark, data_dir))


def shops_without_recent_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed shops with no visit from today - days to today, with their last visit date."""
    tx, tests = _facts(spark, data_dir)
    return shops.shops_without_recent_tests(typed_shops(spark, data_dir), tests, signals.reference_date(tx))


def shop_dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard, sales check rate and training needs side by side, per tested shop row."""
    # Sales figures and training needs come from one set of signal counters.
    tx, tests = _facts(spark, data_dir)
    tables = signals.signal_tables(tx, tests)
    flags = signals.assemble_training_flags(tables)
    return shops.shop_dashboard_table(
        shops.shop_overall_performance(tests, typed_shops(spark, data_dir)),
        reports.shop_sales_from_pairs(tables["pairs"]),
        reports.shop_training_needs(flags),
    )


# ---------------------------------------------------------------- data quality


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales whose shop code matches no listed shop, NULL codes included."""
    return quality.orphan_transactions(typed_transactions(spark, data_dir), typed_shops(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five labelled row counts of the typed tables, as printed after a load."""
    tx, tests = _facts(spark, data_dir)
    return quality.load_audit(typed_shops(spark, data_dir), tx, tests)


def validate_transactions(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine table of raw sales breaking a validity rule (written, then read back)."""
    bad = quality.validate_transactions(raw_transactions(spark, data_dir), typed_shops(spark, data_dir))
    return replace_table(bad, quarantine_path or work_folder(spark, "quarantine_transactions"))


def validate_test_purchases(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine table of raw visits breaking a validity rule (written, then read back)."""
    bad = quality.validate_test_purchases(
        raw_test_purchases(spark, data_dir), typed_shops(spark, data_dir), typed_transactions(spark, data_dir)
    )
    return replace_table(bad, quarantine_path or work_folder(spark, "quarantine_test_purchases"))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once, with rows, distinct versions and arrival span."""
    return quality.duplicate_transaction_ids(raw_transactions(spark, data_dir))


def duplicate_shop_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded shop codes held by two or more shop rows, with their distinct names."""
    return quality.duplicate_shop_keys(typed_shops(spark, data_dir))


def inconsistent_check_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop code: outcomes without a check, checks without an outcome, missing flags."""
    return quality.inconsistent_check_outcomes(typed_transactions(spark, data_dir))


def tests_at_unknown_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed visits whose shop code matches no listed shop, NULL codes included."""
    return quality.tests_at_unknown_shops(typed_test_purchases(spark, data_dir), typed_shops(spark, data_dir))


def tests_by_unknown_cashiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed visits whose cashier is NULL or has no sale in any shop."""
    tx, tests = _facts(spark, data_dir)
    return quality.tests_by_unknown_cashiers(tests, tx)


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by whole days between the sale date and the UTC arrival date, with shares."""
    return quality.arrival_lateness_profile(typed_transactions(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: table rows, NULL rows and exact distinct non-NULL values."""
    return quality.column_null_profile(
        {
            "shop_dimensions": raw_shops(spark, data_dir),
            "transactions": raw_transactions(spark, data_dir),
            "test_purchases": raw_test_purchases(spark, data_dir),
        }
    )


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw category spellings that share a canonical form with another spelling."""
    return quality.category_spelling_variants(raw_transactions(spark, data_dir), raw_test_purchases(spark, data_dir))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats removed: one row per distinct combination of all columns, NULLs equal."""
    return quality.dedupe_rows(typed_transactions(spark, data_dir))


def dedupe_test_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats removed: one row per distinct combination of all columns, NULLs equal."""
    return quality.dedupe_rows(typed_test_purchases(spark, data_dir))


# ---------------------------------------------------------------- reports


def shop_check_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop code: sales, distinct cashiers, check and pass rates, and whether it is listed."""
    return reports.shop_check_rate_summary(typed_transactions(spark, data_dir), typed_shops(spark, data_dir))


def category_check_rate_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop code and category: sales, checks, check rate and share of the shop's sales."""
    return reports.category_check_rate_by_shop(typed_transactions(spark, data_dir))


def category_mix_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mix of sales per shop format (sales at listed shops, per matching shop row)."""
    return reports.category_mix_by_format(typed_transactions(spark, data_dir), typed_shops(spark, data_dir))


def region_format_check_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID-check completion rate of sales rolled up from region and format, to region, to the estate."""
    return reports.region_format_check_rates(typed_transactions(spark, data_dir), typed_shops(spark, data_dir))


def regional_monthly_check_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly check and pass rates per region (sales at listed shops, per matching shop row)."""
    return reports.regional_monthly_check_rates(typed_transactions(spark, data_dir), typed_shops(spark, data_dir))


def weekday_hour_check_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and pass rates by ISO weekday and hour of the sale."""
    return reports.weekday_hour_check_profile(typed_transactions(spark, data_dir))


def time_band_check_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check rate of sales by time-of-day band and category."""
    return reports.time_band_check_rates(typed_transactions(spark, data_dir))


def category_check_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category (raw text, NULL its own group) and sale month: sales, checks and check rate."""
    return reports.category_check_rate_trend(typed_transactions(spark, data_dir))


def daily_estate_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: sales, checks, check rate, visits and passes."""
    tx, tests = _facts(spark, data_dir)
    return reports.daily_estate_kpis(tx, tests)


def category_audit_vs_check_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category (NULL included): till check rate beside test purchase pass rate."""
    tx, tests = _facts(spark, data_dir)
    return reports.category_audit_vs_check_rates(tx, tests)


def cashier_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and cashier: sales, first and last date and active days."""
    return reports.cashier_activity_span(typed_transactions(spark, data_dir))


def dormant_cashiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashiers whose last sale is more than 90 days before today."""
    # The span is read twice (rows and today = latest last_date), so it is kept.
    span = reports.cashier_activity_span(typed_transactions(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    return reports.dormant_cashiers(span, span.agg(F.max("last_date").alias("today")))


def multi_shop_cashiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashiers selling in two or more shops, with their shop codes and all their sales."""
    return reports.multi_shop_cashiers(typed_transactions(spark, data_dir))


def cashier_test_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and cashier: visits, outcomes and first, last and last failed visit dates."""
    return reports.cashier_test_history(typed_test_purchases(spark, data_dir))


def cashiers_never_tested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop-cashier stats rows whose cashier never faced a test purchase anywhere."""
    tx, tests = _facts(spark, data_dir)
    return reports.cashiers_never_tested(signals.user_check_rate_stats(tx), tests)


def rolling_90_day_fail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit: the cashier's failed visits in the 90 days before it (same day excluded)."""
    return reports.rolling_90_day_fail_counts(typed_test_purchases(spark, data_dir))


def post_fail_check_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failed visit: the cashier's check rate in the 90 days before and after it."""
    tx, tests = _facts(spark, data_dir)
    return reports.post_fail_check_rate_change(tests, tx)


def check_rate_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of each scored cashier's check rate in the estate distribution."""
    return reports.check_rate_percentile_ranks(signals.shared_stats(typed_transactions(spark, data_dir)))


def lowest_check_rate_cashiers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 scored cashiers with the lowest check rate in each region of their shop."""
    flags = signals.user_check_rate_flags(typed_transactions(spark, data_dir))
    return reports.lowest_check_rate_cashiers_by_region(flags, typed_shops(spark, data_dir))


def signal_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of training_flags per combination of tripped signals."""
    return reports.signal_overlap_counts(training_flags(spark, data_dir))


def shop_training_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop code: cashiers scored, how many trip each signal, and the share flagged."""
    return reports.shop_training_needs(training_flags(spark, data_dir))


def shop_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops ranked by share of flagged cashiers, then recent fails, then size."""
    return reports.shop_risk_ranking(shop_training_needs(spark, data_dir))


def test_purchase_target_sample(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Up to three cashiers per shop for the next audit round, drawn without replacement by weight."""
    return sampling.test_purchase_target_sample(training_flags(spark, data_dir), seed=seed)


def shared_staff_shop_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop code: its group (smallest code in the component) and the group's size."""
    return graph.shared_staff_shop_groups(typed_transactions(spark, data_dir))


def test_fail_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail risk in [0, 1] for each shop-cashier pair of the training flags, learned from past visits."""
    tx, tests = _facts(spark, data_dir)
    pairs = training_flags(spark, data_dir).select("store_number", "user_id")
    return models.test_fail_risk_model(tx, tests, pairs, signals.reference_date(tx))


def cashier_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour profile (cluster id) of each shop-cashier pair, with its features."""
    return models.cashier_behaviour_clusters(typed_transactions(spark, data_dir))


# ---------------------------------------------------------------- approximate


def approx_distinct_cashiers_by_shop_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and an estimate of distinct cashiers per shop code and month."""
    return approx.approx_distinct_cashiers_by_shop_month(typed_transactions(spark, data_dir))


def approx_check_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the cashier check rate; values occur in the population."""
    return approx.approx_check_rate_quantiles(signals.user_check_rate_stats(typed_transactions(spark, data_dir)))


def approx_check_rate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal 1 cut-offs from approximate percentiles; no row without a population."""
    return approx.approx_check_rate_bounds(signals.user_check_rate_stats(typed_transactions(spark, data_dir)))


def approx_busiest_cashiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 shop-cashier pairs with the most sales."""
    return approx.approx_busiest_cashiers(typed_transactions(spark, data_dir))


# ---------------------------------------------------------------- trends


def shop_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its shop's name, region and format in force on the sale date."""
    versions = spark.read.parquet(table_path(data_dir, "shop_history"))
    return trends.shop_attribute_history(typed_transactions(spark, data_dir), versions)


def cashier_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly check rate of each cashier per category, with its gap to the baseline and its change."""
    return trends.cashier_category_trend(typed_transactions(spark, data_dir))


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each shop's monthly check figures moved after they were first reported."""
    return trends.monthly_restatements(typed_transactions(spark, data_dir))


def shop_trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of days without any sale from a shop."""
    return trends.shop_trading_gaps(typed_transactions(spark, data_dir))


# ---------------------------------------------------------------- history


def _date_param(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _month_end(d: dt.date) -> dt.date:
    first_next = (d.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return first_next - dt.timedelta(days=1)


def _months_back(d: dt.date, months: int) -> dt.date:
    """The month end ``months`` whole months before the month of ``d``."""
    index = d.year * 12 + (d.month - 1) - months
    return _month_end(dt.date(index // 12, index % 12 + 1, 1))


def _latest_sale_date(tx: DataFrame) -> dt.date | None:
    # A one-row aggregate: the only value brought to the driver.
    return signals.reference_date(tx).first()["today"]


def training_flags_as_of(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Flags as the run on ``as_of`` saw them (default: the month end six months before today)."""
    tx, tests = _facts(spark, data_dir)
    if as_of is None:
        today = _latest_sale_date(tx) or dt.date.today()
        as_of = _months_back(today, 6)
    return history.training_flags_as_of(tx, tests, _date_param(as_of))


def training_flag_changes(
    spark: SparkSession,
    data_dir: str,
    earlier: dt.date | str | None = None,
    later: dt.date | str | None = None,
) -> DataFrame:
    """Pairs whose signals changed between two dates (default: six months ago and today)."""
    tx, tests = _facts(spark, data_dir)
    if earlier is None or later is None:
        today = _latest_sale_date(tx) or dt.date.today()
        earlier = earlier or _months_back(today, 6)
        later = later or today
    return history.training_flag_changes(tx, tests, _date_param(earlier), _date_param(later))


def monthly_flag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flags at every month end of the sales history, in one pass."""
    tx, tests = _facts(spark, data_dir)
    return history.monthly_flag_history(tx, tests)


def training_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail rates of test purchases by what each signal said at the month end before the visit."""
    tx, tests = _facts(spark, data_dir)
    return history.training_signal_backtest(tx, tests)


def flag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive month ends during which a pair carried any signal."""
    return history.flag_episodes(monthly_flag_history(spark, data_dir))


# ---------------------------------------------------------------- loads and runs


def _raw_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    # Loads check the delivered columns, so a missing one fails instead of reading as NULL.
    return {t: read_raw_table(spark, data_dir, t, check_columns=True) for t in pipeline.TABLES}


def load_shop_dimensions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Type the raw shop list and replace the stored shop table; return the stored rows."""
    raw = read_raw_table(spark, data_dir, "shop_dimensions", check_columns=True)
    return tables.load_table(raw, "shop_dimensions", path or work_folder(spark, "shop_dimensions"))


def update_shop_history(
    spark: SparkSession, data_dir: str, path: str | None = None, effective_date: dt.date | str = "2026-07-01"
) -> DataFrame:
    """Bring the dated shop history in step with the shop list, store it and return the stored rows.

    The history at ``path`` is continued; if there is none yet, that of ``data_dir`` is.
    """
    path = path or work_folder(spark, "shop_history")
    known = current_table(spark, path)
    if known is None:
        known = spark.read.parquet(table_path(data_dir, "shop_history"))
    updated = shop_history.update_shop_history(known, typed_shops(spark, data_dir), _date_param(effective_date))
    return replace_table(updated, path)


def load_transactions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Type the raw sales and replace the stored transactions table; return the stored rows."""
    raw = read_raw_table(spark, data_dir, "transactions", check_columns=True)
    return tables.load_table(raw, "transactions", path or work_folder(spark, "transactions"))


def load_test_purchases(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Type the raw visits and replace the stored test purchase table; return the stored rows."""
    raw = read_raw_table(spark, data_dir, "test_purchases", check_columns=True)
    return tables.load_table(raw, "test_purchases", path or work_folder(spark, "test_purchases"))


def export_bi_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four dashboard extracts; one row per extract with its row count."""
    tx, tests = _facts(spark, data_dir)
    return pipeline.export_bi_extracts(typed_shops(spark, data_dir), tx, tests, out_dir or work_folder(spark, "extracts"))


def full_refresh_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nightly run over the raw inputs of ``data_dir``; returns the manifest of written outputs."""
    return pipeline.full_refresh_run(spark, _raw_inputs(spark, data_dir), out_dir or work_folder(spark, "refresh"))


def upsert_transactions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge all raw sales into a latest-version table; returns the stored table."""
    return tables.upsert_latest(typed_transactions(spark, data_dir), path or work_folder(spark, "upserted"))


def _arrival_bounds(raw: DataFrame, parts: int) -> list[dt.datetime]:
    # `parts` upper bounds of loaded_at: approximate quantiles, then the maximum.
    # Only these few scalars reach the driver.
    micros = F.unix_micros("loaded_at")
    probs = [i / parts for i in range(1, parts)]
    row = raw.agg(F.percentile_approx(micros, probs, 1000).alias("q"), F.max(micros).alias("m")).first()
    if row["m"] is None:
        return []
    cuts = sorted({int(v) for v in (row["q"] or [])} | {int(row["m"])})
    return [tables.from_micros(c) for c in cuts]


def _incremental(spark: SparkSession, raw: DataFrame, table: str, path: str | None, parts: int) -> DataFrame:
    path = path or work_folder(spark, f"incremental_{table}")
    for until in _arrival_bounds(raw, parts):
        tables.incremental_append(raw, table, path, until)
    return tables.stored_rows(spark, table, path)


def incremental_transactions_load(
    spark: SparkSession, data_dir: str, path: str | None = None, parts: int = 3
) -> DataFrame:
    """Load the raw sales in ``parts`` consecutive arrival windows; returns every stored row."""
    return _incremental(spark, raw_transactions(spark, data_dir), "transactions", path, parts)


def incremental_test_purchases_load(
    spark: SparkSession, data_dir: str, path: str | None = None, parts: int = 3
) -> DataFrame:
    """Load the raw visits in ``parts`` consecutive arrival windows; returns every stored row."""
    return _incremental(spark, raw_test_purchases(spark, data_dir), "test_purchases", path, parts)
