"""Physical plans: no Python in the hot path, pruned scans, one pass over the sales."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

import pytest
from tillwatch.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    ["training_flags", "monthly_flag_history", "shop_overall_performance", "validate_transactions",
     "lowest_check_rate_cashiers_by_region", "rolling_90_day_fail_counts", "column_null_profile",
     "check_rate_percentile_ranks", "test_purchase_target_sample"],
)
def test_no_python_in_plans(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.user_check_rate_stats(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas == ["store_number:string,user_id:string,id_check_complete:string"]


@pytest.mark.parametrize(
    "name",
    ["training_flags", "training_flag_counts", "check_rate_bounds", "user_check_rate_flags",
     "check_rate_percentile_ranks", "lowest_check_rate_cashiers_by_region", "dormant_cashiers",
     "shop_dashboard_table", "training_flags_as_of", "signal_overlap_counts"],
)
def test_sales_are_scanned_once(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    sales_scans = [m for m in re.findall(r"Location: InMemoryFileIndex \[[^\]]*\]", text) if "transactions.parquet" in m]
    assert len(sales_scans) == 1, text
