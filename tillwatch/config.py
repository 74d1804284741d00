"""Thresholds and labels of the four cashier training signals."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Fixed values of the training signals; the defaults are the standard run.

    check_min_tx is both the bound of the cut-off population (>=) and the
    unscored bound (<=) of Signal 1. gap_threshold serves the low and the high
    rule of Signal 4.
    """

    # Signal 1: check-rate outliers against estate-wide percentiles.
    check_min_tx: int = 10
    low_quantile: float = 0.05
    high_quantile: float = 0.85
    low_floor: float = 0.05
    high_ceiling: float = 0.50
    # Signal 2: implausible pass rates of completed checks.
    low_pass_rate: float = 0.80
    high_pass_rate: float = 0.95
    pass_min_checks: int = 5
    high_pass_min_checks: int = 30
    # Signal 3: failed test purchases within this many days of today.
    recent_days: int = 90
    # Signal 4: category check rate against the cashier's own baseline.
    category_min_tx: int = 5
    gap_threshold: float = 0.15
    absolute_floor: float = 0.0
    absolute_min_tx: int = 15


DEFAULT_THRESHOLDS = Thresholds()

# Output labels of the signals; they appear verbatim in the results.
UNSCORED = "Unscored - low volume"
NORMAL = "Normal"
CHECK_RATE_LOW = "Very low - rarely checking ID"
CHECK_RATE_HIGH = "Very high - checking almost everyone"
PASS_RATE_LOW = "Low pass rate - possible mislogging"
PASS_RATE_HIGH = "High pass rate"
CATEGORY_LOW = "Low - below own baseline"
CATEGORY_HIGH = "High - above own baseline"

CHECK_RATE_OUTLIERS = (CHECK_RATE_LOW, CHECK_RATE_HIGH)
PASS_RATE_OUTLIERS = (PASS_RATE_LOW, PASS_RATE_HIGH)

# Time-of-day bands of the test purchase report: (first hour, last hour, label).
TIME_BANDS = (
    (8, 11, "Morning (08-12)"),
    (12, 16, "Afternoon (12-17)"),
    (17, 19, "Early evening (17-20)"),
    (20, 22, "Late evening (20-22)"),
)
OUTSIDE_BAND = "Outside typical window"

# Width to which shop codes are left-padded with zeros (and cut).
STORE_CODE_WIDTH = 3
