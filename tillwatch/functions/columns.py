"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never sends a row to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.config import OUTSIDE_BAND, STORE_CODE_WIDTH, TIME_BANDS

_TIME_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
_MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- typing


def pad_code(c: str | Column) -> Column:
    """Shop code left-padded with '0' to three characters.

    Longer codes keep their first three characters ('1001' -> '100'); nothing
    is trimmed and NULL stays NULL.
    """
    return F.lpad(col(c), STORE_CODE_WIDTH, "0")


def is_bool_text(c: str | Column) -> Column:
    """True when the text is 'true' or 'false' in any letter case."""
    return F.lower(col(c)).isin("true", "false")


def _date_shape(c: Column) -> Column:
    # Ten characters, dashes at positions 5 and 8, digits first and last: with
    # a successful date cast this is exactly 'YYYY-MM-DD', without a regex.
    return (
        (F.length(c) == 10)
        & (F.substring(c, 5, 1) == "-")
        & (F.substring(c, 8, 1) == "-")
        & F.substring(c, 1, 1).between("0", "9")
        & F.substring(c, 10, 1).between("0", "9")
    )


def is_date_text(c: str | Column) -> Column:
    """True when the text is a real calendar date written 'YYYY-MM-DD'."""
    c = col(c)
    return _date_shape(c) & c.try_cast("date").isNotNull()


def is_time_text(c: str | Column) -> Column:
    """True when the text is a time of day written 'HH:MM:SS', below 24:00."""
    return col(c).rlike(_TIME_TEXT)


def malformed(c: str | Column, valid: Column) -> Column:
    """True for a non-NULL value that fails its validity test."""
    return col(c).isNotNull() & ~valid


def _fail(kind: str, name: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"malformed {kind} in {name}: '"), c, F.lit("'")))


def strict_bool(name: str) -> Column:
    """'true'/'false' in any case as a boolean; other non-NULL text fails the job."""
    c = F.col(name)
    low = F.lower(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("boolean"))
        .when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .otherwise(_fail("boolean", name, c))
    )


def strict_date(name: str) -> Column:
    """'YYYY-MM-DD' text as a date; other non-NULL text fails the job."""
    c = F.col(name)
    parsed = c.try_cast("date")
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(_date_shape(c) & parsed.isNotNull(), parsed)
        .otherwise(_fail("date", name, c))
    )


def strict_time(name: str) -> Column:
    """'HH:MM:SS' text kept as text; other non-NULL text fails the job."""
    c = F.col(name)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(is_time_text(c), c)
        .otherwise(_fail("time", name, c))
    )


def local_datetime(date_name: str, time_name: str) -> Column:
    """Date and time text combined as a timestamp without time zone.

    NULL when either part is NULL. The result does not depend on the session
    time zone.
    """
    text = F.concat(F.col(date_name), F.lit(" "), F.col(time_name))
    return text.try_cast("timestamp_ntz")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


# ---------------------------------------------------------------- rates


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL.

    With integer counts this equals the mean of 1/0 flags, bit for bit.
    """
    den = col(den)
    return F.when(den > 0, col(num).cast("double") / den.cast("double"))


def round4(c: str | Column) -> Column:
    """Round to 4 places: x*10000 rounded half away from zero, divided back."""
    return F.round(col(c) * F.lit(10000.0)) / F.lit(10000.0)


def count_true(flag: str | Column) -> Column:
    """Aggregate: rows whose flag is true, as bigint."""
    return F.count_if(col(flag)).cast("bigint")


def check_counters(complete: str = "id_check_complete", passed: str = "id_check_passed") -> list[Column]:
    """Additive counters of ID checks, from which every check and pass rate follows.

    rows, check_known (non-NULL check flag), checks_completed (flag true),
    pass_known (check completed with a known outcome) and passes.
    """
    done = F.col(complete)
    ok = F.col(passed)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count(done).alias("check_known"),
        count_true(done).alias("checks_completed"),
        count_true(done & ok.isNotNull()).alias("pass_known"),
        count_true(done & ok).alias("passes"),
    ]


def sum_counters(names=("rows", "check_known", "checks_completed", "pass_known", "passes")) -> list[Column]:
    return [F.sum(n).cast("bigint").alias(n) for n in names]


def check_complete_rate(prefix: str = "") -> Column:
    return ratio(f"{prefix}checks_completed", f"{prefix}check_known")


def check_pass_rate(prefix: str = "") -> Column:
    return ratio(f"{prefix}passes", f"{prefix}pass_known")


# ---------------------------------------------------------------- calendar


def iso_weekday(d: str | Column) -> Column:
    """ISO weekday number, Monday 1 to Sunday 7, as bigint."""
    return (F.weekday(col(d)) + 1).cast("bigint")


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(col(d), "EEEE")


def time_band(ts: str | Column) -> Column:
    """Time-of-day band from the whole hour of a timestamp."""
    hour = F.hour(col(ts))
    expr = None
    for first, last, label in TIME_BANDS:
        cond = hour.between(first, last)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OUTSIDE_BAND)


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in days, as bigint."""
    return F.datediff(col(later), col(earlier)).cast("bigint")
