"""Reusable column expressions.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so the
expressions stay inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "as_date",
    "utc_date",
    "day_start",
    "month_start",
    "month_number",
    "day_number",
    "region_of",
    "package_type",
    "lifecycle_stage",
    "risk_level",
    "text_flag",
    "yes_no",
    "empty_to_null",
    "ratio",
    "round_half_up",
    "time_range",
    "REGION_OF_PROVINCE",
    "WAREHOUSE_FIRST_DAY",
    "WAREHOUSE_LAST_DAY",
]

# Calendar span of the warehouse (the date dimension covers it); fact rows
# dated outside it are not loaded.
WAREHOUSE_FIRST_DAY = _dt.date(2020, 1, 1)
WAREHOUSE_LAST_DAY = _dt.date(2030, 12, 31)

# Sales region of each province; any other non-null province is Central.
REGION_OF_PROVINCE = {
    "Shanghai": "East",
    "Jiangsu": "East",
    "Zhejiang": "East",
    "Guangdong": "South",
    "Beijing": "North",
    "Hebei": "North",
    "Sichuan": "West",
    "Chongqing": "West",
    "Yunnan": "West",
}


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO string."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def day_start(d: Column) -> Column:
    """Timestamp of 00:00 UTC on a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86_400))


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def month_number(d: Column) -> Column:
    """year * 12 + month, a gap-free month counter."""
    return F.year(d) * F.lit(12) + F.month(d)


def day_number(d: Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(d)


def region_of(province: Column) -> Column:
    """Sales region of a province (exact match); null stays null."""
    expr = None
    for region in ("East", "South", "North", "West"):
        names = [p for p, r in REGION_OF_PROVINCE.items() if r == region]
        cond = province.isin(names)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return F.when(province.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("Central")))


def package_type(name: Column) -> Column:
    """Package class from its name: first matching case-sensitive word wins."""
    return (
        F.when(name.contains("Premium") | name.contains("Pro"), F.lit("premium"))
        .when(name.contains("Family"), F.lit("family"))
        .when(name.contains("Bundle"), F.lit("bundle"))
        .when(name.contains("Data"), F.lit("data_only"))
        .otherwise(F.lit("voice_only"))
    )


def lifecycle_stage(status: Column, join_date: Column, as_of) -> Column:
    """churned / new (joined at most 90 days before ``as_of``) / active."""
    return (
        F.when(status == F.lit("churned"), F.lit("churned"))
        .when(F.datediff(as_date(as_of), join_date) <= 90, F.lit("new"))
        .otherwise(F.lit("active"))
    )


def risk_level(score: Column) -> Column:
    """HIGH at 0.7 and above, MEDIUM at 0.3 and above, else LOW; null stays null."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score >= 0.7, F.lit("HIGH"))
        .when(score >= 0.3, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def text_flag(c: Column) -> Column:
    """'true'/'false' in any case, trimmed, to boolean; anything else null."""
    t = F.lower(F.trim(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def yes_no(c: Column) -> Column:
    """Yes -> true, No -> false, anything else null."""
    return F.when(c == "Yes", F.lit(True)).when(c == "No", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is null or 0 (no ANSI divide-by-zero error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(c: Column, scale: int) -> Column:
    """Round half away from zero (Spark rounds the shortest decimal form)."""
    return F.round(c.cast("double"), scale).cast("double")


def time_range(date_col: Column, preset: str, as_of) -> Column:
    """Filter for a named period ending at ``as_of``.

    Presets: last_7d, last_30d, last_90d (days ending at as_of), last_12m
    (the twelve months before as_of's month plus the days of it up to as_of),
    this_month, last_month.
    """
    ao = as_date(as_of)
    days = {"last_7d": 7, "last_30d": 30, "last_90d": 90}
    if preset in days:
        return (date_col > F.date_sub(ao, days[preset])) & (date_col <= ao)
    if preset == "last_12m":
        return (date_col >= F.add_months(F.trunc(ao, "month"), -12)) & (date_col <= ao)
    if preset == "this_month":
        return (date_col >= F.trunc(ao, "month")) & (date_col <= ao)
    if preset == "last_month":
        return (date_col >= F.add_months(F.trunc(ao, "month"), -1)) & (date_col < F.trunc(ao, "month"))
    raise ValueError(f"unknown period preset {preset!r}")
