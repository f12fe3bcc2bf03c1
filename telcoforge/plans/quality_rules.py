"""Quality rules that users state as data: a name, a feed and an SQL condition that good rows meet."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    NumberFormatException,
    ParseException,
    SparkRuntimeException,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.functions.columns import ratio
from telcoforge.session import shared_dir
from telcoforge.sources.feeds import read_feed

#: What a condition can raise on some value of a row.
VALUE_ERRORS = (ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException, NumberFormatException, SparkRuntimeException)

FEEDS = ("customer", "usage", "billing", "network", "service", "campaign")
DEFAULT_RULES = (
    *(("id_pattern", feed, "length(customer_id) = 13 and customer_id rlike '^CUST-[0-9]{8}'") for feed in FEEDS),
    ("peak_within_total", "usage", "peak_usage_mb <= data_usage_mb"),
    ("first_of_month", "billing", "day(billing_month) = 1"),
    ("paid_on_time", "billing", "payment_status <> 'paid' or overdue_days = 0"),
    ("resolved_after_wait", "service", "resolution_time_min >= waiting_time_min"),
)


def _holds(rows: DataFrame, condition: str) -> bool:
    """Whether the condition can be evaluated on the rows and gives a boolean."""
    try:
        return rows.select(F.expr(condition)).dtypes[0][1] == "boolean"
    except (AnalysisException, ParseException):
        return False


def failures(rows: DataFrame, feed: str, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Per rule (name, condition) and delivery: rows, failed and unknown ones, and the share that passes.

    All rules are counted in one pass. A condition that isn't a boolean expression over
    the feed's columns gives one row without figures.
    """
    rules = list(rules)
    good = [(name, F.expr(condition)) for name, condition in rules if _holds(rows, condition)]
    columns = "rule string, feed string, import_batch_id string, rows_total bigint, failed bigint, unknown bigint, pass_rate double"
    out = rows.sparkSession.createDataFrame([(name, feed, *[None] * 5) for name, c in rules if not _holds(rows, c)], columns)
    if not good:
        return out
    counts = [F.struct(F.lit(name).alias("rule"), F.count_if(~met).alias("failed"), F.count_if(met.isNull()).alias("unknown")) for name, met in good]
    found = rows.groupBy("import_batch_id").agg(F.count("*").alias("rows_total"), F.array(*counts).alias("counts"))
    known = F.col("rows_total") - F.col("unknown")
    return found.select("import_batch_id", "rows_total", F.inline("counts")).select(
        "rule", F.lit(feed).alias("feed"), "import_batch_id", "rows_total", "failed", "unknown",
        ratio(known - F.col("failed"), known).alias("pass_rate")).unionByName(out)


def counted(rows: DataFrame, feed: str, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``failures``, counted at once. If a condition fails on some value, such as a division by zero, each rule is
    counted by itself, and only that one has no figures."""
    rules = list(rules)
    shared_dir(rows.sparkSession)  # where checkpoints go
    try:
        return failures(rows, feed, rules).checkpoint()
    except VALUE_ERRORS:
        if len(rules) == 1:  # as if it were no boolean expression
            return failures(rows, feed, [(rules[0][0], "null")])
        return reduce(DataFrame.unionByName, [counted(rows, feed, [rule]) for rule in rules])


def custom_quality_rules(spark: SparkSession, base_dir: str, rules: Iterable[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    """Failures of user-supplied rules (rule, feed, condition) over all delivered rows, per delivery."""
    rules = list(rules)
    feeds = dict.fromkeys(feed for _, feed, _ in rules)
    parts = [counted(read_feed(spark, base_dir, feed), feed, [(r, c) for r, f, c in rules if f == feed]) for feed in feeds]
    return reduce(DataFrame.unionByName, parts)
