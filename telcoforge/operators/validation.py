"""Row validation of delivered feeds.

The contract is compiled into one ``CASE WHEN`` column whose first failing
branch names the rejection reason (``kind:column``); the whole check is a
single projection over the scan. Rows that pass then compete for their feed key
inside their delivery: the first in stored order is kept and the others get
``duplicate_primary_key``. Rows of different deliveries never compete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.functions.columns import text_flag
from telcoforge.operators.dedup import first_per_key, flag_first
from telcoforge.sources.contracts import CONTRACTS, LINEAGE_COLUMNS, FeedContract
from telcoforge.sources.feeds import ORDER_COLUMNS, missing_required, project_contract, read_table

DUPLICATE = "duplicate_primary_key"
SCHEMA_VIOLATION = "schema_violation"
#: Rows of a delivery that one task takes; a larger delivery is dealt to more tasks by its keys.
_TASK_ROWS = 4_000_000
#: Tasks that share one customer's rows: the fleet account has a large part of them all.
CUSTOMER_TASKS = 8


def rules(contract: FeedContract) -> list[tuple[Column, str]]:
    """(failure condition, reason) in the order the rules are checked."""
    out: list[tuple[Column, str]] = []
    types = contract.types
    for c in contract.required:
        miss = F.col(c).isNull()
        if types[c] == "string":
            miss = miss | (F.col(c) == F.lit(""))
        out.append((miss, f"missing_required:{c}"))
    for c, values in contract.enums:
        out.append((F.col(c).isNotNull() & ~F.col(c).isin(list(values)), f"invalid_enum:{c}"))
    for c, lo, hi in contract.ranges:
        out.append((F.col(c).isNotNull() & ~F.col(c).between(F.lit(lo), F.lit(hi)), f"out_of_range:{c}"))
    if contract.csat_rule:
        c = F.col("csat_score")
        out.append((c.isNotNull() & ~c.between(1, 5), "out_of_range:csat_score"))
    if contract.discount_rule:
        d, f = F.col("discount_amount"), F.col("monthly_fee")
        out.append((d.isNotNull() & f.isNotNull() & (d > f), "business_rule:discount_exceeds_fee"))
    return out


def rejection_reason(contract: FeedContract) -> Column:
    """First failing rule's reason, null when the row passes every rule."""
    expr = None
    for cond, reason in rules(contract):
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def classify_frame(raw: DataFrame, contract: FeedContract, by_delivery: bool = False) -> DataFrame:
    """All delivered rows with ``reason`` (null = accepted) after in-delivery dedup.

    With ``by_delivery`` a delivery's rows lie in few tasks, ready to be written by delivery.
    """
    projected = project_contract(raw, contract)
    if missing_required(raw, contract):
        return projected.withColumn("reason", F.lit(SCHEMA_VIOLATION))
    return classify_deliveries(projected, contract, delivery_sizes(projected)) if by_delivery else classify_typed(projected, contract)


def classify_typed(projected: DataFrame, contract: FeedContract, rule_reason: Column | None = None, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Rule check and in-delivery dedup of rows already projected on the contract.

    ``rule_reason`` takes the place of the contract's own rules. ``dealt_by`` names
    columns, equal for rows with equal keys, by which rows are already dealt to tasks
    within their delivery; they then stay where they are.
    """
    checked = projected.withColumn("_rule_reason", rejection_reason(contract) if rule_reason is None else rule_reason)
    flagged = flag_first(
        checked,
        ["import_batch_id", *dealt_by, *contract.key],
        ORDER_COLUMNS,
        where=F.col("_rule_reason").isNull(),
    )
    reason = F.coalesce(F.col("_rule_reason"), F.when(~F.col("_is_first"), F.lit(DUPLICATE)))
    return flagged.withColumn("reason", reason).drop("_rule_reason", "_is_first")


def delivery_sizes(rows: DataFrame) -> dict[str | None, int]:
    """The number of rows of each delivery."""
    return dict(rows.groupBy("import_batch_id").count().collect())


def classify_deliveries(typed: DataFrame, contract: FeedContract, sizes: dict[str | None, int], task_rows: int = _TASK_ROWS) -> DataFrame:
    """``classify_typed`` with each delivery's rows in one task, or in several for a large one: one shuffle serves the check and the write."""
    large = {batch: -(-n // task_rows) for batch, n in sizes.items() if n > task_rows and batch is not None}
    if not large:
        return classify_typed(typed.repartition("import_batch_id"), contract)
    dealt_by = F.when(rejection_reason(contract).isNull(), F.xxhash64(*contract.key)).otherwise(F.xxhash64(*ORDER_COLUMNS))
    tasks = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
    dealt = typed.withColumn("_share", F.pmod(dealt_by, F.coalesce(tasks[F.col("import_batch_id")], F.lit(1))))
    return classify_typed(dealt.repartition("import_batch_id", "_share"), contract, dealt_by=["_share"]).drop("_share")


def classify(spark: SparkSession, base_dir: str, feed: str | FeedContract) -> DataFrame:
    contract = CONTRACTS[feed] if isinstance(feed, str) else feed
    return classify_frame(read_table(spark, base_dir, contract.table), contract)


def accepted_columns(contract: FeedContract, keep_order: bool = False) -> list[Column]:
    """Output projection of accepted rows: typed contract columns and lineage."""
    cols = [
        (text_flag(F.col(c)) if c in contract.flags else F.col(c)).alias(c)
        for c in contract.names
    ]
    cols += [F.col(c) for c in LINEAGE_COLUMNS]
    if keep_order:
        cols += [F.col("_src_file"), F.col("_src_row")]
    return cols


def accepted_rows(classified: DataFrame, contract: FeedContract, keep_order: bool = False) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*accepted_columns(contract, keep_order))


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def record_json(contract: FeedContract) -> Column:
    """The delivered feed columns of a row as a JSON object, nulls kept."""
    return F.to_json(F.struct(*[F.col(c) for c in contract.names]), {"ignoreNullFields": "false"})


def dealt_by(contract: FeedContract) -> list[Column]:
    """How rows of a feed are dealt to tasks: by customer, and each customer's keys in ``CUSTOMER_TASKS`` shares."""
    customer, *rest = contract.key
    return [F.col(customer), F.pmod(F.xxhash64(*contract.key), F.lit(CUSTOMER_TASKS))] if rest else [F.col(customer)]


def accepted_frame(raw: DataFrame, contract: FeedContract, keep_order: bool = False) -> DataFrame:
    """Accepted rows only, in one pass: rows passing every rule, first per key
    and delivery in stored order.

    Rows are dealt by ``dealt_by``, which also serves a later choice among deliveries
    and a join with customers: all take one shuffle.
    """
    projected = project_contract(raw, contract)
    if missing_required(raw, contract):
        return projected.where(F.lit(False)).select(*accepted_columns(contract, keep_order))
    valid = projected.where(rejection_reason(contract).isNull())
    deal = dealt_by(contract)
    first = first_per_key(valid.repartition(*deal), [*contract.key, "import_batch_id"], ORDER_COLUMNS, deal[1:])
    return first.select(*accepted_columns(contract, keep_order))
