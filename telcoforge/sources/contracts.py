"""Declared contracts of the six operator feeds.

One ``FeedContract`` per feed states the typed columns, the required columns,
the enumerations, the numeric ranges, the feed key and the event-date column.
The validation expressions, the quarantine records and the load reports are all
generated from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

LINEAGE_COLUMNS = ("source_filename", "import_batch_id", "imported_at")


@dataclass(frozen=True)
class FeedContract:
    feed: str  # short feed name used in reports: customer, usage, ...
    table: str  # name of the delivered table
    columns: tuple[tuple[str, str], ...]  # (name, Spark SQL type) as delivered
    required: tuple[str, ...]
    enums: tuple[tuple[str, tuple[str, ...]], ...] = ()
    ranges: tuple[tuple[str, float, float], ...] = ()
    key: tuple[str, ...] = ()
    date_column: str = ""
    flags: tuple[str, ...] = ()  # text columns loaded as booleans
    csat_rule: bool = False  # csat_score, when present, must be 1..5
    discount_rule: bool = False  # discount_amount must not exceed monthly_fee

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)

    @property
    def non_key_columns(self) -> list[str]:
        return [c for c in self.names if c not in self.key]


CUSTOMER = FeedContract(
    feed="customer",
    table="subscribers",
    columns=(
        ("customer_id", "string"),
        ("gender", "string"),
        ("age", "int"),
        ("city", "string"),
        ("province", "string"),
        ("join_date", "date"),
        ("contract_type", "string"),
        ("package_id", "string"),
        ("package_name", "string"),
        ("status", "string"),
    ),
    required=("customer_id", "join_date", "contract_type", "package_id", "status"),
    enums=(
        ("contract_type", ("prepaid", "postpaid", "hybrid")),
        ("status", ("active", "suspended", "churned")),
    ),
    ranges=(("age", 0, 120),),
    key=("customer_id",),
    date_column="join_date",
)

USAGE = FeedContract(
    feed="usage",
    table="usage_daily",
    columns=(
        ("customer_id", "string"),
        ("usage_date", "date"),
        ("voice_minutes", "double"),
        ("sms_count", "int"),
        ("data_usage_mb", "double"),
        ("roaming_usage_mb", "double"),
        ("peak_usage_mb", "double"),
        ("international_minutes", "double"),
    ),
    required=("customer_id", "usage_date"),
    ranges=(
        ("voice_minutes", 0, 10000),
        ("sms_count", 0, 10000),
        ("data_usage_mb", 0, 100000),
        ("roaming_usage_mb", 0, 100000),
        ("peak_usage_mb", 0, 100000),
        ("international_minutes", 0, 10000),
    ),
    key=("customer_id", "usage_date"),
    date_column="usage_date",
)

BILLING = FeedContract(
    feed="billing",
    table="bills",
    columns=(
        ("customer_id", "string"),
        ("billing_month", "date"),
        ("monthly_fee", "double"),
        ("discount_amount", "double"),
        ("payment_status", "string"),
        ("overdue_days", "int"),
        ("package_price", "double"),
        ("payment_method", "string"),
    ),
    required=("customer_id", "billing_month", "monthly_fee", "payment_status", "package_price"),
    enums=(("payment_status", ("paid", "overdue", "pending")),),
    ranges=(
        ("monthly_fee", 0, 100000),
        ("discount_amount", 0, 100000),
        ("package_price", 0, 100000),
        ("overdue_days", 0, 10000),
    ),
    key=("customer_id", "billing_month"),
    date_column="billing_month",
    discount_rule=True,
)

NETWORK = FeedContract(
    feed="network",
    table="network_quality",
    columns=(
        ("customer_id", "string"),
        ("measurement_date", "date"),
        ("latency_ms", "double"),
        ("signal_strength", "double"),
        ("drop_rate", "double"),
        ("packet_loss", "double"),
        ("coverage_score", "double"),
    ),
    required=("customer_id", "measurement_date"),
    ranges=(
        ("latency_ms", 0, 10000),
        ("signal_strength", 0, 100),
        ("drop_rate", 0, 1),
        ("packet_loss", 0, 1),
        ("coverage_score", 0, 100),
    ),
    key=("customer_id", "measurement_date"),
    date_column="measurement_date",
)

SERVICE = FeedContract(
    feed="service",
    table="tickets",
    columns=(
        ("customer_id", "string"),
        ("ticket_date", "date"),
        ("ticket_count", "int"),
        ("complaint_type", "string"),
        ("waiting_time_min", "double"),
        ("resolution_time_min", "double"),
        ("csat_score", "int"),
        ("escalation_count", "int"),
    ),
    required=("customer_id", "ticket_date", "ticket_count"),
    enums=(("complaint_type", ("billing", "network", "service", "other")),),
    ranges=(
        ("ticket_count", 0, 10000),
        ("waiting_time_min", 0, 100000),
        ("resolution_time_min", 0, 100000),
        ("escalation_count", 0, 1000),
    ),
    key=("customer_id", "ticket_date", "complaint_type"),
    date_column="ticket_date",
    csat_rule=True,
)

CAMPAIGN = FeedContract(
    feed="campaign",
    table="campaign_touches",
    columns=(
        ("customer_id", "string"),
        ("campaign_id", "string"),
        ("campaign_date", "date"),
        ("promotion_type", "string"),
        ("coupon_used", "string"),
        ("converted", "string"),
        ("channel", "string"),
        ("campaign_cost", "double"),
    ),
    required=("customer_id", "campaign_id", "campaign_date"),
    enums=(
        ("promotion_type", ("discount", "bundle_upgrade", "free_trial", "loyalty_reward")),
        ("channel", ("sms", "email", "app_push", "call_center")),
    ),
    ranges=(("campaign_cost", 0, 100000),),
    key=("customer_id", "campaign_id", "campaign_date"),
    date_column="campaign_date",
    flags=("coupon_used", "converted"),
)

COST = FeedContract(
    feed="cost",
    table="direct_costs",
    columns=(
        ("customer_id", "string"),
        ("cost_month", "date"),
        ("cost_type", "string"),
        ("campaign_id", "string"),
        ("cost_amount", "double"),
    ),
    required=("customer_id", "cost_month", "cost_type", "cost_amount"),
    enums=(("cost_type", ("interconnect", "roaming", "support", "device_subsidy", "retention_offer")),),
    ranges=(("cost_amount", 0, 100000),),
    key=("customer_id", "cost_month", "cost_type", "campaign_id"),
    date_column="cost_month",
)

CONTRACTS: dict[str, FeedContract] = {c.feed: c for c in (CUSTOMER, USAGE, BILLING, NETWORK, SERVICE, CAMPAIGN)}
#: With the feed of direct costs, which only the cost fact reads.
ALL_CONTRACTS = CONTRACTS | {"cost": COST}
FACT_FEEDS = ("usage", "billing", "network", "service", "campaign")
