"""SQL text of the ingest rules, generated from the same contracts.

Used as an independent statement of the rules in tests (run by DuckDB over
the delivered tables registered as views under their names). Stored row
order is the scan order of the table (``row_number() over ()``).
"""

from __future__ import annotations

from telcoforge.sources.contracts import CONTRACTS, LINEAGE_COLUMNS, FeedContract


def _lit(v) -> str:
    return "'" + str(v).replace("'", "''") + "'"


def reason_sql(contract: FeedContract) -> str:
    branches = []
    types = contract.types
    for c in contract.required:
        cond = f"{c} is null" + (f" or {c} = ''" if types[c] == "string" else "")
        branches.append(f"when {cond} then 'missing_required:{c}'")
    for c, values in contract.enums:
        branches.append(f"when {c} is not null and {c} not in ({', '.join(_lit(v) for v in values)}) then 'invalid_enum:{c}'")
    for c, lo, hi in contract.ranges:
        branches.append(f"when {c} is not null and not ({c} between {lo} and {hi}) then 'out_of_range:{c}'")
    if contract.csat_rule:
        branches.append("when csat_score is not null and not (csat_score between 1 and 5) then 'out_of_range:csat_score'")
    if contract.discount_rule:
        branches.append("when discount_amount is not null and monthly_fee is not null and discount_amount > monthly_fee "
                        "then 'business_rule:discount_exceeds_fee'")
    return "case " + " ".join(branches) + " end"


def classified_sql(feed: str) -> str:
    """Every delivered row with ``reason`` (null = accepted) and ``_pos``."""
    c = CONTRACTS[feed]
    keys = ", ".join(["import_batch_id", *c.key])
    return (
        f"(select *, case when _reason is null and row_number() over (partition by {keys}, (_reason is null) "
        f"order by _pos) > 1 then 'duplicate_primary_key' else _reason end as reason "
        f"from (select *, {reason_sql(c)} as _reason from (select *, row_number() over () as _pos from {c.table}) s) r)"
    )


def accepted_sql(feed: str) -> str:
    """Accepted rows of a feed with contract columns, lineage and ``_pos``."""
    c = CONTRACTS[feed]
    cols = []
    for name in c.names:
        if name in c.flags:
            cols.append(f"case lower(trim({name})) when 'true' then true when 'false' then false end as {name}")
        else:
            cols.append(name)
    return f"(select {', '.join(cols)}, {', '.join(LINEAGE_COLUMNS)}, _pos from {classified_sql(feed)} k where reason is null)"
