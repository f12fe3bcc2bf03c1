"""Made-up feed rows, written as the delivered tables that jobs read."""

import datetime as dt

from telcoforge.sources.contracts import CONTRACTS

LINEAGE = "source_filename string, import_batch_id string, imported_at timestamp"


def day(text):
    return dt.date.fromisoformat(text)


def delivery(number, when):
    return f"f{number}.csv", f"etl_{number}", dt.datetime.fromisoformat(when)


def write_feeds(spark, folder, rows):
    """All six feeds, with the given rows (without lineage) by feed and delivery."""
    for feed, contract in CONTRACTS.items():
        schema = ", ".join(f"{c} {t}" for c, t in contract.columns) + ", " + LINEAGE
        spark.createDataFrame([(*r, *d) for f, d, r in rows if f == feed], schema).coalesce(1).write.parquet(f"{folder}/{contract.table}.parquet")
    return str(folder)


def crm(n, status):
    return (f"CUST-{n:08d}", "Male", 30, "Wuhan", "Hubei", day("2024-01-10"), "prepaid", "P1", "Data 1", status)


def usage(n, date, mb):
    return (f"CUST-{n:08d}", day(date), 1.0, 1, mb, 0.0, 0.0, 0.0)
