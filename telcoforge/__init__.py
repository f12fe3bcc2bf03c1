"""telcoforge: telecom customer analytics on Apache Spark.

Raw operator feeds (CRM snapshots, daily usage, bills, network measurements,
service tickets, marketing touches) are validated under declared contracts,
deduplicated and loaded into a star schema; on top of it the library computes
KPIs, time-series analytics, customer-360 rows, a versioned feature store and
churn models. Everything is expressed with DataFrames so that Catalyst plans
the work and it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
