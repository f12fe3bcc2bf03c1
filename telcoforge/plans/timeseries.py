"""Trend, anomaly and period-comparison jobs over every monthly KPI series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telcoforge.operators import timeseries as ts
from telcoforge.plans.kpis import DEFAULT_SLA_MINUTES, metric_series
from telcoforge.plans.warehouse import Warehouse


def _series(spark: SparkSession, base_dir: str, sla_minutes: float = DEFAULT_SLA_MINUTES) -> DataFrame:
    return metric_series(Warehouse(spark, base_dir), sla_minutes)


def metric_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares trend of each KPI's monthly series: up, down or stable with confidence."""
    return ts.trend(_series(spark, base_dir))


def anomalies_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPI months two or more population standard deviations from the metric's mean."""
    return ts.anomalies_zscore(_series(spark, base_dir))


def anomalies_iqr(spark: SparkSession, base_dir: str, k: float = 1.5) -> DataFrame:
    """KPI months outside the interquartile fences of their metric."""
    return ts.anomalies_iqr(_series(spark, base_dir), k)


def anomalies_rolling(spark: SparkSession, base_dir: str, w: int = 3, threshold_pct: float = 20.0) -> DataFrame:
    """KPI months deviating from the trailing mean of the preceding ``w`` points."""
    return ts.anomalies_rolling(_series(spark, base_dir), w, threshold_pct)


def period_over_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month, quarter-over-quarter and year-over-year change of every KPI."""
    return ts.period_over_period(_series(spark, base_dir))


def variance_vs_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each KPI month against its historical average and the previous point."""
    return ts.variance_vs_baseline(_series(spark, base_dir))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

def _series_sql() -> str:
    from telcoforge.plans.kpis import (
        KPI_MARKETING_BLOCK_SQL,
        KPI_NETWORK_BLOCK_SQL,
        KPI_REVENUE_BLOCK_SQL,
        KPI_SERVICE_BLOCK_SQL,
        KPI_USAGE_BLOCK_SQL,
    )

    blocks = [KPI_USAGE_BLOCK_SQL, KPI_NETWORK_BLOCK_SQL, KPI_SERVICE_BLOCK_SQL, KPI_MARKETING_BLOCK_SQL, KPI_REVENUE_BLOCK_SQL]
    return "select * from (" + " union all ".join(f"select * from ({b}) b{i}" for i, b in enumerate(blocks)) + ") s where value is not null"


_SERIES = _series_sql()

METRIC_TREND_SQL = f"""
with s as ({_SERIES}),
i as (select *, row_number() over (partition by metric order by month) - 1 as idx from s),
g as (select metric, cast(count(*) as int) as points, min(month) as first_month, max(month) as last_month,
             avg(value) as mean, case when count(*) < 2 then 0 else coalesce(regr_slope(value, idx), 0) end as slope
      from i group by metric)
select metric, points, first_month, last_month, mean, slope,
       case when points < 2 then 'stable'
            when slope > 0.02 * (case when mean = 0 then 1 else abs(mean) end) then 'up'
            when slope < -0.02 * (case when mean = 0 then 1 else abs(mean) end) then 'down' else 'stable' end as direction,
       least(0.5 + 10 * abs(slope), 0.95) as confidence
from g
"""

ANOMALIES_ZSCORE_SQL = f"""
with s as ({_SERIES}),
w as (select *, count(*) over (partition by metric) as n, avg(value) over (partition by metric) as m,
             stddev_pop(value) over (partition by metric) as sd from s)
select metric, month, value as observed, round(m, 4) as expected, (value - m) / sd as z_score,
       case when m = 0 then 0 else round((value - m) / m * 100, 2) end as deviation_pct,
       case when abs((value - m) / sd) >= 3 then 'HIGH' else 'MEDIUM' end as severity
from w where n >= 5 and sd <> 0 and abs((value - m) / sd) >= 2
"""

ANOMALIES_IQR_SQL = f"""
with s as ({_SERIES}),
q as (select metric, count(*) as n, quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.75) as q3 from s group by metric)
select s.metric, s.month, s.value as observed, q.q1, q.q3,
       case when s.value < q.q1 - 1.5 * (q.q3 - q.q1) then 'low' else 'high' end as direction
from s join q on s.metric = q.metric
where q.n >= 4 and (s.value < q.q1 - 1.5 * (q.q3 - q.q1) or s.value > q.q3 + 1.5 * (q.q3 - q.q1))
"""

ANOMALIES_ROLLING_SQL = f"""
with s as ({_SERIES}),
w as (select *, row_number() over (partition by metric order by month) - 1 as k,
             avg(value) over (partition by metric order by month rows between 3 preceding and 1 preceding) as baseline
      from s)
select metric, month, value as observed, baseline, (value - baseline) / abs(baseline) * 100 as deviation_pct
from w where k >= 3 and baseline <> 0 and abs((value - baseline) / abs(baseline) * 100) > 20
"""

PERIOD_OVER_PERIOD_SQL = f"""
with s as ({_SERIES}),
k as (select * from (values ('mom', 1), ('qoq', 3), ('yoy', 12)) t(kind, n))
select s.metric, s.month, k.kind, s.value, p.value as previous, s.value - p.value as change,
       (s.value - p.value) / nullif(abs(p.value), 0) * 100 as rate_pct,
       case when p.value is null then null when s.value - p.value > 0 then 'up' when s.value - p.value < 0 then 'down'
            else 'flat' end as direction
from s cross join k left join s p on p.metric = s.metric and p.month = s.month - to_months(k.n)
"""

VARIANCE_VS_BASELINE_SQL = f"""
with s as ({_SERIES}),
w as (select *, avg(value) over (partition by metric order by month rows between unbounded preceding and 1 preceding) as hist_avg,
             lag(value) over (partition by metric order by month) as prev_value from s)
select metric, month, value, hist_avg, value - hist_avg as diff_hist, (value - hist_avg) / nullif(abs(hist_avg), 0) * 100 as pct_hist,
       prev_value, value - prev_value as diff_prev, (value - prev_value) / nullif(abs(prev_value), 0) * 100 as pct_prev
from w
"""


def metric_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One insight per KPI: its trend in words, a checked confidence and the evidence behind it."""
    from telcoforge.operators.insight import trend_insights

    return trend_insights(ts.trend(_series(spark, base_dir)), "monthly KPI blocks")
