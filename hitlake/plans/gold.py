"""Gold-layer jobs: the marketing mart and reports over the merged clean view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlake.operators import approx, marts, reports, views, visitors, visits
from hitlake.schemas import MART_SCHEMA
from hitlake.session import new_work_dir, use_utc
from hitlake.sinks import write_table
from hitlake.sources import Dataset, read_layer


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return views.silver_view(Dataset(data_dir).silver(spark))


def marketing_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketing mart as a lazy plan over the stored clean layer."""
    return marts.marketing_performance(_view(spark, data_dir))


def refresh_mart(spark: SparkSession, mart: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Overwrite the gold table with `mart`, sorted by (event_date, utm_source),
    and return it read back."""
    out = out_dir or new_work_dir(spark, "gold")
    write_table(mart, out, sort=["event_date", "utm_source", "utm_medium", "utm_campaign"])
    return read_layer(spark, out, MART_SCHEMA)


def mart_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the gold marketing table from the stored clean layer."""
    return refresh_mart(spark, marketing_mart(spark, data_dir), out_dir)


def mart_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per traffic source with month-level distinct counts."""
    return marts.monthly_rollup(_view(spark, data_dir))


def top_campaigns_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten campaigns by revenue in each month."""
    return reports.top_campaigns_by_revenue(_view(spark, data_dir))


def source_medium_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rate and reach per traffic source and medium."""
    return reports.source_medium_bounce(_view(spark, data_dir))


def top_referer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most frequent referring hosts in each month."""
    return reports.top_referer_domains(_view(spark, data_dir))


def top_search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty most frequent search phrases over the whole clean history."""
    return reports.top_search_phrases(_view(spark, data_dir))


def url_domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views and visitors per site host."""
    return reports.url_domain_traffic(_view(spark, data_dir))


def device_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of mobile hits and visitors."""
    return reports.device_mix_daily(_view(spark, data_dir))


def region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, visitors and revenue per region."""
    return reports.region_traffic(_view(spark, data_dir))


def heavy_users_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred visitors with the most clean hits."""
    return reports.heavy_users(_view(spark, data_dir))


def order_revenue_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue with each order counted once."""
    return reports.order_revenue_once(_view(spark, data_dir))


def goal_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits and visitors reaching each goal."""
    return reports.goal_conversions(_view(spark, data_dir))


def campaign_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of views per campaign row of the mart."""
    return reports.campaign_daily_trend(marketing_mart(spark, data_dir))


def traffic_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits and visitors per traffic-source code."""
    return reports.traffic_source_mix(_view(spark, data_dir))


def approx_unique_users_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart groups with approximate distinct visitors."""
    return approx.approx_unique_users_mart(_view(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of paid hit amounts per month."""
    return approx.approx_order_value_quantiles(_view(spark, data_dir))


def approx_heavy_url_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs taking at least one percent of clean hits."""
    return approx.heavy_url_hitters(_view(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per load day in the raw layer."""
    use_utc(spark)
    return approx.approx_daily_reach(Dataset(data_dir).bronze(spark))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views of the clean history grouped into visits."""
    return visits.visitor_sessions(_view(spark, data_dir))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue by the campaign that last brought the buyer."""
    return visitors.order_attribution(_view(spark, data_dir))


def visitor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning visitors and their revenue by month of first visit."""
    return visitors.cohort_retention(_view(spark, data_dir))


def visitor_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor ids merged into people by the order numbers that they share."""
    return visitors.visitor_identities(_view(spark, data_dir))
