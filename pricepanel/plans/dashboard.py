"""Dashboard build: every result the dashboard's pages show, from the published datasets alone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pricepanel.plans import insights
from pricepanel.plans.quality import CHANNELS


def dashboard_results(published: Mapping[str, DataFrame]) -> dict[tuple[str, str | None], DataFrame]:
    """Results by name and chosen channel; None where the page offers no choice."""
    inflation, gap = published["inflation"], published["channel_gap"]
    cities = insights.city_list(inflation)
    results = {
        ("national_monthly_price", None): insights.national_monthly_price(inflation),
        ("latest_kpis", None): insights.latest_kpis(inflation),
        ("municipality_prices", None): insights.municipality_prices(inflation, published["city"]),
        ("city_list", None): cities,
        ("channel_trend", None): insights.channel_trend(gap),
        ("gap_over_time", None): insights.gap_over_time(gap),
        ("latest_gap_by_city", None): insights.latest_gap_by_city(gap),
    }
    for canal in CHANNELS:
        results |= {
            ("smoothed_national_yoy", canal): insights.smoothed_national_yoy(inflation, canal),
            ("peak_inflation", canal): insights.peak_inflation(inflation, canal),
            ("city_ranking", canal): insights.city_ranking(inflation, canal),
            ("city_trends", canal): insights.city_trends(inflation, cities, canal),
        }
    return results


def result_path(root: str, name: str, canal: str | None = None) -> str:
    """Where a result is kept; a build replaces what the one before left there."""
    return f"{root}/{name}/{canal or 'all'}"


def build_dashboard(spark: SparkSession, published: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write every result as its own dataset below ``root``; one row per result with its row count."""
    built = []
    for (name, canal), result in dashboard_results(published).items():
        path = result_path(root, name, canal)
        result.write.mode("overwrite").parquet(path)
        built.append((name, canal, spark.read.schema(result.schema).parquet(path).count()))
    return spark.createDataFrame(built, "result string, canal string, n_rows long")
