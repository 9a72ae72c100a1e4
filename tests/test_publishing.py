"""Publishing to a kept folder and the dashboard built from it."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.plans import dashboard, insights, publish, quality

from .builders import raw_frame, seed_frame, seed_row, series_rows
from .frames import data_dir, diff, duck, rows_of_duck, rows_of_spark

MONTHS = [(2022 + m // 12, m % 12 + 1) for m in range(30)]


def prices(spark, start: float):
    """Two cities whose prices rise every month, in both channels."""
    rows = []
    for city in ("Colima", "Manzanillo"):
        for canal, extra in (("tortillerias", 2.0), ("autoservicios", 0.0)):
            series = {month: start + extra + 0.25 * i for i, month in enumerate(MONTHS)}
            rows += series_rows("Colima", city, series, canal)
    return raw_frame(spark, rows)


def test_a_blocked_model_keeps_its_last_published_dataset(spark, workdir, monkeypatch):
    seed = seed_frame(spark, [seed_row("Colima", "Colima"), seed_row("Colima", "Manzanillo")])

    def publish_from(start, seed, run):
        report = publish.build_and_publish(spark, prices(spark, start), seed, f"{workdir}/published", f"{workdir}/{run}")
        return {r["model"] for r in report.where("published").collect()}

    def cheapest():
        found = publish.scan_published(spark, f"{workdir}/published")
        return (
            found["prices_daily"].agg({"precio_kg": "min"}).first()[0],
            found["inflation"].agg({"precio_mensual": "min"}).first()[0],
        )

    everything = {"city", "prices_daily", "inflation", "dispersion", "channel_gap"}
    assert publish_from(10.0, seed, "first") == everything
    first = cheapest()
    # A city the lookup does not know fails a check that every published model builds on.
    assert publish_from(20.0, seed.where("ciudad_raw = 'Colima'"), "second") == set()
    assert cheapest() == first
    # A check of one mart blocks that mart alone.
    limit = ("inflation", "between", "precio_mensual", (0.0, 25.0))
    monkeypatch.setattr(quality, "DECLARED_CHECKS", [*quality.DECLARED_CHECKS, limit])
    assert publish_from(20.0, seed, "third") == everything - {"inflation"}
    assert cheapest() == (20.0, first[1])


PAGES = {
    ("national_monthly_price", None): insights.NATIONAL_MONTHLY_PRICE_SQL,
    ("latest_kpis", None): insights.LATEST_KPIS_SQL,
    ("municipality_prices", None): insights.MUNICIPALITY_PRICES_SQL,
    ("city_list", None): insights.CITY_LIST_SQL,
    ("channel_trend", None): insights.CHANNEL_TREND_SQL,
    ("gap_over_time", None): insights.GAP_OVER_TIME_SQL,
    ("latest_gap_by_city", None): insights.LATEST_GAP_BY_CITY_SQL,
    ("smoothed_national_yoy", "tortillerias"): insights.SMOOTHED_NATIONAL_YOY_SQL,
    ("peak_inflation", "tortillerias"): insights.PEAK_INFLATION_SQL,
    ("city_ranking", "tortillerias"): insights.CITY_RANKING_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dashboard_results_are_written_from_published_datasets(spark, workdir, scale):
    folder = data_dir(scale)
    jobs.build_dashboard(spark, folder, results=workdir)
    built = jobs.build_dashboard(spark, folder, results=workdir).collect()
    assert len(built) == len({(r["result"], r["canal"]) for r in built}) == 15
    con = duck(folder)
    for row in built:
        stored = spark.read.parquet(dashboard.result_path(workdir, row["result"], row["canal"]))
        assert stored.count() == row["n_rows"]
        sql = PAGES.get((row["result"], row["canal"]))
        if sql:
            assert diff(rows_of_spark(stored), rows_of_duck(con, sql), tol=1e-7) is None, row
        if row["result"] == "city_trends":
            series = f"SELECT count(*) FROM ({publish.marts.INFLATION_MART_SQL}) WHERE ciudad_canonical IS NOT NULL"
            assert [(row["n_rows"],)] == rows_of_duck(con, f"{series} AND canal = '{row['canal']}'")


def test_published_hash_keys_take_half_their_text(spark, workdir):
    keys = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("city_id")).coalesce(1)
    publish.write_published({"city": keys}, workdir, ["city"])
    assert sum(f.stat().st_size for f in Path(workdir, "city").glob("*.parquet")) < 20_000 * 32 * 0.7
