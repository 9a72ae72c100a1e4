"""Every query with expected-result SQL, run by DuckDB over the same tables."""

import pytest

from pricepanel import jobs
from pricepanel.plans import insights, marts, staging
from pricepanel.streaming import monthly

from .frames import data_dir, diff, duck, rows_of_duck, rows_of_spark

ORDERED = {
    jobs.national_monthly_price,
    jobs.smoothed_national_yoy,
    jobs.peak_inflation,
    jobs.city_list,
    jobs.city_trends,
    jobs.city_ranking,
    jobs.channel_trend,
    jobs.gap_over_time,
    jobs.latest_gap_by_city,
    jobs.most_expensive_cities,
    jobs.city_history,
    jobs.dearest_cities_with_inflation,
    jobs.regional_monthly_price,
    jobs.price_change_calendar,
}

# The odd tables (NULL prices, repeats, duplicate lookup keys) are larger, so
# only the models with the most NULL and duplicate handling run on them.
ODD_CASES = {
    jobs.stage_prices,
    jobs.city_dimension,
    jobs.daily_fact,
    jobs.monthly_prices,
    jobs.inflation_mart,
    jobs.dispersion_mart,
    jobs.channel_gap_mart,
    jobs.check_unique,
    jobs.check_unique_combination,
    jobs.unmatched_cities,
    jobs.upsert_price_updates,
    jobs.suspect_prices,
    jobs.price_summary_levels,
}


@pytest.fixture(scope="module")
def cons():
    return {}


def _compare(spark, cons, scale, job, sql):
    folder = data_dir(scale)
    con = cons.setdefault(scale, duck(folder))
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(con, sql)
    assert diff(got, want, ordered=job in ORDERED, tol=1e-7) is None, diff(got, want, job in ORDERED, 1e-7)


def test_streaming_monthly_state_matches_batch(spark, cons, workdir):
    from pricepanel.sources.tables import read_city_seed, read_table
    from pricepanel.streaming.monthly import read_monthly, run_monthly_prices

    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "raw_prices")
    source = f"{workdir}/incoming"
    raw.repartitionByRange(4, "scraped_at").write.parquet(source)
    run_monthly_prices(spark, source, read_city_seed(spark, folder), f"{workdir}/out", f"{workdir}/state")
    got = rows_of_spark(read_monthly(spark, f"{workdir}/out"))
    con = cons.setdefault("sf0.001", duck(folder))
    assert diff(got, rows_of_duck(con, monthly.STREAMING_MONTHLY_PRICES_SQL)) is None
