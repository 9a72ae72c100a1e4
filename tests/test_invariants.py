"""Properties that must hold whatever the partitioning, order or restarts."""

import os

import pytest
from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.plans import extraction, marts, staging, star
from pricepanel.sources.tables import read_city_seed, read_price_reports, read_raw_prices, read_table
from .frames import data_dir, diff, duck, rows_of_duck, rows_of_spark

SMALL = "sf0.001"


def test_inflation_same_under_any_partitioning_and_order(spark):
    folder = data_dir(SMALL)
    raw = read_raw_prices(spark, folder)
    seed = read_city_seed(spark, folder)
    base = rows_of_spark(marts.inflation_mart(star.daily_fact(staging.stage_prices(raw), seed)))
    shuffled = raw.repartition(13).orderBy(F.rand(3))
    again = rows_of_spark(marts.inflation_mart(star.daily_fact(staging.stage_prices(shuffled), seed)))
    assert diff(again, base, tol=0.0) is None


def _files(spark, df, path, order, n):
    df.repartitionByRange(n, order).sortWithinPartitions(order).write.parquet(path)
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def _drop_last_commit(state_dir):
    """Forget the last finished batch, as a crash right before its commit would."""
    commits = f"{state_dir}/checkpoint/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


def test_write_raw_partitions_round_trip(spark):
    folder = data_dir(SMALL)
    got = rows_of_spark(jobs.write_raw_partitions(spark, folder))
    assert diff(got, rows_of_spark(read_raw_prices(spark, folder)), tol=0.0) is None


def test_refresh_default_is_latest_month_and_idempotent(spark):
    folder = data_dir(SMALL)
    once = rows_of_spark(jobs.refresh_reports(spark, folder))
    twice = rows_of_spark(jobs.refresh_reports(spark, folder))
    assert diff(twice, once, tol=0.0) is None
    reports = read_price_reports(spark, folder)
    latest = reports.agg(F.max(F.struct("anio", "mes"))).first()[0]
    raw = read_raw_prices(spark, folder)
    chosen = (
        extraction.newest_fetches(
            reports.where(
                (F.col("anio") == latest.anio)
                & (F.col("mes") == latest.mes)
                & F.col("canal").isin("tortillerias", "autoservicios")
            )
        )
        .select("source_url")
        .collect()
    )
    urls = {r.source_url for r in chosen}
    kept = raw.where(~F.col("source_url").isin(list(urls))).count()
    assert sum(1 for r in once if r[-1] not in urls) == kept


def test_streaming_monthly_prices_survive_restart_and_replay(spark, workdir):
    from pricepanel.streaming.monthly import STREAMING_MONTHLY_PRICES_SQL, read_monthly, run_monthly_prices

    folder = data_dir(SMALL)
    staged_files = f"{workdir}/all"
    names = _files(spark, read_table(spark, folder, "raw_prices"), staged_files, "scraped_at", 6)
    incoming = f"{workdir}/incoming"
    os.makedirs(incoming)
    seed = read_city_seed(spark, folder)
    out, state = f"{workdir}/monthly", f"{workdir}/state"
    for part in (names[:2], names[2:]):
        for name in part:
            os.link(f"{staged_files}/{name}", f"{incoming}/{name}")
        run_monthly_prices(spark, incoming, seed, out, state)
    _drop_last_commit(state)
    run_monthly_prices(spark, incoming, seed, out, state)
    got = rows_of_spark(read_monthly(spark, out))
    assert diff(got, rows_of_duck(duck(folder), STREAMING_MONTHLY_PRICES_SQL)) is None


def test_quality_report_counts_equal_check_results(spark):
    from pricepanel.operators import checks
    from pricepanel.plans import quality

    m = jobs.models(spark, data_dir("odd"))
    models = {
        "seed": m.seed,
        "staging": m.staged,
        "city": m.city,
        "prices_daily": m.fact,
        "inflation": m.inflation,
        "dispersion": m.dispersion,
        "channel_gap": m.gap,
    }
    report = {(r.model, r.check, r.column): r.failures for r in quality.quality_report(models).collect()}
    assert len(report) == 38
    for model, check, column, args in quality.DECLARED_CHECKS:
        df = models[model]
        if check == "not_null":
            v = checks.check_not_null(df, column)
        elif check == "unique":
            v = checks.check_unique(df, column)
        elif check == "unique_combination":
            v = checks.check_unique_combination(df, column.split(","))
        elif check == "accepted_values":
            v = checks.check_accepted_values(df, column, args)
        elif check == "relationship":
            v = checks.check_relationship(df, column, models[args[0]], args[1])
        else:
            v = checks.check_between(df, column, *args)
        assert report[(model, check, column)] == v.count(), (model, check, column)
    assert report[("seed", "unique_combination", "estado_raw,ciudad_raw")] == 2
