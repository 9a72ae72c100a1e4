"""Physical plans: pushdown, pruning, broadcast of the lookup, shared
partitioning of the series windows, and Python only in payload parsing."""

import contextlib
import datetime as dt
import io

from pricepanel import jobs
from pricepanel.operators import checks
from pricepanel.plans import extraction, marts, staging, star
from pricepanel.sources.tables import read_city_seed, read_price_reports, read_raw_prices

from .frames import data_dir

SMALL = "sf0.001"
PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_price_range_reaches_the_scan_and_lookup_is_broadcast(spark):
    folder = data_dir(SMALL)
    fact = star.daily_fact(staging.stage_prices(read_raw_prices(spark, folder)), read_city_seed(spark, folder))
    text = plan(fact)
    assert "PushedFilters: [IsNotNull(precio_kg), GreaterThanOrEqual(precio_kg,1.0), LessThanOrEqual(precio_kg,100.0)]" in text
    assert "BroadcastHashJoin" in text
    assert "hashpartitioning(" not in text


def test_models_run_without_python(spark):
    m = jobs.models(spark, data_dir(SMALL))
    for df in (m.fact, marts.inflation_from_monthly(m.monthly), marts.dispersion_mart(m.fact, m.city), m.gap):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_series_windows_share_one_exchange(spark):
    m = jobs.models(spark, data_dir(SMALL))
    text = plan(marts.inflation_from_monthly(m.monthly))
    assert text.count("Arguments: hashpartitioning(city_id") == 1


def test_report_parsing_runs_python_once_and_groups_without_new_shuffle(spark):
    reports = read_price_reports(spark, data_dir(SMALL))
    text = plan(extraction.parse_reports(reports))
    assert text.count("MapInPandas (") == 1
    assert text.count("Arguments: hashpartitioning(report_id") == 2
    assert text.count("Arguments: hashpartitioning(") == 2


def test_history_filters_reach_a_stored_fact(spark):
    m = jobs.models(spark, data_dir(SMALL))
    df = jobs.insights.city_history(m.fact, city="X", month=dt.date(2020, 1, 1), n=5)
    text = plan(df)
    assert "EqualTo(ciudad_canonical,X)" in text
    assert "GreaterThanOrEqual(fecha" in text


def test_lookup_join_beyond_the_bound_gives_the_same_rows(spark):
    from pricepanel.operators.joins import lookup_join

    folder = data_dir(SMALL)
    staged = staging.stage_prices(read_raw_prices(spark, folder))
    seed = read_city_seed(spark, folder)
    pair = ["estado_raw", "ciudad_raw"]
    hinted = lookup_join(staged, seed, pair, "left")
    unbounded = lookup_join(staged, seed, pair, "left", max_rows=0)
    def logical(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("extended")
        return out.getvalue().split("== Physical Plan ==")[0]

    assert "strategy=broadcast" in logical(hinted)
    assert "strategy=broadcast" not in logical(unbounded)
    assert hinted.exceptAll(unbounded).count() == 0 and unbounded.exceptAll(hinted).count() == 0
    assert hinted.count() == unbounded.count()


def test_uniqueness_moves_only_values_whose_hash_repeats(spark, monkeypatch):
    values = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "v string")
    found = checks.check_unique(values, "v")
    assert "LeftSemi" in plan(found)
    monkeypatch.setattr(checks, "REPEATED_MAX_HASHES", 0)
    assert found.collect() == checks.check_unique(values, "v").collect() == [("a", 2)]
