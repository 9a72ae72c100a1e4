"""Stopped merges, rejected reports and unusual pages and lookups, on small built inputs."""

import datetime as dt
import glob

import pytest

from pricepanel.functions.html_tables import extract_tables
from pricepanel.functions.numbers import exact_mean_unbounded, parse_price
from pricepanel.plans import marts, staging, star
from tests.builders import raw_frame, raw_row, seed_frame, seed_row

DAY = dt.datetime(2024, 1, 3)


def test_spans_fill_what_they_say():
    page = b"<table><tr><td colspan=1500>a</td><td>b</td></tr><tr><td rowspan=9999999>c</td></tr><tr><td>d</td></tr></table>"
    (table,) = extract_tables(page)
    assert table[0] == ["a"] * 1500 + ["b"]
    assert len(table) == 3 and table[2][:2] == ["c", "d"]


def test_charset_is_found_anywhere_in_the_head():
    page = b"<head>" + b" " * 9000 + b"<meta charset=windows-1252></head><body><table><tr><td>A\xf1o \xc3\xb1</td></tr></table>"
    assert extract_tables(page) == [[["A\u00f1o \u00c3\u00b1"]]]


def test_means_of_very_large_prices_are_exact(spark):
    prices = spark.createDataFrame([(9e8,)] * 20_000 + [(3e12,), (None,)], "p double")
    mean = prices.agg(exact_mean_unbounded("p").alias("m")).first()["m"]
    assert mean == pytest.approx((9e8 * 20_000 + 3e12) / 20_001, rel=1e-15)


def test_usual_and_large_prices_share_one_mean(spark):
    prices = spark.createDataFrame([(-0.5,), (20.25,), (3e12,), (None,)], "p double")
    assert prices.agg(exact_mean_unbounded("p")).first()[0] == pytest.approx((19.75 + 3e12) / 3, rel=1e-15)


def test_a_price_starts_with_a_digit(spark):
    rows = spark.createDataFrame([(".5",), ("0.5",), ("5.",)], "t string")
    assert [r[0] for r in rows.select(parse_price("t")).collect()] == [None, 0.5, 5.0]


def test_one_row_per_month_when_the_lookup_names_a_city_twice(spark):
    raw = raw_frame(spark, [raw_row("E", "C", DAY, 10.0), raw_row("E", "C", DAY.replace(day=5), 12.0)])
    seed = seed_frame(spark, [seed_row("E", "C", "Zeta"), seed_row("E", "C", "Alfa"), seed_row("E", "C", None)])
    (month,) = marts.monthly_prices(star.daily_fact(staging.stage_prices(raw), seed)).collect()
    assert month["precio_mensual"] == 11.0 and month["ciudad_canonical"] == "Alfa"
