"""Sources: the lookup CSV round trip and the expected-report manifest."""

import datetime as dt

from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.sources.reports import report_manifest
from pricepanel.sources.seed import load_city_seed, write_city_seed
from pricepanel.sources.tables import read_city_seed, read_price_reports

from .builders import seed_frame, seed_row
from .frames import data_dir, diff, rows_of_spark


def test_seed_csv_round_trip_keeps_codes_and_nulls(spark, workdir):
    rows = [
        seed_row("Colima", "Colima", code="06", muni="06002"),
        seed_row("Colima", " Colima  ", 'Two\nlines, "quoted" \\ and more'),
        ("Sonora", "Cd. Obregón", "Sonora", None, "26", None, "norte", None, None),
        ("Sonora", "Navojoa", "Sonora", "", "26", "26042", "Norte", 157000, True),
        seed_row("Colima", "Colima", code="06", muni="06002"),
    ]
    seed = seed_frame(spark, rows)
    path = f"{workdir}/cities.csv"
    write_city_seed(seed, path)
    back = load_city_seed(spark, path)
    assert dict(back.dtypes)["inegi_state_code"] == "string"
    assert diff(rows_of_spark(back), rows_of_spark(seed), tol=0.0) is None


def test_seed_table_round_trip(spark, workdir):
    seed = read_city_seed(spark, data_dir("odd"))
    path = f"{workdir}/cities.csv"
    write_city_seed(seed, path)
    assert diff(rows_of_spark(load_city_seed(spark, path)), rows_of_spark(seed), tol=0.0) is None


def test_manifest_addresses_match_landed_reports(spark):
    reports = read_price_reports(spark, data_dir("sf0.001")).where(F.col("canal") != "todos")
    base = "https://reportes.example.invalid/precios/MesPorDia.asp"
    zones = [r.zona for r in reports.select("zona").distinct().collect()]
    years = reports.agg(F.min("anio"), F.max("anio")).first()
    manifest = report_manifest(spark, base, years[0], years[1], dt.date(years[1], 12, 31), zones=zones)
    joined = reports.join(manifest.withColumnRenamed("source_url", "expected"), ["anio", "mes", "canal", "zona"])
    assert joined.count() == reports.count()
    assert joined.where(F.col("source_url") != F.col("expected")).count() == 0


def test_manifest_clips_only_the_as_of_year(spark):
    m = report_manifest(spark, "https://x.invalid/r", 2023, 2025, dt.date(2024, 3, 15))
    counts = {r.anio: r.n for r in m.groupBy("anio").agg(F.count("*").alias("n")).collect()}
    assert counts == {2023: 24, 2024: 6, 2025: 24}
    [url] = m.where("anio = 2024 AND mes = 3 AND canal = 'autoservicios'").select("source_url").first()
    assert "prod=2&dqMesMes=3&dqAnioMes=2024" in url


def test_manifest_job_lists_every_fetched_report_up_to_its_day(spark):
    folder = data_dir("sf0.001")
    rows = jobs.report_manifest(spark, folder).collect()
    listed = {r["source_url"] for r in rows}
    fetched = read_price_reports(spark, folder)
    last = fetched.agg(F.max("fetched_at")).first()[0]
    assert len(listed) == len(rows)
    assert not any((r["anio"], r["mes"]) > (last.year, last.month) for r in rows)
    shops = fetched.where(F.col("canal") != "todos").select("source_url").distinct().collect()
    assert {r["source_url"] for r in shops} <= listed
