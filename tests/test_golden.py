"""Hand-worked cases: report extraction, inflation, dispersion, channel gap,
boundaries and refresh."""

import datetime as dt

import pytest

from pricepanel.plans import extraction, marts, staging, star

from .builders import pad, raw_frame, raw_row, report_frame, seed_frame, seed_row, series_rows

FEB = dt.datetime(2023, 3, 5, 8, 0, 0)

# A made-up February 2023 shop report: banner table, title row, header,
# a state given by rowspan with its subtotal, a state left blank under its
# first row, a metro area written with &nbsp;, the national average and a note.
G1_ROWS = """
<tr><td colspan="6">Reporte</td></tr>
<tr><td>Estado</td><td>Ciudad</td><td>Mié 1</td><td>Vie 3</td><td>Jue 30</td><td>Media</td></tr>
<tr><td rowspan="2">Colima</td><td>Colima</td><td>20</td><td>ND</td><td>21</td><td>20</td></tr>
<tr><td>Colima</td><td>99</td><td>99</td><td>99</td><td>99</td></tr>
<tr><td>Sonora</td><td>Hermosillo</td><td>24</td><td>25</td><td>25</td><td>25</td></tr>
<tr><td></td><td>Hermosillo</td><td>26</td><td>ND</td><td>26</td><td>26</td></tr>
<tr><td></td><td>ZM&nbsp;Norte</td><td>150</td><td>22</td><td>22</td><td>22</td></tr>
<tr><td></td><td>Sonora</td><td>99</td><td>99</td><td>99</td><td>99</td></tr>
<tr><td>Promedio nacional</td><td>Todas</td><td>50</td><td>50</td><td>50</td><td>50</td></tr>
<tr><td>Nota: ejemplo</td><td></td><td></td><td></td><td></td><td></td></tr>
"""


def g1_page(rows=G1_ROWS):
    return pad(
        '<html><head><meta charset="utf-8"></head><body>'
        "<table><tr><td>Banner</td></tr></table>"
        f"<table>{rows}</table></body></html>"
    )


def test_report_extraction_golden(spark):
    reports = report_frame(spark, [(1, 0, 2023, 2, "tortillerias", g1_page(), FEB)])
    parsed = extraction.parse_reports(reports)
    raw = extraction.raw_rows(parsed)
    got = {(r.estado, r.ciudad, str(r.fecha)): r.precio_kg for r in raw.collect()}
    assert got == {
        ("Colima", "Colima", "2023-02-01"): 20.0,
        ("Colima", "Colima", "2023-02-03"): None,
        ("Sonora", "Hermosillo", "2023-02-01"): 25.0,
        ("Sonora", "Hermosillo", "2023-02-03"): 25.0,
        ("Sonora", "ZM\xa0Norte", "2023-02-01"): 150.0,
        ("Sonora", "ZM\xa0Norte", "2023-02-03"): 22.0,
    }
    assert {r.scraped_at for r in raw.collect()} == {FEB}
    staged = staging.stage_prices(raw).collect()
    assert len(staged) == 4
    metro = {r.ciudad_raw: r.is_zona_metropolitana for r in staged}
    assert metro["ZM Norte"] is False


def test_city_named_like_state_without_subtotal_is_dropped(spark):
    rows = G1_ROWS.replace("<tr><td>Colima</td><td>99</td><td>99</td><td>99</td><td>99</td></tr>", "")
    rows = rows.replace('rowspan="2"', "")
    reports = report_frame(spark, [(1, 0, 2023, 2, "tortillerias", g1_page(rows), FEB)])
    raw = extraction.raw_rows(extraction.parse_reports(reports))
    assert {r.estado for r in raw.collect()} == {"Sonora"}


def test_bad_reports_are_rejected_not_fatal(spark):
    small = pad("<html><table><tr><td>Estado</td><td>Ciudad</td></tr></table></html>", 0)[:999]
    no_table = pad("<html><body><p>Sin datos</p></body></html>")
    no_header = pad("<html><table><tr><td>A</td><td>B</td><td>1</td></tr></table></html>")
    reports = report_frame(
        spark,
        [
            (1, 0, 2023, 2, "tortillerias", g1_page(), FEB),
            (2, 1, 2023, 2, "tortillerias", small, FEB),
            (3, 2, 2023, 2, "tortillerias", no_table, FEB),
            (4, 3, 2023, 2, "tortillerias", no_header, FEB),
        ],
    )
    parsed = extraction.parse_reports(reports)
    outcomes = {r.report_id: r.reason for r in extraction.report_outcomes(reports, parsed).collect()}
    assert outcomes == {1: None, 2: "too small", 3: "no table", 4: "no header"}
    assert extraction.raw_rows(parsed).count() == 6


def test_report_without_rows_is_rejected(spark):
    rows = "<tr><td>Estado</td><td>Ciudad</td><td>Lun 1</td></tr><tr><td>Nota: nada</td><td></td><td></td></tr>"
    reports = report_frame(spark, [(7, 0, 2023, 2, "tortillerias", g1_page(rows), FEB)])
    parsed = extraction.parse_reports(reports)
    [outcome] = extraction.report_outcomes(reports, parsed).collect()
    assert outcome.reason == "no rows"


def _fact(spark, rows, seed_rows):
    staged = staging.stage_prices(raw_frame(spark, rows))
    return star.daily_fact(staged, seed_frame(spark, seed_rows))


def _g2_prices():
    prices = {}
    for y in (2020, 2021, 2022):
        for m in range(1, 13):
            if y == 2020 and m <= 3:
                prices[(y, m)] = 10.0
            elif y <= 2021:
                prices[(y, m)] = 11.0
            elif m <= 6:
                prices[(y, m)] = 12.1
    return prices


def test_inflation_golden(spark):
    fact = _fact(spark, series_rows("Colima", "Colima", _g2_prices()), [seed_row("Colima", "Colima")])
    rows = {str(r.mes)[:7]: r for r in marts.inflation_mart(fact).collect()}
    assert len(rows) == 15 and min(rows) == "2021-04"
    assert rows["2021-04"].inflacion_mom is None and rows["2021-04"].precio_promedio_12m == pytest.approx(11.0)
    assert rows["2022-01"].inflacion_mom == pytest.approx(0.1)
    assert rows["2022-01"].inflacion_yoy is None
    assert rows["2022-01"].precio_promedio_12m == pytest.approx(11.11)
    assert rows["2022-04"].inflacion_mom == pytest.approx(0.0)
    assert rows["2022-04"].inflacion_yoy == pytest.approx(0.1)
    assert rows["2022-04"].precio_promedio_12m == pytest.approx(11.366667, abs=1e-6)


def test_inflation_lags_count_rows_after_a_gap(spark):
    prices = {k: v for k, v in _g2_prices().items() if k != (2021, 6)}
    fact = _fact(spark, series_rows("Colima", "Colima", prices), [seed_row("Colima", "Colima")])
    rows = sorted(marts.inflation_mart(fact).collect(), key=lambda r: r.mes)
    assert len(rows) == 14
    first_yoy = next(r for r in rows if r.inflacion_yoy is not None)
    assert str(first_yoy.mes) == "2022-05-01"
    assert first_yoy.precio_ano_anterior == pytest.approx(11.0)


def test_constant_series_with_nine_and_ten_observations_has_no_rows(spark):
    rows = []
    for y in (2019, 2020, 2021):
        for m in range(1, 13):
            n = 9 if m % 2 else 10
            for d in range(1, n + 1):
                rows.append(raw_row("Sonora", "Nogales", dt.date(y, m, d), 9.1))
    fact = _fact(spark, rows, [seed_row("Sonora", "Nogales")])
    monthly = marts.monthly_prices(fact)
    assert {r.precio_mensual for r in monthly.collect()} == {9.1}
    assert marts.inflation_mart(fact).count() == 0


def _dispersion(spark, prices, extra_seed=()):
    rows = [raw_row("Edo", name, dt.date(2023, 5, 3), p) for name, p in prices]
    seeds = [seed_row("Edo", name, metro=name.startswith("ZM")) for name, _ in prices if name != "Missing"]
    staged = staging.stage_prices(raw_frame(spark, rows))
    dim = star.city_dimension(staged, seed_frame(spark, seeds + list(extra_seed)))
    return marts.dispersion_mart(star.daily_fact(staged, seed_frame(spark, seeds)), dim).collect()


def test_dispersion_golden(spark):
    [row] = _dispersion(spark, [("A", 10.0), ("B", 12.0), ("C", 14.0), ("ZM Metro", 50.0), ("Missing", 5.0)])
    assert row.n_ciudades == 3
    assert row.precio_promedio == pytest.approx(12.0)
    assert (row.precio_minimo, row.precio_maximo, row.rango) == (10.0, 14.0, 4.0)
    assert row.desviacion_estandar == pytest.approx(2.0)
    assert row.coeficiente_variacion == pytest.approx(0.166667, abs=1e-6)
    assert (row.ciudad_mas_barata, row.ciudad_mas_cara) == ("A", "C")


def test_dispersion_single_city_and_ties(spark):
    [single] = _dispersion(spark, [("A", 10.0)])
    assert single.desviacion_estandar is None and single.coeficiente_variacion is None
    [tie] = _dispersion(spark, [("B", 10.0), ("A", 10.0)])
    assert tie.ciudad_mas_barata == "A" and tie.ciudad_mas_cara == "A"


def test_channel_gap_golden(spark):
    day = dt.date(2023, 5, 3)
    rows = [
        raw_row("Edo", "A", day, 20.0, "tortillerias"),
        raw_row("Edo", "A", day, 12.5, "autoservicios"),
        raw_row("Edo", "B", day, 20.0, "tortillerias"),
        raw_row("Edo", "B", day, 10.0, "autoservicios"),
        raw_row("Edo", "C", day, 15.0, "tortillerias"),
    ]
    seeds = [seed_row("Edo", c) for c in "ABC"]
    gap = marts.channel_gap_mart(_fact(spark, rows, seeds))
    got = {r.ciudad_canonical: (r.gap_absoluto, r.gap_relativo) for r in gap.collect()}
    assert got == {"A": (7.5, 0.6), "B": (10.0, 1.0)}
    from pricepanel.plans import insights

    [trend] = insights.channel_trend(gap).collect()
    assert trend.gap_promedio == pytest.approx(0.8)


def test_price_bounds_and_calendar(spark):
    prices = [0.99, 1.0, 100.0, 100.01, None, float("nan")]
    rows = [raw_row("Edo", f"C{i}", dt.date(2024, 1, 7), p) for i, p in enumerate(prices)]
    staged = staging.stage_prices(raw_frame(spark, rows))
    assert sorted(r.precio_kg for r in staged.collect()) == [1.0, 100.0]
    [cal] = star.calendar_attributes(staged).select("trimestre", "dia_semana").distinct().collect()
    assert (cal.trimestre, cal.dia_semana) == (1, 0)


def test_names_are_cleaned_and_keys_follow(spark):
    day = dt.date(2024, 1, 8)
    rows = [
        raw_row("Sonora ", "San\xa0Luis ", day, 10.0),
        raw_row("Sonora", "San Luis", day, 11.0),
        raw_row("Sonora", "san luis", day, 12.0),
    ]
    staged = staging.stage_prices(raw_frame(spark, rows)).collect()
    assert {r.ciudad_raw for r in staged} == {"San Luis", "san luis"}
    ids = [r.price_id for r in staged if r.ciudad_raw == "San Luis"]
    assert len(set(ids)) == 1
    import hashlib

    assert ids[0] == hashlib.md5("Sonora-San Luis-2024-01-08-tortillerias".encode()).hexdigest()


def _page(month: int, price: str, city="Hermosillo") -> bytes:
    days = "".join(f"<td>Lun {d}</td>" for d in (1, 8))
    vals = "".join(f"<td>{price}</td>" for _ in (1, 8))
    return pad(
        f"<html><table><tr><td>Estado</td><td>Ciudad</td>{days}</tr>"
        f"<tr><td>Sonora</td><td>{city}</td>{vals}</tr></table></html>"
    )
