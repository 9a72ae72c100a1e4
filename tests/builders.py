"""Small hand-built inputs for the golden cases."""

from __future__ import annotations

import datetime as dt

from pricepanel.schemas import CITY_SEED, PRICE_REPORTS, RAW_PRICES

SCRAPED = dt.datetime(2024, 2, 1, 12, 0, 0)
URL = "https://reports.example.invalid/prices?month={m}&year={y}&channel={c}"
REGION_OF = {"Colima": "Occidente", "Sonora": "Norte"}


def raw_row(estado, ciudad, fecha, precio, canal="tortillerias", scraped=SCRAPED, url=None):
    return (
        estado,
        ciudad,
        fecha,
        precio,
        canal,
        fecha.year,
        fecha.month,
        scraped,
        url or URL.format(m=fecha.month, y=fecha.year, c=canal),
    )


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_PRICES)


def seed_row(estado, ciudad, canonical=None, region="Norte", metro=False, code="01", muni="01001"):
    return (estado, ciudad, estado, canonical or ciudad, code, muni, region, None, metro)


def seed_frame(spark, rows):
    return spark.createDataFrame(rows, CITY_SEED)


def month_days(year: int, month: int):
    """Mondays, Wednesdays and Fridays of a month, as dates."""
    d = dt.date(year, month, 1)
    while d.month == month:
        if d.weekday() in (0, 2, 4):
            yield d
        d += dt.timedelta(days=1)


def series_rows(estado, ciudad, prices_by_month, canal="tortillerias"):
    """Raw rows for one series: every M/W/F of each month at that month's price."""
    rows = []
    for (y, m), price in prices_by_month.items():
        for d in month_days(y, m):
            rows.append(raw_row(estado, ciudad, d, price, canal))
    return rows


def report_frame(spark, reports):
    """reports: list of (report_id, zona, anio, mes, canal, html_bytes, fetched_at)."""
    rows = [
        (rid, zona, y, m, c, URL.format(m=m, y=y, c=c) + f"&zona={zona}", fetched, content)
        for rid, zona, y, m, c, content, fetched in reports
    ]
    return spark.createDataFrame(rows, PRICE_REPORTS)


def pad(html: str, size: int = 1200) -> bytes:
    """Pad a page with a comment so it passes the minimum payload size."""
    body = html.encode("utf-8")
    if len(body) < size:
        body += b"<!--" + b" " * (size - len(body)) + b"-->"
    return body
