"""Garbled cells and rejected fetches stay the business of their own report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.functions.html_tables import extract_tables
from pricepanel.operators import checks
from pricepanel.operators.ordered import label_runs
from pricepanel.plans import extraction
from tests.builders import pad, report_frame
from tests.frames import data_dir

FETCHED = dt.datetime(2024, 7, 1)


def page(*prices):
    """A made-up report page with one city."""
    labels = "".join(f"<th>Lun {i}</th>" for i in range(3, 3 + len(prices)))
    cells = "".join(f"<td>{p}</td>" for p in prices)
    return pad(
        f"<table><tr><th>Estado</th><th>Ciudad</th>{labels}</tr><tr><td>Colima</td><td>Tecomán</td>{cells}</tr></table>"
    )


def reports(spark, pages, fetched=FETCHED, first_id=1):
    rows = [(first_id + i, i, 2024, 6, "tortillerias", content, fetched) for i, content in enumerate(pages)]
    return report_frame(spark, rows)


def prices(frame):
    return sorted((r.source_url[-1], r.fecha.day, r.precio_kg) for r in frame.collect())


def test_a_task_holds_few_reports_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(extraction, "REPORTS_PER_TASK", 4)
    bodies = extraction.report_bodies(reports(spark, [page("1")] * 400))
    placed = bodies.select("report_id", F.spark_partition_id().alias("task")).distinct().collect()
    tasks = [r.task for r in placed]
    assert len(placed) == 400 and max(tasks.count(t) for t in set(tasks)) <= 20


def test_only_span_attributes_span():
    cells = '<td data-colspan="3">a</td><td title="colspan=3">b</td><td COLSPAN = \'2\' colspan=5>c</td><td colspan=2>d</td>'
    assert extract_tables(f"<table><tr>{cells}</tr></table>".encode()) == [[["a", "b", "c", "c", "d", "d"]]]


def test_scanned_reports_have_their_size(spark):
    found = extraction.scan_reports(reports(spark, [page("1"), b"x" * 999, b"x" * 1000]))
    assert [(r.report_id, r.n_bytes, r.error) for r in found.orderBy("report_id").collect()] == [
        (1, len(page("1")), None),
        (2, 999, "too small"),
        (3, 1000, None),
    ]


def test_runs_are_numbered_from_one(spark):
    states = ["A", "A", "B", None, None, "A", "C", "C"]
    frame = spark.createDataFrame([(1, i, s) for i, s in enumerate(states)], "report_id int, row_idx int, estado string")
    found = label_runs(frame, "estado", ["report_id"], "row_idx").orderBy("row_idx")
    assert [r.run_id for r in found.collect()] == [1, 1, 2, 3, 3, 4, 5, 5]


def test_orphan_keys_are_found(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "city_id string")
    found = checks.check_relationship(child, "city_id", spark.createDataFrame([("a",)], "city_id string"), "city_id")
    assert {r[0] for r in found.collect()} == {"b"}


def test_quantiles_are_prices_of_their_rank(spark):
    groups = {}
    for r in jobs.non_metro_city_months(spark, data_dir("sf0.001")).collect():
        groups.setdefault((r.canal, r.mes), []).append(r.precio)
    found = jobs.approx_city_price_quantiles(spark, data_dir("sf0.001")).collect()
    assert {(r.canal, r.mes) for r in found} == set(groups)
    for r in found:
        ranked = sorted(groups[r.canal, r.mes])
        assert r.n == len(ranked)
        for share, value in zip((0.1, 0.25, 0.5, 0.75, 0.9), (r.p10, r.p25, r.p50, r.p75, r.p90)):
            assert value == ranked[max(0, -int(-share * len(ranked) // 1) - 1)]
