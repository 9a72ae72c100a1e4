"""Price versions, published revisions and reconciliation against plain Python recomputations."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.plans import extraction, marts, revisions, staging
from pricepanel.sources.tables import read_city_seed, read_price_reports, read_raw_prices
from tests.bruteforce_reports import report_rows
from tests.builders import pad, raw_frame, raw_row, report_frame, seed_frame
from tests.frames import data_dir, diff, rows_of_spark
from tests.test_plans import plan

SCALE = "sf0.001"


def all_versions(reports):
    """Versions from reading every payload by itself."""
    fetches = defaultdict(dict)
    for r in sorted(reports, key=lambda r: r.report_id):
        rows = report_rows(bytes(r.content), r.anio, r.mes)
        if rows and not isinstance(rows, str):
            fetches[r.source_url, r.canal][r.fetched_at] = rows
    found = []
    for (url, canal), listed in fetches.items():
        open_versions = {}
        for at, rows in sorted(listed.items()):
            for key in [k for k, (price, _) in open_versions.items() if k not in rows or not same(rows[k], price)]:
                price, since = open_versions.pop(key)
                found.append((url, canal, *key, price, since, at))
            for key, price in rows.items():
                open_versions.setdefault(key, (price, at))
        found += [(url, canal, *key, price, since, None) for key, (price, since) in open_versions.items()]
    return found


def same(a, b):
    return a is b if a is None or b is None else round(a, 6) == round(b, 6)


def test_history_equals_reading_every_fetch(spark, workdir):
    reports = read_price_reports(spark, data_dir(SCALE))
    expected = all_versions(reports.collect())
    assert any(row[-1] is not None for row in expected)
    assert diff(rows_of_spark(jobs.price_revision_history(spark, data_dir(SCALE))), naive(expected)) is None
    # In parts, in no order, and once more.
    for part in (2, 0, 1, 1):
        chosen = reports.where(F.pmod(F.hash("report_id"), F.lit(3)) == part)
        revisions.extend_history(spark, chosen, f"{workdir}/history", f"{workdir}/run")
    assert diff(rows_of_spark(revisions.read_history(spark, f"{workdir}/history")), naive(expected)) is None


def naive(rows):
    """Times as the comparison helper gives them: UTC without a zone."""
    strip = lambda v: v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
    return [tuple(strip(v) for v in row) for row in rows]


def page(prices):
    """A made-up report page: one state, a price per city on day 3."""
    body = "".join(f"<tr><td>Colima</td><td>{c}</td><td>{p}</td></tr>" for c, p in prices.items())
    return pad(f"<table><tr><th>Estado</th><th>Ciudad</th><th>Lun 3</th></tr>{body}</table>")


def test_versions_end_when_a_price_changes_or_vanishes(spark, workdir):
    at = [dt.datetime(2024, 6, day, 12) for day in range(1, 6)]
    pages = [{"A": 10, "B": 20}, {"A": 10}, None, {"A": 11, "B": 20}, {"A": 12, "B": 20}]
    rows = [
        (i, 1, 2024, 6, "tortillerias", page(p) if p else b"no data", at[i]) for i, p in enumerate(pages)
    ]
    # Fetched at the same time as the last one, with a larger id.
    rows.append((9, 1, 2024, 6, "tortillerias", page({"A": 11, "B": 20}), at[4]))
    reports = report_frame(spark, rows)
    for order in ([0, 1, 2, 3, 4, 9], [9, 3, 0, 4, 2, 1]):
        root = f"{workdir}/history-{order[0]}"
        for report_id in order:
            revisions.extend_history(spark, reports.where(F.col("report_id") == report_id), root, f"{workdir}/run")
        found = revisions.read_history(spark, root).select("ciudad", "precio_kg", "valid_from", "valid_to")
        assert sorted(map(tuple, found.collect()), key=str) == [
            ("A", 10.0, at[0], at[3]),
            ("A", 11.0, at[3], None),
            ("B", 20.0, at[0], at[1]),
            ("B", 20.0, at[3], None),
        ]


def test_a_batch_already_merged_changes_nothing(spark):
    folder = data_dir(SCALE)
    raw = read_raw_prices(spark, folder)
    latest = raw.where("anio = 2025 and mes = 12")
    seed = read_city_seed(spark, folder)
    assert latest.count() and revisions.published_revisions(raw, latest, seed).isEmpty()
    assert revisions.published_revisions(raw, latest.limit(0), seed).isEmpty()
    assert revisions.published_revisions(raw.limit(0), raw.limit(0), seed_frame(spark, [])).isEmpty()


def test_reconciliation_counts_equal_and_different_prices(spark):
    day = dt.date(2024, 6, 3)

    def rows(prices, url, at):
        when = dt.datetime(2024, 7, at)
        return [raw_row("Colima", city, day, price, scraped=when, url=url) for city, price in prices]

    nan = float("nan")
    landed = rows([("A", 1.0), ("B ", 2.0), ("C", None), ("D", nan), ("E", 4.0), ("E", 6.0)], "one", 1)
    landed += rows([("A", 1.0)], "landed only", 2)
    archived = rows([("A", 1.0000005), ("B", 2.1), ("C", None), ("D", None), ("E", 5.0), ("F", 1.0)], "one", 3)
    archived += rows([("A", 1.0)], "archived only", 4)
    found = revisions.reconcile_landed_prices(raw_frame(spark, landed), raw_frame(spark, archived))
    one, two, three, four = (dt.datetime(2024, 7, d) for d in (1, 2, 3, 4))
    assert sorted(map(tuple, found.collect())) == [
        ("archived only", 0, 1, 0, 0, None, four),
        ("landed only", 1, 0, 0, 0, two, None),
        ("one", 5, 6, 4, 1, one, three),
    ]


def test_reconciliation_gathers_the_prices_of_both_sides_once(spark):
    at = dt.datetime(2024, 7, 1)
    rows = raw_frame(spark, [raw_row("Colima", "A", dt.date(2024, 6, 3), 1.0, scraped=at, url="one")])
    text = plan(revisions.reconcile_landed_prices(rows, rows))
    assert text.count("Arguments: hashpartitioning(") == 1
    assert "Join" not in text


def test_a_task_holds_the_prices_of_few_fetches(spark, monkeypatch):
    monkeypatch.setattr(extraction, "REPORTS_PER_TASK", 4)
    at = F.timestamp_seconds(F.lit(1_700_000_000))
    marks = spark.range(400).select(
        F.col("id").alias("report_id"), F.col("id").cast("string").alias("source_url"), at.alias("fetched_at"),
        F.lit(True).alias("accepted"),
    )
    prices = marks.select(
        "source_url", "fetched_at", F.lit("e").alias("estado"), F.lit("c").alias("ciudad"),
        F.lit(dt.date(2024, 1, 2)).alias("fecha"), F.lit("tortillerias").alias("canal"), F.lit(2024).alias("anio"),
        F.lit(1).alias("mes"), F.lit(20.0).alias("precio_kg"),
    )
    versions = revisions.price_versions(prices, revisions.counted_fetches(marks))
    tasks = [r.task for r in versions.select("source_url", F.spark_partition_id().alias("task")).collect()]
    assert len(tasks) == 400 and max(tasks.count(t) for t in set(tasks)) <= 20
