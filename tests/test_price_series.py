"""The price index, summaries, daily prices, suspects, suggestions and coverage against plain Python."""

import datetime as dt
import math
import random
import statistics
import unicodedata
from collections import defaultdict

import pytest

from pricepanel import jobs
from pricepanel.plans import coverage, matching
from tests.builders import raw_frame, raw_row, seed_frame, seed_row
from tests.frames import data_dir, diff, rows_of_spark

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def staged(spark):
    return jobs.stage_prices(spark, data_dir(SCALE)).collect()


@pytest.fixture(scope="module")
def fact(spark):
    return jobs.daily_fact(spark, data_dir(SCALE)).collect()


@pytest.fixture(scope="module")
def monthly(spark):
    return [r for r in jobs.monthly_prices(spark, data_dir(SCALE)).collect() if r.ciudad_canonical is not None]


def test_index_chains_the_mean_changes(spark):
    rows = [r for r in jobs.inflation_mart(spark, data_dir(SCALE)).collect() if r.ciudad_canonical is not None]
    groups = defaultdict(list)
    for r in rows:
        groups[r.canal, r.mes].append(r)
    level, expected = {}, []
    for (canal, mes), members in sorted(groups.items()):
        ratios = [r.precio_mensual / r.precio_mes_anterior for r in members if r.precio_mes_anterior is not None]
        change = math.prod(ratios) ** (1 / len(ratios)) - 1 if ratios else None
        level[canal] = level.get(canal, 100.0) * (1 + (change or 0))
        expected.append((canal, mes, len(ratios), change, level[canal]))
    assert diff(rows_of_spark(jobs.national_price_index(spark, data_dir(SCALE))), expected) is None


def test_suspects_lie_far_from_their_median(spark, staged):
    groups = defaultdict(list)
    for r in staged:
        groups[r.estado_raw, r.ciudad_raw, r.canal, r.fecha.year, r.fecha.month].append(r)
    expected = []
    for members in groups.values():
        middle = statistics.median(r.precio_kg for r in members)
        for r in members:
            if r.precio_kg >= 5 * middle or r.precio_kg <= middle / 5:
                head = (r.price_id, r.estado_raw, r.ciudad_raw, r.canal, r.fecha, r.precio_kg)
                expected.append((*head, middle, r.precio_kg / middle, r.source_url))
    assert expected
    assert diff(rows_of_spark(jobs.suspect_prices(spark, data_dir(SCALE))), expected) is None


def test_a_price_stands_until_the_next_one(spark, fact):
    prices, names, last = defaultdict(lambda: defaultdict(list)), {}, max(r.fecha for r in fact)
    for r in fact:
        prices[r.city_id, r.canal][r.fecha].append(r.precio_kg)
        names[r.city_id] = r.ciudad_canonical
    expected = []
    for (city, canal), days in prices.items():
        day = min(days)
        while day <= last:
            if day in days:
                since, price = day, statistics.fmean(days[day])
            expected.append((city, names[city], canal, day, price, since, (day - since).days))
            day += dt.timedelta(days=1)
    assert diff(rows_of_spark(jobs.price_on_date(spark, data_dir(SCALE))), expected, tol=1e-6) is None


def test_levels_summarise_the_same_cities(spark, monthly):
    groups = defaultdict(list)
    for r in monthly:
        for key in (
            ("nation", None, None, None),
            ("region", r.region, None, None),
            ("state", None, r.estado_canonical, None),
            ("city", None, r.estado_canonical, r.ciudad_canonical),
        ):
            groups[(*key, r.canal, r.mes.year)].append(r)
    expected = []
    for key, rows in groups.items():
        prices = [r.precio_mensual for r in rows]
        expected.append((*key, len({r.city_id for r in rows}), statistics.fmean(prices), min(prices), max(prices)))
    assert diff(rows_of_spark(jobs.price_summary_levels(spark, data_dir(SCALE))), expected) is None


def folded(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return " ".join(plain.lower().split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def suggestions(unknown, lookup, k=3):
    found = []
    for estado, ciudad in unknown:
        best = {}
        for row in lookup:
            if row[2] is None or row[3] is None or folded(row[0]) != folded(estado):
                continue
            for name in (row[1], row[3]):
                a, b = folded(ciudad), folded(name)
                share = edits(a, b) / max(len(a), len(b)) if a or b else 0.0
                best[row[2], row[3]] = min(share, best.get((row[2], row[3]), 9))
        ranked = sorted(best.items(), key=lambda item: (item[1], item[0][1], item[0][0]))
        found += [(estado, ciudad, i, *names, share) for i, (names, share) in enumerate(ranked[:k], 1)]
    return found


def test_suggestions_are_the_most_similar_names(spark):
    folder = data_dir("sf0.01")
    unknown = [(r.estado_raw, r.ciudad_raw) for r in jobs.unmatched_cities(spark, folder).collect()]
    lookup = [tuple(r) for r in spark.read.parquet(f"{folder}/city_seed.parquet").collect()]
    expected = suggestions(unknown, lookup)
    assert expected and diff(rows_of_spark(jobs.suggest_city_matches(spark, folder)), expected) is None


def test_suggestions_fold_names_and_break_ties(spark):
    lookup = [
        seed_row("Nuevo León", "Cd. Peña", "Ciudad Peña"),
        seed_row("NUEVO  LEON", "Pena", "Zeta"),
        seed_row("Nuevo León", "Pena", "Alfa"),
        seed_row("Sonora", "Pena", "Otra"),
    ]
    unknown = [("Nuevo Leon ", " PEÑA"), ("Colima", "Pena")]
    frame = spark.createDataFrame(unknown, "estado_raw string, ciudad_raw string")
    found = rows_of_spark(matching.suggest_city_matches(frame, seed_frame(spark, lookup)))
    assert diff(found, suggestions(unknown, lookup)) is None
    assert [r[4] for r in sorted(found, key=lambda r: r[2])] == ["Alfa", "Zeta", "Ciudad Peña"]


def exact_periods(staged, periods):
    found = {}
    for a, b in periods:
        for r in staged:
            if a <= r.fecha.replace(day=1) <= b:
                rows, cities = found.setdefault((r.canal, a, b), [0, set()])
                found[r.canal, a, b][0] += 1
                cities.add((r.estado_raw, r.ciudad_raw))
    return found


def test_any_period_is_answered_from_month_summaries(spark, staged, workdir):
    first, last = min(r.fecha for r in staged), max(r.fecha for r in staged)
    years = [(dt.date(y, 1, 1), dt.date(y, 12, 1)) for y in range(first.year, last.year + 1)]
    expected = exact_periods(staged, [*years, (first.replace(day=1), last.replace(day=1))])
    found = jobs.distinct_cities_any_period(spark, data_dir(SCALE)).collect()
    assert {(r.canal, r.from_month, r.to_month) for r in found} == set(expected)
    for r in found:
        rows, cities = expected[r.canal, r.from_month, r.to_month]
        assert r.n_rows == rows and abs(r.n_cities_approx - len(cities)) <= max(1, 0.05 * len(cities))


def test_summaries_take_new_months_and_redo_chosen_ones(spark, workdir):
    def staged_rows(cities_by_day):
        rows = [raw_row("Colima", c, day, 10.0) for day, cities in cities_by_day for c in cities]
        return jobs.staging.stage_prices(raw_frame(spark, rows))

    january, february = dt.date(2024, 1, 10), dt.date(2024, 2, 9)
    root, whole = f"{workdir}/months", [(january, february)]
    coverage.update_summaries(spark, staged_rows([(january, "ab")]), root)
    # The changed January is not read again, so only February's cities are new.
    later = staged_rows([(january, "xyz"), (february, "bc")])
    coverage.update_summaries(spark, later, root)
    coverage.update_summaries(spark, later, root)
    answer = coverage.cities_by_period(coverage.read_summaries(spark, root), whole)
    assert [(r.n_rows, r.n_cities_approx) for r in answer.collect()] == [(4, 3)]
    coverage.update_summaries(spark, later, root, months=[january])
    answer = coverage.cities_by_period(coverage.read_summaries(spark, root), whole * 2)
    assert [(r.n_rows, r.n_cities_approx) for r in answer.collect()] == [(5, 5)]


def test_few_cities_are_counted_exactly(spark):
    found = jobs.approx_distinct_cities(spark, data_dir(SCALE)).collect()
    exact = defaultdict(set)
    for r in jobs.daily_fact(spark, data_dir(SCALE)).collect():
        exact[r.canal, r.fecha.replace(day=1)].add(r.city_id)
    assert {(r.canal, r.mes) for r in found} == set(exact)
    for r in found:
        n = len(exact[r.canal, r.mes])
        assert r.n_cities_approx == n if n <= 10 else abs(r.n_cities_approx - n) <= 0.05 * n


def test_random_folding_matches_unicode_rules(spark):
    letters = [chr(c) for c in range(0xC0, 0x250)] + list("aZ   ́")
    names = [("".join(random.Random(i).choices(letters, k=12)),) for i in range(200)]
    # Letters whose lower case depends on the locale or on the word are left out.
    names = [n for n in names if not set(n[0]) & set("İ")]
    got = spark.createDataFrame(names, "name string").select("name", matching.fold_name("name").alias("folded")).collect()
    assert [r.folded for r in got] == [folded(r.name) for r in got]
