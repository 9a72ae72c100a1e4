"""Alerts for silent series, while the stream runs and after stops."""

import datetime as dt

from pyspark.sql import functions as F

from pricepanel.plans.staging import stage_prices
from pricepanel.sources.tables import read_raw_prices
from pricepanel.streaming import silence
from tests.builders import raw_frame, raw_row
from tests.frames import data_dir, diff, rows_of_spark


def send(spark, folder, rows):
    raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def alerts(spark, state):
    return {(r.ciudad_raw, r.last_fecha, r.days_silent) for r in silence.read_alerts(spark, state).collect()}


def changes(spark, state):
    found = spark.read.parquet(f"{state}/changes").select("batch", "ciudad_raw", "change").collect()
    return sorted(tuple(r) for r in found)


def test_alerts_rise_and_are_withdrawn(spark, workdir):
    source, state = f"{workdir}/in", f"{workdir}/state"
    day = dt.date(2024, 1, 1)
    later = lambda n: day + dt.timedelta(days=n)

    send(spark, source, [raw_row("Colima", c, day, 10.0) for c in "AB"])
    silence.watch_series(spark, source, state)
    assert alerts(spark, state) == set()
    # B sends nothing more, and an implausible price is no sign of life.
    send(spark, source, [raw_row("Colima", "A", later(61), 10.0), raw_row("Colima", "B", later(61), 900.0)])
    silence.watch_series(spark, source, state)
    assert alerts(spark, state) == {("B", day, 61)}
    # The batch applied once more, as after a stop before it was noted as finished.
    batch = raw_frame(spark, [raw_row("Colima", "A", later(61), 10.0)])
    silence.apply_batch(spark, batch, 1, state, silence.MAX_DAYS)
    assert alerts(spark, state) == {("B", day, 61)}
    # A late row for an old month ends no silence; a new one does.
    send(spark, source, [raw_row("Colima", "B", later(0), 11.0)])
    silence.watch_series(spark, source, state)
    assert alerts(spark, state) == {("B", day, 61)}
    send(spark, source, [raw_row("Colima", "B", later(30), 11.0)])
    silence.watch_series(spark, source, state)
    assert alerts(spark, state) == set()
    assert changes(spark, state) == [(1, "B", "raised"), (3, "B", "withdrawn")]


def test_result_depends_on_the_rows_alone(spark, workdir):
    raw = read_raw_prices(spark, data_dir("sf0.001"))
    last = {}
    for r in stage_prices(raw).collect():
        key = (r.estado_raw, r.ciudad_raw, r.canal)
        last[key] = max(r.fecha, last.get(key, r.fecha))
    latest = max(last.values())
    expected = [(*k, d, (latest - d).days) for k, d in last.items() if (latest - d).days > 60]
    source = f"{workdir}/in"
    raw.repartition(3, F.hash("fecha")).write.parquet(source)
    silence.watch_series(spark, source, f"{workdir}/state")
    assert diff(rows_of_spark(silence.read_alerts(spark, f"{workdir}/state")), expected) is None
