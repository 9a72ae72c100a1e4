"""Report payloads and the table of reports expected to exist.

A report is one month of one sales channel (and one bulletin zone) of the
price service; its address names the channel by a numeric code and the month
without zero padding.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Channel codes used in report addresses.
CHANNEL_CODES = {"tortillerias": 1, "autoservicios": 2, "todos": 3}

# The page of the service that serves monthly reports.
REPORT_PAGE = "https://reportes.example.invalid/precios/MesPorDia.asp"


def report_address(base_url: str, anio: Column, mes: Column, canal: Column, zona: Column) -> Column:
    """The address of one monthly report, as the service prints it."""
    code = F.element_at(F.create_map(*[x for k, v in CHANNEL_CODES.items() for x in (F.lit(k), F.lit(v))]), canal)
    return F.format_string(
        f"{base_url}?Cons=D&prod=%d&dqMesMes=%d&dqAnioMes=%d&zona=%d&preEdo=Ciu&Formato=Xls&submit=Ver%%20Resultados",
        code,
        mes,
        anio,
        zona,
    )


def report_manifest(
    spark: SparkSession,
    base_url: str,
    from_year: int,
    to_year: int,
    as_of: dt.date,
    channels: Sequence[str] = ("tortillerias", "autoservicios"),
    zones: Sequence[int] | DataFrame = (0,),
) -> DataFrame:
    """Expected reports: every month of the years, inclusive, for each channel
    and zone, without months after ``as_of`` in its own year (later years
    are not clipped). ``zones`` is a list or a table with a column ``zona``.
    Columns: anio, mes, canal, zona, source_url."""
    if not isinstance(zones, DataFrame):
        zones = spark.createDataFrame([(int(z),) for z in zones], "zona bigint")
    grid = (
        zones.select("zona", F.explode(F.sequence(F.lit(from_year), F.lit(to_year))).alias("anio"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mes"))
        .select("anio", "mes", F.explode(F.array(*[F.lit(c) for c in channels])).alias("canal"), "zona")
    )
    clipped = grid.where(~((F.col("anio") == as_of.year) & (F.col("mes") > as_of.month)))
    return clipped.withColumn(
        "source_url", report_address(base_url, F.col("anio"), F.col("mes"), F.col("canal"), F.col("zona"))
    )
