"""Input tables kept as ``<name>.parquet`` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.plans.staging import conform_types
from pricepanel.schemas import SEED_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_raw_prices(spark: SparkSession, folder: str, name: str = "raw_prices") -> DataFrame:
    """Raw price rows with the declared types (``fecha`` as a date)."""
    return conform_types(read_table(spark, folder, name))


def read_city_seed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_seed").select(*SEED_COLUMNS)


def read_price_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_reports")
