"""Full rebuild and publishing of the models.

Staging is a view; the dimension, fact and three marts are written as
tables, the monthly prices once more as a shared intermediate table so the
inflation and gap marts do not aggregate the fact twice. All declared checks
then run; a model is published only when it and every model it is built
from pass, and publishing replaces that model's dataset while a blocked
model leaves the previous dataset in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from pricepanel.plans import marts, quality, staging, star
from pricepanel.schemas import PUBLISHED_MODELS
from pricepanel.session import TABLE_COMPRESSION

# What each model is built from, directly or through other models.
BUILT_FROM = {
    "seed": [],
    "staging": [],
    "city": ["seed", "staging"],
    "prices_daily": ["seed", "staging", "city"],
    "inflation": ["seed", "staging", "city", "prices_daily"],
    "dispersion": ["seed", "staging", "city", "prices_daily"],
    "channel_gap": ["seed", "staging", "city", "prices_daily"],
}
MODEL_ORDER = list(BUILT_FROM)

RESULT_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("n_rows", LongType()),
        StructField("failed_checks", LongType()),
        StructField("published", BooleanType()),
    ]
)


def _table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").option("compression", TABLE_COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def build_models(
    spark: SparkSession, raw: DataFrame, seed: DataFrame, tables_dir: str, scratch_dir: str | None = None
) -> dict[str, DataFrame]:
    """Build every model from raw prices and the lookup.

    The five table models go to ``tables_dir/<name>``; the shared monthly
    table to ``scratch_dir`` (default: beside them). All models are also
    registered as temporary views under their names.
    """
    scratch = scratch_dir or tables_dir
    staged = staging.stage_prices(raw)
    city = _table(spark, star.city_dimension(staged, seed), f"{tables_dir}/city")
    fact = _table(spark, star.daily_fact(staged, seed), f"{tables_dir}/prices_daily")
    monthly = _table(spark, marts.monthly_prices(fact), f"{scratch}/monthly_prices")
    inflation = _table(spark, marts.inflation_from_monthly(monthly), f"{tables_dir}/inflation")
    city_months = marts.non_metro_city_months(fact, city)
    dispersion = _table(spark, marts.dispersion_from_city_months(city_months), f"{tables_dir}/dispersion")
    gap = _table(spark, marts.gap_from_pivot(marts.pivot_channels(monthly)), f"{tables_dir}/channel_gap")
    models = {
        "seed": seed,
        "staging": staged,
        "city": city,
        "prices_daily": fact,
        "inflation": inflation,
        "dispersion": dispersion,
        "channel_gap": gap,
    }
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def write_published(models: dict[str, DataFrame], out_root: str, names=PUBLISHED_MODELS) -> None:
    """Write each named model as one Parquet dataset ``out_root/<name>``."""
    for name in names:
        models[name].write.mode("overwrite").option("compression", TABLE_COMPRESSION).parquet(f"{out_root}/{name}")


def scan_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published datasets under ``root`` by name, each also registered as
    a temporary view so SQL can query it."""
    out = {}
    for name in PUBLISHED_MODELS:
        df = spark.read.parquet(f"{root}/{name}")
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


def row_counts(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset: name and row count, as one distributed query."""
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("name"), "n_rows")
        for name, df in datasets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_and_publish(
    spark: SparkSession, raw: DataFrame, seed: DataFrame, out_root: str, work_dir: str
) -> DataFrame:
    """Rebuild, check and publish. Returns one row per model: rows built,
    failing checks and whether it was published."""
    models = build_models(spark, raw, seed, work_dir)
    report = quality.quality_report(models)
    failing = {
        r["model"]: r["n"]
        for r in report.groupBy("model").agg(F.count_if(F.col("failures") > 0).alias("n")).collect()
    }
    counts = {r["name"]: r["n_rows"] for r in row_counts(models).collect()}
    rows = []
    for name in MODEL_ORDER:
        ok = all(failing.get(m, 0) == 0 for m in [name, *BUILT_FROM[name]])
        publish = name in PUBLISHED_MODELS and ok
        rows.append((name, int(counts[name]), int(failing.get(name, 0)), publish))
    write_published(models, out_root, [name for name, *_, p in rows if p])
    return spark.createDataFrame(rows, RESULT_SCHEMA)


# Expected-result SQL (DuckDB): the row count of each published dataset.
SCAN_PUBLISHED_SQL = f"""
SELECT 'city' AS name, count(*) AS n_rows FROM ({star.CITY_DIMENSION_SQL})
UNION ALL SELECT 'prices_daily', count(*) FROM ({star.DAILY_FACT_SQL})
UNION ALL SELECT 'inflation', count(*) FROM ({marts.INFLATION_MART_SQL})
UNION ALL SELECT 'dispersion', count(*) FROM ({marts.DISPERSION_MART_SQL})
UNION ALL SELECT 'channel_gap', count(*) FROM ({marts.CHANNEL_GAP_MART_SQL})
"""
