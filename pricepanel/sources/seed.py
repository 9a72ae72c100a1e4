"""The city lookup kept as a CSV file with a header row.

It is loaded with an explicit schema: inference would turn codes such as
``03`` into numbers and lose the leading zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.schemas import CITY_SEED


def load_city_seed(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the lookup file; an empty cell is NULL, a quoted empty one empty text."""
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        # Stands for NULL while parsing, so it must be a text no cell holds.
        .option("nullValue", "\0")
        .option("encoding", "UTF-8")
        # A name may hold a line break.
        .option("multiLine", True)
        .schema(CITY_SEED)
        .csv(path)
    )


def write_city_seed(seed: DataFrame, path: str) -> None:
    """Write the lookup as one CSV file with a header row."""
    (
        seed.select(*CITY_SEED.fieldNames())
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Expected-result SQL (DuckDB): loading the file gives back the lookup table as kept.
LOAD_CITY_SEED_SQL = """
SELECT estado_raw, ciudad_raw, estado_canonical, ciudad_canonical, inegi_state_code,
       inegi_municipio_code, region, population_2020, is_zona_metropolitana
FROM city_seed
"""
