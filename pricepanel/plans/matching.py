"""Suggestions for observed cities that the lookup does not know."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUGGESTIONS = 3

# Latin letters that carry marks, and the plain letters below them.
_MARKED = [
    (chr(c), unicodedata.normalize("NFD", chr(c))[0])
    for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]
    if len(unicodedata.normalize("NFD", chr(c))) > 1
]
MARKED = "".join(marked for marked, _ in _MARKED)
PLAIN = "".join(plain for _, plain in _MARKED)


def fold_name(name: Column | str) -> Column:
    """A name in lower case, without accents and other marks, blanks made single and cut outside."""
    plain = F.regexp_replace(F.translate(name, MARKED, PLAIN), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(plain), r"[\s ]+", " "))


def name_distance(a: Column, b: Column) -> Column:
    """Characters to insert, delete or replace, as a share of the longer name."""
    longer = F.greatest(F.length(a), F.length(b))
    return F.when(longer == 0, 0.0).otherwise(F.levenshtein(a, b) / longer)


def suggest_city_matches(unmatched: DataFrame, seed: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` official cities of the same state with the most similar names, for each unknown city.

    States are compared by folded name, so a city meets its own state's lookup
    rows only. A lookup row is as near as the nearer of its two names.
    """
    official = seed.where(F.col("estado_canonical").isNotNull() & F.col("ciudad_canonical").isNotNull()).select(
        fold_name("estado_raw").alias("state"),
        "estado_canonical",
        "ciudad_canonical",
        fold_name("ciudad_raw").alias("printed"),
        fold_name("ciudad_canonical").alias("official"),
    )
    cities = unmatched.select("estado_raw", "ciudad_raw", fold_name("estado_raw").alias("state")).distinct()
    name = fold_name("ciudad_raw")
    # Where the printed name is missing the official one decides.
    distance = F.least(name_distance(name, F.col("printed")), name_distance(name, F.col("official")))
    nearest = Window.partitionBy("estado_raw", "ciudad_raw").orderBy("distance", "ciudad_canonical", "estado_canonical")
    return (
        cities.join(official, "state")
        .groupBy("estado_raw", "ciudad_raw", "estado_canonical", "ciudad_canonical")
        .agg(F.min(distance).alias("distance"))
        .withColumn("position", F.row_number().over(nearest))
        .where(F.col("position") <= k)
        .select("estado_raw", "ciudad_raw", "position", "estado_canonical", "ciudad_canonical", "distance")
    )
