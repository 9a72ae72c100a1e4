"""Text hash keys of price rows and cities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for a NULL part of a key, so that NULL and '' hash differently.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def price_key() -> Column:
    """``price_id``: cleaned state, cleaned city, date and channel."""
    return surrogate_key("estado_raw", "ciudad_raw", "fecha", "canal")


def city_key() -> Column:
    """``city_id``: cleaned state and city."""
    return surrogate_key("estado_raw", "ciudad_raw")
