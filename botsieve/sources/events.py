"""Convert application event tables, which have user IDs instead of IP addresses, to clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    unix_seconds,
)

from botsieve.functions.epoch import floor_div
from botsieve.operators.decoding import conform_clicks


def clicks_from_events(events: DataFrame, url_prefix: str) -> DataFrame:
    """Map ``event_id, ts, user_id, event_type, props`` to the click schema.

    Each user gets a unique private IP address: ``10.`` followed by the user ID in base 256. The URL is ``url_prefix``
    plus the first number in ``props``. Events with a null timestamp or a null or negative user ID are dropped.
    """
    user_id = col("user_id")
    return conform_clicks(
        events.filter(col("ts").isNotNull() & (user_id >= 0)).select(
            "event_id",
            col("event_type").alias("type"),
            concat_ws(
                ".",
                lit(10),
                floor_div(user_id, 65_536),
                floor_div(user_id, 256) % 256,
                user_id % 256,
            ).alias("ip"),
            concat(lit(url_prefix), regexp_extract("props", "[0-9]+", 0)).alias("url"),
            unix_seconds("ts").alias("event_time"),
        )
    )
