"""Deterministic synthetic clicks for load testing, generated at a fixed rate from a pool of random IP addresses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod, xxhash64

from botsieve.functions.epoch import floor_div

# Inclusive bounds for each octet of a generated IP address.
LOWEST_OCTET, HIGHEST_OCTET = 4, 253

_OCTETS = HIGHEST_OCTET - LOWEST_OCTET + 1
_FEISTEL_HALF_SIZE = _OCTETS**2
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class Load:
    """Load generator settings: number of users, event rate, random seed and target URL."""

    users: int = 1
    events_per_second: int = 1
    seed: int = 0
    url: str = "https://shop.example/"

    def __post_init__(self) -> None:
        if not 1 <= self.users <= _FEISTEL_HALF_SIZE**2 or self.events_per_second < 1:
            raise ValueError(
                f"Need 1 to {_FEISTEL_HALF_SIZE**2} users and a positive rate: {self}"
            )


def _with_pool_address(df: DataFrame, user_index: Column, seed: int) -> DataFrame:
    """Add an ``ip`` column. A Feistel network maps each ``user_index`` to a distinct pseudorandom address."""
    feistel_df = df.withColumns(
        {
            "_left": floor_div(user_index, _FEISTEL_HALF_SIZE),
            "_right": user_index % _FEISTEL_HALF_SIZE,
        }
    )
    for round_index in range(_FEISTEL_ROUNDS):
        next_right = expr(
            f"(_left + pmod(xxhash64({seed}L, {round_index}, _right), {_FEISTEL_HALF_SIZE})) % {_FEISTEL_HALF_SIZE}"
        )
        feistel_df = feistel_df.withColumns(
            {"_left": col("_right"), "_right": next_right}
        )
    digit_exprs = [
        f"{half} {operator} {_OCTETS}"
        for half in ("_left", "_right")
        for operator in ("div", "%")
    ]
    octets = [expr(f"{digit_expr} + {LOWEST_OCTET}") for digit_expr in digit_exprs]
    return feistel_df.withColumn("ip", concat_ws(".", *octets)).drop("_left", "_right")


def synthesize_clicks(sequence_df: DataFrame, profile: Load) -> DataFrame:
    """Generate a click for each ``click_no, event_time`` row. The IP is derived from ``click_no`` and the seed."""
    user_index = pmod(xxhash64(lit(profile.seed), "click_no"), lit(profile.users))
    return _with_pool_address(sequence_df, user_index, profile.seed).select(
        "click_no",
        lit("click").alias("type"),
        "ip",
        "event_time",
        lit(profile.url).alias("url"),
    )


def generate_click_table(
    spark: SparkSession, count: int, start: int, profile: Load
) -> DataFrame:
    """Generate ``count`` clicks beginning at epoch second ``start``. The result does not depend on partitioning."""
    sequence_df = spark.range(count).selectExpr(
        "id AS click_no", f"{start} + id div {profile.events_per_second} AS event_time"
    )
    return synthesize_clicks(sequence_df, profile)
