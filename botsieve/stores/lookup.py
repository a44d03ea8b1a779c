"""Key lookups that read only the stored rows for the IPs in a micro-batch.

The strategy depends on the size of the key set. A few IPs become a pushed-down filter, so Parquet skips other pages.
Larger sets use a broadcast join or a fixed-size bitmap prefilter to keep other IPs' rows out of the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    signum,
)

from botsieve.functions.epoch import SECONDS_PER_MINUTE, floor_div
from botsieve.operators import joins
from botsieve.session import materialize
from botsieve.stores.commits import Span

MAX_NAMED_KEYS = 200


def explode_minutes(seconds: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Explode each row into one per epoch ``minute`` overlapping ``[event_time - before, event_time + after]``."""
    minute = floor_div("event_time", SECONDS_PER_MINUTE)
    second = pmod("event_time", lit(SECONDS_PER_MINUTE))
    first, last = (
        minute + floor_div(second + offset, SECONDS_PER_MINUTE)
        for offset in (-before, after)
    )
    return seconds.withColumn("minute", explode(sequence(first, last)))


def _spans(minute_ranges: list[tuple[int, int]]) -> list[Span]:
    """Convert minute ranges to spans in epoch seconds, merging adjacent ones."""
    spans = []
    for first, last in sorted(set(minute_ranges)):
        start = (
            spans.pop()[0]
            if spans and spans[-1][1] + 1 == first * SECONDS_PER_MINUTE
            else first * SECONDS_PER_MINUTE
        )
        spans.append((start, (last + 1) * SECONDS_PER_MINUTE - 1))
    return spans


@dataclass(frozen=True)
class LookupKeys:
    """Distinct lookup ``keys``, either ``ip`` or ``ip, minute``. Falsy when empty.

    ``spans`` are time ranges covering the minutes. ``addresses`` lists the IPs for a small key set, otherwise None.
    """

    keys: DataFrame
    spans: list[Span]
    addresses: list[str] | None
    fits_broadcast: bool

    @classmethod
    def of(cls, keys: DataFrame) -> LookupKeys:
        """Deduplicate keys and collect their statistics. Log-scale buckets limit large sets to about 130 spans."""
        keys = materialize(keys.distinct())
        minute_keys = (
            keys if "minute" in keys.columns else keys.withColumn("minute", lit(0))
        )
        sample = minute_keys.take(MAX_NAMED_KEYS + 1)
        if len(sample) <= MAX_NAMED_KEYS:
            return cls(
                keys,
                _spans([(key.minute, key.minute) for key in sample]),
                sorted({key.ip for key in sample}),
                True,
            )
        minute_offset = col("minute") - max(key.minute for key in sample)
        buckets = minute_keys.groupBy(
            signum(minute_offset) * floor(log2(F.abs(minute_offset) + 1))
        )
        bucket_stats = buckets.agg(
            F.min("minute"), F.max("minute"), F.sum(joins.estimate_row_bytes(keys))
        ).collect()
        fits_broadcast = (
            sum(size for *_, size in bucket_stats) <= joins.MAX_BROADCAST_BYTES
        )
        return cls(
            keys,
            _spans([(first, last) for _, first, last, _ in bucket_stats]),
            None,
            fits_broadcast,
        )

    @classmethod
    def around(cls, seconds: DataFrame, before: int = 0, after: int = 0) -> LookupKeys:
        """Build ``ip, minute`` keys covering ``[event_time - before, event_time + after]`` for each row."""
        return cls.of(explode_minutes(seconds, before, after).select("ip", "minute"))

    def __bool__(self) -> bool:
        return bool(self.spans)

    def select(self, stored: DataFrame) -> DataFrame:
        """Return the rows of ``stored`` that match a lookup key (a left semi join)."""
        join_keys = self.keys.columns
        df = (
            stored.withColumn("minute", floor_div("event_time", SECONDS_PER_MINUTE))
            if "minute" in join_keys
            else stored
        )
        if self.addresses is not None:
            df = df.filter(col("ip").isin(self.addresses))
        if self.fits_broadcast:
            return df.join(broadcast(self.keys), join_keys, "left_semi").select(
                *stored.columns
            )
        candidates, _ = joins.split_by_bitmap_filter(df, self.keys, join_keys)
        return joins.skew_join(candidates, self.keys, join_keys, "left_semi").select(
            *stored.columns
        )
