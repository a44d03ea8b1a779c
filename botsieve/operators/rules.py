"""The sliding-window and burst detection rules. They give different results and are intentionally kept separate.

Rules are evaluated per second rather than per click: all clicks with the same IP and second share a verdict. Both
rules are monotonic, so an additional click can change a verdict from false to true but never the reverse. Batch and
streaming jobs use the same definitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from botsieve.functions.epoch import floor_div
from botsieve.operators.joins import lookup_join
from botsieve.operators.timeline import (
    block_window_spec,
    count_clicks_per_second,
    assign_time_blocks,
    drop_block_overlap,
)


@dataclass(frozen=True)
class WindowRule:
    """Flags a click if it falls in a window containing at least ``threshold`` clicks from the same IP.

    Windows are ``window_s`` seconds long, are end-exclusive, and start at every multiple of ``slide_s``.
    """

    threshold: int = 20
    window_s: int = 10
    slide_s: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.threshold, self.window_s, self.slide_s) < 1
            or self.window_s % self.slide_s
        ):
            raise ValueError(
                f"Settings must be positive and the slide must divide the window: {self}"
            )

    @property
    def before(self) -> int:
        """Lookback: the number of preceding seconds that can affect a verdict."""
        return self.window_s - 1

    @property
    def after(self) -> int:
        """Lookahead: the number of following seconds that can affect a verdict."""
        return self.window_s - 1

    def with_peak(
        self,
        blocks: DataFrame,
        output_col: str = "peak_count",
        count: str = "clicks",
        keys: Sequence[str] = ("ip",),
    ) -> DataFrame:
        """Add ``output_col``, the maximum count across all windows that contain each second.

        A window can slide forward to its first click without losing any clicks, so only windows that start on a
        slide step with a click need to be counted. This takes two passes and avoids one row per overlapping window.
        """
        extra_steps = self.window_s // self.slide_s - 1
        partial_sums = self._over_steps(F.sum, count, keys, 0, extra_steps)
        partial_peaks = self._over_steps(F.max, "_from_here", keys, -extra_steps, 0)
        return (
            blocks.withColumn(
                "_from_here",
                sum(
                    (coalesce(edge_sum, lit(0)) for edge_sum in partial_sums[1:]),
                    partial_sums[0],
                ),
            )
            .withColumn(output_col, reduce(greatest, partial_peaks))
            .drop("_from_here")
        )

    def _over_steps(
        self,
        agg_func: Callable[[Column], Column],
        input_col: str,
        keys: Sequence[str],
        first_step: int,
        last_step: int,
    ) -> list[Column]:
        """Aggregate a column over a range of slide steps, returning partial results for up to three disjoint frames.

        ``first_step`` and ``last_step`` are relative to each row's own step. Frames are defined in seconds so that
        rules with different slides share one sort. The first frame is always within the range, regardless of the row's
        position in its step. The edge frame on each side can span two steps, and parity selects the one in range.
        """
        window_spec = block_window_spec(keys)
        value = col(input_col)
        lower = first_step * self.slide_s
        upper = last_step * self.slide_s
        edge_width = self.slide_s - 1
        partials = [agg_func(value).over(window_spec.rangeBetween(lower, upper))]
        if edge_width:
            parity = floor_div("event_time", self.slide_s).bitwiseAND(1)
            for step, bounds in (
                (first_step, (lower - edge_width, lower - 1)),
                (last_step, (upper + 1, upper + edge_width)),
            ):
                even, odd = (
                    agg_func(when(parity == bit, value)).over(
                        window_spec.rangeBetween(*bounds)
                    )
                    for bit in (0, 1)
                )
                partials.append(when(parity == step % 2, even).otherwise(odd))
        return partials

    def with_verdict(
        self, blocks: DataFrame, output_col: str = "is_bot", count: str = "clicks"
    ) -> DataFrame:
        """Add the verdict as ``output_col`` to per-second counts from ``assign_time_blocks``."""
        return self.with_peak(blocks, output_col, count).withColumn(
            output_col, col(output_col) >= self.threshold
        )


@dataclass(frozen=True)
class BurstRule:
    """Bans an IP from each burst click until ``ban_s`` seconds after it.

    A burst click occurs at most ``span_s`` seconds after the ``threshold - 1``-th preceding click. Both bounds are
    inclusive. Clicks leading up to a burst are not flagged unless they fall in the same second as the burst click.
    """

    threshold: int = 20
    span_s: int = 10
    ban_s: int = 5

    def __post_init__(self) -> None:
        if self.threshold < 2 or min(self.span_s, self.ban_s) < 0:
            raise ValueError(
                f"The threshold must be at least 2 and no duration may be negative: {self}"
            )

    @property
    def before(self) -> int:
        """Lookback: the number of preceding seconds that can affect a verdict."""
        return self.span_s + self.ban_s

    @property
    def after(self) -> int:
        """Lookahead: the number of following seconds that can affect a verdict."""
        return 0

    def clicks_in_span(self, count: str = "clicks") -> Column:
        """Return the rolling click count over the current second and the preceding ``span_s`` seconds."""
        return F.sum(count).over(block_window_spec().rangeBetween(-self.span_s, 0))

    def with_verdict(
        self, blocks: DataFrame, output_col: str = "is_bot", count: str = "clicks"
    ) -> DataFrame:
        """Add the verdict as ``output_col`` to per-second counts from ``assign_time_blocks``."""
        has_burst = (col(count) > 0) & (self.clicks_in_span(count) >= self.threshold)
        return (
            blocks.withColumn("_has_burst", has_burst)
            .withColumn(
                output_col,
                F.max("_has_burst").over(
                    block_window_spec().rangeBetween(-self.ban_s, 0)
                ),
            )
            .drop("_has_burst")
        )


Rule = WindowRule | BurstRule


def apply_rules_to_seconds(seconds: DataFrame, **rules: Rule) -> DataFrame:
    """Add one verdict column per named rule to per-second counts. All rules share one shuffle and one sort."""
    blocks = assign_time_blocks(
        seconds,
        max(r.before for r in rules.values()),
        max(r.after for r in rules.values()),
    )
    for name, rule in rules.items():
        blocks = rule.with_verdict(blocks, name)
    return drop_block_overlap(blocks)


def label_seconds(clicks: DataFrame, rule: Rule) -> DataFrame:
    """Return ``ip, event_time, clicks, is_bot`` for each IP and second with at least one click."""
    return apply_rules_to_seconds(count_clicks_per_second(clicks), is_bot=rule)


def with_second_flags(
    clicks: DataFrame, seconds: DataFrame, flag_cols: Sequence[str]
) -> DataFrame:
    """Join the boolean ``flag_cols`` from per-second counts onto each click, defaulting to false if unmatched.

    Each IP's flagged seconds are packed into 64-bit bitmaps, which keeps the lookup side of the join small even when
    bots send most of the clicks. If it is still too large to broadcast, a pre-filter keeps clicks from unflagged IPs
    out of the shuffle. The join is null-safe on ``ip``.
    """
    join_keys = {
        "_no_ip": "ip IS NULL",
        "_ip": "coalesce(ip, '')",
        "_word": "shiftright(event_time, 6)",
    }
    select_exprs = ["*", *(f"{expr} AS {name}" for name, expr in join_keys.items())]
    bit_mask = "shiftleft(1L, int(event_time & 63))"
    bitmaps = (
        seconds.filter(" OR ".join(flag_cols))
        .selectExpr(*select_exprs)
        .groupBy(*join_keys)
        .agg(
            F.sum("clicks").alias("weight"),
            *(
                F.expr(f"bit_or(if({name}, {bit_mask}, 0)) AS _{name}")
                for name in flag_cols
            ),
        )
    )
    return (
        lookup_join(
            clicks.selectExpr(*select_exprs),
            bitmaps,
            list(join_keys),
            "left",
            screen_by=["_ip"],
        )
        .withColumns(
            {
                name: F.expr(f"coalesce((_{name} & {bit_mask}) != 0, false)")
                for name in flag_cols
            }
        )
        .drop(*join_keys, *(f"_{name}" for name in flag_cols))
    )


def label_clicks(clicks: DataFrame, **rules: Rule) -> DataFrame:
    """Add or replace one non-null verdict column per named rule, preserving every row of ``clicks``.

    Null IPs are treated as a single IP. Rows with a null ``event_time`` are labeled human and do not affect other rows.
    """
    seconds = apply_rules_to_seconds(
        count_clicks_per_second(clicks.filter(col("event_time").isNotNull())), **rules
    )
    return with_second_flags(clicks, seconds, list(rules))


def detect_bots_windowed(
    clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Add ``is_bot`` using the sliding-window rule. Matches what the streaming detector stores for the same clicks."""
    return label_clicks(clicks, is_bot=rule)


def detect_bots_sessionized(
    clicks: DataFrame, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Add ``is_bot`` using the burst rule."""
    return label_clicks(clicks, is_bot=rule)
