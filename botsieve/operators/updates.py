"""Provisional verdicts, as seen by a consumer that receives all clicks of every updated window.

Arrivals are grouped into rounds. After each round, every click in a window that gained a click is re-emitted, flagged
as a bot if any of its updated windows meets the threshold. Unchanged windows are ignored even if they meet the
threshold, so a later update can flip a click from bot to human. A last-write-wins store inherits this flaw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    struct,
)

from botsieve.operators.joins import lookup_join
from botsieve.operators.rules import WindowRule
from botsieve.operators.timeline import (
    SECOND_KEY,
    block_window_spec,
    assign_time_blocks,
    drop_block_overlap,
)


def verdict_updates(clicks: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """Emit each click with ``round_start`` and ``is_bot``, once per round that updates a window containing it.

    ``clicks`` must have ``arrival_round`` and ``is_new`` columns. Rounds before that of the first nearby new click are
    skipped. Filter out late clicks first, which limits the rounds that can affect a second to about twenty.
    """
    if rule.slide_s != 1:
        raise ValueError(
            f"Updates are defined for windows that slide by one second: {rule}"
        )
    arrival_counts = clicks.groupBy(*SECOND_KEY, "arrival_round").agg(
        count("*").alias("clicks"), bool_or("is_new").alias("is_new")
    )
    # A second is only affected by rounds that add a click close enough to share a window with it.
    neighbour_frame = block_window_spec().rangeBetween(-rule.before, rule.after)
    first_new_round = expr("min(if(is_new, arrival_round, NULL))")
    snapshots = (
        assign_time_blocks(arrival_counts, rule.before, rule.after)
        .withColumns(
            {
                "rounds": collect_set("arrival_round").over(neighbour_frame),
                "first_new": first_new_round.over(neighbour_frame),
            }
        )
        .withColumn("round_start", explode("rounds"))
        .filter("arrival_round <= round_start AND first_new <= round_start")
    )
    # Sliding a window forward to its first click loses no clicks or updates, so only windows that start on a click
    # are evaluated.
    window_spec = block_window_spec(["ip", "round_start"])
    lookahead_frame = window_spec.rangeBetween(0, rule.after)
    lookback_frame = window_spec.rangeBetween(-rule.before, 0)
    window_stats = snapshots.withColumns(
        {
            "has_changed": expr("bool_or(arrival_round = round_start)").over(
                lookahead_frame
            ),
            "click_count": F.sum("clicks").over(lookahead_frame),
        }
    )
    is_bot = expr(f"bool_or(has_changed AND click_count >= {rule.threshold})").over(
        lookback_frame
    )
    updates = (
        drop_block_overlap(window_stats.withColumn("is_bot", is_bot))
        .groupBy(*SECOND_KEY, "arrival_round")
        .agg(
            F.max("clicks").alias("weight"),
            collect_list(struct("round_start", "is_bot")).alias("updates"),
        )
    )
    return lookup_join(clicks, updates, [*SECOND_KEY, "arrival_round"]).select(
        *clicks.columns, inline("updates")
    )
