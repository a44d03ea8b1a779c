"""Label a micro-batch of clicks using counts per IP and second, and upsert it into the history store.

Each batch appends its counts to the counts store and reads earlier counts only for the IPs and minutes it can affect.
Evaluating the rule with and without the batch labels its clicks and identifies the seconds newly flagged as bot
activity. No watermark is used, so a lagging partition gets the same labels as on-time input.

Stored clicks are read in only two cases: to relabel those in a newly flagged second (fewer than the rule's threshold),
and to deduplicate redelivered records. A batch of normal traffic reads none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from botsieve.operators.history import HISTORY_KEY
from botsieve.operators.joins import skew_join
from botsieve.operators.rules import Rule
from botsieve.operators.timeline import (
    BLOCK_COLUMNS,
    SECOND_KEY,
    assign_time_blocks,
    drop_block_overlap,
)
from botsieve.session import materialize
from botsieve.stores.counts import ClickCounts, aggregate_arrivals
from botsieve.stores.history import HistoryStore
from botsieve.stores.lookup import LookupKeys


@dataclass(frozen=True)
class Labeller:
    """Labels ``history`` incrementally with ``rule``. ``counts`` is committed first, so a batch is safe to retry."""

    history: HistoryStore
    counts: ClickCounts
    rule: Rule

    def label(
        self, clicks: DataFrame, batch_id: int, possible_duplicates: DataFrame | None
    ) -> tuple[int, DataFrame]:
        """Label and upsert a batch of clicks, along with any stored clicks that it causes to be relabelled as bots.

        ``clicks`` must be distinct and have an ``arrived`` column. ``possible_duplicates`` is the subset that may have
        been redelivered, if any. Returns the number of rows written and the seconds that gained a bot click.
        """
        is_first = self.counts.table.newest(before=batch_id) is None
        new_clicks = (
            clicks
            if possible_duplicates is None or is_first
            else self._unseen(clicks, possible_duplicates, batch_id)
        )
        counts_df = self.counts.add(
            aggregate_arrivals(new_clicks), batch_id
        ).withColumn("clicks_before", lit(0))
        if not is_first:
            margin_s = self.rule.before + self.rule.after
            prior_counts = self.counts.read(
                LookupKeys.around(counts_df, margin_s, margin_s), before=batch_id
            )
            counts_df = counts_df.unionByName(
                prior_counts.withColumn("clicks_before", col("clicks"))
            )
        bot_seconds = materialize(self._bot_seconds(counts_df))
        labels = skew_join(
            clicks, bot_seconds.select(*SECOND_KEY, "is_bot"), SECOND_KEY, "left"
        ).fillna({"is_bot": False})
        newly_flagged = bot_seconds.filter("clicks_before > 0 AND NOT was_bot")
        if not is_first and (lookup_keys := LookupKeys.around(newly_flagged)):
            relabelled = (
                self.history.clicks_in(lookup_keys)
                .filter("NOT is_bot")
                .join(newly_flagged, [*SECOND_KEY], "left_semi")
                .join(clicks, "event_id", "left_anti")
                .withColumn("is_bot", lit(True))
            )
            common_columns = [
                name for name in labels.columns if name in relabelled.columns
            ]
            labels = labels.unionByName(
                relabelled.select(*common_columns).distinct(), allowMissingColumns=True
            )
        return self.history.upsert(labels, batch_id), bot_seconds.filter(
            "clicks > clicks_before OR NOT was_bot"
        )

    def _unseen(
        self, clicks: DataFrame, possible_duplicates: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return ``clicks`` without the ``possible_duplicates`` that an earlier batch has already stored.

        A redelivered record keeps its arrival time, so it cannot be later than the last arrival counted for its second.
        """
        candidates = materialize(
            aggregate_arrivals(possible_duplicates).drop("last_arrival")
        )
        prior_counts = self.counts.read(LookupKeys.around(candidates), before=batch_id)
        overlap = LookupKeys.around(
            candidates.join(prior_counts, [*SECOND_KEY]).filter(
                "first_arrival <= last_arrival"
            )
        )
        return (
            clicks.join(self.history.clicks_in(overlap), [*HISTORY_KEY], "left_anti")
            if overlap
            else clicks
        )

    def _bot_seconds(self, counts_df: DataFrame) -> DataFrame:
        """Return the seconds flagged as bot activity, with their totals and ``was_bot``, the label before the batch."""
        blocks = (
            assign_time_blocks(counts_df, self.rule.before, self.rule.after)
            .repartition("ip", "block")
            .groupBy(*SECOND_KEY, *BLOCK_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in ("clicks", "clicks_before")))
        )
        labelled = self.rule.with_verdict(
            self.rule.with_verdict(blocks), "was_bot", count="clicks_before"
        )
        return drop_block_overlap(labelled).filter("is_bot")
