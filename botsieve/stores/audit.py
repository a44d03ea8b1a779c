"""Read-only audit of a detector's click history against the topic it consumed."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from botsieve.operators.decoding import (
    LATENESS_S,
    decode_records,
    is_valid_click,
    with_event_id,
)
from botsieve.operators.delivery import RECORD_KEY, reconcile_counts
from botsieve.operators.rules import Rule, WindowRule, label_clicks
from botsieve.operators.timeline import SECOND_KEY
from botsieve.session import truncate_lineage
from botsieve.stores.history import ClickHistory

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HistoryAudit:
    """Audit result: the sum of the topic's end offsets, the ``stored`` click count, and the clicks with ``problems``.

    ``problems`` has the columns ``partition_id, record_offset, ip, event_time, stored_is_bot, is_bot, problem``.
    ``problem`` is ``missing``, or ``wrong_verdict`` if the stored label differs from one computed over the full topic.
    """

    ingested: int
    stored: int
    problems: DataFrame


def audit_history(
    records: DataFrame,
    history: ClickHistory,
    rule: Rule = WindowRule(),
    lateness_s: int = LATENESS_S,
    source: str = "",
) -> HistoryAudit:
    """Label a topic capture in batch mode and compare every valid click with the stored history.

    Clicks are joined on partition and offset. If the history lacks those columns, they are joined on event ID, which
    is derived from the ``source`` passed to the detector. Records are decoded first, so no payload or URL is shuffled.
    """
    decoded = truncate_lineage(
        decode_records(records)
        .select(*RECORD_KEY, "appended_at", *SECOND_KEY)
        .distinct()
    )
    stored = history.read()
    join_keys = [
        *SECOND_KEY,
        *(RECORD_KEY if set(RECORD_KEY) <= set(stored.columns) else ["event_id"]),
    ]
    totals = reconcile_counts(decoded, stored, lateness_s).first()
    log.info(
        "The topic's end offsets total %d, and the history holds %d clicks",
        totals.ingested,
        totals.stored,
    )

    clicks = with_event_id(
        decoded.filter(is_valid_click("appended_at", lateness_s)), RECORD_KEY, source
    )
    joined = label_clicks(clicks, is_bot=rule).join(
        stored.selectExpr(*join_keys, "is_bot AS stored_is_bot"), join_keys, "left"
    )
    problem = (
        when(col("stored_is_bot").isNull(), "missing")
        .otherwise("wrong_verdict")
        .alias("problem")
    )
    mismatches = joined.filter("stored_is_bot IS DISTINCT FROM is_bot")
    return HistoryAudit(
        totals.ingested,
        totals.stored,
        mismatches.select(*RECORD_KEY, *SECOND_KEY, "stored_is_bot", "is_bot", problem),
    )
