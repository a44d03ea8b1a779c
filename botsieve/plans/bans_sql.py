"""DuckDB reference queries for the ban jobs."""

from botsieve.plans.shared_sql import (
    BAN_JOIN_CONDITION,
    LABELLED_CLICKS,
    burst_rule_ctes,
)

_BANS = "bans AS (SELECT DISTINCT * FROM ip_bans WHERE banned_due IS NULL OR banned_due >= banned_since)"

MERGE_BAN_INTERVALS = f"""
WITH {_BANS},
openers AS (
    SELECT DISTINCT bot_ip, banned_since FROM bans b
    WHERE NOT EXISTS (
        SELECT 1 FROM bans e WHERE e.bot_ip = b.bot_ip AND e.banned_since < b.banned_since
            AND (e.banned_due IS NULL OR e.banned_due >= b.banned_since)
    )
)
SELECT b.bot_ip, o.banned_since, CASE WHEN count(banned_due) = count(*) THEN max(banned_due) END AS banned_due,
    count(*) AS ban_count
FROM bans b ASOF JOIN openers o ON b.bot_ip = o.bot_ip AND b.banned_since >= o.banned_since GROUP BY 1, 2"""

BAN_EFFECT = f"""
WITH {LABELLED_CLICKS}, {_BANS}
SELECT bot_ip, banned_since, banned_due, count(event_time) AS click_count, count(*) FILTER (is_bot) AS bot_clicks,
    min(event_time) AS first_click_time, max(event_time) AS last_click_time
FROM bans b LEFT JOIN labelled c ON {BAN_JOIN_CONDITION} GROUP BY ALL"""

HUMAN_TRAFFIC_EXPORT = f"""
WITH {LABELLED_CLICKS}, {burst_rule_ctes('labelled')}
SELECT event_id, ip, event_time, type, url FROM burst_labelled c
WHERE NOT is_bot AND NOT by_burst AND NOT EXISTS (SELECT 1 FROM ip_bans b WHERE {BAN_JOIN_CONDITION})"""
