"""DuckDB reference queries that compute the expected final output of the streaming jobs from the full tables."""

from botsieve.plans.shared_sql import (
    BAN_JOIN_CONDITION,
    DECODED_RECORDS,
    LABELLED_ON_TIME_CLICKS,
    ON_TIME_CLICKS,
    burst_rule_ctes,
    epoch_seconds,
    floor_to,
    to_timestamp,
    is_on_time,
    parse_click_query,
    window_rule_ctes,
)


def _store_ctes(table: str) -> str:
    """Build the ``labelled`` and ``registry`` CTEs from the ``decoded`` rows of ``table``."""
    return f"""
clicks AS (SELECT * FROM decoded WHERE ip IS NOT NULL AND {is_on_time('appended_at')}), {window_rule_ctes('clicks')},
registry AS (
    SELECT ip, max(event_time) AS last_time FROM labelled WHERE is_bot GROUP BY ip
    HAVING (last_time + 600) * 1000000 > (SELECT epoch_us(max(appended_at)) FROM {table})
)"""


def _sessionize_query(source: str, max_gap_s: int) -> str:
    """Build a query that numbers each IP's sessions as ``chain``. A gap above ``max_gap_s`` starts a new session."""
    return f"""
    SELECT *, count(*) FILTER (gap > {max_gap_s}) OVER (PARTITION BY ip ORDER BY event_time) AS chain
    FROM (SELECT *, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS gap FROM {source})"""


_TOPIC_STORES = f"{DECODED_RECORDS}, {_store_ctes('click_topic')}"

STREAM_BOT_DETECTION = f"""
WITH {_TOPIC_STORES} SELECT partition_id, record_offset, event_id, ip, event_time, type, url, is_bot FROM labelled"""

STREAM_BOT_REGISTRY = f"""
WITH {_TOPIC_STORES}
SELECT ip, {to_timestamp('last_time')} AS last_bot_activity, {to_timestamp('last_time + 600')} AS expires_at FROM registry"""

STREAM_DETECTION_RESTART = f"""
WITH {_TOPIC_STORES}
SELECT ip, count(*) AS history_rows, count(*) FILTER (is_bot) AS bot_rows, ip IN (SELECT ip FROM registry) AS is_listed
FROM labelled GROUP BY ip"""

LOG_TO_STORES_END_TO_END = f"""
WITH decoded AS ({parse_click_query('click_log', 'line')}), {_store_ctes('click_log')}
SELECT line_id, ip, event_time, type, url, is_bot, ip IN (SELECT ip FROM registry) AS is_listed FROM labelled"""

STREAM_BACKLOG_DETECTION = f"""
WITH usable AS (
    SELECT *, event_time > {epoch_seconds('appended_at')} + 600 AS is_future
    FROM ({parse_click_query('click_log', 'line')}) WHERE ip IS NOT NULL AND event_time IS NOT NULL
),
judged AS (
    SELECT line_id, ip, event_time, type, url, CASE
        WHEN is_future THEN 'future'
        WHEN event_time::HUGEINT + 600 < max(event_time) FILTER (NOT is_future) OVER earlier THEN 'late'
    END AS rejected
    FROM usable WINDOW earlier AS (ORDER BY epoch_us(appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
clicks AS (SELECT * FROM judged WHERE rejected IS NULL), {window_rule_ctes('clicks')}
SELECT * FROM labelled UNION ALL SELECT *, NULL FROM judged WHERE rejected IS NOT NULL"""

LAND_TOPIC_CLICKS = f"""
WITH {DECODED_RECORDS}
SELECT partition_id, record_offset, event_id, type, ip, url, event_time,
    CASE WHEN event_time BETWEEN 0 AND 253402300799 THEN {to_timestamp('event_time')} END AS datetime
FROM decoded"""

RESEND_ARCHIVE = "SELECT type, ip, event_time, url FROM click_archive"

STREAM_BURST_LABELS = f"""
WITH {ON_TIME_CLICKS}, {burst_rule_ctes('clicks')} SELECT event_id, ip, event_time, by_burst AS is_bot FROM burst_labelled"""

STREAM_HOT_WINDOWS = f"""
WITH {LABELLED_ON_TIME_CLICKS}
SELECT ip, window_start, window_start + 10 AS window_end, click_count FROM windows WHERE click_count >= 20"""

STREAM_VERDICT_UPDATES = f"""
WITH {ON_TIME_CLICKS},
members AS (
    SELECT event_id, ip, event_time, event_time - back AS window_start,
        {floor_to(epoch_seconds('received_at'), 60)} AS arrival_round
    FROM clicks, range(10) AS backs(back)
),
changed AS (
    SELECT ip, window_start, arrival_round AS round_start,
        sum(count(*)) OVER (PARTITION BY ip, window_start ORDER BY arrival_round) AS click_count
    FROM members GROUP BY ip, window_start, arrival_round
)
SELECT round_start, event_id, ip, event_time, bool_or(click_count >= 20) AS is_bot
FROM members JOIN changed USING (ip, window_start) WHERE arrival_round <= round_start GROUP BY ALL"""

STREAM_TRAFFIC_BY_MINUTE = f"""
WITH {LABELLED_ON_TIME_CLICKS}
SELECT {floor_to('event_time', 60)} AS minute_start, count(*) AS click_count, count(*) FILTER (is_bot) AS bot_clicks,
    count(DISTINCT ip) AS ip_count, count(DISTINCT ip) FILTER (is_bot) AS bot_ips
FROM labelled GROUP BY 1"""

STREAM_VISITS = f"""
WITH {LABELLED_ON_TIME_CLICKS}
SELECT ip, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS click_count,
    bool_or(is_bot) AS has_bot_click
FROM ({_sessionize_query('labelled', 1800)}) GROUP BY ip, chain"""

STREAM_LISTING_PERIODS = f"""
WITH {LABELLED_ON_TIME_CLICKS}
SELECT ip, min(event_time) AS listed_from, max(event_time) + 600 AS listed_until, count(*) AS bot_clicks,
    listed_until * 1000000 > (SELECT epoch_us(max(received_at)) FROM click_events) AS is_open
FROM ({_sessionize_query('labelled WHERE is_bot', 599)}) GROUP BY ip, chain"""

STREAM_BAN_FILTER = f"""
SELECT event_id, ip, event_time, count(bot_ip) > 0 AS is_blocked, min(banned_since) AS banned_since
FROM click_events c LEFT JOIN ip_bans b ON {BAN_JOIN_CONDITION} GROUP BY ALL"""

STREAM_CLICKS_WHILE_LISTED = """
SELECT event_id, c.ip, received_at, written_at, last_bot_activity
FROM click_events c JOIN registry_writes w
    ON c.ip = w.ip AND written_at <= received_at AND epoch_us(received_at) < epoch_us(written_at) + 600000000
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY written_at DESC, last_bot_activity DESC) = 1"""
