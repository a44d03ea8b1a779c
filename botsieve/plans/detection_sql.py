"""DuckDB reference queries for the detection jobs."""

from botsieve.plans.shared_sql import (
    ARCHIVED_CLICKS,
    CLICKS,
    LABELLED_CLICKS,
    burst_rule_ctes,
    to_timestamp,
)

WINDOWED_BOT_DETECTION = f"WITH {LABELLED_CLICKS} SELECT event_id, ip, event_time, type, url, is_bot FROM labelled"

BATCH_BOT_DETECTION = f"""
WITH {burst_rule_ctes('click_archive')}
SELECT type, ip, event_time, datetime, url, by_burst AS is_bot FROM burst_labelled"""

_MEMBERS = """
members AS (
    SELECT event_id, ip, event_time, window_start, click_count
    FROM (SELECT *, event_time - back AS window_start FROM clicks, range(10) AS backs(back))
    JOIN windows USING (ip, window_start)
)"""

COARSE_SLIDE_BOT_LABELS = f"""
WITH {LABELLED_CLICKS}, {_MEMBERS}
SELECT event_id, ip, event_time, bool_or(click_count >= 20) AS bot_slide_1,
    bool_or(click_count >= 20 AND window_start % 5 = 0) AS bot_slide_5,
    bool_or(click_count >= 20 AND window_start % 10 = 0) AS bot_slide_10
FROM members GROUP BY ALL"""

WINDOW_CLICK_COUNTS = f"""
WITH {LABELLED_CLICKS}
SELECT ip, window_start, window_start + 10 AS window_end, click_count, click_count >= 20 AS is_hot FROM windows"""

CONTESTED_CLICK_LABELS = f"""
WITH {LABELLED_CLICKS}, {_MEMBERS}
SELECT DISTINCT event_id, ip, event_time, click_count >= 20 AS is_bot FROM members"""

CLICK_WINDOW_VERDICTS = f"""
WITH {LABELLED_CLICKS}, {_MEMBERS}
SELECT event_id, ip, event_time, count(*) FILTER (click_count >= 20)::INT AS hot_windows,
    max(click_count) AS peak_count,
    min(window_start) FILTER (click_count >= 20) AS first_hot_start, bool_or(click_count >= 20) AS is_bot
FROM members GROUP BY ALL"""

PEAK_WINDOW_MEMBERS = f"""
WITH {LABELLED_CLICKS}, {_MEMBERS}
SELECT ip, window_start, click_count, string_agg(event_id, ',' ORDER BY event_time, event_id) AS event_ids
FROM members WHERE click_count >= 20 GROUP BY ip, window_start, click_count
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY click_count DESC, window_start) = 1"""

HOT_EPISODES = f"""
WITH {LABELLED_CLICKS},
steps AS (
    SELECT *, window_start - lag(window_start) OVER (PARTITION BY ip ORDER BY window_start) AS step
    FROM windows WHERE click_count >= 20
),
episodes AS (
    SELECT ip, min(window_start) AS episode_start, max(window_start) + 10 AS episode_end, max(click_count) AS peak_count
    FROM (SELECT *, count(*) FILTER (step > 10) OVER (PARTITION BY ip ORDER BY window_start) AS episode FROM steps)
    GROUP BY ip, episode
)
SELECT e.ip, episode_start, episode_end, count(*) AS click_count, count(DISTINCT url) AS url_count, peak_count
FROM episodes e JOIN clicks c ON c.ip = e.ip AND event_time >= episode_start AND event_time < episode_end
GROUP BY ALL"""

DETECTION_DELAY = f"""
WITH {CLICKS},
arrivals AS (
    SELECT ip, event_time - back AS window_start, list(received_at ORDER BY received_at) AS times
    FROM clicks, range(10) AS backs(back) GROUP BY ALL HAVING count(*) >= 20
),
alarms AS (
    SELECT ip, window_start, times[20] AS detected_at, epoch_us(times[20]) - epoch_us(times[1]) AS delay_micros
    FROM arrivals QUALIFY row_number() OVER (PARTITION BY ip ORDER BY times[20], window_start) = 1
)
SELECT ip, window_start, detected_at, delay_micros, count(*) FILTER (received_at > detected_at) AS later_clicks
FROM alarms JOIN clicks USING (ip) GROUP BY ALL"""

SUBNET_BURSTS = rf"""
WITH {LABELLED_CLICKS},
addresses AS (
    SELECT ip, string_split(ip, '.') AS octets FROM (SELECT DISTINCT ip FROM clicks)
    WHERE regexp_full_match(ip, '(0|[1-9][0-9]{{0,2}})(\.(0|[1-9][0-9]{{0,2}})){{3}}')
)
SELECT array_to_string(octets[1:3], '.') || '.0/24' AS subnet, window_start, sum(w.click_count)::BIGINT AS click_count,
    count(*) AS ip_count, max(w.click_count) AS top_ip_clicks
FROM windows w JOIN addresses USING (ip) WHERE list_max(try_cast(octets AS INT[])) <= 255
GROUP BY 1, 2 HAVING sum(w.click_count) >= 20 AND max(w.click_count) < 20"""

_BURST_STAGES = """
spans AS (
    SELECT *, event_time - lag(event_time, 19) OVER (PARTITION BY ip ORDER BY place) AS span_seconds FROM placed
),
bursts AS (SELECT *, coalesce(span_seconds <= 10, false) AS is_burst FROM spans),
starts AS (
    SELECT *, is_burst AND NOT lag(is_burst, 1, false) OVER (PARTITION BY ip ORDER BY place) AS burst_start FROM bursts
)"""

BURST_CLICK_TRACE = f"""
WITH {CLICKS},
placed AS (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY event_time, event_id) AS place FROM clicks),
{_BURST_STAGES},
sessions AS (
    SELECT *, count(*) FILTER (burst_start) OVER (PARTITION BY ip ORDER BY event_time) AS session_no FROM starts
)
SELECT event_id, ip, event_time, span_seconds, is_burst, burst_start, session_no,
    max(event_time) FILTER (is_burst) OVER (PARTITION BY ip, session_no) AS last_burst_time,
    coalesce(event_time - last_burst_time <= 5, false) AS is_bot
FROM sessions"""

BURST_BAN_INTERVALS = f"""
WITH {ARCHIVED_CLICKS},
placed AS (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY event_time) AS place FROM clicks),
{_BURST_STAGES},
runs AS (SELECT *, count(*) FILTER (burst_start) OVER (PARTITION BY ip ORDER BY place) AS run FROM starts)
SELECT ip AS bot_ip, {to_timestamp('min(event_time)')} AS banned_since, {to_timestamp('max(event_time) + 5')} AS banned_due,
    count(*) AS burst_clicks
FROM runs WHERE is_burst GROUP BY ip, run"""
