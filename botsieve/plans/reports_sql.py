"""DuckDB reference queries for the report jobs."""

from botsieve.plans.shared_sql import (
    ARCHIVED_CLICKS,
    CLICKS,
    LABELLED_CLICKS,
    PEAKS,
    VERDICTS,
    burst_rule_ctes,
    floor_to,
    window_rule_ctes,
)

_DAY_START = floor_to("event_time", 86_400)

RULE_AGREEMENT_BY_IP = f"""
WITH {ARCHIVED_CLICKS}, {window_rule_ctes('clicks')}, {burst_rule_ctes('labelled')}
SELECT ip, count(*) FILTER (is_bot AND by_burst) AS both_rules,
    count(*) FILTER (is_bot AND NOT by_burst) AS window_only,
    count(*) FILTER (by_burst AND NOT is_bot) AS burst_only,
    count(*) FILTER (NOT is_bot AND NOT by_burst) AS neither_rule
FROM burst_labelled GROUP BY ip HAVING bool_or(is_bot OR by_burst)"""

THRESHOLD_WINDOW_SWEEP = f"""
WITH {CLICKS},
lengths AS (SELECT unnest([5, 10, 30, 60]) AS window_seconds),
placed AS (
    SELECT ip, event_time, clicks, window_seconds, event_time - unnest(range(window_seconds)) AS window_start
    FROM (SELECT ip, event_time, count(*) AS clicks FROM clicks GROUP BY ALL), lengths
),
peaks AS (
    SELECT ip, event_time, clicks, window_seconds, max(click_count) AS peak_count
    FROM (SELECT *, sum(clicks) OVER (PARTITION BY ip, window_seconds, window_start) AS click_count FROM placed)
    GROUP BY ALL
)
SELECT l.window_seconds, threshold, coalesce(sum(clicks), 0)::BIGINT AS bot_clicks, count(DISTINCT ip) AS bot_ips
FROM lengths l CROSS JOIN (SELECT unnest([10, 20, 21, 40, 80]) AS threshold)
LEFT JOIN peaks p ON p.window_seconds = l.window_seconds AND peak_count >= threshold GROUP BY ALL"""

REVIEW_THRESHOLD_CURVE = f"""
WITH {LABELLED_CLICKS}, {PEAKS}, {VERDICTS}
SELECT threshold::INT AS threshold,
    count(*) FILTER (peak_count >= threshold AND label) AS true_positives,
    count(*) FILTER (peak_count >= threshold AND NOT label) AS false_positives,
    count(*) FILTER (peak_count < threshold AND label) AS false_negatives,
    count(*) FILTER (peak_count < threshold AND NOT label) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall
FROM range(2, 61) AS thresholds(threshold) LEFT JOIN (SELECT * FROM peaks JOIN verdicts USING (ip)) ON true
GROUP BY thresholds.threshold"""

REVIEW_SAMPLE = f"""
WITH {LABELLED_CLICKS}, {PEAKS}, {VERDICTS},
candidates AS (
    SELECT *, CASE WHEN peak_count < 10 THEN 'low' WHEN peak_count < 20 THEN 'near' WHEN peak_count < 40 THEN 'over'
        ELSE 'high' END AS band
    FROM peaks ANTI JOIN verdicts USING (ip)
)
SELECT band, row_number() OVER (PARTITION BY band ORDER BY sha256(ip))::INT AS sample_rank, ip, peak_count,
    count(*) OVER (PARTITION BY band) AS band_size
FROM candidates QUALIFY sample_rank <= 25"""

TOP_BOT_IPS_BY_DAY = f"""
WITH {LABELLED_CLICKS},
daily AS (
    SELECT {_DAY_START} AS day_start, ip, count(*) FILTER (is_bot) AS bot_clicks, count(*) AS click_count
    FROM labelled GROUP BY ALL HAVING bot_clicks > 0
)
SELECT day_start, row_number() OVER (PARTITION BY day_start ORDER BY bot_clicks DESC, ip)::INT AS day_rank, ip,
    bot_clicks, click_count, bot_clicks / sum(bot_clicks) OVER (PARTITION BY day_start) AS bot_share
FROM daily QUALIFY day_rank <= 10"""

BOT_SHARE_BY_DAY_AND_TYPE = f"""
WITH {LABELLED_CLICKS}
SELECT ['day_type', 'day', 'type', 'total'][grouping(day_start, type) + 1] AS level,
    day_start, type, count(*) AS click_count, count(*) FILTER (is_bot) AS bot_clicks, count(DISTINCT ip) AS ip_count,
    count(DISTINCT ip) FILTER (is_bot) AS bot_ips, bot_clicks / click_count AS bot_share
FROM (SELECT *, {_DAY_START} AS day_start FROM labelled) GROUP BY CUBE (day_start, type) HAVING count(*) > 0"""

PAGE_BOT_EXPOSURE = f"""
WITH {LABELLED_CLICKS},
hits AS (
    SELECT regexp_extract(url, '^[^?#]*') AS page, ip,
        count(*) FILTER (is_bot) AS bots, count(*) FILTER (NOT is_bot) AS humans
    FROM labelled WHERE url IS NOT NULL GROUP BY ALL
)
SELECT page, sum(bots)::BIGINT AS bot_clicks, sum(humans)::BIGINT AS human_clicks,
    count(*) FILTER (bots > 0) AS bot_ips,
    first(ip ORDER BY bots DESC, ip) FILTER (bots > 0) AS top_bot_ip
FROM hits GROUP BY page"""

IP_ACTIVITY_PROFILE = f"""
WITH {LABELLED_CLICKS}, {PEAKS},
gaps AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS gap FROM labelled)
SELECT ip, count(*) AS click_count, count(*) FILTER (is_bot) AS bot_clicks, count(DISTINCT url) AS url_count,
    count(DISTINCT event_time) AS active_seconds,
    min(event_time) AS first_time, max(event_time) AS last_time, peak_count,
    (list(gap ORDER BY gap) FILTER (gap IS NOT NULL))[count(*) // 2] AS median_gap
FROM gaps JOIN peaks USING (ip) GROUP BY ip, peak_count"""

STEADY_CADENCE_RUNS = f"""
WITH {CLICKS},
steps AS (
    SELECT *, event_time - lag(event_time) OVER in_time AS gap, row_number() OVER in_time AS place
    FROM (SELECT DISTINCT ip, event_time FROM clicks) WINDOW in_time AS (PARTITION BY ip ORDER BY event_time)
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY ip, gap ORDER BY event_time) AS run FROM steps WHERE gap >= 2
)
SELECT ip, min(event_time) - gap AS first_time, max(event_time) AS last_time,
    gap AS gap_seconds, count(*) + 1 AS run_length
FROM runs GROUP BY ip, gap, run HAVING run_length >= 20"""

REPEAT_OFFENDERS = f"""
WITH {LABELLED_CLICKS},
pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS pause
    FROM labelled WHERE is_bot
)
SELECT ip, count(*) FILTER (pause >= 600) AS relapses, min(pause) FILTER (pause >= 600) AS shortest_pause,
    max(pause) AS longest_pause, count(DISTINCT {_DAY_START}) AS offence_days, max(event_time) AS last_bot_time
FROM pauses GROUP BY ip HAVING relapses > 0"""

IDENTICAL_CLICK_EFFECT = f"""
WITH {ARCHIVED_CLICKS}, {window_rule_ctes('clicks')},
reduced AS (SELECT DISTINCT ip, event_time, type, url FROM clicks), {window_rule_ctes('reduced', 'reduced_')}
SELECT *, distinct_bot_clicks = 0 AS is_cleared
FROM (SELECT ip, count(*) AS click_count, count(*) FILTER (is_bot) AS bot_clicks FROM labelled GROUP BY ip)
JOIN (
    SELECT ip, count(*) AS distinct_clicks, count(*) FILTER (is_bot) AS distinct_bot_clicks
    FROM reduced_labelled GROUP BY ip
) USING (ip)
WHERE bot_clicks > 0"""
