"""DuckDB reference queries that compute exact results for the summary jobs, including the approximate ones."""

from botsieve.plans.shared_sql import CLICKS, LABELLED_CLICKS, floor_to

EXACT_ROLLING_DISTINCT_IPS = f"""
WITH {CLICKS},
seen AS (SELECT {floor_to('event_time', 3600)} AS hour_start, ip, count(*) AS clicks FROM clicks GROUP BY ALL),
hours AS (SELECT hour_start, sum(clicks)::BIGINT AS click_count, count(*) AS hour_ips FROM seen GROUP BY ALL)
SELECT h.*, count(DISTINCT ip) AS day_ips
FROM hours h JOIN seen s ON s.hour_start BETWEEN h.hour_start - 23 * 3600 AND h.hour_start GROUP BY ALL"""

EXACT_VALUE_COUNTS = """
SELECT dimension, item, count(*) AS clicks, (sum(count(*)) OVER (PARTITION BY dimension))::BIGINT AS total_clicks
FROM (SELECT 'ip' AS dimension, ip AS item FROM click_events UNION ALL SELECT 'url', url FROM click_events)
WHERE item IS NOT NULL GROUP BY dimension, item"""

EXACT_MEMBERSHIP = """
SELECT ip, count(*) AS click_count, ip IN (SELECT ip FROM registry_writes) AS is_member
FROM click_events WHERE ip IS NOT NULL GROUP BY ip"""

WINDOW_COUNT_QUANTILES = f"""
WITH {LABELLED_CLICKS},
days AS (
    SELECT {floor_to('window_start', 86_400)} AS day_start, list(click_count ORDER BY click_count) AS counts,
        count(*) AS window_count
    FROM windows GROUP BY 1
)
SELECT day_start, permille, counts[(window_count * permille + 999) // 1000] AS click_count, window_count
FROM days, (SELECT unnest([500, 900, 990, 999]) AS permille)"""
