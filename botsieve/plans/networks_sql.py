"""DuckDB reference queries for the network jobs."""

from botsieve.plans.shared_sql import LABELLED_CLICKS, PEAKS, floor_to

BOTNET_COMPONENTS = f"""
WITH RECURSIVE {LABELLED_CLICKS},
attacks AS (SELECT DISTINCT ip, url, {floor_to('event_time', 60)} AS minute_start FROM labelled WHERE is_bot),
links AS (SELECT DISTINCT a.ip, b.ip AS other FROM attacks a JOIN attacks b USING (url, minute_start)),
reach(ip, other) AS (
    SELECT DISTINCT ip, ip FROM attacks
    UNION
    SELECT reach.ip, links.other FROM reach JOIN links ON links.ip = reach.other
),
members AS (
    SELECT * FROM (SELECT ip, min(other) AS botnet_id FROM reach GROUP BY ip)
    JOIN (SELECT ip, count(*) AS bot_clicks FROM labelled WHERE is_bot GROUP BY ip) USING (ip)
)
SELECT ip, botnet_id, count(*) OVER botnet AS botnet_size, (sum(bot_clicks) OVER botnet)::BIGINT AS botnet_clicks
FROM members WINDOW botnet AS (PARTITION BY botnet_id)"""

_ITERATIONS = ",".join(f"""
scores_{iteration + 1} AS MATERIALIZED (
    SELECT ip, 0.15 * base + 0.85 * avg(url_score) AS score
    FROM edges
    JOIN (SELECT url, avg(score) AS url_score FROM edges JOIN scores_{iteration} USING (ip) GROUP BY url) USING (url)
    GROUP BY ip, base
)""" for iteration in range(10))

SUSPICION_PROPAGATION = f"""
WITH {LABELLED_CLICKS}, {PEAKS},
edges AS MATERIALIZED (
    SELECT DISTINCT ip, url, (peak_count >= 20)::DOUBLE AS base FROM clicks JOIN peaks USING (ip) WHERE url IS NOT NULL
),
scores_0 AS (SELECT DISTINCT ip, base AS score FROM edges), {_ITERATIONS}
SELECT ip, peak_count >= 20 AS is_detected, score FROM scores_10 JOIN peaks USING (ip)"""

SIMILAR_BOT_PAIRS = f"""
WITH {LABELLED_CLICKS},
targets AS (
    SELECT *, count(*) OVER (PARTITION BY ip) AS size
    FROM (SELECT DISTINCT ip, url FROM labelled WHERE is_bot AND url IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_urls, count(*) / (a.size + b.size - count(*)) AS similarity
FROM targets a JOIN targets b ON a.url = b.url AND a.ip < b.ip
GROUP BY a.ip, b.ip, a.size, b.size HAVING similarity >= 0.5"""
