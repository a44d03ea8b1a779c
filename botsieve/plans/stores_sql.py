"""DuckDB reference queries for the history and registry jobs."""

from botsieve.plans.shared_sql import (
    LABELLED_CLICKS,
    epoch_seconds,
    floor_to,
    to_timestamp,
    is_on_time,
    window_rule_ctes,
)

_LAST_WRITES = """
last_writes AS (
    SELECT * FROM history_writes
    QUALIFY row_number() OVER (PARTITION BY ip, event_time, event_id ORDER BY batch_id DESC) = 1
)"""

HISTORY_UPSERT_LAST_WRITE = f"""
WITH {_LAST_WRITES} SELECT ip, event_time, event_id, type, url, is_bot, batch_id FROM last_writes"""

HISTORY_COMPACTION = f"""
WITH {_LAST_WRITES}
SELECT ip, event_time, event_id, l.type, l.url, bool_or(w.is_bot) AS is_bot, min(w.batch_id) AS first_batch_id,
    max(w.batch_id) AS last_batch_id, count(DISTINCT w.batch_id) AS write_count
FROM last_writes l JOIN history_writes w USING (ip, event_time, event_id) GROUP BY ALL"""

HISTORY_RETENTION = f"""
WITH {_LAST_WRITES},
aged AS (
    SELECT *, event_time < (SELECT {epoch_seconds('max(written_at)')} - 86400 FROM history_writes) AS is_expired
    FROM last_writes
)
SELECT ip, {floor_to('event_time', 86_400)} // 86400 AS epoch_day,
    count(*) FILTER (is_expired) AS expired_clicks, count(*) FILTER (is_expired AND is_bot) AS expired_bot_clicks,
    count(*) FILTER (NOT is_expired) AS kept_clicks, count(*) FILTER (NOT is_expired AND is_bot) AS kept_bot_clicks
FROM aged GROUP BY ALL"""

HISTORY_VERDICT_FLIPS = """
WITH steps AS (
    SELECT *, lag(is_bot) OVER (PARTITION BY ip, event_time, event_id ORDER BY batch_id) AS was_bot
    FROM (SELECT DISTINCT * FROM history_writes)
)
SELECT ip, event_time, event_id, count(*) FILTER (was_bot AND NOT is_bot) AS demotions,
    count(*) FILTER (is_bot AND NOT was_bot) AS promotions,
    min(batch_id) FILTER (was_bot AND NOT is_bot) AS first_demoted_batch, arg_max(is_bot, batch_id) AS final_is_bot
FROM steps GROUP BY ALL HAVING demotions > 0"""

HISTORY_BACKFILL_RELABEL = f"""
WITH {_LAST_WRITES},
clicks AS (SELECT ip, event_time, event_id, is_bot AS stored_is_bot FROM last_writes), {window_rule_ctes('clicks')}
SELECT * FROM labelled WHERE is_bot != stored_is_bot"""

LATE_CLICK_CORRECTIONS = f"""
WITH {LABELLED_CLICKS},
timely AS (SELECT * FROM clicks WHERE {is_on_time('received_at')}), {window_rule_ctes('timely', 'timely_')}
SELECT event_id, l.ip, l.event_time, t.is_bot AS was_bot, l.is_bot
FROM labelled l LEFT JOIN timely_labelled t USING (event_id) WHERE t.is_bot IS DISTINCT FROM l.is_bot"""

HISTORY_LOOKUP_FOR_REGISTRY = f"""
WITH {_LAST_WRITES}, listed AS (SELECT ip, max(last_bot_activity) AS activity FROM registry_writes GROUP BY ip)
SELECT ip, row_number() OVER (PARTITION BY ip ORDER BY event_time DESC, event_id DESC)::INT AS recency_rank,
    event_time, event_id, url, is_bot
FROM last_writes JOIN listed USING (ip) WHERE event_time <= {epoch_seconds('activity')} QUALIFY recency_rank <= 20"""

SINK_ROW_COUNTS = """
WITH history AS (
    SELECT batch_id, count(*) AS history_rows, count(DISTINCT event_id) AS history_clicks,
        count(DISTINCT event_id) FILTER (is_bot) AS history_bot_clicks
    FROM history_writes GROUP BY ALL
),
registry AS (
    SELECT batch_id, count(*) AS registry_rows, count(DISTINCT ip) AS registry_ips FROM registry_writes GROUP BY ALL
)
SELECT coalesce(COLUMNS(*), 0) FROM (SELECT * FROM history FULL JOIN registry USING (batch_id))"""

STORE_CONSISTENCY_AUDIT = f"""
WITH expected AS (
    SELECT batch_id, ip, max(event_time) AS expected_time FROM history_writes
    WHERE is_bot AND (event_time::HUGEINT + 600) * 1000000 > epoch_us(written_at) GROUP BY ALL
),
written AS (
    SELECT batch_id, ip, max({epoch_seconds('last_bot_activity')}) AS registry_time FROM registry_writes GROUP BY ALL
)
SELECT *, CASE WHEN registry_time IS NULL THEN 'missing' ELSE 'behind' END AS problem
FROM expected LEFT JOIN written USING (batch_id, ip) WHERE registry_time IS NULL OR registry_time < expected_time"""

ACTIVE_BOTS = """
SELECT *, last_bot_activity + INTERVAL 600 SECONDS AS expires_at
FROM (SELECT ip, max(last_bot_activity) AS last_bot_activity FROM registry_writes GROUP BY ip)
WHERE expires_at > (SELECT max(written_at) FROM registry_writes)"""

REGISTRY_UPSERT_WRITE_TTL = """
SELECT ip, last_bot_activity, batch_id, written_at + INTERVAL 600 SECONDS AS expires_at,
    expires_at > max(written_at) OVER () AS is_active
FROM registry_writes
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY batch_id DESC, written_at DESC, last_bot_activity DESC) = 1"""

REGISTRY_REBUILD_FROM_CLICKS = f"""
WITH {LABELLED_CLICKS}
SELECT ip, {to_timestamp('max(event_time)')} AS last_bot_activity, {to_timestamp('max(event_time) + 600')} AS expires_at,
    count(*) AS recent_bot_clicks
FROM labelled
WHERE is_bot AND (event_time::HUGEINT + 600) * 1000000 > (SELECT epoch_us(max(received_at)) FROM click_events)
GROUP BY ip"""

REGISTRY_OVERSTAY_AUDIT = """
WITH writes AS (
    SELECT *, max(last_bot_activity)
        OVER (PARTITION BY ip ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS earlier
    FROM (SELECT DISTINCT * FROM registry_writes)
)
SELECT ip, count(*) AS write_count,
    max(greatest(epoch_us(written_at) - epoch_us(last_bot_activity), 0) // 1000000) AS max_overstay_seconds,
    count(*) FILTER (last_bot_activity < earlier) AS backward_writes
FROM writes GROUP BY ip"""

REGISTRY_SIZE_BY_MINUTE = f"""
WITH listed AS (
    SELECT DISTINCT ip, {floor_to(epoch_seconds('written_at'), 60)} + 60 * step AS minute_start
    FROM registry_writes, range(12) AS steps(step)
    WHERE minute_start * 1000000 >= epoch_us(written_at) AND minute_start * 1000000 < epoch_us(written_at) + 600000000
)
SELECT cur.minute_start, count(*) AS listed_ips, count(*) FILTER (prev.ip IS NULL) AS newly_listed
FROM listed cur LEFT JOIN listed prev ON prev.ip = cur.ip AND prev.minute_start = cur.minute_start - 60 GROUP BY ALL"""
