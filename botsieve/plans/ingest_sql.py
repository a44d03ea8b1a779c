"""DuckDB reference queries for the ingest and delivery jobs."""

from botsieve.plans.shared_sql import (
    CLICKS,
    DECODED_RECORDS,
    epoch_seconds,
    floor_to,
    is_on_time,
    parse_click_query,
    json_object_or_null,
)

PARSE_CLICK_LOG = f"""
SELECT line_id, log_file, type, ip, event_time, url, is_malformed FROM ({parse_click_query('click_log', 'line')})"""

CLICK_LOG_FIELD_DRIFT = f"""
WITH fields AS (
    SELECT line_id, appended_at, entry.key AS field_name, arg_max(entry.type, entry.id) AS kind
    FROM (SELECT *, {json_object_or_null('line')} AS doc FROM click_log), json_each(doc) AS entry GROUP BY ALL
),
typed AS (
    SELECT *, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type
    FROM fields
)
SELECT field_name, json_type, count(*) AS line_count, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
    if(field_name = 'event_time', json_type = 'integer', field_name IN ('type', 'ip', 'url') AND json_type = 'string')
        AS is_expected
FROM typed GROUP BY field_name, json_type"""

QUARANTINE_TOPIC_RECORDS = f"""
WITH {DECODED_RECORDS}
SELECT partition_id, record_offset,
    CASE WHEN payload IS NULL THEN 'no_payload' WHEN is_malformed THEN 'bad_payload' WHEN ip IS NULL THEN 'no_ip'
        WHEN event_time IS NULL THEN 'no_event_time'
        WHEN event_time < {epoch_seconds('appended_at')} - 600 THEN 'late'
        WHEN event_time > {epoch_seconds('appended_at')} + 600 THEN 'future' END AS reason,
    octet_length(record_value) AS value_bytes
FROM decoded WHERE reason IS NOT NULL"""

TOPIC_OFFSET_GAPS = """
WITH present AS (
    SELECT *, lag(record_offset, 1, -1) OVER (PARTITION BY partition_id ORDER BY record_offset) AS previous
    FROM (SELECT DISTINCT partition_id, record_offset, appended_at FROM click_topic WHERE record_offset >= 0)
)
SELECT partition_id, previous + 1 AS first_missing, record_offset - 1 AS last_missing,
    record_offset - previous - 1 AS missing_count, appended_at AS resumed_at
FROM present WHERE record_offset > previous + 1"""

RECONCILE_TOPIC_WITH_HISTORY = f"""
WITH {DECODED_RECORDS},
partitions AS (
    SELECT max(record_offset) + 1 AS ingested, count(*) AS records,
        count(*) FILTER (ip IS NULL OR event_time IS NULL) AS unusable,
        count(*) FILTER (ip IS NOT NULL AND NOT {is_on_time('appended_at')}) AS untimely,
        count(*) FILTER (ip IS NOT NULL AND {is_on_time('appended_at')}) AS stored
    FROM decoded GROUP BY partition_id
)
SELECT *, ingested - stored AS missing FROM (SELECT coalesce(sum(COLUMNS(*)), 0)::BIGINT FROM partitions)"""

ARRIVAL_DELAY_BY_HOUR = f"""
WITH hours AS (
    SELECT {floor_to('arrived', 3600)} AS hour_start, count(*) AS click_count,
        list(arrived - event_time ORDER BY arrived - event_time) AS delays,
        count(*) FILTER (arrived - event_time > 600) AS late_clicks,
        count(*) FILTER (arrived - event_time < -600) AS future_clicks
    FROM (SELECT event_time, {epoch_seconds('received_at')} AS arrived FROM click_events WHERE event_time IS NOT NULL)
    GROUP BY 1
)
SELECT hour_start, click_count, delays[1] AS min_delay, delays[(click_count + 1) // 2] AS median_delay,
    delays[(99 * click_count + 99) // 100] AS p99_delay, delays[click_count] AS max_delay, late_clicks, future_clicks
FROM hours"""

WATERMARK_LATE_CLICKS = f"""
WITH {CLICKS},
cutoffs AS (
    SELECT *,
        max(event_time) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600
        AS cutoff
    FROM clicks
)
SELECT event_id, ip, event_time, cutoff, count(*) FILTER (event_time - back + 10 > cutoff)::INT AS open_windows
FROM cutoffs, range(10) AS backs(back) WHERE cutoff IS NOT NULL GROUP BY ALL HAVING open_windows < 10"""
