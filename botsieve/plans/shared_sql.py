"""DuckDB fragments shared by the SQL statements of the jobs.

They spell the rules out window by window and click by click, with none of the shortcuts that the jobs take.
"""


def floor_to(value: str, step: int) -> str:
    """``value`` rounded down to a multiple of ``step``, negative values included."""
    return f"(({value}) - ((({value}) % {step}) + {step}) % {step})"


def epoch_seconds(moment: str) -> str:
    """An instant rounded down to epoch seconds."""
    return f"({floor_to(f'epoch_us({moment})', 1_000_000)} // 1000000)"


def to_timestamp(seconds: str) -> str:
    """The instant of an epoch second."""
    return f"(make_timestamp(({seconds})::BIGINT * 1000000) AT TIME ZONE 'UTC')"


def is_on_time(arrival: str) -> str:
    """Whether ``event_time`` is within ten minutes of the second of arrival."""
    return f"event_time BETWEEN {epoch_seconds(arrival)} - 600 AND {epoch_seconds(arrival)} + 600"


def window_rule_ctes(clicks: str, prefix: str = "") -> str:
    """Table expressions ``windows``, ``hot_seconds`` and ``labelled`` for the sliding-window rule on ``clicks``."""
    return f"""
{prefix}windows AS (
    SELECT ip, event_time - back AS window_start, count(*) AS click_count
    FROM {clicks}, range(10) AS backs(back) GROUP BY ALL
),
{prefix}hot_seconds AS (
    SELECT DISTINCT ip, window_start + ahead AS event_time, true AS is_hot
    FROM {prefix}windows, range(10) AS aheads(ahead) WHERE click_count >= 20
),
{prefix}labelled AS (
    SELECT c.*, coalesce(is_hot, false) AS is_bot FROM {clicks} c LEFT JOIN {prefix}hot_seconds USING (ip, event_time)
)"""


def burst_rule_ctes(clicks: str) -> str:
    """Table expressions ``spans`` and ``burst_labelled``, which adds ``by_burst`` to the rows of ``clicks``."""
    return f"""
spans AS (
    SELECT *, event_time - lag(event_time, 19) OVER (PARTITION BY ip ORDER BY event_time) AS span_seconds
    FROM {clicks} WHERE event_time IS NOT NULL
),
banned_seconds AS (
    SELECT DISTINCT ip, event_time + ahead AS event_time FROM spans, range(6) AS aheads(ahead) WHERE span_seconds <= 10
),
burst_labelled AS (
    SELECT c.*, b.event_time IS NOT NULL AS by_burst
    FROM {clicks} c LEFT JOIN banned_seconds b ON c.ip IS NOT DISTINCT FROM b.ip AND c.event_time = b.event_time
)"""


def parse_click_query(rows: str, text: str) -> str:
    """A query that adds ``is_malformed`` and the fields of the JSON click in column ``text`` to ``rows``."""
    return f"""
    SELECT * EXCLUDE (doc), doc IS NULL AS is_malformed, doc ->> 'type' AS type, doc ->> 'ip' AS ip,
        CASE WHEN json_type(doc, 'event_time') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'event_time' AS BIGINT) END
            AS event_time,
        doc ->> 'url' AS url
    FROM (SELECT *, {json_object_or_null(text)} AS doc FROM {rows})"""


def json_object_or_null(text: str) -> str:
    """``text`` if it is one whole JSON object, else null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def name_uuid(name: str) -> str:
    """The UUID that the library derives from a name."""
    return rf"regexp_replace(md5({name}), '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '\1-\2-3\3-8\4-\5')"


CLICKS = "clicks AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND event_time IS NOT NULL)"
ARCHIVED_CLICKS = "clicks AS (SELECT * FROM click_archive WHERE ip IS NOT NULL AND event_time IS NOT NULL)"
ON_TIME_CLICKS = f"clicks AS (SELECT * FROM click_events WHERE ip IS NOT NULL AND {is_on_time('received_at')})"

LABELLED_CLICKS = f"{CLICKS}, {window_rule_ctes('clicks')}"
LABELLED_ON_TIME_CLICKS = f"{ON_TIME_CLICKS}, {window_rule_ctes('clicks')}"

PEAKS = "peaks AS (SELECT ip, max(click_count) AS peak_count FROM windows GROUP BY ip)"

VERDICTS = """
verdicts AS (SELECT ip, arg_max(is_bot, review_id) AS label FROM ip_reviews WHERE is_bot IS NOT NULL GROUP BY ip)"""

DECODED_RECORDS = f"""
texts AS (SELECT *, try(decode(record_value)) AS envelope FROM (SELECT DISTINCT * FROM click_topic)),
payloads AS (
    SELECT *, ({json_object_or_null('envelope')}) ->> 'payload' AS payload,
        {name_uuid("'/' || partition_id || '/' || record_offset")} AS event_id
    FROM texts
),
decoded AS ({parse_click_query('payloads', 'payload')})"""

BAN_JOIN_CONDITION = """c.ip = b.bot_ip AND c.event_time::HUGEINT * 1000000 >= epoch_us(b.banned_since)
    AND (b.banned_due IS NULL OR c.event_time::HUGEINT * 1000000 <= epoch_us(b.banned_due))"""
