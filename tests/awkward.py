"""Small test tables covering many edge cases. All IP addresses, URLs and malformed records are synthetic.

Bursts fall on the rule thresholds and cross minute, day and internal time block boundaries.
The data includes null, empty and padded fields, duplicate rows, and out-of-order, late and early arrivals.
"""

from __future__ import annotations

import json
import random
import uuid
from datetime import datetime, timedelta

from tests.support import EPOCH, offsets

MIDNIGHT = 1_730_592_000
STRIDE_EDGE = 26_407 << 16
END = STRIDE_EDGE + 2_400

HOT_IP = "203.0.113.7"
ADDRESSES = (
    HOT_IP,
    "192.0.2.1",
    "192.0.2.2",
    "192.0.2.02",
    " 192.0.2.1",
    "192.0.2.3\n",
    "2001:db8::1",
    "",
    "é",
    None,
)
URLS = (
    *(f"https://a.example/{page}" for page in range(9)),
    "https://a.example/1?q=#",
    "#top",
    "",
    'ü"\\\n😀',
    None,
)
TYPES = ("click", "click", "click", "view", "Click", "", None)

BURSTS = (
    "19@0",
    "20@0",
    "19@0 1@9",
    "19@0 1@10",
    "19@0 1@11",
    "19@0 1@10 1@15 1@16",
    "25@0 25@10 25@19 25@39 3@45",
    "19@0 3@10 2@11 18@12 1@22 1@23",
    " ".join(f"2@{second}" for second in range(70)),
    "45@0 20@599 20@1199",
)

MALFORMED_LINES = (
    "",
    "  ",
    "{}",
    "null",
    "17",
    '"text"',
    '[{"ip":"192.0.2.1"}]',
    "WARN not a click",
    '{"ip":"192.0.2.1","event_time":17',
    '{"ip":"192.0.2.1"} trailing',
    '{"ip":"192.0.2.1"}{"ip":"192.0.2.2"}',
    "{'ip':'192.0.2.1'}",
    '{"IP":"192.0.2.1","event_time":-1,"tags":["a",{"ip":"x"}],"ok":true}',
    '{"ip":"192.0.2.1","event_time":"1730592000","url":{"a":1},"type":7}',
    '{"ip":"192.0.2.1","event_time":1730592000.0,"ratio":1e3}',
    '{"ip":"192.0.2.1","event_time":1730592000000}',
    ' { "\\u0069p" : "a\\/b", "event_time" : 253402300800, "" : null } ',
)


def to_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a datetime."""
    return EPOCH + timedelta(microseconds=round(seconds * 1_000_000))


def _generate_clicks(
    rng: random.Random,
) -> list[tuple[str | None, int | None, str | None]]:
    """Generate all clicks as ``(ip, event_time, url)`` tuples."""
    clicks = []
    for i, burst in enumerate(BURSTS * 3):
        start = rng.choice((MIDNIGHT, STRIDE_EDGE, STRIDE_EDGE + 600)) - rng.randrange(
            12
        )
        ip = f"198.51.100.{i % 17}" if i < 2 * len(BURSTS) else rng.choice(ADDRESSES)
        urls = URLS[:7] if i % 3 == 0 else rng.sample(URLS, rng.choice((1, 6, 9)))
        clicks += [(ip, start + offset, rng.choice(urls)) for offset in offsets(burst)]
    clicks += [
        (HOT_IP, STRIDE_EDGE + rng.randrange(-200, 200), rng.choice(URLS))
        for _ in range(900)
    ]
    clicks += [("198.51.100.40", rng.randrange(-12, 9), URLS[0]) for _ in range(60)]
    clicks += [
        ("198.51.100.41", END - 30 + offset, URLS[1]) for offset in offsets("15@0 15@4")
    ]
    clicks += [
        (f"192.0.2.{host}", MIDNIGHT + 900 + second, URLS[2])
        for host in range(20, 26)
        for second in range(5)
    ]
    periodic_times = [STRIDE_EDGE - 70 + 7 * step for step in range(20)]
    periodic_times += [periodic_times[-1] + 3 * step for step in range(1, 20)] + [
        END - 900 + 2 * step for step in range(19)
    ]
    clicks += [
        ("198.51.100.42", time, URLS[3])
        for time in (*periodic_times, periodic_times[4])
    ]
    clicks += [
        ("198.51.100.43", MIDNIGHT + time, URLS[4])
        for time in (0, 1, 1_801, 3_602, 3_603, 3_604, 5_000, 6_000)
    ]
    clicks += [
        (rng.choice(ADDRESSES), rng.randrange(MIDNIGHT - 500, END), rng.choice(URLS))
        for _ in range(250)
    ]
    return clicks + [(rng.choice(ADDRESSES), None, URLS[0]) for _ in range(25)]


def _generate_arrival_time(rng: random.Random, event_time: int | None) -> datetime:
    if event_time is None or event_time < MIDNIGHT - 1_000:
        return to_datetime(rng.randrange(MIDNIGHT, END))
    delay = rng.choice((0, 0, 0, 0, 0.5, 0.5, 1, 2.25, 2.25, rng.randrange(600)))
    if rng.random() < 0.04:
        delay = rng.choice((600, 600.999, 601, 1_500, -600, -600.001, -900))
    return to_datetime(min(event_time + delay, END + 0.5))


def _encode_envelope(line: str) -> bytes:
    return json.dumps(
        {"schema": {"type": "string", "optional": False}, "payload": line}
    ).encode()


def _generate_store_writes(
    rng: random.Random, events: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    history, registry = [], []
    for event_id, event_type, ip, event_time, url, received_at in events:
        if ip is None or event_time is None:
            continue
        first_batch = int(received_at.timestamp() - MIDNIGHT) // 30 + (1 << 20) - 500
        for batch_id in sorted(
            rng.sample(range(first_batch, first_batch + 4), rng.choice((1, 1, 2, 3)))
        ):
            written_at = to_datetime(MIDNIGHT + (batch_id - (1 << 20) + 501) * 30)
            row = (
                ip,
                event_time,
                event_id,
                rng.choice((event_type, None)),
                url,
                rng.random() < 0.4,
                batch_id,
                written_at,
            )
            history += [row] * rng.choice((1, 1, 1, 2))
            if row[5] and rng.random() < 0.15:
                activity_time = to_datetime(
                    event_time + rng.choice((0, 0, 0.5, -40, 700))
                )
                jitter = timedelta(seconds=rng.choice((0, 0, 0.5, 30)))
                registry += [
                    (ip, activity_time, batch_id, written_at + jitter)
                ] * rng.choice((1, 2))
    return history, registry


def _generate_bans(rng: random.Random) -> list[tuple]:
    bans = []
    for _ in range(90):
        ip = rng.choice(
            (HOT_IP, HOT_IP, HOT_IP, "198.51.100.3", "198.51.100.8", "", "192.0.2.99")
        )
        start = (
            rng.choice((MIDNIGHT, STRIDE_EDGE))
            + rng.randrange(-220, 220, 5)
            + rng.choice((0, 0, 0.25))
        )
        duration = rng.choice((0, 0.5, 4, 5, 5, 10, 30, -5))
        bans += [(ip, to_datetime(start), to_datetime(start + duration))] * rng.choice(
            (1, 1, 2)
        )
    return bans + [
        ("", to_datetime(MIDNIGHT + 100), None),
        ("198.51.100.8", to_datetime(MIDNIGHT - 9_000), to_datetime(STRIDE_EDGE)),
    ]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of each table, keyed by table name. Deterministic for a given seed."""
    rng = random.Random(seed)
    events = [
        (
            str(uuid.UUID(int=rng.getrandbits(128))),
            rng.choice(TYPES),
            ip,
            time,
            url,
            _generate_arrival_time(rng, time),
        )
        for ip, time, url in _generate_clicks(rng)
    ]
    rng.shuffle(events)

    lines = [
        (
            arrival,
            json.dumps(
                {"type": event_type, "ip": ip, "event_time": time, "url": url},
                ensure_ascii=rng.random() < 0.5,
            ),
        )
        for _, event_type, ip, time, url, arrival in events
    ]
    lines = sorted(
        lines
        + [
            (to_datetime(rng.randrange(MIDNIGHT, END)), line)
            for line in MALFORMED_LINES * 2
        ]
    )
    values = [(arrival, _encode_envelope(line)) for arrival, line in lines]
    malformed_values = (
        None,
        b"",
        b"\xff\xfe{",
        b'{"payload":null}',
        b'{"payload":"{}"',
        lines[0][1].encode(),
    )
    values += [(to_datetime(END + 1), value) for value in malformed_values]

    topic = []
    next_offset = {0: 0, 1: 3, 2: (1 << 20) - 40}
    for arrival, value in values:
        partition = rng.randrange(3)
        topic += [(partition, next_offset[partition], arrival, value)] * rng.choice(
            (1,) * 9 + (3,)
        )
        next_offset[partition] += rng.choice((1,) * 60 + (2, 9))

    history, registry = _generate_store_writes(rng, events)
    reviewed_ips = sorted({ip for _, _, ip, *_ in events if ip is not None})[::2] + [
        "192.0.2.99"
    ]
    return {
        "click_events": events,
        "click_archive": [
            (event_type, ip, time, arrival, url)
            for _, event_type, ip, time, url, arrival in events + events[:300]
        ],
        "click_log": [
            (i, f"web{i % 2}.log", arrival, line)
            for i, (arrival, line) in enumerate(lines)
        ],
        "click_topic": topic,
        "history_writes": history,
        "registry_writes": registry,
        "ip_bans": _generate_bans(rng),
        "ip_reviews": [
            (
                i,
                rng.choice(reviewed_ips),
                rng.choice((True, False, None)),
                to_datetime(MIDNIGHT + 200 * i),
            )
            for i in range(50)
        ],
    }
