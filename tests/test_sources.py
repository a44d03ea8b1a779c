"""Tests for synthetic load generation and click log export."""

from __future__ import annotations

import json
from collections import Counter

from botsieve.plans import ingest
from botsieve.session import session_options
from botsieve.sources.synthetic import Load, generate_click_table
from tests.support import assert_same_rows, collect_rows, run_sql


def test_export_round_trips_and_appends_on_rerun(spark, awkward, tmp_path):
    archive_rows = collect_rows(
        run_sql("SELECT type, ip, event_time, url FROM click_archive", awkward)
    )
    for copies in (1, 2):
        exported_rows = collect_rows(
            ingest.export_click_log(
                spark, awkward, output=str(tmp_path / "new" / "log")
            )
        )
        assert_same_rows([row[1:] for row in exported_rows], archive_rows * copies)
    for line, *fields in exported_rows:
        non_null_fields = [
            field
            for field in zip(("type", "ip", "event_time", "url"), fields)
            if field[1] is not None
        ]
        assert list(json.loads(line).items()) == non_null_fields


def test_synthetic_load_has_requested_size_rate_and_distribution(spark, awkward):
    clicks = sorted(
        collect_rows(
            ingest.synthesize_click_load(
                spark, awkward, users=7, events_per_second=3, start=50
            )
        )
    )
    [(row_count,)] = collect_rows(
        run_sql("SELECT count(*) FROM click_archive", awkward)
    )
    assert [(row[0], row[3]) for row in clicks] == [
        (i, 50 + i // 3) for i in range(row_count)
    ]
    counts = Counter(row[2] for row in clicks)
    assert len(counts) == 7 and all(
        abs(count - row_count / 7) <= 6 * (row_count / 7) ** 0.5
        for count in counts.values()
    )


def test_ip_pool_has_distinct_ips_with_octets_in_range(spark):
    ips = [
        ip
        for (ip,) in collect_rows(
            generate_click_table(spark, 2_000_000, 0, Load(users=100_000))
            .select("ip")
            .distinct()
        )
    ]
    assert len(ips) == 100_000
    assert {octet for ip in ips for octet in ip.split(".")} == {
        str(value) for value in range(4, 254)
    }


def test_synthetic_load_depends_on_seed_but_not_parallelism(spark):
    def generate_rows(seed: int, tasks: int) -> list[tuple]:
        with session_options(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(tasks)}
        ):
            return sorted(
                collect_rows(
                    generate_click_table(spark, 500, 0, Load(users=20, seed=seed))
                )
            )

    assert (
        generate_rows(-1, tasks=1)
        == generate_rows(-1, tasks=7)
        != generate_rows(2, tasks=7)
    )
