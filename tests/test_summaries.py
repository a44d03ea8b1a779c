"""Tests that compare sketches and the Bloom filter with exact results."""

from __future__ import annotations

import hashlib

import pytest

from botsieve.operators import blocklist
from tests.support import get_dataset_dir, collect_rows


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_dataset_dir(request.param)


def assert_heavy_hitters(reported_rows: list[tuple], exact_rows: list[tuple]) -> None:
    estimates = {
        (dimension, item): metrics for dimension, item, *metrics in reported_rows
    }
    for dimension, item, clicks, total in exact_rows:
        if (dimension, item) in estimates:
            estimate, reported_total = estimates.pop((dimension, item))
            assert (
                clicks >= total / 1_000
                and abs(estimate - clicks) <= total / 1_000
                and reported_total == total
            )
        else:
            assert clicks < total / 500
    assert not estimates


def test_sharded_bloom_filter_matches_documented_format(spark):
    ips_df = spark.range(100_000).selectExpr(
        "concat('é', id) AS ip", "id < 40000 AS is_member"
    )
    bloom_filter_df = blocklist.build_bloom_filter(ips_df.filter("is_member"))
    shards = bloom_filter_df.orderBy("shard").collect()
    words = [word for shard in shards for word in shard.words]
    assert len(shards) > 1 and len(words) == shards[0].word_count

    def might_contain(ip: str) -> bool:
        digest = hashlib.sha256(ip.encode()).digest()
        word = words[int.from_bytes(digest[:7]) % len(words)]
        return all(word >> (byte % 64) & 1 for byte in digest[7:13])

    probe_results = collect_rows(blocklist.probe_bloom_filter(ips_df, bloom_filter_df))
    assert all(
        is_hit == might_contain(ip) and is_hit >= is_member
        for ip, is_member, is_hit in probe_results
    )
    assert (
        sum(is_hit for _, is_member, is_hit in probe_results if not is_member)
        < 0.006 * 60_000
    )
