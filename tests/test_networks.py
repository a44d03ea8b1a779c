"""Tests for connected components and the Jaccard similarity join on adversarial graphs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from botsieve.operators.botnets import connected_components
from botsieve.operators.similarity import find_similar_target_pairs
from tests.support import assert_same_rows, make_df, collect_rows


def test_connected_components_maps_long_chain_and_hub_to_minimum_node(spark):
    chain = random.Random(4).sample(range(100, 700), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(10, 99)),
        (1, 2),
        (1, 2),
    ]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "child INT, parent INT"
    )
    expected = [
        (2, 1),
        *((node, 10) for node in range(11, 100)),
        *((node, 100) for node in range(101, 700)),
    ]
    assert_same_rows(collect_rows(connected_components(edges_df)), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    pools = [range(start, start + 16) for start in range(0, 36, 9)]
    targets_by_ip = {
        f"ip{n}": {"popular", *map(str, rng.sample(pools[n % 4], rng.randint(2, 15)))}
        for n in range(120)
    }
    targets_by_ip |= {f"copy{n}": set("abcdef") for n in range(12)}
    targets_by_ip |= {
        "half": set("abcdefghijkl"),
        "under half": set("abcdefghijklm"),
        "small": set("abcd"),
        "": set("abcde"),
    }
    targets_by_ip |= {
        f"wide{shift}": set(map(str, range(1_000 + shift, 1_900 + shift)))
        for shift in (0, 299, 300, 301)
    }
    expected = [
        (
            ip_a,
            ip_b,
            len(shared),
            len(shared) / len(targets_by_ip[ip_a] | targets_by_ip[ip_b]),
        )
        for ip_a, ip_b in combinations(
            sorted(ip for ip in targets_by_ip if len(targets_by_ip[ip]) >= 5), 2
        )
        if len(shared := targets_by_ip[ip_a] & targets_by_ip[ip_b])
        / len(targets_by_ip[ip_a] | targets_by_ip[ip_b])
        >= threshold
    ]
    targets_df = make_df(
        spark,
        [(ip, target) for ip in targets_by_ip for target in targets_by_ip[ip]],
        "ip STRING, target STRING",
    )
    assert_same_rows(
        collect_rows(find_similar_target_pairs(targets_df, threshold)), expected
    )
