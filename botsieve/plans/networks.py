"""Jobs that detect coordinated activity across IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators import botnets, similarity
from botsieve.sources.tables import read_clicks


def botnet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bot IPs into botnets: connected components of IPs that attack the same URL in the same minute.

    Returns each bot IP with its ``botnet_id`` (the minimum IP in the component), ``botnet_size`` and
    ``botnet_clicks``.
    """
    return botnets.botnet_components(read_clicks(spark, data_dir))


def suspicion_propagation(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, restart: float = 0.15
) -> DataFrame:
    """Propagate suspicion scores from detected bots through shared URLs to find related IPs below the threshold.

    Returns ``ip, is_detected`` and a ``score`` from 0 to 1 for every IP that clicked a URL.
    """
    return botnets.propagate_suspicion(
        read_clicks(spark, data_dir), iterations, restart
    )


def similar_bot_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5, min_targets: int = 5
) -> DataFrame:
    """Find pairs of bot IPs that target similar sets of URLs, which suggests a common operator.

    Returns ``ip_a, ip_b, shared_urls`` and their Jaccard ``similarity``. The result is exact: every qualifying pair
    is included.
    """
    return similarity.similar_bot_pairs(
        read_clicks(spark, data_dir), threshold, min_targets
    )
