"""Jobs that train models on click data, save them under ``output`` and return their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.models import anomalies, classifier, clusters, early_warning
from botsieve.operators.behaviour import activity_counts
from botsieve.plans.streams import Run
from botsieve.session import truncate_lineage, resolve_work_folder
from botsieve.sources.replay import run_replays, replay_table
from botsieve.sources.tables import latest_arrival, read_clicks, read_table, write_table
from botsieve.stores.files import Folder
from botsieve.streaming.adaptive import AdaptiveScores


def bot_ip_classifier(
    spark: SparkSession, data_dir: str, *, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a classifier on analyst labels and score every IP, to detect slow and distributed bots the rule misses.

    Returns ``ip, label, split`` and a ``score`` from 0 to 1, predicted by the random forest saved in ``output``.
    The test split holds out 20% of the reviews.
    """
    model_path = resolve_work_folder(spark, output, "address-model")
    clicks = read_clicks(spark, data_dir)
    reviews = read_table(spark, data_dir, "ip_reviews")
    return classifier.classify_addresses(clicks, reviews, model_path, seed=seed)


def early_burst_prediction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict from a visit's first five clicks whether it will trigger the rule. The last day is held out for testing.

    Returns ``ip, visit_start, label, split, score`` for visits with at least five clicks. The logistic regression
    model is saved in ``output``.
    """
    as_of = latest_arrival(spark, data_dir, "click_events")
    return early_warning.predict_bursts(
        read_clicks(spark, data_dir),
        as_of,
        resolve_work_folder(spark, output, "visit-model"),
    )


def ip_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    groups: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster IPs by behaviour, and write each cluster's centroid and size.

    Returns ``ip, click_count, peak_count, url_count, active_seconds, cluster_id``.
    """
    assignments = clusters.assign_clusters(
        truncate_lineage(activity_counts(read_clicks(spark, data_dir))), groups, seed
    )
    write_table(
        clusters.describe_clusters(assignments),
        resolve_work_folder(spark, output, "clusters"),
    )
    return assignments


def ip_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    alert_share: float = anomalies.ALERT_RATE,
) -> DataFrame:
    """Score each IP and hour by its distance from the traffic baseline, reusing any model already in ``output``.

    Returns ``ip, hour_start``, the click volume, whether the rule flags it, ``anomaly_score``, ``is_anomaly`` and
    ``oddest_feature``, the most anomalous feature, to help analysts triage.
    """
    features = truncate_lineage(
        anomalies.hourly_address_features(read_clicks(spark, data_dir))
    )
    folder = Folder(spark, resolve_work_folder(spark, output, "normal-traffic"))
    if not folder.exists("model.json"):
        folder.write_once(
            "model.json", anomalies.fit_baseline(features, alert_share).to_json()
        )
    return anomalies.score_anomalies(
        features, anomalies.TrafficBaseline.from_json(folder.read_text("model.json"))
    )


def stream_adaptive_bot_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Replay the click and review streams together, scoring IPs with a model that is retrained as labels arrive.

    Returns each IP's ``score`` from the latest model, with its ``label``, ``split`` and that model's ``model_batch``.
    """
    run = Run.of(spark, data_dir, "click_events", output, slices)
    review_replay = replay_table(
        spark, data_dir, "ip_reviews", f"{run.folder}/ip_reviews", cuts=run.replay.cuts
    )
    scorer = AdaptiveScores(spark, run.folder)
    run_replays(
        [run.replay, review_replay],
        [
            scorer.start(
                run.replay.stream, review_replay.stream, run.checkpoint, run.settings
            )
        ],
    )
    scorer.retrain()
    return scorer.read()
