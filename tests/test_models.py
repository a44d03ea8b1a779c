"""Tests that evaluate the models on held-out labels and on traffic with injected synthetic bots."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from botsieve.plans import learning
from botsieve.plans.shared_sql import LABELLED_CLICKS, PEAKS, VERDICTS
from tests.awkward import build_edge_case_tables
from tests.support import (
    START_EPOCH_S,
    assert_same_rows,
    timestamp_at,
    get_dataset_dir,
    collect_rows,
    run_sql,
    write_tables,
)

LABELS_SQL = f"WITH {LABELLED_CLICKS}, {PEAKS}, {VERDICTS} SELECT * FROM peaks LEFT JOIN verdicts USING (ip)"

VISITS_SQL = f"""
WITH {LABELLED_CLICKS},
gaps AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS gap FROM labelled)
SELECT ip, min(event_time) AS visit_start, bool_or(is_bot) AS label,
    if(visit_start + 86400 >= (SELECT epoch(max(received_at)) FROM click_events), 'test', 'train') AS split,
    list(event_time ORDER BY event_time)[5] - visit_start AS opening_s
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY ip ORDER BY event_time) AS visit FROM gaps)
GROUP BY ip, visit HAVING count(*) >= 5"""


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("name, margin", [("sf0.01", -0.1), ("sf0.1", 0)])
def test_classifier_auc_against_peak_rate_baseline_on_held_out_ips(
    spark, tmp_path, name, margin
):
    scores = to_pandas(
        learning.bot_ip_classifier(
            spark, get_dataset_dir(name), output=str(tmp_path / "model")
        )
    )
    ground_truth = run_sql(LABELS_SQL, get_dataset_dir(name)).to_pandas()
    assert_same_rows(
        zip(scores.ip, scores.label), zip(ground_truth.ip, ground_truth.label)
    )
    assert scores.score.between(0, 1).all() and PipelineModel.load(
        str(tmp_path / "model")
    )
    test_set = scores[scores.split == "test"].merge(ground_truth[["ip", "peak_count"]])
    assert (
        compute_roc_auc(test_set.label, test_set.score)
        > compute_roc_auc(test_set.label, test_set.peak_count) + margin
    )


def test_held_out_labels_do_not_leak_into_scores(spark, awkward, tmp_path):
    tables = build_edge_case_tables()
    tables["ip_reviews"] = [
        (
            review_id,
            ip,
            not is_bot if review_id % 5 == 0 and is_bot is not None else is_bot,
            reviewed_at,
        )
        for review_id, ip, is_bot, reviewed_at in tables["ip_reviews"]
    ]
    original, flipped = (
        to_pandas(learning.bot_ip_classifier(spark, data_dir).orderBy("ip"))
        for data_dir in (awkward, write_tables(tmp_path, **tables))
    )
    assert not original.label.equals(flipped.label) and original.score.equals(
        flipped.score
    )


@pytest.mark.parametrize("name", ["awkward", "sf0.01", "sf0.1"])
def test_early_burst_prediction_auc_against_initial_click_rate_baseline(
    spark, awkward, name
):
    data_dir = awkward if name == "awkward" else get_dataset_dir(name)
    result_df = learning.early_burst_prediction(spark, data_dir)
    visits = run_sql(VISITS_SQL, data_dir)
    assert_same_rows(
        collect_rows(result_df.drop("score")),
        collect_rows(visits.drop_columns("opening_s")),
    )
    scores = to_pandas(result_df)
    assert scores.score.between(0, 1).all()
    if name != "awkward":
        test_set = scores[scores.split == "test"].merge(visits.to_pandas())
        assert (
            compute_roc_auc(test_set.label, test_set.score)
            >= compute_roc_auc(test_set.label, -test_set.opening_s) - 0.03
        )


@pytest.mark.parametrize("name", ["awkward", "sf0.01", "sf0.1"])
def test_clustering_converges_with_low_within_cluster_variance(
    spark, awkward, tmp_path, name
):
    data_dir = awkward if name == "awkward" else get_dataset_dir(name)
    result_df = learning.ip_behaviour_clusters(
        spark, data_dir, output=str(tmp_path / "centres")
    )
    features_sql = f"""
        WITH {LABELLED_CLICKS}, {PEAKS} SELECT ip, count(*), peak_count, count(DISTINCT url), count(DISTINCT event_time)
        FROM clicks JOIN peaks USING (ip) GROUP BY ALL"""
    assert_same_rows(
        collect_rows(result_df.drop("cluster_id")),
        collect_rows(run_sql(features_sql, data_dir)),
    )

    assignments = to_pandas(result_df)
    points = np.log1p(assignments.iloc[:, 1:5].to_numpy())
    cluster_ids = assignments.cluster_id.to_numpy()
    saved_clusters = pd.read_parquet(tmp_path / "centres").sort_values("cluster_id")
    centroids = saved_clusters.iloc[:, 2:].to_numpy()
    assert (
        saved_clusters["size"].tolist() == np.bincount(cluster_ids).tolist()
        and len(saved_clusters) == 6
    )
    assert centroids == pytest.approx(
        np.array(
            [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
        )
    )
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.2 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == cluster_ids
    ).mean() >= 0.95


def test_injected_bots_below_rule_threshold_get_highest_anomaly_scores(spark, tmp_path):
    rng = random.Random(6)
    hour_offset_s = -START_EPOCH_S % 3_600
    visitors = {
        f"visitor{i}": np.cumsum(
            [1 + int(rng.expovariate(1 / 40)) for _ in range(rng.randint(1, 12))]
        ).tolist()
        for i in range(400)
    }
    injected_bots = {
        "metronome": list(range(0, 3_000, 7)),
        "hammer": list(range(0, 900, 11)) * 15,
    }
    events = [
        (
            f"{ip}-{i}",
            rng.choice(("click", "click", "view")),
            ip,
            START_EPOCH_S + hour_offset_s + time,
            str(rng.random()),
            timestamp_at(0),
        )
        for ip, times in (visitors | injected_bots).items()
        for i, time in enumerate(times)
    ]
    events += [
        ("no address", None, None, START_EPOCH_S, None, timestamp_at(0)),
        ("no time", None, "", None, None, timestamp_at(0)),
    ]
    scores = to_pandas(
        learning.ip_anomaly_scores(spark, write_tables(tmp_path, click_events=events))
    )
    top_anomalies = scores.nlargest(2, "anomaly_score")
    assert (
        set(top_anomalies.ip) == set(injected_bots)
        and top_anomalies.is_anomaly.all()
        and not top_anomalies.is_flagged_by_rule.any()
    )
    assert scores.is_anomaly.mean() <= 0.01


def test_anomaly_scores_detect_reviewed_bots_missed_by_rule(spark):
    scores = to_pandas(learning.ip_anomaly_scores(spark, get_dataset_dir("sf0.1")))
    unflagged_ips = run_sql(
        f"{LABELS_SQL} WHERE label IS NOT NULL AND peak_count < 20",
        get_dataset_dir("sf0.1"),
    ).to_pandas()
    max_scores = unflagged_ips.merge(
        scores.groupby("ip", as_index=False).anomaly_score.max()
    )
    assert compute_roc_auc(max_scores.label, max_scores.anomaly_score) > 0.85
    alerts = unflagged_ips.merge(scores[scores.is_anomaly])
    assert alerts.label.astype(bool).mean() > 0.8


def test_adaptive_scores_are_independent_of_batch_boundaries(spark):
    three_batch_df, five_batch_df = (
        learning.stream_adaptive_bot_model(
            spark, get_dataset_dir("sf0.01"), slices=slices
        )
        for slices in (3, 5)
    )
    assert (
        three_batch_df.select("ip", "score")
        .exceptAll(five_batch_df.select("ip", "score"))
        .isEmpty()
        and not three_batch_df.isEmpty()
    )


def test_adaptive_model_retrains_and_generalizes_to_held_out_ips(spark, tmp_path):
    scores = to_pandas(
        learning.stream_adaptive_bot_model(
            spark, get_dataset_dir("sf0.1"), output=str(tmp_path), slices=4
        )
    )
    assert scores.ip.is_unique and scores.score.between(0, 1).all()
    assert (
        scores.model_batch.nunique() == 1
        and len(list((tmp_path / "models").glob("[0-9]*"))) >= 2
    )
    test_set = scores[(scores.split == "test") & scores.model_batch.notna()]
    assert compute_roc_auc(test_set.label, test_set.score) > 0.85
    rerun_scores = to_pandas(
        learning.stream_adaptive_bot_model(
            spark, get_dataset_dir("sf0.1"), output=str(tmp_path), slices=4
        )
    )
    assert (
        rerun_scores.sort_values("ip").score.tolist()
        == scores.sort_values("ip").score.tolist()
    )
