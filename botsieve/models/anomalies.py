"""Anomaly detection on hourly activity per address, to find bots that no rule or review covers.

The baseline is a Gaussian fitted to the hours that the window rule does not flag, then refitted without outliers so
that undetected bots do not inflate its variance. The score is the Mahalanobis distance. Real traffic has heavier
tails than a Gaussian, so the alert threshold is also estimated from the data.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, percentile_approx, struct

from botsieve.functions.epoch import SECONDS_PER_HOUR, floor_to_multiple
from botsieve.models.features import BEHAVIOUR_FEATURES, behaviour_features
from botsieve.operators.rules import WindowRule

ALERT_RATE = 0.01

# About 0.1% of samples from a nine-dimensional Gaussian exceed this Mahalanobis distance.
_REFIT_DISTANCE = 5.3
_RIDGE = 1e-3
_NUM_REFITS = 2
_DEVIATION_DDL = "STRUCT<size: DOUBLE, name: STRING>"


@dataclass(frozen=True)
class TrafficBaseline:
    """The mean and covariance of the ``BEHAVIOUR_FEATURES`` in normal traffic, and the alert threshold."""

    mean: list[float]
    covariance: list[list[float]]
    alert_distance: float = _REFIT_DISTANCE

    @classmethod
    def of(cls, hourly_features: DataFrame) -> TrafficBaseline:
        """Estimate the mean and covariance from all rows in a single pass."""
        num_features = len(BEHAVIOUR_FEATURES)
        pairs = list(combinations_with_replacement(range(num_features), 2))
        means = ", ".join(f"avg({name})" for name in BEHAVIOUR_FEATURES)
        products = ", ".join(
            f"avg({BEHAVIOUR_FEATURES[i]} * {BEHAVIOUR_FEATURES[j]})" for i, j in pairs
        )
        moments = np.nan_to_num(
            np.array(
                hourly_features.selectExpr(f"array({means}, {products})").first()[0],
                dtype=float,
            )
        )
        mean = moments[:num_features]
        covariance = _RIDGE * np.eye(num_features)
        for (i, j), product in zip(pairs, moments[num_features:]):
            covariance[i, j] = covariance[j, i] = (
                covariance[i, j] + product - mean[i] * mean[j]
            )
        return cls(mean.tolist(), covariance.tolist())

    def to_json(self) -> str:
        """Serialise the model to JSON, including its feature names."""
        return json.dumps({"features": BEHAVIOUR_FEATURES, **asdict(self)})

    @classmethod
    def from_json(cls, text: str) -> TrafficBaseline:
        """Deserialise a model from the output of ``to_json``."""
        payload = json.loads(text)
        return cls(payload["mean"], payload["covariance"], payload["alert_distance"])

    def distance(self) -> Column:
        """Return the Mahalanobis distance of a row's features from the mean."""
        whitening = np.linalg.inv(np.linalg.cholesky(np.array(self.covariance)))
        deviations = [
            f"({name} - {mean:.17e})"
            for name, mean in zip(BEHAVIOUR_FEATURES, self.mean)
        ]
        components = (
            " + ".join(
                f"{weight:.17e} * {deviation}"
                for weight, deviation in zip(row, deviations)
                if weight
            )
            for row in whitening
        )
        return expr(
            "sqrt("
            + " + ".join(f"pow({component}, 2)" for component in components)
            + ")"
        )

    def oddest_feature(self) -> Column:
        """Return the name of the feature with the largest absolute z-score."""
        z_scores = [
            struct(
                F.abs(col(name) - mean) / self.covariance[index][index] ** 0.5,
                lit(name),
            ).cast(_DEVIATION_DDL)
            for index, (name, mean) in enumerate(zip(BEHAVIOUR_FEATURES, self.mean))
        ]
        return greatest(*z_scores)["name"]


def hourly_address_features(
    clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Compute behaviour features per address and active hour, and whether the rule flags that hour."""
    hourly_features = behaviour_features(
        clicks, rule, hour_start=floor_to_multiple("event_time", SECONDS_PER_HOUR)
    )
    return hourly_features.withColumn(
        "is_flagged_by_rule", col("peak_count") >= rule.threshold
    )


def fit_baseline(
    hourly_features: DataFrame, alert_rate: float = ALERT_RATE
) -> TrafficBaseline:
    """Fit a baseline to ``hourly_address_features`` so that about ``alert_rate`` of unflagged rows raise an alert."""
    unflagged = hourly_features.filter(~col("is_flagged_by_rule"))
    baseline = TrafficBaseline.of(unflagged)
    for _ in range(_NUM_REFITS):
        baseline = TrafficBaseline.of(
            unflagged.filter(baseline.distance() <= _REFIT_DISTANCE)
        )
    alert_distance = unflagged.select(
        percentile_approx(baseline.distance(), 1 - alert_rate)
    ).first()[0]
    return (
        baseline
        if alert_distance is None
        else replace(baseline, alert_distance=alert_distance)
    )


def score_anomalies(hourly_features: DataFrame, baseline: TrafficBaseline) -> DataFrame:
    """Return ``anomaly_score``, ``is_anomaly`` and the most anomalous feature for each address and hour."""
    return hourly_features.select(
        "ip",
        "hour_start",
        "click_count",
        "peak_count",
        "is_flagged_by_rule",
        baseline.distance().alias("anomaly_score"),
        baseline.oddest_feature().alias("oddest_feature"),
    ).withColumn("is_anomaly", col("anomaly_score") > baseline.alert_distance)
