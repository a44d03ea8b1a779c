"""Supervised bot classifier trained on analysts' verdicts, which also detects slow and distributed bots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from botsieve.models import scoring
from botsieve.models.features import (
    BEHAVIOUR_FEATURES,
    CROWD_FEATURES,
    address_features,
)
from botsieve.operators.reports import get_latest_verdicts
from botsieve.operators.rules import WindowRule
from botsieve.session import truncate_lineage

# Reviews whose id is a multiple of this value are held out of training for evaluation.
HOLDOUT_MODULUS = 5


def with_split(addresses: DataFrame) -> DataFrame:
    """Add ``split`` (train, test or unlabelled) based on each address's latest ``label`` and ``review_id``."""
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(col("review_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return addresses.withColumn("split", split)


def classify_addresses(
    clicks: DataFrame,
    reviews: DataFrame,
    model_path: str,
    rule: WindowRule = WindowRule(),
    seed: int = 0,
) -> DataFrame:
    """Train on the training split, save the model, and return ``ip, label, split, score`` for every address.

    Falls back to a score based on the peak rate unless the training split contains both a bot and a human.
    """
    addresses = truncate_lineage(
        with_split(
            address_features(clicks, rule).join(
                get_latest_verdicts(reviews), "ip", "left"
            )
        )
    )
    feature_cols = (*BEHAVIOUR_FEATURES, *CROWD_FEATURES)
    model = scoring.train_model(
        addresses.filter("split = 'train'"),
        ["ip"],
        feature_cols,
        scoring.build_random_forest(seed),
    )
    scored = scoring.with_score(
        addresses,
        scoring.save_and_reload_model(model, model_path),
        scoring.peak_score(rule.threshold),
    )
    return scored.select("ip", "label", "split", "score")
