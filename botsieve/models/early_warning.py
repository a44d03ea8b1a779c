"""Predict from a visit's first clicks whether it will trigger the window rule, so that it can be challenged early."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    col,
    collect_list,
    explode,
    greatest,
    least,
    log1p,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from botsieve.functions.epoch import SECONDS_PER_DAY, ceil_epoch_seconds, floor_div
from botsieve.models import scoring
from botsieve.models.features import is_non_click_event
from botsieve.operators.behaviour import VISIT_GAP_S, sessionize_clicks
from botsieve.operators.rules import WindowRule
from botsieve.session import truncate_lineage

OPENING_CLICKS = 5

_FEATURES = (
    "log_span",
    "speed",
    "log_longest_gap",
    "zero_gaps",
    "distinct_urls",
    "other_types",
)


def early_visit_features(
    clicks: DataFrame, rule: WindowRule = WindowRule(), gap_s: int = VISIT_GAP_S
) -> DataFrame:
    """Return ``ip, visit_start, label`` and early-click features for each visit with at least ``OPENING_CLICKS`` clicks.

    Time buckets are short enough that none spans two visits. Only the first clicks of each bucket are shuffled, and
    a visit's first clicks always fall in its first few buckets, regardless of the visit's length.
    """
    bucket_s = gap_s + 1
    rank = row_number().over(
        Window.partitionBy("ip", "bucket").orderBy("event_time", "event_id")
    )
    first_clicks_per_bucket = (
        clicks.select(
            "ip",
            "event_time",
            "event_id",
            xxhash64("url").alias("url"),
            is_non_click_event().alias("is_other"),
        )
        .withColumn("bucket", floor_div("event_time", bucket_s))
        .withColumn("rank", rank)
        .filter(col("rank") <= OPENING_CLICKS)
    )
    first_bucket = floor_div("first_time", bucket_s)
    buckets = sequence(
        first_bucket,
        least(first_bucket + OPENING_CLICKS - 1, floor_div("last_time", bucket_s)),
    )
    sorted_clicks = sort_array(
        collect_list(struct("event_time", "event_id", "url", "is_other"))
    )
    first_clicks = F.slice(sorted_clicks, 1, OPENING_CLICKS)
    visits = (
        sessionize_clicks(clicks, gap_s, rule)
        .filter(col("click_count") >= OPENING_CLICKS)
        .select(
            "ip",
            col("first_time").alias("visit_start"),
            (col("bot_clicks") > 0).alias("label"),
            explode(buckets).alias("bucket"),
        )
        .join(first_clicks_per_bucket, ["ip", "bucket"])
        .groupBy("ip", "visit_start", "label")
        .agg(first_clicks.alias("opening"))
    )
    times = col("opening.event_time")
    gaps = [times[index + 1] - times[index] for index in range(OPENING_CLICKS - 1)]
    span = times[OPENING_CLICKS - 1] - times[0]
    return visits.select(
        "ip",
        "visit_start",
        "label",
        log1p(span).alias("log_span"),
        (1 / (1 + span)).alias("speed"),
        log1p(greatest(*gaps)).alias("log_longest_gap"),
        sum((gap == 0).cast("int") for gap in gaps).alias("zero_gaps"),
        array_size(array_distinct("opening.url")).alias("distinct_urls"),
        array_size(array_remove("opening.is_other", False)).alias("other_types"),
    )


def predict_bursts(
    clicks: DataFrame, as_of: Column, model_path: str, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Train on visits that began over a day before ``as_of``, save the model and score all visits.

    Returns ``ip, visit_start, label, split, score``. Falls back to ``speed`` if the training split lacks either class.
    """
    split = when(
        col("visit_start") >= ceil_epoch_seconds(as_of) - SECONDS_PER_DAY, "test"
    ).otherwise("train")
    visits = truncate_lineage(
        early_visit_features(clicks, rule).withColumn("split", split)
    )
    model = scoring.train_model(
        visits.filter("split = 'train'"),
        ["ip", "visit_start"],
        _FEATURES,
        scoring.build_logistic_regression(),
    )
    scored = scoring.with_score(
        visits, scoring.save_and_reload_model(model, model_path), col("speed")
    )
    return scored.select("ip", "visit_start", "label", "split", "score")
