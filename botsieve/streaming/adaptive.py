"""Score IPs on the click stream with a model that is retrained as analyst reviews arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log,
    max_by,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from botsieve.functions.epoch import SECONDS_PER_HOUR, SECONDS_PER_MINUTE, floor_div
from botsieve.models import scoring
from botsieve.models.classifier import with_split
from botsieve.models.features import is_non_click_event
from botsieve.operators.decoding import is_valid_click
from botsieve.operators.rules import WindowRule
from botsieve.session import materialize
from botsieve.stores.files import Folder, make_temp_name
from botsieve.stores.keyed import KeyedTable
from botsieve.stores.lookup import LookupKeys
from botsieve.stores.table import BatchTable
from botsieve.streaming.runtime import StreamSettings, fan_out

_SKETCH_PRECISION = 8
_SKETCHES = ("urls", "seconds", "minutes")

_FEATURES = (
    "log_clicks",
    "url_variety",
    "log_clicks_per_second",
    "log_seconds_per_minute",
    "other_type_share",
)


def _union_clicks_and_reviews(
    events: DataFrame, reviews: DataFrame, lateness_s: int
) -> DataFrame:
    """Union valid clicks and labelled reviews into one stream."""
    clicks = events.filter(is_valid_click("received_at", lateness_s)).select(
        "ip",
        xxhash64("url").alias("urls"),
        col("event_time").alias("seconds"),
        floor_div("event_time", SECONDS_PER_MINUTE).alias("minutes"),
        is_non_click_event().alias("is_other"),
        col("received_at").alias("seen_at"),
    )
    labels = reviews.filter("is_bot IS NOT NULL").selectExpr(
        "ip", "review_id", "is_bot", "reviewed_at AS seen_at"
    )
    return clicks.unionByName(labels, allowMissingColumns=True)


def _profiles(observations: DataFrame) -> DataFrame:
    """Aggregate observations into one bounded-size row per IP with its click statistics and latest review label.

    Distinct URLs, seconds and minutes use theta sketches, which keep the smallest hashes regardless of batching.
    """
    return observations.groupBy("ip").agg(
        count("seconds").alias("click_count"),
        count_if("is_other").alias("other_types"),
        *(theta_sketch_agg(name, _SKETCH_PRECISION).alias(name) for name in _SKETCHES),
        F.max("review_id").alias("review_id"),
        max_by("is_bot", "review_id").alias("is_bot"),
        unix_seconds(F.max("seen_at")).alias("last_seen"),
    )


def _merge_profiles(parts: DataFrame) -> DataFrame:
    return parts.groupBy("ip").agg(
        *(F.sum(name).alias(name) for name in ("click_count", "other_types")),
        *(theta_union_agg(name, _SKETCH_PRECISION).alias(name) for name in _SKETCHES),
        F.max("review_id").alias("review_id"),
        max_by("is_bot", "review_id").alias("is_bot"),
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    click_count = col("click_count")
    features = (
        log(click_count),
        col("urls") / click_count,
        log(click_count / col("seconds")),
        log(col("seconds") / col("minutes")),
        col("other_types") / click_count,
    )
    estimated = profiles.withColumns(
        {name: theta_sketch_estimate(name) for name in _SKETCHES}
    )
    return estimated.filter(click_count > 0).withColumns(dict(zip(_FEATURES, features)))


class AdaptiveScores:
    """Per-IP profiles, the models trained on them, and the streaming query that keeps both up to date.

    Each batch appends partial profiles for its IPs and looks up only those IPs, so inactive IPs add no work. At most
    once per ``retrain_s`` seconds of arrival time, a batch that changes a training example triggers retraining on all
    reviewed IPs, and the model is saved under the batch ID. Held-out labels are never used for training. Until both a
    bot and a human are confirmed there is no model, and scores fall back to the click rate.
    """

    _PROFILES = (
        "ip STRING, click_count BIGINT, other_types BIGINT, urls BINARY, seconds BINARY, minutes BINARY,"
        " review_id BIGINT, is_bot BOOLEAN"
    )
    _SCORES = "ip STRING, click_count BIGINT, label BOOLEAN, split STRING, score DOUBLE, model_batch BIGINT"

    def __init__(
        self, spark: SparkSession, path: str, retrain_s: int = SECONDS_PER_HOUR
    ) -> None:
        self._retrain_s = retrain_s
        self._trained_period = None
        self._profiles = BatchTable(
            spark,
            f"{path}/profiles",
            self._PROFILES,
            merge=_merge_profiles,
            order=["ip"],
        )
        self._live = KeyedTable(spark, f"{path}/scores", self._SCORES, key=["ip"])
        self._models = Folder(spark, f"{path}/models")
        self._loaded: dict[int, PipelineModel] = {}

    def start(
        self,
        events: DataFrame,
        reviews: DataFrame,
        checkpoint: str,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start or resume the query on a stream of clicks and a stream of reviews."""
        observations = _union_clicks_and_reviews(events, reviews, settings.lateness_s)
        return fan_out(
            observations,
            [self._write],
            checkpoint,
            settings,
            prepare=lambda batch, _: _profiles(batch),
        )

    def _write(self, batch_profiles: DataFrame, batch_id: int) -> None:
        if not self._profiles.append(batch_profiles, batch_id):
            return
        updated_profiles = materialize(self._labelled(batch_profiles))
        period = batch_profiles.agg(F.max("last_seen")).first()[0] // self._retrain_s
        is_retrain_due = self._trained_period is None or period > self._trained_period
        if (
            is_retrain_due
            and not updated_profiles.filter("split = 'train'").isEmpty()
            and self.retrain()
        ):
            self._trained_period = period
        self._live.upsert(self._scored(updated_profiles), batch_id)

    def _labelled(self, ips: DataFrame | None = None) -> DataFrame:
        partial_profiles = self._profiles.read()
        partial_profiles = (
            partial_profiles
            if ips is None
            else LookupKeys.of(ips.select("ip")).select(partial_profiles)
        )
        return with_split(
            _with_features(_merge_profiles(partial_profiles)).withColumnRenamed(
                "is_bot", "label"
            )
        )

    def _scored(self, labelled: DataFrame) -> DataFrame:
        model_batch = max(map(int, self._models.names()), default=None)
        rate = col("click_count") / col("minutes")
        scored = scoring.with_score(
            labelled, self._model(model_batch), rate / (rate + WindowRule().threshold)
        )
        return scored.withColumn("model_batch", lit(model_batch).cast("long")).select(
            *self._live.columns
        )

    def retrain(self) -> bool:
        """Train on all data so far, regardless of batch boundaries. Return whether an up-to-date model exists."""
        model_name = str(self._profiles.last_batch_id)
        if self._profiles.has_batches and not self._models.exists(model_name):
            examples = self._labelled(
                self._profiles.read().filter("review_id IS NOT NULL")
            ).filter("split = 'train'")
            if model := scoring.train_model(
                materialize(examples), ["ip"], _FEATURES, scoring.build_random_forest()
            ):
                temp_name = make_temp_name()
                model.save(self._models / temp_name)
                self._models.rename(temp_name, model_name)
        return self._models.exists(model_name)

    def _model(self, model_batch: int | None) -> PipelineModel | None:
        if model_batch is not None and model_batch not in self._loaded:
            self._loaded = {
                model_batch: PipelineModel.load(self._models / str(model_batch))
            }
        return self._loaded.get(model_batch)

    def live_scores(self) -> DataFrame:
        """Return each IP's latest streaming score, from the model that was current when it was scored."""
        return self._live.read()

    def read(self) -> DataFrame:
        """Return ``ip, click_count, label, split, score, model_batch``.

        All IPs are rescored with the latest model so that their ranks are comparable.
        """
        return self._scored(self._labelled())
