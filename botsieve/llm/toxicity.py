"""Toxicity classifier based on a factorization machine over hashed terms.

Unlike a linear model, it captures feature interactions, such as an insult and a group's name that are toxic together
but harmless on their own.

Terms are lowercased words and their prefixes, which act as language-agnostic stems, hashed into a fixed-size feature
space. Features are binary, with one extra feature for a term that occurs more than once, so a few abusive words are not
diluted by a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from botsieve.llm.factorization import FitConfig, FactorizationMachine, fit, sigmoid
from botsieve.llm.frames import materialize
from botsieve.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    counts_to_offsets,
    release_memory,
    run_starts,
    iter_text_slices,
)

STEM_BYTES = (4, 6)
HASH_BITS = 26

# XORed with a term's hash to derive the feature indicating that the term occurs more than once.
_REPEAT_TERM_SALT = 0x2AAAAAA
_MODEL_SCHEMA = "shard BIGINT, bias DOUBLE, terms ARRAY<BIGINT>, weights ARRAY<DOUBLE>, vectors ARRAY<DOUBLE>"
_UNTRAINED_MODEL = FactorizationMachine(
    -np.log(2), np.empty(0, np.int64), np.empty(0), np.empty((0, 0))
)


@dataclass(frozen=True)
class TrainingConfig(FitConfig):
    """Training settings. At most ``max_rows`` labelled rows are sampled by hash, and all of their terms are used.

    Tasks fit one factorization machine per shard of about ``terms_per_shard`` terms; the final model is their average.
    """

    max_rows: int = 50_000
    terms_per_shard: int = 4_000_000


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed terms of each text as one flat array, and the number of terms per text."""
    words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_TRANSLATION)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << HASH_BITS, words.counts
    )
    keys = np.sort(
        np.concatenate(
            [
                row_prefixes | words.hashes(size) >> (64 - HASH_BITS)
                for size in (None, *STEM_BYTES)
            ]
        )
    )
    keys = np.sort(
        np.concatenate(
            [
                keys[run_starts(keys)],
                keys[1:][keys[1:] == keys[:-1]] ^ _REPEAT_TERM_SALT,
            ]
        )
    )
    keys = keys[run_starts(keys)].view(np.int64)
    return (keys % (1 << HASH_BITS)).astype(np.int32), np.bincount(
        keys >> HASH_BITS, minlength=len(texts)
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``example, label, terms``, where ``example`` is a hash of the row's id and text."""
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    texts = docs.select("doc_id", xxhash64("doc_id", "text").alias("example"), "text")
    labelled = texts.drop("text").distinct().join(valid_labels, "doc_id").drop("doc_id")
    sampled = materialize(labelled.orderBy("example", "label").limit(max_rows))

    @arrow_udf("array<int>")
    def extract_terms(text_batch: pa.Array) -> pa.Array:
        hashed_slices = map(hashed_terms, iter_text_slices(text_batch))
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(counts_to_offsets(lengths), terms)
                for terms, lengths in hashed_slices
            ]
        )

    return texts.join(broadcast(sampled), "example").select(
        "example", "label", extract_terms("text").alias("terms")
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null ids and labels are dropped. An id with conflicting labels is treated as toxic, and each distinct row with a
    labelled id is one example. Other columns are ignored. With no examples, the model scores every text as 1/3.
    """
    examples = materialize(
        _build_training_examples(docs, labels, training.max_rows).distinct()
    )
    n_shards = (
        examples.agg(F.sum(F.size("terms"))).first()[0] or 0
    ) // training.terms_per_shard + 1

    def fit_shard(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by("example")
        terms = pc.list_flatten(rows["terms"]).to_numpy()
        lengths = pc.list_value_length(rows["terms"]).to_numpy()
        model = fit(terms, lengths, rows["label"].to_numpy(), training)
        release_memory()
        params = {**vars(model), "vectors": model.vectors.ravel()}
        return pa.table(
            {
                "shard": rows["shard"][:1],
                **{name: [value] for name, value in params.items()},
            }
        )

    sharded = examples.withColumn(
        "shard", pmod("example", lit(n_shards))
    ).repartitionByRange(n_shards, "shard")
    shard_models = []
    for _, bias, terms, weights, vectors in sorted(
        sharded.groupBy("shard").applyInArrow(fit_shard, _MODEL_SCHEMA).collect()
    ):
        factor_matrix = np.reshape(vectors, (len(terms), training.factors))
        shard_models.append(
            FactorizationMachine(
                bias, np.array(terms, np.int64), np.array(weights), factor_matrix
            )
        )
    return FactorizationMachine.average(shard_models or [_UNTRAINED_MODEL])


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted``: 1 if ``score >= threshold``, else 0.

    The score depends only on the full text, so null ids and duplicate rows need no special handling. Null and empty
    texts are scored like texts with no known terms. Existing ``score`` and ``predicted`` columns are overwritten, other
    columns pass through, and empty input produces empty output.
    """

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                np.concatenate(
                    [
                        model.logits(*hashed_terms(text_slice))
                        for text_slice in iter_text_slices(texts)
                    ]
                )
            )
        )

    scored = docs.withColumn("score", predict_proba("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
