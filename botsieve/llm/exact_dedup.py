"""Exact deduplication using composable polynomial fingerprints, verified by chunk-wise comparison.

The fingerprint of bytes ``b`` is ``sum(b[i] * HASH_BASE ** i)`` modulo two primes. A chunk at byte offset ``n``
therefore contributes its own fingerprint times ``HASH_BASE ** n``, so the chunks of a large text can be hashed in
separate tasks and summed in any order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    length,
    octet_length,
    posexplode,
    regexp_replace,
    spark_partition_id,
    struct,
)

from botsieve.llm.frames import (
    estimate_num_files,
    mark_kept_documents,
    row_key,
    materialize,
    text_of,
)
from botsieve.operators.joins import split_by_bitmap_filter, skew_join

CHUNK_BYTES = 1 << 16
HASH_BASE = 1_000_000_007
HASH_PRIMES = (2_147_483_647, 2_147_483_629)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips single spaces, which is much faster."""
    return regexp_replace(text, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Normalise ``text`` and explode its bytes into ``number, chunk`` rows, with at least one row per text."""
    chunk_indices = f"sequence(0, int(greatest(length(text) - 1, 0) div {chunk_bytes}))"
    chunks = expr(
        f"transform({chunk_indices}, n -> substring(text, n * {chunk_bytes} + 1, {chunk_bytes}))"
    )
    normalised = texts.withColumn(
        "text", collapse_whitespace(col("text")).cast("binary")
    )
    return normalised.select("*", posexplode(chunks).alias("number", "chunk")).drop(
        "text"
    )


def _modular_powers(prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(HASH_BASE, len(powers), prime) % prime]
        )
    return powers[:count]


def _hash_chunks(
    chunks: DataFrame, chunk_bytes: int, primes: Sequence[int]
) -> DataFrame:
    """Return ``key, number, n_bytes, terms``, where ``terms`` is the chunk's fingerprint contribution per prime."""

    @arrow_udf("array<bigint>")
    def compute_hash_terms(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        power_tables = [_modular_powers(prime, chunk_bytes) for prime in primes]
        for chunk_indices, contents in batches:
            terms = []
            for chunk_index, chunk in zip(
                chunk_indices.to_pylist(), contents.to_pylist()
            ):
                byte_values = np.frombuffer(chunk, np.uint8).astype(np.int64)
                sums = [
                    int(byte_values @ powers[: len(byte_values)])
                    for powers in power_tables
                ]
                terms.append(
                    [
                        total * pow(HASH_BASE, chunk_index * chunk_bytes, p) % p
                        for total, p in zip(sums, primes)
                    ]
                )
            yield pa.array(terms, pa.list_(pa.int64()))

    terms = compute_hash_terms("number", "chunk").alias("terms")
    return chunks.select(
        "key", "number", length("chunk").cast("long").alias("n_bytes"), terms
    )


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = HASH_PRIMES
) -> DataFrame:
    """Return ``key, n_rows, fingerprint`` for each distinct row. The fingerprint is independent of ``chunk_bytes``."""
    if not 0 < chunk_bytes <= 1 << 23:
        raise ValueError("A chunk must hold between one byte and 8 MiB")
    texts = docs.select(row_key().alias("key"), text_of().alias("text"))
    is_large = octet_length("text") > chunk_bytes
    large_text_chunks = _split_into_chunks(
        texts.filter(is_large), chunk_bytes
    ).repartition("key", "number", spark_partition_id())
    hashed = _hash_chunks(
        _split_into_chunks(texts.filter(~is_large), chunk_bytes).unionByName(
            large_text_chunks
        ),
        chunk_bytes,
        primes,
    )
    distinct_chunks = hashed.groupBy(*hashed.columns).agg(F.count("*").alias("n_rows"))
    residues = [
        (F.sum(col("terms")[i]) % prime).alias(f"half_{i}")
        for i, prime in enumerate(primes)
    ]
    fingerprint = struct(F.sum("n_bytes").alias("n_bytes"), *residues)
    return distinct_chunks.groupBy("key").agg(
        F.max("n_rows").alias("n_rows"), fingerprint.alias("fingerprint")
    )


def _assign_group_leaders(fingerprints: DataFrame) -> DataFrame:
    """Return the rows whose fingerprint occurs more than once, each with its group's minimum key as ``leader``."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("leader"), F.sum("n_rows").alias("n_alike")
    )
    return skew_join(
        fingerprints, groups.filter("n_alike > 1").drop("n_alike"), ["fingerprint"]
    )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of candidates whose text differs from their leader's. Tasks compare only individual chunks."""
    texts, _ = split_by_bitmap_filter(
        docs.select(row_key().alias("key"), text_of().alias("text")),
        candidates,
        ["key"],
    )
    chunks = materialize(
        _split_into_chunks(
            texts.join(candidates.select("key", "leader"), "key"), chunk_bytes
        )
    )
    leader_chunks = (
        chunks.filter("key = leader")
        .select("leader", "number", col("chunk").alias("original"))
        .distinct()
    )
    chunk_pairs = skew_join(
        chunks.filter("key != leader"), leader_chunks, ["leader", "number"]
    )
    return chunk_pairs.filter("chunk != original").select("key").distinct()


def mark_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = HASH_PRIMES
) -> DataFrame:
    """Add ``keep_id, group_size, kept``, keeping the first of the texts that are equal after collapsing whitespace.

    Texts whose fingerprints collide are regrouped and compared again, so the result is exact.

    A null text equals an empty one, and texts are compared in full regardless of length. The smallest ``doc_id`` is
    kept, with nulls last and ties broken by a hash of the text. Identical rows all count towards ``group_size``, but
    only one is kept. Existing columns with the output names are replaced; all others pass through. Empty input gives
    empty output.
    """
    n_files = estimate_num_files(docs)
    candidates = materialize(
        _assign_group_leaders(compute_fingerprints(docs, chunk_bytes, primes)), n_files
    )
    confirmed = candidates.limit(0)
    while not candidates.isEmpty():
        collisions = materialize(
            _find_hash_collisions(docs, candidates, chunk_bytes), n_files
        )
        confirmed = confirmed.unionByName(
            candidates.join(collisions, "key", "left_anti")
        )
        if collisions.isEmpty():
            break
        candidates = materialize(
            _assign_group_leaders(
                candidates.join(collisions, "key", "left_semi").drop("leader")
            ),
            n_files,
        )
    group_sizes = confirmed.groupBy("leader").agg(F.sum("n_rows").alias("group_size"))
    return mark_kept_documents(
        docs, skew_join(confirmed, group_sizes, ["leader"]), n_files
    )
