"""A Bloom filter of addresses, built and queried as a table so that it scales beyond a single machine.

The filter is an array of ``word_count`` 64-bit words with 16 bits per member, which gives a false positive rate of
about 0.4%. Each address maps to a single word. An edge server can test membership using only SHA-256:

1. Take the SHA-256 digest of the address in UTF-8.
2. Its first 7 bytes, as a big-endian integer modulo ``word_count``, select the word.
3. Each of its next 6 bytes, modulo 64, selects a bit. The address may be a member if all six are set.

The table has one row per ``shard`` of 4,096 consecutive ``words``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
)

from botsieve.functions.epoch import floor_div

BITS_PER_MEMBER = 16
NUM_HASHES = 6
WORDS_PER_SHARD = 4_096

# Parquet dictionary encoding and statistics do not help with random bits, and would be larger than a small filter.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_WORD_BYTES = 7
_PADDING_WORDS = 1


def _with_word_and_mask(addresses: DataFrame, word_count: int) -> DataFrame:
    def digest_int_sql(first_byte: int, length: int) -> str:
        return (
            f"bigint(conv(substr(_digest, {2 * first_byte + 1}, {2 * length}), 16, 10))"
        )

    mask = " | ".join(
        f"shiftleft(1L, int({digest_int_sql(_WORD_BYTES + i, 1)} % 64))"
        for i in range(NUM_HASHES)
    )
    return addresses.withColumn("_digest", sha2("ip", 256)).selectExpr(
        *addresses.columns,
        f"{digest_int_sql(0, _WORD_BYTES)} % {word_count} AS word",
        f"{mask} AS mask",
    )


def build_bloom_filter(members: DataFrame) -> DataFrame:
    """Build a Bloom filter from distinct ``ip`` values, as rows of ``word_count, shard, words``."""
    word_count = members.count() * BITS_PER_MEMBER // 64 + _PADDING_WORDS
    sorted_words = sort_array(
        collect_list(struct((col("word") % WORDS_PER_SHARD).alias("place"), "bits"))
    )
    zero_words = members.sparkSession.range(word_count).select(
        col("id").alias("word"), lit(0).alias("mask")
    )
    return (
        _with_word_and_mask(members.select("ip"), word_count)
        .drop("ip")
        .unionByName(zero_words)
        .groupBy("word")
        .agg(bit_or("mask").alias("bits"))
        .groupBy(floor_div("word", WORDS_PER_SHARD).alias("shard"))
        .agg(sorted_words["bits"].alias("words"))
        .select(lit(word_count).cast("long").alias("word_count"), "shard", "words")
    )


def probe_bloom_filter(addresses: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_member`` to rows with distinct ``ip`` values, using only a filter from ``build_bloom_filter``."""
    word_count = bloom_filter.select("word_count").first()[0]
    words = bloom_filter.select(
        "shard", posexplode("words").alias("place", "bits")
    ).select((col("shard") * WORDS_PER_SHARD + col("place")).alias("word"), "bits")
    joined = _with_word_and_mask(addresses, word_count).join(words, "word")
    return joined.selectExpr(*addresses.columns, "(bits & mask) = mask AS maybe_member")
