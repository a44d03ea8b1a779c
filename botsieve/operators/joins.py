"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, explode, expr, lit, pmod
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from botsieve.session import materialize

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 100_000
DEFAULT_SALTS = 8
SCREEN_BITS = 1 << 26

_ROW_OVERHEAD_BYTES = 24


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes when broadcast."""
    variable_length_types = (StringType, BinaryType, ArrayType, StructType)
    variable_length_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    length_exprs = [
        f"coalesce(octet_length(string({name})), 0)" for name in variable_length_cols
    ]
    return expr(
        " + ".join([str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)), *length_exprs])
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits in ``MAX_BROADCAST_BYTES``. This scans ``df``, so materialize it first."""
    return (
        df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def _with_join_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _route")


def skew_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys in ``many`` across tasks.

    Spark skips skew handling if an aggregate before or after the join shares its shuffle. Adding a hash of the keys to
    the join key gives the join its own shuffle, and a numeric sort key that is compared before any strings.
    """
    return (
        _with_join_hash(many, keys)
        .join(_with_join_hash(few, keys), ["_route", *keys], how)
        .drop("_route")
    )


def split_by_bitmap_filter(
    many: DataFrame, few: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``many``, without shuffling it, into rows whose ``keys`` may match ``few`` and rows that cannot match.

    The broadcast bitmap has ``SCREEN_BITS`` bits regardless of the size of ``few``. False positives rise as it fills.
    """
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {SCREEN_BITS})"
    # Pad the temporary column names to be longer than any in ``many``, to avoid collisions.
    slot_col, bits_col = (
        name.ljust(1 + max(map(len, many.columns)), "_") for name in ("_slot", "_bits")
    )
    slot_index = expr(f"{bit_index} div 64 AS {slot_col}")
    mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = few.groupBy(slot_index).agg(expr(f"bit_or({mask}) AS {bits_col}"))
    joined = many.select("*", slot_index).join(broadcast(bitmap), slot_col, "left")
    might_match = expr(f"coalesce({bits_col} & {mask}, 0) != 0")
    return joined.filter(might_match).drop(slot_col, bits_col), joined.filter(
        ~might_match
    ).drop(slot_col, bits_col)


def lookup_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    screen_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``many`` to the lookup table ``few``, which has one row per key and its match count in ``weight``.

    ``few`` is materialized and measured. If it is small enough it is broadcast, and ``many`` is not shuffled.
    Otherwise each hot key gets one salt per ``ROWS_PER_SALT`` rows, and all other keys get a single salt. Only the top
    ``MAX_SALTED_KEYS`` keys are salted, which bounds the hot-key table; the rest are too small to cause skew.
    The salt is derived from a row's input partition, so it spreads identical rows and is stable across task retries.

    ``screen_by`` is a subset of the keys to prefilter on. Rows that the bitmap filter rules out skip the shuffle, at
    the cost of a second scan of ``many`` for a left join.
    """
    few = materialize(few)
    if fits_broadcast(few):
        return many.join(broadcast(few.drop("weight")), list(keys), how)
    if not screen_by:
        return _join_salted_by_weight(many, few, keys, how)
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be screened, not {how}")
    candidates, unmatched = split_by_bitmap_filter(many, few, screen_by)
    joined = _join_salted_by_weight(candidates, few, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def _join_salted_by_weight(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    few = _with_join_hash(few, keys)
    hot_keys = broadcast(
        few.filter(col("weight") > ROWS_PER_SALT)
        .groupBy("_route")
        .agg(ceil(F.sum("weight") / ROWS_PER_SALT).alias("_salts"))
        .orderBy(desc("_salts"), "_route")
        .limit(MAX_SALTED_KEYS)
    )
    # Rows with a null join key never match, so they can be sent to any partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt = expr(
        f"if({has_null_key}, spark_partition_id(), spark_partition_id() % coalesce(_salts, 1))"
    )
    salted = (
        _with_join_hash(many, keys)
        .join(hot_keys, "_route", "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    exploded_salts = expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    replicated = few.join(hot_keys, "_route", "left").withColumn(
        "_salt", exploded_salts
    )
    return salted.join(
        replicated.drop("_salts", "weight"), ["_route", *keys, "_salt"], how
    ).drop("_route", "_salt")


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    num_salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Inner join with every key spread over ``num_salts`` tasks by replicating ``few``. AQE can split these further.

    The salt is a hash of the ``spread_by`` column of ``many``, so a retried task gets the same rows.
    """
    salted = many.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    replicated = few.withColumn("_salt", explode(lit(list(range(num_salts)))))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")
