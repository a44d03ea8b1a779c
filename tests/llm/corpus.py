"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Output and intermediate column names used by the operators.
COLLIDING_COLUMN_NAMES = (
    "key row_key leader kept keep_id group_size score predicted block chunk number item shard slot ring arc rank"
    " sequence_id offset n_words n_hit contaminated licenses secrets figures others found size col1 place part"
).split()


def random_text(seed: int, n_words: int, vocabulary: int = 50_000) -> str:
    """Generate a text of random words. Deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, very long and non-ASCII texts, null and duplicate ids, and duplicate rows."""
    duplicate_text = random_text(901, 70)
    long_text = random_text(902, 40_000)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n "),
        (903, duplicate_text),
        (903, duplicate_text),
        (904, random_text(903, 60)),
        (904, random_text(904, 60)),
        (None, duplicate_text),
        (None, random_text(905, 60)),
        (None, None),
        (905, long_text),
        (906, long_text.replace(" ", "\n")),
        (-(2**63), "Ünï çödé 😀 \x00 <|endoftext|> x"),
        (2**63 - 1, "x" * 70_000),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from ``rows``, adding each colliding column not in the schema and one with a dotted name."""
    df = make_df(spark, rows, schema)
    extra_columns = [
        name for name in [*COLLIDING_COLUMN_NAMES, "odd.name"] if name not in df.columns
    ]
    return df.withColumns({name: lit("extra") for name in extra_columns})


def collect_columns(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a list of tuples."""
    return collect_rows(df.select(*columns))
