"""Secret scanning that classifies each candidate by how many owners and repositories contain it across the corpus.

A value published by many owners is treated as a documentation example. A random-looking value found under a single
owner is probably a live credential. Only hashes of the values are shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from botsieve.llm.frames import join_results, row_key, materialize, text_of
from botsieve.operators.joins import skew_join


@dataclass(frozen=True)
class SecretPattern:
    """Regexes for one kind of secret: a ``value`` of at least ``min_length`` characters after a ``lead`` prefix.

    The regexes must not contain capturing groups. A pattern that starts with an alternation is slow, so it can define
    a ``hint``: a cheaper prefilter regex that matches within every such candidate.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 0
    hint: str = ""


# Always reported, along with the corpus-level verdict.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_length=8,
        hint=r"""[:=] *+["']?[A-Za-z0-9+/_.=-]{8}""",
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
# Reported only when the verdict is "live".
EXTRA_PATTERNS = (
    SecretPattern(
        "vendor",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
        hint=r"[A_-][\w-]{16}",
    ),
    SecretPattern(
        "pem", r"[A-Za-z0-9+/=\r\n]{32,}", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*"
    ),
    SecretPattern(
        "opaque",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*[A-Z])(?=[\w+/-]*[a-z])(?=[\w+/-]*\d)[\w+/-]++",
    ),
)
SECRET_PATTERNS = BASE_PATTERNS + EXTRA_PATTERNS

_PLACEHOLDER_REGEX = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 7
# Delimiters: control characters that no pattern matches.
_OPEN, _CLOSE = "\x01", "\x02"


def _matches(text: Column, rank: int, pattern: SecretPattern) -> Column:
    """Return all matches of a pattern regardless of ``min_length``, each with its end offset relative to the previous one.

    A single regex pass delimits the prefixes and values, and the text is split after each match. Closing delimiters
    already in the text are first replaced with opening ones. This preserves the length and is safe because only the
    last two opening delimiters in a segment are used.
    """
    sanitized = replace(text, lit(_CLOSE), lit(_OPEN))
    delimited = regexp_replace(
        sanitized, f"({pattern.lead})({pattern.value})", f"{_OPEN}$1{_OPEN}$2{_CLOSE}"
    )
    segments = F.filter(
        split(concat(delimited, lit(_OPEN)), _CLOSE),
        lambda segment: ~segment.endswith(_OPEN),
    )

    def parse_segment(segment: Column, index: Column) -> Column:
        return struct(
            lit(rank).alias("rank"),
            index.alias("number"),
            (length(segment) - 2).alias("advance"),
            (length(substring_index(segment, _OPEN, -2)) - 1).alias("match_length"),
            substring_index(segment, _OPEN, -1).alias("value"),
        )

    may_match = text.rlike(pattern.hint or pattern.lead + pattern.value)
    return when(may_match, transform(segments, parse_segment)).otherwise(array())


def _extract_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    matches = concat(
        *(
            _matches(text_of(), rank, pattern)
            for rank, pattern in enumerate(SECRET_PATTERNS)
        )
    )
    owner_repo = struct(col(owner).alias("owner"), col(repository).alias("repository"))
    value = col("value")
    return docs.select(
        row_key().alias("key"), owner_repo.alias("holder"), inline(matches)
    ).select(
        "key",
        "holder",
        "rank",
        "number",
        "advance",
        "match_length",
        length(value).alias("length"),
        sha2(value, 256).alias("value_sha256"),
        value.rlike(_PLACEHOLDER_REGEX).alias("is_placeholder"),
        (size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS).alias(
            "looks_random"
        ),
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, aggregating in stages to avoid skew from common values."""
    value_repos = candidates.select("value_sha256", "holder").distinct()
    repo_counts = value_repos.groupBy("value_sha256", "holder.owner").agg(
        count("*").alias("n_repositories")
    )
    totals = count("*").alias("n_owners"), F.sum("n_repositories").alias(
        "n_repositories"
    )
    return repo_counts.groupBy("value_sha256").agg(*totals)


def find_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Add ``secrets``, a sorted array of ``start, kind, end, verdict, n_owners, n_repositories, value_sha256`` spans.

    A span covers only the value; a final field, ``match_start``, gives the start of the match including its prefix.
    Offsets are in code points, and the end is exclusive. The verdict is ``example`` for a placeholder, a value found
    under at least ``min_example_owners`` owners, or one found under multiple owners in at least
    ``min_example_repositories`` repositories in total. Otherwise it is ``live`` if the value looks random, and ``weak``
    if not.

    Null and empty texts have no spans, and texts are never truncated. Null owners count as one owner, and null
    repositories as one repository. Spans with the same start follow the order of ``SECRET_PATTERNS``. Rows with null or
    duplicate ids get the spans of their own text, and duplicate rows do not affect the counts. An existing ``secrets``
    column is overwritten, all others pass through, and empty input produces empty output.
    """
    candidates = materialize(_extract_candidates(docs, repository, owner))
    end = F.sum("advance").over(Window.partitionBy("key", "rank").orderBy("number"))
    min_length = lit([pattern.min_length for pattern in SECRET_PATTERNS])[col("rank")]
    spans = (
        candidates.drop("holder")
        .distinct()
        .withColumn("end", end)
        .filter(col("length") >= min_length)
    )

    is_widespread = (col("n_owners") >= min_example_owners) | (
        (col("n_owners") > 1) & (col("n_repositories") >= min_example_repositories)
    )
    verdict = when(is_widespread | col("is_placeholder"), "example").when(
        col("looks_random"), "live"
    )
    classified = (
        skew_join(spans, _count_owners_and_repositories(candidates), ["value_sha256"])
        .withColumns(
            {"verdict": verdict.otherwise("weak"), "start": col("end") - col("length")}
        )
        .filter((col("rank") < len(BASE_PATTERNS)) | (col("verdict") == "live"))
    )
    kind = lit([pattern.kind for pattern in SECRET_PATTERNS])[col("rank")].alias("kind")
    match_start = (col("end") - col("match_length")).alias("match_start")
    span = struct(
        "start",
        "rank",
        kind,
        "end",
        "verdict",
        "n_owners",
        "n_repositories",
        "value_sha256",
        match_start,
    )
    sorted_spans = transform(
        sort_array(collect_list(span)), lambda x: x.dropFields("rank")
    )
    with_secrets = join_results(
        docs, row_key(), classified.groupBy("key").agg(sorted_spans.alias("secrets"))
    )
    return with_secrets.withColumn("secrets", coalesce("secrets", array()))
