"""Jobs that run each corpus operator on a full table in a data directory, reporting long outputs as digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from botsieve.llm.decontamination import mark_contamination
from botsieve.llm.exact_dedup import mark_exact_duplicates, collapse_whitespace
from botsieve.llm.factorization import FactorizationMachine
from botsieve.llm.frames import text_of
from botsieve.llm.html_extraction import extract_main_text
from botsieve.llm.license_scan import find_licenses
from botsieve.llm.near_dedup import mark_near_duplicates
from botsieve.llm.packing import pack_pieces
from botsieve.llm.secret_scan import BASE_PATTERNS, SECRET_PATTERNS, find_secrets
from botsieve.llm.sharding import assign_shards
from botsieve.llm.substring_dedup import remove_repeated_spans
from botsieve.llm.token_files import ids_crc32, read_token_files, write_token_files
from botsieve.llm.tokens import tokenize_into_pieces
from botsieve.llm.toxicity import score_toxicity, train_toxicity_model
from botsieve.session import resolve_work_folder
from botsieve.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``pages``, ``labels``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training to evaluate accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> FactorizationMachine:
    """Train a toxicity model on the ``docs`` that have labels in ``data_dir``, excluding the holdout set."""
    return train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into pieces of up to 1,024 byte-level BPE tokens. The directory defaults to ``$TOKENIZER_DIR``."""
    return tokenize_into_pieces(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page, excluding site boilerplate, ads and comments."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words that already occur in an earlier document."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2(trim(collapse_whitespace(col("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and a slot within it. Shard row counts differ by at most one."""
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_of()).cast("long") + 8).alias("size"),
        crc32(text_of()).alias("text_crc32"),
    )
    return assign_shards(
        doc_metadata, n_shards, tie_break=["size", "text_crc32"]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack the tokenized documents into 1,024-token sequences and return the placement of each piece."""
    pieces = tokenize(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to ORC files and return a per-document summary of the written data."""
    output_dir = resolve_work_folder(spark, output, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE
    )
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer_file
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ten consecutive words of a benchmark item, or the whole item if it is shorter."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences whose text or notice appears in each document, with the matched spans and coverage."""
    scanned = find_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_matches",
        "concat_ws(',', sort_array(array_distinct(licenses.license))) AS licenses",
        "array_max(licenses.coverage) AS best_coverage",
        "concat_ws(',', transform(licenses, one -> concat_ws(':', one.license, one.start, one.end))) AS spans",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text after whitespace normalisation, and mark the one to keep."""
    marked = mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2(collapse_whitespace(text_of()), 256)
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the id of the document that is kept."""
    marked = mark_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return marked.select(
        "doc_id", col("keep_id").alias("class_id"), "group_size", "kept"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, treating the document as a repository and its source as the owner.

    Spans from ``BASE_PATTERNS`` cover the full match, so the span of an assignment starts at the variable name.
    """
    scanned = find_secrets(
        read_corpus_table(spark, data_dir, "documents"),
        repository="doc_id",
        owner="source",
    )
    base_kinds = [pattern.kind for pattern in BASE_PATTERNS]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda span: span[field].isin(*values))

    def to_sortable_span(span: Column) -> Column:
        start = when(span.kind.isin(base_kinds), span.match_start).otherwise(span.start)
        rank = array_position(
            lit([pattern.kind for pattern in SECRET_PATTERNS]), span.kind
        )
        label = concat_ws(":", span.kind, start, span.end)
        return struct(start.alias("start"), rank.alias("rank"), label.alias("label"))

    def format_spans(spans: Column) -> Column:
        return concat_ws(",", sort_array(transform(spans, to_sortable_span))["label"])

    return scanned.select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            size(filter_secrets("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )
