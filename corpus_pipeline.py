"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``labels`` and ``benchmark`` tables. The filtering stages preserve the input columns, whatever their names. Null text
is treated as empty, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, crc32, xxhash64

from botsieve.llm.decontamination import mark_contamination
from botsieve.llm.exact_dedup import mark_exact_duplicates
from botsieve.llm.frames import filter_by_operator
from botsieve.llm.jobs import fit_toxicity_model, read_corpus_table, tokenize
from botsieve.llm.near_dedup import mark_near_duplicates
from botsieve.llm.packing import pack_pieces
from botsieve.llm.toxicity import score_toxicity
from botsieve.session import resolve_work_folder
from botsieve.sources.tables import table_path
from botsieve.stores.files import Folder, make_temp_name

INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher, using a model trained on the labelled documents.

    Scores do not depend on ids, so identical texts and duplicate rows are kept or dropped together.
    """
    model = fit_toxicity_model(spark, docs, sf_dir)
    return filter_by_operator(
        docs, lambda df: score_toxicity(df, model), col("predicted") == 0
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping a single copy of the row with the smallest id (nulls last)."""
    return filter_by_operator(docs, mark_exact_duplicates, col("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, using the same tie-break as ``drop_exact_duplicates``."""
    return filter_by_operator(docs, mark_near_duplicates, col("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage, regardless of id. Duplicate rows are kept or dropped together."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return filter_by_operator(
        docs, lambda df: mark_contamination(df, benchmark), ~col("contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into pieces and assign each a sequence and offset. Other columns are dropped.

    Duplicate rows and rows that share an id are packed separately. Pieces of equal length are packed in input order.
    """
    return pack_pieces(tokenize(docs).withColumn("ids_crc32", crc32("ids")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def _input_digest(spark: SparkSession, sf_dir: str) -> str:
    """Return a digest of the input files' paths, sizes and modification times."""
    paths = [table_path(sf_dir, name) for name in INPUT_TABLES]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output`` (or the shared folder) and reading it back.

    Rerunning with the same ``output`` skips completed stages, and fails if the input has changed.
    """
    folder = Folder(spark, resolve_work_folder(spark, output, "corpus"))
    if output:
        folder.pin("input", f"the result of input {_input_digest(spark, sf_dir)}")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folder.exists(name):
            temp_name = make_temp_name()
            stage(spark, docs, sf_dir).write.parquet(folder / temp_name)
            folder.rename(temp_name, name)
        docs = spark.read.parquet(folder / name)
    return docs
