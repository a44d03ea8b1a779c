"""Click logs: folders of text files with one JSON click per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, struct, to_json

from botsieve.operators.decoding import WIRE_FIELDS
from botsieve.stores.files import Folder


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_name").alias("log_file"),
        col("_metadata.file_modification_time").alias("appended_at"),
        col("value").alias("line"),
    )


def read_click_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a log folder as ``log_file, appended_at, line``. ``appended_at`` is the file's modification time."""
    return _with_file_metadata(spark.read.text(path))


def stream_click_lines(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``read_click_lines``. New files must be fully written, then moved into the folder."""
    Folder(spark, path).make()
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _with_file_metadata(reader.text(path))


def as_click_lines(clicks: DataFrame) -> DataFrame:
    """Serialize each click as a JSON line in the wire format, omitting null fields."""
    return clicks.select(to_json(struct(*WIRE_FIELDS)).alias("line"))


def write_click_lines(clicks: DataFrame, path: str) -> int:
    """Append clicks to a log folder, preserving existing files. Returns the number of lines written."""
    observation = Observation()
    as_click_lines(clicks).observe(observation, count("*").alias("lines")).write.mode(
        "append"
    ).text(path)
    return observation.get["lines"]
