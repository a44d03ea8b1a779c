"""Tests for token files: lossless round trips and ORC layout guarantees."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from botsieve.llm.jobs import WORD_TOKENIZER_FILE, read_corpus_table, token_export
from botsieve.llm.token_files import (
    OrcLayout,
    WordEncoder,
    create_encoder,
    read_token_files,
    read_token_index,
    write_token_files,
)
from botsieve.session import session_options
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    collect_columns,
    random_text,
)
from tests.support import assert_same_rows, get_dataset_dir, collect_rows


@pytest.fixture(scope="module")
def word_tokenizer(tokenizer_file) -> str:
    return os.path.join(os.path.dirname(tokenizer_file), WORD_TOKENIZER_FILE)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_cached_word_encoder_matches_tokenizer_ids(word_tokenizer, monkeypatch):
    monkeypatch.setattr("botsieve.llm.token_files._MAX_CACHED_WORDS", 2_000)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    rng = random.Random(1)
    encoder = create_encoder(Path(word_tokenizer).read_text(encoding="utf-8"))
    assert isinstance(encoder, WordEncoder)
    fragments = [
        *"    \n\t\v\f\r\x00\x1c\x85\xa0 ̣́̈́가aeΣİẞé😀1.<'",
        "'s",
        "<|endoftext|>",
    ]
    for _ in range(30):
        lengths = rng.choices(range(25), k=rng.randrange(1, 200))
        texts = ["".join(rng.choices(fragments, k=length)) for length in lengths]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [[*ids[start:end], 2] for start, end in zip(offsets, offsets[1:])] == [
            encode_text(tokenizer, t) for t in texts
        ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_in_order(spark, tmp_path, tokenizer_file, name):
    tokenizer_path = os.path.join(os.path.dirname(tokenizer_file), name)
    rows = [
        *((i, random_text(i, i)) for i in range(200)),
        *[(7, random_text(7, 400))] * 120,
        *edge_case_documents(),
    ]
    docs_df = make_documents_df(
        spark, random.Random(0).sample(rows, len(rows))
    ).repartition(4)
    write_token_files(
        docs_df,
        str(tmp_path),
        tokenizer_path,
        layout=OrcLayout(text_bytes_per_file=120_000),
    )

    parts = [
        orc.read_table(part) for part in sorted((tmp_path / "tokens").glob("*.orc"))
    ]
    stored_rows = collect_rows(pa.concat_tables(parts).select(["doc_id", "ids"]))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert_same_rows(
        [(doc_id, *ids) for doc_id, ids in stored_rows],
        [(doc_id, *encode_text(tokenizer, text)) for doc_id, text in rows],
    )
    doc_ids = [doc_id for doc_id, _ in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert sum(7 in part["doc_id"].to_pylist() for part in parts) > 1

    start_offsets = np.cumsum([0, *(len(ids) for _, ids in stored_rows)]).tolist()
    actual = sorted(
        collect_columns(
            read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
        )
    )
    assert actual == [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, ids) in zip(start_offsets, stored_rows)
    ]
    assert sum(
        count
        for count, in collect_columns(
            read_token_index(spark, str(tmp_path)), "n_documents"
        )
    ) == len(rows)


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory, word_tokenizer) -> Path:
    """Write a single multi-stripe ORC file with the even doc IDs below 40,000 and return the output directory."""
    output_dir = tmp_path_factory.mktemp("striped")
    docs_df = spark.range(20_000).selectExpr(
        "2 * id AS doc_id", "repeat(concat(id % 977, ' '), 12) AS text"
    )
    write_token_files(
        docs_df, str(output_dir), word_tokenizer, layout=OrcLayout(stripe_bytes=1 << 16)
    )
    return output_dir


def test_integers_are_run_length_encoded_and_stripes_are_read_in_parallel(
    spark, striped
):
    [orc_path] = (striped / "tokens").glob("*.orc")
    assert (
        orc.ORCFile(orc_path).nstripes > 1
        and orc.ORCFile(orc_path).row_index_stride == 1000
    )
    orc_file_class = spark._jvm.org.apache.orc.OrcFile
    options = orc_file_class.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file_class.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(orc_path)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    assert {
        column.getKind().toString() for column in list(footer.getColumnsList())[1:]
    } == {"DIRECT_V2"}
    bloom_filter_columns = [
        stream.getColumn()
        for stream in footer.getStreamsList()
        if "BLOOM" in stream.getKind().toString()
    ]
    assert bloom_filter_columns == [1]

    with session_options(
        spark, {"spark.sql.files.maxPartitionBytes": str(orc_path.stat().st_size // 4)}
    ):
        partition_counts = collect_rows(
            read_token_files(spark, str(striped)).groupBy(spark_partition_id()).count()
        )
    assert (
        len(partition_counts) > 1
        and sum(count for _, count in partition_counts) == 20_000
    )


def get_ids_and_scan_count(lookup_df: DataFrame) -> tuple[list[int], int]:
    """Return the lookup's sorted doc IDs and the number of rows output by its ORC scan."""
    doc_ids = sorted(row.doc_id for row in lookup_df.collect())
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "orc" in scan.nodeName()
    return doc_ids, scan.metrics().apply("numOutputRows").value()


def test_lookups_skip_row_groups_using_min_max_stats_and_bloom_filters(spark, striped):
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        doc_ids, scan_count = get_ids_and_scan_count(
            read_token_files(spark, str(striped), [10, 30_000])
        )
        assert doc_ids == [10, 30_000] and scan_count <= 2_000
        assert get_ids_and_scan_count(
            read_token_files(spark, str(striped), [11, 30_001])
        ) == ([], 0)


def test_empty_input_returns_no_rows(spark, tmp_path, word_tokenizer):
    write_token_files(make_documents_df(spark, []), str(tmp_path), word_tokenizer)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_export_reports_offset_length_and_checksum_per_document(
    spark, word_tokenizer
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    start = 0
    expected = []
    for doc_id, text in sorted(
        collect_columns(
            read_corpus_table(spark, get_dataset_dir("sf0.01"), "documents"),
            "doc_id",
            "text",
        )
    ):
        ids = np.array(encode_text(tokenizer, text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(
        collect_rows(token_export(spark, get_dataset_dir("sf0.01"))), expected
    )
