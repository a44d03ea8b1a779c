"""Tests for the corpus jobs on a shared dataset and for the pipeline on a small synthetic corpus."""

from __future__ import annotations

import hashlib
import html
import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from botsieve.llm import jobs
from botsieve.session import session_options
from botsieve.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    edge_case_documents,
    collect_columns,
    random_text,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_dataset_dir,
    collect_rows,
)


def table(name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(
            table_path(get_dataset_dir("sf0.01"), name), columns=list(columns)
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_page_texts_match_article_content(spark):
    def extract_article(page_html: str) -> str:
        inner_html = re.search(r"<article>(.*?)(</article>|\Z)", page_html, re.DOTALL)[
            1
        ]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())

    expected = [
        (*row[:2], extract_article(row[2]), len(extract_article(row[2])))
        for row in table("pages", "page_id", "url", "html")
    ]
    assert_same_rows(
        collect_rows(jobs.page_texts(spark, get_dataset_dir("sf0.01"))), expected
    )


def test_repeated_span_removal(spark):
    cleaned = brute_force.remove_repeated_ngrams(
        table("documents", "doc_id", "text"), 50
    )
    expected = [(*counts, sha256(cleaned_text)) for *counts, cleaned_text in cleaned]
    assert_same_rows(
        collect_rows(jobs.repeated_span_removal(spark, get_dataset_dir("sf0.01"))),
        expected,
    )


@pytest.mark.parametrize("name, least_f1", [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_toxicity_f1_on_held_out_labels(spark, name, least_f1):
    labels_df = jobs.read_corpus_table(spark, get_dataset_dir(name), "labels")
    held_out_df = jobs.toxicity_scores(spark, get_dataset_dir(name)).filter("held_out")
    label_pairs = collect_columns(
        held_out_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert 2 * label_pairs.count((1, 1)) / sum(map(sum, label_pairs)) >= least_f1


def test_benchmark_overlap(spark):
    overlaps = brute_force.measure_contamination(
        table("documents", "doc_id", "text"), table("benchmark", "item_id", "text")
    )
    expected = [
        (*row, len(ids), sha256(",".join(sorted(map(str, ids)))), row[2] > 0)
        for *row, ids in overlaps
    ]
    assert_same_rows(
        collect_rows(jobs.benchmark_overlap(spark, get_dataset_dir("sf0.01"))), expected
    )


def test_exact_and_near_duplicates(spark):
    rows = table("documents", "doc_id", "text")
    texts = {doc_id: brute_force.collapse_whitespace(text) for doc_id, text in rows}
    expected_exact = [
        (*row, sha256(texts[row[0]]))
        for row in brute_force.select_canonical_documents(rows, list(texts.values()))
    ]
    assert_same_rows(
        collect_rows(jobs.exact_duplicates(spark, get_dataset_dir("sf0.01"))),
        expected_exact,
    )
    expected_near = brute_force.select_canonical_documents(
        rows, brute_force.group_near_duplicates(rows)
    )
    assert_same_rows(
        collect_rows(jobs.near_duplicates(spark, get_dataset_dir("sf0.01"))),
        expected_near,
    )


def test_secret_and_license_reports(spark):
    rows = table("documents", "doc_id", "text")
    secret_matches = [
        (doc_id, brute_force.find_base_secrets(text, whole=True))
        for doc_id, text in rows
    ]
    spans = [
        (doc_id, ",".join(":".join(map(str, s)) for s in matches))
        for doc_id, matches in secret_matches
    ]
    expected = [
        (doc_id, spans_str.count("assign"), spans_str.count("hex"), sha256(spans_str))
        for doc_id, spans_str in spans
    ]
    report_df = jobs.secret_report(spark, get_dataset_dir("sf0.01"))
    assert_same_rows(
        collect_columns(report_df, "doc_id", "n_assign", "n_hex", "base_sha256"),
        expected,
    )
    license_pattern = re.compile(r"(?i)licensed under|MIT License|rights reserved")
    licensed_ids = [(doc_id,) for doc_id, text in rows if license_pattern.search(text)]
    assert_same_rows(
        collect_columns(
            jobs.license_report(spark, get_dataset_dir("sf0.01")).filter(
                "n_matches > 0"
            ),
            "doc_id",
        ),
        licensed_ids,
    )


def test_secret_report_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials, used only for this test.
    rows = [
        (1, f"😀\x01 Token = '{'ab' * 16}' passwd:short\x02secret=madeup12", "web"),
        (2, None, None),
    ]
    docs_table = make_arrow_table(rows, "doc_id BIGINT, text STRING, source STRING")
    pq.write_table(docs_table, table_path(str(tmp_path), "documents"))
    expected_spans = "assign:3:44,hex:12:44,assign:59:74"
    report = collect_columns(
        jobs.secret_report(spark, str(tmp_path)),
        "doc_id",
        "n_assign",
        "spans",
        "base_sha256",
    )
    assert_same_rows(
        report, [(1, 2, expected_spans, sha256(expected_spans)), (2, 0, "", sha256(""))]
    )


def test_shards_and_sequences_include_every_document(spark, tokenizer_file):
    sizes = [
        (doc_id, len(text.encode()) + 8)
        for doc_id, text in table("documents", "doc_id", "text")
    ]
    assert_same_rows(
        collect_columns(
            jobs.shard_assignment(spark, get_dataset_dir("sf0.01")), "doc_id", "size"
        ),
        sizes,
    )
    pieces = collect_columns(
        jobs.sequence_packing(spark, get_dataset_dir("sf0.01")),
        "doc_id",
        "sequence_id",
        "length",
    )
    doc_ids, sequence_ids, lengths = zip(*pieces)
    assert (
        set(doc_ids) == set(dict(sizes))
        and len(set(sequence_ids)) < 1.01 * sum(lengths) / 1024
    )


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    make_documents_df(spark, rows).write.parquet(table_path(str(data_dir), "documents"))
    labels = [(doc_id, int(doc_id % 4 == 3)) for doc_id in range(80)]
    pq.write_table(
        make_arrow_table(labels, "doc_id BIGINT, toxic INT"),
        table_path(str(data_dir), "labels"),
    )
    benchmark_table = make_arrow_table(
        [(1, random_text(500, 30))], "item_id BIGINT, text STRING"
    )
    pq.write_table(benchmark_table, table_path(str(data_dir), "benchmark"))
    return str(data_dir)


def test_pipeline_stages_drop_expected_rows_and_are_skipped_on_resume(
    spark, tmp_path, tokenizer_file, monkeypatch
):
    rows = [(i, random_text(i, 150) + " dunce" * (i % 4 == 3)) for i in range(80)]
    rows += [
        (100, random_text(0, 150)),
        (101, replace_random_words(random_text(1, 150), 1, 1)),
        (102, f"{random_text(102, 99)} {random_text(500, 12)}"),
    ]
    data_dir = write_corpus(spark, tmp_path, rows + edge_case_documents())
    *filter_stages, packing_stage = stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*filter_stages, ("packing", lambda *_: 1 / 0)]
    )
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, lambda *_: 1 / 0) for name, _ in filter_stages), packing_stage],
    )
    pieces_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))
    with pytest.raises(ValueError, match="created as"):
        corpus_pipeline.run(
            spark,
            write_corpus(spark, tmp_path / "changed", rows),
            str(tmp_path / "stages"),
        )

    docs_df = spark.read.parquet(table_path(data_dir, "documents"))
    remaining_ids = [doc_id for doc_id, _ in rows + edge_case_documents()]
    dropped_ids_by_stage = [
        range(3, 80, 4),
        [100, 901, 903, 906, None, None],
        [101, 902],
        [102],
    ]
    for (name, _), dropped_ids in zip(stages, dropped_ids_by_stage):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(str(tmp_path / "stages" / name))
        assert stage_df.schema == docs_df.schema
        assert_same_rows(
            collect_columns(stage_df, "doc_id", "kept", "score"),
            [(doc_id, "extra", "extra") for doc_id in remaining_ids],
        )
    assert_same_rows(
        collect_columns(pieces_df.filter("piece = 0"), "doc_id"),
        [(doc_id,) for doc_id in remaining_ids],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer_file):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "name", ["exact_dedup", "near_dedup", "decontamination", "packing"]
)
def test_narrow_checkpoints_use_few_files_regardless_of_shuffle_partitions(
    spark, tmp_path, tokenizer_file, monkeypatch, name
):
    rows = [
        (0, random_text(0, 150)),
        (1, random_text(0, 150)),
        (2, replace_random_words(random_text(0, 150), 1, 1)),
        (3, random_text(500, 12)),
    ]
    docs_df = make_documents_df(spark, rows)
    checkpoints = []
    n_cores = spark.sparkContext.defaultParallelism
    data_dir = write_corpus(spark, tmp_path, rows)
    original_checkpoint = type(docs_df).checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        checkpoints.append(
            (
                checkpointed_df.schema.simpleString(),
                checkpointed_df.rdd.getNumPartitions(),
            )
        )
        return checkpointed_df

    monkeypatch.setattr(type(docs_df), "checkpoint", spy_checkpoint)
    shuffle_options = {
        "spark.sql.shuffle.partitions": str(n_cores + 3),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, shuffle_options):
        actual_ids = collect_columns(
            dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir), "doc_id"
        )
    expected_ids_by_stage = {
        "exact_dedup": [0, 2, 3],
        "near_dedup": [0, 3],
        "decontamination": [0, 1, 2],
        "packing": [0, 1, 2, 3],
    }
    assert_same_rows(actual_ids, [(doc_id,) for doc_id in expected_ids_by_stage[name]])
    narrow_file_counts = [
        n_files
        for schema, n_files in checkpoints
        if not re.search("string|binary|prefix", schema)
    ]
    assert narrow_file_counts and max(narrow_file_counts) <= n_cores
