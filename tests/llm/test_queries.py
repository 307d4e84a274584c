"""Tests for the predefined corpus queries and the pipeline, using sample tables and synthetic cases."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.steps import materialize_result
from tests.llm import test_personal_data, test_secret_scan
from tests.llm.corpus import (
    make_document_table,
    documents,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.llm.test_kneser_ney import build_reference_model
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.support import assert_results_equal, data_dir, values


def read_input_rows(table_name, scale="sf0.01"):
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def assign_fold(row, n_folds):
    return crc32(str(row["doc_id"]).encode()) % n_folds


@pytest.mark.parametrize(
    "query, plain_spans",
    [
        (queries.secret_report, test_secret_scan.plain_spans),
        (queries.personal_data_report, test_personal_data.plain_spans),
    ],
)
def test_span_reports_match_reference_regexes(spark, query, plain_spans):
    reports = collect_by_doc_id(query(spark, data_dir("sf0.01")))
    assert any(row.spans for row in reports.values())
    for document in read_input_rows("documents"):
        row, expected_spans = reports[document["doc_id"]], plain_spans(document["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected_spans)
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == n
            for kind, n in Counter(span[0] for span in expected_spans).items()
        )

        # The sample has no obfuscated values, so any extra spans must be valid numbers adjacent to other numbers.
        reported_spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        ]
        assert [
            span for span in reported_spans if span in expected_spans
        ] == expected_spans
        for kind, start, end in set(reported_spans) - set(expected_spans):
            number = document["text"][start:end]
            assert re.fullmatch(
                test_personal_data.PATTERNS[kind], number
            ) and test_personal_data.is_valid_match(kind, number)


def test_quality_classifier_recall_on_held_out_fold(spark):
    predictions = collect_by_doc_id(queries.quality_scores(spark, data_dir("sf0.01")))
    assert all(
        row.held_out == (assign_fold(row, 5) == 0) for row in predictions.values()
    )
    for quality in (0, 1):
        held_out = [
            label
            for label in read_input_rows("labels")
            if assign_fold(label, 5) == 0 and label["quality"] == quality
        ]
        assert (
            np.mean(
                [
                    predictions[label["doc_id"]].predicted == quality
                    for label in held_out
                ]
            )
            >= 0.9
        )


def test_language_classifier_accuracy_on_held_out_fold(spark):
    predictions = collect_by_doc_id(
        queries.language_predictions(spark, data_dir("sf0.01"))
    )
    assert all(
        row.held_out == (assign_fold(row, 4) == 2) for row in predictions.values()
    )
    held_out = [
        document
        for document in read_input_rows("documents")
        if assign_fold(document, 4) == 2
    ]
    assert (
        np.mean(
            [
                predictions[document["doc_id"]].lang_pred == document["lang"]
                for document in held_out
            ]
        )
        >= 0.98
    )


def test_perplexities_match_reference_model(spark):
    rows = read_input_rows("documents", "sf0.001")
    actual = collect_by_doc_id(queries.perplexities(spark, data_dir("sf0.001")))
    reference_model = build_reference_model(
        [row["text"] for row in rows if assign_fold(row, 7) != 2]
    )
    assert [actual[row["doc_id"]].score for row in rows] == pytest.approx(
        [reference_model(row["text"]) for row in rows]
    )


def test_duplicate_components_match_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows("documents", "sf0.001")
    ]
    assert values(
        queries.duplicate_components(spark, data_dir("sf0.001"))
    ) == brute_force_near_duplicates(rows)


def test_duplicate_components_match_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
        )
        expected = connection.sql(queries.DUPLICATE_COMPONENTS_SQL).to_arrow_table()
    assert any(expected["n_links"].to_pylist())
    assert_results_equal(
        queries.duplicate_components(spark, data_dir("sf0.01")), expected
    )


def test_detects_all_verbatim_benchmark_leaks(spark):
    detected = set(
        values(queries.benchmark_leaks(spark, data_dir("sf0.01")), "doc_id", "item_id")
    )
    items = read_input_rows("benchmark")
    verbatim = {
        (d["doc_id"], i["item_id"])
        for d in read_input_rows("documents")
        for i in items
        if i["text"] in d["text"]
    }
    assert verbatim and verbatim <= detected and len(detected) <= len(verbatim) + 2


def write_inputs(input_dir, rows, labels, benchmark_items):
    pq.write_table(make_document_table(rows), input_dir / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), input_dir / "labels.parquet")
    pq.write_table(
        make_document_table(enumerate(benchmark_items)).rename_columns(
            {"doc_id": "item_id"}
        ),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_each_pipeline_stage_affects_only_its_target_documents(spark, tmp_path):
    # The benchmark item and email address are synthetic.
    rng = random.Random(0)
    benchmark_item = generate_text(rng, 20)
    texts = [generate_text(rng, rng.randint(80, 400)) for _ in range(60)] + [
        f"{generate_text(rng, 1)}!! " * 70 for _ in range(20)
    ]
    texts += [
        texts[0],
        replace_random_words(rng, texts[1], 1),
        f"{generate_text(rng, 90)} {benchmark_item}",
        f"{generate_text(rng, 90)} jo[at]example.org",
    ]
    rows = [
        (i, text, None, ["a", "b", None][i % 3])
        for i, text in enumerate([*texts, None, ""])
    ]
    labels = {i: int(not 60 <= i < 80) for i in [*range(0, 80, 2), 84]}
    input_dir = write_inputs(tmp_path, rows, labels, [benchmark_item])

    docs_df = documents(spark, [*rows, rows[5]])
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize_result(
                stage(spark, outputs[-1] if outputs else docs_df, input_dir)
            )
        )
    assert all(output.columns == docs_df.columns for output in outputs[:-1])
    clean_ids = list(range(60))
    assert values(outputs[0], "doc_id") == sorted(
        [*clean_ids, 5, 80, 81, 82, 83, 84, 85]
    )
    assert values(outputs[1], "doc_id") == [*clean_ids, 82, 83, 84, 85]
    assert (
        values(outputs[2], "doc_id")
        == values(outputs[3], "doc_id")
        == [*clean_ids, 83, 84, 85]
    )
    redacted = texts[83].replace("jo[at]example.org", "<EMAIL>")
    assert values(outputs[3].exceptAll(outputs[2]), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    word_counts = [
        sum(len(split_words(text)) for text in values(output, "text"))
        for output in outputs[3:]
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=2)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [], {}, [])).isEmpty()
