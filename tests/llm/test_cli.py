"""The corpus jobs from the command line. All texts, addresses and credentials are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm.cli import main
from tests.llm.corpus import make_document_table, generate_text
from tests.support import values


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name, table):
        pq.write_table(table, tmp_path / name)
        return tmp_path / name

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, input_path, *options):
        main(
            list(
                map(
                    str,
                    [job, "--input", input_path, "--output", tmp_path / job, *options],
                )
            )
        )
        return str(tmp_path / job)

    return run_job


def test_cleaning_and_mix_jobs_can_be_chained(spark, stored, run):
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 30)
    unique_text = generate_text(rng, 29)
    benchmark_text = generate_text(rng, 20)
    texts = [
        (duplicate_text, "books"),
        (duplicate_text, "web"),
        (f"{unique_text} jo@example.org", "web"),
        (benchmark_text, "web"),
    ]
    corpus_path = stored(
        "corpus",
        make_document_table(
            (n, text, None, source) for n, (text, source) in enumerate(texts)
        ),
    )
    benchmark_path = stored(
        "benchmark", pa.table({"item_id": [1], "text": [benchmark_text]})
    )

    cleaned_path = run(
        "redact",
        run(
            "decontaminate",
            run("deduplicate", corpus_path),
            "--benchmark",
            benchmark_path,
        ),
    )
    assert values(spark.read.parquet(cleaned_path), "doc_id", "text") == [
        (0, duplicate_text),
        (2, f"{unique_text} <EMAIL>"),
    ]
    mixed_docs = spark.read.parquet(run("mix", cleaned_path, "--weight", "books", 3))
    assert values(mixed_docs.groupBy("source").sum("n_words")) == [
        ("books", 45),
        ("web", 15),
    ]


def test_report_jobs_do_not_overwrite_existing_output(spark, stored, run):
    corpus_path = stored(
        "corpus",
        make_document_table([(1, "token=Zk8q2Lm4Xv"), (2, "plain"), (3, "plain")]),
    )
    assert values(
        spark.read.parquet(run("find-secrets", corpus_path)), "doc_id", "verdict"
    ) == [(1, "live")]
    assert values(
        spark.read.parquet(run("count-tokens", corpus_path)), "n_documents"
    ) == [1, 2]
    fingerprints = dict(values(spark.read.parquet(run("fingerprint", corpus_path))))
    assert fingerprints[1] != fingerprints[2] == fingerprints[3]
    with pytest.raises(AnalysisException, match="already exists"):
        run("fingerprint", corpus_path)


def test_saved_models_score_another_corpus(spark, stored, run):
    rng = random.Random(1)
    alphabets = {"aa": "aeinorst", "bb": "uüklmpwz"}
    rows = [
        (n, generate_text(rng, 30, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 30)
    ]
    corpus_path = stored("corpus", make_document_table(rows))
    labels_path = stored(
        "labels", pa.table({"doc_id": range(60), "quality": [1, 0] * 30})
    )
    model_args = ["--quality", run("fit-quality", corpus_path, "--labels", labels_path)]
    model_args += [
        "--language",
        run("fit-language", corpus_path),
        "--ngrams",
        run("fit-ngrams", corpus_path),
    ]

    eval_path = stored(
        "other",
        pa.table(
            {
                "doc_id": [1, 2],
                "text": [rows[0][1], generate_text(rng, 30, alphabets["bb"])],
            }
        ),
    )
    seen, unseen = (
        spark.read.parquet(run("score", eval_path, *model_args))
        .orderBy("doc_id")
        .collect()
    )
    assert (seen.language.language, unseen.language.language) == ("aa", "bb")
    assert unseen.quality < 0.5 < seen.quality and seen.perplexity < unseen.perplexity
