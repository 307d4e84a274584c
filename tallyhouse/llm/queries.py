"""Queries that run the corpus operators with default settings on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import personal_data
from tallyhouse.llm.decontamination import LeakSearch
from tallyhouse.llm.kneser_ney import KneserNeyModel
from tallyhouse.llm.language import fit_language_model
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import NearDuplicateDetector
from tallyhouse.llm.quality import fit_quality_model, length_bucket
from tallyhouse.llm.secret_scan import RULES, scan_secrets
from tallyhouse.llm.tables import WORD_PATTERN, in_fold, read_corpus_table
from tallyhouse.llm.token_lengths import length_histogram

# Dropping a good document costs more than keeping a borderline one, so the threshold is below 0.5.
MIN_QUALITY = 0.3


def rotating_weight() -> Column:
    """Return a weight that cycles through 1, 2, 3 over the sources in name order."""
    return F.col("source_no") % 3 + 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized weighted mix."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), rotating_weight()
    ).words_taken()


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of exact and near duplicates, and its link count."""
    return (
        NearDuplicateDetector()
        .components(read_corpus_table(spark, data_dir, "documents"))
        .drop("n_rows")
    )


DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER onward = least(n_words, 5)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
held AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM held one JOIN held other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, component_id, count(partner) AS n_links
FROM sizes
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN links USING (doc_id)
GROUP BY ALL"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its match distance."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return LeakSearch().find(documents, benchmark)


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out one of seven folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = KneserNeyModel.train(documents.filter(~held_out))
    return model.with_scores(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "scores.n_tokens",
        "scores.n_known",
        "scores.train_tokens",
        F.col("scores.unigram_log10").alias("base_score"),
        F.col("scores.log10").alias("score"),
        "scores.perplexity",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the tokens retained by truncating at each length."""
    return length_histogram(read_corpus_table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, treating sources as owners and documents as repositories."""
    scan_results = scan_secrets(
        read_corpus_table(spark, data_dir, "documents"),
        repository="doc_id",
        owner="source",
    )
    kinds = [rule.kind for rule in RULES if not rule.tentative]
    findings = F.col("findings")
    live_findings = F.filter(findings, lambda finding: finding["verdict"] == "live")
    return scan_results.select(
        "doc_id",
        *_span_summary(
            findings,
            F.filter(findings, lambda finding: finding["kind"].isin(kinds)),
            kinds,
        ),
        _count_spans(findings, "verdict", "example").alias("n_examples"),
        _count_spans(findings, "verdict", "live").alias("n_live"),
        _format_spans(live_findings).alias("live_spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plain and obfuscated PII in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scan_results = documents.select(
        "doc_id", personal_data.personal_data_spans("text").alias("found")
    )
    spans = F.col("found")
    plain_spans = F.filter(spans, lambda span: span["form"] == personal_data.PLAIN)
    return scan_results.select(
        "doc_id",
        *_span_summary(spans, plain_spans, personal_data.PII_KINDS),
        _count_spans(spans, "form", personal_data.GROUPED).alias("n_grouped"),
        _count_spans(spans, "form", personal_data.DISGUISED).alias("n_disguised"),
    )


def quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit the quality model with length bucket as a metadata feature and return its score column."""
    return fit_quality_model(documents, labels, [length_bucket()]).score(
        "text", [length_bucket()]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds of labels from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    score = quality_score(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    return documents.withColumn("predicted", model.predict("text")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("predicted.language").alias("lang_pred"),
        F.col("predicted.probability").alias("score"),
    )


def _span_summary(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of the basic pattern matches, then a list of all spans."""
    counts = [
        _count_spans(base_spans, "kind", kind).alias(f"n_{kind}") for kind in kinds
    ]
    return [
        *counts,
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def _count_spans(spans: Column, field: str, value: object) -> Column:
    return F.size(F.filter(spans, lambda span: span[field] == value)).cast("long")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
