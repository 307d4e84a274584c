"""The command line of the corpus operators: each job reads a table of documents and writes a new folder.

The jobs that clean a corpus keep its columns, so one's output is the next one's input. Models are
fitted once and stored, and then score any number of corpora. No job overwrites anything.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import LeakSearch
from tallyhouse.llm.kneser_ney import MAX_MAPPED_BYTES, SHARD_BYTES, KneserNeyModel
from tallyhouse.llm.language import LanguageModel, fit_language_model
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import NearDuplicateDetector
from tallyhouse.llm.order_minhash import OrderMinHash
from tallyhouse.llm.personal_data import redact_documents
from tallyhouse.llm.quality import QualityModel, fit_quality_model, length_bucket
from tallyhouse.llm.secret_scan import scan_secrets
from tallyhouse.llm.token_lengths import length_histogram
from tallyhouse.session import build_session

# A job returns the rows to write, or nothing if it has stored a model.
Job = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def deduplicate(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return NearDuplicateDetector().keep_one_of_each(documents)


def decontaminate(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop the documents that hold an item of a benchmark."""
    return LeakSearch().clean(
        documents, documents.sparkSession.read.parquet(args.benchmark)
    )


def redact(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace personal data by markers."""
    return redact_documents(documents)


def mix(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Mix the sources into shards of blocks. A source without a given weight has weight 1."""
    given = [
        F.when(F.col("source") == source, float(weight))
        for source, weight in args.weight
    ]
    return mix_sources(
        documents, F.coalesce(*given, F.lit(1.0)), args.budget, seed=args.seed
    ).render(documents)


def find_secrets(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List the credentials, each an example, a placeholder or live."""
    return scan_secrets(documents, args.repository, args.owner).select(
        "doc_id", F.inline("findings")
    )


def fingerprint(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Give each document a fingerprint that notices reordering."""
    return documents.select(
        "doc_id", OrderMinHash().fingerprint("text").alias("fingerprint")
    )


def count_tokens(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Count the documents of each encoded length, and what each context limit keeps."""
    return length_histogram(documents, args.vocabulary)


def fit_quality(documents: DataFrame, args: argparse.Namespace) -> None:
    """Fit and store a quality classifier."""
    spark = documents.sparkSession
    fit_quality_model(
        documents, spark.read.parquet(args.labels), [length_bucket()]
    ).save(spark, args.output)


def fit_language(documents: DataFrame, args: argparse.Namespace) -> None:
    """Fit and store a language classifier, from the column lang."""
    fit_language_model(documents).save(documents.sparkSession, args.output)


def fit_ngrams(documents: DataFrame, args: argparse.Namespace) -> None:
    """Count and store a trigram model."""
    KneserNeyModel.train(
        documents, args.output, args.shard_bytes, args.most_mapped_bytes
    )


def score(documents: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Score each document with whichever stored models are named."""
    spark, scores = documents.sparkSession, []
    if args.quality:
        scores.append(
            QualityModel.load(spark, args.quality)
            .score("text", [length_bucket()])
            .alias("quality")
        )
    if args.language:
        scores.append(
            LanguageModel.load(spark, args.language).predict("text").alias("language")
        )
    if args.ngrams:
        model = KneserNeyModel.load(
            spark, args.ngrams, most_mapped_bytes=args.most_mapped_bytes
        )
        documents = model.with_scores(documents.select("doc_id", "text"))
        scores.append(F.col("scores.perplexity"))
    return documents.select("doc_id", *scores)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--input", required=True, help="a Parquet table with doc_id and text"
        )
        command.add_argument(
            "--output", required=True, help="a folder that doesn't exist yet"
        )
        command.set_defaults(job=job)
        return command

    for job in (deduplicate, redact, fingerprint, fit_language):
        add(job)
    add(decontaminate).add_argument(
        "--benchmark", required=True, help="a Parquet table with item_id and text"
    )
    add(count_tokens).add_argument(
        "--vocabulary", help="a .tiktoken, .json or .model file"
    )
    add(fit_quality).add_argument(
        "--labels",
        required=True,
        help="a Parquet table with doc_id and quality (0 or 1)",
    )

    mixing = add(mix)
    mixing.add_argument(
        "--weight", nargs=2, metavar=("SOURCE", "WEIGHT"), action="append", default=[]
    )
    mixing.add_argument(
        "--budget",
        type=float,
        default=1.0,
        help="the size of the mix over that of the corpus",
    )
    mixing.add_argument("--seed", type=int, default=0)

    secrets = add(find_secrets)
    secrets.add_argument(
        "--repository",
        default="doc_id",
        help="the column that names a document's repository",
    )
    secrets.add_argument(
        "--owner", default="source", help="the column that names its owner"
    )

    counting, scoring = add(fit_ngrams), add(score)
    counting.add_argument(
        "--shard-bytes", type=int, default=SHARD_BYTES, help="text to count in one task"
    )
    for command in (counting, scoring):
        command.add_argument(
            "--most-mapped-bytes",
            type=int,
            default=MAX_MAPPED_BYTES,
            help="the n-grams that an executor may hold",
        )
    for model in ("quality", "language", "ngrams"):
        scoring.add_argument(f"--{model}", help=f"the output of fit-{model}")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = build_parser().parse_args(argv)
    rows = args.job(build_session().read.parquet(args.input), args)
    if rows is not None:
        rows.write.parquet(args.output)
