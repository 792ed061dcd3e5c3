"""Command-line interface for the corpus operators. Each command writes to the output directory."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from meterproof.llm import fixity, jobs, warc
from meterproof.llm.corpus import read_corpus
from meterproof.llm.token_counts import TokenLedger
from meterproof.session import build_session
from meterproof.sources.workspace import Workspace

JOBS = {
    job.__name__: job
    for job in (
        jobs.exact_duplicates,
        jobs.simhash_duplicates,
        jobs.embedding_duplicates,
        jobs.texts_without_repeated_lines,
        jobs.url_verdicts,
        jobs.toxicity_scores,
        jobs.document_token_counts,
        jobs.piece_ids,
        jobs.packing_plan,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.action(build_session(args.master), args).show(args.show)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Workspace(spark, args.out).publish(
        args.job, JOBS[args.job](spark, args.data)
    )


def _count(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    counts = jobs.document_token_counts(spark, args.data) if args.data else None
    deleted = spark.read.parquet(args.deleted) if args.deleted else None
    ledger = TokenLedger(spark, args.out)
    ledger.commit(args.batch, counts, deleted)
    return ledger.totals()


def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warc.write_warc(read_corpus(spark, args.data, "pages"), args.out, args.captured)
    return (
        warc.read_warc(spark, args.out, blocks=False)
        .groupBy("file", "readable")
        .count()
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    forest = fixity.hash_replicas(spark, {folder: folder for folder in args.replicas})
    workspace = Workspace(spark, args.out)
    workspace.publish("roots", forest.roots())
    return (
        workspace.publish("findings", fixity.audit(forest))
        .groupBy("replica", "status")
        .count()
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--out", required=True, help="folder for all that is written")
    common.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    common.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )

    parser = argparse.ArgumentParser(
        "meterproof.llm", description="Prepare a training corpus."
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", parents=[common], help="apply one operator to a whole table"
    )
    run.add_argument("job", choices=JOBS)
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.set_defaults(action=_run)

    count = commands.add_parser(
        "count", parents=[common], help="commit a batch to a token ledger"
    )
    count.add_argument("batch", type=int, help="its number, counted from 0")
    count.add_argument("--data", help="folder whose documents are new or revised")
    count.add_argument(
        "--deleted", help="Parquet table with the doc_id of each deleted document"
    )
    count.set_defaults(action=_count)

    archive = commands.add_parser(
        "archive", parents=[common], help="write pages as WARC files"
    )
    archive.add_argument("--data", required=True, help="folder of the input tables")
    archive.add_argument(
        "--captured", type=datetime.fromisoformat, default=datetime.now(UTC)
    )
    archive.set_defaults(action=_archive)

    audit = commands.add_parser(
        "audit", parents=[common], help="compare replicas of an archive"
    )
    audit.add_argument(
        "replicas", nargs="+", metavar="FOLDER", help="the most trusted one first"
    )
    audit.set_defaults(action=_audit)
    return parser
