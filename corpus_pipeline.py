"""From raw documents to packed training sequences.

Each stage reads the full output of the previous stage and writes a Parquet table. All stages except
the last preserve the columns of ``documents``, including any extra ones. Null text is treated as
empty, long texts are never truncated, and every stage accepts an empty table.

    spark-submit corpus_pipeline.py --data /tables --out /corpus
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterproof.llm import exact_dedup, jobs, simhash, toxicity
from meterproof.llm.corpus import read_corpus
from meterproof.session import build_session
from meterproof.sources.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on the labels in ``sf_dir``.

    Rows are classified by text only, regardless of id. Empty texts are always kept.
    """
    return toxicity.drop_toxic(docs, jobs.train_lexicon(docs, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace.

    Keeps the longest text, breaking ties by smallest ``doc_id`` (nulls last). Duplicate rows are
    reduced to one, and all blank texts count as duplicates of each other.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints linked by Hamming distance <= 3.

    Keeps a single row with the smallest ``doc_id`` (nulls last). Blank texts form one cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences of up to 2048 tokens.

    Every row is packed, regardless of id. An empty text produces only the end-of-text token.
    """
    return jobs.training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output under its stage name."""
    workspace = Workspace(spark, out_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.publish(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.out)


if __name__ == "__main__":
    main()
