"""Corpus processing jobs. Each applies one operator to a full table in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterproof.llm import (
    embedding_dedup,
    exact_dedup,
    line_dedup,
    packing,
    sentence_pieces,
    simhash,
    token_counts,
    toxicity,
    url_filters,
)
from meterproof.llm.byte_bpe import load_vocabulary, vocabulary_path
from meterproof.llm.corpus import read_corpus
from meterproof.llm.lexicon_fit import fit_lexicon
from meterproof.operators.skew import skew_aware_join

PACKING_VOCABULARY = "byte_bpe_50k.json"
COUNTED_VOCABULARIES = (PACKING_VOCABULARY, "byte_bpe_multi_50k.tiktoken")
PIECE_MODEL = "piece_bpe_32k.model"
N_FOLDS = 5

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and pick one to keep per group."""
    return exact_dedup.exact_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "text_tag"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by a SimHash Hamming distance of at most three bits."""
    return simhash.near_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "text_tag"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings transitively by a cosine similarity of at least 0.95, ignoring labels."""
    return embedding_dedup.embedding_duplicates(
        read_corpus(spark, data_dir, "embeddings")
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are near-duplicates of an earlier corpus line."""
    return line_dedup.remove_similar_lines(read_corpus(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to the bad-page rate of its path template.

    A page inherits the labels of the document whose ID is the last number in its path. It is bad
    if that document is toxic or low quality.
    """
    last_number = F.regexp_extract(
        url_filters.url_path(F.col("url")), r"(?<!\d)(\d++)\D*+$", 1
    )
    pages = read_corpus(spark, data_dir, "pages")
    pages = pages.select(
        "page_id", "url", last_number.try_cast("bigint").alias("doc_id")
    )
    labels = read_corpus(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(F.expr("bool_or(toxic = 1 OR quality = 0) AS is_bad"))
    pages = skew_aware_join(pages, labels, "doc_id", "left")
    return url_filters.filter_urls(
        pages, url_filters.build_rule_table(spark, URL_RULES), F.col("is_bad")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out of training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def train_lexicon(docs: DataFrame, data_dir: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labelled documents outside the holdout set."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return fit_lexicon(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon trained on the labels."""
    docs = read_corpus(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, train_lexicon(docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and tokenizer version, producing a batch for a token ledger."""
    paths = (vocabulary_path(name, tokenizer_dir) for name in COUNTED_VOCABULARIES)
    docs = read_corpus(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, list(map(load_vocabulary, paths)))


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model, and check that the text round-trips."""
    model_path = vocabulary_path(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode(read_corpus(spark, data_dir, "documents"), model_path)


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of up to 2048 tokens, with token IDs and a checksum per piece."""
    vocabulary = load_vocabulary(vocabulary_path(PACKING_VOCABULARY, tokenizer_dir))
    pieces = packing.pack_documents(docs, vocabulary)
    source_cols = pieces.columns[:3]
    placement_cols = pieces.columns[3:]
    return pieces.select(
        *source_cols, F.crc32("ids").alias("ids_crc32"), *placement_cols
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each document's token ranges to their positions in the training sequences."""
    return training_pieces(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")
