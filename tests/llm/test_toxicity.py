"""Toxicity scoring tests. The toxic terms and obfuscated spellings are synthetic test data."""

import math
import zlib
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterproof.llm import jobs, toxicity
from meterproof.llm.corpus import bounded_sample, read_corpus
from meterproof.llm.lexicon_fit import fit_lexicon
from meterproof.llm.toxicity import Lexicon, LexiconMatcher
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    collect_sorted,
    read_stored_rows,
    table,
)

LEXICON = Lexicon(
    {"idiot": 4.0, "slob": 4.0, "rubbish": 3.0, "get lost": 2.0, "numbskull*": 5.0},
    exceptions=["rubbish bin", "The Idiot by"],
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def find_terms(text: str) -> list[str]:
    matcher = LexiconMatcher(LEXICON)
    return [hit.term for hit in matcher.hits(matcher.fold(text))]


@pytest.mark.parametrize(
    "text",
    ["IDIOT!", "1d10t", "іdіоt", "ｉｄｉｏｔ", "ídi​ót", "id!o7", "@idiot", "𝐢𝐝𝐢𝐨𝐭"],
)
def test_matches_obfuscated_spellings(text):
    assert find_terms(f"what an {text} he is") == ["idiot"]


def test_matches_whole_words_phrases_and_wildcard_prefixes():
    assert find_terms("idiotic slobber 5108 forget lost") == []
    assert find_terms("$1ob,slob. Get\n lost") == ["slob", "slob", "get lost"]
    assert find_terms("numbskulls") == ["numbskull*"]


def test_exception_suppresses_only_matches_within_its_span():
    assert find_terms("read the idiot by the rubbish bin") == []
    assert find_terms("rubbish bin rubbish, the idiot") == ["rubbish", "idiot"]


def test_score_is_normalized_by_text_length():
    scores = [
        LexiconMatcher(LEXICON).score("idiot" + " word" * (n - 1)) for n in (80, 380)
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(3 - 4)), 1 / (1 + math.exp(3 - 2))]
    )


def test_learns_terms_and_exceptions_but_ignores_words_from_duplicates(spark):
    def make_text(seed: int, *extra_words: str) -> str:
        return " ".join(
            [*generate_words(seed, 30), *extra_words, *generate_words(-seed, 30)]
        )

    clean = [make_text(n, "zork wrench" * (n < 12)) for n in range(400)]
    toxic = [make_text(n, ["zork", "blat"][n % 2]) for n in range(400, 480)]
    duplicates = [make_text(500, "blat zork blat bystander")] * 20
    docs_df = documents(spark, enumerate(clean + toxic + duplicates))
    labels_df = table(spark, [(n, int(n >= 400)) for n in range(500)], LABELS_SCHEMA)
    lexicon = fit_lexicon(docs_df, labels_df)
    assert "zork wrench" in lexicon.exceptions
    phrases = ["z0rk", "BLAT", "zork wrench", "bystander", ""]
    predictions = [
        LexiconMatcher(lexicon).score(make_text(900, phrase)) >= 0.5
        for phrase in phrases
    ]
    assert predictions == [True, True, False, False, False]


@pytest.mark.parametrize("ending", ["", " {}"], ids=["copies", "near copies"])
def test_duplicated_long_text_does_not_displace_toxic_terms(spark, ending):
    # 4,096 synthetic words with six variants each, all in more toxic documents than the toxic term.
    long_text = " ".join(
        "".join(letters) * 2 for letters in product("acehjnow", repeat=4)
    )
    clean = [" ".join(generate_words(n, 60)) for n in range(200)]
    toxic = [" ".join([*generate_words(n, 60), "zork"]) for n in range(200, 215)]
    duplicates = [long_text + ending.format(n) for n in range(20)]
    docs_df = documents(spark, enumerate(clean + toxic + duplicates))
    lexicon = fit_lexicon(
        docs_df, table(spark, [(n, int(n >= 200)) for n in range(235)], LABELS_SCHEMA)
    )
    scores = [
        LexiconMatcher(lexicon).score(" ".join([*generate_words(900, 60), suffix]))
        for suffix in ("zork", "")
    ]
    assert scores[0] >= 0.5 > scores[1]


def test_duplicates_of_one_text_add_no_lexicon_terms(spark):
    texts = [" ".join(generate_words(n, 60)) for n in range(100)] + ["bystander"] * 20
    labels_df = table(spark, [(n, int(n >= 100)) for n in range(120)], LABELS_SCHEMA)
    assert not fit_lexicon(documents(spark, enumerate(texts)), labels_df).weights


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 5000, 1, n), 5000, 30, "id") for n in (1, 9)
    )
    assert (
        single_partition_df.count() == 30
        and single_partition_df.collect() == multi_partition_df.collect()
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, large_dir):
    scores_df = jobs.toxicity_scores(spark, large_dir).filter("held_out")
    labels_df = read_corpus(spark, large_dir, "labels")
    outcomes = collect_sorted(scores_df.join(labels_df, "doc_id"), "toxic", "predicted")
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.8 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = [
        {"doc_id": n, "toxic": toxic if zlib.crc32(str(n).encode()) % 5 else 1 - toxic}
        for n, toxic in read_stored_rows(sample_dir, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs_df = read_corpus(spark, sample_dir, "documents")
    assert jobs.train_lexicon(docs_df, str(tmp_path)) == jobs.train_lexicon(
        docs_df, sample_dir
    )


def test_handles_edge_case_rows(spark, odd_docs):
    labels_df = table(
        spark,
        [(1, 1), (2, None), (None, 1), (6, 0), (7, 0), (7, 1), (-8, 0)],
        LABELS_SCHEMA,
    )
    scores = toxicity.score_toxicity(
        odd_docs, fit_lexicon(odd_docs, labels_df)
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in scores)

    filtered_df = toxicity.drop_toxic(odd_docs, Lexicon({"row": 9.0}))
    assert (
        filtered_df.columns == odd_docs.columns
        and filtered_df.count() == len(EDGE_CASE_ROWS) - 3
    )


def test_handles_empty_input(spark, no_docs):
    lexicon = fit_lexicon(no_docs, table(spark, [(1, 1), (2, 0)], LABELS_SCHEMA))
    assert not lexicon.weights and toxicity.score_toxicity(no_docs, lexicon).isEmpty()
