import random
from fractions import Fraction

import pytest

from meterproof.llm import jobs, line_dedup
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_words,
    collect_sorted,
    read_stored_rows,
)


def brute_force_dedup(texts: list[tuple[int, str]], threshold: Fraction) -> list[tuple]:
    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap * threshold.denominator >= threshold.numerator * (
            len(a) + len(b) - overlap
        )

    seen_word_sets, rows = [], []
    for doc_id, text in sorted(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = set(line.encode().split())
            if not words or not any(
                is_similar(words, other) for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


def make_near_duplicate_lines(seed: int) -> list[tuple[int, str]]:
    """Generate near-duplicate lines of varied length, with similarities on both sides of the threshold."""
    rng, lines = random.Random(seed), []
    for size in [1, 2, 4, 5, 9, 10, 20, 40, 70, 80, 170, 200, 400, 450, 900, 1000]:
        words = list(dict.fromkeys(generate_words(size, 20 * size, 20_000)))[:size]
        for _ in range(150 if size == 20 else 25):
            sampled_words = rng.sample(
                words, max(size - rng.randint(0, size // 5 + 1), 1)
            )
            lines.append(
                " ".join(
                    sampled_words
                    + generate_words(rng.random(), rng.randint(0, size // 8 + 1), 50)
                )
            )
    rng.shuffle(lines)
    return [(n, "\n".join(lines[n::60])) for n in range(60)]


def test_job_matches_brute_force(spark, tiny_dir):
    expected = brute_force_dedup(
        read_stored_rows(tiny_dir, "documents", "doc_id", "text"), Fraction(4, 5)
    )
    assert (
        collect_sorted(jobs.texts_without_repeated_lines(spark, tiny_dir)) == expected
    )


@pytest.mark.parametrize(
    "threshold, per_task", [("0.8", 10**6), ("0.8", 200), ("0.65", 10**6)]
)
def test_near_duplicates_match_brute_force_for_any_posting_list_split(
    spark, threshold, per_task
):
    texts = make_near_duplicate_lines(1)
    result_df = line_dedup.remove_similar_lines(
        documents(spark, texts), float(threshold), per_task
    )
    assert collect_sorted(result_df) == brute_force_dedup(texts, Fraction(threshold))


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(
    spark, no_broadcasts
):
    texts = [(1, "a b c d\n\nd c b a e"), (2, "b c d e\n\na b c x\nA B C D")]
    assert collect_sorted(line_dedup.remove_similar_lines(documents(spark, texts))) == [
        (1, "a b c d\n", 3, 1),
        (2, "\na b c x\nA B C D", 4, 1),
    ]


def test_edge_case_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} and more\nlast")])
    unchanged_rows = [
        (n, text or "") for n, text in EDGE_CASE_ROWS if (n, text) != (None, "one")
    ]
    actual = collect_sorted(line_dedup.remove_similar_lines(docs_df), "doc_id", "text")
    assert actual == sort_rows([*unchanged_rows, (9, "last"), (None, "")])


def test_empty_input(no_docs):
    assert line_dedup.remove_similar_lines(no_docs).isEmpty()
