"""Task retry tests: every task that reads the input fails once after emitting some of its rows."""

import pytest

from meterproof.llm import exact_dedup, jobs, line_dedup, simhash
from tests.llm.corpora import documents, generate_words, collect_sorted
from tests.stops import fail_first_task_attempt


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.exact_duplicates,
        simhash.near_duplicates,
        line_dedup.remove_similar_lines,
        jobs.training_pieces,
    ],
)
def test_task_retries_do_not_change_results(spark, operator):
    texts = [
        (n, " ".join(generate_words(n % 40, 200)) + f"\npage {n % 60}")
        for n in range(120)
    ]
    docs_df = documents(spark, texts).repartition(3)
    assert collect_sorted(operator(fail_first_task_attempt(docs_df))) == collect_sorted(
        operator(docs_df)
    )
