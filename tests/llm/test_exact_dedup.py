import hashlib

import duckdb
import pyarrow as pa

from meterproof.llm import exact_dedup, jobs
from meterproof.plans.definitions import build_definition_sql
from tests.compare import assert_same_table
from tests.llm.corpora import documents, collect_sorted


def test_job_matches_sql_definition(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = pa.table(conn.sql(build_definition_sql("exact_duplicates")))
    assert_same_table(jobs.exact_duplicates(spark, sample_dir), expected)


def test_hash_collisions_are_not_treated_as_duplicates():
    contents = [b"a", b"b", b"a", b"", b"c", b"b", b""]
    assert exact_dedup.find_first_occurrences(contents, [15] * 7).tolist() == [
        0,
        1,
        0,
        3,
        4,
        1,
        3,
    ]


def test_keeps_longest_raw_text_and_breaks_ties_by_smallest_id(spark):
    texts = [(1, "ab"), (2, "a\vb "), (3, " a\fb"), (4, "a b"), (5, "Ab")]
    result_df = exact_dedup.exact_duplicates(documents(spark, texts))
    assert collect_sorted(result_df, "doc_id", "keep_id") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 5),
    ]


def test_edge_case_rows(odd_docs):
    result_df = exact_dedup.exact_duplicates(odd_docs)
    assert collect_sorted(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (-8, -8, 1, True),
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (6, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
        (7, 7, 1, True),
        (None, 4, 2, False),
        (None, None, 1, True),
    ]
    assert (
        result_df.filter("doc_id = 1").first().text_sha256
        == hashlib.sha256().hexdigest()
    )


def test_drop_duplicates_keeps_one_full_row_per_group(odd_docs):
    deduped_df = exact_dedup.drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_sorted(deduped_df, "doc_id", "key") == [
        (n, "clash") for n in (-8, 3, 4, 5, 6, 7, 7, None)
    ]


def test_drop_duplicates_shuffles_each_join_side_once(odd_docs, no_broadcasts):
    plan = (
        exact_dedup.drop_exact_duplicates(odd_docs)._jdf.queryExecution().executedPlan()
    )
    assert plan.toString().count("Exchange hashpartitioning") == 2


def test_empty_input(no_docs):
    assert exact_dedup.drop_exact_duplicates(no_docs).isEmpty()


def test_oversized_buckets_are_repartitioned(spark, monkeypatch, no_broadcasts):
    levels, original_settle = [], exact_dedup._settle

    def settle_spy(records, bucket_bytes, level):
        levels.append(level)
        return original_settle(records, bucket_bytes, level)

    monkeypatch.setattr(exact_dedup, "_settle", settle_spy)
    texts = [(n, "hot" if n % 2 else f"text {n % 200}") for n in range(600)]
    result_df = exact_dedup.exact_duplicates(documents(spark, texts), bucket_bytes=2500)
    assert max(levels) >= 1
    assert collect_sorted(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (n, 1, 300, n == 1) if n % 2 else (n, n % 200, 3, n < 200) for n in range(600)
    ]
