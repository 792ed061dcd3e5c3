"""Corpus pipeline tests on synthetic data, with an invented word as the only toxic term."""

import corpus_pipeline
from meterproof.sources.stored import StoredTable
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words, table


def run(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(folder), f"{folder}/out")


def test_each_stage_drops_expected_documents_and_remainder_is_packed(spark, tmp_path):
    clean = [(n, " ".join(generate_words(n, 60))) for n in range(100, 300)]
    toxic = [
        (n, " ".join([*generate_words(n, 60), "zork zork"])) for n in range(300, 340)
    ]
    words = generate_words(1, 4000)
    duplicates = [
        (400, " ".join(words)),
        (401, "  ".join(words)),
        (402, " ".join([*words, "more"])),
    ]
    labels = [(n, int(n >= 300)) for n in range(100, 330)]
    packed_df = run(
        spark, tmp_path, [*EDGE_CASE_ROWS, *clean, *toxic, *duplicates], labels
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    remaining_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
    dropped_by_stage = {}
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        paths = StoredTable(
            spark, f"{tmp_path}/out/{stage_name}", "doc_id bigint"
        ).live_paths()
        stage_df = spark.read.parquet(*paths)
        assert stage_df.dtypes == docs_df.dtypes
        dropped_by_stage[stage_name] = remaining_ids - {
            row.doc_id for row in stage_df.select("doc_id").collect()
        }
        remaining_ids -= dropped_by_stage[stage_name]
    assert dropped_by_stage == {
        "toxicity": set(range(300, 340)),
        "exact_dedup": {1, 2, 400},
        "simhash_near_dedup": {402},
    }
    assert {row.doc_id for row in packed_df.select("doc_id").collect()} == remaining_ids


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], []).isEmpty()
