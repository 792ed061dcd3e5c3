import random
import re
from itertools import combinations

import pytest
import xxhash

from meterproof.llm import jobs, simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_words,
    collect_sorted,
    reference_connected_components,
    read_stored_rows,
    table,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def test_job_matches_brute_force(spark, sample_dir):
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    assert collect_sorted(jobs.simhash_duplicates(spark, sample_dir)) == sort_rows(
        (n, f"{fingerprints[n]:016x}", component_ids[n], component_ids[n] == n)
        for n in fingerprints
    )


@pytest.mark.parametrize(
    "max_distance, segment_bits, per_task",
    [(3, 2, 10_000), (3, 8, 150), (1, 4, 100), (5, 2, 2000)],
)
def test_hamming_links_match_brute_force_components(
    spark, max_distance, segment_bits, per_task
):
    rng, fingerprints = random.Random(1), set()
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        for _ in range(40):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {(1 << a) ^ (1 << b) for a, b in combinations(range(20), 2)}
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints_df = table(
        spark, [(bits - (bits >> 63 << 64),) for bits in fingerprints], "bits bigint"
    )
    edges = simhash.hamming_links(
        fingerprints_df, max_distance, segment_bits, per_task
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in edges]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_grid_count_grows_with_fingerprint_count():
    assert len(simhash.Grids.fitted(10**6, 3, 2)) < len(
        simhash.Grids.fitted(10**10, 3, 2)
    )


def test_handles_edge_case_rows(odd_docs):
    result_df = simhash.near_duplicates(odd_docs)
    component_ids = [1, 1, 1, 4, 5, 6, 6, 7, 7, None, 4, -8]
    assert collect_sorted(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(
        (doc_id, f"{reference_simhash(text):016x}", component_id)
        for (doc_id, text), component_id in zip(EDGE_CASE_ROWS, component_ids)
    )


def test_keeps_one_document_per_component(spark, no_broadcasts):
    words = generate_words(1, 3000)
    near_duplicates = [(n, " ".join([*words, f"Ending{n % 7}"])) for n in range(10, 60)]
    other_rows = [
        (1, "something else"),
        (1, "something else"),
        (None, "a text without an id"),
    ]
    docs_df = documents(spark, near_duplicates + other_rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [(1,), (10,), (None,)]


def test_handles_empty_input(no_docs):
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
