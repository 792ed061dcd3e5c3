import math

import numpy as np
import pytest

from meterproof.llm import jobs
from meterproof.llm.embedding_dedup import (
    SearchConfig,
    embedding_duplicates,
    fit_index,
    measure_recall,
)
from meterproof.llm.multi_index import MultiIndex
from tests.llm.corpora import (
    sort_rows,
    collect_sorted,
    reference_connected_components,
    read_stored_rows,
    table,
    with_conflicting_columns,
)


def embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id bigint, embedding array<double>")
    )


def make_clustered_vectors(
    n_clusters: int, cluster_size: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(n_clusters)
    centroids = np.repeat(rng.standard_normal((n_clusters, 32)), cluster_size, axis=0)
    vectors = rng.permutation(centroids + noise * rng.standard_normal(centroids.shape))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def verdicts(result_df) -> list[tuple]:
    return collect_sorted(result_df, "vec_id", "n_links", "component_id", "kept")


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), component_id, component_id == n)
        for n, component_id in components.items()
    ]


def test_cells_are_probed_in_distance_order():
    vectors = make_clustered_vectors(50, 4, 1.0)
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for n_probes in (1, 4, 36):
        assert (
            index.nearest_cells(vectors, n_probes) == cells_by_distance[:, :n_probes]
        ).all()


def test_job_matches_brute_force(spark, sample_dir):
    rows = sorted(read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    assert verdicts(jobs.embedding_duplicates(spark, sample_dir)) == brute_force_dedup(
        vectors
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    vectors = make_clustered_vectors(1500, 4, 0.22)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = embedding_duplicates(embeddings_df)
    actual = np.array(verdicts(result_df))
    expected = np.array(brute_force_dedup(vectors))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        expected[actual[:, 2], 2] == expected[:, 2]
    ).all()
    assert actual[:, 1].sum() >= 0.97 * expected[:, 1].sum()
    assert result_df.first().recall == pytest.approx(
        actual[:, 1].sum() / expected[:, 1].sum(), abs=0.015
    )

    index, n_probes, _ = fit_index(embeddings_df, len(vectors), SearchConfig())
    assert n_probes < index.n_cells / 5
    assert measure_recall(embeddings_df, index, n_probes, vectors[::50], 0.95) >= 0.9
    assert measure_recall(embeddings_df, index, 1, vectors[::50], 0.95) < 0.9


def test_recall_holds_outside_codebook_training_sample(spark):
    planes = np.linalg.qr(np.random.default_rng(0).standard_normal((3000, 64, 2))).Q
    vectors = np.concatenate(
        [planes @ [1, 0], planes @ [0.951, math.sqrt(1 - 0.951**2)]]
    )
    # 55 centroids per subspace, which gives ten training rows per centroid.
    config = SearchConfig(sample_size=550, points_per_cell=2)
    result_df = embedding_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), config
    )
    actual = np.array(verdicts(result_df))
    expected = np.array(brute_force_dedup(vectors))
    recall = actual[:, 1].sum() / expected[:, 1].sum()
    reported_recall = result_df.first().recall
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert reported_recall == pytest.approx(recall, abs=0.015)
    assert recall >= 0.97


def test_reported_recall_is_below_one_without_similar_pairs(spark):
    vectors = np.random.default_rng(0).standard_normal((3000, 64))
    result_df = embedding_duplicates(embeddings(spark, enumerate(vectors.tolist())))
    assert 0.98 <= result_df.first().recall < 1


@pytest.mark.parametrize("values_per_task", [1 << 21, 4000])
def test_large_duplicate_cluster_is_counted_exactly_for_any_tile_size(
    spark, values_per_task
):
    cluster = make_clustered_vectors(1, 300, 0.03)
    vectors = np.concatenate(
        [make_clustered_vectors(150, 3, 0.03), cluster, cluster[:40], 2 * cluster[:5]]
    )
    config = SearchConfig(target_recall=1.0, values_per_task=values_per_task)
    result_df = embedding_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), config
    )
    assert verdicts(result_df) == brute_force_dedup(vectors)


def test_edge_case_rows(spark, no_broadcasts):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    duplicate_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (None, [1e-300, -0.0]),
    ]
    unique_rows = [(30, [1.0, 0.0, 0.0]), (31, [-1.0, 0.0]), (None, [5.0])]
    result_df = embedding_duplicates(
        embeddings(spark, [*enumerate(invalid_vectors), *duplicate_rows, *unique_rows])
    )
    singletons = [(n, 0, n, True) for n in [*range(12), 30, 31, None]]
    assert verdicts(result_df) == sort_rows(
        singletons + [(n, 3, 20, n == 20) for n, _ in duplicate_rows]
    )
    assert result_df.filter("recall IS NULL").count() == len(invalid_vectors)


def test_empty_input(spark):
    assert embedding_duplicates(embeddings(spark, [])).isEmpty()
