"""Tests for the matching searches against brute force, using small tiles to split every county."""

import random
from itertools import combinations

import numpy as np
import pytest

from meterproof.matching import (
    clusters,
    neighbours,
    one_to_one,
    repair,
    similar,
    tiles,
    vectors,
    weights,
)
from meterproof.matching.tiles import TileSearch, TileSize, materialize_inputs
from meterproof.plans.data import AuditData
from meterproof.plans.remapping import jobs
from meterproof.settings import STANDARD
from tests import brute_force
from tests.builders import make_dataframe, collect_sorted

SMALL_TILES = TileSize(seekers=4, targets=12)
parametrize_layouts = pytest.mark.parametrize(
    ("folder", "size"), [("sample_dir", TileSize()), ("awkward_dir", SMALL_TILES)]
)


@pytest.fixture
def data(spark, request, folder):
    return AuditData(spark, request.getfixturevalue(folder))


def test_correlation_matrix_is_exact_for_partially_constant_series():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 20)) * rng.choice([1e-3, 1, 1e6], (30, 1)) + 1e7
    matrix[:10, 3:] = 0.1
    matrix[10:12] = 7
    matrix[12] = np.nan
    matrix[rng.random(matrix.shape) < 0.3] = np.nan
    matrix[20:, :3] = np.nan
    sparse_series = [
        {n: v for n, v in enumerate(row) if not np.isnan(v)} for row in matrix
    ]
    expected = np.array(
        [[brute_force.correlation(a, b) for b in sparse_series] for a in sparse_series]
    )
    n, r = vectors.correlate_all(matrix, matrix)
    assert np.array_equal(n, expected[..., 0])
    assert r == pytest.approx(expected[..., 1], abs=1e-9)
    assert np.all(r[expected[..., 1] == 0] == 0)


def test_tiles_cover_each_pair_in_area_once_with_bounded_size(spark):
    def emit_pairs(tile):
        a, b = np.meshgrid(tile.seekers["id"], tile.targets["id"])
        return {"a": a.ravel(), "b": b.ravel(), "n_pairs": [a.size] * a.size}

    queries = [("hot" if n < 40 else "cold", n) for n in range(42)] + [("lonely", 0)]
    targets = [("hot" if n < 90 else "cold", n) for n in range(93)]
    input_dfs = (
        make_dataframe(spark, rows, "area string, id bigint")
        for rows in (queries, targets)
    )
    search = TileSearch(
        emit_pairs, "a bigint, b bigint, n_pairs int", 0, TileSize(10, 10)
    )
    actual = collect_sorted(search.run(*input_dfs))
    assert [row[:2] for row in actual] == [
        (a, b) for x, a in queries for y, b in targets if x == y
    ]
    assert max(row[2] for row in actual) < 400


def test_hot_query_links_are_routed_only_to_tiles_containing_their_targets(spark):
    def emit_links(tile):
        linked_target_ids = tile.ties["target_id"].astype(int)
        assert np.isin(linked_target_ids, tile.targets["id"]).all()
        assert np.isin(tile.ties["id"], tile.seekers["id"]).all()
        return {"id": tile.ties["id"], "target_id": linked_target_ids}

    queries_df, targets_df = (
        spark.range(n).selectExpr("'hot' AS area", "id") for n in (30, 200)
    )
    links_df = targets_df.selectExpr(
        "area", "if(id < 30, id, 0) AS id", "id AS target_id"
    )
    search = TileSearch(emit_links, "id bigint, target_id bigint", 0, TileSize(10, 20))
    result_df = search.run_stored(materialize_inputs(queries_df, targets_df, links_df))
    assert collect_sorted(result_df) == collect_sorted(links_df.drop("area"))


def test_greedy_match_across_blocks_with_tied_scores(spark):
    rng = random.Random(3)
    edges = {(rng.randrange(30), rng.randrange(24)) for _ in range(200)}
    rows = [
        (plant, meter, rng.choice([0.8, 0.85, 0.9]), meter % 3)
        for plant, meter in edges
    ]
    pairs_df = make_dataframe(
        spark, rows, "plant_code bigint, location_id bigint, r double, block bigint"
    )
    actual = [row[:2] for row in collect_sorted(one_to_one.greedy_match(pairs_df))]
    assert actual == sorted(brute_force.greedy_matching(pairs_df.collect()).items())


def test_non_negative_least_squares_matches_exhaustive_search():
    rng = np.random.default_rng(5)
    for _ in range(60):
        design_matrix = (rng.normal(size=(8, 5)) + 1) * rng.choice([0, 1e-3, 1, 1e5], 5)
        design_matrix[:, 4] = design_matrix[:, 0]
        target = rng.normal(size=8) + rng.choice([-1, 2])
        losses = [target @ target]
        for support in (
            list(s) for size in range(1, 5) for s in combinations(range(4), size)
        ):
            candidate_coeffs = np.linalg.lstsq(design_matrix[:, support], target)[
                0
            ].clip(0)
            losses.append(
                np.sum((target - design_matrix[:, support] @ candidate_coeffs) ** 2)
            )
        coeffs = weights.non_negative_least_squares(design_matrix, target)
        assert coeffs.min() >= 0
        assert np.sum((target - design_matrix @ coeffs) ** 2) == pytest.approx(
            min(losses)
        )


def test_connected_components_merge_long_chains_with_small_arrow_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    chain_edges = [(n, code) for n in range(200) for code in (n, n + 1)]
    star_edges = [(900, code) for code in range(500, 560)]
    links_df = make_dataframe(
        spark,
        [*chain_edges, *star_edges, (901, 777)],
        "location_id bigint, plant_code bigint",
    )
    assert collect_sorted(
        clusters.plant_clusters(clusters.cluster_links(links_df))
    ) == [
        *((code, 0, 201, 200) for code in range(201)),
        *((code, 500, 60, 1) for code in range(500, 560)),
        (777, 777, 1, 1),
    ]


def test_nearest_neighbours_are_exact_in_dense_areas_near_poles_and_across_antimeridian(
    spark,
):
    rng = random.Random(9)
    points = [(30.0, -90.0)] * 12
    for lat, lon in [(30, -90), (0, 180), (89.8, 0), (0, 0)]:
        for spread in (1e-6, 1e-3, 0.05, 0.19) * 12:
            wrapped_lon = (lon + rng.uniform(-2, 2) * spread + 180) % 360 - 180
            points.append((lat + rng.uniform(-1, 1) * spread, wrapped_lon))
    rng.shuffle(points)
    rows = [
        (code, *point)
        for code, point in enumerate([*points, (90.1, 0.0), (None, None)])
    ]
    sites_df = neighbours.sites(
        make_dataframe(spark, rows, "plant_code bigint, lat double, lon double")
    )
    expected = []
    for code, point in enumerate(points):
        other_codes = (n for n in range(len(points)) if n != code)
        distances = (
            (brute_force.great_circle_km(point, points[n]), n) for n in other_codes
        )
        ranked = sorted(
            (round(km, 6), neighbour) for km, neighbour in distances if km <= 25
        )
        expected += [
            (code, rank, neighbour) for rank, (_, neighbour) in enumerate(ranked[:3], 1)
        ]
    assert [
        row[:3]
        for row in collect_sorted(
            neighbours.find_nearest_neighbours(sites_df, sites_df, 3, 25.0)
        )
    ] == expected


def test_lsh_bits_and_tables_scale_with_meter_count():
    small = similar.Hashing.sized_for(0)
    large = similar.Hashing.sized_for(4_000_000)
    assert (small.n_bits, large.n_bits) == (
        8,
        11,
    ) and small.n_tables < large.n_tables < 40


def test_large_bucket_is_shuffled_once_and_excludes_constant_meters(spark, monkeypatch):
    rng = np.random.default_rng(3)
    n_months = STANDARD.window.n_months
    n_series = 2500
    plants, meters = np.sin(np.arange(n_months)) + rng.normal(
        0, 0.1, (2, n_series, n_months)
    )
    original_assign_tiles = tiles._deal
    shuffle_counts = []

    def assign_tiles_spy(inputs, size):
        shuffle_counts.append(original_assign_tiles(inputs, size).count())
        return original_assign_tiles(inputs, size)

    def make_series_df(matrix, key_col, series_col):
        rows = [
            (n, list(enumerate(values))) for n, values in enumerate(matrix.tolist())
        ]
        return spark.createDataFrame(
            rows, f"{key_col} bigint, {series_col} {vectors.SERIES_TYPE}"
        )

    monkeypatch.setattr(tiles, "_deal", assign_tiles_spy)
    matches_df = similar.find_best_matches(
        make_series_df(plants, "plant_code", "reported"),
        make_series_df(
            np.vstack([meters, np.zeros((10, n_months))]), "location_id", "series"
        ),
        STANDARD.window,
        similar.Hashing(n_bits=0, n_tables=1),
        seed=1,
    )
    r = np.corrcoef(plants, meters)[:n_series, n_series:]
    expected = [
        (code, row.argmax(), pytest.approx(row.max())) for code, row in enumerate(r)
    ]
    assert collect_sorted(matches_df) == expected
    assert shuffle_counts == [2 * n_series]
