"""Tests for the properties that jobs need to scale to large and skewed tables."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meterproof import catalog
from meterproof.operators import variants
from meterproof.operators.mapping import pair_sort_order
from meterproof.operators.skew import (
    Lookup,
    deal_by_part,
    add_global_row_number,
    salted_join,
)
from meterproof.plans.data import AuditData
from tests.builders import body, month, collect_sorted, write_tables
from tests.compare import assert_matches_definition
from tests.shuffles import shuffled_rows

JOBS = catalog.jobs()


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def without_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_and_null_keys(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    facts_df = spark.range(9_000).selectExpr(key_expr, "id")
    lookup_df = spark.range(12_000).selectExpr("id DIV 2 AS key", "id AS value")
    joined_df = salted_join(facts_df, lookup_df, "key", how)
    assert collect_sorted(joined_df) == collect_sorted(
        facts_df.join(lookup_df, "key", how)
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_hot_key_detection_scans_fact_table_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    salted_join(
        spark.range(500).mapInArrow(count_rows, "id bigint"), spark.range(9), "id"
    )
    assert rows_read.value == 500


def test_repartitioning_is_balanced_ordered_and_scales_with_row_count(spark):
    n_tasks = 5 * spark.sparkContext.defaultParallelism
    df = spark.range(1000 * n_tasks).selectExpr(
        "id", "if(id % 2 = 0, 7, id % 40) AS part"
    )
    sizes_df = df.selectExpr("part", "1 AS n_rows")
    partitioned_df = deal_by_part(
        df, df["part"], sizes_df, F.xxhash64("id"), per_task=1000
    )
    stats_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.min("part"), F.max("part")
    )
    _, counts, min_keys, max_keys = zip(*collect_sorted(stats_df))
    assert len(counts) == n_tasks and max(counts) < 1200
    assert all(
        prev_max <= next_min for prev_max, next_min in zip(max_keys, min_keys[1:])
    )


def test_repartitioning_keeps_rows_with_null_or_uncounted_keys(spark):
    df = spark.range(30).selectExpr("id", "nullif(id % 3, 0) AS part")
    for predicate in ("true", "part = 1", "false"):
        sizes_df = df.filter(predicate).selectExpr("part", "1 AS n_rows")
        partitioned_df = deal_by_part(
            df, df["part"], sizes_df, F.xxhash64("id"), per_task=4
        )
        assert collect_sorted(partitioned_df.drop("task")) == collect_sorted(df)


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write skewed tables in which one plant has half the links and one meter has the rest."""
    ids, posted_at = range(200), datetime(2016, 1, 1)
    payload = body({n: n * n for n in range(14)})
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        flows=[(i, month(n), n + i, 0, posted_at) for i in ids for n in range(14)],
        location_roles=[(i, i, 1) for i in ids],
        flow_roles=[(1, "delivery", -1)],
        locations=[(i, 1, "", 1, "Ash", "North") for i in ids],
        location_plants=[(i, 0) for i in ids] + [(0, i) for i in ids[1:]],
        plants=[(i, 1000 + i) for i in ids],
        series_payloads=[(1000 + i, posted_at, payload, None) for i in ids],
    )


def write_single_plant_tables(folder, flows):
    """Write tables mapping roles 1-50 to one plant, 50-51 to a null-code plant, and 52 to none."""
    return write_tables(
        folder,
        flows=flows,
        location_roles=[(i, i, 1) for i in range(1, 53)],
        flow_roles=[(1, "delivery", -1)],
        locations=[(i, 1, "", 1, "Ash", "North") for i in range(1, 53)],
        location_plants=[*((i, 1) for i in range(1, 51)), (50, 2), (51, 2)],
        plants=[(1, 1001), (2, None)],
    )


def make_nominations(role, n_rows):
    days = (month(0) + timedelta(n % 50) for n in range(n_rows))
    return [
        (role, day, 1, 0, datetime(2016, 1, 1) + timedelta(n))
        for n, day in enumerate(days)
    ]


def test_flows_are_deduplicated_and_aggregated_in_one_shuffle(spark, tmp_path, out_dir):
    roles = range(1, 51)
    flows = [
        row
        for role in roles
        for row in make_nominations(role, 30) + make_nominations(role, 2)
    ]
    impact_df = JOBS["double_count_impact"](
        spark, write_single_plant_tables(tmp_path, flows)
    )
    with shuffled_rows() as shuffle_counts:
        impact_df.write.parquet(out_dir)
    *others, largest = sorted(shuffle_counts)
    assert largest <= len(flows) and max(others) < 2 * len(roles)
    assert collect_sorted(impact_df.select("volume", "clean_volume")) == [(1600, 1500)]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(("n_broadcast", "n_shuffled"), [(10, 200), (1, 700)])
def test_unmapped_flows_are_filtered_before_deduplication(
    spark, tmp_path, out_dir, monkeypatch, n_broadcast, n_shuffled
):
    monkeypatch.setattr(variants, "MAX_BROADCAST_ROLES", n_broadcast)
    rows_per_role = {1: 100, 50: 100, 51: 200, 52: 400, 99: 300, None: 100}
    flows = [
        row
        for role, n_rows in rows_per_role.items()
        for row in make_nominations(role, n_rows)
    ]
    impact_df = JOBS["double_count_impact"](
        spark, write_single_plant_tables(tmp_path, flows)
    )
    with shuffled_rows() as shuffle_counts:
        impact_df.write.parquet(out_dir)
    assert max(shuffle_counts) == n_shuffled
    assert collect_sorted(impact_df.select("plant_code", "volume", "clean_volume")) == [
        (1001, 200, 200)
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_is_split_across_partitions_with_duplicates_colocated(
    spark, tmp_path, monkeypatch
):
    partition_sizes = []

    def repartition_spy(*args):
        partitioned_df = deal_by_part(*args)
        partition_sizes.extend(
            n
            for _, n in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return partitioned_df

    monkeypatch.setattr(variants, "deal_by_part", repartition_spy)
    monkeypatch.setattr(variants, "FLOWS_PER_TASK", 200)
    monkeypatch.setattr(variants, "HUB_ROWS", 40)
    data_dir = write_single_plant_tables(
        tmp_path, 2 * make_nominations(1, 1500) + 2 * make_nominations(2, 10)
    )
    impact_df = JOBS["double_count_impact"](spark, data_dir)
    assert collect_sorted(impact_df.select("volume", "clean_volume")) == [(3020, 1510)]
    assert max(partition_sizes) < 300


def test_lookup_is_broadcast_only_below_size_threshold(spark, sample_dir, configure):
    assert "SortMergeJoin" not in get_executed_plan(
        AuditData(spark, sample_dir).snapshot
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    data = AuditData(spark, sample_dir)
    assert not data.meter_plants.is_small
    assert "BroadcastHashJoin [location" not in get_executed_plan(data.snapshot)


def test_table_of_unknown_size_is_never_broadcast(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "key bigint"
    )
    assert not Lookup.of(unknown_size_df, "key", bound=unknown_size_df).is_small


@pytest.mark.usefixtures("without_broadcasts")
def test_global_row_number_is_contiguous_across_partitions_and_duplicate_keys(spark):
    df = spark.range(3_000).selectExpr("if(id % 2 = 0, 500, nullif(id, 7)) AS key")
    expected = [(pos, *row) for pos, row in enumerate(collect_sorted(df), 1)]
    assert (
        collect_sorted(add_global_row_number(df, [F.asc_nulls_last("key")])) == expected
    )


@pytest.mark.parametrize(
    "name", ["verdicts_as_of", "stream_late_postings", "series_metadata"]
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, awkward_dir, configure, name
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_definition(JOBS[name](spark, awkward_dir), name, awkward_dir)


def test_scan_uses_date_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(JOBS["score_plants"](spark, tiny_dir))
    (scan,) = re.findall(r"FileScan parquet \[[^\]]*gas_day.*", plan)
    assert (
        "GreaterThanOrEqual(gas_day,2014-01-01), LessThanOrEqual(gas_day,2018-05-31)"
        in scan
    )
    assert "posted_at" not in scan
