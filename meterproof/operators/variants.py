"""Sensitivity analysis: recompute audit scores and verdicts under alternative assumptions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterproof.functions.dates import month_start
from meterproof.functions.stats import classify_score, r_squared
from meterproof.operators import scoring
from meterproof.operators.flows import role_months, apply_flow_sign
from meterproof.operators.skew import Lookup, deal_by_part, salted_join
from meterproof.sources.scratch import materialize

THRESHOLD_PERCENTS = range(5, 100, 5)
# Each task holds its distinct flow rows in memory, so no single role may add much to its load.
FLOWS_PER_TASK = 500_000
HUB_ROWS = FLOWS_PER_TASK // 5
MAX_BROADCAST_ROLES = 250_000


def aggregate_by_stride(
    snapshot: DataFrame, aligned: DataFrame, *extra_cols: str
) -> DataFrame:
    """Aggregate a plant's locations with the legacy method, in fixed-size groups of rows.

    The group size (stride) is the row count of the plant's first month. Rows are ordered by month,
    then location. They are ranked within each month and offset by the counts of earlier months, so
    that no task sorts all the rows of a large plant. ``extra_cols`` names additional columns of
    ``aligned`` to pass through, which must be constant per plant.
    """
    plant_window = Window.partitionBy("plant_code").orderBy("month")
    offsets = aligned.withColumns(
        {
            "stride": F.first("n_locations").over(plant_window),
            "n_before": F.sum("n_locations").over(plant_window) - F.col("n_locations"),
        }
    ).drop("measured")
    month_window = Window.partitionBy("plant_code", "month").orderBy("location_id")
    return (
        snapshot.filter("measured IS NOT NULL")
        .join(offsets.hint("merge"), ["plant_code", "month"])
        .withColumn("place", F.col("n_before") + F.row_number().over(month_window) - 1)
        .groupBy("plant_code", "stride", F.expr("place DIV stride AS group_number"))
        .agg(
            F.expr("min(month) AS month"),
            F.expr("min_by(reported, place) AS reported"),
            F.expr("sum(measured) AS measured"),
            *(F.max(name).alias(name) for name in extra_cols),
        )
    )


def compute_stride_scores(
    snapshot: DataFrame, aligned: DataFrame, threshold: float
) -> DataFrame:
    """Compare each scored plant's monthly score with its :func:`aggregate_by_stride` score."""
    flipped = (F.col("r2") >= threshold) != (F.col("r2_stride") >= threshold)
    return (
        aggregate_by_stride(snapshot, scoring.scored_months(aligned), "r2")
        .groupBy("plant_code")
        .agg(
            F.expr("max(stride) AS stride"),
            F.expr("count(*) AS n_groups"),
            F.expr("max(r2) AS r2"),
            r_squared("reported", "measured").alias("r2_stride"),
        )
        .withColumn("flipped", flipped)
    )


def rescore_by_stride(
    scores: DataFrame, snapshot: DataFrame, reported: DataFrame, threshold: float
) -> DataFrame:
    """Recompute ``r2`` and ``verdict`` in ``scores`` using the legacy stride aggregation."""
    legacy = compute_stride_scores(
        snapshot, scoring.align_monthly_series(snapshot, reported), threshold
    )
    r2 = F.col("r2_stride")
    verdict = F.when(r2.isNull(), F.col("verdict")).otherwise(
        classify_score(r2, threshold)
    )
    joined = scores.join(legacy.select("plant_code", "r2_stride"), "plant_code", "left")
    return joined.withColumns({"r2": r2, "verdict": verdict}).drop("r2_stride")


def compute_location_contribution(
    snapshot: DataFrame, aligned: DataFrame, threshold: float
) -> DataFrame:
    """Compute standalone and leave-one-out scores for each location of a multi-location plant."""
    location_series = snapshot.groupBy("plant_code", "location_id").agg(
        F.expr("map_from_entries(collect_list(struct(month, measured))) AS own")
    )
    multi_location_plants = (
        snapshot.groupBy("plant_code")
        .agg(F.expr("min(location_id) < max(location_id) AS has_several"))
        .filter("has_several")
    )
    months = scoring.scored_months(aligned).join(
        multi_location_plants, "plant_code", "left_semi"
    )
    contributions = salted_join(
        materialize(location_series), months, "plant_code"
    ).selectExpr(
        "plant_code",
        "location_id",
        "r2",
        "reported",
        "own[month] AS alone",
        """CASE WHEN alone IS NULL THEN measured
                WHEN n_locations > 1 THEN measured - alone END AS others""",
    )
    causes_failure = (F.col("r2") < threshold) & (F.col("r2_without") >= threshold)
    return (
        contributions.groupBy("plant_code", "location_id")
        .agg(
            F.max("r2").alias("r2"),
            r_squared("reported", "alone").alias("r2_alone"),
            r_squared("reported", "others").alias("r2_without"),
        )
        .withColumn("spoils", F.coalesce(causes_failure, F.lit(False)))
    )


def compare_audit_modes(
    attributed: DataFrame, pairs: DataFrame, reported: DataFrame, threshold: float
) -> DataFrame:
    """Compare each mapped plant's outcome with no-notice volume (snapshot) and without it (live)."""
    volumes = attributed.select(
        "plant_code",
        "month",
        "n_rows",
        apply_flow_sign("total").alias("total"),
        apply_flow_sign("scheduled").alias("scheduled"),
    )
    months = scoring.outer_join_monthly_series(
        scoring.with_idle_plants(volumes, pairs),
        reported,
        ["total", "scheduled", "n_rows"],
    )
    outcomes = scoring.aggregate_metered_plants(
        months,
        *scoring.outcome(threshold, "total"),
        *scoring.outcome(threshold, "scheduled", prefix="live_"),
        F.expr("count(n_rows) > 0 AS has_flows"),
    )
    return outcomes.selectExpr(
        "plant_code",
        "r2 AS snapshot_r2",
        "live_r2",
        "if(has_flows, verdict, NULL) AS snapshot_verdict",
        "live_verdict",
        "NOT snapshot_verdict <=> live_verdict AS disagree",
    )


def _count_rows_by_role_and_month(flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``n_rows`` per role and per month (as ``part``) from a single column-pruned scan."""
    role = "location_role_id"
    keys = flows.select(role, month_start("gas_day").alias("part")).dropna(subset=role)
    grouped = keys.groupingSets([[role], ["part"]], role, "part")
    counts = materialize(grouped.agg(F.expr("count(*) AS n_rows")))
    return (
        counts.select(role, "n_rows").dropna(),
        counts.select("part", "n_rows").dropna(),
    )


def _prefilter_unmapped_roles(
    flows: DataFrame, role_counts: DataFrame, links: Lookup
) -> DataFrame:
    """Drop the flows of the highest-count unmapped roles before the shuffle.

    At most ``MAX_BROADCAST_ROLES`` roles are broadcast. The later join to ``links`` drops the rest.
    """
    key = "location_role_id"
    mapped = links.join_totals(role_counts).filter("plant_code IS NOT NULL")
    unmapped = role_counts.join(mapped.hint("merge"), key, "left_anti")
    top_unmapped = unmapped.orderBy(F.desc("n_rows"), key).limit(MAX_BROADCAST_ROLES)
    return flows.join(
        F.broadcast(materialize(top_unmapped.select(key))), key, "left_anti"
    )


def _compute_raw_and_deduplicated_totals(flows: DataFrame, links: Lookup) -> DataFrame:
    """Sum unsigned volume per role and month, both raw (``total``) and deduplicated (``clean``).

    Each role and month goes to one task, which deduplicates and sums it. Only hot roles (hubs) are
    distributed by full-row hash. Their partial sums are merged in the shuffle that a join on role
    needs anyway.
    """
    role = F.col("location_role_id")
    month = month_start("gas_day")
    role_counts, month_counts = _count_rows_by_role_and_month(flows)
    flows = _prefilter_unmapped_roles(flows, role_counts, links)
    hot_roles = [
        role_id
        for role_id, _ in role_counts.filter(F.col("n_rows") > HUB_ROWS).collect()
    ]
    row_hash = F.when(role.isin(hot_roles), F.xxhash64(*flows.columns)).otherwise(
        F.xxhash64(role)
    )
    return (
        deal_by_part(flows, month, month_counts, row_hash, FLOWS_PER_TASK)
        .groupBy("task", *flows.columns)
        .agg(F.expr("count(*) AS n_copies"))
        .groupBy("task", role, month.alias("month"))
        .agg(
            F.expr("sum((scheduled + no_notice) * n_copies) AS total"),
            F.expr("sum(scheduled + no_notice) AS clean"),
        )
        .repartition(role)
        .groupBy(role, "month")
        .agg(F.expr("sum(total) AS total"), F.expr("sum(clean) AS clean"))
    )


def double_count_impact(
    flows: DataFrame, counted_links: Lookup, reported: DataFrame, threshold: float
) -> DataFrame:
    """Compare volume and outcome before and after deduplicating flow and mapping rows.

    ``counted_links`` maps a role to its distinct plant codes, with ``n_links`` counting the mapping
    rows for each. Duplicates are carried as weights, so one shuffle produces both results.
    """
    totals = _compute_raw_and_deduplicated_totals(flows, counted_links)
    volumes = counted_links.join_totals(totals).withColumns(
        {
            "measured": apply_flow_sign("total * n_links"),
            "clean": apply_flow_sign("clean"),
        }
    )
    return scoring.aggregate_metered_plants(
        scoring.outer_join_monthly_series(volumes, reported, ["measured", "clean"]),
        F.expr("sum(measured) AS volume"),
        F.expr("sum(clean) AS clean_volume"),
        *scoring.outcome(threshold),
        *scoring.outcome(threshold, "clean", prefix="clean_"),
    ).select(
        "plant_code",
        "volume",
        "clean_volume",
        "r2",
        "clean_r2",
        "verdict",
        "clean_verdict",
    )


def verdicts_as_of(
    flows: DataFrame,
    meter_plants: Lookup,
    reported: DataFrame,
    cutoffs: Sequence[date],
    threshold: float,
) -> DataFrame:
    """Compute point-in-time verdicts using only the flows posted before each cutoff.

    Flows are read once and tagged with the first cutoff that includes them. Only the monthly plant
    totals are then replicated for each cutoff.
    """
    date_literals = [f"DATE '{cutoff}'" for cutoff in sorted(set(cutoffs))]
    timestamps = (f"CAST({day} AS timestamp_ntz)" for day in date_literals)
    cases = " ".join(
        f"WHEN posted_at < {ts} THEN {i}" for i, ts in enumerate(timestamps)
    )
    totals = role_months(flows, [F.expr(f"CASE {cases} END AS first_seen")])
    measures = {}
    for i in range(len(date_literals)):
        measures[f"measured_{i}"] = apply_flow_sign(
            f"if(first_seen <= {i}, total, NULL)"
        )
        measures[f"n_rows_{i}"] = F.expr(f"if(first_seen <= {i}, n_rows, NULL)")
    volumes = meter_plants.join_totals(totals).withColumns(measures)
    stack_args = ", ".join(
        f"{day}, measured_{i}, n_rows_{i} IS NOT NULL"
        for i, day in enumerate(date_literals)
    )
    months = scoring.outer_join_monthly_series(
        volumes, reported, list(measures)
    ).selectExpr(
        "plant_code",
        "reported",
        "is_reported",
        f"stack({len(date_literals)}, {stack_args}) AS (cutoff, measured, is_metered)",
    )
    verdicts = scoring.aggregate_metered_plants(
        months, *scoring.outcome(threshold), by=["cutoff", "plant_code"]
    )
    previous = F.lag("verdict").over(Window.partitionBy("plant_code").orderBy("cutoff"))
    return verdicts.drop("reason").withColumn("previous_verdict", previous)


def sweep_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Count passing and failing plants at each threshold, with false positives and negatives."""
    plants = scores.join(labels, "plant_code", "left")
    threshold_aggs = [
        F.expr(
            f"""struct({percent} AS threshold_pct,
                       count_if(r2 >= {percent} / 100) AS n_confirmed,
                       count_if(r2 < {percent} / 100) AS n_issue,
                       count_if(r2 >= {percent} / 100 AND NOT mapping_ok) AS n_false_confirmed,
                       count_if(r2 < {percent} / 100 AND mapping_ok) AS n_false_issue)"""
        )
        for percent in THRESHOLD_PERCENTS
    ]
    return plants.agg(F.array(*threshold_aggs).alias("rows")).select(F.inline("rows"))


def rescore_without_rejected_links(
    volumes: DataFrame, findings: DataFrame, reported: DataFrame, threshold: float
) -> DataFrame:
    """Compare outcomes with and without rejected links, for plants that have volume on one."""
    join_keys = ["plant_code", "location_id"]
    rejected = (
        findings.filter("finding = 'rejected'")
        .selectExpr(*join_keys, "1 AS n_rejected")
        .distinct()
    )
    flagged = volumes.join(rejected.hint("shuffle_hash"), join_keys, "left").withColumn(
        "kept", F.expr("if(n_rejected IS NULL, measured, NULL)")
    )
    outcomes = scoring.aggregate_metered_plants(
        scoring.outer_join_monthly_series(
            flagged, reported, ["measured", "kept", "n_rejected"]
        ),
        *scoring.outcome(threshold),
        *scoring.outcome(threshold, "kept", prefix="kept_"),
        F.expr("count(n_rejected) > 0 AS is_affected"),
    )
    columns = ["plant_code", "r2", "verdict", "kept_r2", "kept_verdict", "kept_reason"]
    return outcomes.filter("is_affected").select(*columns)


def compare_verdicts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Inner join two sets of verdicts by plant and flag the verdicts that changed."""
    earlier = before.selectExpr(
        "plant_code", "r2 AS r2_before", "verdict AS verdict_before"
    )
    later = after.selectExpr("plant_code", "r2 AS r2_after", "verdict AS verdict_after")
    has_changed = F.expr("verdict_before <> verdict_after")
    return earlier.join(later.hint("merge"), "plant_code").withColumn(
        "has_moved", has_changed
    )
