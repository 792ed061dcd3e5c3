"""Detect runs of days on which a meter deviates from its own history and its peer group.

After an asinh transform (linear near 0, logarithmic beyond), daily volume is modelled as the sum of

* the meter's mean level,
* that day's deviation among its peers, the other meters of the same type and state,
* the meter's own calendar-month and day-of-week effects.

Each effect is the mean residual of the previous ones, shrunk towards 0 when based on few days. The
residual scale is likewise shrunk towards that of the peers, so a new meter is scored mostly against
them. A run is anomalous if it is too high, too low, or flat where variation is expected.

Daily rows are never shuffled individually. Each meter is packed into one row, bounded by the date
range, and shuffled to a block of its peer group. Each block is joined to one copy of the group's
daily sums, then scored and ranked within its partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.functions.dates import month_start
from meterproof.operators.daily import (
    pack_daily_totals_by_month,
    aggregate_signed_months,
)
from meterproof.operators.skew import Lookup, add_global_row_number, estimate_task_count
from meterproof.sources.scratch import materialize

SHRINKAGE_DAYS = 4
PEER_SPREAD_DAYS = 28
ANOMALY_Z_THRESHOLD = 2.0
# Lower bound on the residual scale, so a very stable meter is not flagged for small fluctuations.
MIN_SPREAD = 0.05
# The ratio of standard deviation to mean absolute deviation in a normal distribution.
MEAN_ABS_DEV_TO_STD = 1.2533
# Prior for sparse peer data: one posting in this many is assumed to repeat the previous value.
POSTINGS_PER_REPEAT = 10

DAYS_PER_BLOCK = 50_000
DAYS_PER_TASK = 500_000
# Each meter is in one block. Including it in the key lets Spark reuse the existing partitioning.
METER_KEY = ("location_id", "block")


def daily_location_volumes(flows: DataFrame, meters: Lookup) -> DataFrame:
    """Return the signed daily ``volume`` per location, with its peer group key ``peers``."""
    by_role = meters.join_totals(
        pack_daily_totals_by_month(flows, "scheduled + nvl(no_notice, 0)")
    )
    signed = by_role.filter("sign <> 0").repartition(
        estimate_task_count(flows, DAYS_PER_TASK), "location_id"
    )
    return (
        aggregate_signed_months(signed, "location_id", "peers")
        .selectExpr(
            "location_id", "peers", "month", "posexplode(totals) AS (day, volume)"
        )
        .filter("volume IS NOT NULL")
        .selectExpr("location_id", "peers", "month + day AS gas_day", "volume")
    )


def peer_groups(locations: DataFrame) -> DataFrame:
    return locations.select(
        "location_id", F.xxhash64("facility_id", "state").alias("peers")
    )


def _collect_histories(daily_volumes: DataFrame) -> DataFrame:
    """Return one row per meter: date-ordered ``gas_days`` and ``volumes``, ``unit``, ``level``."""
    scaled_sum = (
        "aggregate(days.volume, 0D, (total, volume) -> total + asinh(volume / unit))"
    )
    return (
        daily_volumes.groupBy("location_id", "peers")
        .agg(
            F.expr("sort_array(collect_list(struct(gas_day, volume))) AS days"),
            F.expr("greatest(avg(abs(volume)) / 10, 1D) AS unit"),
        )
        .selectExpr(
            "location_id",
            "peers",
            "days.gas_day AS gas_days",
            "days.volume AS volumes",
            "unit",
            f"{scaled_sum} / size(days) AS level",
        )
    )


def _explode_histories(histories: DataFrame) -> DataFrame:
    """Explode histories into daily rows, with ``rest`` as the residual from the meter's level.

    ``was_idle`` and ``repeats`` flag whether the previous volume was zero or equal to this one.
    """
    return histories.selectExpr(
        "*", "posexplode(volumes) AS (place, volume)"
    ).selectExpr(
        "* EXCEPT (gas_days, volumes, place)",
        "gas_days[place] AS gas_day",
        "get(volumes, place - 1) <=> 0 AS was_idle",
        "get(volumes, place - 1) <=> volume AS repeats",
        "asinh(volume / unit) - level AS rest",
    )


def _aggregate_peer_groups(postings: DataFrame) -> DataFrame:
    """Return one row per peer group: a ``calendar`` map of sums by month and day, ``n_blocks``."""
    sums = F.struct(
        F.expr("sum(rest) AS crowd_rest"),
        F.expr("sum(rest * rest) AS crowd_squares"),
        F.expr("count(*) - 1 AS n_peers"),
        F.expr("count_if(was_idle) AS n_idle"),
        F.expr("count_if(repeats AND was_idle) AS n_still_idle"),
        F.expr("count_if(repeats AND NOT was_idle) AS n_frozen"),
    )
    return (
        postings.groupBy("peers", "gas_day")
        .agg(sums.alias("sums"))
        .groupBy("peers", month_start("gas_day").alias("month"))
        .agg(
            F.expr("map_from_entries(collect_list(struct(gas_day, sums))) AS days"),
            F.expr("sum(sums.n_peers + 1) AS n_postings"),
        )
        .groupBy("peers")
        .agg(
            F.expr("map_from_entries(collect_list(struct(month, days))) AS calendar"),
            F.expr("sum(n_postings) AS n_postings"),
        )
        .withColumn("n_blocks", F.ceil(F.col("n_postings") / DAYS_PER_BLOCK))
    )


def _join_peer_totals(histories: DataFrame, peer_totals: DataFrame) -> DataFrame:
    """Return :func:`_explode_histories` rows with their daily peer sums, partitioned by ``block``."""
    group_sizes = materialize(peer_totals.drop("calendar"))
    meters = Lookup.of(group_sizes, "peers", bound=group_sizes).join_rows(histories)
    salted_key = F.expr("xxhash64(peers, pmod(xxhash64(location_id), n_blocks))")
    replicated_totals = peer_totals.selectExpr(
        "*", "explode(sequence(0L, n_blocks - 1)) AS part"
    ).selectExpr("xxhash64(peers, part) AS block", "calendar")
    n_tasks = estimate_task_count(group_sizes, DAYS_PER_TASK, F.col("n_postings"))
    salted_meters = meters.withColumn("block", salted_key).repartition(n_tasks, "block")
    joined = salted_meters.join(
        replicated_totals.repartition(n_tasks, "block").hint("shuffle_hash"), "block"
    )
    sums = F.col("calendar")[month_start("gas_day")][F.col("gas_day")]
    return (
        _explode_histories(joined)
        .withColumn("sums", sums)
        .select("*", "sums.*")
        .drop("calendar", "sums")
    )


def _remove_seasonal_effect(by: str) -> Column:
    """Subtract from the residual the meter's shrunken mean over days with the same ``by`` value."""
    season_window = Window.partitionBy(*METER_KEY, by)
    return F.col("rest") - F.sum("rest").over(season_window) / (
        F.count("*").over(season_window) + SHRINKAGE_DAYS
    )


def score_days(daily_volumes: DataFrame) -> DataFrame:
    """Add each day's ``expected`` volume and ``z``, its residual over the meter's residual scale.

    A posting that repeats the previous value also gets a ``surprise``: the negative log of the
    peers' repeat rate that day, computed separately for zero and non-zero previous volumes.
    """
    histories = materialize(_collect_histories(daily_volumes))
    peer_totals = materialize(_aggregate_peer_groups(_explode_histories(histories)))
    meter_window = Window.partitionBy(*METER_KEY)
    n_comparable = f"if(was_idle, n_idle - 1, n_peers - n_idle) + {POSTINGS_PER_REPEAT}"
    n_repeating = "if(was_idle, n_still_idle, n_frozen)"
    peer_sum_squares = (
        "crowd_squares - rest * rest - pow(crowd_rest - rest, 2) / n_peers"
    )
    return (
        _join_peer_totals(histories, peer_totals)
        .selectExpr(
            *METER_KEY,
            "gas_day",
            "volume",
            "unit",
            "month(gas_day) AS season",
            "weekday(gas_day) AS weekday",
            f"if(repeats, ln(({n_comparable}) / {n_repeating}), NULL) AS surprise",
            f"if(n_peers > 1, sqrt(greatest({peer_sum_squares}, 0) / (n_peers - 1)), NULL) AS peer_spread",
            f"rest - (crowd_rest - rest) / (n_peers + {SHRINKAGE_DAYS}) AS rest",
        )
        .withColumn("rest", _remove_seasonal_effect("season"))
        .withColumn("rest", _remove_seasonal_effect("weekday"))
        .select(
            *METER_KEY,
            "gas_day",
            "volume",
            F.expr("unit * sinh(asinh(volume / unit) - rest) AS expected"),
            (F.col("rest") / _residual_scale(meter_window)).alias("z"),
            "surprise",
        )
    )


def _residual_scale(meter_window: Window) -> Column:
    meter_scale = MEAN_ABS_DEV_TO_STD * F.avg(F.abs("rest")).over(meter_window)
    n_days = F.count("*").over(meter_window)
    peer_scale = F.coalesce(F.avg("peer_spread").over(meter_window), meter_scale)
    blended_scale = (n_days * meter_scale + PEER_SPREAD_DAYS * peer_scale) / (
        n_days + PEER_SPREAD_DAYS
    )
    return F.greatest(blended_scale, F.lit(MIN_SPREAD))


def rank_anomalous_runs(scored: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Rank runs of consecutive high, low or constant postings by descending anomaly score.

    A high or low run's ``score`` is the absolute sum of its z-scores divided by the square root of
    its length, so a one-day spike and a long mild drift are comparable. A flat run's score is the
    z-score equivalent to the total surprise of its repeats.
    """
    meter_window = Window.partitionBy(*METER_KEY).orderBy("gas_day")
    side_window = Window.partitionBy(*METER_KEY, "side").orderBy("gas_day")
    side = F.expr(
        f"CASE WHEN z >= {ANOMALY_Z_THRESHOLD} THEN 'high' WHEN z <= -{ANOMALY_Z_THRESHOLD} THEN 'low' END"
    )
    run_columns = {
        "side_run": F.row_number().over(meter_window)
        - F.row_number().over(side_window).cast("bigint"),
        "flat": F.when(
            F.coalesce("surprise", F.lead("surprise").over(meter_window)) > 0, "flat"
        ),
        "flat_run": F.count_if(F.isnull("surprise")).over(meter_window),
    }
    score = (
        "if(direction = 'flat', sqrt(2 * sum(surprise)), abs(sum(z)) / sqrt(count(*)))"
    )
    runs = (
        scored.withColumn("side", side)
        .withColumns(run_columns)
        .selectExpr("*", "stack(2, side, side_run, flat, flat_run) AS (direction, run)")
        .filter("direction IS NOT NULL")
        .groupBy(*METER_KEY, "direction", "run")
        .agg(
            F.expr("min(gas_day) AS first_day"),
            F.expr("max(gas_day) AS last_day"),
            F.expr("count(*) AS n_days"),
            F.expr("sum(volume) AS volume"),
            F.expr("sum(expected) AS expected_volume"),
            F.expr(f"round({score}, 6) AS score"),
        )
        .filter(F.col("score") >= min_score)
        .drop("block", "run")
    )
    ranked = add_global_row_number(
        runs, [F.desc("score"), "location_id", "first_day", "direction"]
    )
    return ranked.withColumnRenamed("pos", "place")
