"""Daily-grain operators that process one row per month.

Most meters post one row a day, so grouping by day would shuffle nearly every nomination, and a
window over days would shuffle and sort them again. Instead, each month's daily totals are packed
into an array in a single row. Map-side aggregation then reduces the scan as much as it does for
monthly totals, even for hub meters, and a meter's window partition holds one row per month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.operators import scoring
from meterproof.operators.columns import with_columns_evaluated_once
from meterproof.operators.flows import role_months
from meterproof.operators.skew import Lookup

DAYS = range(31)
CONSECUTIVE_DAYS_MASK = "days & shiftright(days, 1)"
HISTORY_DAYS = 28


def pack_daily_totals_by_month(
    flows: DataFrame, value_expr: str, *extra_keys: Column
) -> DataFrame:
    """Sum a value per role and month into a daily ``totals`` array and a ``days`` bitmask."""
    daily_sums = ", ".join(f"sum(value) FILTER (WHERE day = {day})" for day in DAYS)
    return (
        flows.withColumns(
            {"value": F.expr(value_expr), "day": F.dayofmonth("gas_day") - 1}
        )
        .dropna(subset=["location_role_id", "gas_day", "value"])
        .groupBy("location_role_id", F.expr("gas_day - day AS month"), *extra_keys)
        .agg(
            F.expr("bit_or(shiftleft(1, day)) AS days"),
            F.expr(f"array({daily_sums}) AS totals"),
        )
    )


def aggregate_signed_months(months: DataFrame, *keys: str) -> DataFrame:
    """Sum :func:`pack_daily_totals_by_month` rows by ``keys`` and month, applying role signs."""
    daily_sums = ", ".join(f"sum(-sign * totals[{day}])" for day in DAYS)
    return (
        months.dropna(subset=["sign", *keys])
        .groupBy(*keys, "month")
        .agg(F.expr("bit_or(days) AS days"), F.expr(f"array({daily_sums}) AS totals"))
    )


def find_runs_in_month(
    months: DataFrame, continuation_mask: str = CONSECUTIVE_DAYS_MASK
) -> DataFrame:
    """Return one row per run of consecutive days within a month.

    Adds ``start`` (zero-based), ``length``, ``first_day`` and ``last_day``. ``continuation_mask``
    is a SQL expression for the bitmask of ``days`` whose run continues on the next day.
    """
    run_starts = (
        with_columns_evaluated_once(
            months, carries_on=F.expr(f"bigint({continuation_mask})")
        )
        .selectExpr("*", f"explode(sequence(0, {DAYS[-1]})) AS start")
        .filter("getbit(days & ~shiftleft(carries_on, 1), start) = 1")
    )
    # Adding 1 flips the trailing ones and the zero above them: one bit for each day of the run.
    shifted_mask = "shiftright(carries_on, start)"
    return run_starts.selectExpr(
        "*",
        f"bit_count({shifted_mask} ^ ({shifted_mask} + 1)) AS length",
        "month + start AS first_day",
        "first_day + (length - 1) AS last_day",
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Merge overlapping or adjacent ``first_day`` to ``last_day`` intervals for each key."""
    key_window = Window.partitionBy(*keys).orderBy("first_day", "last_day")
    prev_max_end = F.max("last_day").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("follows_pause", F.datediff("first_day", prev_max_end) > 1)
        .withColumn("span", F.count_if("follows_pause").over(key_window))
        .groupBy(*keys, "span")
        .agg(
            F.expr("min(first_day) AS first_day"),
            F.expr("max(last_day) AS last_day"),
            *aggs,
        )
        .drop("span")
    )


def span_length_days() -> Column:
    return F.expr("datediff(last_day, first_day) + 1L AS n_days")


def find_posting_gaps(flows: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` between posted days, with the preceding run's length."""
    months = role_months(
        flows.filter("location_role_id IS NOT NULL AND gas_day IS NOT NULL")
    )
    role_window = Window.partitionBy("location_role_id").orderBy("first_day")
    run_starts = (
        find_runs_in_month(months)
        .withColumn("last_posted", F.lag("last_day").over(role_window))
        .filter("last_posted IS NULL OR datediff(first_day, last_posted) > 1")
    )
    return (
        run_starts.withColumn("last_start", F.lag("first_day").over(role_window))
        .selectExpr(
            "location_role_id",
            "last_posted + 1 AS gap_start",
            "first_day - 1 AS gap_end",
            "datediff(first_day, last_posted) - 1L AS n_days",
            "datediff(last_posted, last_start) + 1L AS run_before",
        )
        .filter(F.col("n_days") >= min_days)
    )


def find_stuck_runs(flows: DataFrame, min_days: int = 14) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with the same scheduled total per role.

    Short runs are filtered out before the second shuffle unless they touch a month boundary,
    where they may continue in the adjacent month.
    """
    same_next_day = " | ".join(
        f"if(totals[{n}] = totals[{n + 1}], {2**n}, 0)" for n in DAYS[:-1]
    )
    monthly_runs = (
        find_runs_in_month(
            pack_daily_totals_by_month(flows, "scheduled"), same_next_day
        )
        .filter(f"length >= {min_days} OR start = 0 OR last_day = last_day(month)")
        .withColumn("daily_total", F.expr("totals[start]"))
    )
    kind = F.expr("if(daily_total = 0, 'dead', 'frozen') AS kind")
    return (
        merge_intervals(monthly_runs, ["location_role_id", "daily_total"])
        .select(
            "location_role_id",
            "first_day",
            "last_day",
            span_length_days(),
            "daily_total",
            kind,
        )
        .filter(F.col("n_days") >= min_days)
    )


def detect_spikes(
    flows: DataFrame, factor: float = 5.0, min_history: int = 14
) -> DataFrame:
    """Find days whose total exceeds ``factor`` times the exact trailing median.

    The lookback covers the previous ``HISTORY_DAYS`` days, so it never extends beyond the previous
    month. The minimum is a lower bound on the median, so the median is computed only for days
    that exceed ``factor`` times the minimum.
    """
    n_days = F.bit_count("days")
    months = pack_daily_totals_by_month(flows, "scheduled").withColumn("n_days", n_days)
    role_window = Window.partitionBy("location_role_id").orderBy("month")
    lookback = f"""CASE WHEN add_months(earlier.month, 1) = month
                       THEN slice(earlier.totals, day(month - {HISTORY_DAYS}), {HISTORY_DAYS})
                       ELSE array_repeat(bigint(NULL), {HISTORY_DAYS}) END"""
    prev_month = F.lag(F.struct("month", "n_days", "totals")).over(role_window)
    eligible_months = months.withColumn("earlier", prev_month).filter(
        f"n_days + nvl(earlier.n_days, 0) > {min_history}"
    )
    history = f"slice(recent, day + 1, {HISTORY_DAYS})"
    candidates = (
        with_columns_evaluated_once(
            eligible_months, recent=F.expr(f"{lookback} || totals")
        )
        .selectExpr("*", "posexplode(totals) AS (day, daily_total)")
        .filter(f"daily_total > 0 AND daily_total > {factor}D * array_min({history})")
    )
    sorted_history = F.expr(f"sort_array(array_compact({history}))")
    return (
        with_columns_evaluated_once(candidates, ranked=sorted_history)
        .selectExpr(
            "location_role_id",
            "month + day AS gas_day",
            "daily_total",
            "bigint(size(ranked)) AS n_history",
            "ranked[int((n_history - 1) / 2)] / 2 + ranked[int(n_history / 2)] / 2 AS baseline",
        )
        .filter(F.col("n_history") >= min_history)
        .filter(f"baseline > 0 AND daily_total > {factor}D * baseline")
    )


def find_delivery_spells(flows: DataFrame, meter_plants: Lookup) -> DataFrame:
    """Find each plant's runs of delivery days and their ``volume``, split at month boundaries.

    Whether a row is a delivery depends on its role's sign, so each role's positive and negative
    rows are aggregated separately until the sign has been joined.
    """
    months = pack_daily_totals_by_month(
        flows, "scheduled", F.signum("scheduled").alias("direction")
    )
    deliveries = meter_plants.join_totals(months).filter("-sign * direction > 0")
    volume = "aggregate(slice(totals, start + 1, length), 0L, (sum, day) -> sum + day)"
    runs = find_runs_in_month(aggregate_signed_months(deliveries, "plant_code"))
    return runs.selectExpr("plant_code", "first_day", "last_day", f"{volume} AS volume")


def join_spells(spells: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spells from any number of :func:`find_delivery_spells` runs."""
    return merge_intervals(spells, ["plant_code"], F.expr("sum(volume) AS volume"))


def estimate_daily_burn(
    flows: DataFrame, meter_plants: Lookup, reported: DataFrame, threshold: float
) -> DataFrame:
    """Prorate each confirmed plant's reported monthly burn over days with positive net volume."""

    def sum_over_days(template: str) -> Column:
        return F.expr(" + ".join(template.format(f"totals[{day}]") for day in DAYS))

    by_role = meter_plants.join_totals(
        pack_daily_totals_by_month(flows, "scheduled + no_notice")
    )
    months = aggregate_signed_months(by_role, "plant_code").withColumns(
        {
            "measured": sum_over_days("nvl({}, 0)"),
            "delivered": sum_over_days("greatest({}, 0)"),
        }
    )
    aligned = months.join(reported.hint("merge"), ["plant_code", "month"])
    return (
        scoring.scored_months(aligned)
        .filter(F.col("r2") >= threshold)
        .selectExpr("*", "posexplode(totals) AS (day, volume)")
        .filter("volume > 0")
        .selectExpr(
            "plant_code",
            "month + day AS gas_day",
            "volume",
            "reported * volume / delivered AS burn",
        )
    )
