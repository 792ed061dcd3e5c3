"""Aggregates that measure the correlation of two series, and the verdicts derived from them.

Series are passed as column names or SQL expressions. The aggregates keep constant-size state per
group and support map-side partial aggregation, so no series is ever collected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

CONFIRMED = "confirmed"
ISSUE = "issue"
UNDEFINED = "undefined"
PENDING = "pending"
LOGGED_VERDICTS = (CONFIRMED, ISSUE, UNDEFINED)

# Searches and fits need at least a full year of monthly data to treat a comparison as reliable.
MIN_MONTHS = 12
# Scores are ranked at this precision so that floating-point noise never breaks a tie.
RANK_DECIMALS = 9


def _aggregate_expr(sql: str, over: WindowSpec | None) -> Column:
    return F.expr(sql) if over is None else F.expr(sql).over(over)


def is_constant(series: str, over: WindowSpec | None = None) -> Column:
    """Check whether all non-null values are equal. Variance may be nonzero due to rounding."""
    return _aggregate_expr(f"min({series})", over) == _aggregate_expr(
        f"max({series})", over
    )


def correlation(x: str, y: str, over: WindowSpec | None = None) -> Column:
    """Compute the signed Pearson correlation over rows where both values are non-null.

    Returns null if there are no such rows and exactly 0 if either series is constant. Spark's
    ``corr`` raises on a constant series, and ``regr_r2`` would give a dead meter a perfect score.
    """
    constant_x = is_constant(f"if({y} IS NULL, NULL, {x})", over)
    constant_y = is_constant(f"if({x} IS NULL, NULL, {y})", over)
    sxy, sxx, syy = (
        _aggregate_expr(f"regr_{s}({y}, {x})", over) for s in ("sxy", "sxx", "syy")
    )
    r = F.nanvl(F.zeroifnull(F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))), F.lit(0.0))
    constant = constant_x | constant_y
    return F.when(constant, 0.0).when(
        ~constant, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))
    )


def r_squared(x: str, y: str, over: WindowSpec | None = None) -> Column:
    """Compute the audit score, from 0 to 1, as the square of :func:`correlation`."""
    return F.pow(correlation(x, y, over), 2)


def steady_sum(series: str) -> Column:
    """Sum doubles independently of row order, so that constant totals stay exactly constant.

    Values with up to nine decimal places are summed as decimals. A group containing any other
    value falls back to a floating-point sum.
    """
    decimal = f"try_cast({series} AS decimal(28, 9))"
    return F.expr(
        f"if(every(double({decimal}) <=> {series}), double(sum({decimal})), sum({series}))"
    )


def classify_score(r2: Column, threshold: float) -> Column:
    """Map a score to a verdict. NaN is checked first because Spark orders it above all numbers."""
    return (
        F.when(r2.isNull(), UNDEFINED)
        .when(F.isnan(r2), PENDING)
        .when(r2 >= threshold, CONFIRMED)
        .otherwise(ISSUE)
    )


def label_status(r2: Column, threshold: float) -> Column:
    """Map a logged score to its status label in the results file."""
    return F.when(r2 >= threshold, "good").when(r2 < threshold, "bad").otherwise("N/A")
